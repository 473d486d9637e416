"""Generate a small test dataset of edge cases and boundary values.

Bursts, visits and alerts span midnight, IDs have large gaps, and counts are close to the
thresholds. All data is synthetic, including the deliberately corrupted text.
"""

from __future__ import annotations

import json
import random
from datetime import datetime
from pathlib import Path

from tests.builders import at, event, log_line, write_tables

DAY_S = 86_400

ADDRESSES = [
    *[f"10.1.1.{host}" for host in range(1, 9)],
    *[
        "010.001.001.001",
        "10.1.1.200",
        "10.1.2.3",
        "10.200.0.1",
        "192.0.2.7",
        "203.0.113.9",
    ],
    *["10.1.1.256", "10.1.1", " 10.1.1.1", "::1", "", "ünï", None],
]
URLS = [
    *[
        "/",
        "/",
        "/a",
        "/a?x=1",
        "/a#top",
        "/b/1",
        "/b/2",
        "/A",
        "",
        "?only",
        "/größe",
        "/t/🛒",
    ],
    *[
        "/i.png",
        "/i.jpg",
        "/i.PNG",
        "/i.jpg?w=1",
        "/v?f=a.jpg",
        '/q"uo\\te',
        "/sp ace",
        None,
    ],
]
EDGE_CASE_TIMESTAMPS = [
    *[
        "2019-01-22",
        "2019-01-22T24:00:00",
        "2019-02-30T00:00:00",
        "2019-01-22T00:00:60",
        "",
        None,
    ],
    *["2019-01-22T00:00:00Z", " 2019-01-22T00:00:00", "2019-01-22T00:00:00.1234567"],
    *[
        "2019-01-22T00:00:00\n",
        "2019-1-22T00:00:00",
        "2019-01-22 00:00:01.5",
        "２０１９-01-22",
    ],
]
EDGE_CASE_LINES = [
    "",
    " \t ",
    "not a log line",
    'proxy: 999.0.0.9 - - [22/jan/2019:0:0:5] "GET /i.jpg?w=1 HTTP/1.1" 200 10',
    '10.0.0.8 - - [31/Feb/2019:03:56:19 +0330] "GET /h HTTP/1.1" 200 10',
    '10.0.0.8 - - [22/January/2019:03:56:19 +0330] "GET /h HTTP/1.1" 200 10',
    '10.0.0.4 - - [22/Jan/2019:00:00:01 +0330] "GET /d HTTP/1.1" 304 - "" "-"',
    '10.0.0.6 - ann [22/Jan/2019:00:00:01 -0130] "GET /f HTTP/2.0" 200 10 "r" "agent 1" "-"',
    '2001:db8::1 - - [22/Jan/2019:00:00:01 +1800] "GET /g HTTP/1.1" 200 10 "only one"',
    '10.0.0.1 - - [22/Jan/2019:00:00:01 CET] "PÖST /c d" HTTP/1.0" 99999999999 1234567890123',
    '10.0.0.1 - - [bad] "GET /x HTTP/1.1" 200 1' + log_line(3, "/glued"),
    log_line(2, "/first") + log_line(3, "/second"),
    log_line(2, "/line separator\u0085"),
]
EDGE_CASE_PAYLOADS = [
    *[
        None,
        b"",
        b"null",
        b"17",
        b"[]",
        b"{}",
        b" { } ",
        b"{oops",
        b'{"url": "/"} trailing',
    ],
    *[
        b'[{"url": "/"}]',
        b'{"url": "/"},{"url": "/"}',
        b'{"url": "\xff"}',
        b"{'url': '/'}",
    ],
    b'{"status": "404", "delta_t": "1.5", "url": "/", "timestamp_iso": "2019-01-22T00:00:00"}',
    b'{"status": 200.5, "delta_t": 2, "ip": 17, "method": true, "url": ["a", {"b": null}]}',
    b'{"status": 99999999999, "delta_t": true, "URL": "/", "more": {"url": "/inner.png"}}',
    b'{"\\u0075rl": "/\\u00e9\\n", "timestamp_iso": "2019-01-22 00:00:03", "": 1.5e3}',
]
CIDR_BLOCKS = [
    (1, "10.0.0.0/8", "wide", False),
    (2, "10.1.1.77/24", "narrow", None),
    (9, "10.1.1.0/30", "second", False),
    (3, "10.1.1.0/30", "first", True),
    (4, "10.1.1.128/25", None, True),
    (5, "192.0.2.7/32", "single", True),
    (6, "10.192.0.0/10", "upper", False),
    (7, "128.0.0.0/1", "half", False),
    (8, "10.1.2.0/33", "too long", True),
    (10, "10.1.2.0", "no length", True),
    (11, "10.1.300.0/16", "bad address", True),
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    events = _generate_events(rng)
    event_ids = _generate_sparse_ids(rng, len(events))
    return write_tables(
        data_dir,
        access_lines=_generate_log_lines(rng),
        request_events=[
            fields | {"event_no": event_id}
            for event_id, (_, fields) in zip(event_ids, events)
        ],
        topic_messages=_messages(rng),
        window_metrics=_metrics(rng),
        detector_runs=[
            (run_id, profile, at(0))
            for run_id, profile in enumerate(
                ["current", "initial", None, "other", "initial"]
            )
        ],
        attack_reports=_generate_reports(rng),
        address_labels=[
            (
                rng.choice(ADDRESSES[:-1]),
                rng.choice([0, 1, 2, None]),
                at(rng.randrange(3)),
            )
            for _ in range(40)
        ],
        network_blocks=CIDR_BLOCKS,
        drifting_messages=_generate_clock_skewed_messages(rng),
    )


def _generate_sparse_ids(rng: random.Random, count: int) -> list[int]:
    current_id, ids = -5, []
    for _ in range(count):
        current_id += rng.choices([1, 3, 70_000, 2**41], [80, 15, 4, 1])[0]
        ids.append(current_id)
    return ids


def _generate_events(rng: random.Random) -> list[tuple[float, dict]]:
    """Return (seconds, event) pairs in approximate event-time order."""

    def make_request(seconds: float, **overrides) -> tuple[float, dict]:
        fields = {
            "ip": rng.choice(ADDRESSES),
            "url": rng.choice(URLS),
            "method": rng.choice(["GET", "GET", "POST", "post", "", None]),
            "status": rng.choice([200, 200, 401, 404, 500, 599, 600, 99, None]),
            "delta_t": rng.choices(
                [0.0, 0.25, 3.0, 90_000.0, -1.0, None], [900, 9, 3, 1, 5, 5]
            )[0],
        }
        return seconds, event(seconds, **fields | overrides)

    rows = [make_request(rng.uniform(-DAY_S, 2 * DAY_S)) for _ in range(150)]
    rows += [
        make_request(0, timestamp_iso=timestamp) for timestamp in EDGE_CASE_TIMESTAMPS
    ]
    for start, duration_s, count in [
        (-9, 16, 800),
        (19, 1, 380),
        (37, 9, 390),
        (DAY_S - 21, 24, 1000),
    ]:
        times = (
            round(start + rng.uniform(0, duration_s), rng.choice([0, 6]))
            for _ in range(count)
        )
        rows += map(make_request, times)
    rows += [
        make_request(3409 + rng.randrange(3), ip=None, url="/a") for _ in range(310)
    ]
    rows += [
        make_request(5001 + 9.5 * (i % 2), url=f"/{i % 25}", status=404)
        for i in range(304)
    ]
    rows += [
        make_request(i, ip="10.1.1.1", url=f"/probe{i}", status=404)
        for i in range(-20, 19)
    ]
    rows += [make_request(rng.uniform(7200, 9300), url="/") for _ in range(300)]
    for ip in ("10.1.1.2", "10.1.1.5", "::1"):
        rows += [make_request(rng.uniform(-14, 14), ip=ip, url="/") for _ in range(140)]
    login = {"ip": "10.1.2.3", "url": "/signin", "method": "POST"}
    for gaps, overrides in [
        ([0, 1, 59, 60, 60, 60.000001], login),
        ([1800, 1800.000001, 0], {}),
    ]:
        seconds = -10.0 * max(gaps)
        for _ in range(70):
            seconds += rng.choices(gaps, [1 if gap % 1 else 5 for gap in gaps])[0]
            status = rng.choice([401] * 30 + [200]) if overrides else 200
            rows.append(
                make_request(
                    seconds, **{"ip": "10.9.9.9", "url": "/"} | overrides, status=status
                )
            )
            if overrides and rng.random() < 0.2:
                rows.append(
                    make_request(
                        seconds + rng.choice([0, 60, 300]), **login, status=200
                    )
                )
    return sorted(
        rows, key=lambda row: row[0] + rng.choices([0, 20, 50, DAY_S], [88, 5, 5, 2])[0]
    )


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    def generate_server_log(count: int, offset_s: int, zone: str) -> list[str]:
        lines = [
            log_line(
                rng.randrange(-7, 6) + offset_s,
                url=rng.choice(URLS[:-1]),
                zone=zone,
                size=rng.choice([0, 512, 40_000, 5_000_000_000]),
            )
            for _ in range(count)
        ]
        return rng.sample(lines + EDGE_CASE_LINES, count + len(EDGE_CASE_LINES))

    short_log = generate_server_log(5, 0, "")
    files = {
        "": ["junk only"],
        "_hidden/.a b+c%20.log": short_log,
        "web/access-1.log": generate_server_log(500, 0, " +0000"),
        "web/access-2.log": generate_server_log(200, 12_600, " +0330"),
        "web/copy.log": short_log,
        "web/longer.log": short_log + short_log[-1:] * 2,
        "web/shuffled.log": short_log[::-1],
        "wëb/[1]*.log": generate_server_log(90, -3600, " -0100"),
    }
    lines = [(name, line) for name in sorted(files) for line in files[name]]
    return [
        (line_no, *line)
        for line_no, line in zip(_generate_sparse_ids(rng, len(lines)), lines)
    ]


def _messages(rng: random.Random) -> list[tuple]:
    def serialize(fields: dict) -> bytes:
        separators = rng.choice([(",", ":"), (", ", ": "), (" ,\n", " : ")])
        return json.dumps(
            fields, separators=separators, ensure_ascii=rng.random() < 0.5
        ).encode()

    payloads = [
        (seconds, serialize(fields)) for seconds, fields in _generate_events(rng)
    ]
    for payload in EDGE_CASE_PAYLOADS:
        payloads.insert(rng.randrange(len(payloads)), (-DAY_S, payload))
    batch_boundaries = sorted(rng.sample(range(len(payloads)), 5))
    rows, arrival_s = [], -DAY_S
    for offset, (seconds, payload) in enumerate(payloads):
        arrival_s = max(arrival_s, round(seconds))
        delivery_no = 3 * sum(boundary <= offset for boundary in batch_boundaries) - 2
        rows.append((offset % 3, offset, at(arrival_s), payload, delivery_no))
    return rows


def _generate_clock_skewed_messages(rng: random.Random) -> list[tuple]:
    """Generate five-second batches with some timestamps skewed to the allowed limit or by years."""
    skews = [0, -3.5, 30, 30.000001, -30, -30.000001, 41, 90, -60 * 365 * DAY_S]
    rows, arrival_s = [], -200.0
    for offset in range(1500):
        arrival_s += (
            0.01 if 600 < offset < 1000 else rng.choices([0, 0.5, 17], [10, 10, 1])[0]
        )
        seconds = arrival_s + rng.choices(skews, [200, 40, 2, 2, 2, 2, 2, 1, 1])[0]
        seconds = 10**9 if offset in (1400, 1401, 1450) else seconds
        fields = event(seconds, url=rng.choice(URLS[:13]))
        payload = (
            rng.choice(EDGE_CASE_PAYLOADS)
            if rng.random() < 0.05
            else json.dumps(fields).encode()
        )
        rows.append((offset % 3, offset, at(arrival_s), payload, int(arrival_s // 5)))
    return rows


def _metrics(rng: random.Random) -> list[tuple]:
    counts = [
        "7",
        "12.7",
        "-3.9",
        "300",
        "301",
        "500",
        "501",
        "0900",
        "abc",
        "1e3",
        " 5",
        "",
        None,
    ]
    rows = []
    for run_id in (0, 1, 2, 3, 77):
        latest_end_s = -40
        for batch_id in _generate_sparse_ids(rng, 60):
            latest_end_s += rng.choices([0, 2, 4, DAY_S - 2, DAY_S], [3, 6, 6, 1, 1])[0]
            for _ in range(rng.randrange(4)):
                end_s = latest_end_s - 2 * rng.randrange(5)
                window_start = rng.choice(
                    [str(at(end_s - 10))] * 8 + [str(at(end_s - 8)), None]
                )
                window_end = rng.choice(
                    [str(at(end_s))] * 8 + [at(end_s).isoformat(), "junk", None]
                )
                row = (run_id, batch_id, window_start, window_end, rng.choice(counts))
                rows += [row] * rng.choice([1, 1, 2])
    return rng.sample(rows, len(rows))


def _generate_reports(rng: random.Random) -> list[tuple]:
    intervals = [(at(5), at(4)), (at(5), None), (at(DAY_S - 9), datetime(9999, 12, 31))]
    for _ in range(25):
        start = rng.choice([-30, 20, 3400, 4990, 60_000]) + rng.randrange(80) / 2
        intervals.append((at(start), at(start + rng.choice([0, 0.5, 2, 64, 2100]))))
    return [
        (report_id, rng.choice(["flood", None]), *interval)
        for report_id, interval in enumerate(intervals)
    ]
