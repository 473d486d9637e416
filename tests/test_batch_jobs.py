"""Test batch detection, replay, the dashboard and the sequential backtests on worked examples."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import spark_partition_id

from floodgauge.catalog import get_expected_sql
from floodgauge.functions.times import epoch_micros
from floodgauge.operators.alerts import clean_metrics, resolve_alert_rules
from floodgauge.operators.events import filter_valid_time_events
from floodgauge.operators.networks import build_network_index
from floodgauge.operators.replay import plan_timeline, retime_events
from floodgauge.plans import rate_limit
from floodgauge.plans.baselines import (
    clip_thresholds,
    find_overloads,
    smooth_minutes,
    find_seasonal_anomalies,
)
from floodgauge.plans.batch_detection import burst_report
from floodgauge.plans.blocking import backtest_blocking
from floodgauge.plans.bursts import count_ips_to_block
from floodgauge.plans.campaigns import find_botnets
from floodgauge.plans.dashboard import (
    dashboard_alert_status,
    dashboard_series,
    status_cards,
)
from floodgauge.plans.inputs import load_requests
from floodgauge.plans.lateness import attribute_clock_skew
from floodgauge.plans.publishing import inject_burst, read_published_events, replay
from floodgauge.plans.rate_limit import (
    TokenBucket,
    rate_limit_backtest,
    simulate_rate_limit,
)
from floodgauge.plans.sessions import client_sessions, sessionise
from floodgauge.profiles import INITIAL
from floodgauge.session import session_settings
from floodgauge.sources.text_files import scan_jsonl
from floodgauge.sources.topics import FolderTopic
from tests.builders import (
    MIDNIGHT,
    at,
    event,
    make_df,
    make_message_rows,
    numbered,
    make_requests_df,
    collect_sorted_rows,
    write_tables,
)
from tests.comparison import SqlTables, assert_same_rows

BURST_AT = 3 * 3600 + 56 * 60 + 50


def write_event_file(folder, events) -> str:
    file = folder / "events.jsonl"
    file.write_text("".join(json.dumps(fields) + "\n" for fields in events))
    return str(file)


def test_injected_burst_appears_in_five_windows(spark, tmp_path):
    path = write_event_file(
        tmp_path, [event(BURST_AT - 1), event(BURST_AT, url="/a.png"), {}]
    )
    original_bytes = (tmp_path / "events.jsonl").read_bytes()
    anomalies = burst_report(spark, path).filter("section = 'anomaly'")
    assert collect_sorted_rows(
        anomalies, "window_start", "request_count", "input_records"
    ) == [
        *[(BURST_AT - offset, 501, 3) for offset in (8, 6, 4, 2)],
        (BURST_AT, 500, 3),
    ]
    assert (tmp_path / "events.jsonl").read_bytes() == original_bytes


def test_threshold_is_exclusive_and_report_is_sorted_by_window(spark, tmp_path):
    path = write_event_file(tmp_path, [event(100)] * 3 + [event(0)] * 2)
    report = burst_report(
        spark, path, threshold=2, burst=None, traffic_windows=6
    ).collect()
    assert [row.request_count for row in report] == [3] * 5 + [2] * 5 + [3]
    assert report == sorted(report)


def test_missing_event_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="event input not found"):
        burst_report(spark, str(tmp_path / "nowhere"))


def test_scan_jsonl_infers_schema(spark, tmp_path):
    inferred = scan_jsonl(
        spark, write_event_file(tmp_path, [event(0, edge="a")]), schema=None
    )
    assert {"status": "bigint", "edge": "string"}.items() <= dict(
        inferred.dtypes
    ).items()


def test_image_filter_is_case_sensitive_and_uses_full_url(spark):
    expected = ["", "/a.PNG", "/a.gif", "/a.jpeg", "/a.jpg?w=1", "/a.png "]
    events = [event(0, url=url) for url in [*expected, "/a.png", "/v?f=a.jpg", None]]
    assert [
        url for (url,) in collect_sorted_rows(make_requests_df(spark, events), "url")
    ] == expected


@pytest.mark.parametrize("with_numbers", [False, True])
def test_replay_halves_gaps_and_pauses_between_rounds(spark, tmp_path, with_numbers):
    events = [event(0, url=url, delta_t=gap) for url, gap in zip("abcd", (0, 3, 0, 5))]
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    path = write_event_file(
        tmp_path, numbered(events)[::-1] if with_numbers else events
    )
    timeline = replay(path, topic, MIDNIGHT, rounds=2)
    published = collect_sorted_rows(
        filter_valid_time_events(read_published_events(topic)), "event_time", "url"
    )
    assert published == list(zip([0, 1.5, 1.5, 4, 5, 6.5, 6.5, 9], "abcdabcd"))
    assert timeline.end_us == epoch_micros(at(9))


def test_invalid_gaps_become_zero_and_half_microseconds_round_up(spark):
    gaps = [None, -4.0, math.nan, math.inf, 0.000001, 0.000005]
    events = make_df(
        spark, "request_events", numbered(event(0, delta_t=gap) for gap in gaps)
    )
    retimed = retime_events(events, plan_timeline(events, MIDNIGHT))
    times = [
        text[17:]
        for _, text in collect_sorted_rows(retimed, "event_no", "timestamp_iso")
    ]
    assert times == ["00", "00", "00", "00", "00.000001", "00.000004"]


def test_odd_microsecond_gaps_round_up_when_halved(spark):
    gaps = [float(f"0.{micros:06}") for micros in range(1, 20_000, 2)]
    events = make_df(
        spark, "request_events", numbered(event(0, delta_t=gap) for gap in gaps)
    )
    assert plan_timeline(events, MIDNIGHT).round_us == sum(range(1, 10_001))


def test_replay_rejects_partially_numbered_events(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    path = write_event_file(tmp_path, [*numbered([event(0), event(1)])[::-1], event(2)])
    with pytest.raises(ValueError, match="1 of the 3 events"):
        replay(path, topic, MIDNIGHT)
    assert topic.read().isEmpty()


@pytest.mark.parametrize(
    ("start", "gap"), [(MIDNIGHT, 1e300), (datetime(9999, 12, 31), 172_800.0)]
)
def test_replay_timestamp_overflow_fails_before_publishing(spark, tmp_path, start, gap):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    with pytest.raises(ValueError, match="9999"):
        replay(
            write_event_file(tmp_path, numbered([event(0, delta_t=gap)] * 20)),
            topic,
            start,
        )
    assert topic.read().isEmpty()


def test_inject_burst_publishes_failed_logins(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    inject_burst(topic, MIDNIGHT, INITIAL)
    burst = filter_valid_time_events(read_published_events(topic))
    assert collect_sorted_rows(burst, "event_time", "method", "url", "status") == [
        (i / 10_000, "POST", "/api/login", 401) for i in range(1000)
    ]


def test_status_cards_apply_alert_rule_per_profile(spark):
    updates = [
        (0, 58, "300"),
        (0, 60, "40"),
        (1, 60, "301"),
        (1, 60, "301"),
        (1, 62, "20.7"),
    ]
    metric_rows = [
        (run_id, batch_id, None, str(at(end)), count)
        for run_id in (1, 2)
        for batch_id, end, count in [*updates, (1, 64, "8")]
    ]
    runs = [(1, "current", MIDNIGHT), (2, "initial", MIDNIGHT), (3, None, MIDNIGHT)]
    metrics = clean_metrics(make_df(spark, "window_metrics", metric_rows))
    assert collect_sorted_rows(
        status_cards(
            metrics, resolve_alert_rules(make_df(spark, "detector_runs", runs))
        )
    ) == [
        (1, "2019-01-22 00:01:04", 8, 20, -12, 301, 301, "alert"),
        (2, "2019-01-22 00:01:04", 8, 20, -12, 301, 301, "ok"),
        (3, None, None, None, None, None, 0, "waiting"),
    ]


def test_dashboard_reports_waiting_when_metrics_log_is_missing(spark, tmp_path):
    data_dir = write_tables(tmp_path, detector_runs=[(1, "current", MIDNIGHT)])
    (tmp_path / "window_metrics.parquet").unlink()
    assert dashboard_series(spark, data_dir).isEmpty()
    assert collect_sorted_rows(dashboard_alert_status(spark, data_dir), "state") == [
        ("waiting",)
    ]


@pytest.mark.parametrize("heavy_requests", [0, 120])
def test_splitting_skewed_ips_preserves_sessions(spark, awkward_dir, heavy_requests):
    sessions = sessionise(
        load_requests(spark, awkward_dir), heavy_requests=heavy_requests
    )
    assert_same_rows(
        sessions, SqlTables(awkward_dir).table(get_expected_sql(client_sessions))
    )


def reference_rate_limit(
    arrivals: dict[str, list[int]], bucket: TokenBucket
) -> list[tuple]:
    """Simulate a token bucket per IP, given arrival times in microseconds from midnight."""
    results = []
    for ip, times in sorted(arrivals.items()):
        tokens = Fraction(bucket.capacity)
        prev_time = times[0]
        rejected = []
        for time in times:
            tokens = min(
                bucket.capacity, tokens + Fraction(time - prev_time, bucket.token_us)
            )
            prev_time = time
            if tokens >= 1:
                tokens -= 1
            else:
                rejected.append(time / 1e6)
        results.append((ip, len(times), len(rejected), min(rejected, default=None)))
    return results


@pytest.mark.parametrize(
    "bucket", [TokenBucket(), TokenBucket(capacity=1, token_us=300_001)]
)
@pytest.mark.parametrize("block_tokens", [2**14, 64])
def test_rate_limit_matches_sequential_token_bucket(spark, bucket, block_tokens):
    rng, arrivals = random.Random(11), {}
    for client in range(40):
        interval_us = rng.choice([20_000, 150_000, 200_000, 260_000])
        time_us, times = -rng.randrange(40 * 10**6), []
        for _ in range(rng.choice([1, 25, 300])):
            gaps = [
                0,
                interval_us,
                rng.randrange(2 * interval_us),
                3_999_999,
                4_000_000,
                4_300_000,
            ]
            time_us += rng.choices(gaps, [20, 20, 60, 1, 1, 1])[0]
            times += [time_us] * rng.choices([1, 24], [99, 1])[0]
        arrivals[f"10.0.0.{client}"] = times
    events = [
        event(time / 1e6, ip=ip) for ip, times in arrivals.items() for time in times
    ]
    actual = simulate_rate_limit(
        make_requests_df(spark, [*events, event(0, ip=None)]), bucket, block_tokens
    )
    assert collect_sorted_rows(actual) == reference_rate_limit(arrivals, bucket)


def test_rate_limit_on_continuous_traffic_runs_in_parallel_in_few_passes(
    spark, monkeypatch
):
    bucket = TokenBucket(token_us=10**7)
    rng = random.Random(5)
    intervals_us = {"over": 6_100_000, "under": 10_400_000, "level": 10_000_000}
    arrivals = {
        ip: [3] * 14
        + [i * interval_us + rng.randrange(interval_us) for i in range(1, 30_000)]
        for ip, interval_us in intervals_us.items()
    }
    original_fn = rate_limit._followed
    partition_counts = []

    def record_partition_count(blocks, bucket):
        partition_counts.append(blocks.select(spark_partition_id()).distinct().count())
        return original_fn(blocks, bucket)

    monkeypatch.setattr(rate_limit, "_followed", record_partition_count)
    rows = [(ip, at(time / 1e6)) for ip, times in arrivals.items() for time in times]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = simulate_rate_limit(
            make_df(spark, "ip string, event_time timestamp", rows), bucket, 256
        )
    assert collect_sorted_rows(actual) == reference_rate_limit(arrivals, bucket)
    assert partition_counts[0] > 1 and len(partition_counts) <= 5


def test_blocking_drops_all_requests_from_next_trigger(spark):
    events = [event(time) for time in (0, 1, 5, 9.5, 10)] + [event(12, url="/a.png")]
    events += [event(13, url=None), event(12, ip=None), *[event(0, ip="10.9.0.1")] * 3]
    reports = [(1, None, at(9.5), at(12)), (2, None, at(10), at(11))]
    actual = backtest_blocking(
        make_df(spark, "request_events", numbered(events)),
        make_df(spark, "attack_reports", reports),
        build_network_index(
            make_df(spark, "network_blocks", [(1, "10.9.0.0/16", "office", True)])
        ),
        limit=2,
    )
    assert collect_sorted_rows(actual) == [("10.0.0.1", 5, 10, 2, 1, 1, 3, 4, 7)]


def test_only_additional_late_drops_are_attributed_to_clock_skew(spark):
    # The watermark is 4 instead of -30. This drops the event at 0s from two windows, -33s from
    # three beyond the two it would miss anyway, -8s from all five, and -99s from no extra ones.
    batches = [[34, 34, 0], [-8], [0, -33, -8, -99], [500]]
    messages = make_message_rows(*[map(event, times) for times in batches])
    attribution = attribute_clock_skew(make_df(spark, "topic_messages", messages))
    assert collect_sorted_rows(attribution) == [(0, 0, 34, 34_000_000, 3, 1, 10)]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_rate_limit_on_stored_events(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    arrivals = SqlTables(data_dir).rows(f"""
        SELECT ip, list_sort(list(epoch_us(event_time) - {epoch_micros(MIDNIGHT)}))
        FROM counted_requests WHERE ip IS NOT NULL GROUP BY ip""")
    expected = reference_rate_limit(
        dict(arrivals), TokenBucket(capacity=20, token_us=200_000)
    )
    assert collect_sorted_rows(rate_limit_backtest(spark, data_dir)) == expected


@pytest.mark.parametrize("weight", [0.1, 0.9])
def test_smoothing_matches_sequential_ewma(spark, weight):
    rng = random.Random(2)
    counts = {
        minute: rng.randrange(1, 4)
        for minute in [*rng.sample(range(4000), 900), 20_000]
    }
    ewma, expected = counts[min(counts)], []
    for minute in range(min(counts), max(counts) + 1):
        if minute in counts:
            expected.append(ewma if ewma >= 1e-9 else 0)
        ewma = (1 - weight) * ewma + weight * counts.get(minute, 0)
    events = [
        event(60 * minute) for minute, count in counts.items() for _ in range(count)
    ]
    actual = collect_sorted_rows(
        smooth_minutes(make_requests_df(spark, events), weight)
    )
    assert [row[2] for row in actual] == pytest.approx(expected, rel=1e-10)


def test_overloads_match_sequential_backlog(spark):
    rng = random.Random(4)
    counts = [1, *rng.choices([0, 1, 7, 14, 30], [85, 6, 3, 3, 3], k=1500), 40]
    slot_capacity = 5 + 2 * sum(counts) // len(counts)
    backlog, runs = 0, []
    for slot, count in enumerate(counts, start=-700):
        was_idle = backlog == 0
        backlog = max(0, backlog + count - slot_capacity)
        if backlog and was_idle:
            runs.append({})
        if backlog:
            runs[-1][2 * slot] = backlog
    expected = [
        (
            min(run),
            max(run) + 2,
            min(time for time in run if run[time] > 20) + 2,
            max(run.values()),
        )
        for run in runs
        if max(run.values()) > 20
    ]
    events = [
        event(2 * slot) for slot, n in enumerate(counts, start=-700) for _ in range(n)
    ]
    assert (
        collect_sorted_rows(
            find_overloads(make_requests_df(spark, events), alarm_backlog=20)
        )
        == expected
    )


def test_empty_minutes_in_a_busy_hour_are_anomalies(spark):
    counts = dict.fromkeys(range(-7, 9), 40) | {
        -3: 0,
        -2: 9,
        -1: 10,
        0: 0,
        4: 71,
        5: 70,
    }
    events = [
        event(60 * minute) for minute, count in counts.items() for _ in range(count)
    ]
    assert collect_sorted_rows(
        find_seasonal_anomalies(make_requests_df(spark, events))
    ) == [
        (-180, 0, 40, 0, "low"),
        (-120, 9, 40, 0, "low"),
        (0, 0, 40, 0, "low"),
        (240, 71, 40, 0, "high"),
    ]


def test_ips_to_block_is_exact_when_ip_count_exceeds_threshold(spark):
    low_volume = [event(2 * (i % 3), ip=f"10.0.0.{i:02}") for i in range(30)]
    unblockable = [event(100, ip=None)] * 5 + [event(101, ip="a")]
    events = [*low_volume, *[event(0, ip="top")] * 9, event(0, ip=None), *unblockable]
    assert collect_sorted_rows(
        count_ips_to_block(make_requests_df(spark, events), threshold=4)
    ) == [
        (-8, 28, 36, 4),
        (92, 1, 1, 5),
    ]


def test_clipping_retains_count_equal_to_threshold(spark):
    counts = [1] * 16 + [2, 50, 5000]
    windows = [(at(2 * i), count) for i, count in enumerate(counts)]
    clipped = clip_thresholds(
        make_df(spark, "window_start timestamp, request_count bigint", windows)
    )
    assert collect_sorted_rows(clipped) == [
        (0, 19, 17, 2, pytest.approx(18 / 17), pytest.approx(2))
    ]


def test_botnet_grouping_is_transitive_and_excludes_trusted_and_low_volume_ips(spark):
    ips_per_burst = [["a", "b"], ["b", "c", "10.0.0.1"], ["c", "d"], ["10.0.0.1", "e"]]
    events = [
        event(100 * i, ip=ip) for i, ips in enumerate(ips_per_burst) for ip in ips * 3
    ]
    events += [event(300, ip="a")] * 2
    networks = build_network_index(
        make_df(spark, "network_blocks", [(1, "10.0.0.0/8", "office", True)])
    )
    botnets = find_botnets(make_requests_df(spark, events), networks, threshold=5)
    assert collect_sorted_rows(botnets) == [
        *[(ip, "a", 4, 3) for ip in "abcd"],
        ("e", "e", 1, 1),
    ]
