"""Tests for raw log parsing and preprocessing, using synthetic valid and malformed lines."""

from __future__ import annotations

import gzip
import json
import random
import re
import time

import pytest

from floodgauge.operators.logs import inspect_lines, parse_combined_log
from floodgauge.plans import preprocessing
from floodgauge.plans.batch_detection import log_to_burst_report
from floodgauge.plans.log_quality import find_duplicate_files, quarantine_lines
from floodgauge.plans.preprocessing import LineCounts, preprocess
from floodgauge.session import session_settings
from tests.builders import make_df, log_line, collect_sorted_rows, write_tables

SAMPLE_LINES = [
    '10.0.0.1 - - [22/Jan/2019:03:56:14 +0330] "GET /a HTTP/1.1" 200 10 "-" "ua" "-"',
    '10.0.0.2 - - [22/Jan/2019:03:56:17 +0330] "GET /b.png HTTP/1.0" 200 10',
    '10.0.0.3 - - [22/Jan/2019:03:56:15 +0000] "POST /c d HTTP/1.1" 401 0',
    '10.0.0.4 - - [22/Jan/2019:03:56:18 +0330] "GET /d HTTP/1.1" 304 -',
    '10.0.0.5 - - [22/Jan/2019:03:56:18 +0330] "GET /e HTTP/2.0" 200 10',
    '10.0.0.6 - user1 [22/Jan/2019:03:56:18 +0330] "GET /f HTTP/1.1" 200 10',
    '2001:db8::1 - - [22/Jan/2019:03:56:18 +0330] "GET /g HTTP/1.1" 200 10',
    '10.0.0.8 - - [31/Feb/2019:03:56:19 +0330] "GET /h HTTP/1.1" 200 10',
    'proxy: 999.0.0.9 - - [22/jan/2019:3:56:20] "GET /i.jpg?w=1 HTTP/1.1" 200 10',
    "not a log line",
]


def read_written_events(output_dir) -> list[dict]:
    """Read the output events without Spark, ordered by file name and then by line."""
    files = sorted(output_dir.glob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def make_access_lines_df(spark, **files: list[str]):
    lines = [(name, line) for name, content in files.items() for line in content]
    return make_df(
        spark, "access_lines", [(3 * i, *line) for i, line in enumerate(lines)]
    )


def test_preprocess_keeps_valid_lines_and_computes_deltas_in_log_order(spark, tmp_path):
    (tmp_path / "access.log").write_text("\n".join(SAMPLE_LINES))
    counts = preprocess(spark, str(tmp_path / "access.log"), str(tmp_path / "events"))
    records = read_written_events(tmp_path / "events")
    assert counts == LineCounts(lines_read=10, lines_valid=4)
    assert [record["delta_t"] for record in records] == [0, 3, 0, 5]
    assert [record["url"] for record in records] == [
        "/a",
        "/b.png",
        "/c d",
        "/i.jpg?w=1",
    ]
    assert records[0] == {
        "event_no": 1,
        "ip": "10.0.0.1",
        "timestamp_iso": "2019-01-22T03:56:14",
        "original_time": "22/Jan/2019:03:56:14 +0330",
        "method": "GET",
        "url": "/a",
        "status": 200,
        "delta_t": 0.0,
    }


def test_preserves_line_order_across_splits_directories_and_compression(
    spark, tmp_path
):
    lines = [log_line(2 * i, f"/{i}") + "\r\n" for i in range(900)]
    (tmp_path / "logs" / "b").mkdir(parents=True)
    (tmp_path / "logs" / "a.log").write_text("".join(lines[:40]))
    (tmp_path / "logs" / "b" / "long.log").write_text("".join(lines[40:800]))
    (tmp_path / "logs" / "c.log.gz").write_bytes(
        gzip.compress("".join(lines[800:]).encode())
    )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "4000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, small_partition_conf):
        preprocess(spark, str(tmp_path / "logs"), str(tmp_path / "events"))
    records = read_written_events(tmp_path / "events")
    assert [record["url"] for record in records] == [f"/{i}" for i in range(900)]
    assert [record["delta_t"] for record in records] == [0] + [2] * 899


def test_unordered_output_has_same_events_and_repartitions_large_file(spark, tmp_path):
    lines = [log_line(i * 7 % 50, f"/{i}") + "\n" for i in range(80_000)]
    lines[20_000:30_000] = ["\n"] * 10_000
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    (log_dir / "a.log").write_text("".join(lines[:40]))
    (log_dir / "b.log").write_text("".join(lines[40:15_000]))
    (log_dir / "c.log.gz").write_bytes(gzip.compress("".join(lines[15_000:]).encode()))
    (log_dir / "d.log").write_text("".join(lines[:90]))
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "400000",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    ordered_dir = tmp_path / "ordered"
    unordered_dir = tmp_path / "unordered"
    with session_settings(spark, small_partition_conf):
        counts = preprocess(spark, str(log_dir), str(ordered_dir))
        assert (
            preprocess(spark, str(log_dir), str(unordered_dir), keep_order=False)
            == counts
        )
    records = sorted(
        read_written_events(unordered_dir), key=lambda record: record["event_no"]
    )
    assert records == read_written_events(ordered_dir)
    max_file_rows = max(
        file.read_text().count("\n") for file in unordered_dir.glob("part-*")
    )
    assert max_file_rows < len(records) / 2


def test_burst_report_avoids_range_partitioning(spark, tmp_path, monkeypatch):
    plans = []
    original_sink = preprocessing.sink_jsonl

    def spy_sink(events, path):
        plans.append(events._jdf.queryExecution().executedPlan().toString())
        original_sink(events, path)

    monkeypatch.setattr(preprocessing, "sink_jsonl", spy_sink)
    log_to_burst_report(
        spark, write_tables(tmp_path, access_lines=[(1, "a.log", log_line(0))])
    )
    (plan,) = plans
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize("copies", [0, 301])
def test_burst_report_counts_duplicate_empty_and_null_lines(spark, tmp_path, copies):
    lines = [log_line(8), log_line(8, "/a.png"), "", None] * copies
    data_dir = write_tables(tmp_path, access_lines=[(1, None, line) for line in lines])
    burst = [(start, start + 10, 301, 1204, 602) for start in range(0, 10, 2)]
    assert collect_sorted_rows(log_to_burst_report(spark, data_dir)) == (
        burst if copies else []
    )


def test_rerun_overwrites_previous_events(spark, tmp_path):
    for count in (5, 2):
        (tmp_path / "access.log").write_text("\n".join(map(log_line, range(count))))
        preprocess(spark, str(tmp_path / "access.log"), str(tmp_path / "events"))
    assert len(read_written_events(tmp_path / "events")) == 2


def test_missing_logs_raise_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere.log"):
        preprocess(spark, str(tmp_path / "nowhere.log"), str(tmp_path / "events"))


@pytest.mark.parametrize("output", [".", "access.log"])
def test_input_is_never_overwritten(spark, tmp_path, output):
    (tmp_path / "access.log").write_text(SAMPLE_LINES[0])
    with pytest.raises(FileExistsError):
        preprocess(spark, str(tmp_path / "access.log"), str(tmp_path / output))
    assert (tmp_path / "access.log").read_text() == SAMPLE_LINES[0]


def test_parses_only_valid_timestamps(spark):
    expected = {
        "29/Feb/2020:23:59:59": True,
        "1/DEC/0001:0:0:0 anything": True,
        "29/Feb/2019:00:00:00": False,
        "22/Jan/2019:24:00:00": False,
        "22/Jan/2019:00:00:60": False,
        "22/Jan/0000:00:00:00": False,
        "22/anF/2019:00:00:00": False,
        "22/Jan/19:00:00:00": False,
        "0/Jan/2019:00:00:00": False,
        "22/Jan/2019:00:00:00+0100": False,
    }
    lines = [
        f'1.2.3.4 - - [{timestamp}] "GET / HTTP/1.1" 200 1' for timestamp in expected
    ]
    parsed = inspect_lines(make_access_lines_df(spark, log=lines))
    assert (
        dict(parsed.selectExpr("original_time", "event_time IS NOT NULL").collect())
        == expected
    )


def test_parser_matches_backtracking_reference_regex(spark):
    regex = re.compile(
        r'(\d+\.\d+\.\d+\.\d+) - - \[(.*?)\] "(\w+) (.*?) HTTP/1\.\d+" \d+ \d+'
    )
    parts = [
        "1.2.3.4 - - [",
        "5.",
        '] "GET ',
        '] "',
        "x",
        " ",
        ' HTTP/1.1" 200 7',
        'HTTP/1.0" 2 -',
    ]
    rng = random.Random(3)
    lines = ["".join(rng.choices(parts, k=14)) for _ in range(3000)]
    expected = [
        match.groups() if match else (None,) * 4 for match in map(regex.search, lines)
    ]
    columns = ("line_no", "ip", "original_time", "method", "url")
    actual = collect_sorted_rows(
        inspect_lines(make_access_lines_df(spark, log=lines)), *columns
    )
    assert [row[1:] for row in actual] == expected and len(set(expected)) > 300


def test_redos_lines_are_rejected_in_linear_time(spark):
    redos_line = log_line(0, '1.1.1.1 - - [] "a ' * 3700).replace(
        "HTTP/1.1", "HTTP/2.0"
    )
    lines = make_access_lines_df(spark, log=[redos_line] * 100).coalesce(1)
    start_time = time.monotonic()
    assert collect_sorted_rows(inspect_lines(lines), "ip") == [(None,)] * 100
    assert len(redos_line) > 2**16 and (time.monotonic() - start_time) / 100 < 0.1


def test_combined_log_parser_accepts_lines_rejected_by_strict_parser(spark):
    parsed = parse_combined_log(make_access_lines_df(spark, log=SAMPLE_LINES))
    columns = (
        "client",
        "user_name",
        "event_time",
        "http_version",
        "size_bytes",
        "agent",
    )
    assert collect_sorted_rows(
        parsed.filter("url IN ('/a', '/d', '/e', '/f', '/g', '/h')"), *columns
    ) == [
        ("10.0.0.1", None, 1574, "1.1", 10, "ua"),
        ("10.0.0.4", None, 1578, "1.1", None, None),
        ("10.0.0.5", None, 1578, "2.0", 10, None),
        ("10.0.0.6", "user1", 1578, "1.1", 10, None),
        ("10.0.0.8", None, None, "1.1", 10, None),
        ("2001:db8::1", None, 1578, "1.1", 10, None),
    ]


def test_rerun_overwrites_quarantine(spark, tmp_path):
    quarantine_lines(make_access_lines_df(spark, log=SAMPLE_LINES), str(tmp_path))
    quarantined = quarantine_lines(
        make_access_lines_df(spark, log=[" \t", *SAMPLE_LINES[6:9]]), str(tmp_path)
    )
    assert collect_sorted_rows(quarantined, "line_no", "reason") == [
        (0, "blank"),
        (3, "bad_shape"),
        (6, "bad_time"),
    ]


def test_duplicate_files_require_same_lines_in_same_order(spark):
    contents = {
        "a": "xyzz",
        "b": "yxzz",
        "c": "xyzz",
        "d": "xyww",
        "e": "yxzz",
        "f": "x",
    }
    lines_df = make_access_lines_df(
        spark, **{name: list(lines) for name, lines in contents.items()}
    )
    originals = dict(
        collect_sorted_rows(find_duplicate_files(lines_df), "log_file", "original_file")
    )
    assert originals == {"a": "a", "b": "b", "c": "a", "d": "d", "e": "b", "f": "f"}
