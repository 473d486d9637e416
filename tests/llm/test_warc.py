"""Test lossless WARC round trips and capture assembly from third-party crawler records."""

from __future__ import annotations

import gzip
import itertools
import random
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, spark_partition_id, when

from floodgauge.llm.frames import stored
from floodgauge.llm.warc import (
    flatten_captures,
    assemble_captures,
    read_records,
    write_archives,
)
from floodgauge.llm.warc_records import format_record, parse_records
from floodgauge.session import session_settings
from tests.llm.builders import make_df, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 6, 12, tzinfo=UTC)


def round_trip(spark, output_dir, pages, **options):
    df = with_conflicting_columns(
        make_df(spark, pages, PAGE_SCHEMA), "payload", "content", "original"
    )
    write_archives(df, str(output_dir), NOON, **options)
    captures = stored(assemble_captures(stored(read_records(spark, str(output_dir)))))
    return flatten_captures(captures).collect()


def record(warc_type: str, record_id: str, *concurrent_to: str) -> bytes:
    """Build a synthetic, uncompressed WARC record."""
    links = "".join(
        f"warc-concurrent-to: {linked_id}\r\n" for linked_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: {record_id}\r\n{links}Content-Length: 1"
    return f"{header}\r\n\r\nx\r\n\r\n".encode()


def test_round_trip_preserves_payloads(spark, tmp_path):
    nested_record = f"\r\n\r\n{record('response', '<inner>').decode()}\0é"
    large_html = "<p>" * 6_000_000
    pages = [(1, "http://a/", "same")] * 2 + [(9, None, "same"), (None, "x", "same")]
    pages += [(3, "http://a/é b\r\nWARC-Type: x", None), (2, "y", "")]
    pages += [(4, "z", nested_record), (5, "h", large_html)]
    rows = round_trip(spark, tmp_path / "out", pages)
    assert Counter(
        (r.page_id, r.url, r.record_type, r.refers_to, r.payload) for r in rows
    ) == {
        (1, "http://a/", "revisit", 9, b"same"): 2,
        (9, "about:blank", "response", None, b"same"): 1,
        (None, "x", "revisit", 9, b"same"): 1,
        (3, "http://a/%C3%A9%20b%0D%0AWARC-Type:%20x", "response", None, b""): 1,
        (2, "y", "revisit", 3, b""): 1,
        (4, "z", "response", None, nested_record.encode()): 1,
        (5, "h", "response", None, large_html.encode()): 1,
    }
    assert all(row.payload_bytes == len(row.payload) for row in rows)
    assert {r.payload_digest for r in rows if not r.payload} == {
        "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    }


def test_files_are_split_by_size_with_one_gzip_member_per_record(spark, tmp_path):
    pages = [
        (n, "http://a/b?c#d", random.Random(n).randbytes(300_000).hex())
        for n in range(16)
    ]
    pages += [(20, "small", "tiny"), (21, "small", "tiny")]
    rows = round_trip(spark, tmp_path / "out", pages, min_revisit_bytes=5, file_mb=1)
    assert [row.record_type for row in rows] == ["response"] * 18
    files = list((tmp_path / "out").glob("part-*.warc.gz"))
    members = []
    for remaining in (file.read_bytes() for file in files):
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(files) > 2
    assert [len(list(parse_records(member))) for member in members] == [1] * 54
    assert (
        sum(b"GET /b?c HTTP/1.1\r\nHost: a\r\n" in member for member in members) == 16
    )


def test_records_are_joined_in_either_direction_and_across_files(spark, tmp_path):
    first = [record("warcinfo", "<i>"), record("request", "<q1>")]
    first += [record("metadata", "<m1>", "<gone>", "<r1>")] * 2
    first += [record("metadata", "<m2>", "<q2>"), record("request", "<q9>", "<r9>")]
    second = [
        record("response", "<r1>", "<q1>"),
        record("request", "<q2>", "<r3>", "<r2>"),
    ]
    second += [record("revisit", "<r2>"), record("resource", "<r3>")]
    (tmp_path / "first.warc").write_bytes(b"".join(first))
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(b"".join(second)))
    captures = assemble_captures(stored(read_records(spark, str(tmp_path))))
    id_cols = [f"{field}.record_id" for field in ("response", "requests", "metadata")]
    assert sorted(captures.select("capture_id", *id_cols).collect()) == [
        ("<q9>", None, ["<q9>"], []),
        ("<r1>", "<r1>", ["<q1>"], ["<m1>"]),
        ("<r2>", "<r2>", ["<q2>"], ["<m2>"]),
        ("<r3>", "<r3>", [], []),
    ]


def test_skewed_revisits_are_distributed_across_partitions(spark, tmp_path):
    id_str = col("id").cast("string")
    html = when(col("id") % 4 == 0, id_str).otherwise("same")
    pages = spark.range(8000, numPartitions=16).select(
        col("id").alias("page_id"), id_str, html
    )
    write_archives(pages.toDF("page_id", "url", "html"), str(tmp_path / "out"), NOON)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with session_settings(spark, skew_join_conf):
        captures = stored(
            assemble_captures(stored(read_records(spark, str(tmp_path / "out"))))
        )
        rows = (
            flatten_captures(captures)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    rows_per_partition = Counter(row.task for row in rows if row.refers_to == 7999)
    assert (
        rows_per_partition.total() == 5999 and max(rows_per_partition.values()) < 2000
    )


def test_oversized_capture_is_split_across_rows(spark, tmp_path):
    # Synthetic records.
    headers = {"WARC-Type": "metadata", "WARC-Concurrent-To": "<r>"}
    headers |= {"WARC-Record-ID": "<m>", "Content-Type": "application/warc-fields"}
    ids = [f"<q{i}>" for i in range(400)]
    records = [record("request", record_id, "<r>") for record_id in ids] * 2
    records += [
        record("response", "<r>"),
        gzip.decompress(format_record(headers, b"page-id: 7")),
    ]
    (tmp_path / "crowd.warc").write_bytes(b"".join(records))
    captures = assemble_captures(
        stored(read_records(spark, str(tmp_path))), row_members=10
    )
    rows = captures.collect()
    assert sorted(
        request.record_id for row in rows for request in row.requests
    ) == sorted(ids)
    assert {row.capture_id for row in rows} == {"<r>"}
    assert max(len(row.requests) for row in rows) < 30
    assert [(row.part, row.metadata) for row in rows if row.response] == [(0, [])]
    assert [page.page_id for page in flatten_captures(captures).collect()] == [7]


def test_empty_input_returns_no_captures(spark, tmp_path):
    assert round_trip(spark, tmp_path / "out", []) == []


def test_unbounded_stream_is_parsed_incrementally():
    byte_stream = (bytes([byte]) for byte in itertools.cycle(record("resource", "<r>")))
    first_records = itertools.islice(parse_records(byte_stream), 3)
    assert [(parsed.record_id, parsed.payload) for parsed in first_records] == [
        ("<r>", b"x")
    ] * 3


def test_streamed_and_whole_file_reads_return_same_records(spark, tmp_path):
    # Synthetic payloads: random bytes, and bytes that look like the start of a record.
    payloads = [
        random.Random(0).randbytes(300_000),
        b"\r\nWARC/" * 3,
        b"",
        b"WARC/1.1\r\n\xff\r",
    ]
    gzipped = b"".join(
        format_record({"WARC-Type": "resource"}, payload) for payload in payloads
    )
    files = {
        "a b.warc.gz": gzipped,
        "b.warc.gz": gzipped,
        "packed": gzipped,
        "packed.tgz": gzipped,
    }
    files["plain.warc"] = gzip.decompress(gzipped)
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with session_settings(spark, small_partition_conf):
        rows = (
            read_records(spark, str(tmp_path)).orderBy("archive", "record_no").collect()
        )
    assert [row.payload for row in rows] == payloads * len(files)


def test_truncated_streamed_archive_raises(spark, tmp_path):
    # Synthetic archives, deliberately corrupted.
    gzipped = format_record({"WARC-Type": "resource"}, random.Random(0).randbytes(1000))
    (tmp_path / "record.warc.gz").write_bytes(
        gzip.compress(gzip.decompress(gzipped)[:-5])
    )
    (tmp_path / "member.warc.gz").write_bytes(gzipped + gzipped[:500])
    with pytest.raises(PythonException, match="damaged archive .*record.warc.gz"):
        read_records(spark, str(tmp_path / "record.warc.gz")).collect()
    with pytest.raises(Exception, match="member.warc.gz"):
        read_records(spark, str(tmp_path / "member.warc.gz")).collect()


def test_corrupt_records_raise_value_error():
    # Synthetic records, deliberately corrupted.
    valid = gzip.decompress(format_record({"WARC-Type": "resource"}, b"0123456789"))
    for corrupt in (
        valid[:-8],
        b"junk\r\n" + valid,
        valid.replace(b"Content-Length", b"Size"),
    ):
        with pytest.raises(ValueError):
            list(parse_records(corrupt))
