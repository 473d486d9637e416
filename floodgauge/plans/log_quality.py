"""Data quality checks for raw logs: rejected lines, ignored fields and duplicate files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    isnotnull,
    last,
    max_by,
    min_by,
    sha2,
    substring,
    when,
    xxhash64,
)

from floodgauge.functions.numbers import widen_to_decimal
from floodgauge.operators.groups import with_group_totals
from floodgauge.operators.logs import inspect_lines, parse_combined_log
from floodgauge.operators.ordered import order_by_number, number_rows
from floodgauge.operators.projection import with_column_once
from floodgauge.plans.inputs import load_lines
from floodgauge.sources.scratch import materialize, create_result_dir
from floodgauge.sources.tables import load_table, overwrite_table

_DIGEST_PARTS = 4
_DIGITS_PER_PART = 15


def file_statistics(lines: DataFrame) -> DataFrame:
    """Return each log file's time range and total, valid, rejected and out-of-order line counts.

    Out-of-order timestamps are counted within blocks of lines and then across block boundaries,
    so that a large file is distributed over many tasks.
    """
    *_, block, line_no = order_by_number("line_no")
    block_window = Window.partitionBy("log_file", "block").orderBy(line_no)
    previous_time = last("event_time", ignorenulls=True).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    block_stats = (
        inspect_lines(lines)
        .withColumns({"block": block, "well_shaped": col("ip").isNotNull()})
        .withColumn("steps_back", col("event_time") < previous_time)
        .groupBy("log_file", "block")
        .agg(
            count("*").alias("lines_read"),
            count_if("well_shaped").alias("well_shaped"),
            count("event_time").alias("lines_valid"),
            count_if("steps_back").alias("steps_back"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            min_by("event_time", when(isnotnull("event_time"), line_no)).alias(
                "opening"
            ),
            max_by("event_time", when(isnotnull("event_time"), line_no)).alias(
                "closing"
            ),
        )
    )
    previous_block_end = last("closing", ignorenulls=True).over(
        Window.partitionBy("log_file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        block_stats.withColumn("opens_earlier", col("opening") < previous_block_end)
        .groupBy("log_file")
        .agg(
            F.sum("lines_read").alias("lines_read"),
            F.sum("lines_valid").alias("lines_valid"),
            (F.sum("lines_read") - F.sum("well_shaped")).alias("bad_shape"),
            (F.sum("well_shaped") - F.sum("lines_valid")).alias("bad_time"),
            (F.sum("steps_back") + count_if("opens_earlier")).alias("out_of_order"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the lines that preprocessing rejects and the reason for each."""
    reason = (
        when(col("raw_line").rlike(r"^[ \t]*\z"), "blank")
        .when(col("ip").isNull(), "bad_shape")
        .otherwise("bad_time")
    )
    rejected = inspect_lines(lines).filter(col("event_time").isNull())
    return overwrite_table(
        rejected.select(*lines.columns, reason.alias("reason")), path
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Map each log file to the first file, by name, with identical content.

    An order-independent checksum rules out most files without shuffling their lines. Only files
    with matching checksums have their lines numbered, and are then compared by summing the SHA-256
    hashes of each line combined with its line number.
    """
    checksums = materialize(
        lines.groupBy("log_file").agg(
            count("*").alias("line_count"),
            bit_xor(xxhash64("raw_line")).alias("checksum"),
        )
    )
    match_counts = with_group_totals(
        checksums, ["line_count", "checksum"], count("*").alias("alike")
    )
    candidates = materialize(match_counts.filter(col("alike") > 1).select("log_file"))
    digests = materialize(
        _content_digests(lines.join(candidates, "log_file", "left_semi"))
    )
    originals = with_group_totals(
        digests, ["digest"], F.min("log_file").alias("original_file")
    )
    original_file = coalesce("original_file", "log_file")
    return checksums.join(originals, "log_file", "left").select(
        "log_file",
        "line_count",
        original_file.alias("original_file"),
        (original_file != col("log_file")).alias("is_copy"),
    )


def _content_digests(lines: DataFrame) -> DataFrame:
    numbered_lines = number_rows(
        lines, order_by_number("line_no"), "place", ["log_file"]
    )
    line_digest = sha2(concat_ws(":", "place", "raw_line"), 256)
    digest_parts = [
        conv(substring("digest", 1 + part * _DIGITS_PER_PART, _DIGITS_PER_PART), 16, 10)
        for part in range(_DIGEST_PARTS)
    ]
    return (
        with_column_once(numbered_lines, "digest", line_digest)
        .groupBy("log_file")
        .agg(
            array(*[F.sum(widen_to_decimal(part)) for part in digest_parts]).alias(
                "digest"
            )
        )
    )


def log_parse_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, valid, rejected and out-of-order line counts for each log file."""
    return file_statistics(load_lines(spark, data_dir))


def log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return rejected log lines so that dropped traffic can be inspected."""
    return quarantine_lines(load_lines(spark, data_dir), create_result_dir(spark).path)


def log_full_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log, keeping data the strict parser drops, such as IPv6 clients and user agents."""
    return parse_combined_log(load_lines(spark, data_dir)).select(
        "line_no",
        "client",
        "user_name",
        "event_time",
        "method",
        "url",
        "http_version",
        "status",
        "size_bytes",
        "referrer",
        "agent",
    )


def resent_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag log files that were resent under a different name and would be double-counted."""
    return find_duplicate_files(load_table(spark, data_dir, "access_lines"))
