"""Readers and writers for raw access logs and JSON Lines event files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from floodgauge.schemas import EVENT_SCHEMA
from floodgauge.session import configure_session
from floodgauge.sources.filesystem import Location

# By default, a file stream silently skips files modified more than a week before the latest file.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

# monotonically_increasing_id supports 2**33 rows per task, or this many blocks of 4,096 rows.
_BLOCKS_PER_TASK = 2**21


def scan_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read UTF-8 text files as ``raw_line`` plus the ``file_order_columns``."""
    input_path = Location(spark, path).require("text input")
    text_df = (
        configure_session(spark)
        .read.option("recursiveFileLookup", "true")
        .text(input_path)
    )
    return with_line_position(_with_file_metadata(text_df))


def stream_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Stream text files from a directory. Apply ``with_line_position`` to each micro-batch."""
    log_dir = Location(spark, path).require("log folder")
    reader = configure_session(spark).readStream.options(
        recursiveFileLookup="true", **NO_FILE_AGE_LIMIT_OPTIONS
    )
    return _with_file_metadata(reader.text(log_dir))


def with_line_position(lines: DataFrame) -> DataFrame:
    """Add ``position``, which increases within each file split. Call this before any shuffle."""
    return lines.withColumn("position", monotonically_increasing_id())


def file_order_columns() -> list[Column]:
    """Return the sort keys for scanned lines: file path, split offset and position in the split."""
    return [col("file_path"), col("split_start"), col("position")]


def line_block_columns() -> list[Column]:
    """Return ``file_order_columns`` with 4,096-line blocks instead of splits, to reduce hash skew.

    Block numbers increase within a file, and fit in a bigint for files of up to 4 TiB each.
    """
    file_path, split_start, position = file_order_columns()
    block_in_task = shiftright(position, 12) % _BLOCKS_PER_TASK
    return [file_path, split_start * _BLOCKS_PER_TASK + block_in_task, position]


def scan_jsonl(
    spark: SparkSession, path: str, schema: str | None = EVENT_SCHEMA
) -> DataFrame:
    """Read events from JSON Lines files. With ``schema=None``, an extra scan infers the schema."""
    return configure_session(spark).read.json(
        Location(spark, path).require("event input"), schema=schema
    )


def sink_jsonl(
    events: DataFrame,
    path: str,
    compression: str | None = None,
    file_lines: int | None = None,
) -> None:
    """Write events as JSON Lines, keeping null fields and overwriting existing output.

    Gzip files are not splittable, so use ``file_lines`` to cap the number of lines per file.
    """
    output_path = Location(events.sparkSession, path).replaceable("json")
    writer = (
        events.write.option("maxRecordsPerFile", file_lines)
        if file_lines
        else events.write
    )
    writer.json(
        output_path, mode="overwrite", compression=compression, ignoreNullFields=False
    )


def export_log(lines: DataFrame, path: str, **partition_cols: Column) -> None:
    """Write log lines to text files whose paths sort in ``line_no`` order.

    Each entry in ``partition_cols`` adds a level of ``NAME=VALUE`` partition directories.
    Large logs are range-partitioned into sections to avoid writing through a single task.
    """
    partition_cols["section"] = format_string("%09d", spark_partition_id())
    (
        lines.repartitionByRange("line_no")
        .withColumns(partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "raw_line")
        .write.partitionBy(*partition_cols)
        .text(path)
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("value").alias("raw_line"),
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
    )
