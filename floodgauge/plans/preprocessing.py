"""Preprocess raw access log files into a JSON-lines event table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from floodgauge.operators.logs import (
    to_event_records,
    inspect_lines,
    with_inter_arrival_times,
    line_counts,
)
from floodgauge.schemas import NUMBERED_EVENT_SCHEMA
from floodgauge.sources.filesystem import Location
from floodgauge.sources.scratch import materialize, create_result_dir, working_folder
from floodgauge.sources.tables import load_table
from floodgauge.sources.text_files import (
    line_block_columns,
    export_log,
    file_order_columns,
    scan_jsonl,
    scan_log_text,
    sink_jsonl,
)


@dataclass(frozen=True)
class LineCounts:
    """Counts of lines read and lines converted to events during preprocessing."""

    lines_read: int
    lines_valid: int


def preprocess(
    spark: SparkSession, log_path: str, event_path: str, keep_order: bool = True
) -> LineCounts:
    """Parse the log files under ``log_path`` into events, overwriting ``event_path``.

    Files are read in filename order as a single log. Malformed lines and lines with an invalid
    timestamp are dropped. Each event is assigned an ``event_no``. With ``keep_order``, the output
    files and their lines also preserve log order, at the cost of a sampling pass over all events.
    """
    order = file_order_columns() if keep_order else line_block_columns()
    lines = scan_log_text(spark, log_path)
    target = Location(spark, event_path).replaceable("json")
    with working_folder(spark) as folder:
        observation = Observation()
        parsed_lines = inspect_lines(lines).observe(observation, *line_counts())
        valid_lines = parsed_lines.filter(col("event_time").isNotNull()).drop(
            "raw_line", "size_text"
        )
        events = with_inter_arrival_times(
            materialize(valid_lines, folder), order, keep_order=keep_order
        )
        sink_jsonl(to_event_records(events), target)
    return LineCounts(**observation.get)


def preprocess_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preprocessing on the stored access log and return the events that it wrote."""
    event_dir = create_result_dir(spark)
    with working_folder(spark) as folder:
        log_dir = folder / "logs"
        export_log(load_table(spark, data_dir, "access_lines"), log_dir.path)
        preprocess(spark, log_dir.path, event_dir.path)
    return scan_jsonl(spark, event_dir.path, NUMBERED_EVENT_SCHEMA)
