"""Standalone queries for each step of the batch pipeline and the dashboard.

Use these to inspect intermediate results when debugging a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from floodgauge.operators import alerts, events, logs, messages, replay, windows
from floodgauge.operators.ordered import order_by_number, number_rows
from floodgauge.plans.inputs import (
    load_lines,
    load_messages,
    load_metrics,
    load_requests,
)
from floodgauge.plans.publishing import DRILL_START, read_published_events
from floodgauge.profiles import CURRENT
from floodgauge.schemas import EVENT_FIELDS, NUMBERED_EVENT_SCHEMA
from floodgauge.sources import text_files
from floodgauge.sources.metrics_log import MetricsLog
from floodgauge.sources.scratch import materialize, create_result_dir, working_folder
from floodgauge.sources.tables import load_table
from floodgauge.sources.topics import FolderTopic


def scanned_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines that preprocessing reads from text files, numbered in read order."""
    with working_folder(spark) as folder:
        log_path = (folder / "logs").path
        text_files.export_log(load_table(spark, data_dir, "access_lines"), log_path)
        lines = materialize(text_files.scan_log_text(spark, log_path))
    return number_rows(lines, text_files.file_order_columns(), "read_no").select(
        "read_no", "raw_line"
    )


def well_shaped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed fields of lines that match the strict log format."""
    return logs.parse_access_log(load_lines(spark, data_dir)).select(
        "line_no", "ip", "original_time", "method", "url", "status", "size_text"
    )


def log_line_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed timestamps of lines with a valid timestamp."""
    valid_lines = logs.valid_lines(load_lines(spark, data_dir))
    return valid_lines.select("line_no", "original_time", "event_time")


def log_line_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inter-arrival times of consecutive valid lines, in seconds."""
    return _numbered_lines(spark, data_dir).select(
        "line_no", "event_no", "event_time", "delta_t"
    )


def log_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event records built from valid lines, before they are written."""
    return logs.to_event_records(_numbered_lines(spark, data_dir))


def log_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and valid line counts for the whole log."""
    return logs.parse_stats(logs.inspect_lines(load_lines(spark, data_dir)))


def written_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events as JSON lines and return the raw text."""
    return spark.read.text(_event_file(spark, data_dir)).toDF("json_line")


def reread_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events as JSON lines and read them back as batch detection does."""
    return text_files.scan_jsonl(
        spark, _event_file(spark, data_dir), NUMBERED_EVENT_SCHEMA
    )


def stored_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events before any are added or filtered out."""
    return events.record_count(_events(spark, data_dir))


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's timestamp string and its parsed value, which is null if parsing fails."""
    parsed_events = events.with_event_time(_events(spark, data_dir))
    return parsed_events.select("event_no", "timestamp_iso", "event_time")


def non_image_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that remain after filtering out image requests."""
    return events.filter_requests(_events(spark, data_dir))


def drill_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic burst at the start of each reported attack, for backtesting."""
    reports = load_table(spark, data_dir, "attack_reports")
    return replay.generate_bursts_at(
        reports, "started_at", CURRENT.burst_size, **replay.LOGIN_ATTACK
    )


def stored_and_live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored events with the topic's events, which have no ``event_no``."""
    live_events = messages.decode_json(load_messages(spark, data_dir))
    return events.union_events(
        _events(spark, data_dir), live_events.select(*EVENT_FIELDS)
    )


def window_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count for each non-empty sliding window."""
    return windows.sliding_counts(load_requests(spark, data_dir))


def anomalous_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows whose request count exceeds the threshold."""
    return windows.threshold_anomalies(window_request_counts(spark, data_dir))


def earliest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 windows."""
    return windows.first_windows(window_request_counts(spark, data_dir))


def flattened_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window counts with window bounds formatted as strings."""
    return windows.flatten_windows(window_request_counts(spark, data_dir))


def logged_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a metrics log seeded with the historical window counts as its first batch."""
    metrics_log = MetricsLog(spark, create_result_dir(spark).path)
    run = metrics_log.begin_run(CURRENT)
    metrics_log.append(run, flattened_windows(spark, data_dir), batch_id=0)
    return metrics_log.of_run(run).read()


def replay_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's new timestamps in a two-round replay at double speed."""
    stored_events = _events(spark, data_dir)
    retimed = replay.retime_events(
        stored_events, replay.plan_timeline(stored_events, DRILL_START, rounds=2)
    )
    return retimed.select("event_no", "round_no", "timestamp_iso")


def event_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's JSON message payload as a string."""
    encoded = messages.encode_json(_events(spark, data_dir), ["event_no"])
    return encoded.withColumn("payload", col("payload").cast("string"))


def republished_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the events unchanged to a topic and read them back."""
    topic = FolderTopic(spark, create_result_dir(spark).path)
    topic.publish(messages.encode_json(_events(spark, data_dir)))
    return read_published_events(topic)


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic message into its seven event fields."""
    decoded = messages.decode_json(load_messages(spark, data_dir))
    return decoded.select("partition_no", "offset_no", *EVENT_FIELDS)


def raw_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw metrics log, or an empty DataFrame if no detector has written one."""
    return load_table(spark, data_dir, "window_metrics", missing_ok=True)


def typed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics log with typed columns, dropping malformed rows."""
    return alerts.clean_metrics(raw_metrics(spark, data_dir))


def run_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest running total for each logged window."""
    return alerts.latest_per_window(load_metrics(spark, data_dir))


def newest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 40 most recent windows for each run."""
    return alerts.recent_windows(run_series(spark, data_dir))


def rolling_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-window rolling maximum for each recent window."""
    return alerts.recent_peak(newest_windows(spark, data_dir))


def run_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's latest count and its delta."""
    return alerts.latest_delta(newest_windows(spark, data_dir))


def run_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum count across each run's recent windows."""
    return alerts.series_peak(newest_windows(spark, data_dir), _runs(spark, data_dir))


def states_by_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's state under the current alert rule, regardless of its profile."""
    return alerts.alert_on_peak(newest_windows(spark, data_dir), _runs(spark, data_dir))


def states_by_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's state under the initial alert rule, regardless of its profile."""
    return alerts.alert_on_latest(
        newest_windows(spark, data_dir), _runs(spark, data_dir)
    )


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "request_events")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "detector_runs")


def _numbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_lines = materialize(
        logs.valid_lines(load_lines(spark, data_dir)).drop("raw_line")
    )
    return logs.with_inter_arrival_times(valid_lines, order_by_number("line_no"))


def _event_file(spark: SparkSession, data_dir: str) -> str:
    path = create_result_dir(spark).path
    text_files.sink_jsonl(_events(spark, data_dir), path, compression="lz4")
    return path
