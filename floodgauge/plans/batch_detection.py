"""Batch detection of anomalous windows in an event file or directly from raw logs."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from floodgauge.functions.numbers import zero_if_null
from floodgauge.functions.requests import is_counted_request
from floodgauge.functions.times import epoch_micros, try_parse_timestamp
from floodgauge.operators.events import counted_requests, union_events
from floodgauge.operators.replay import generate_burst
from floodgauge.operators.windows import (
    group_by_slot,
    first_windows,
    sliding_counts,
    threshold_anomalies,
    window_counts,
    with_window_end,
)
from floodgauge.plans.preprocessing import preprocess
from floodgauge.profiles import THRESHOLD
from floodgauge.schemas import EVENT_FIELDS
from floodgauge.sources.scratch import materialize, working_folder
from floodgauge.sources.tables import load_table
from floodgauge.sources.text_files import export_log, scan_jsonl, sink_jsonl


@dataclass(frozen=True)
class PlantedBurst:
    """A known attack injected into the events to verify that the report detects it."""

    at: datetime = datetime(2019, 1, 22, 3, 56, 50)
    size: int = 500
    url: str = "/login-attack"

    def events(self, spark: SparkSession) -> DataFrame:
        """Generate the burst as ``size`` identical events."""
        return generate_burst(spark, epoch_micros(self.at), self.size, url=self.url)


def burst_report(
    spark: SparkSession,
    event_path: str,
    threshold: int = THRESHOLD,
    burst: PlantedBurst | None = PlantedBurst(),
    traffic_windows: int = 20,
) -> DataFrame:
    """Build a burst report from a JSON Lines event table, reading it once without modifying it.

    Section ``anomaly`` lists every window above the threshold and section ``traffic`` the earliest
    windows, both in time order. ``input_records`` counts the stored events, excluding the burst.
    """
    events = scan_jsonl(spark, event_path).withColumn("stored", lit(True))
    if burst is not None:
        events = union_events(events, burst.events(spark))
    event_time = when(
        is_counted_request(col("url")), try_parse_timestamp(col("timestamp_iso"))
    )
    slots = materialize(
        group_by_slot(events.withColumn("event_time", event_time)).agg(
            F.count("*").alias("request_count"), F.count("stored").alias("records")
        )
    )
    input_records = slots.agg(zero_if_null(F.sum("records"))).scalar()
    windows = with_window_end(
        window_counts(slots.filter(col("slot_start").isNotNull()))
    )
    anomalies = threshold_anomalies(windows, threshold).withColumn(
        "section", lit("anomaly")
    )
    traffic = first_windows(windows, traffic_windows).withColumn(
        "section", lit("traffic")
    )
    return (
        anomalies.unionByName(traffic)
        .select("section", *windows.columns, input_records.alias("input_records"))
        .orderBy("section", "window_start")
    )


def detect_in_logs(
    spark: SparkSession,
    log_path: str,
    event_path: str,
    threshold: int = THRESHOLD,
    keep_order: bool = True,
) -> DataFrame:
    """Preprocess raw logs, then return the anomalous windows in the written events.

    Every row includes the total and valid line counts. ``keep_order`` is passed to ``preprocess``
    and matters only to downstream readers of the event files; detection is order-independent.
    """
    line_counts = asdict(preprocess(spark, log_path, event_path, keep_order))
    windows = sliding_counts(counted_requests(scan_jsonl(spark, event_path)))
    totals = {name: lit(count).cast("bigint") for name, count in line_counts.items()}
    return threshold_anomalies(windows, threshold).withColumns(totals)


def batch_burst_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the burst report for the stored events with the default synthetic burst injected."""
    events = load_table(spark, data_dir, "request_events").select(*EVENT_FIELDS)
    with working_folder(spark) as work_dir:
        sink_jsonl(events, work_dir.path)
        return burst_report(spark, work_dir.path)


def log_to_burst_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomalous windows in the stored access log, without injecting a burst."""
    with working_folder(spark) as work_dir:
        log_dir = work_dir / "logs"
        event_dir = work_dir / "events"
        export_log(load_table(spark, data_dir, "access_lines"), log_dir.path)
        return materialize(
            detect_in_logs(spark, log_dir.path, event_dir.path, keep_order=False)
        )
