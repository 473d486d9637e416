"""Ground-truth labels from analyst attack reports and IP address verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    sequence,
    struct,
    timestamp_seconds,
)

from floodgauge.functions.times import (
    DAY_S,
    add_micros,
    add_seconds,
    floor_time,
    period_index,
)
from floodgauge.operators.ranges import SlotRanges
from floodgauge.operators.spans import join_within_spans, assign_island_ids
from floodgauge.profiles import SLOT_S, WINDOW_S


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Keep reports with valid time bounds and add ``first_window`` and ``last_window``.

    These are the start times of the first and last overlapping windows. A window overlaps a
    report if it starts at or before ``ended_at`` and ends after ``started_at``.
    """
    return reports.filter(col("ended_at") >= col("started_at")).withColumns(
        {
            "first_window": add_seconds(
                floor_time("started_at", SLOT_S), SLOT_S - WINDOW_S
            ),
            "last_window": floor_time("ended_at", SLOT_S),
        }
    )


def reported_ranges(reports: DataFrame) -> SlotRanges:
    """Return the range of overlapping window start times for each valid report."""
    return SlotRanges(filter_valid_reports(reports), "first_window", "last_window")


def label_windows(windows: DataFrame, report_ranges: SlotRanges) -> DataFrame:
    """Add ``label``: 1 if the window overlaps any valid report, otherwise 0."""
    flagged = report_ranges.mark(windows, "window_start", "label")
    return flagged.withColumn("label", col("label").cast("int"))


def report_spans(valid_reports: DataFrame, requests: DataFrame) -> DataFrame:
    """Split each report into ``[from_time, to_time)`` spans, one per ``day`` with traffic.

    Skipping days without traffic keeps an outlier end date from generating extra spans.
    """
    days = sequence(period_index("started_at", DAY_S), period_index("ended_at", DAY_S))
    active_days = requests.select(
        period_index("event_time", DAY_S).alias("day")
    ).distinct()
    day_start, day_end = (
        timestamp_seconds((col("day") + offset) * DAY_S) for offset in (0, 1)
    )
    return (
        valid_reports.withColumn("day", explode(days))
        .join(active_days, "day", "left_semi")
        .select(
            "report_id",
            "day",
            greatest("started_at", day_start).alias("from_time"),
            least(add_micros("ended_at", 1), day_end).alias("to_time"),
        )
    )


def label_requests(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``is_attack``: whether ``event_time`` falls within any valid report."""
    bounds = ("from_time", "to_time")
    merged_spans = (
        assign_island_ids(
            report_spans(filter_valid_reports(reports), requests), ["day"], *bounds
        )
        .groupBy("day", "piece_no")
        .agg(F.min("from_time").alias("from_time"), F.max("to_time").alias("to_time"))
        .select(*bounds)
    )
    joined = join_within_spans(
        requests, "event_time", merged_spans, *bounds, how="left"
    )
    return joined.withColumn("is_attack", col("from_time").isNotNull()).drop(*bounds)


def latest_ip_labels(labels: DataFrame) -> DataFrame:
    """Return each IP's latest conclusive verdict as ``label``; ties resolve to hostile (1)."""
    return (
        labels.filter(col("hostile").isin(0, 1))
        .groupBy("ip")
        .agg(F.max(struct("labelled_at", "hostile"))["hostile"].alias("label"))
    )
