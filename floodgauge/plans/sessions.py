"""Sessionisation: group each IP's requests into sessions separated by inactivity gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    get,
    lag,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from floodgauge.functions.requests import url_path
from floodgauge.functions.times import MINUTE_S, add_seconds, floor_time, micros_between
from floodgauge.operators.events import filter_known_clients
from floodgauge.operators.projection import explode_cases
from floodgauge.plans.inputs import load_requests
from floodgauge.sources.scratch import materialize

SESSION_GAP_S = 30 * MINUTE_S

_SESSION_KEYS = ["ip", "session_start"]


def sessionise(
    requests: DataFrame, gap_s: int = SESSION_GAP_S, heavy_requests: int = 50_000
) -> DataFrame:
    """Return each session's request and distinct path counts, entry and exit paths and median gap.

    Regular IPs are processed in a single shuffle. Skewed IPs with more than ``heavy_requests``
    requests, such as gateways, use an equivalent multi-stage aggregation that avoids sending all
    requests for an IP or session to a single task.
    """
    events = filter_known_clients(requests).select(
        "ip", "event_time", "event_no", url_path("url").alias("path")
    )
    skewed_ips = materialize(
        events.groupBy("ip").count().filter(col("count") > heavy_requests)
    )
    if skewed_ips.isEmpty():
        return _sessionise_regular_ips(events, gap_s)
    return _sessionise_regular_ips(
        events.join(skewed_ips, "ip", "left_anti"), gap_s
    ).unionByName(
        _sessionise_skewed_ips(events.join(skewed_ips, "ip", "left_semi"), gap_s)
    )


def _sessionise_regular_ips(events: DataFrame, gap_s: int) -> DataFrame:
    sorted_gaps = sort_array(
        collect_list(micros_between("previous_time", "event_time"))
    )
    return (
        _with_session_start(events, "event_time", "event_time", gap_s)
        .groupBy(*_SESSION_KEYS)
        .agg(
            F.max("event_time").alias("session_end"),
            count("*").alias("request_count"),
            size(collect_set("path")).cast("bigint").alias("path_count"),
            F.min(_ordered_path())["path"].alias("entry_path"),
            F.max(_ordered_path())["path"].alias("exit_path"),
            get(sorted_gaps, shiftright(size(sorted_gaps) - 1, 1)).alias(
                "median_gap_us"
            ),
        )
    )


def _sessionise_skewed_ips(events: DataFrame, gap_s: int) -> DataFrame:
    """Pre-aggregate by IP and minute to find session boundaries, then compute session metrics."""
    events = events.withColumn("period", floor_time("event_time", min(gap_s, MINUTE_S)))
    periods = events.groupBy("ip", "period").agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")
    )
    session_starts = materialize(
        _with_session_start(periods, "first_time", "last_time", gap_s).select(
            *_SESSION_KEYS, "period", "previous_time"
        )
    )
    session_stats = (
        events.join(session_starts, ["ip", "period"])
        .groupBy(*_SESSION_KEYS)
        .agg(
            F.max("event_time").alias("session_end"),
            count("*").alias("request_count"),
            count_distinct("path").alias("path_count"),
            F.min(_ordered_path())["path"].alias("entry_path"),
            F.max(_ordered_path())["path"].alias("exit_path"),
        )
    )
    return session_stats.join(
        _median_gaps(events, session_starts), _SESSION_KEYS, "left"
    )


def _median_gaps(events: DataFrame, session_starts: DataFrame) -> DataFrame:
    """Compute each session's lower median gap between requests from a frequency table."""
    previous_event_time = lag("event_time").over(
        Window.partitionBy("ip", "period").orderBy("event_time")
    )
    gap_cases = [(col("since_us"), lit(1)), (lit(0), col("count") - 1)]
    frequencies = (
        events.groupBy("ip", "period", "event_time")
        .count()
        .join(session_starts, ["ip", "period"])
        .withColumn(
            "since_us",
            micros_between(
                coalesce(previous_event_time, "previous_time"), "event_time"
            ),
        )
        .select(*_SESSION_KEYS, explode_cases(("gap_us", "times"), gap_cases))
        .filter(col("gap_us").isNotNull() & (col("times") > 0))
        .groupBy(*_SESSION_KEYS, "gap_us")
        .agg(F.sum("times").alias("times"))
    )
    session_window = Window.partitionBy(*_SESSION_KEYS)
    reaches_median = 2 * F.sum("times").over(session_window.orderBy("gap_us")) >= F.sum(
        "times"
    ).over(session_window)
    return (
        frequencies.withColumn("past_half", reaches_median)
        .filter("past_half")
        .groupBy(*_SESSION_KEYS)
        .agg(F.min("gap_us").alias("median_gap_us"))
    )


def _with_session_start(
    df: DataFrame, start_col: str, end_col: str, gap_s: int
) -> DataFrame:
    """Add ``session_start`` and ``previous_time``, the end time of the session's previous row."""
    ip_window = Window.partitionBy("ip").orderBy(start_col)
    previous_time = col("previous_time")
    return (
        df.withColumn("previous_time", lag(end_col).over(ip_window))
        .withColumn(
            "previous_time",
            when(add_seconds(previous_time, gap_s) >= col(start_col), previous_time),
        )
        .withColumn(
            "session_start",
            F.max(when(previous_time.isNull(), col(start_col))).over(ip_window),
        )
    )


def _ordered_path() -> Column:
    return struct("event_time", "event_no", "path")


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP's sessions, with metrics that help distinguish humans from bots."""
    return sessionise(load_requests(spark, data_dir))
