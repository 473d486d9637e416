"""Site-wide traffic over time: request counts, bandwidth, error rates, rollups and gaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    length,
    lit,
    try_divide,
    unix_micros,
    when,
)

from floodgauge.functions.log_lines import zone_offset_seconds
from floodgauge.functions.numbers import floor_div, zero_if_null
from floodgauge.functions.requests import is_image, is_server_error
from floodgauge.functions.times import (
    DAY_S,
    HOUR_S,
    MICROS_PER_SECOND,
    MINUTE_S,
    add_seconds,
    floor_time,
    micros_between,
    period_index,
)
from floodgauge.operators.events import filter_requests, filter_valid_time_events
from floodgauge.operators.logs import valid_lines
from floodgauge.operators.messages import counted_messages
from floodgauge.operators.ordered import (
    with_cumulative_aggregates,
    total,
    with_bounded_window_columns,
)
from floodgauge.operators.projection import explode_cases
from floodgauge.operators.windows import (
    SLOTS_PER_WINDOW,
    SlotAggregate,
    group_by_slot,
    distinct_per_window,
    count_where,
    aggregate_slots,
    max_window_count,
    sliding_counts,
    slot_grid,
    aggregate_windows,
    threshold_anomalies,
)
from floodgauge.plans.inputs import load_lines, load_messages, load_requests
from floodgauge.profiles import SLOT_S, THRESHOLD, WINDOW_S
from floodgauge.sources.scratch import materialize
from floodgauge.sources.tables import load_table

GRAINS = {"minute": MINUTE_S, "hour": HOUR_S, "day": DAY_S}

# Response sizes with more digits than this are treated as corrupt and count as zero bytes.
_SIZE_DIGITS = 12

_TIMESTAMP_BLOCK_US = 50_000


def combine_sources(threshold: int = THRESHOLD, **sources: DataFrame) -> DataFrame:
    """Return each window's request count per named source, their total and ``is_anomaly``."""
    tagged_dfs = [
        requests.select("event_time", lit(index).alias("source"))
        for index, requests in enumerate(sources.values())
    ]
    source_counts = {
        name: count_where(col("source") == i) for i, name in enumerate(sources)
    }
    return (
        aggregate_windows(reduce(DataFrame.union, tagged_dfs), **source_counts)
        .select("window_start", *sources, "request_count")
        .withColumn("is_anomaly", col("request_count") > threshold)
    )


def find_utc_bursts(lines: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Convert event times to UTC and return anomalous windows with time zone statistics."""
    requests = (
        filter_requests(valid_lines(lines))
        .withColumn("zone", zero_if_null(zone_offset_seconds(col("original_time"))))
        .withColumn("event_time", add_seconds("event_time", -col("zone")))
    )
    windows = (
        aggregate_windows(requests, ["zone"])
        .withColumnRenamed("request_count", "in_zone")
        .groupBy("window_start")
        .agg(
            F.sum("in_zone").alias("request_count"),
            count("*").alias("zone_count"),
            F.max("in_zone").alias("largest_zone_count"),
        )
    )
    return threshold_anomalies(windows, threshold)


def find_high_bandwidth_windows(
    lines: DataFrame, byte_limit: int = 5_000_000
) -> DataFrame:
    """Return windows in which the site sent more than ``byte_limit`` bytes, including images."""
    is_valid_size = length("size_text") <= _SIZE_DIGITS
    size = when(is_valid_size, col("size_text").cast("bigint")).otherwise(0)
    size_aggregates = {
        "total_bytes": SlotAggregate(size),
        "image_bytes": SlotAggregate(when(is_image(col("url")), size).otherwise(0)),
        "largest_bytes": SlotAggregate(size, "max"),
    }
    return (
        aggregate_windows(valid_lines(lines), **size_aggregates)
        .filter(col("total_bytes") > byte_limit)
        .select(
            "window_start", *size_aggregates, col("request_count").alias("line_count")
        )
    )


def find_high_error_windows(
    requests: DataFrame, min_requests: int = 20, max_error_rate: float = 0.2
) -> DataFrame:
    """Return windows with at least ``min_requests`` and a 5xx rate above ``max_error_rate``."""
    is_error = is_server_error(col("status"))
    client_counts = distinct_per_window(
        requests.filter(is_error), affected_clients=col("ip")
    )
    return (
        aggregate_windows(requests, error_count=count_where(is_error))
        .withColumn("error_share", try_divide("error_count", "request_count"))
        .filter(
            (col("request_count") >= min_requests)
            & (col("error_share") > max_error_rate)
        )
        .join(client_counts, "window_start", "left")
        .withColumn("affected_clients", zero_if_null("affected_clients"))
    )


def roll_up(requests: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Aggregate request counts, peak window counts and anomalies by minute, hour and day."""
    window_count = aggregate_slots(0, SLOTS_PER_WINDOW - 1)
    minute_stats = (
        slot_grid(requests)
        .filter(window_count > 0)
        .groupBy(floor_time("slot_start", MINUTE_S).alias("minute_start"))
        .agg(
            F.sum(aggregate_slots(0, 0)).alias("request_count"),
            F.max(window_count).alias("peak_window_count"),
            count_if(window_count > threshold).alias("anomalous_windows"),
        )
    )
    periods = [
        (grain, floor_time("minute_start", seconds))
        for grain, seconds in GRAINS.items()
    ]
    return (
        minute_stats.select("*", explode_cases(("grain", "period_start"), periods))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("request_count").alias("request_count"),
            F.max("peak_window_count").alias("peak_window_count"),
            F.sum("anomalous_windows").alias("anomalous_windows"),
        )
    )


def find_traffic_gaps(events: DataFrame, min_gap_s: int = 300) -> DataFrame:
    """Return gaps longer than ``min_gap_s`` seconds between consecutive event times.

    Such a gap cannot fit inside a time bucket of that length, so only the first and last
    timestamp of each bucket are needed.
    """
    buckets = group_by_slot(filter_valid_time_events(events), slot_s=min_gap_s).agg(
        F.min("event_time").alias("gap_end"), F.max("event_time").alias("last_time")
    )
    lagged = with_bounded_window_columns(
        buckets,
        order="slot_start",
        block=period_index("slot_start", DAY_S),
        reach=1,
        columns=lambda window_spec: {"gap_start": lag("last_time").over(window_spec)},
    )
    gaps = lagged.select(
        "gap_start", "gap_end", micros_between("gap_start", "gap_end").alias("gap_us")
    )
    return gaps.filter(col("gap_us") > min_gap_s * MICROS_PER_SECOND)


def trailing_bursts(requests: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Return event times ``t`` with more than ``threshold`` requests in ``(t - 10 s, t]``.

    ``grid_peak`` is the highest count of any fixed window overlapping that interval, and
    ``missed`` is true if it does not exceed the threshold.

    At the start of a slot, the trailing count equals the count of the window ending there. Within
    the slot, a running sum adds new requests and subtracts those from ten seconds earlier. Slots
    are therefore processed independently, skipping any that cannot exceed the threshold.
    """
    slots = slot_grid(requests, before=2 * SLOTS_PER_WINDOW - 1)
    candidate_slots = materialize(
        slots.filter(
            (aggregate_slots(0, 0) > 0)
            & (aggregate_slots(-SLOTS_PER_WINDOW, 0) > threshold)
        ).select(
            "slot_start",
            aggregate_slots(-SLOTS_PER_WINDOW, -1).alias("carried"),
            max_window_count(1 - 2 * SLOTS_PER_WINDOW, 0).alias("grid_peak"),
        )
    )
    delta_cases = [(col("event_time"), 1), (add_seconds("event_time", WINDOW_S), -1)]
    deltas = (
        requests.select(explode_cases(("event_time", "change"), delta_cases))
        .withColumn("slot_start", floor_time("event_time", SLOT_S))
        .join(candidate_slots, "slot_start")
        .groupBy("slot_start", "event_time", "carried", "grid_peak")
        .agg(
            F.sum("change").alias("change"), (F.max("change") > 0).alias("has_request")
        )
    )
    micros = unix_micros("event_time")
    sort_keys = [floor_div(micros, _TIMESTAMP_BLOCK_US), micros]
    return (
        with_cumulative_aggregates(
            materialize(deltas), sort_keys, ["slot_start"], moved=total(col("change"))
        )
        .withColumn(
            "trailing_count", col("carried") + zero_if_null("moved") + col("change")
        )
        .filter(col("has_request") & (col("trailing_count") > threshold))
        .select("event_time", "trailing_count", "grid_peak")
        .withColumn("missed", col("grid_peak") <= threshold)
    )


def sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored non-image requests per sliding window and flag anomalies."""
    windows = sliding_counts(load_requests(spark, data_dir))
    return windows.withColumn("is_anomaly", col("request_count") > THRESHOLD)


def combined_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine log, event and topic counts to detect bursts that no single source shows."""
    return combine_sources(
        line_count=filter_requests(valid_lines(load_lines(spark, data_dir))),
        event_count=load_requests(spark, data_dir),
        message_count=counted_messages(load_messages(spark, data_dir)),
    )


def zone_corrected_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in UTC, so that servers logging in different time zones do not split them."""
    return find_utc_bursts(load_lines(spark, data_dir))


def bandwidth_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows with unusually high bandwidth, which request counts alone do not reveal."""
    return find_high_bandwidth_windows(load_lines(spark, data_dir))


def error_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows with an unusually high server error rate, even at normal traffic volume."""
    return find_high_error_windows(load_requests(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic, peak load and anomalies by minute, hour and day for long-range charts."""
    return roll_up(load_requests(spark, data_dir))


def traffic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the stored events, which indicate an outage or missing files."""
    return find_traffic_gaps(load_table(spark, data_dir, "request_events"))


def off_grid_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts from exact trailing ten-second counts, including those fixed windows miss."""
    return trailing_bursts(load_requests(spark, data_dir))
