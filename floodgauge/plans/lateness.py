"""Late-data analysis: watermark data loss, clock skew and anomaly detection latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    unix_seconds,
    when,
)

from floodgauge.functions.numbers import floor_div, zero_if_null, sum_if
from floodgauge.functions.times import (
    HOUR_S,
    MICROS_PER_SECOND,
    add_seconds,
    floor_time,
    micros_between,
)
from floodgauge.operators.groups import top_per_group
from floodgauge.operators.messages import counted_messages
from floodgauge.operators.ordered import (
    order_by_timestamp,
    order_by_number,
    with_cumulative_aggregates,
    cumulative_max,
)
from floodgauge.operators.projection import explode_cases
from floodgauge.operators.windows import (
    SLOTS_PER_WINDOW,
    explode_windows,
    max_window_count,
    slot_grid,
)
from floodgauge.plans.inputs import load_messages
from floodgauge.profiles import CLOCK_LEAD_S, CURRENT, SLOT_S, THRESHOLD
from floodgauge.sources.scratch import materialize
from floodgauge.sources.tables import load_table

DELAYS_S = (0, 5, 30, 60, 300, 3600)


def sweep_watermarks(
    messages: DataFrame, delays_s: Sequence[int] = DELAYS_S
) -> DataFrame:
    """Compute the worst-case data loss for each watermark delay.

    In the worst case, the watermark advances after every message. ``mark`` is the maximum event
    time seen before a message. Messages with the same arrival time are processed in event-time
    order, so they never make one another late.
    """
    arrivals = materialize(
        counted_messages(messages)
        .groupBy("arrived_at", unix_seconds("event_time").alias("second"))
        .agg(count("*").alias("messages"))
    )
    *block_cols, arrived_at = order_by_timestamp("arrived_at")
    arrival_order = [*block_cols, struct(arrived_at, "second")]
    with_max_event_time = with_cumulative_aggregates(
        arrivals, arrival_order, mark=cumulative_max(col("second"))
    )

    def build_loss_metrics(delay_s: int) -> tuple:
        expired_windows = _count_expired_windows(col("second"), col("mark") - delay_s)
        return (
            delay_s,
            zero_if_null(F.sum("messages")),
            sum_if(expired_windows.between(1, SLOTS_PER_WINDOW - 1), "messages"),
            sum_if(expired_windows == SLOTS_PER_WINDOW, "messages"),
            zero_if_null(F.sum(expired_windows * col("messages"))),
        )

    columns = (
        "delay_s",
        "counted_messages",
        "partly_lost",
        "wholly_lost",
        "lost_contributions",
    )
    return with_max_event_time.agg(
        explode_cases(columns, map(build_loss_metrics, delays_s))
    )


def attribute_clock_skew(
    messages: DataFrame,
    max_skew_s: int = CLOCK_LEAD_S,
    delay_s: int = CURRENT.watermark_s,
) -> DataFrame:
    """Attribute late data to each future-dated message that advanced the watermark.

    A message is future-dated if its event time is more than ``max_skew_s`` after its arrival.
    A delivery's watermark is set by ``leader``, the message with the maximum event time in the
    deliveries before the previous one, with ties broken by arrival order. Only losses that would
    not have occurred under a watermark that ignores future-dated messages are attributed to it.
    """
    skew_us = micros_between("arrived_at", "event_time")
    event_time = col("event_time")
    position_cols = ("delivery_no", "partition_no", "offset_no")
    tiebreaker = struct(
        *[bitwise_not(name).alias(name) for name in position_cols]
    ).alias("earliness")
    candidate = struct(
        event_time, tiebreaker, "partition_no", "offset_no", skew_us.alias("ahead_us")
    )
    slots = materialize(
        counted_messages(messages)
        .groupBy(
            "delivery_no", unix_seconds(floor_time(event_time, SLOT_S)).alias("second")
        )
        .agg(
            count("*").alias("messages"),
            F.max(candidate).alias("leader"),
            F.max(when(skew_us <= max_skew_s * MICROS_PER_SECOND, event_time)).alias(
                "plausible"
            ),
        )
    )
    watermark_cols = ("leader", "plausible")
    deliveries = (
        slots.unionByName(
            messages.select("delivery_no").distinct(), allowMissingColumns=True
        )
        .groupBy("delivery_no")
        .agg(*[F.max(name).alias(name) for name in watermark_cols])
    )
    order = order_by_number("delivery_no")
    preceding_max_aggs = {name: cumulative_max(col(name)) for name in watermark_cols}
    for _ in range(2):
        deliveries = with_cumulative_aggregates(
            materialize(deliveries), order, **preceding_max_aggs
        )

    def count_lost_windows(max_time_col: str) -> Column:
        return _count_expired_windows(
            col("second"), unix_seconds(max_time_col) - delay_s
        )

    attributed_loss = count_lost_windows("leader.event_time") - count_lost_windows(
        "plausible"
    )
    return (
        deliveries.filter(col("leader.ahead_us") > max_skew_s * MICROS_PER_SECOND)
        .join(slots.drop(*watermark_cols), "delivery_no", "left")
        .select("leader.*", "messages", attributed_loss.alias("charged"))
        .groupBy("partition_no", "offset_no", "event_time", "ahead_us")
        .agg(
            sum_if(col("charged") > 0, "messages").alias("late_messages"),
            sum_if(col("charged") == SLOTS_PER_WINDOW, "messages").alias("wholly_lost"),
            zero_if_null(F.sum(col("charged") * col("messages"))).alias(
                "lost_contributions"
            ),
        )
    )


def _count_expired_windows(event_time_s: Column, watermark_s: Column) -> Column:
    """Count a message's windows that end at or before the watermark (0 for a null watermark)."""
    slots_behind = floor_div(watermark_s, SLOT_S) - floor_div(event_time_s, SLOT_S)
    return least(greatest(slots_behind, lit(0)), lit(SLOTS_PER_WINDOW))


def measure_latency(
    messages: DataFrame,
    threshold: int = THRESHOLD,
    stream_interval_s: int = CURRENT.trigger_s,
    batch_interval_s: int = HOUR_S,
) -> DataFrame:
    """Return each anomalous window's threshold crossing time and streaming and batch latency.

    Only the first ``threshold + 1`` event times and arrival times of each slot affect the result,
    so only those are shuffled, even during a flood.
    """
    arrivals = materialize(
        counted_messages(messages).select("event_time", "arrived_at")
    )
    time_cases = [(False, col("event_time")), (True, col("arrived_at"))]
    in_anomaly = max_window_count(1 - SLOTS_PER_WINDOW, 0) > threshold
    anomalous_slots = slot_grid(arrivals, before=SLOTS_PER_WINDOW - 1).filter(
        in_anomaly
    )
    timestamps = (
        arrivals.withColumn("slot_start", floor_time("event_time", SLOT_S))
        .join(materialize(anomalous_slots.select("slot_start")), "slot_start")
        .select("slot_start", explode_cases(("is_arrival", "time"), time_cases))
    )

    def keep_earliest(df: DataFrame, period_col: str) -> DataFrame:
        return top_per_group(
            df, [period_col, "is_arrival"], [col("time")], threshold + 1
        )

    crossings = (
        keep_earliest(
            explode_windows(keep_earliest(timestamps, "slot_start")), "window_start"
        )
        .filter(col("rank") > threshold)
        .groupBy("window_start")
        .agg(
            F.max(when(~col("is_arrival"), col("time"))).alias("crossed_at"),
            F.max(when(col("is_arrival"), col("time"))).alias("known_at"),
        )
    )

    def compute_latency(interval_s: int) -> Column:
        return micros_between(
            "crossed_at", add_seconds(floor_time("known_at", interval_s), interval_s)
        )

    return crossings.withColumns(
        {
            "stream_delay_us": compute_latency(stream_interval_s),
            "batch_delay_us": compute_latency(batch_interval_s),
        }
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worst-case late-data loss for each candidate watermark delay."""
    return sweep_watermarks(load_messages(spark, data_dir))


def detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each anomaly's detection latency under a five-second trigger and an hourly batch."""
    return measure_latency(load_messages(spark, data_dir))


def watermark_poisoning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return future-dated messages that advanced the watermark and the late data each caused."""
    return attribute_clock_skew(load_table(spark, data_dir, "drifting_messages"))
