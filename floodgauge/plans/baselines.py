"""Adaptive alternatives to the fixed threshold that compare traffic with a historical baseline."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    max_by,
    percentile,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    timestamp_seconds,
    when,
)

from floodgauge.functions.numbers import widen_to_decimal, floor_div, zero_if_null
from floodgauge.functions.times import (
    DAY_S,
    HOUR_S,
    MINUTE_S,
    add_seconds,
    period_index,
)
from floodgauge.operators.ordered import (
    order_by_day,
    with_cumulative_aggregates,
    lowest,
    total,
    trailing_sums,
)
from floodgauge.operators.projection import explode_cases, parameter_table
from floodgauge.operators.windows import sliding_counts, slot_counts
from floodgauge.plans.inputs import load_requests
from floodgauge.profiles import SLOT_S, WINDOW_S
from floodgauge.sources.scratch import materialize

_MINUTES_PER_HOUR = HOUR_S // MINUTE_S
_MINUTES_PER_DAY = DAY_S // MINUTE_S

# Smoothing runs in blocks over which the level decays by about this many orders of magnitude.
# After _DECAY_BLOCKS blocks, the remaining contribution underflows a double.
_DECADES_PER_BLOCK = 64
_DECAY_BLOCKS = 6


def rolling_scores(windows: DataFrame, baseline_windows: int = 150) -> DataFrame:
    """Compute each window's z-score against the ``baseline_windows`` that ended just before it.

    Empty windows count as 0. Sums are exact, so a constant baseline has a standard deviation of 0.
    """
    count = widen_to_decimal(col("request_count"))
    rolling_sums = trailing_sums(
        windows,
        "window_start",
        oldest_s=WINDOW_S + (baseline_windows - 1) * SLOT_S,
        newest_s=WINDOW_S,
        block_s=HOUR_S,
        total=col("request_count"),
        squares=count * count,
    )
    scaled_variance = col("squares") * baseline_windows - widen_to_decimal(
        col("total")
    ) * col("total")
    deviation = col("request_count") - col("baseline_mean")
    return rolling_sums.select(
        "window_start",
        "request_count",
        (col("total") / baseline_windows).alias("baseline_mean"),
        (sqrt(scaled_variance) / baseline_windows).alias("baseline_sd"),
    ).withColumn("score", deviation / greatest("baseline_sd", lit(1.0)))


def find_seasonal_anomalies(
    requests: DataFrame, num_mads: float = 6, min_mad: float = 5
) -> DataFrame:
    """Find minutes over ``num_mads`` median absolute deviations (MADs) from the hour-of-day median.

    Medians are computed from a frequency table, so empty minutes need no rows of their own. Those
    rows are generated only for hours in which an empty minute is itself an anomaly.
    """
    minutes = materialize(_minute_counts(requests))
    history = range(
        *minutes.agg(
            zero_if_null(F.min("minute")), zero_if_null(F.max("minute") + 1)
        ).first()
    )
    hour = pmod(floor_div(col("minute"), _MINUTES_PER_HOUR), lit(24)).alias("hour")
    baselines = materialize(
        _hourly_baselines(minutes.select(hour, "request_count"), history)
    )
    tolerance = num_mads * greatest("spread", lit(min_mad))
    busy_hours = baselines.filter(col("usual_count") > tolerance)
    deviation = col("request_count") - col("usual_count")
    return (
        minutes.unionByName(
            _minutes_in_hours(busy_hours, history).withColumn("request_count", lit(0))
        )
        .groupBy("minute")
        .agg(hour, F.sum("request_count").alias("request_count"))
        .join(baselines, "hour")
        .filter(F.abs(deviation) > tolerance)
        .select(
            _minute_start(),
            "request_count",
            "usual_count",
            "spread",
            when(deviation > 0, "high").otherwise("low").alias("direction"),
        )
    )


def clip_thresholds(windows: DataFrame, num_stddevs: int = 4) -> DataFrame:
    """Return the sigma-clipped mean plus ``num_stddevs`` standard deviations per hour of day.

    Clipping repeats until no count exceeds the threshold. It only removes the largest counts, so
    what remains is always a prefix of the sorted counts. One scan of the prefixes, longest first,
    thus runs every iteration, advancing from a prefix with outliers to the first that excludes them.
    """

    def is_outlier(count: Column, moments: Column) -> Column:
        excess = moments["kept"] * widen_to_decimal(count) - moments["total"]
        return (excess > 0) & (excess * excess > num_stddevs**2 * moments["scatter"])

    def update_clip_state(state: Column, candidate: Column) -> Column:
        current = state["left"]
        should_advance = is_outlier(current["largest"], current) & ~is_outlier(
            candidate["largest"], current
        )
        next_state = struct(
            candidate.alias("left"), (state["rounds"] + 1).alias("rounds")
        )
        return when(should_advance, next_state).otherwise(state)

    unclipped_moments = get("remainders", 0)
    initial_state = struct(unclipped_moments.alias("left"), lit(0).alias("rounds"))
    retained_count = col("end.left.kept")
    mean = col("end.left.total").cast("double") / retained_count
    return (
        _cumulative_moments(windows)
        .withColumn("end", aggregate("remainders", initial_state, update_clip_state))
        .select(
            "hour_of_day",
            unclipped_moments["kept"].alias("window_count"),
            retained_count.alias("kept_windows"),
            col("end.rounds").alias("rounds"),
            mean.alias("mean_count"),
            (mean + num_stddevs * sqrt("end.left.scatter") / retained_count).alias(
                "threshold"
            ),
        )
    )


def smooth_minutes(requests: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Compare each non-empty minute with the exponentially smoothed level (EWMA) of prior minutes.

    The level is a sum of earlier counts, each decayed by its age. It is computed as a running sum
    within each block of minutes, and each block's total is carried forward to the blocks it can
    still affect. The level is initialized to the first minute's count.
    """
    if not 0 < alpha < 1:
        raise ValueError("the weight must lie strictly between 0 and 1")
    decay = 1 - alpha
    block_size = math.ceil(-_DECADES_PER_BLOCK / math.log10(decay))
    minutes = materialize(_minute_counts(requests))
    count = col("request_count")
    offset = pmod("minute", lit(block_size))
    terms = minutes.withColumns(
        {
            "block": floor_div(col("minute"), block_size),
            "is_first": col("minute") == minutes.agg(F.min("minute")).scalar(),
        }
    ).withColumn(
        "term",
        when(col("is_first"), 1.0).otherwise(alpha) * count * F.pow(decay, -offset - 1),
    )
    decay_factors = [
        (lag, decay ** (lag * block_size)) for lag in range(1, _DECAY_BLOCKS + 1)
    ]
    carryover = (
        terms.groupBy("block")
        .agg(F.sum("term").alias("term"))
        .select("*", explode_cases(("later", "faded"), decay_factors))
        .select(col("block") + col("later"), col("term") * col("faded"))
        .toDF("block", "term")
    )
    window_spec = Window.partitionBy("block").orderBy(asc_nulls_first("minute"))
    preceding_rows = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    level = when(col("is_first"), count).otherwise(
        F.sum("term").over(preceding_rows) * F.pow(decay, offset)
    )
    return (
        terms.unionByName(carryover, allowMissingColumns=True)
        .withColumn("level", level)
        .filter(col("minute").isNotNull())
        .select(
            _minute_start(),
            count,
            when(col("level") >= 1e-9, col("level"))
            .otherwise(0.0)
            .alias("expected_count"),
        )
        .withColumn("surge_ratio", count / greatest("expected_count", lit(1.0)))
    )


def find_overloads(requests: DataFrame, alarm_backlog: int = 100) -> DataFrame:
    """Find runs of slots where the backlog of requests above capacity exceeds ``alarm_backlog``.

    The capacity per slot is 5 plus twice the mean. Any open run ends with the last non-empty slot.
    """
    slots = materialize(slot_counts(requests))
    slot_no = period_index("slot_start", SLOT_S)
    twice_mean = floor_div(
        2 * F.sum("request_count"), F.max(slot_no) - F.min(slot_no) + 1
    )
    capacity, end_slot = slots.agg(
        5 + zero_if_null(twice_mean), F.max(slot_no) + 1
    ).first()
    drained_slot = slot_no + floor_div(col("backlog") + capacity - 1, capacity)
    drained_at = timestamp_seconds(least(drained_slot, lit(end_slot)) * SLOT_S)
    above_threshold = col("backlog") > alarm_backlog
    return (
        _backlogs(slots, capacity)
        .groupBy("run")
        .agg(
            F.min("slot_start").alias("overload_start"),
            max_by(drained_at, "slot_start").alias("overload_end"),
            F.min(when(above_threshold, add_seconds("slot_start", SLOT_S))).alias(
                "alarm_at"
            ),
            F.max("backlog").alias("peak_backlog"),
        )
        .filter(col("alarm_at").isNotNull())
        .drop("run")
    )


def _cumulative_moments(windows: DataFrame) -> DataFrame:
    """Collect exact cumulative moments up to each distinct count per hour of day, largest first.

    ``scatter`` is the variance times the squared sample size. The array stays small because ``n``
    requests produce at most about ``sqrt(10 n)`` distinct counts.
    """
    value = widen_to_decimal(col("largest"))
    frequency = col("count")
    window_spec = Window.partitionBy("hour_of_day").orderBy("largest")
    sample_size, sum_values, sum_squares = (
        F.sum(term).over(window_spec)
        for term in (frequency, frequency * value, frequency * value * value)
    )
    scaled_variance = (sample_size * sum_squares - sum_values * sum_values).alias(
        "scatter"
    )
    moments = struct(
        "largest", sample_size.alias("kept"), sum_values.alias("total"), scaled_variance
    )
    return (
        windows.groupBy(
            F.hour("window_start").alias("hour_of_day"),
            col("request_count").alias("largest"),
        )
        .count()
        .withColumn("remainder", moments)
        .groupBy("hour_of_day")
        .agg(sort_array(collect_list("remainder"), asc=False).alias("remainders"))
    )


def _backlogs(slots: DataFrame, capacity: int) -> DataFrame:
    """Return the ``backlog`` after each non-empty slot that starts, continues or ends a ``run``.

    The surplus is cumulative requests minus cumulative capacity. The backlog, floored at 0, equals
    the surplus minus its running minimum, and the slot of that minimum identifies the run. Both
    are cumulative aggregates, so no single task has to scan all slots.
    """
    order = order_by_day("slot_start")
    slot_no = period_index("slot_start", SLOT_S)
    count = col("request_count")
    surplus = zero_if_null("sent_before") - slot_no * capacity
    surplus_key = struct(surplus.alias("surplus"), (-slot_no).alias("recency"))
    running_min = least(surplus_key, "earlier_low")
    backlog = greatest(surplus - running_min["surplus"] + count - capacity, lit(0))
    running_totals = with_cumulative_aggregates(slots, order, sent_before=total(count))
    return (
        with_cumulative_aggregates(
            running_totals, order, earlier_low=lowest(surplus_key)
        )
        .select(
            "slot_start",
            (-running_min["recency"]).alias("run"),
            backlog.alias("backlog"),
        )
        .filter((col("backlog") > 0) | (col("run") < slot_no))
    )


def _minute_counts(requests: DataFrame) -> DataFrame:
    minute = period_index("event_time", MINUTE_S).alias("minute")
    return requests.groupBy(minute).agg(F.count("*").alias("request_count"))


def _minute_start() -> Column:
    return timestamp_seconds(col("minute") * MINUTE_S).alias("minute_start")


def _minutes_in_hours(hours: DataFrame, history: range) -> DataFrame:
    """Generate every ``minute`` in ``history`` that falls within the given hours of day."""
    days = sequence(
        *[lit(bound // _MINUTES_PER_DAY) for bound in (history.start, history.stop)]
    )
    hour_start = (
        col("day").cast("bigint") * _MINUTES_PER_DAY + col("hour") * _MINUTES_PER_HOUR
    )
    return (
        hours.withColumn("day", explode(days))
        .select(
            explode(sequence(hour_start, hour_start + _MINUTES_PER_HOUR - 1)).alias(
                "minute"
            )
        )
        .filter(col("minute").between(history.start, history.stop - 1))
    )


def _hourly_baselines(minutes: DataFrame, history: range) -> DataFrame:
    """Compute the median (``usual_count``) and MAD (``spread``) per hour of day over ``history``.

    All minutes start in the zero-count bucket, then each non-empty one moves to its count's bucket.
    """

    def count_minutes_before(minute: int, hour: int) -> int:
        days, remainder = divmod(minute - hour * _MINUTES_PER_HOUR, _MINUTES_PER_DAY)
        return days * _MINUTES_PER_HOUR + min(remainder, _MINUTES_PER_HOUR)

    columns = ("hour", "request_count", "minutes")
    zero_count_rows = [
        (
            hour,
            0,
            count_minutes_before(history.stop, hour)
            - count_minutes_before(history.start, hour),
        )
        for hour in range(24)
    ]
    initial_frequencies = parameter_table(
        minutes.sparkSession, columns, zero_count_rows
    )
    frequency_deltas = [(col("hour"), col("request_count"), 1), (col("hour"), 0, -1)]
    frequencies = (
        minutes.select(explode_cases(columns, frequency_deltas))
        .union(initial_frequencies)
        .groupBy("hour", "request_count")
        .agg(F.sum("minutes").alias("minutes"))
    )

    def weighted_median(value: Column) -> Column:
        return percentile(value, 0.5, col("minutes"))

    medians = frequencies.groupBy("hour").agg(
        weighted_median(col("request_count")).alias("usual_count")
    )
    return (
        frequencies.join(medians, "hour")
        .groupBy("hour", "usual_count")
        .agg(
            weighted_median(F.abs(col("request_count") - col("usual_count"))).alias(
                "spread"
            )
        )
    )


def rolling_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each window against the preceding five minutes."""
    return rolling_scores(sliding_counts(load_requests(spark, data_dir)))


def seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes with traffic far above or below the baseline for their hour of day."""
    return find_seasonal_anomalies(load_requests(spark, data_dir))


def clipped_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a threshold for each hour of day from traffic with bursts removed by sigma clipping."""
    return clip_thresholds(sliding_counts(load_requests(spark, data_dir)))


def smoothed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each minute's traffic with an exponentially smoothed baseline of all prior minutes."""
    return smooth_minutes(load_requests(spark, data_dir))


def sustained_overloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overloads, including long, moderate ones that never exceed the window threshold."""
    return find_overloads(load_requests(spark, data_dir))
