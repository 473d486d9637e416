"""Calibration of the live detector's settings from recorded traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from floodgauge.functions.numbers import floor_div, zero_if_null
from floodgauge.functions.times import MICROS_PER_SECOND, micros_between
from floodgauge.operators.messages import counted_messages
from floodgauge.operators.ordered import (
    order_by_number,
    with_cumulative_aggregates,
    total,
)
from floodgauge.operators.windows import sliding_counts
from floodgauge.profiles import CURRENT, Profile
from floodgauge.sources.scratch import materialize, working_folder


def calibrate(
    requests: DataFrame,
    messages: DataFrame,
    base: Profile = CURRENT,
    percentile: int = 99,
) -> Profile:
    """Return a profile with its threshold and watermark delay tuned to the recorded traffic.

    The threshold is the given ``percentile`` of non-empty window counts, and the watermark delay
    is the same percentile of the counted messages' arrival delays. A setting with no recorded
    data keeps its value from ``base``.
    """
    delay_s = floor_div(
        micros_between("event_time", "arrived_at") + (MICROS_PER_SECOND - 1),
        MICROS_PER_SECOND,
    )
    return base.tuned(
        threshold=_exact_percentile(
            sliding_counts(requests), col("request_count"), percentile
        ),
        watermark_s=_exact_percentile(
            counted_messages(messages), greatest(delay_s, lit(0)), percentile
        ),
    )


def _exact_percentile(df: DataFrame, value: Column, percentile: int) -> int | None:
    """Compute the exact nearest-rank percentile of an integer column from its value counts."""
    with working_folder(df.sparkSession) as scratch_dir:
        counts = materialize(df.groupBy(value.alias("value")).count(), scratch_dir)
        cumulative = with_cumulative_aggregates(
            counts, order_by_number("value"), below=total(col("count"))
        )
        total_count = counts.agg(F.sum("count")).scalar()
        reaches_percentile = (
            100 * (zero_if_null("below") + col("count")) >= percentile * total_count
        )
        return cumulative.filter(reaches_percentile).agg(F.min("value")).first()[0]
