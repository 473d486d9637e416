"""Feature engineering for time windows and IP addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    count,
    count_if,
    expm1,
    floor,
    lit,
    log,
    log1p,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from floodgauge.functions.numbers import zero_if_null
from floodgauge.functions.requests import is_error_status, is_image, url_path
from floodgauge.operators.windows import (
    SlotAggregate,
    distinct_per_window,
    count_where,
    aggregate_columns,
    aggregate_windows,
)

# Size of a distinct-count sketch in 64-bit words, and bits set per e-fold increase in cardinality.
_SKETCH_WORDS = 4
_BITS_PER_E_FOLD = 10


def outcome_tallies() -> dict[str, SlotAggregate]:
    """Return conditional request counts that distinguish attacks from normal traffic."""
    status = col("status")
    conditions = {
        "failed": is_error_status(status),
        "unauthorized": status == 401,
        "not_found": status == 404,
        "posts": col("method") == "POST",
    }
    return {name: count_where(condition) for name, condition in conditions.items()}


def distinct_sketch_tallies(name: str, value: Column) -> dict[str, SlotAggregate]:
    """Build the aggregates for a distinct-count sketch, to be read with ``variety``.

    Each value hashes to one bit, and each bit is less likely than the previous one (Flajolet and
    Martin, 1985), so the sketch does not saturate until about 10^12 values. It is
    order-independent, so streaming and batch jobs produce identical sketches.
    """
    uniform_hash = (shiftrightunsigned(xxhash64(value), 11) + 1) / 2**53
    bit_index = floor(-_BITS_PER_E_FOLD * log(uniform_hash)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
    word_index = shiftright(bit_index, 6)
    return {
        f"{name}_{i}": SlotAggregate(
            when(word_index == i, bit_mask).otherwise(0), "bit_or"
        )
        for i in range(_SKETCH_WORDS)
    }


def aggregate_window_stats(requests: DataFrame, *outcomes: str) -> DataFrame:
    """Count requests, the given outcomes, and exact distinct clients and paths per window."""
    aggs = {name: agg for name, agg in outcome_tallies().items() if name in outcomes}
    distinct_counts = distinct_per_window(
        requests, clients=col("ip"), paths=url_path("url")
    )
    return aggregate_windows(requests, **aggs).join(
        distinct_counts.hint("shuffle_hash"), "window_start"
    )


def aggregate_address_activity(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``event_count``, image and outcome counts, and any ``extra_aggs`` per IP address."""
    return (
        events.filter(col("ip").isNotNull())
        .groupBy("ip")
        .agg(
            count("*").alias("event_count"),
            count_if(is_image(col("url"))).alias("images"),
            *aggregate_columns(outcome_tallies()),
            *extra_aggs,
        )
    )


def variety(name: str) -> Column:
    """Estimate log(1 + distinct count) from a ``distinct_sketch_tallies`` sketch."""
    set_bits = sum(zero_if_null(bit_count(f"{name}_{i}")) for i in range(_SKETCH_WORDS))
    return log1p(_BITS_PER_E_FOLD * expm1(set_bits / _BITS_PER_E_FOLD))
