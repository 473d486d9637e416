"""Sliding-window aggregates in a single shuffle.

Grouping by ``F.window`` copies every request into five windows and shuffles a row for each window.
This module instead buckets time into slots and groups the slots into tiles. A tile is one row with
an aggregate per slot, including the few slots where its windows overlap the next tile. Map-side
partial aggregation reduces a burst of any size to a few such rows per task before the shuffle, and
the windows are then computed with row-level arithmetic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    lit,
    sequence,
    shiftright,
    timestamp_seconds,
    when,
)

from floodgauge.functions.numbers import floor_div, zero_if_null
from floodgauge.functions.times import (
    add_seconds,
    floor_time,
    period_index,
    format_timestamp_seconds,
)
from floodgauge.operators.projection import explode_cases
from floodgauge.profiles import SLOT_S, THRESHOLD, WINDOW_S

SLOTS_PER_WINDOW = WINDOW_S // SLOT_S
TILE_SLOTS = 16

# For wider tiles, Spark's generated code is too large to compile efficiently.
_MAX_TILE_COLUMNS = 80

_COMBINERS = {
    "sum": " + ".join,
    "bit_or": " | ".join,
    "max": lambda terms: f"greatest(0, {', '.join(terms)})",
}


@dataclass(frozen=True)
class SlotAggregate:
    """A non-negative integer column and its aggregate function: ``sum``, ``max`` or ``bit_or``."""

    value: Column
    how: str = "sum"

    def gathered(self, column: str | None = None) -> Column:
        """Return the aggregate expression over ``column`` if given, otherwise over ``value``."""
        return call_function(self.how, col(column) if column else self.value)


def count_where(condition: Column) -> SlotAggregate:
    """Return an aggregate that counts the rows matching ``condition``."""
    return SlotAggregate(when(condition, 1).otherwise(0))


def aggregate_columns(aggregates: Mapping[str, SlotAggregate]) -> list[Column]:
    """Return an aliased expression for each named aggregate."""
    return [agg.gathered().alias(name) for name, agg in aggregates.items()]


def slot_grid(
    df: DataFrame,
    keys: Sequence[str] = (),
    time: str = "event_time",
    slot_s: int = SLOT_S,
    before: int = 0,
    after: int = SLOTS_PER_WINDOW - 1,
    **aggregates: SlotAggregate,
) -> DataFrame:
    """Return one row per key and ``slot_start`` near that key's traffic, including empty slots.

    From each row, ``aggregate_slots`` can read the aggregates of up to ``before`` preceding and
    ``after`` following slots. The ``request_count`` aggregate defaults to a row count.
    """
    aggregates = {"request_count": SlotAggregate(lit(1)), **aggregates}
    slot = col("_slot")
    tiles = sequence(
        floor_div(slot - after, TILE_SLOTS), floor_div(slot + before, TILE_SLOTS)
    )
    first_slot = col("tile_no") * TILE_SLOTS - before

    def build_slot_array(name: str) -> Column:
        positions = range(before + TILE_SLOTS + after)
        agg_exprs = (
            f"{aggregates[name].how}(IF(_place = {pos}, {name}, 0))"
            for pos in positions
        )
        return expr(f"array({', '.join(agg_exprs)})").alias(name)

    values = [agg.value.cast("bigint").alias(name) for name, agg in aggregates.items()]
    return (
        df.select(*keys, period_index(time, slot_s).alias("_slot"), *values)
        .withColumn("tile_no", explode(tiles))
        .withColumn("_place", slot - first_slot)
        .groupBy(*keys, "tile_no")
        .agg(*map(build_slot_array, aggregates))
        .withColumn(
            "_place", explode(sequence(lit(before), lit(before + TILE_SLOTS - 1)))
        )
        .withColumn(
            "slot_start", timestamp_seconds((first_slot + col("_place")) * slot_s)
        )
    )


def aggregate_slots(
    first: int, last: int, name: str = "request_count", how: str = "sum"
) -> Column:
    """Aggregate slot offsets ``first`` to ``last`` of a ``slot_grid`` row (0 is the current slot)."""
    return expr(
        _COMBINERS[how](
            [f"{name}[_place + {offset}]" for offset in range(first, last + 1)]
        )
    )


def max_window_count(
    first: int, last: int, num_slots: int = SLOTS_PER_WINDOW
) -> Column:
    """Return the peak count of windows starting at ``slot_grid`` offsets ``first`` to ``last``."""
    counts = [
        aggregate_slots(start, start + num_slots - 1)
        for start in range(first, last + 1)
    ]
    return greatest(*counts, lit(0))


def aggregate_windows(
    df: DataFrame,
    keys: Sequence[str] = (),
    time: str = "event_time",
    size_s: int = WINDOW_S,
    slide_s: int = SLOT_S,
    **aggregates: SlotAggregate,
) -> DataFrame:
    """Return ``window_start``, ``request_count`` and other aggregates per key and non-empty window.

    If long windows or many aggregates would make a tile too wide, fall back to exploding slot
    totals into their windows, at the cost of a second, smaller shuffle.
    """
    last = count_slots_per_window(size_s, slide_s) - 1
    aggregates = {"request_count": SlotAggregate(lit(1)), **aggregates}
    if (TILE_SLOTS + last) * len(aggregates) <= _MAX_TILE_COLUMNS:
        windows = slot_grid(df, keys, time, slide_s, after=last, **aggregates).select(
            *keys,
            col("slot_start").alias("window_start"),
            *[
                aggregate_slots(0, last, name, agg.how).alias(name)
                for name, agg in aggregates.items()
            ],
        )
    else:
        slots = df.groupBy(*keys, floor_time(time, slide_s).alias("slot_start"))
        windows = (
            explode_windows(slots.agg(*aggregate_columns(aggregates)), size_s, slide_s)
            .groupBy(*keys, "window_start")
            .agg(*[agg.gathered(name).alias(name) for name, agg in aggregates.items()])
        )
    return windows.filter(col("request_count") > 0)


def sliding_counts(
    requests: DataFrame, size_s: int = WINDOW_S, slide_s: int = SLOT_S
) -> DataFrame:
    """Count requests in every non-empty, epoch-aligned window ``[window_start, window_end)``."""
    return with_window_end(
        aggregate_windows(requests, size_s=size_s, slide_s=slide_s), size_s
    )


def with_window_end(counts: DataFrame, size_s: int = WINDOW_S) -> DataFrame:
    """Select ``window_start``, a derived ``window_end`` and ``request_count``."""
    window_end = add_seconds("window_start", size_s).alias("window_end")
    return counts.select("window_start", window_end, "request_count")


def window_counts(slots: DataFrame) -> DataFrame:
    """Roll up stored ``slot_counts`` into a ``request_count`` per non-empty window."""
    return aggregate_windows(
        slots, time="slot_start", request_count=SlotAggregate(col("request_count"))
    )


def changed_windows(
    previous_slots: DataFrame, new_slots: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``request_count`` and ``earlier_count`` for windows updated by new ``slot_counts``."""
    slots = previous_slots.withColumn("earlier_count", col("request_count"))
    slots = slots.unionByName(new_slots, allowMissingColumns=True)
    aggregates = {
        name: SlotAggregate(zero_if_null(name))
        for name in ("request_count", "earlier_count")
    }
    windows = aggregate_windows(slots, keys, "slot_start", **aggregates)
    return windows.filter(col("request_count") > col("earlier_count"))


def distinct_per_window(requests: DataFrame, **values: Column) -> DataFrame:
    """Return exact distinct counts of non-null strings for each ``window_start`` that has any.

    The windows of a tile that contain a value are encoded as a bitmask, so each value is
    shuffled once per tile rather than once per window.
    """
    slot = period_index("event_time", SLOT_S)
    overlap = SLOTS_PER_WINDOW - 1
    tiles = sequence(floor_div(slot - overlap, TILE_SLOTS), floor_div(slot, TILE_SLOTS))
    first_slot = col("tile_no") * TILE_SLOTS
    base_mask = lit(2**SLOTS_PER_WINDOW - 1)
    window_mask = shiftright(
        call_function("shiftleft", base_mask, (slot - first_slot).cast("int")), overlap
    )

    def build_count_array(kind: int) -> Column:
        sums = (
            f"sum(IF(kind = {kind}, getbit(bits, {bit}), 0))"
            for bit in range(TILE_SLOTS)
        )
        return expr(f"array({', '.join(sums)})")

    return (
        requests.select(
            "event_time", explode_cases(("kind", "value"), enumerate(values.values()))
        )
        .filter(col("value").isNotNull())
        .withColumn("tile_no", explode(tiles))
        .groupBy("tile_no", "kind", "value")
        .agg(bit_or(window_mask).alias("bits"))
        .groupBy("tile_no")
        .agg(*[build_count_array(kind).alias(name) for kind, name in enumerate(values)])
        .withColumn("place", explode(sequence(lit(0), lit(TILE_SLOTS - 1))))
        .select(
            timestamp_seconds((first_slot + col("place")) * SLOT_S).alias(
                "window_start"
            ),
            *[get(name, col("place")).alias(name) for name in values],
        )
        .filter(sum(map(col, values)) > 0)
    )


def threshold_anomalies(counts: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Filter to windows whose request count is strictly above the threshold."""
    return counts.filter(col("request_count") > threshold)


def flatten_windows(counts: DataFrame) -> DataFrame:
    """Format the window bounds as second-precision strings to match the metrics log."""
    return counts.withColumns(
        {
            name: format_timestamp_seconds(name)
            for name in ("window_start", "window_end")
        }
    )


def first_windows(counts: DataFrame, limit: int | None = 20) -> DataFrame:
    """Return the earliest ``limit`` windows in time order, or all if ``limit`` is ``None``."""
    ordered = counts.orderBy("window_start")
    return ordered if limit is None else ordered.limit(limit)


def count_slots_per_window(size_s: int, slide_s: int) -> int:
    """Return the number of slots in a window."""
    if slide_s <= 0 or size_s <= 0 or size_s % slide_s:
        raise ValueError(
            f"window size {size_s} must be a positive multiple of slide {slide_s}"
        )
    return size_s // slide_s


def group_by_slot(
    requests: DataFrame, *keys: Column | str, slot_s: int = SLOT_S
) -> GroupedData:
    """Group rows by ``slot_start`` (``event_time`` floored to its slot) and ``keys``."""
    return requests.groupBy(floor_time("event_time", slot_s).alias("slot_start"), *keys)


def slot_counts(
    requests: DataFrame, *keys: Column | str, slot_s: int = SLOT_S
) -> DataFrame:
    """Compute ``request_count`` per non-empty slot and ``keys``."""
    return group_by_slot(requests, *keys, slot_s=slot_s).agg(
        count("*").alias("request_count")
    )


def explode_windows(
    slots: DataFrame, size_s: int = WINDOW_S, slide_s: int = SLOT_S
) -> DataFrame:
    """Explode each row into every window containing its ``slot_start``, adding ``window_start``."""
    exploded = slots.withColumn(
        "_back", explode(expr(f"sequence(0, {size_s - 1}, {slide_s})"))
    )
    window_start = add_seconds("slot_start", -col("_back"))
    return exploded.withColumn("window_start", window_start).drop("_back")
