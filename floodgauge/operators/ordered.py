"""Ordered window computations over sequences that are too large for one task.

``Window.partitionBy(key).orderBy(...)`` sends all rows of a key to one task, or the entire table
if there is no key. These operators split the sort order into blocks, process the blocks in
parallel and exchange only a few rows per block. The results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    last,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    shiftright,
    unix_micros,
    when,
)

from floodgauge.functions.numbers import zero_if_null
from floodgauge.functions.times import (
    DAY_S,
    MICROS_PER_SECOND,
    add_seconds,
    period_index,
)


@dataclass(frozen=True)
class CumulativeAggregate:
    """An associative aggregate over a value expression.

    ``of_block`` aggregates a block given its value and position columns; ``of_frame`` computes
    the same aggregate of the value column over an ordered window frame.
    """

    value: Column
    of_block: Callable[[str, str], Column]
    of_frame: Callable[[str], Column]


def total(value: Column) -> CumulativeAggregate:
    """Define a cumulative sum of ``value``."""
    return CumulativeAggregate(value, lambda name, _: F.sum(name), F.sum)


def cumulative_max(value: Column) -> CumulativeAggregate:
    """Define a cumulative maximum of ``value``."""
    return CumulativeAggregate(value, lambda name, _: F.max(name), F.max)


def lowest(value: Column) -> CumulativeAggregate:
    """Define a cumulative minimum of ``value``."""
    return CumulativeAggregate(value, lambda name, _: F.min(name), F.min)


def latest(value: Column) -> CumulativeAggregate:
    """Define an aggregate that takes ``value`` from the last row in sort order."""
    return CumulativeAggregate(value, max_by, last)


def order_by_number(number_col: str) -> list[Column]:
    """Return sort columns for a unique 64-bit number (gaps allowed), in blocks of 4,096 values."""
    return [shiftright(number_col, 32), shiftright(number_col, 12), col(number_col)]


def order_by_day(time_col: str) -> list[Column]:
    """Return sort columns for a time series with a bounded daily row count, such as slots."""
    return [period_index(time_col, DAY_S), col(time_col)]


def order_by_timestamp(time_col: str) -> list[Column]:
    """Return sort columns for unique timestamps, which may reach a million a second in a flood."""
    return [period_index(time_col, DAY_S), period_index(time_col, 4), col(time_col)]


def with_cumulative_aggregates(
    df: DataFrame,
    order: Sequence[Column],
    keys: Sequence[str] = (),
    keep_order: bool = False,
    **aggregates: CumulativeAggregate,
) -> DataFrame:
    """Add each aggregate over all preceding rows with the same keys, or null if there are none.

    ``order`` lists non-null sort columns from the coarsest block down to the row's position. Each
    block is pre-aggregated to one row before any shuffle. Aggregating those rows recursively gives
    every block a seed row, which sorts ahead of the block's own rows. The input is read twice and
    shuffled once, so materialize it first if it is expensive. With ``keep_order``, the shuffle
    uses range partitioning, which samples the input and leaves the result sorted.
    """
    levels = [f"_level_{depth}" for depth in range(len(order))]
    projected = df.withColumns(
        {
            **dict(zip(levels, order)),
            **{name: agg.value for name, agg in aggregates.items()},
        }
    )
    return _aggregate_levels(projected, keys, levels, aggregates, keep_order).drop(
        *levels
    )


def number_rows(
    df: DataFrame, order: Sequence[Column], output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per key. See ``with_cumulative_aggregates`` for ``order``."""
    cumulative = with_cumulative_aggregates(df, order, keys, _earlier=total(lit(1)))
    return cumulative.withColumn(output_col, zero_if_null("_earlier") + 1).drop(
        "_earlier"
    )


def with_bounded_window_columns(
    df: DataFrame,
    order: str,
    block: Column,
    reach: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add window expressions that read at most ``reach`` preceding or following rows.

    ``columns`` builds the expressions from an ordered window spec. They are first evaluated
    within each block. The few boundary rows of all blocks then share one window partition per
    key, where those that depend on rows in another block are recomputed.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(order)
    position = row_number().over(block_window)

    def is_near_boundary(distance: int) -> Column:
        return (position <= distance) | lead(order, distance).over(
            block_window
        ).isNull()

    block_results = df.withColumn("_block", block).withColumns(
        {
            **columns(block_window),
            "_incomplete": is_near_boundary(reach),
            "_lane": when(~is_near_boundary(2 * reach), col("_block")),
        }
    )
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(order)
    corrected_cols = {
        name: when(col("_incomplete"), value).otherwise(col(name))
        for name, value in columns(boundary_window).items()
    }
    return block_results.withColumns(corrected_cols).drop(
        "_block", "_incomplete", "_lane"
    )


def trailing_sums(
    df: DataFrame,
    time_col: str,
    oldest_s: int,
    newest_s: int,
    block_s: int,
    **values: Column,
) -> DataFrame:
    """Add a rolling sum of each value from ``oldest_s`` to ``newest_s`` seconds back, inclusive.

    Rows are partitioned into time blocks and replicated to every block whose lookback needs them.
    Each sum is the difference of two running totals, so its cost is independent of window length.
    """
    source_block = period_index(time_col, block_s)
    blocks = sequence(
        source_block, period_index(add_seconds(time_col, oldest_s), block_s)
    )
    block_window = Window.partitionBy("_block").orderBy("_micros")

    def running_sum(value: Column, offset_us: int) -> Column:
        frame = block_window.rangeBetween(Window.unboundedPreceding, offset_us)
        return zero_if_null(F.sum(value).over(frame))

    sums = {
        name: running_sum(value, -newest_s * MICROS_PER_SECOND)
        - running_sum(value, -oldest_s * MICROS_PER_SECOND - 1)
        for name, value in values.items()
    }
    return (
        df.select(
            "*", unix_micros(time_col).alias("_micros"), explode(blocks).alias("_block")
        )
        .withColumns(sums)
        .filter(col("_block") == source_block)
        .drop("_micros", "_block")
    )


def _aggregate_levels(
    df: DataFrame,
    keys: Sequence[str],
    levels: Sequence[str],
    aggregates: Mapping[str, CumulativeAggregate],
    keep_order: bool = False,
) -> DataFrame:
    *block_cols, position_col = levels
    if block_cols:
        block_aggs = df.groupBy(*keys, *block_cols).agg(
            *[
                agg.of_block(name, position_col).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        seeds = _aggregate_levels(block_aggs, keys, block_cols, aggregates).dropna(
            "all", subset=list(aggregates)
        )
        df = df.unionByName(seeds, allowMissingColumns=True)
        if keep_order:
            df = df.repartitionByRange(*keys, *block_cols)
    preceding_window = (
        Window.partitionBy(*keys, *block_cols)
        .orderBy(asc_nulls_first(position_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    agg_exprs = {
        name: agg.of_frame(name).over(preceding_window)
        for name, agg in aggregates.items()
    }
    return df.withColumns(agg_exprs).filter(col(position_col).isNotNull())
