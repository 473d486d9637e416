"""Range joins between a time series and possibly overlapping ranges of any length.

Slots are grouped into cells of 1, 32, 32^2, ... slots. A range decomposes into small cells at its
boundaries and large ones in between, and each slot belongs to exactly one cell per level. The
range join then becomes an equi-join on cells, with a cost logarithmic in each range's length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    lit,
    sequence,
    shiftleft,
    shiftright,
    when,
)

from floodgauge.functions.numbers import zero_if_null
from floodgauge.functions.times import period_index
from floodgauge.profiles import SLOT_S
from floodgauge.sources.scratch import materialize

_CELL_BITS = 5

# Enough levels to span any two dates.
_LEVELS = 8


class SlotRanges:
    """An index of distinct rows, each a slot range from ``first`` to ``last`` time, inclusive."""

    def __init__(self, ranges: DataFrame, first: str, last: str):
        level = col("_level")
        cells = _covering_cells(
            period_index(first, SLOT_S), period_index(last, SLOT_S), level
        )
        self._columns = ranges.columns
        self._cells = materialize(
            ranges.withColumn("_level", explode(sequence(lit(0), lit(_LEVELS - 1))))
            .withColumn("_cell", explode(cells))
            .withColumn("_cell", _cell_key(col("_cell"), level))
        )
        self._levels = range(self._cells.agg(zero_if_null(F.max(level))).first()[0] + 1)

    def aggregate(
        self, series: DataFrame, time_col: str, **measures: Callable[[str], Column]
    ) -> DataFrame:
        """Aggregate the series rows within each range; ranges with no rows get nulls.

        Each measure maps a column to an aggregate that can be reapplied to its partial results.
        """
        agg_exprs = [measure(name).alias(name) for name, measure in measures.items()]
        cell_keys = array(*self._enclosing_cells(time_col))
        cell_aggs = (
            series.select(explode(cell_keys).alias("_cell"), *measures)
            .join(self._distinct_cells(), "_cell", "left_semi")
            .groupBy("_cell")
            .agg(*agg_exprs)
        )
        return (
            self._cells.join(cell_aggs, "_cell", "left")
            .groupBy(*self._columns)
            .agg(*agg_exprs)
        )

    def mark(self, series: DataFrame, time_col: str, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether each series row falls within any range."""
        cells, joined = self._distinct_cells(), series
        match_cols = [f"_match_{level}" for level in self._levels]
        for match_col, cell_key in zip(match_cols, self._enclosing_cells(time_col)):
            joined = joined.join(
                cells.toDF(match_col), col(match_col) == cell_key, "left"
            )
        return joined.select(
            *series.columns, coalesce(*match_cols).isNotNull().alias(output_col)
        )

    def _distinct_cells(self) -> DataFrame:
        return self._cells.select("_cell").distinct()

    def _enclosing_cells(self, time_col: str) -> list[Column]:
        slot = period_index(time_col, SLOT_S)
        return [
            _cell_key(shiftright(slot, _CELL_BITS * level), level)
            for level in self._levels
        ]


def _cell_key(cell_index: Column, level: Column | int) -> Column:
    return cell_index * _LEVELS + level


def _covering_cells(first_slot: Column, last_slot: Column, level: Column) -> Column:
    """Return the cells at ``level`` that are fully within a slot range but whose parent is not."""

    def contained_cell_bounds(bits: Column) -> tuple[Column, Column]:
        low = call_function("shiftright", first_slot - 1, bits) + 1
        return low, call_function("shiftright", last_slot + 1, bits)

    def cell_range(low: Column, high: Column) -> Column:
        return when(low < high, sequence(low, high - 1)).otherwise(array())

    low, high = contained_cell_bounds(level * _CELL_BITS)
    parent_low, parent_high = contained_cell_bounds((level + 1) * _CELL_BITS)
    boundary_cells = concat(
        cell_range(low, shiftleft(parent_low, _CELL_BITS)),
        cell_range(shiftleft(parent_high, _CELL_BITS), high),
    )
    return when(parent_low < parent_high, boundary_cells).otherwise(
        cell_range(low, high)
    )
