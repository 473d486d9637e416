"""Time span operators: gaps-and-islands merging and point-in-interval joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lag, lit, sequence, unix_micros, when

from floodgauge.functions.times import (
    MICROS_PER_SECOND,
    MINUTE_S,
    add_micros,
    period_index,
    timestamp_literal,
)
from floodgauge.sources.scratch import materialize

Measure = Callable[[str], Column]


@dataclass(frozen=True)
class BatchTimeRanges:
    """A few inclusive ranges of epoch microseconds that cover all timestamps in a batch.

    They provide predicates that can be pushed down to Parquet statistics, so a batch reads only
    stored rows close to its own timestamps, even if one of its messages arrives months late.
    """

    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, df: DataFrame, time_col: str, most_ranges: int = 16) -> BatchTimeRanges:
        """Split the batch's timestamps into ranges at the largest gaps, using per-minute bounds."""
        minute_bounds = df.groupBy(period_index(time_col, MINUTE_S)).agg(
            F.min(unix_micros(time_col)).alias("first"),
            F.max(unix_micros(time_col)).alias("last"),
        )
        gaps = minute_bounds.select(
            "first",
            lag("last").over(Window.orderBy("first")).alias("previous"),
            F.max("last").over(Window.partitionBy()).alias("end"),
        )
        gap_desc = (col("first") - col("previous")).desc_nulls_first()
        splits = sorted(gaps.orderBy(gap_desc).take(most_ranges))
        range_ends = [split.previous for split in splits[1:]] + [
            split.end for split in splits[-1:]
        ]
        return cls(tuple(zip((split.first for split in splits), range_ends)))

    def near(self, time_col: str, margin_s: int) -> Column:
        """Return a predicate for timestamps within ``margin_s`` seconds of any range."""
        return self.near_span(time_col, time_col, margin_s)

    def near_span(self, start_col: str, end_col: str, margin_s: int) -> Column:
        """Return a predicate for spans that overlap any range padded by ``margin_s`` seconds."""
        margin_us = margin_s * MICROS_PER_SECOND
        overlaps = (
            (col(end_col) >= timestamp_literal(low - margin_us))
            & (col(start_col) <= timestamp_literal(high + margin_us))
            for low, high in self.ranges
        )
        return reduce(or_, overlaps, lit(False))


def assign_island_ids(
    spans: DataFrame, group_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add ``piece_no``, an island ID shared by overlapping or adjacent spans within a group."""
    window = Window.partitionBy(*group_cols).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "piece_no", when(prev_max_end >= col(start_col), 0).otherwise(1)
    )
    return flagged.withColumn("piece_no", F.sum("piece_no").over(window))


def island_partition_key(keys: Sequence[str], block_col: str) -> Column:
    """Return the block ID for interior islands, and null for islands at a block boundary.

    Only the first and last island of a block can extend into another block. Grouping by this key
    co-locates those islands and leaves all others distributed by block.
    """
    last_island = F.max("piece_no").over(Window.partitionBy(*keys, block_col))
    return when((col("piece_no") > 1) & (col("piece_no") < last_island), col(block_col))


def merge_spans(
    spans: DataFrame,
    start_col: str,
    end_col: str,
    block_s: int,
    keys: Sequence[str] = (),
    **measures: Measure,
) -> DataFrame:
    """Merge overlapping or adjacent spans per key. A span that starts later must not end earlier.

    Each measure maps a column to an aggregate that can be reapplied to its partial results, such
    as ``F.sum`` or ``F.max``. Spans are first merged within blocks of ``block_s`` seconds, so a hot
    key is spread over many tasks and at most two of its rows per block need a cross-block merge.
    """
    agg_exprs = [measure(name).alias(name) for name, measure in measures.items()]

    def merge_within_partition(df: DataFrame, partition_col: str) -> DataFrame:
        group_cols = [*keys, partition_col]
        return (
            assign_island_ids(df, group_cols, start_col, end_col)
            .groupBy(*group_cols, "piece_no")
            .agg(
                F.min(start_col).alias(start_col),
                F.max(end_col).alias(end_col),
                *agg_exprs,
            )
        )

    islands = merge_within_partition(
        spans.withColumn("_block", period_index(start_col, block_s)), "_block"
    )
    merged = merge_within_partition(
        islands.withColumn("_lane", island_partition_key(keys, "_block")), "_lane"
    )
    return merged.select(*keys, start_col, end_col, *measures)


def join_within_spans(
    points: DataFrame,
    time_col: str,
    spans: DataFrame,
    start_col: str,
    end_col: str,
    keys: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join each point to the ``[start_col, end_col)`` spans with the same keys that contain it.

    Intended for spans that rarely overlap. Each span is exploded into one-minute bins, which turns
    the range join into an equi-join. The bins are materialized eagerly, so that Spark knows their
    size and can broadcast them instead of shuffling the points.
    """
    minutes = sequence(
        period_index(start_col, MINUTE_S),
        period_index(add_micros(end_col, -1), MINUTE_S),
    )
    binned_spans = materialize(spans.withColumn("_minute", explode(minutes)))
    rename_map = {name: f"_span_{name}" for name in (*keys, "_minute")}
    key_conditions = [
        col(name) == col(span_name) for name, span_name in rename_map.items()
    ]
    range_condition = (col(time_col) >= col(start_col)) & (col(time_col) < col(end_col))
    return (
        points.withColumn("_minute", period_index(time_col, MINUTE_S))
        .join(
            binned_spans.withColumnsRenamed(rename_map),
            [*key_conditions, range_condition],
            how,
        )
        .drop("_minute", *rename_map.values())
    )
