"""Find frequent items in possibly overlapping time spans without replicating rows per span.

Rows are partitioned into cells of bounded size: one hour, or one hash bucket (``lane``) of a busy
hour. Only the spans are replicated, to the cells they overlap. Within a cell, each span is a slice
of the rows sorted by time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    unix_micros,
    xxhash64,
)

from floodgauge.functions.numbers import floor_div
from floodgauge.functions.times import DAY_S, HOUR_S, period_index
from floodgauge.sources.scratch import materialize

_CELL_KEYS = ("hour", "lane")
_COUNT_COLUMNS = ["span_id", "item", "weight", "cell_total"]


class FrequentItems(NamedTuple):
    """The ``total`` weight and frequent ``items`` of each non-empty span."""

    totals: DataFrame
    items: DataFrame


def find_frequent_items(
    df: DataFrame,
    items: Column,
    label: Column,
    spans: DataFrame,
    min_support: float,
    cell_rows: int = 50_000,
) -> FrequentItems:
    """Find the exact set of items whose share of a span's weight exceeds ``min_support``.

    ``df`` needs a unique ``row_id``, a ``time`` and a positive bigint ``weight``. It is scanned
    three times, so materialize an expensive input first. ``items`` evaluates to an array of
    distinct bigints per row; nulls are ignored. A span has a ``span_id`` and runs from ``first`` to
    ``last``, inclusive. Each frequent ``item`` is returned with its ``weight``, the span's
    ``total`` and a ``label`` computed from ``item`` and the other columns of one matching row.

    The first pass keeps items that reach half of ``min_support`` within a cell, which bounds the
    undercount of any item. This leaves few candidates regardless of span length, and the second
    pass counts them exactly.
    """
    bucketed_rows, span_cells = _assign_cells(df, spans, cell_rows)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def apply_per_cell(
        spans_df: DataFrame, count_fn: Callable, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        # Build the item arrays after the shuffle because they are wider than their source columns.
        cells = bucketed_rows.repartition(num_partitions, *_CELL_KEYS).select(
            *_CELL_KEYS, "time", "weight", items.alias("items"), *extra_cols
        )
        schema = df.select(
            *[lit(None).cast("bigint").alias(n) for n in _COUNT_COLUMNS], *extra_cols
        ).schema
        spans_by_cell = spans_df.repartition(num_partitions, *_CELL_KEYS).groupBy(
            *_CELL_KEYS
        )
        return (
            cells.groupBy(*_CELL_KEYS)
            .cogroup(spans_by_cell)
            .applyInArrow(count_fn, schema)
        )

    weight_sum = F.sum("weight").alias("weight")
    partial_counts = materialize(
        apply_per_cell(
            span_cells,
            lambda cell, cell_spans: _find_local_candidates(
                cell, cell_spans, min_support / 2
            ),
        )
        .groupBy("span_id", "item")
        .agg(weight_sum, F.sum("cell_total").alias("cell_total"))
    )
    totals = partial_counts.filter(isnull("item")).select(
        "span_id", col("weight").alias("total")
    )
    max_undercount = (col("total") - col("cell_total")) * (min_support / 2)
    candidates = (
        partial_counts.join(totals, "span_id")
        .filter((col("weight") + ceil(max_undercount)) / col("total") > min_support)
        .groupBy("span_id")
        .agg(collect_list("item").alias("wanted"))
    )
    attribute_cols = df.drop("row_id", "time", "weight").columns
    exact_counts = (
        apply_per_cell(
            span_cells.join(candidates, "span_id"), _count_candidates, attribute_cols
        )
        .groupBy("span_id", "item")
        .agg(weight_sum, F.min(label).alias("label"))
        .join(totals, "span_id")
    )
    return FrequentItems(
        totals, exact_counts.filter(col("weight") / col("total") > min_support)
    )


def _assign_cells(
    df: DataFrame, spans: DataFrame, cell_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Assign rows to cells and explode spans by cell, converting times to epoch microseconds."""
    rows_with_hour = df.withColumns(
        {"hour": period_index("time", HOUR_S), "time": unix_micros("time")}
    )
    hours = materialize(
        rows_with_hour.groupBy("hour").agg(ceil(count("*") / cell_rows).alias("lanes"))
    )
    bucket = pmod(xxhash64("row_id"), col("lanes"))
    days = sequence(period_index("first", DAY_S), period_index("last", DAY_S))
    span_cells = (
        spans.withColumn("day", explode(days))
        .join(hours.withColumn("day", floor_div(col("hour"), DAY_S // HOUR_S)), "day")
        .filter(
            col("hour").between(
                period_index("first", HOUR_S), period_index("last", HOUR_S)
            )
        )
        .select(
            "span_id",
            *[unix_micros(bound).alias(bound) for bound in ("first", "last")],
            "hour",
            explode(sequence(lit(0), col("lanes") - 1)).alias("lane"),
        )
    )
    return rows_with_hour.join(hours, "hour").withColumn("lane", bucket), materialize(
        span_cells
    )


class _SpanSlice(NamedTuple):
    """A span's total weight within one cell, with each item's weight and an example row index."""

    span_id: int
    total: int
    items: np.ndarray
    weights: np.ndarray
    positions: np.ndarray


def _iter_span_slices(cell: pa.Table, spans: pa.Table) -> Iterator[_SpanSlice]:
    times = cell["time"].to_numpy()
    weights = cell["weight"].to_numpy()
    order = np.argsort(times)
    item_lists = cell["items"].take(order).combine_chunks()
    flat_items = item_lists.flatten()
    parent_indices = (
        pc.list_parent_indices(item_lists).filter(flat_items.is_valid()).to_numpy()
    )
    items = flat_items.drop_null().to_numpy()
    starts = np.searchsorted(times, spans["first"].to_numpy(), "left", order)
    stops = np.searchsorted(times, spans["last"].to_numpy(), "right", order)
    for span_id, start, stop in zip(spans["span_id"].to_pylist(), starts, stops):
        item_slice = slice(*np.searchsorted(parent_indices, (start, stop)))
        row_indices = order[parent_indices[item_slice]]
        unique_items, inverse = np.unique(items[item_slice], return_inverse=True)
        sums, example_indices = np.zeros((2, len(unique_items)), np.int64)
        np.add.at(sums, inverse, weights[row_indices])
        example_indices[inverse] = row_indices
        yield _SpanSlice(
            span_id,
            weights[order[start:stop]].sum(),
            unique_items,
            sums,
            example_indices,
        )


def _build_counts_table(
    span_id: int, total: int, items: Sequence, weights: Sequence
) -> pa.Table:
    columns = (np.full(len(items), span_id), items, weights, np.full(len(items), total))
    return pa.table(
        [pa.array(values, pa.int64()) for values in columns], names=_COUNT_COLUMNS
    )


def _find_local_candidates(
    cell: pa.Table, spans: pa.Table, min_support: float
) -> pa.Table:
    """Return each span's items that reach ``min_support`` within this cell.

    An extra row with a null item holds the span's total weight in the cell.
    """
    tables = [_build_counts_table(0, 0, [], [])]
    for span in _iter_span_slices(cell, spans):
        if span.total:
            is_frequent = span.weights >= min_support * span.total
            tables.append(
                _build_counts_table(
                    span.span_id,
                    span.total,
                    span.items[is_frequent],
                    span.weights[is_frequent],
                )
            )
            tables.append(
                _build_counts_table(span.span_id, span.total, [None], [span.total])
            )
    return pa.concat_tables(tables).combine_chunks()


def _count_candidates(cell: pa.Table, spans: pa.Table) -> pa.Table:
    """Return the weights of each span's candidate items in this cell, each with an example row."""
    tables = [_build_counts_table(0, 0, [], [])]
    example_indices = [np.zeros(0, np.int64)]
    for span, candidates in zip(_iter_span_slices(cell, spans), spans["wanted"]):
        is_candidate = np.isin(
            span.items, candidates.values.to_numpy(), assume_unique=True
        )
        tables.append(
            _build_counts_table(
                span.span_id,
                span.total,
                span.items[is_candidate],
                span.weights[is_candidate],
            )
        )
        example_indices.append(span.positions[is_candidate])
    counts = pa.concat_tables(tables)
    examples = cell.drop_columns([*_CELL_KEYS, "time", "weight", "items"]).take(
        np.concatenate(example_indices)
    )
    names = counts.column_names + examples.column_names
    return pa.table(counts.columns + examples.columns, names=names).combine_chunks()
