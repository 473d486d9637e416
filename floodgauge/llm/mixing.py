"""Mix sources to target weights by sampling whole documents to fill each source's budget.

Each source is first repeated in full as many times as its target allows. To fill the remainder, its
documents are counted by exact length, a bounded knapsack sets a quota for each length, and a seeded
hash (the *draw*) selects the documents. Only the counts are gathered in a single task: a source of
``n`` words has fewer than ``sqrt(2 * n)`` distinct lengths.

The result is a sampling *plan* for each source and length, which holds the highest selected draw.
Each document's draw is compared with that cutoff, so texts are never sorted or ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    nullif,
    octet_length,
    regexp_count,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from floodgauge.llm.frames import (
    WORD_PATTERN,
    stored,
    text_or_empty,
    unique_column_name,
)
from floodgauge.operators.projection import with_column_once
from floodgauge.sources.scratch import working_folder

BROADCAST_BYTES = 2**25

# A draw's leading bits are its hash bucket (lane). Only one bucket per source and length is sorted.
_LANE_BITS = 12
# Estimated size of one plan in a hash table, excluding the source name.
_PLAN_BYTES = 128
_LENGTH_KEYS = ["pool", "size"]
# Budget reserved for the knapsack solver; a wider margin is tried if there is no exact solution.
_MARGINS = (2**14, 2**17, 2**20)


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``.

    Sources are sorted in code point order, nulls last.
    """
    index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(lit([float(value) for value in cycle]), index % len(cycle))
    return (
        docs.select(col("source").cast("string"))
        .distinct()
        .withColumn("weight", weight)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 1,
    size: Column | None = None,
    seed: int = 0,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Compute how many copies of each document to sample so that sources match their weights.

    ``docs`` has ``doc_id`` and ``source``; ``size`` is the document length and defaults to the word
    count of ``text``. ``weights`` has ``source`` and ``weight``. A budget of ``budget_share`` times
    the total size is split across sources by weight. Each target is capped at ``max_repeats`` times
    the source size, and the excess is redistributed. Every row is returned with ``size``,
    ``source_size``, ``target``, ``copies`` and ``taken`` (``copies`` times ``size``).

    For each source, ``taken`` sums to the rounded target, or as close as the knapsack can get with
    the available lengths. Copy counts within a source differ by at most one, and sampling is
    deterministic for a given seed regardless of partitioning. Plans that fit in ``broadcast_bytes``
    are broadcast to avoid shuffling the documents. Otherwise a salted join is used.

    Null is treated as a separate source, and sources without a positive weight are not sampled.
    Null text has size 0, and documents of size 0 are never sampled. Long documents are not
    truncated. Every row counts as a document, including duplicates and rows with a null id; rows
    with the same id, source and size are interchangeable. Empty input gives empty output. Input
    columns are preserved unless an added column has the same name.
    """
    if budget_share < 0 or max_repeats < 1:
        raise ValueError(
            "budget_share must not be negative, and max_repeats at least 1"
        )
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    draw = xxhash64(lit(seed), "doc_id")
    bucket = shiftright(draw, 64 - _LANE_BITS)
    entry_col, plan_col, extra_copy_col = (
        unique_column_name(docs, name) for name in ("entry", "plan", "drawn")
    )
    keyed_docs = with_column_once(
        docs,
        entry_col,
        struct(
            _source_join_key(),
            size.alias("size"),
            bucket.alias("lane"),
            draw.alias("draw"),
        ),
    )
    with working_folder(docs.sparkSession) as folder:
        entries = stored(keyed_docs.select(f"{entry_col}.*"), folder)
        bucket_counts = stored(entries.groupBy(*_LENGTH_KEYS, "lane").count(), folder)
        sources = stored(_weighted_sources(bucket_counts, weights), folder)
        sources = _with_targets(sources, budget_share, max_repeats)
        quotas = stored(_compute_quotas(bucket_counts, sources, seed), folder)
        plans = stored(_with_draw_cutoffs(quotas, bucket_counts, entries))
        plan_bytes, tie_count = plans.agg(
            F.sum(octet_length("pool") + _PLAN_BYTES), F.count("tied_places")
        ).first()
        if (plan_bytes or 0) <= broadcast_bytes:
            join_keys, join_hint = _LENGTH_KEYS, "broadcast"
        else:
            join_keys, join_hint = [*_LENGTH_KEYS, "lane"], "merge"
            plans = stored(bucket_counts.select(join_keys).join(plans, _LENGTH_KEYS))

    docs_with_plan = keyed_docs.join(
        plans.select(struct("*").alias(plan_col)).hint(join_hint),
        [col(entry_col)[key] == col(plan_col)[key] for key in join_keys],
    )
    size = col(entry_col)["size"]
    plan = col(plan_col)
    copies = when(size > 0, plan["passes"] + col(extra_copy_col).cast("int")).otherwise(
        0
    )
    output_columns = {
        "size": size,
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies.cast("int"),
        "taken": copies * size,
    }
    flagged_docs = _with_extra_copy_flag(
        docs_with_plan, extra_copy_col, draw, plan, has_ties=tie_count > 0
    )
    return flagged_docs.withColumns(output_columns).drop(
        entry_col, plan_col, extra_copy_col
    )


def expand_copies(df: DataFrame) -> DataFrame:
    """Repeat each row of the ``mix_sources`` output ``copies`` times."""
    copy_col = unique_column_name(df, "copy")
    return df.withColumn(copy_col, explode(array_repeat(lit(0), col("copies")))).drop(
        copy_col
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each positive length to select to get closest to ``budget``.

    All but a margin of the budget is allocated proportionally, which preserves the source's length
    distribution. The knapsack solver fills the remainder. If it finds no exact solution, the margin
    is widened; the result is optimal for budgets within the widest margin.
    """
    rng = np.random.default_rng(seed % 2**64)
    best = np.zeros_like(counts)
    for margin in _MARGINS:
        if best @ lengths == budget:
            break
        selected = _allocate_proportionally(
            lengths, counts, max(budget - margin, 0), rng
        )
        selected += _solve_knapsack(
            lengths, counts - selected, budget - selected @ lengths, rng
        )
        best = min(
            best, selected, key=lambda candidate: abs(candidate @ lengths - budget)
        )
    return best


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Select the same fraction of each length, longest first so shorter ones absorb rounding."""
    fraction = budget / (counts @ lengths)
    selected = np.zeros_like(counts)
    running_target = 0.0
    allocated = 0
    for index in np.argsort(-lengths):
        length = int(lengths[index])
        count = int(counts[index])
        running_target += fraction * length * count
        target_count = int((running_target - allocated) / length + rng.random())
        selected[index] = max(
            min(target_count, count, (budget - allocated) // length), 0
        )
        allocated += length * int(selected[index])
    return selected


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve bounded subset sum by binary splitting of counts into 0/1 bundles of 1, 2, 4, etc.

    The DP table stops at twice the budget, since any larger sum is worse than selecting nothing.
    """
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(len(reachable), np.int32)
    bundles = []
    for index in rng.permutation(len(lengths)):
        remaining, bundle_size = int(counts[index]), 1
        while remaining and not reachable[budget]:
            bundle_size = min(bundle_size, remaining)
            weight = bundle_size * int(lengths[index])
            new_sums = (
                np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
            )
            reachable[new_sums], last_bundle[new_sums] = True, len(bundles)
            bundles.append((index, bundle_size))
            remaining = remaining - bundle_size
            bundle_size = 2 * bundle_size
    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        index, bundle_size = bundles[last_bundle[total]]
        selected[index] += bundle_size
        total -= bundle_size * lengths[index]
    return selected


def _source_join_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("")).alias(
        "pool"
    )


def _weighted_sources(bucket_counts: DataFrame, weights: DataFrame) -> DataFrame:
    sizes = bucket_counts.groupBy("pool").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    return sizes.join(source_weights, "pool", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the size per unit weight until no new cap is hit."""
    weight = col("weight")
    cap = col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        remaining = F.sum("source_size") * budget_share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = next_scale


def _compute_quotas(
    bucket_counts: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Return source statistics and the quota of extra copies for each source and length."""
    budget = F.round("target").cast("long")
    source_size = greatest("source_size", lit(1))
    sources = sources.withColumns(
        {"passes": floor(budget / source_size), "rest": budget % source_size}
    )
    length_counts = (
        bucket_counts.groupBy(*_LENGTH_KEYS)
        .agg(F.sum("count").alias("count"))
        .join(sources, "pool")
    )
    quotas = length_counts.groupBy("pool").applyInArrow(
        lambda counts: _fit_source_quotas(counts, seed),
        length_counts.withColumn("quota", col("count")).schema,
    )
    return quotas.select(*_LENGTH_KEYS, "source_size", "target", "passes", "quota")


def _fit_source_quotas(source: pa.Table, seed: int) -> pa.Table:
    source = source.sort_by("size")
    lengths = source["size"].to_numpy()
    counts = source["count"].to_numpy()
    budget = source["rest"][0].as_py()
    has_words = lengths > 0
    quota = np.zeros_like(counts)
    quota[has_words] = fit_budget(
        lengths[has_words], counts[has_words], budget, seed + budget
    )
    return source.append_column("quota", pa.array(quota))


def _with_draw_cutoffs(
    quotas: DataFrame, bucket_counts: DataFrame, entries: DataFrame
) -> DataFrame:
    """Convert each quota to a ``last_draw`` cutoff by finding its bucket, then the draw within it.

    If rows tie at the cutoff and not all fit in the quota, ``tied_places`` is the number that do.
    Bucket counts and entries grow with the corpus, so neither is ever broadcast.
    """
    cutoff_buckets = _find_quota_cutoff(
        bucket_counts.join(quotas.hint("merge"), _LENGTH_KEYS), "lane"
    )
    draw_counts = (
        entries.join(cutoff_buckets.hint("merge"), [*_LENGTH_KEYS, "lane"])
        .groupBy(*_LENGTH_KEYS, "quota", "draw")
        .count()
    )
    cutoff_draws = _find_quota_cutoff(draw_counts, "draw").select(
        *_LENGTH_KEYS,
        col("draw").alias("last_draw"),
        nullif("quota", "count").alias("tied_places"),
    )
    return quotas.drop("quota").join(cutoff_draws.hint("merge"), _LENGTH_KEYS, "left")


def _find_quota_cutoff(counts: DataFrame, order_col: str) -> DataFrame:
    """Return the row where the cumulative ``count`` reaches ``quota``, with the remaining quota."""
    prior_count = F.sum("count").over(
        Window.partitionBy(*_LENGTH_KEYS).orderBy(order_col)
    ) - col("count")
    remaining = counts.withColumn("quota", col("quota") - prior_count)
    return remaining.filter(col("quota").between(1, col("count")))


def _with_extra_copy_flag(
    docs: DataFrame, flag_col: str, draw: Column, plan: Column, has_ties: bool
) -> DataFrame:
    """Flag the rows that get an extra copy. Only rows tied at the cutoff are ranked."""
    within_cutoff = (draw <= plan["last_draw"]).eqNullSafe(True)
    if not has_ties:
        return docs.withColumn(flag_col, within_cutoff)
    is_tied = plan["tied_places"].isNotNull() & (draw == plan["last_draw"])
    tie_rank = row_number().over(
        Window.partitionBy(plan["pool"], plan["size"]).orderBy("doc_id")
    )
    tied_docs = docs.filter(is_tied).withColumn(
        flag_col, tie_rank <= plan["tied_places"]
    )
    return docs.filter(~is_tied).withColumn(flag_col, within_cutoff).union(tied_docs)
