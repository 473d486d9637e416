"""Tests for source mixing against hand-computed targets and brute-force budget fitting."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from floodgauge.llm.mixing import cyclic_weights, expand_copies, fit_budget, mix_sources
from floodgauge.llm.queries import source_mix
from tests.llm.builders import make_df, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def collect_totals_by_source(mixed_df) -> dict:
    totals = mixed_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    return {source: tuple(stats) for source, *stats in totals.collect()}


def test_small_budget_fit_matches_brute_force_optimum():
    rng = np.random.default_rng(0)
    for seed in range(200):
        lengths, counts = rng.choice(np.arange(1, 60), 4, replace=False), rng.integers(
            1, 5, 4
        )
        budget = int(rng.integers(0, counts @ lengths + 1))
        candidates = np.array(
            list(itertools.product(*(range(count + 1) for count in counts)))
        )
        sampled_counts = fit_budget(lengths, counts, budget, seed)
        assert ((0 <= sampled_counts) & (sampled_counts <= counts)).all()
        assert (
            abs(sampled_counts @ lengths - budget)
            == np.abs(candidates @ lengths - budget).min()
        )


def test_large_budget_is_met_exactly_without_length_bias():
    lengths = np.arange(50, 5000)
    counts = 10**10 // lengths
    budget = int(counts @ lengths * 0.37)
    sampled_counts = fit_budget(lengths, counts, budget)
    assert sampled_counts @ lengths == budget
    np.testing.assert_allclose(sampled_counts / counts, 0.37, atol=1e-4)


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Splitting 150 words 3:1:2 gives 75, 25 and 50. Source B is capped at 20, leaving 130 to split 1:2.
    # The null source then exceeds its cap of 80, which leaves 50 for source a.
    sizes = {"B": [4, 6], "a": [10, 10, 30, 0], None: [15, 25]}
    rows = [(None, source, "w " * size) for source in sizes for size in sizes[source]]
    docs = with_conflicting_columns(
        make_df(spark, [*rows, (1, "a", None)], DOCUMENT_SCHEMA),
        "size",
        "_lane",
        "weight",
    )
    mixed_df = mix_sources(docs, cyclic_weights(docs, (3, 1, 2)), 1.5, 2)
    assert collect_totals_by_source(mixed_df) == {
        "B": (10, 20, 20),
        "a": (50, 50, 50),
        None: (40, 80, 80),
    }
    assert [
        (row.weight, row["_lane"]) for row in expand_copies(mixed_df).collect()
    ] == [("weight", "_lane")] * 11


def test_sampling_depends_on_seed_not_partitioning(spark):
    rows = (
        [(n, "hot", "w w w") for n in range(300)]
        + [(0, "twice", "w w")] * 10
        + [(1, "x", "w")]
    )
    docs = make_df(spark, rows, DOCUMENT_SCHEMA)
    weights = make_df(
        spark, [("hot", 50.0), ("twice", 1.0)], "source string, weight double"
    )

    def collect_sample(df, seed):
        mixed_df = mix_sources(df, weights, budget_share=306 / 921, seed=seed)
        return sorted(expand_copies(mixed_df).select("source", "doc_id").collect())

    baseline = collect_sample(docs, 1)
    assert [row.source for row in baseline] == ["hot"] * 100 + ["twice"] * 3
    assert baseline == collect_sample(docs.repartition(5), 1) != collect_sample(docs, 2)


def test_avoids_shuffling_documents_unless_broadcast_limit_is_exceeded(spark):
    rows = [(n, "hot" if n % 3 else None, "w " * (n % 4)) for n in range(30_000)]
    docs = make_df(spark, rows, DOCUMENT_SCHEMA)
    weights = cyclic_weights(docs, (3, 1))
    broadcast_df, shuffled_df = (
        mix_sources(docs, weights, 0.8, broadcast_bytes=limit) for limit in (2**20, 0)
    )
    plans = [
        df._jdf.queryExecution().executedPlan().toString()
        for df in (broadcast_df, shuffled_df)
    ]
    assert "hashpartitioning" not in plans[0] and "Broadcast" not in plans[1]
    assert sorted(broadcast_df.collect()) == sorted(shuffled_df.collect())
    # The budget is 80% of 45,000 words, split 3:1.
    assert collect_totals_by_source(broadcast_df) == {
        "hot": (30_000, 27_000, 27_000),
        None: (15_000, 9000, 9000),
    }


def test_empty_input_returns_no_rows(spark):
    docs = make_df(spark, [], DOCUMENT_SCHEMA)
    assert mix_sources(docs, cyclic_weights(docs, (1,))).collect() == []


def test_source_mix_query_meets_targets(spark, small_dir):
    totals = collect_totals_by_source(source_mix(spark, small_dir)).values()
    sizes, targets, sampled_sizes = map(np.array, zip(*totals))
    assert targets.sum() == pytest.approx(1.5 * sizes.sum())
    assert (targets <= 2 * sizes).all()
    np.testing.assert_allclose(sampled_sizes, targets, rtol=1e-3)
