"""Tests for the permutation index against brute-force nearest-neighbour search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from floodgauge.llm.neighbours import (
    build_index,
    effort_for_recall,
    footrule_distances,
    search,
)
from floodgauge.llm.queries import load_corpus_table, nearest_embeddings
from tests.llm.builders import make_df, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall_at_k(results: list, vectors: np.ndarray, k: int) -> float:
    """Return mean recall@k using every 20th vector as a query; IDs must be row indices."""
    recalls = []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ground_truth = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows]
        )
        recalls.append(len({row.vec_id for row in rows} & set(ground_truth)) / k)
    return np.mean(recalls)


def test_recall_on_stored_embeddings(spark, large_dir):
    df = load_corpus_table(spark, large_dir, "embeddings").orderBy("vec_id")
    vectors = np.array([row.embedding for row in df.collect()])
    assert (
        recall_at_k(nearest_embeddings(spark, large_dir).collect(), vectors, 20) >= 0.9
    )


def test_recall_on_clustered_vectors_with_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 16))[rng.integers(0, 30, 1500)]
    vectors = (vectors + 0.3 * rng.normal(size=vectors.shape)) * rng.uniform(
        0.7, 1.3, (1500, 1)
    )
    vectors[::3] = vectors[0]
    df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(df, cell_rows=200)
    queries = df.filter("vec_id % 20 = 0")
    assert (
        max(row["count"] for row in index.postings.groupBy("cell").count().collect())
        < 300
    )
    effort = effort_for_recall(index, queries, 10, recall=0.96, sample_queries=40)
    assert effort < 1
    assert recall_at_k(search(index, queries, 10, effort).collect(), vectors, 10) >= 0.9
    assert recall_at_k(search(index, queries, 10, 1.0).collect(), vectors, 10) == 1


def test_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [1.0, 2.0]),
        (5, [3.0]),
        (4, [1.0, 1.0]),
        (4, [1.0, 1.0]),
        (6, [-1.0, 0.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows += [
        (None, [9.0, 9.0]),
        *[(20 * n, vector) for n, vector in enumerate(invalid_vectors, start=1)],
    ]
    df = with_conflicting_columns(
        make_df(spark, rows, VECTOR_SCHEMA), "vector", "cell", "score", "rank"
    )
    result = search(build_index(df), df.filter("vec_id % 20 = 0"), 20, effort=0.0)
    assert sorted(result.collect()) == [(0, 1, 4, 3.0), (0, 2, 5, 3.0), (0, 3, 6, -1.0)]


def test_empty_index_returns_no_rows(spark):
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    query_df = make_df(spark, [(0, [1.0])], VECTOR_SCHEMA)
    index = build_index(empty_df)
    assert (
        search(index, query_df, 3, effort_for_recall(index, empty_df, 3, 0.9)).collect()
        == []
    )


def test_footrule_distances_sum_absolute_rank_differences():
    rng = np.random.default_rng(0)
    permutations = np.array([rng.permutation(300)[:255] for _ in range(6)])
    ranks = np.full((6, 300), 255)
    np.put_along_axis(ranks, permutations, np.arange(255), axis=1)
    expected = np.abs(ranks[:2, None] - ranks).sum(axis=2)
    np.testing.assert_array_equal(
        footrule_distances(permutations[:2], permutations, 300), expected
    )
