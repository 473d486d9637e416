"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is represented by an ordered list of its nearest pivots and added to the inverted files
of the first few. A query probes the files of its own nearest pivots, ranks their postings by the
footrule distance between permutations, and reranks the top candidates by exact inner product (based
on Amato and Savino, "Approximate similarity search in metric spaces using inverted files", 2008).

The *effort* parameter, from 0 to 1, is the fraction of files that a query probes. Its square is the
fraction of each file that is reranked. An effort of 1 gives an exact search.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    asc,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    hypot,
    lit,
    pmod,
    sequence,
    split,
    xxhash64,
)

from floodgauge.llm.arrays import sizes_to_offsets, ragged_indices, run_start_mask
from floodgauge.llm.frames import ceil_div, stored
from floodgauge.operators.groups import top_per_group

_QUERIES_PER_TASK = 2048
_PAIRS_PER_BATCH = 2**20
_PERMUTATION_SCHEMA = "vec_id long, vector array<double>, permutation array<smallint>"
_MATCH_SCHEMA = "query_id long, vec_id long, score double, effort double"


@dataclass(frozen=True)
class Pivots:
    """Reference unit vectors used to compute permutations.

    Indexed vectors are augmented with an extra coordinate so that they all have norm ``radius``,
    while queries are augmented with 0. A larger inner product then corresponds to a smaller angle.
    """

    directions: np.ndarray
    radius: float
    prefix_length: int

    def permute(
        self, batches: Iterable[pa.RecordBatch], lift: bool
    ) -> Iterator[pa.RecordBatch]:
        """Add a ``permutation`` column listing each vector's nearest pivots, nearest first."""
        pivot_count, dim = self.directions.shape
        chunk_size = max(_PAIRS_PER_BATCH // pivot_count, 1)
        for batch in batches:
            for chunk in (
                batch.slice(start, chunk_size)
                for start in range(0, len(batch), chunk_size)
            ):
                vectors = _lift_to_unit_sphere(
                    _to_matrix(chunk["vector"], dim - 1), self.radius if lift else 0.0
                )
                order = np.argsort(-vectors @ self.directions.T, kind="stable")
                nearest_pivots = order[:, : self.prefix_length].astype(np.int16)
                yield chunk.append_column("permutation", pa.array(list(nearest_pivots)))


@dataclass(frozen=True)
class PermutationIndex:
    """Inverted files, concatenated and partitioned into *cells* of about ``cell_rows`` postings.

    Small files share a cell and large files span several, which avoids task skew when vectors are
    clustered. File ``p`` starts at position ``file_offsets[p]``.
    """

    pivots: Pivots
    postings: DataFrame
    file_offsets: list[int]
    cell_rows: int


def build_index(
    embeddings: DataFrame,
    max_pivots: int = 4096,
    prefix_length: int = 128,
    files_per_vector: int = 2,
    cell_rows: int = 2**14,
    seed: int = 0,
) -> PermutationIndex:
    """Build an index from a DataFrame with an integer ``vec_id`` and an ``embedding`` column.

    The pivots are a seeded sample of ``4 * sqrt(rows)`` distinct vectors, capped at ``max_pivots``.

    A row is skipped if its id is null, or if its vector is null, empty, all zeros, or has a null or
    non-finite component. Shorter vectors are zero-padded. Empty input gives an index that returns
    no matches. Other columns are ignored.
    """
    if not (1 <= files_per_vector <= prefix_length < 2**8 and 1 <= max_pivots < 2**15):
        raise ValueError(
            "need 1 <= files_per_vector <= prefix_length < 256 and max_pivots < 32768"
        )
    vectors = _filter_valid_vectors(embeddings)
    pivots = _choose_pivots(vectors, max_pivots, prefix_length, seed)
    permutations = stored(
        vectors.mapInArrow(
            lambda batches: pivots.permute(batches, lift=True), _PERMUTATION_SCHEMA
        )
    )
    postings = permutations.withColumn(
        "file", explode(F.slice("permutation", 1, files_per_vector))
    )
    sizes = dict(postings.groupBy("file").count().collect())
    offsets = sizes_to_offsets(
        [sizes.get(file, 0) for file in range(len(pivots.directions))]
    ).tolist()
    start, stop = (
        _long_array_literal(offsets)[col("file") + shift] for shift in (0, 1)
    )
    position = start + pmod(xxhash64("vec_id", "vector"), stop - start)
    postings = postings.withColumn("cell", floor(position / cell_rows))
    return PermutationIndex(pivots, postings, offsets, cell_rows)


def search(
    index: PermutationIndex, queries: DataFrame, k: int, effort: float
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has the same columns and validity rules as the indexed table. A query never matches
    its own id. ``score`` is the double-precision inner product, with ties going to the smaller id.
    Queries with fewer than ``k`` matches fall back to an exact search, so they return fewer only if
    the index is too small. Rows that share an id are deduplicated, keeping the highest score.
    """
    if k < 1 or not 0 <= effort <= 1:
        raise ValueError("k must be positive and the effort between 0 and 1")
    encoded_queries = _compute_query_permutations(index, _filter_valid_vectors(queries))
    matches = stored(_search_top_k(index, encoded_queries, k, effort))
    complete_ids = matches.filter(col("rank") == k).select("query_id")
    matches = matches.join(complete_ids, "query_id", "left_semi")
    fallback_queries = stored(
        encoded_queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
    )
    if not fallback_queries.isEmpty():
        matches = matches.unionByName(_search_top_k(index, fallback_queries, k, 1.0))
    return matches.select("query_id", "rank", "vec_id", "score")


def effort_for_recall(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_queries: int = 128,
) -> float:
    """Return the minimum effort that achieves the target ``recall`` on a sample of the queries.

    Ground truth comes from comparing up to ``sample_queries`` queries with every indexed row.
    """
    sample = (
        _filter_valid_vectors(queries)
        .orderBy(xxhash64("vec_id"), "vector")
        .limit(sample_queries)
    )
    exact_matches = _search_top_k(
        index, _compute_query_permutations(index, sample), k, 1.0
    )
    efforts = [row.effort for row in exact_matches.select("effort").collect()]
    return float(np.quantile(efforts, recall, method="higher")) if efforts else 1.0


def footrule_distances(
    query_perms: np.ndarray, posting_perms: np.ndarray, pivot_count: int
) -> np.ndarray:
    """Compute pairwise Spearman footrule distances between two sets of permutation prefixes.

    Missing pivots rank just after the prefix. With weights decreasing from the prefix length to 1,
    and 0 for missing pivots, the distance is the sum of all weights minus twice the sum of the
    smaller weight of each shared pivot.
    """
    prefix_length = posting_perms.shape[1]
    rank_weights = np.arange(prefix_length, 0, -1, dtype=np.uint8)
    weights = np.zeros((pivot_count, len(posting_perms)), np.uint8)
    weights[posting_perms, np.arange(len(posting_perms))[:, None]] = rank_weights
    overlap = np.minimum(weights[query_perms.T], rank_weights[:, None, None]).sum(
        axis=0, dtype=np.uint16
    )
    return prefix_length * (prefix_length + 1) - 2 * overlap


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("vector", lambda value: value != 0)
    return vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _choose_pivots(
    vectors: DataFrame, max_pivots: int, prefix_length: int, seed: int
) -> Pivots:
    norm = aggregate("vector", lit(0.0), lambda acc, value: hypot(acc, value))
    row_count, dim, radius = vectors.agg(
        count("*"), F.max(F.size("vector")), F.max(norm)
    ).first()
    if not row_count:
        return Pivots(np.ones((1, 1)), 0.0, 1)
    hashed = vectors.select(
        xxhash64(lit(seed), "vector").alias("draw"), "vector"
    ).distinct()
    sample = (
        hashed.orderBy("draw")
        .limit(min(max_pivots, 4 * math.isqrt(row_count)))
        .toArrow()
    )
    directions = _lift_to_unit_sphere(
        _to_matrix(sample["vector"].combine_chunks(), dim), radius
    )
    return Pivots(directions, radius, min(prefix_length, len(directions)))


def _compute_query_permutations(
    index: PermutationIndex, vectors: DataFrame
) -> DataFrame:
    pivots = index.pivots
    return stored(
        vectors.mapInArrow(
            lambda batches: pivots.permute(batches, lift=False), _PERMUTATION_SCHEMA
        )
    )


def _long_array_literal(values: list[int]):
    """Build an ``array<long>`` literal from one string to avoid a JVM call per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def _search_top_k(
    index: PermutationIndex, queries: DataFrame, k: int, effort: float
) -> DataFrame:
    """Return the top ``k`` matches per query, with the minimum ``effort`` needed to find each."""
    pivots = index.pivots
    offsets = np.array(index.file_offsets)
    cell_rows = index.cell_rows

    @arrow_udf("array<long>")
    def get_probe_cells(vectors: pa.Array) -> pa.Array:
        return _select_probe_cells(vectors, pivots, offsets, cell_rows, effort)

    probes = queries.withColumn("cell", explode(get_probe_cells("vector")))
    blocks = probes.groupBy("cell").agg(
        ceil_div(count("*"), _QUERIES_PER_TASK).alias("blocks")
    )
    blocks = stored(blocks)
    probes = probes.join(blocks, "cell").withColumn(
        "block", pmod(xxhash64("vec_id"), "blocks")
    )
    postings = index.postings.join(blocks, "cell").withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    matches = (
        probes.drop("blocks")
        .groupBy("cell", "block")
        .cogroup(postings.drop("blocks").groupBy("cell", "block"))
        .applyInArrow(
            lambda query_table, cell: _search_cell(
                query_table, cell, pivots, k, effort
            ),
            _MATCH_SCHEMA,
        )
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"), F.min("effort").alias("effort"))
    )
    return top_per_group(matches, ["query_id"], [desc("score"), asc("vec_id")], k)


def _compute_probe_efforts(vectors: np.ndarray, pivots: Pivots) -> np.ndarray:
    """For each query and file, return the fraction of pivots closer than that file's pivot."""
    order = np.argsort(
        -_lift_to_unit_sphere(vectors, 0.0) @ pivots.directions.T, kind="stable"
    )
    efforts = np.empty(order.shape, np.float32)
    np.put_along_axis(
        efforts, order, np.arange(order.shape[1]) / order.shape[1], axis=1
    )
    return efforts


def _select_probe_cells(
    vectors: pa.Array,
    pivots: Pivots,
    offsets: np.ndarray,
    cell_rows: int,
    effort: float,
) -> pa.Array:
    pivot_count, dim = pivots.directions.shape
    first_cell = offsets[:-1] // cell_rows
    cell_counts = np.where(
        np.diff(offsets) > 0, (offsets[1:] - 1) // cell_rows - first_cell + 1, 0
    )
    file, cell_offset = ragged_indices(cell_counts)
    cell = first_cell[file] + cell_offset
    chunk_size = max(_PAIRS_PER_BATCH // pivot_count, 1)
    probes = []
    for start in range(0, len(vectors), chunk_size):
        efforts = _compute_probe_efforts(
            _to_matrix(vectors.slice(start, chunk_size), dim - 1), pivots
        )
        probes += [
            np.unique(cell[probe_mask[file]]) for probe_mask in efforts <= effort
        ]
    return pa.array(probes, pa.list_(pa.int64()))


def _search_cell(
    query_table: pa.Table, cell: pa.Table, pivots: Pivots, k: int, effort: float
) -> pa.Table:
    cell = cell.sort_by([("file", "ascending"), ("vec_id", "ascending")])
    queries = _VectorBatch.of(query_table, pivots)
    postings = _VectorBatch.of(cell, pivots)
    probe_efforts = _compute_probe_efforts(queries.values, pivots)
    files, starts, sizes = np.unique(
        cell["file"].to_numpy(), return_index=True, return_counts=True
    )
    top_k = _TopKMatches(len(queries.ids), k)
    for file, start, size in zip(files, starts, sizes):
        rerank_efforts = np.sqrt(np.arange(size) / size)
        rerank_efforts = rerank_efforts[rerank_efforts <= effort]
        active_idx = np.flatnonzero(probe_efforts[:, file] <= effort)
        chunk_size = max(2 * _PAIRS_PER_BATCH // (size * pivots.directions.shape[1]), 1)
        for chunk in (
            active_idx[i : i + chunk_size]
            for i in range(0, len(active_idx), chunk_size)
        ):
            distances = footrule_distances(
                queries.permutations[chunk],
                postings.permutations[start : start + size],
                len(pivots.directions),
            )
            candidates = (
                start + np.argsort(distances, kind="stable")[:, : len(rerank_efforts)]
            )
            scores = np.einsum(
                "qcd,qd->qc", postings.values[candidates], queries.values[chunk]
            )
            row, rank = np.nonzero(
                (scores >= top_k.floor[chunk, None])
                & (postings.ids[candidates] != queries.ids[chunk, None])
            )
            min_effort = np.maximum(
                probe_efforts[chunk[row], file], rerank_efforts[rank]
            )
            top_k.add(
                chunk[row],
                postings.ids[candidates[row, rank]],
                scores[row, rank],
                min_effort,
            )
    query_idx, *match_columns = top_k.settle()
    return pa.table(
        [queries.ids[query_idx], *match_columns],
        ["query_id", "vec_id", "score", "effort"],
    )


@dataclass(frozen=True)
class _VectorBatch:
    ids: np.ndarray
    values: np.ndarray
    permutations: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, pivots: Pivots) -> _VectorBatch:
        values = _to_matrix(
            table["vector"].combine_chunks(), pivots.directions.shape[1] - 1
        )
        flat_perms = table["permutation"].combine_chunks().flatten().to_numpy()
        return cls(
            table["vec_id"].to_numpy(),
            values,
            flat_perms.reshape(-1, pivots.prefix_length),
        )


class _TopKMatches:
    """Running top ``k`` distinct ids per query; ``floor`` is the minimum qualifying score."""

    def __init__(self, query_count: int, k: int):
        self.floor = np.full(query_count, -np.inf)
        self._k, self._waiting = k, 0
        self._parts = [
            tuple(np.empty(0, dtype) for dtype in (np.int64, np.int64, float, float))
        ]

    def add(
        self,
        query_idx: np.ndarray,
        vec_id: np.ndarray,
        score: np.ndarray,
        effort: np.ndarray,
    ):
        self._parts.append((query_idx, vec_id, score, effort))
        self._waiting += len(query_idx)
        if self._waiting > 2 * self._k * len(self.floor):
            self.settle()

    def settle(self) -> tuple[np.ndarray, ...]:
        query_idx, vec_id, score, effort = map(np.concatenate, zip(*self._parts))
        order = np.lexsort((effort, -score, vec_id, query_idx))
        order = order[run_start_mask(query_idx[order], vec_id[order])]
        order = order[np.lexsort((-score[order], query_idx[order]))]
        _, rank = ragged_indices(np.bincount(query_idx[order]))
        kth_idx = order[rank == self._k - 1]
        self.floor[query_idx[kth_idx]] = score[kth_idx]
        top_k = tuple(
            column[order[rank < self._k]]
            for column in (query_idx, vec_id, score, effort)
        )
        self._parts, self._waiting = [top_k], 0
        return top_k


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each to ``dim`` columns.

    Truncation does not affect inner products, since indexed vectors are zero beyond ``dim``.
    """
    row, column = ragged_indices(vectors.value_lengths().to_numpy())
    in_bounds = column < dim
    matrix = np.zeros((len(vectors), dim))
    matrix[row[in_bounds], column[in_bounds]] = vectors.flatten().to_numpy()[in_bounds]
    return matrix


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Divide vectors by ``radius`` and append a coordinate that gives them unit norm.

    If ``radius`` is 0, append a zero coordinate without scaling.
    """
    if not radius:
        return np.column_stack([vectors, np.zeros(len(vectors))])
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
    )
