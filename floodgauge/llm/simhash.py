"""Near-duplicate document detection using SimHash and pivot distance tables.

Each distinct fingerprint gets a vector of Hamming distances to a fixed set of pivots. By the
triangle inequality, the largest element-wise difference between two vectors is a lower bound on
the distance between their fingerprints. Pairs are pruned by that bound, and the few remaining
candidates are verified.

Each table covers a *cell*, a bounded partition of the fingerprints. An oversized cell is split
without losing matches: its varying bits are assigned round-robin to ``max_bits + 1`` blocks, so
every matching pair agrees on at least one whole block, and the cell is partitioned once per block.
"""

from __future__ import annotations

import itertools
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from floodgauge.llm.frames import (
    document_key_columns,
    ceil_div,
    stored,
    text_or_empty,
    unique_column_name,
)
from floodgauge.operators.graphs import connected_components
from floodgauge.operators.groups import with_group_totals
from floodgauge.sources.filesystem import Location
from floodgauge.sources.scratch import working_folder

CELL_ROWS = 2048
PIVOTS = 32

_BITS = 64
_SHINGLE_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_TILE_ROWS = 128
_NUM_SALTS = 1024


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text as a signed long.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle. A null text, or one with no words, hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(t, shingle_words) for t in texts.to_pylist()], pa.int64()
        )

    return fingerprints(text_or_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 3,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest ``doc_id`` in the connected component.

    Null texts and texts with no words have fingerprint zero and are matched like any other. Long
    texts are not truncated. Each input row produces one output row, including duplicates. Rows
    with a null id are included, but ``component_id`` is null only if the component has no other
    id. Empty input returns no rows, and other columns are ignored.
    """
    return _with_group_representatives(docs, shingle_words, max_bits, cell_rows).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 3,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the smallest id is kept, nulls last. Ties are broken by text hash, and arbitrarily
    among rows with the same id and text.
    """
    keys = {
        unique_column_name(docs, name): key
        for name, key in document_key_columns().items()
    }
    representatives = (
        _with_group_representatives(docs, shingle_words, max_bits, cell_rows)
        .filter("doc = leader.doc AND variant = leader.variant")
        .select("doc", "variant")
        .toDF(*keys)
    )
    representative_docs = docs.withColumns(keys).join(
        representatives, list(keys), "left_semi"
    )
    return representative_docs.dropDuplicates(list(keys)).drop(*keys)


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_bits: int,
    cell_rows: int,
    folder: Location | None = None,
) -> DataFrame:
    """Build edges that preserve the connected components of the ``fingerprint`` similarity graph.

    Each cell emits a spanning forest, which avoids emitting every pair in a dense cluster.
    """
    if max_bits < 0 or cell_rows < 2**max_bits:
        raise ValueError(
            "max_bits must not be negative, and cell_rows at least 2 ** max_bits"
        )
    root_cell = lit(0).cast("long").alias("cell")
    members = stored(fingerprints.select(root_cell, "fingerprint"), folder)
    bounded_dfs = []
    while not (
        oversized := stored(_find_oversized_cells(members, max_bits, cell_rows), folder)
    ).isEmpty():
        bounded_dfs.append(members.join(oversized, "cell", "left_anti"))
        part = pmod(
            xxhash64("cell", col("fingerprint").bitwiseAND(col("block"))), "parts"
        )
        members = stored(
            members.join(oversized, "cell")
            .withColumn("block", explode("blocks"))
            .select(xxhash64("cell", "block", part).alias("cell"), "fingerprint"),
            folder,
        )
    return (
        reduce(DataFrame.union, bounded_dfs, members)
        .groupBy("cell")
        .applyInArrow(
            lambda cell: _build_spanning_forest(cell, max_bits), "one long, other long"
        )
    )


def find_close_pairs(
    fingerprints: np.ndarray, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of unsigned fingerprints within Hamming distance ``max_bits``."""
    pivots = np.random.default_rng(0).integers(2**_BITS, size=PIVOTS, dtype=np.uint64)
    order = np.argsort(np.bitwise_count(fingerprints ^ pivots[0]))
    distance_table = np.bitwise_count(pivots[:, None] ^ fingerprints[order]).astype(
        np.int8
    )
    limits = np.searchsorted(
        distance_table[0], distance_table[0].astype(int) + max_bits, "right"
    )
    candidates = []
    for start in range(0, len(order), _TILE_ROWS):
        stop = min(start + _TILE_ROWS, len(order))
        lower_bound = np.zeros((stop - start, limits[stop - 1] - start), np.int8)
        for distances in distance_table:
            diff = distances[start:stop, None] - distances[start : limits[stop - 1]]
            np.maximum(lower_bound, np.abs(diff, out=diff), out=lower_bound)
        candidates.append(np.argwhere(lower_bound <= max_bits) + start)
    pairs = np.concatenate(candidates)
    left, right = order[pairs[pairs[:, 0] < pairs[:, 1]]].T
    is_match = np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_bits
    return left[is_match], right[is_match]


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    offsets = range(min(shingle_words, len(words)))
    shingles = map(
        b" ".join, zip(*(itertools.islice(words, offset, None) for offset in offsets))
    )
    hashes = map(xxhash.xxh64_digest, shingles, itertools.repeat(_SHINGLE_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while batch := b"".join(itertools.islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_bits: int, cell_rows: int
) -> DataFrame:
    """Return each document's keys and fingerprint, plus the keys of its group's first document."""
    keys = [key.alias(name) for name, key in document_key_columns().items()]
    hashed = docs.select(
        col("doc_id").cast("long"),
        *keys,
        simhash("text", shingle_words).alias("fingerprint"),
    )
    hashed = stored(hashed).withColumn("salt", pmod(xxhash64("doc"), lit(_NUM_SALTS)))
    with working_folder(docs.sparkSession) as folder:
        nodes = hashed.groupBy("fingerprint").agg(
            F.min(struct("doc", "variant", "doc_id")).alias("first"),
            sort_array(collect_set("salt")).alias("salts"),
        )
        nodes = stored(nodes, folder)
        roots = connected_components(
            build_fingerprint_edges(nodes, max_bits, cell_rows, folder)
        )
        components = nodes.join(
            roots, col("fingerprint") == col("node"), "left"
        ).select(
            "fingerprint",
            "first",
            "salts",
            coalesce("root", "fingerprint").alias("root"),
        )
        labeled = with_group_totals(
            components, ["root"], F.min("first").alias("leader")
        )
        lookup = stored(
            labeled.select("fingerprint", explode("salts").alias("salt"), "leader")
        )
    return hashed.join(lookup, ["fingerprint", "salt"])


def _find_oversized_cells(
    members: DataFrame, max_bits: int, cell_rows: int
) -> DataFrame:
    """Return the cells to split, with their block masks and the number of partitions per mask."""
    single_bits = array(*[shiftleft(lit(1).cast("long"), bit) for bit in range(_BITS)])
    varying_bits = F.filter(
        single_bits, lambda bit: bit.bitwiseAND(col("varying")) != 0
    )

    def build_block_mask(block_idx: int) -> Column:
        block_bits = F.filter(
            varying_bits, lambda _, index: index % (max_bits + 1) == block_idx
        )
        return aggregate(
            block_bits, lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return (
        members.groupBy("cell")
        .agg(
            count("*").alias("size"),
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying"),
        )
        .filter(col("size") > cell_rows)
        .select(
            "cell",
            ceil_div(2 * col("size"), cell_rows).alias("parts"),
            array(*map(build_block_mask, range(max_bits + 1))).alias("blocks"),
        )
    )


def _build_spanning_forest(cell: pa.Table, max_bits: int) -> pa.Table:
    fingerprints = np.sort(cell["fingerprint"].to_numpy())
    left, right = find_close_pairs(fingerprints.view(np.uint64), max_bits)
    root = np.arange(len(fingerprints))
    while (root[left] != root[right]).any():
        edge_roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (root != root[root]).any():
            root = root[root]
    has_parent = root != np.arange(len(root))
    return pa.table(
        {"one": fingerprints[has_parent], "other": fingerprints[root[has_parent]]}
    )
