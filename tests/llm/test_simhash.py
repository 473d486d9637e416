"""Test SimHash grouping against per-bit majority-vote fingerprints and an all-pairs search."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from floodgauge.llm.queries import simhash_components
from floodgauge.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.builders import (
    documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return set(components.values())


def reference_duplicate_groups(texts: dict[int, str | None]) -> list[tuple]:
    hashes = {doc_id: reference_fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a in hashes
        for b in hashes
        if (hashes[a] ^ hashes[b]).bit_count() <= 3
    ]
    groups = find_connected_components(hashes, edges)
    return sorted(
        (doc, f"{hashes[doc]:016x}", min(group)) for group in groups for doc in group
    )


def make_clustered_fingerprints() -> np.ndarray:
    """Build random fingerprints, a dense cluster, and a chain with Hamming distances of 2 to 4."""
    rng = np.random.default_rng(0)

    def random_bitmask(num_bits: int) -> int:
        return sum(1 << int(bit) for bit in rng.choice(64, num_bits, replace=False))

    values = rng.integers(2**64, size=200, dtype=np.uint64).tolist()
    values += [values[0] ^ random_bitmask(rng.integers(1, 5)) for _ in range(150)]
    for _ in range(150):
        values.append(values[-1] ^ random_bitmask(rng.integers(2, 5)))
    return np.unique(np.array(values, np.uint64))


def test_groups_match_reference_on_stored_documents(spark, tiny_dir, tiny_texts):
    assert sorted(
        simhash_components(spark, tiny_dir).collect()
    ) == reference_duplicate_groups(tiny_texts)


def test_groups_match_reference_on_edge_cases(spark):
    base = generate_text(600, 0)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE\ttwo",
        "one two",
        "É a b",
        "é a b",
        "a\u00a0b c\x1cd",
    ]
    texts += [
        generate_text(34_000, 1),
        *[f"{base} {generate_text(4 * n, 2)}" for n in range(12)],
    ]
    texts = dict(enumerate(texts, start=-3))
    docs = with_conflicting_columns(
        documents(spark, texts.items()), "fingerprint", "doc", "salt"
    )
    assert sorted(near_duplicate_groups(docs).collect()) == reference_duplicate_groups(
        texts
    )


@pytest.mark.parametrize("max_bits", [0, 3, 6])
def test_close_pairs_match_brute_force(max_bits):
    values = make_clustered_fingerprints()
    expected = np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= max_bits, 1)
    )
    assert (
        sorted(map(sorted, zip(*find_close_pairs(values, max_bits))))
        == expected.tolist()
    )


def test_splitting_oversized_buckets_preserves_components(spark):
    values = make_clustered_fingerprints()
    signed = values.view(np.int64)
    expected = signed[
        np.argwhere(np.bitwise_count(values[:, None] ^ values) <= 3)
    ].tolist()
    fingerprints_df = make_df(spark, zip(signed.tolist()), "fingerprint long")
    edges_df = build_fingerprint_edges(fingerprints_df, max_bits=3, cell_rows=32)
    assert "NestedLoop" not in edges_df._jdf.queryExecution().executedPlan().toString()
    edges = edges_df.collect()
    assert find_connected_components(
        signed.tolist(), edges
    ) == find_connected_components(signed.tolist(), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(50, 1)
    other = generate_text(50, 2)
    rows = [
        (7, text),
        (5, text),
        (5, text),
        (None, text),
        (5, other),
        (None, "x"),
        (9, None),
        (8, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "_doc", "variant")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted((row.text, row.doc_id) for row in deduplicated.collect()) == sorted(
        [(text, 5), (other, 5), ("x", None), ("", 8)]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
