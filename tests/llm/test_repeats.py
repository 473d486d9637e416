"""Test byte- and word-level passage deduplication against a brute-force sliding-window scan."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
from collections.abc import Sequence

import numpy as np
import pytest

from floodgauge.catalog import get_expected_sql
from floodgauge.llm.arrays import combined
from floodgauge.llm.queries import repeated_byte_removal, repeated_word_removal
from floodgauge.llm.recompression import GrammarMatcher, remove_repeated_words
from floodgauge.llm.suffix_dedup import SuffixMatcher, remove_repeated_bytes
from floodgauge.llm.suffix_sort import MODULUS, sort_suffixes
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    documents,
    generate_text,
    run_duckdb_query,
    with_conflicting_columns,
)


def reference_keep_masks(
    texts: dict[int, Sequence], length: int
) -> dict[int, list[bool]]:
    seen, masks = set(), {}
    for doc_id, tokens in sorted(texts.items()):
        masks[doc_id] = [True] * len(tokens)
        for start in range(len(tokens) - length + 1):
            window = tokens[start : start + length]
            if window in seen:
                masks[doc_id][start : start + length] = [False] * length
            seen.add(window)
    return masks


def count_removed_spans(keep_mask: list[bool]) -> int:
    return sum(not keep for keep, _ in itertools.groupby(keep_mask))


def make_overlapping_texts() -> dict[int, str | None]:
    """Build exact duplicates, texts sharing a passage, periodic texts and edge cases."""
    rng = random.Random(1)
    shared = generate_text(30, 0)
    texts = [None, "", " \t\n", "short", "a" * 400, "ab " * 150, "é€ 😀\x0b" * 60]
    texts += [generate_text(60, 1)] * 30 + [f"{shared} {shared}"]
    for n in range(2, 50):
        texts.append(
            f"{generate_text(25, n)} {shared[n % 9 * 6 :]}\n{generate_text(25, n % 7 + 99)}"
        )
    texts += [" ".join(rng.choices(["x", "y"], [9, 1], k=300)) for _ in range(4)]
    texts += [
        f"{generate_text(9, 200 + size)}#{generate_text(40, 60)[:size]}{size}"
        for size in (99, 100, 101, 99)
    ]
    return dict(zip(rng.sample(range(-50, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("length", "group_segments"), [(100, 2048), (100, 24), (3, 2048)]
)
def test_byte_removal_matches_brute_force(spark, length, group_segments):
    texts = make_overlapping_texts()
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    masks = reference_keep_masks(encoded, length)
    rows = remove_repeated_bytes(
        documents(spark, texts.items()), length, group_segments
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        data = encoded[row.doc_id]
        keep_mask = masks[row.doc_id]
        runs = itertools.groupby(zip(keep_mask, data), key=lambda pair: pair[0])
        kept_spans = [bytes(byte for _, byte in run) for keep, run in runs if keep]
        assert row.kept_bytes == b"".join(kept_spans)
        assert row.kept_text == "".join(
            span.decode(errors="ignore") for span in kept_spans
        )
        assert (row.n_bytes, row.n_removed) == (len(data), keep_mask.count(False))
        assert len(row.removed_spans) == count_removed_spans(keep_mask)


@pytest.mark.parametrize(
    ("length", "group_segments"), [(20, 2048), (20, 24), (2, 2048)]
)
def test_word_removal_matches_brute_force(spark, length, group_segments):
    texts = make_overlapping_texts()
    words = {
        doc_id: tuple((text or "").encode().split()) for doc_id, text in texts.items()
    }
    masks = reference_keep_masks(words, length)
    rows = remove_repeated_words(
        documents(spark, texts.items()), length, group_segments
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        keep_mask = masks[row.doc_id]
        assert row.kept_text.encode() == b" ".join(
            itertools.compress(words[row.doc_id], keep_mask)
        )
        assert (row.n_words, row.n_removed) == (len(keep_mask), keep_mask.count(False))


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_handles_long_texts_null_ids_duplicates_and_conflicting_columns(spark, remove):
    long_text = generate_text(70_000, 1)
    passage = generate_text(40, 2)
    rows = [(1, long_text), (2, long_text), (None, passage), (3, passage), (3, passage)]
    rows += [(4, f"{generate_text(40, 3)} x"), (4, f"y {generate_text(40, 3)}")]
    extra_cols = (
        "doc",
        "_doc",
        "variant",
        "start",
        "_words",
        "a.b",
        "n_removed",
        "removed_spans",
    )
    result = remove(
        with_conflicting_columns(documents(spark, rows), *extra_cols)
    ).collect()
    texts_by_id = {
        key: [row.kept_text for row in result if row.doc_id == key] for key, _ in rows
    }
    assert sorted(len(text.split()) for text in texts_by_id.pop(4)) == [1, 41]
    assert texts_by_id == {1: [long_text], 2: [""], None: [""], 3: [passage, passage]}
    assert all(result[0][name] == name for name in extra_cols[:-2])


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).collect() == []


@pytest.mark.parametrize("modulus", [MODULUS, 257])
def test_suffix_sort_is_exact_despite_hash_collisions(modulus):
    rng = np.random.default_rng(0)
    for _ in range(20):
        data = rng.choice(np.array([0, 0, 0, 255], np.uint8), 200)
        starts, lengths = rng.integers(0, 160, 40), rng.integers(0, 41, 40)
        group_ids = np.repeat([0, 1, 2], [1, 30, 9])
        suffixes = [
            data[start : start + size].tobytes() for start, size in zip(starts, lengths)
        ]
        order, lcp = sort_suffixes(data, starts, lengths, group_ids, modulus)
        sorted_suffixes = [(group_ids[index], suffixes[index]) for index in order]
        assert sorted_suffixes == sorted(zip(group_ids, suffixes))
        assert lcp[1:].tolist() == [
            (
                len(os.path.commonprefix([left, right]))
                if left_group == right_group
                else -1
            )
            for (left_group, left), (right_group, right) in itertools.pairwise(
                sorted_suffixes
            )
        ]


@pytest.mark.parametrize(
    "matcher", [GrammarMatcher(20), GrammarMatcher(7), SuffixMatcher(24)]
)
def test_equal_windows_have_equal_anchors_regardless_of_context(matcher):
    rng = np.random.default_rng(1)
    for alphabet_size in (2, 3, 50):
        phrases = [
            rng.integers(0, alphabet_size, size) for size in (1, 2, 3, 5, 8, 21, 30)
        ]
        samples = rng.integers(0, 21, 900)
        text = np.concatenate([np.tile(phrases[n % 7], n % 3 + 1) for n in samples])
        positions, keys = matcher.anchors(combined(text.astype(np.uint64), 1))
        anchors = {}
        for start, (position, key) in enumerate(zip(positions, keys)):
            window = text[start : start + matcher.length].tobytes()
            assert 0 <= position - start < matcher.length
            assert anchors.setdefault(window, (position - start, key)) == (
                position - start,
                key,
            )
        assert len(anchors) < len(positions) == len(text) - matcher.length + 1


def test_byte_removal_on_stored_documents(spark, tiny_dir, tiny_texts):
    encoded = {doc_id: text.encode() for doc_id, text in tiny_texts.items()}
    expected = []
    for doc_id, mask in reference_keep_masks(encoded, 100).items():
        digest = hashlib.sha256(
            bytes(itertools.compress(encoded[doc_id], mask))
        ).hexdigest()
        expected.append(
            (doc_id, len(mask), mask.count(False), count_removed_spans(mask), digest)
        )
    assert sorted(repeated_byte_removal(spark, tiny_dir).collect()) == expected


def test_word_removal_on_stored_documents(spark, tiny_dir):
    expected = run_duckdb_query(
        tiny_dir, "documents", get_expected_sql(repeated_word_removal)
    )
    assert_same_rows(repeated_word_removal(spark, tiny_dir), expected)
