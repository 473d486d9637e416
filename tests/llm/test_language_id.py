"""Tests for language identification against a byte-level reference coder and held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from floodgauge.llm.language_id import identify_languages, train_language_model
from floodgauge.llm.queries import language_predictions, load_corpus_table
from tests.llm.builders import documents, make_df, with_conflicting_columns

TRAINING_SAMPLES = [
    ("en", "the cat sat on the mat with the other cats"),
    ("en", "then"),
    ("en", "then"),
    ("de", "die Katze saß auf der Matte bei den anderen Katzen"),
    ("de", "a"),
    ("twin", "a"),
    ("twin", "die Katze saß auf der Matte bei den anderen Katzen"),
    ("fr", None),
    ("fr", ""),
    (None, "unlabelled"),
]


def make_training_df(spark, rows=TRAINING_SAMPLES):
    return with_conflicting_columns(
        make_df(spark, rows, "lang string, text string"), "gram", "count"
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_training_df(spark))


def reference_code_length(language: str, text: bytes, order: int = 3) -> float:
    next_byte_counts = defaultdict(Counter)
    for sample in (
        sample.encode() for lang, sample in TRAINING_SAMPLES if lang == language
    ):
        for end, byte in enumerate(sample):
            for start in range(max(end - order, 0), end + 1):
                next_byte_counts[sample[start:end]][byte] += 1
    bits = 0.0
    for end, byte in enumerate(text):
        excluded = set()
        for start in range(max(end - order, 0), end + 1):
            if counts := next_byte_counts[text[start:end]]:
                total = sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                ) + len(counts)
                bits += math.log2(total / (counts[byte] or len(counts)))
                if counts[byte]:
                    break
                excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_coder(model):
    texts = ["the mat", "", "t", "Katzen saßen", "th", "\x00ÿ€ then the cats sat"]
    assert list(model.trees) == ["de", "en", "twin"]
    expected = [
        [reference_code_length(lang, text.encode()) for lang in model.trees]
        for text in texts
    ]
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected, atol=1e-4)


@pytest.mark.parametrize("max_grams", [2**20, 3 * 290])
def test_next_byte_probabilities_sum_to_one(spark, max_grams):
    tree = train_language_model(make_training_df(spark), max_grams=max_grams).trees[
        "en"
    ]
    for context in (b"", b"t", b"the", b"zat", b"zzz"):
        ngrams = (int.from_bytes(b"\x01" + context) << 8) + np.arange(256)
        assert (2 ** -tree.code_lengths(ngrams)).sum() == pytest.approx(1, abs=1e-5)


def test_handles_edge_case_texts_ties_and_conflicting_columns(spark, model):
    german_then_english = "die Katze " * 1000 + "the other cat " * 200_000
    texts = [
        None,
        "",
        "12 + 3",
        "the cats",
        "the cats",
        "der Matte",
        german_then_english,
    ]
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "score", "_bits", "lang"
    )
    rows = identify_languages(docs, model).drop("text").orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        "und",
        "en",
        "en",
        "de",
        "en",
    ]
    assert [row.score for row in rows] == pytest.approx(
        [0, 0, 0, 1, 1, 0.5, 1], abs=0.01
    )
    assert rows[0]["_bits"] == "_bits"


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = train_language_model(make_training_df(spark, []))
    assert (
        identify_languages(documents(spark, [(None, "a")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, small_dir):
    labels = load_corpus_table(spark, small_dir, "documents").select("doc_id", "lang")
    rows = language_predictions(spark, small_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.95
