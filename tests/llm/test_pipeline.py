"""Tests that each corpus pipeline stage applies its transformation, including to edge-case rows."""

from __future__ import annotations

from collections import Counter

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from floodgauge.llm.frames import stored
from tests.llm.builders import make_df, generate_text, with_conflicting_columns

DOCUMENT_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in DOCUMENT_COLUMNS.items()
)
ORIGINAL = generate_text(3000, 1)
PASSAGE = generate_text(60, 2)
LONG = generate_text(30_000, 3)
TEXTS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, f"{ORIGINAL} more"),
    (3, f"{generate_text(90, 4)}#{PASSAGE}"),
    (4, f"{generate_text(90, 5)}:{PASSAGE}"),
    (5, "12 34"),
    (6, None),
    (7, ""),
    (None, LONG),
]


def after(spark, stage_name: str) -> list:
    rows = [
        (doc_id, text, "en" if doc_id else None, None, len(text or ""))
        for doc_id, text in TEXTS
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA), "score", "copies", "kept_text", "decoded"
    )
    result = dict(STAGES)[stage_name](spark, docs, "unused")
    assert stage_name == "sentencepiece" or result.columns == list(DOCUMENT_COLUMNS)
    return result.collect()


def test_drops_documents_with_undetermined_language(spark):
    rows = after(spark, "language_id")
    assert Counter(row.doc_id for row in rows) == Counter([1, 1, 2, 3, 4, None])


def test_drops_documents_in_unseen_language(spark):
    rows = [
        (1, ORIGINAL, "en"),
        (2, PASSAGE, None),
        (3, "γράμματα άλλης γλώσσας", None),
    ]
    docs = make_df(spark, [(*row, None, None) for row in rows], DOCUMENT_SCHEMA)
    assert {row.doc_id for row in STAGES[0][1](spark, docs, "unused").collect()} == {
        1,
        2,
    }


def test_removes_near_duplicates(spark):
    rows = after(spark, "simhash_near_dedup")
    assert Counter(row.doc_id for row in rows) == Counter([1, 3, 4, 5, 6, None])


def test_removes_duplicate_passages(spark):
    rows = after(spark, "suffix_array_dedup")
    deduplicated_texts = {2: " more", 4: f"{generate_text(90, 5)}:"}
    expected = Counter(
        (doc_id, deduplicated_texts.get(doc_id, text)) for doc_id, text in TEXTS
    )
    assert Counter((row.doc_id, row.text) for row in rows) == expected
    assert all(row.n_chars == len(row.text or "") for row in rows)


def test_source_mixing_upsamples_whole_documents(spark):
    # After one epoch of 39,301 words, 19,651 remain in the budget. The short texts total 9,301,
    # which undershoots by 10,350, while the long text overshoots by only 10,349.
    copies = Counter(row.doc_id for row in after(spark, "source_mixing"))
    assert copies == {1: 2, 2: 1, 3: 1, 4: 1, 5: 1, None: 2}


def test_tokenizes_every_row(spark):
    rows = after(spark, "sentencepiece")
    assert [row.is_lossless for row in rows] == [True] * len(TEXTS)
    assert {row.doc_id for row in rows if not row.n_tokens} == {6, 7}


def test_all_stages_handle_empty_input(spark):
    docs = make_df(spark, [], DOCUMENT_SCHEMA)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, "unused"))
    assert docs.collect() == []


def test_pipeline_end_to_end(spark, tiny_dir, tiny_texts):
    rows = run(spark, tiny_dir).drop("token_ids").collect()
    copies = Counter(row.doc_id for row in rows)
    assert set(copies.values()) == {1, 2}
    assert (
        len({tiny_texts[doc_id] for doc_id in copies})
        == len(copies)
        > len(tiny_texts) / 2
    )
    assert all(row.is_lossless and row.n_tokens for row in rows)
