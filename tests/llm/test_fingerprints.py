"""Tests for the algebraic properties and similarity estimates of multiset fingerprints."""

from __future__ import annotations

import hashlib

import pytest
import xxhash
from pyspark.sql.functions import lit

from floodgauge.llm.fingerprints import (
    LANES,
    delete_paragraphs,
    fingerprint,
    fingerprint_documents,
    from_hex,
    insert_paragraphs,
    estimate_similarity,
    merge_fingerprints,
    to_hex,
)
from tests.llm.builders import documents, make_df, with_conflicting_columns


def plain_fingerprint(text: str | None) -> list[int]:
    digests = [
        hashlib.sha256(line).digest()
        for line in (text or "").encode().splitlines()
        if line
    ]
    seeds = [
        xxhash.xxh64_intdigest(lane.to_bytes(4, "little"), 42) for lane in range(LANES)
    ]
    return [
        sum(
            int.from_bytes(xxhash.xxh64_digest(d, seed), signed=True) >> 52
            for d in digests
        )
        for seed in seeds
    ]


def values(spark, *columns) -> tuple:
    return tuple(spark.range(1).select(*columns).first())


def of(text: str | None):
    return fingerprint(lit(text))


def test_fingerprints_match_reference_without_python_udfs(spark):
    texts = [None, "", "\n\n", "é", "é", "a\r\nb\n\na"]
    texts += ["x" * 2**21, "\n".join(map(str, range(3000)))]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "fingerprint"
    )
    result = fingerprint_documents(docs)
    assert [row.fingerprint for row in result.collect()] == list(
        map(plain_fingerprint, texts)
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    original, reordered, duplicated = values(
        spark, of("a\nb\nc"), of("c\n\na\nb"), of("a\nb\nc\nc")
    )
    assert original == reordered != duplicated


def test_incremental_updates_match_full_recomputation(spark):
    edited_col = insert_paragraphs(
        delete_paragraphs(of("a\nb\nb\nc"), lit("b\nc")), lit("d")
    )
    merged_col = merge_fingerprints(of("d"), of("b\na"))
    edited, merged, recomputed = values(spark, edited_col, merged_col, of("a\nb\nd"))
    assert edited == merged == recomputed


def test_sums_wrap_on_overflow_and_round_trip_through_hex(spark):
    int32_limits = [2**31 - 1, -(2**31)] * 8
    updated = insert_paragraphs(lit(int32_limits), lit("a"))
    restored = delete_paragraphs(from_hex(to_hex(updated)), lit("a"))
    assert values(spark, restored, to_hex(lit([-1, 10]))) == (
        int32_limits,
        "ffffffff0000000a",
    )


def test_similarity_approximates_paragraph_overlap(spark):
    def make_paragraphs(start: int) -> str:
        return "\n".join(f"paragraph {n}" for n in range(start, start + 400))

    pairs = [
        (make_paragraphs(0), make_paragraphs(shift)) for shift in (0, 100, 200, 400)
    ] + [(None, ""), ("", "a")]
    pairs_df = make_df(spark, pairs, "one string, other string")
    estimates = pairs_df.select(
        estimate_similarity(fingerprint("one"), fingerprint("other"))
    )
    actual = [row[0] for row in estimates.collect()]
    assert actual[:4] == pytest.approx([1, 0.75, 0.5, 0], abs=0.2)
    assert (actual[0], actual[4], actual[5]) == (1, 1, 0)
