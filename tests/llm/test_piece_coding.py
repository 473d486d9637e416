"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from floodgauge.llm.piece_coding import (
    decode_batch,
    decode_pieces,
    encode_batch,
    encode_pieces,
    round_trip_pieces,
)
from floodgauge.llm.piece_model import PieceModel
from floodgauge.llm.queries import load_piece_model, piece_round_trip
from tests.llm.builders import documents, make_df, with_conflicting_columns

FRAGMENTS = [" ", "  ", "▁", "a", "aa", "the", "ing", "=", "-"]
FRAGMENTS += ["\r", "\n", "é", "中", "🦜", "<s>", "\0"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
TOKEN_IDS = (
    st.integers(0, 31_999)
    | st.integers(0, 270)
    | st.sampled_from([0, 1, 132, 153, 229, 28_705])
)


def in_two_steps(docs, model):
    return decode_pieces(encode_pieces(docs, model), model)


@pytest.fixture(params=[in_two_steps, round_trip_pieces])
def round_trip(request):
    return request.param


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXTS, max_size=6))
def test_encode_batch_matches_sentencepiece(model, library, texts):
    expected = [library.encode(text) for text in texts]
    assert encode_batch(pa.array(texts, pa.string()), model).to_pylist() == expected


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(TOKEN_IDS, max_size=8), max_size=6))
def test_decode_batch_matches_sentencepiece(model, library, rows):
    expected = [library.decode(ids) for ids in rows]
    assert (
        decode_batch(pa.array(rows, pa.list_(pa.int32())), model).to_pylist()
        == expected
    )


def test_round_trips_edge_case_and_long_texts(spark, model, library, round_trip):
    long_word = "".join(random.Random(0).choices("aeinrst", k=30_000))
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        long_word,
        long_word[:512],
        " " * 20_001,
        "a" * 20_001,
    ]
    texts += [" " * 500 + "x", "many words " * 100_000]
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "token_ids", "decoded", "other"
    )
    rows = round_trip(docs, model).orderBy("doc_id").collect()
    assert [row.token_ids for row in rows] == [
        library.encode(text or "") for text in texts
    ]
    assert [(row.decoded, row.other) for row in rows] == [
        (text or "", "other") for text in texts
    ]


def test_handles_null_token_ids_and_empty_input(spark, model, round_trip):
    df = make_df(spark, [(None,), ([],), ([None, 264],)], "token_ids array<int>")
    assert [row.decoded for row in decode_pieces(df, model).collect()] == ["", "", "a"]
    assert round_trip(documents(spark, []), model).collect() == []


def test_rejects_out_of_range_ids_and_unsupported_models(model, tmp_path):
    with pytest.raises(ValueError, match="between 0 and 31999"):
        decode_batch(pa.array([[32_000]]), model)
    (tmp_path / "defaults.model").write_bytes(b"")
    with pytest.raises(ValueError, match="BPE merges, byte fallback"):
        PieceModel.load(tmp_path / "defaults.model")


def test_round_trip_query_matches_sentencepiece(spark, tiny_dir, tiny_texts, library):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = {
        doc_id: library.encode(text) for doc_id, text in sorted(tiny_texts.items())
    }
    assert sorted(piece_round_trip(spark, tiny_dir).collect()) == [
        (
            doc_id,
            len(ids),
            hash_text(",".join(map(str, ids))),
            hash_text(library.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    ]
