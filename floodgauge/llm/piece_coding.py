"""Vectorized SentencePiece BPE encoding and decoding.

The distinct words of a batch are laid out as one flat array of symbols. In each pass, a segmented
minimum finds the best-ranked pair of every word (leftmost on ties), those pairs are merged at once,
and the array is compacted to drop words with no mergeable pair left. This gives the same ids as
the sentencepiece library, which merges one pair of one text at a time.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, size

from floodgauge.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    frugal,
    sizes_to_offsets,
    slice_by_offsets,
)
from floodgauge.llm.frames import (
    configure_text_session,
    text_or_empty,
    unique_column_name,
)
from floodgauge.llm.piece_model import (
    NO_MERGE,
    SPACE_MARK,
    UNKNOWN_CHARACTER,
    PieceModel,
)
from floodgauge.operators.projection import with_column_once

_MERGED_MARKER = -2
# Intermediate arrays use about 40x the memory of the input batch.
_BYTES_PER_BATCH = 2**20
_IDS_PER_BATCH = 2**18
# The vectorized path needs one pass per merge, so the rare longer words use a heap instead.
_MAX_VECTORIZED_WORD_LENGTH = 512
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize ``text`` and add ``token_ids`` and ``n_tokens``, without BOS or EOS ids.

    Null and empty texts have no tokens, and invalid UTF-8 is replaced with U+FFFD. Texts and words
    are never truncated. Rows are encoded independently with no shuffle, so duplicate rows get the
    same ids and an empty input gives an empty output. Other columns pass through, unless an output
    column of the same name overwrites them.
    """
    configure_text_session(docs.sparkSession)

    @arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [encode_batch(batch, model) for batch in _slice_texts(texts)]
        )

    encoded_df = with_column_once(
        docs, "token_ids", encode_udf(make_valid_utf8(text_or_empty()))
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` text column.

    A null or empty list decodes to an empty string. Control ids and null ids produce no text, each
    invalid UTF-8 byte becomes U+FFFD, and an id outside the vocabulary raises an error. Other
    columns pass through; an existing ``decoded`` column is overwritten.
    """
    configure_text_session(df.sparkSession)

    @arrow_udf("string")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        batches = slice_by_offsets(
            token_ids, token_ids.offsets.to_numpy(), _IDS_PER_BATCH
        )
        return pa.concat_arrays([decode_batch(batch, model) for batch in batches])

    return df.withColumn("decoded", decode_udf(col("token_ids").cast("array<int>")))


def round_trip_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode and decode ``text`` in a single UDF.

    Equivalent to ``encode_pieces`` followed by ``decode_pieces``, including edge cases. Each task
    runs both steps in one Python worker, which avoids transferring the ids to a second worker.
    """
    configure_text_session(docs.sparkSession)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = encode_batch(texts, model)
        return pa.StructArray.from_arrays(
            [ids, decode_batch(ids, model)], ["ids", "text"]
        )

    @arrow_udf("struct<ids: array<int>, text: string>")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [round_trip_batch(batch) for batch in _slice_texts(texts)]
        )

    temp_name = unique_column_name(docs, "coded")
    result_col = col(temp_name)
    output_columns = {
        "token_ids": result_col["ids"],
        "n_tokens": size(result_col["ids"]).cast("long"),
        "decoded": result_col["text"],
    }
    df = with_column_once(
        docs, temp_name, round_trip_udf(make_valid_utf8(text_or_empty()))
    )
    return df.withColumns(output_columns).drop(temp_name)


@frugal
def encode_batch(texts: pa.Array, model: PieceModel) -> pa.Array:
    """Encode each text as a list of token ids. Texts must be non-null."""
    texts = pc.replace_substring(texts, SPACE_MARK, " ")
    if model.dummy_prefix:
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    data, offsets = flatten_bytes(texts)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    words = to_binary_array(data, bounds).dictionary_encode()
    ids = _encode_words(words.dictionary, model).take(words.indices)
    return pa.ListArray.from_arrays(
        ids.offsets.take(np.searchsorted(bounds, offsets)), ids.values
    )


def decode_batch(token_ids: pa.Array, model: PieceModel) -> pa.Array:
    """Decode each list of token ids to a string."""
    flat_ids = token_ids.flatten()
    valid_offsets = sizes_to_offsets(flat_ids.is_valid().to_numpy(zero_copy_only=False))
    row_offsets = valid_offsets[
        sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    ]
    ids = flat_ids.drop_null().to_numpy().copy()
    if len(ids) and not 0 <= ids.min() <= ids.max() < model.size:
        raise ValueError(f"token ids must be between 0 and {model.size - 1}")
    is_control = model.is_control[ids]
    non_control_idx = np.append(np.flatnonzero(~is_control), len(ids))
    first_token_idx = non_control_idx[
        np.searchsorted(non_control_idx, row_offsets[:-1])
    ]
    ids[first_token_idx[first_token_idx < row_offsets[1:]]] += model.size

    data, byte_offsets = flatten_bytes(model.surfaces.take(ids))
    # A multi-byte character cannot span a control id, so split there and decode each part.
    split_points = np.union1d(row_offsets, np.flatnonzero(is_control))
    parts = list(
        map(_decode_utf8, to_binary_array(data, byte_offsets[split_points]).to_pylist())
    )
    bounds = np.searchsorted(split_points, row_offsets).tolist()
    return pa.array(
        ["".join(parts[a:b]) for a, b in zip(bounds, bounds[1:])], pa.string()
    )


def _slice_texts(texts: pa.Array) -> Iterator[pa.Array]:
    return slice_by_offsets(texts, flatten_bytes(texts)[1], _BYTES_PER_BATCH)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))


def _encode_words(words: pa.Array, model: PieceModel) -> pa.ListArray:
    data, offsets = flatten_bytes(words)
    is_char_start = data & 0xC0 != 0x80
    char_offsets = sizes_to_offsets(is_char_start)
    code_points = np.frombuffer(
        data.tobytes().decode().encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    # Characters that are never adjacent in a piece cannot merge, so split words there too.
    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = ~model.can_join(code_points[:-1], code_points[1:])
    is_boundary[char_offsets[offsets]] = True
    symbols = _merge_words(
        model.character_ids(code_points), np.flatnonzero(is_boundary), model
    )

    symbol_per_byte = symbols[char_offsets[1:] - 1]
    is_byte_fallback = symbol_per_byte == UNKNOWN_CHARACTER
    is_token = is_byte_fallback | (is_char_start & (symbol_per_byte != _MERGED_MARKER))
    ids = np.where(is_byte_fallback, model.byte_ids[data], symbol_per_byte)[is_token]
    token_offsets = sizes_to_offsets(is_token)[offsets]
    return pa.ListArray.from_arrays(
        token_offsets.astype(np.int32), ids.astype(np.int32)
    )


def _merge_words(
    symbols: np.ndarray, offsets: np.ndarray, model: PieceModel
) -> np.ndarray:
    """Apply BPE merges to every word.

    The result holds each piece id at its first character's index and ``_MERGED_MARKER`` elsewhere.
    """
    result = np.full(len(symbols), _MERGED_MARKER)
    sizes = np.diff(offsets)
    is_long = sizes > _MAX_VECTORIZED_WORD_LENGTH
    for start, stop in zip(offsets[:-1][is_long], offsets[1:][is_long]):
        result[start:stop] = _merge_long_word(symbols[start:stop].tolist(), model)

    positions = np.flatnonzero(np.repeat(~is_long, sizes))
    symbols = symbols[positions]
    sizes = sizes[~is_long]
    offsets = sizes_to_offsets(sizes)
    candidates = model.merged(symbols, np.roll(symbols, -1))
    candidates[offsets[1:] - 1] = model.size
    while len(sizes):
        rank_keys = model.ranks[candidates] << 32 | np.arange(len(candidates))
        best_keys = np.minimum.reduceat(rank_keys, offsets[:-1])
        has_merge = best_keys >> 32 < NO_MERGE
        merge_idx = best_keys[has_merge] & 2**32 - 1
        symbols[merge_idx] = candidates[merge_idx]

        keep_mask = np.repeat(has_merge, sizes)
        finished_idx = np.flatnonzero(~keep_mask)
        result[positions[finished_idx]] = symbols[finished_idx]
        keep_mask[merge_idx + 1] = False
        keep_idx = np.flatnonzero(keep_mask)
        symbols = symbols[keep_idx]
        candidates = candidates[keep_idx]
        positions = positions[keep_idx]
        idx_in_word = merge_idx - offsets[:-1][has_merge]
        sizes = sizes[has_merge] - 1
        offsets = sizes_to_offsets(sizes)

        merge_idx = offsets[:-1] + idx_in_word
        candidates[merge_idx] = model.size
        stale = np.concatenate(
            [merge_idx[idx_in_word > 0] - 1, merge_idx[idx_in_word < sizes - 1]]
        )
        candidates[stale] = model.merged(symbols[stale], symbols[stale + 1])
    return result


def _merge_long_word(symbols: list[int], model: PieceModel) -> list[int]:
    """Apply BPE merges with a heap in ``O(n log n)``, in the same order as the vectorized path."""
    end = len(symbols)
    next_idx = list(range(1, end + 1))
    prev_idx = list(range(-1, end))
    candidates = []

    def push_candidate(left: int, right: int) -> None:
        if left >= 0 and right < end:
            piece = model.merged_pair(symbols[left], symbols[right])
            if piece != model.size:
                pair = symbols[left], symbols[right]
                heapq.heappush(
                    candidates, (model.ranks.item(piece), left, right, pair, piece)
                )

    for left in range(end):
        push_candidate(left, left + 1)
    while candidates:
        _, left, right, pair, piece = heapq.heappop(candidates)
        if (symbols[left], symbols[right]) == pair:
            symbols[left], symbols[right] = piece, _MERGED_MARKER
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left
            push_candidate(prev_idx[left], left)
            push_candidate(left, next_idx[left])
    return symbols
