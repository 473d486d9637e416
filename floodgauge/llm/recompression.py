"""Deduplication of word sequences across a corpus using recompression.

Recompression (Jeż, "Recompression: a simple and powerful technique for word equations", 2016)
compresses a text level by level. Each level replaces runs of one symbol, and then pairs of a "left"
and a "right" symbol, with new symbols. A symbol's name is a hash of what it replaces and also
determines its side, so all tasks build the same global grammar without exchanging a dictionary.

Identical passages are parsed the same way except near their boundaries. Every symbol therefore
records its *context*: the range of words that determined it. A symbol whose context lies inside a
window is interior to it, and appears in every copy of that window. The longest interior symbol is
the window's anchor. Spark groups windows by anchor, and the candidates in each group are verified
word for word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    flatten,
    lit,
    regexp_extract_all,
    transform,
)

from floodgauge.llm.arrays import (
    to_binary_array,
    combined,
    flatten_bytes,
    sizes_to_offsets,
    ragged_indices,
    run_start_mask,
)
from floodgauge.llm.frames import WORD_PATTERN, let, text_or_empty, unique_column_name
from floodgauge.llm.repeats import (
    GROUP_SEGMENTS,
    TextUnits,
    gaps_between,
    with_repeated_spans,
)

_SHRINKAGE_PER_LEVEL = 4 / 3
_WORD_BYTES = 6


def remove_repeated_words(
    docs: DataFrame, window_words: int = 20, group_segments: int = GROUP_SEGMENTS
) -> DataFrame:
    """Remove every word covered by a sequence of ``window_words`` words that also starts earlier.

    ``docs`` must have an integer ``doc_id`` and a ``text``. Words are split on ASCII whitespace and
    compared exactly. "Earlier" means in a document with a smaller id, or at a smaller offset in the
    same document. Sequences never cross documents, may overlap, and are matched against the
    original input. Every row is returned with ``n_words``, ``n_removed``, ``removed_spans``
    (half-open word ranges) and ``kept_text`` (the remaining words joined by single spaces).

    A null or blank text has no words, and a text shorter than the window keeps all its words. Long
    texts are not truncated. Null ids sort last, and different texts with the same id are ordered by
    their hash. Rows with the same id and text count as one document and get the same result. An
    empty input gives an empty output. Other columns pass through, unless an output column of the
    same name overwrites them.
    """
    spans_df = with_repeated_spans(docs, GrammarMatcher(window_words), group_segments)
    words_col = unique_column_name(spans_df, "words")

    def slice_kept_words(words: Column) -> Column:
        gaps = gaps_between(col("removed_spans"), F.size(words))
        return transform(
            gaps, lambda g: F.slice(words, g["start"] + 1, g["stop"] - g["start"])
        )

    return (
        spans_df.withColumn(
            words_col, regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)
        )
        .withColumn("n_words", F.size(words_col).cast("long"))
        .withColumn(
            "kept_text", array_join(flatten(let(col(words_col), slice_kept_words)), " ")
        )
        .drop(words_col)
    )


class Symbols(NamedTuple):
    """Grammar symbols with the half-open word ranges they cover and depend on (their context)."""

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    context_start: np.ndarray
    context_stop: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        return Symbols(*(column.take(indices) for column in self))


def recompress(word_hashes: np.ndarray, levels: int) -> Symbols:
    """Run ``levels`` levels of recompression and return all symbols, starting with the words."""
    position = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, position, position + 1, position, position + 1)
    all_symbols = [symbols]
    for level in range(levels):
        symbols, run_idx = _compress_runs(symbols, word_hashes)
        all_symbols.append(symbols.take(run_idx))
        symbols, pair_idx = _compress_pairs(symbols, level)
        all_symbols.append(symbols.take(pair_idx))
    return Symbols(*map(np.concatenate, zip(*all_symbols)))


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Replace each maximal run with one symbol; return the result and the new symbols' indices.

    The adjacent word is usually enough to determine where a run ends. The run depends on the whole
    neighbouring symbol only when that word could belong to another copy of the repeated symbol.
    """
    first_word = word_hashes.take(symbols.start)
    last_word = word_hashes.take(symbols.stop - 1)
    same_first = first_word[1:] == first_word[:-1]
    same_last = last_word[1:] == last_word[:-1]
    symbols = _extend_contexts(
        symbols, np.flatnonzero(same_last) + 1, np.flatnonzero(same_first)
    )
    symbols = symbols._replace(
        context_start=np.minimum(symbols.context_start, symbols.start - 1),
        context_stop=np.maximum(symbols.context_stop, symbols.stop + 1),
    )
    starts = np.flatnonzero(run_start_mask(symbols.name, first_word, last_word))
    lengths = np.diff(starts, append=len(symbols.name))
    run_idx = np.flatnonzero(lengths > 1)
    hashes = combined(~symbols.name[starts[run_idx]], lengths[run_idx].view(np.uint64))
    return (
        _merge_symbols(
            symbols, starts, run_idx, starts[run_idx] + lengths[run_idx] - 1, hashes
        ),
        run_idx,
    )


def _compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    """Merge each adjacent left-right pair; return the result and the new symbols' indices."""
    is_left = (symbols.name >> (level + 16) & 1).astype(bool)
    is_pair_start = is_left[:-1] & ~is_left[1:]
    unpaired_right_idx = np.flatnonzero(~is_left[:-1] & ~is_left[1:]) + 1
    unpaired_left_idx = np.flatnonzero(is_left[:-1] & is_left[1:])
    symbols = _extend_contexts(symbols, unpaired_right_idx, unpaired_left_idx)
    starts = np.flatnonzero(np.append(True, ~is_pair_start))
    left_idx = np.flatnonzero(is_pair_start)
    pair_idx = left_idx - np.arange(len(left_idx))
    hashes = combined(symbols.name[left_idx], symbols.name[left_idx + 1])
    return _merge_symbols(symbols, starts, pair_idx, left_idx + 1, hashes), pair_idx


def _extend_contexts(
    symbols: Symbols, depends_on_prev: np.ndarray, depends_on_next: np.ndarray
) -> Symbols:
    """Extend the contexts at the given indices to cover the previous or next symbol's context."""
    start = symbols.context_start.copy()
    stop = symbols.context_stop.copy()
    for idx, neighbours in (
        (depends_on_prev, depends_on_prev - 1),
        (depends_on_next, depends_on_next + 1),
    ):
        start[idx] = np.minimum(start[idx], symbols.context_start[neighbours])
        stop[idx] = np.maximum(stop[idx], symbols.context_stop[neighbours])
    return symbols._replace(context_start=start, context_stop=stop)


def _merge_symbols(
    symbols: Symbols,
    starts: np.ndarray,
    merge_idx: np.ndarray,
    ends: np.ndarray,
    hashes: np.ndarray,
) -> Symbols:
    """Collapse each group of consecutive symbols, beginning at ``starts``, into one symbol.

    ``merge_idx`` selects the groups with more than one symbol. For those groups, ``ends`` holds the
    inclusive end indices and ``hashes`` holds the new symbol names.
    """
    merged = symbols.take(starts)
    merged.name[merge_idx], merged.stop[merge_idx] = hashes, symbols.stop[ends]
    group_idx, offset = ragged_indices(ends - starts[merge_idx])
    member_idx = ends[group_idx] - offset
    np.minimum.at(
        merged.context_start, merge_idx[group_idx], symbols.context_start[member_idx]
    )
    np.maximum.at(
        merged.context_stop, merge_idx[group_idx], symbols.context_stop[member_idx]
    )
    return merged


@dataclass(frozen=True)
class GrammarMatcher:
    """Finds duplicate windows of ``length`` words; see ``repeats.Matcher``."""

    length: int

    def units(self, texts: pa.Array) -> TextUnits:
        data, offsets = flatten_bytes(texts)
        in_word = _is_word_byte(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return TextUnits(data, np.searchsorted(starts, offsets), starts, stops)

    def unit_names(self, units: TextUnits, seed: int) -> np.ndarray:
        """Hash each word by summing position-dependent hashes of its 8-byte blocks."""
        block_counts = (units.stops - units.starts + 7) >> 3
        word_idx, block_idx = ragged_indices(block_counts)
        block_starts = units.starts[word_idx] + 8 * block_idx
        remaining_bytes = (units.stops[word_idx] - block_starts).view(np.uint64)
        uint64_view = np.ndarray(
            len(units.data), "<u8", np.pad(units.data, (0, 7)), strides=1
        )
        blocks = uint64_view[block_starts] << 64 - 8 * np.minimum(remaining_bytes, 8)
        hashes = combined(combined(blocks, seed + 1), remaining_bytes)
        return np.diff(
            np.cumsum(hashes)[np.cumsum(block_counts) - 1], prepend=np.uint64(0)
        )

    def anchors(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        levels = math.ceil(math.log(max(self.length / 2, 1), _SHRINKAGE_PER_LEVEL))
        symbols = recompress(word_hashes, levels)
        n_windows = len(word_hashes) - self.length + 1
        first_window = np.maximum(symbols.context_stop - self.length, 0)
        last_window = np.minimum(symbols.context_start, n_windows - 1)
        interior = np.flatnonzero(first_window <= last_window)
        # Break length ties by taking the symbol created last, regardless of the surrounding text.
        priority = (symbols.stop - symbols.start)[interior].astype(
            np.int64
        ) << 32 | interior
        best = _range_maxima(
            priority, first_window[interior], last_window[interior], n_windows
        )
        best &= 2**32 - 1
        return symbols.start[best], symbols.name[best]

    def bytes_per_anchor(self) -> float:
        return _WORD_BYTES * max(self.length / 4, 1)

    def repeated(
        self, segments: TextUnits, group: np.ndarray, lead: np.ndarray
    ) -> np.ndarray:
        word_bytes = segments.data[_is_word_byte(segments.data)]
        word_ids = _dictionary_encode(
            word_bytes, sizes_to_offsets(segments.stops - segments.starts)
        )
        segment_idx, offset = ragged_indices(
            np.diff(segments.offsets) - self.length + 1
        )
        windows = sliding_window_view(word_ids, self.length)[
            segments.offsets[segment_idx] + offset
        ]
        keys = np.column_stack([group[segment_idx].astype(word_ids.dtype), windows])
        window_ids = _dictionary_encode(
            keys.ravel(), np.arange(len(keys) + 1) * keys[0].nbytes
        )
        return ~run_start_mask(np.maximum.accumulate(window_ids))


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def _dictionary_encode(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Map byte strings to integer ids by exact content, in order of first appearance."""
    return to_binary_array(data, offsets).dictionary_encode().indices.to_numpy()


def _range_maxima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each position, the maximum value among the inclusive ranges that contain it.

    Each range is covered by two power-of-two blocks, whose maxima are then pushed down to
    half-size blocks level by level (a reverse sparse table).
    """
    log2_lengths = np.frexp(last - first + 1)[1] - 1
    maxima = np.zeros(size, np.int64)
    for power in range(log2_lengths.max(), -1, -1):
        range_idx = np.flatnonzero(log2_lengths == power)
        np.maximum.at(maxima, first[range_idx], values[range_idx])
        np.maximum.at(maxima, last[range_idx] - (2**power - 1), values[range_idx])
        if half := 2**power // 2:
            maxima[half:] = np.maximum(maxima[half:], maxima[:-half])
    return maxima
