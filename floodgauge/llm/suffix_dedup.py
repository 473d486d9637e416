"""Exact substring deduplication of a corpus using sparse suffix arrays.

Sorting every suffix would shuffle many times the size of the corpus. Instead, each window is
anchored at its minimizer, and only the suffixes at repeated anchors are sorted, once forward and
once backward. Two windows are equal if and only if their anchors are at the same offset and the
bytes before and after the anchor match; the two LCP arrays determine this for all windows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    octet_length,
    substring,
    transform,
    when,
)

from floodgauge.llm.arrays import (
    combined,
    flatten_bytes,
    sizes_to_offsets,
    sliding_window_reduce,
)
from floodgauge.llm.frames import let, text_or_empty
from floodgauge.llm.repeats import (
    GROUP_SEGMENTS,
    TextUnits,
    gaps_between,
    with_repeated_spans,
)
from floodgauge.llm.suffix_sort import sort_suffixes

_LOW_HALF = np.uint64(2**32 - 1)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, group_segments: int = GROUP_SEGMENTS
) -> DataFrame:
    """Remove every byte in a substring of ``min_bytes`` that also starts earlier in the corpus.

    ``docs`` has an integer ``doc_id`` and a ``text``, which is read as UTF-8. Earlier means in a
    document with a smaller id, or at a lower offset in the same one. Substrings never span
    documents, may overlap, and are matched against the original input. Every row is returned, with
    these columns added:

    - ``n_bytes``, ``n_removed``, and ``removed_spans`` as half-open byte ranges;
    - ``kept_bytes``, exactly the bytes that remain;
    - ``kept_text``, the remaining text with partial UTF-8 characters dropped.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Long texts are
    not truncated. Null ids sort last, and different texts with the same id are ordered by hash.
    Rows with the same id and text count as one document and get the same result. Empty input
    returns no rows. Other columns pass through unless an added column has the same name.
    """
    docs_with_spans = with_repeated_spans(
        docs, SuffixMatcher(min_bytes), group_segments
    )
    n_bytes = octet_length(text_or_empty())
    gaps = gaps_between(col("removed_spans"), n_bytes)

    def concat_slices(slice_fn) -> Column:
        return let(
            text_or_empty().cast("binary"),
            lambda data: array_join(
                transform(gaps, lambda gap: slice_fn(data, gap)), ""
            ),
        )

    return docs_with_spans.withColumns(
        {
            "n_bytes": n_bytes.cast("long"),
            "kept_bytes": concat_slices(_slice_bytes).cast("binary"),
            "kept_text": concat_slices(_slice_whole_characters),
        }
    )


@dataclass(frozen=True)
class SuffixMatcher:
    """Finds duplicate windows of ``length`` bytes; see ``repeats.Matcher``."""

    length: int

    @property
    def _anchor_bytes(self) -> int:
        """Anchor length: long enough to rarely repeat by chance, short enough to share widely."""
        return min(self.length, max(self.length // 3, 16))

    def units(self, texts: pa.Array) -> TextUnits:
        return TextUnits(*flatten_bytes(texts))

    def unit_names(self, units: TextUnits, seed: int) -> np.ndarray:
        return combined(np.arange(256, dtype=np.uint64), seed + 1).take(units.data)

    def anchors(self, unit_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = sliding_window_reduce(unit_hashes, self._anchor_bytes, combined)
        keys = (hashes & ~_LOW_HALF) | np.arange(len(hashes), dtype=np.uint64)
        minimizers = sliding_window_reduce(
            keys, self.length - self._anchor_bytes + 1, np.minimum
        )
        anchor_pos = (minimizers & _LOW_HALF).view(np.int64)
        return anchor_pos, hashes[anchor_pos]

    def bytes_per_anchor(self) -> float:
        return (self.length - self._anchor_bytes + 2) / 2

    def repeated(
        self, segments: TextUnits, group_ids: np.ndarray, leads: np.ndarray
    ) -> np.ndarray:
        data = segments.data
        sizes = np.diff(segments.offsets)
        anchor_pos = segments.offsets[:-1] + leads
        forward = _PrefixClasses(
            *sort_suffixes(data, anchor_pos, sizes - leads, group_ids)
        )
        backward = _PrefixClasses(
            *sort_suffixes(data[::-1], len(data) - anchor_pos, leads, group_ids)
        )

        window_offsets = sizes_to_offsets(sizes - self.length + 1)
        last_leads = leads - (sizes - self.length)
        is_repeat = np.ones(window_offsets[-1], bool)
        for anchor_offset in range(leads.max() + 1):
            segment_idx = np.flatnonzero(
                (last_leads <= anchor_offset) & (anchor_offset <= leads)
            )
            content_keys = backward.at_depth(anchor_offset, segment_idx) * (
                len(group_ids) + 1
            )
            content_keys += forward.at_depth(self.length - anchor_offset, segment_idx)
            first_idx = segment_idx[np.unique(content_keys, return_index=True)[1]]
            is_repeat[window_offsets[first_idx] + leads[first_idx] - anchor_offset] = (
                False
            )
        return is_repeat


class _PrefixClasses:
    """Assigns an id to each suffix array interval whose suffixes share a prefix."""

    def __init__(self, order: np.ndarray, lcp_array: np.ndarray):
        self._rank = np.argsort(order)
        self._common_prefixes = lcp_array

    def at_depth(self, depth: int, suffixes: np.ndarray) -> np.ndarray:
        return np.cumsum(self._common_prefixes < depth)[self._rank[suffixes]]


def _slice_bytes(data: Column, gap: Column) -> Column:
    return substring(data, gap["start"] + 1, gap["stop"] - gap["start"]).cast("string")


def _slice_whole_characters(data: Column, gap: Column) -> Column:
    start = _character_boundary(data, gap["start"], 1)
    stop = _character_boundary(data, gap["stop"], -1)
    return substring(data, start + 1, stop - start).cast("string")


def _character_boundary(data: Column, position: Column, direction: int) -> Column:
    """Return the nearest position in ``direction`` that is not a UTF-8 continuation byte."""
    boundary = position + 3 * direction
    for distance in (2, 1, 0):
        candidate = position + distance * direction
        is_continuation = substring(data, candidate + 1, 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        boundary = when(is_continuation, boundary).otherwise(candidate)
    return boundary
