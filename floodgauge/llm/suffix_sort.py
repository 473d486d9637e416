"""Sparse suffix sorting with logarithmic-time comparisons.

Polynomial prefix hashes test two substrings for equality in constant time. A binary search over
these tests finds the longest common prefix (LCP) of two suffixes, and the next byte determines
their order. A bottom-up mergesort uses this comparison. Its result is verified against the raw
bytes, and the sort is retried with a different base if a hash collision made it incorrect.
"""

from __future__ import annotations

import itertools
import random

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from floodgauge.llm.arrays import sizes_to_offsets, ragged_indices

MODULUS = 2**31 - 1


class HashedSuffixes:
    """Vectorized pairwise comparison of suffixes of ``data``, truncated to ``lengths``."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int,
        modulus: int,
    ):
        self._data = np.append(data, np.uint8(0))
        self._starts = starts
        self._lengths = lengths
        self._modulus = modulus
        powers = np.ones(1, np.int64)
        while len(powers) <= len(data):
            next_powers = powers[: len(data) + 1 - len(powers)] * pow(
                base, len(powers), modulus
            )
            powers = np.concatenate([powers, self._reduced(next_powers)])
        self._scales = powers[starts]
        self._prefixes = self._reduced(
            sizes_to_offsets(self._reduced(powers[:-1] * data))
        )

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, assuming no hash collisions."""
        lcp = np.minimum(self._lengths[left], self._lengths[right])
        mismatch_idx = np.flatnonzero(~self._agree(left, right, lcp))
        left = left[mismatch_idx]
        right = right[mismatch_idx]
        high = lcp[mismatch_idx]
        low = np.zeros_like(high)
        while (high - low > 1).any():
            mid = (low + high) >> 1
            is_match = self._agree(left, right, mid)
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid)
        lcp[mismatch_idx] = low
        return lcp

    def before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``left`` suffix sorts strictly before its ``right`` suffix."""
        lcp = self.common_extension(left, right)
        return self._byte_at(left, lcp) < self._byte_at(right, lcp)

    def confirms(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that all pairs are ordered and have LCP length ``lcp``."""
        width = int(lcp.max(initial=1))
        windows = sliding_window_view(np.pad(self._data, (0, width)), width)
        differs = windows[self._starts[left]] != windows[self._starts[right]]
        next_left = self._byte_at(left, lcp)
        next_right = self._byte_at(right, lcp)
        in_order = (next_left < next_right) | (next_left < 0)
        return bool(
            in_order.all() and not (differs & (np.arange(width) < lcp[:, None])).any()
        )

    def _agree(
        self, left: np.ndarray, right: np.ndarray, size: np.ndarray
    ) -> np.ndarray:
        """Compare prefix hashes, each scaled to the other's position to avoid a modular inverse."""
        a, b = self._starts[left], self._starts[right]
        left_hash = (self._prefixes[a + size] - self._prefixes[a]) * self._scales[right]
        right_hash = (self._prefixes[b + size] - self._prefixes[b]) * self._scales[left]
        return self._reduced(left_hash - right_hash) == 0

    def _byte_at(self, suffix: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Return the byte at offset ``depth``, or -1 past the end of the suffix."""
        byte = self._data[self._starts[suffix] + depth].astype(np.int16)
        return np.where(depth < self._lengths[suffix], byte, -1)

    def _reduced(self, values: np.ndarray) -> np.ndarray:
        # In NumPy, floor division by a scalar is several times faster than modulo.
        return values - values // self._modulus * self._modulus


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_ids: np.ndarray,
    modulus: int = MODULUS,
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array for each group of suffixes.

    ``group_ids`` must start at 0 and be non-decreasing. The suffix array is stably sorted by
    group, then by content. The LCP array holds each suffix's common prefix length with its
    predecessor in the suffix array, or -1 at the start of a group.
    """
    successors = np.flatnonzero(group_ids[1:] == group_ids[:-1]) + 1
    for attempt in itertools.count():
        base = random.Random(attempt).randrange(2, modulus - 1)
        suffixes = HashedSuffixes(data, starts, lengths, base, modulus)
        order = _mergesort(suffixes, group_ids)
        lcp = suffixes.common_extension(order[successors - 1], order[successors])
        if suffixes.confirms(order[successors - 1], order[successors], lcp):
            break
    lcp_array = np.full(len(order), -1)
    lcp_array[successors] = lcp
    return order, lcp_array


def _mergesort(suffixes: HashedSuffixes, group_ids: np.ndarray) -> np.ndarray:
    bounds = sizes_to_offsets(np.bincount(group_ids))
    order = np.arange(len(group_ids))
    pos_in_group = order - bounds[group_ids]
    remaining = bounds[group_ids + 1] - order
    width = 1
    while width <= pos_in_group.max(initial=0):
        splits = np.flatnonzero(pos_in_group % (2 * width) == width)
        splits = splits[suffixes.before(order[splits], order[splits - 1])]
        if len(splits):
            order = _merge_sorted_runs(
                suffixes, order, splits, width, np.minimum(remaining[splits], width)
            )
        width *= 2
    return order


def _merge_sorted_runs(
    suffixes: HashedSuffixes,
    order: np.ndarray,
    splits: np.ndarray,
    width: int,
    sizes: np.ndarray,
) -> np.ndarray:
    """Merge the ``width`` suffixes before each split with the ``sizes`` suffixes starting at it."""
    run, index = ragged_indices(sizes)
    left = (splits[:, None] - np.arange(width, 0, -1)).ravel()
    right = splits[run] + index
    low, high = splits[run] - width, splits[run]
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) >> 1
        is_before = suffixes.before(order[right[active]], order[mid])
        high[active[is_before]] = mid[is_before]
        low[active[~is_before]] = mid[~is_before] + 1
    # The running maximum keeps the targets distinct after a hash collision; otherwise it's a no-op.
    targets = np.maximum.accumulate(low) + index
    is_free = np.zeros(len(order), bool)
    is_free[left] = is_free[right] = True
    is_free[targets] = False
    merged = order.copy()
    merged[targets], merged[is_free] = order[right], order[left]
    return merged
