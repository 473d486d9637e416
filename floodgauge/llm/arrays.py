"""Flat NumPy views of Arrow batches and vectorized hashing utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps
from typing import TypeVar

import numpy as np
import pyarrow as pa

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

# Odd 64-bit multipliers: the golden ratio, and the first constant of SplitMix64.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list sizes, return each flattened element's parent list index and position in it."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(sizes)[parent_indices],
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous row in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def slice_batch_by_bytes(
    batch: pa.RecordBatch, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices with about ``target_bytes`` of ``column``."""
    return slice_by_offsets(batch, flatten_bytes(batch[column])[1], target_bytes)


def slice_by_offsets(
    rows: Rows, offsets: np.ndarray, target_size: int
) -> Iterator[Rows]:
    """Yield row slices, splitting wherever ``offsets`` crosses a multiple of ``target_size``."""
    starts = np.flatnonzero(run_start_mask(offsets[:-1] // target_size)).tolist()
    for start, stop in zip(starts, [*starts[1:], len(rows)]):
        yield rows.slice(start, stop - start)


def release_memory() -> None:
    """Release unused memory to the operating system.

    Spark reuses Python workers across tasks, so the Arrow and NumPy allocators would otherwise
    each retain their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def frugal(work: Callable) -> Callable:
    """Decorate a function to release unused memory after each call."""

    @wraps(work)
    def wrapper(*args):
        result = work(*args)
        release_memory()
        return result

    return wrapper


def combined(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of unsigned values."""
    hashes = left * _GOLDEN_GAMMA
    hashes += right
    hashes *= _MIX_MULTIPLIER
    hashes ^= hashes >> 29
    return hashes


def sliding_window_reduce(values: np.ndarray, width: int, combine_fn) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the window size.

    The two sub-windows merged by ``combine_fn`` may overlap.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine_fn(values[:-step], values[step:])
        current_width += step
    return values
