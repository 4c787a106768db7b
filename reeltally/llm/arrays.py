"""NumPy helpers. A ragged array is a flat array plus the ``offsets`` that delimit its segments."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def hash64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit hashes."""
    hashes = values.astype(np.uint64)
    hashes += _GOLDEN
    hashes ^= hashes >> 30
    hashes *= _FIRST
    hashes ^= hashes >> 27
    hashes *= _SECOND
    hashes ^= hashes >> 31
    return hashes


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Update each sequence hash with one more value."""
    return hash64(hashes * _GOLDEN + np.asarray(values).astype(np.uint64, copy=False))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of every element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment using a 64-bit accumulator. Empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of the positions covered by windows of ``width`` beginning at ``starts``."""
    mask = np.zeros(size, bool)
    for offset in range(width):
        mask[starts + offset] = True
    return mask


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def look_up(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default
) -> np.ndarray:
    """Look up each query in the sorted ``keys`` and return its value, or ``default`` if missing."""
    if not len(keys):
        return np.full(len(queries), default, values.dtype)
    # Search in ascending order for better CPU cache locality.
    order = np.argsort(queries)
    indices = np.empty(len(queries), np.intp)
    indices[order] = np.minimum(np.searchsorted(keys, queries[order]), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous chunks that exceed ``limit`` by less than their last item."""
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one element per segment."""
    offsets_buf = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    data_buf = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buf, data_buf]
    )


def from_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """View an Arrow binary or string array as flat values and segment offsets."""
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buf, data_buf = array.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buf, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
