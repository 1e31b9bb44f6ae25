"""Hashing, grouping and ragged array helpers. A ragged array is a flat array plus its row offsets (``bounds``)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit hashes using SplitMix64."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), HASH_MULTIPLIERS, strict=True):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def hash_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of ``width`` symbols by repeated doubling."""
    symbols = symbols.astype(np.uint64, copy=False)
    if len(symbols) < width:
        return symbols[:0]
    hashes, span = symbols, 1
    for bit in f"{width:b}"[1:]:
        hashes = hashes[:-span] * pow(GOLDEN_RATIO_64, span, 2**64) + hashes[span:]
        span = 2 * span
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + symbols[span:]
            span = span + 1
    return hashes * GOLDEN_RATIO_64


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])``."""
    offsets = (starts - sizes.cumsum() + sizes).repeat(sizes)
    return offsets + np.arange(len(offsets))


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    bounds = is_boundary.nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal ``keys``, returning the sort order, each group's start in it and each key's group id (dense rank)."""
    order = np.argsort(keys)
    group_starts, sizes = runs(keys[order])
    group_ids = np.empty(len(keys), dtype=np.int64)
    group_ids[order] = np.repeat(np.arange(len(group_starts)), sizes)
    return order, group_starts, group_ids


def lookup_hashes(
    vocabulary: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in ``hashes`` and in the sorted ``vocabulary``. A bitmap prefilters most misses."""
    bitmap = np.zeros(1 << 18, dtype=bool)
    bitmap[(vocabulary >> 46).view(np.int64)] = True
    candidates = np.flatnonzero(bitmap[(hashes >> 46).view(np.int64)])
    vocab_indices = np.minimum(
        np.searchsorted(vocabulary, hashes[candidates]), len(vocabulary) - 1
    )
    is_match = vocabulary[vocab_indices] == hashes[candidates]
    return candidates[is_match], vocab_indices[is_match]


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of ``data``."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to a ragged array. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if len(column) == 0:
        return np.empty(0, dtype=dtype), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(
        offsets, dtype=np.int64, count=len(column) + 1, offset=8 * column.offset
    )
    values = np.frombuffer(data or b"", dtype=np.uint8)[bounds[0] : bounds[-1]].view(
        dtype
    )
    return values, (bounds - bounds[0]) // values.itemsize


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to a binary column, which Spark transfers much faster than an array column."""
    buffers = [
        None,
        pa.py_buffer((bounds * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of a column that keep memory use bounded. A text larger than ``max_bytes`` gets its own slice."""
    bounds, start = from_binary(texts)[1], 0
    while start < len(texts):
        max_end = (
            int(np.searchsorted(bounds, bounds[start] + max_bytes, side="right")) - 1
        )
        end = min(max(max_end, start + 1), start + SLICE_ROWS)
        yield slice(start, end)
        start = end
