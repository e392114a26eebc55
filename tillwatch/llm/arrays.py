"""Helpers for flattened ragged arrays. `bounds` always means offsets: sequence i is `bounds[i]:bounds[i + 1]`."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in batches of about this size, so temporary arrays fit in the CPU cache.
BATCH_BYTES = 1 << 19
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty sequence."""
    non_empty = np.flatnonzero(np.diff(bounds))
    totals = np.zeros(len(bounds) - 1, values.dtype)
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty])
    return totals


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_byte_strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the data. This is the inverse of `text_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def runs(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return slices for consecutive batches of whole texts, each at most `batch_bytes` bytes plus one text."""
    starts = lengths_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    batch_bounds = run_bounds(starts // batch_bytes).tolist()
    return map(slice, batch_bounds, batch_bounds[1:])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
