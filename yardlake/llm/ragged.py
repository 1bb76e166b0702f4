"""Utilities for ragged arrays, represented as a flat values array and row offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + np.arange(
        0, step * offsets[-1], step
    )


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row along the first axis. Empty rows sum to zero."""
    non_empty = np.diff(offsets) > 0
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    _, offsets, data = (texts := texts.cast(pa.large_binary()).fill_null(b"")).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_values(lists: pa.Array, missing: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists to values and offsets. Null lists are empty; null values become ``missing``."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().fill_null(missing).to_numpy(), lengths_to_offsets(lengths)


def from_values(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def pack_ranges(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int = 1
) -> pa.Array:
    """Pack ranges of 32-bit ``values`` as binaries, which are much faster to copy than lists."""
    return from_bytes(
        values[concat_ranges(starts, lengths, step)], 4 * lengths_to_offsets(lengths)
    )


def from_packed(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_bytes(rows)
    return data.view(np.int32), offsets >> 2
