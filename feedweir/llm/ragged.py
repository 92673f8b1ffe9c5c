"""Utilities for ragged arrays: variable-length rows stored as a flat array of values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def true_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs of true values within each row."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def bounded_slices(
    offsets: np.ndarray, max_values: int, max_rows: int | None = None
) -> Iterator[slice]:
    """Split the rows into slices of at most ``max_values`` values each; an oversized row gets its own slice."""
    start, n_rows = 0, len(offsets) - 1
    while start < n_rows:
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + (max_rows or n_rows))
        yield slice(start, stop)
        start = stop


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table for membership in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def row_offsets(array: pa.Array) -> np.ndarray:
    """Return the offsets of an Arrow string, binary or list array, relative to its possibly shared buffer."""
    if not len(array):
        return np.zeros(1, np.int64)
    is_large = array.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(array.type)
    raw_offsets = np.frombuffer(
        array.buffers()[1],
        np.int64 if is_large else np.int32,
        array.offset + len(array) + 1,
    )
    return raw_offsets[array.offset :].astype(np.int64)


def flat_bytes(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of an Arrow string or binary array, along with its row offsets."""
    offsets = row_offsets(array)
    data = np.frombuffer(array.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds the raw bytes of one row."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
