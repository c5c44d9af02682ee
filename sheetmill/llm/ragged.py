"""Helpers for ragged arrays, stored as a flat array of values plus row sizes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def row_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat array, followed by the last row's end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def spans(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)``."""
    offsets = row_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row sizes."""
    return pa.ListArray.from_arrays(pa.array(row_offsets(sizes), pa.int32()), values)


def bounded_slices(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices costing at most ``limit``. An oversized row gets its own slice."""
    offsets, start = row_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
