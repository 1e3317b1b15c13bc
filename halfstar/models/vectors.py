"""Conversions between Arrow list columns and NumPy matrices within a task."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lists_to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix."""
    return lists.flatten().to_numpy().reshape(-1, width)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def find_indices(values: pa.ChunkedArray, value_set: pa.ChunkedArray) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is missing."""
    return (
        pc.index_in(values, value_set=value_set.combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )


def sort_and_batch_by_key(
    table: pa.Table, key: str, batch_size: int
) -> tuple[pa.Table, list[slice]]:
    """Return `table` sorted by a non-null `key`, and slices of about `batch_size` rows that never split a key."""
    keys = table[key].to_numpy()
    if (keys[1:] < keys[:-1]).any():
        return sort_and_batch_by_key(table.sort_by(key), key, batch_size)
    batch_starts = np.unique(np.searchsorted(keys, keys[::batch_size]))
    return table, [
        slice(*bounds) for bounds in pairwise([*batch_starts.tolist(), len(keys)])
    ]
