"""Convert Arrow list columns to numpy arrays for routines that run on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Concatenate the elements of all lists into a flat array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def parent_row_indices(lists: pa.Array) -> np.ndarray:
    """Return the source row index of each element returned by `flatten_lists`."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length lists as the rows of a matrix. Requires at least one list."""
    return flatten_lists(vectors).reshape(len(vectors), -1)
