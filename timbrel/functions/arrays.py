"""Vectorized conversions between Arrow columns of equal-length lists and NumPy matrices."""

import numpy as np
import pyarrow as pa


def lists_to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per non-null list."""
    return list_array.flatten().to_numpy().reshape(-1, width)


def matrix_to_lists(matrix: np.ndarray, like: pa.Array) -> pa.Array:
    """Convert matrix rows to an Arrow list array, inserting nulls where ``like`` is null."""
    end_offsets = (
        np.cumsum(like.is_valid().to_numpy(zero_copy_only=False)) * matrix.shape[1]
    )
    return pa.ListArray.from_arrays(
        np.r_[0, end_offsets], matrix.ravel(), mask=like.is_null()
    )
