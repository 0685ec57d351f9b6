"""Conversions between Arrow columns and NumPy arrays."""

import pickle
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(list_column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return (
        pc.list_flatten(list_column)
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_column), -1)
    )


def to_numpy(column: pa.Array) -> np.ndarray:
    """Convert a numeric column to a vector, or a list column to a matrix."""
    return (
        to_matrix(column)
        if pa.types.is_nested(column.type)
        else column.to_numpy(zero_copy_only=False)
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matrix.ravel())


def pack(arrays: Iterable) -> bytes:
    """Serialize and compress arrays into a single value for a binary column."""
    pickled = pickle.dumps(tuple(arrays), pickle.HIGHEST_PROTOCOL)
    return len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)


def unpack(packed: bytes) -> tuple:
    """Decompress and deserialize the output of :func:`pack`."""
    return pickle.loads(
        pa.decompress(memoryview(packed)[8:], int.from_bytes(packed[:8]), "zstd")
    )
