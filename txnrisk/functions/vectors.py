"""Conversions of fixed-length vectors between Arrow and NumPy inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert list vectors or `to_packed` output to a matrix with one row per vector; null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if pa.types.is_binary(vectors.type) or pa.types.is_large_binary(vectors.type):
        packed = vectors.cast(pa.binary(8 * width))
        byte_planes = np.frombuffer(
            packed.buffers()[1],
            np.uint8,
            8 * width * len(packed),
            8 * width * packed.offset,
        )
        return (
            np.stack(byte_planes.reshape(-1, 8, width).swapaxes(0, 1), axis=2)
            .view("<f8")
            .reshape(-1, width)
        )
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_packed(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each matrix row into a binary value, grouping bytes by significance (byte shuffle) to aid compression."""
    byte_planes = (
        np.ascontiguousarray(matrix, "<f8")
        .view(np.uint8)
        .reshape(*matrix.shape, 8)
        .swapaxes(1, 2)
    )
    buffers = [None, pa.py_buffer(byte_planes.ravel())]
    return pa.Array.from_buffers(
        pa.binary(8 * matrix.shape[1]), len(matrix), buffers
    ).cast(pa.binary())


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
