"""Conversions between Arrow vector columns and NumPy matrices, and matrix operations for tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SCORES_PER_BLOCK = 1 << 19
_MIN_ROWS_PER_BLOCK = 64
_MAX_SAFE_SQUARED_NORM = 1e200


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int, dtype=np.float64
) -> np.ndarray:
    """Return a new matrix with one row per non-null vector. Each must have length ``dim``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype).reshape(len(vectors) - vectors.null_count, dim)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    n_rows, dim = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * np.int32(dim)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_packed(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into a binary value, which Spark shuffles as opaque bytes."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffers = [None, pa.py_buffer(matrix.ravel())]
    return pa.Array.from_buffers(row_type, len(matrix), buffers).cast(pa.binary())


def from_packed(
    packed: pa.Array | pa.ChunkedArray, width: int, dtype=np.float64
) -> np.ndarray:
    """Unpack all rows stored in a binary column into a read-only matrix."""
    if len(packed) == 0:
        return np.empty((0, width), dtype=dtype)
    packed = packed.cast(pa.large_binary())
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    _, offsets_buffer, data = packed.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[packed.offset :]
    return np.frombuffer(data[offsets[0] : offsets[len(packed)]], dtype=dtype).reshape(
        -1, width
    )


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the dot product of each row of ``left`` with the corresponding row of ``right``."""
    return np.einsum("ij,ij->i", left, right)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, guarding against overflow and underflow in the squared norms."""
    sq_norms = rowwise_dot(matrix, matrix)
    if (
        (sq_norms < 1 / _MAX_SAFE_SQUARED_NORM) | (sq_norms > _MAX_SAFE_SQUARED_NORM)
    ).any():
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        matrix = np.ldexp(matrix, -exponents)
        sq_norms = rowwise_dot(matrix, matrix)
    return matrix / np.sqrt(sq_norms)[:, None]


def sum_by_key(keys: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the sum of each key's rows in double precision."""
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    width = matrix.shape[1]
    flat_indices = (key_indices[:, None] * width + np.arange(width)).ravel()
    sums = np.bincount(
        flat_indices, weights=matrix.ravel(), minlength=len(unique_keys) * width
    )
    return unique_keys, sums.astype(np.float64, copy=False).reshape(
        len(unique_keys), width
    )


def segment_sum_rows(matrix: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum each segment of consecutive rows, given the segments' start indices."""
    lengths = np.diff(starts, append=len(matrix))
    sums = matrix[starts]
    active_segments = np.arange(len(starts))
    for offset in range(1, lengths.max()):
        active_segments = active_segments[lengths[active_segments] > offset]
        sums[active_segments] += matrix[starts[active_segments] + offset]
    return sums


def iter_row_blocks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices sized so that a score block ``n_columns`` wide fits in the CPU cache."""
    block_size = max(_MIN_ROWS_PER_BLOCK, _SCORES_PER_BLOCK // max(n_columns, 1))
    return (
        slice(start, min(start + block_size, n_rows))
        for start in range(0, n_rows, block_size)
    )


def softmax_rows(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp of each row."""
    row_max = scores.max(axis=1, keepdims=True)
    probs = np.exp(scores - row_max)
    row_sums = probs.sum(axis=1, keepdims=True)
    probs /= row_sums
    return probs, (row_max + np.log(row_sums)).ravel()
