"""NumPy and Arrow helpers for code that runs in Python workers."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_matrix(vectors: ArrowColumn, width: int) -> np.ndarray:
    """Convert a list column to a float64 matrix. Every list must have ``width`` elements."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), width
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def serialize_rows(values: np.ndarray) -> pa.Array:
    """Serialize the rows of a float64 array to a binary column, avoiding per-element conversion in Spark."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * (
        8 * math.prod(values.shape[1:])
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(values),
        [None, pa.py_buffer(offsets), pa.py_buffer(values.ravel())],
    )


def deserialize_rows(blobs: pa.Array, row_shape: tuple[int, ...]) -> np.ndarray:
    """Deserialize the output of :func:`serialize_rows` to a float64 array."""
    fixed_width = blobs.cast(pa.binary(8 * math.prod(row_shape)))
    row_size = math.prod(row_shape)
    values = np.frombuffer(
        fixed_width.buffers()[1],
        count=len(fixed_width) * row_size,
        offset=8 * row_size * fixed_width.offset,
    )
    return values.reshape(len(fixed_width), *row_shape)


def to_ragged(lists: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the list lengths (0 for null) and flattened values of a list column."""
    lengths = np.asarray(pc.list_value_length(lists).fill_null(0), dtype=np.int64)
    return lengths, np.asarray(pc.list_flatten(lists))


def count_prior_duplicates(matrix: np.ndarray) -> np.ndarray:
    """Return a lower bound on the number of earlier duplicates of each row."""
    order = np.argsort(matrix[:, 0], kind="stable")
    positions = np.arange(len(matrix))
    is_run_start = np.diff(matrix[order], axis=0, prepend=np.nan).any(axis=1)
    counts = np.empty_like(order)
    counts[order] = positions - np.maximum.accumulate(positions * is_run_start)
    return counts


def find_top_k_candidates(
    scores: np.ndarray, k: int, tolerance: np.ndarray | float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices for a small superset of each row's top ``k`` scores.

    Scores within ``tolerance`` of the top ``k`` are included; negative infinity never is. The k-th largest maximum over
    small groups of columns is a tight lower bound on the k-th largest score and is much cheaper to compute.
    """
    n_rows, n_cols = scores.shape
    thresholds = np.full(n_rows, np.finfo(np.float64).min)
    if n_cols > k:
        group_size = max(1, n_cols // (6 * k))
        group_maxima = (
            scores[:, : n_cols - n_cols % group_size]
            .reshape(n_rows, group_size, -1)
            .max(axis=1)
        )
        thresholds = np.maximum(
            thresholds, np.partition(group_maxima, -k, axis=1)[:, -k] - tolerance
        )
    return np.divmod(np.flatnonzero(scores >= thresholds[:, None]), max(n_cols, 1))


def top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and 1-based ranks of each group's top ``k`` scores, breaking ties by lowest ID.

    ``groups`` must be sorted in ascending order.
    """
    order = np.lexsort((ids, -scores, groups))
    ranks = np.arange(1, len(order) + 1) - np.searchsorted(groups, groups)
    return order[ranks <= k], ranks[ranks <= k].astype(np.int32)
