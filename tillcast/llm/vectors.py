"""Shared helpers for embedding search: vector norms, matrix conversion and inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, sqrt, when

from tillcast.llm.batches import value_sizes

_COMPONENT_BATCH_SIZE = 1 << 17


def vector_norm(vector: Column | str) -> Column:
    """Compute the L2 norm as a double, or null if the vector is null or has a null or non-finite component."""
    return aggregate(
        vector,
        lit(0.0),
        lambda acc, x: acc + x.cast("double") * x.cast("double"),
        lambda sum_squares: when(sum_squares < float("inf"), sqrt(sum_squares)),
    )


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 1
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the largest dimension and to at least ``min_width`` columns."""
    sizes = value_sizes(vectors)
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.norm(matrix.astype(np.float64, copy=False), axis=1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit norm in double precision. All-zero rows stay zero."""
    norms = row_norms(matrix)
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def paired_inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner products of ``left[left_rows[i]]`` and ``right[right_rows[i]]``, batched to bound memory."""
    products = np.empty(len(left_rows), np.result_type(left, right))
    batch_size = max(1, _COMPONENT_BATCH_SIZE // left.shape[1])
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left.take(left_rows[batch], 0), right.take(right_rows[batch], 0)
        )
    return products
