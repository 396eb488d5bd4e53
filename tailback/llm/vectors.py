"""Helpers for embedding columns, as Spark expressions and as NumPy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_compact, array_max, array_min, col, size, when


def valid_embedding_or_null(embedding_col: str = "embedding") -> Column:
    """Cast the embedding to doubles; null if it is null, empty, zero or has null or non-finite values."""
    vector = col(embedding_col).cast("array<double>")
    # Spark orders NaN above every number, so the bounds check rejects it too.
    min_value = array_min(vector)
    max_value = array_max(vector)
    infinity = float("inf")
    has_no_nulls = size(array_compact(vector)) == size(vector)
    is_finite = (min_value > -infinity) & (max_value < infinity)
    return when(
        has_no_nulls & is_finite & ((min_value != 0) | (max_value != 0)), vector
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a matrix with one row per vector."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow and underflow when squaring its values."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    matrix = rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
