"""Embedding validation, normalization and conversion to NumPy matrices."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit

from clickmart.llm.arrays import to_single_array


def is_valid_vector(vector: Column) -> Column:
    """Return false if a vector is null, empty or all zeros, or has a null or non-finite component."""
    # Spark orders NaN above infinity.
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return coalesce(is_finite & exists(vector, lambda x: x != 0), lit(False))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int | None = None
) -> np.ndarray:
    """Stack vectors as float64 rows, zero-padded to ``dimension`` or to the longest vector."""
    vectors = to_single_array(vectors)
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dimension or lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling first to avoid overflow and underflow."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
