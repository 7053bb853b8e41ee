"""Helpers for embeddings stored as Spark columns or NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Check that the vector is not null and has no null, infinite or NaN component."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of equal-length vectors in double precision."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to float64 rows, zero-padding shorter ones. Null components become NaN."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    shape = len(lengths), int(lengths.max(initial=0))
    if len(values) == shape[0] * shape[1]:
        return values.astype(np.float64).reshape(shape)
    matrix = np.zeros(shape)
    matrix[np.arange(shape[1]) < lengths[:, None]] = values
    return matrix


def normalise_rows(vectors: pa.Array) -> np.ndarray:
    """L2-normalise finite, non-zero vectors so that their dot products are cosine similarities."""
    matrix = as_matrix(vectors)
    matrix /= abs(matrix).max(1, keepdims=True, initial=0)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
