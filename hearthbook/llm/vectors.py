"""Helpers for validating embedding columns and converting them to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether the vector is non-null, non-zero and has only finite components."""
    all_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(
        all_finite & F.exists(vector, lambda component: component != 0), F.lit(False)
    )


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padded to ``width`` (default: the maximum length)."""
    sizes = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(sizes), sizes.max(initial=0) if width is None else width))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    return matrix


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing left to right so that equal pairs give bit-identical results."""
    return np.cumsum(left * right, axis=1)[:, -1]
