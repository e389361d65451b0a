"""Vectors of a table as rows of whole numbers, so that distances between them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scaled components stay below this size: a squared distance over 64 of them then fits a long.
LARGEST = 1 << 27


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and has no component that is null, NaN or infinite."""
    each = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(each, F.lit(False))


def whole_numbers(vectors: pa.Array, scale: int, dims: int) -> np.ndarray:
    """``floor(scale * x)`` of all components, one row per vector of ``dims`` components."""
    scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(scaled) and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"a component is too large for exact distances: {np.abs(scaled).max() / scale}")
    return scaled.astype(np.int64).reshape(-1, dims)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of each row of ``a`` to the same row of ``b``."""
    gaps = a - b
    return np.einsum("ij,ij->i", gaps, gaps)
