"""Vectors of a table as exact whole numbers in numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums of products of smaller whole numbers stay exact in double precision, up to 256 of them.
_EXACT = 1 << 22


def is_finite(vector: str) -> Column:
    """True for a vector that is not NULL and holds neither NULL, NaN nor an infinite number."""
    infinite = float("inf")
    return F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (x < F.lit(infinite)) & (x > F.lit(-infinite)))


def whole_numbers(vectors: pa.Array, scale: int, width: int) -> np.ndarray:
    """floor(scale * x) of every component, one row for each vector, short ones filled up with 0.

    The result has doubles, or Python's unbounded numbers where products of
    doubles would not be exact.
    """
    offsets = vectors.offsets.to_numpy()
    values = np.asarray(vectors.values)[offsets[0]:offsets[-1]].astype(float)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < np.diff(offsets)[:, None]] = np.floor(scale * values)
    if width > 256 or np.abs(out).max(initial=0) >= _EXACT:
        return np.array([[int(x) for x in row] for row in out], object).reshape(out.shape)
    return out
