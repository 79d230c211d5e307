"""Embedding columns: which vectors count, and their values in NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def has_direction(column: str = "embedding") -> Column:
    """Whether a vector is not null, not zero and has finite numbers only."""
    finite = F.forall(column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as rows in double precision, each scaled by a power of two so that its norm is finite."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    if not values.size:
        return values
    _, exponent = np.frexp(np.abs(values).max(axis=1))
    return np.ldexp(values, -exponent[:, None])
