"""Vector columns as numpy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger._workers import ship_by_value

ship_by_value(__name__)


def usable(vector: str) -> Column:
    """Whether the vector exists and each component is a finite number."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~odd


def width(rows: DataFrame, vector: str) -> int:
    """Components of the longest vector; shorter ones count as ending in zeros."""
    return max(1, rows.agg(F.max(F.size(vector))).first()[0] or 0)


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A list column as rows of ``dims`` doubles."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), dims))
    out[np.arange(dims) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out
