"""Reading embedding columns inside tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether an array column holds a vector that can be compared: not NULL, not
    empty, all components finite and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column) -> np.ndarray:
    """The rows of an Arrow list column of one length, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def one_length(vectors: DataFrame, name: str) -> int:
    """The length that all vectors share; 0 for an empty table."""
    row = vectors.agg(F.min(F.size(name)), F.max(F.size(name))).first()
    if row[0] != row[1]:
        raise ValueError(f"vectors of {row[0]} and {row[1]} components can't be compared")
    return row[0] or 0
