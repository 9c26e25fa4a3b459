"""Columns of vectors: which rows can be used, and their matrices in the workers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, number), F.lit(False)) & (F.size(vector) > 0)


def scaled_floor(vector: str, factor: int, plus: int = 0) -> Column:
    """``floor(factor * x) + plus`` of each number x, taken as a double, as longs."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long") + plus)


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of vectors of one length, a row for each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
