"""Tables of vectors: which can be compared, and their components as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite, F.lit(False))


def one_per_id(rows: DataFrame, key: str = "vec_id") -> DataFrame:
    """Rows with different keys: of several that share one, the smallest by the other columns, in their order."""
    others = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.min(F.struct(*others)).alias("row")).select(key, *[F.col("row")[c].alias(c) for c in others])


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per list, ended by zeros or cut to ``width`` components."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(column), width)
    out = np.zeros((len(column), width), values.dtype)
    inside = np.arange(width) < sizes[:, None]
    place = (np.cumsum(sizes) - sizes)[:, None] + np.arange(width)
    out[inside] = values[place[inside]]
    return out
