"""Running numpy code over the texts of a DataFrame in slices of bounded size.

``map_texts`` hands a function the texts of at most ``SLICE_BYTES`` of input at
a time (a longer text comes alone) and appends the columns it returns.  Rows,
their order and all other columns are kept, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, column: int, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` whose ``column`` holds at most ``max_bytes``, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(df: DataFrame, text: str, compute: Callable[[pa.Array], dict[str, pa.Array]],
              added: T.StructType, keep: list[str] | None = None, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``df`` (or its columns ``keep``) with the columns ``compute`` makes of each slice of texts.

    ``compute`` gets an Arrow string array (nulls included) and returns one
    array per field of ``added``.  An added column replaces an equally named one.
    """
    names = [c for c in (df.columns if keep is None else keep) if c not in added.names]
    # the text travels under a name of its own, so it may be dropped, replaced or kept
    source = df.select(F.col(f"`{text}`").cast("string").alias("__text"), *[F.col(f"`{c}`") for c in names])
    schema = T.StructType([f for f in source.schema.fields[1:]] + list(added.fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0, slice_bytes):
                made = compute(part.column(0))
                yield pa.RecordBatch.from_arrays(part.columns[1:] + [made[n] for n in added.names],
                                                 names=names + list(added.names))

    return source.mapInArrow(run, schema)
