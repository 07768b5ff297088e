"""Comparing rows within groups of any size, a tile of rows by rows at a time.

``deal_tiles`` cuts each group into blocks and brings every pair of blocks, and
every block with itself, together in one place.  No task holds more of a group
than two blocks, and each pair of rows meets exactly once.  ``compared`` reads
such places inside a task and tells which rows each row is to be compared with;
``tiles`` turns that into dense rectangles.  What a task finds should leave it as
sums and stars per row, never as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdclake.session import materialize, run_dir

PLACE = ("__low", "__high", "__block")
#: Rows of a tile; its columns are as many as the groups of these rows need.
TILE_ROWS = 128


def deal_tiles(rows: DataFrame, group: list[str], item: str, block_rows: int) -> DataFrame:
    """``rows`` once per pair of blocks that they belong to, in partitions sorted by group and pair.

    ``item`` tells the rows of a group apart.  The result begins with the columns
    ``group`` and ``PLACE``.  ``rows`` is read twice: pass a written table.
    """
    spark = rows.sparkSession
    # only groups of several blocks are looked up, and there are at most rows / block_rows of them
    large = rows.groupBy(*group).count().where(F.col("count") > block_rows)
    large = materialize(large.withColumnRenamed("count", "__rows"), f"{run_dir(spark, 'tiles')}/large-groups")
    blocks = F.coalesce(F.ceil(F.col("__rows") / block_rows), F.lit(1)).cast("int")
    own = rows.join(large, group, "left").withColumn("__blocks", blocks).withColumn("__block", F.pmod(F.xxhash64(item), "__blocks").cast("int"))
    met = own.withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1)))
    placed = met.withColumns({"__low": F.least("__block", "__other"), "__high": F.greatest("__block", "__other")})
    keys = [*group, "__low", "__high"]
    placed = placed.select(*group, *PLACE, *[c for c in rows.columns if c not in group])
    return placed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys).sortWithinPartitions(*keys, "__block")


def _changes(table: pa.Table, columns: int) -> np.ndarray:
    """Rows that differ from the row before in one of the first columns; the first row included."""
    changed = np.zeros(table.num_rows, bool)
    changed[0] = True
    for k in range(columns):
        values = table.column(k).combine_chunks()
        differs = pc.not_equal(values[1:], values[:-1])
        changed[1:] |= differs.to_numpy(zero_copy_only=False)
    return np.flatnonzero(changed)


def compared(batches: Iterator[pa.RecordBatch], group_columns: int) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Tables of whole places, and for each row the range of rows to compare it with.

    ``batches`` are those of one partition made by ``deal_tiles``.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held else table
        if table.num_rows:
            last = int(_changes(table, group_columns + 2)[-1])  # this place may go on in the next batch
            if last:
                yield (part := table.slice(0, last).combine_chunks()), *_ranges(part, group_columns)
            held = table.slice(last)
    if held:
        yield (part := held.combine_chunks()), *_ranges(part, group_columns)


def _ranges(table: pa.Table, group_columns: int) -> tuple[np.ndarray, np.ndarray]:
    places, blocks = _changes(table, group_columns + 2), _changes(table, group_columns + 3)
    rows = np.arange(table.num_rows)
    place_end = np.append(places, table.num_rows)[np.searchsorted(places, rows, side="right")]
    block_end = np.append(blocks, table.num_rows)[np.searchsorted(blocks, rows, side="right")]
    low, high = (table.column(group_columns + k).to_numpy() for k in (0, 1))
    # rows of the second block find block_end == place_end: their range is empty
    return np.where(low == high, rows + 1, block_end), place_end


def tiles(first: np.ndarray, last: np.ndarray, tile_rows: int = TILE_ROWS) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Rectangles (rows, columns, which of their cells are to be compared) that cover the given ranges."""
    for start in range(0, len(first), tile_rows):
        rows = slice(start, min(start + tile_rows, len(first)))
        some = first[rows] < last[rows]
        if some.any():
            columns = slice(int(first[rows][some].min()), int(last[rows][some].max()))
            places = np.arange(columns.start, columns.stop)
            yield rows, columns, (places >= first[rows, None]) & (places < last[rows, None])
