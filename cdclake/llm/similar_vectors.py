"""Near-duplicate vectors: links between vectors of one class with a large cosine.

Every vector gets a binary code once.  Codes are compared tile by tile within a
class, and pairs that their bounds cannot rule out get their exact cosine in
double precision.  So all links are found and no others.  A task returns one row
per linked vector: how many links it has there and one vector of its group.

All vectors of a class are held against each other, so the work grows with the
square of a class; classes of any size are spread over tasks by ``tiles``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdclake.llm import rotated_codes
from cdclake.llm.components import connected_components
from cdclake.llm.tiles import compared, deal_tiles, tiles
from cdclake.llm.vectors import complete, matrix, one_per_id
from cdclake.session import materialize, run_dir

BLOCK_VECTORS = 2048
#: Pairs whose exact cosines are computed at once.
PAIRS = 1 << 15


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, vector: str = "embedding", label: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id`` for every different ``vec_id``.

    ``n_links`` counts the other vectors of the same label whose cosine is
    ``least`` (above 0) or more; ``component_id`` is the smallest ``vec_id`` that
    links reach, its own if there is none.  Vectors without label or id, NULL or
    zero vectors and those with a NULL or non-finite component have no links.  Of
    rows that share a ``vec_id``, the one with the smallest label, then vector,
    counts.  Shorter vectors are taken to end in zeros.
    """
    folder = run_dir(vectors.sparkSession, "similar-vectors")
    rows = vectors.select("vec_id", F.col(label).alias("label"), F.col(vector).alias("vector"))
    usable = rows.where("vec_id is not null and label is not null").where(complete("vector") & F.exists("vector", lambda x: x != 0))
    usable = materialize(one_per_id(usable), f"{folder}/usable")
    width = rotated_codes.padded_width(usable.agg(F.max(F.size("vector"))).first()[0] or 0)
    found = materialize(_links(materialize(_encoded(usable, width), f"{folder}/codes"), width, least), f"{folder}/links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    ids = rows.select("vec_id").distinct()
    return ids.join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))


def _encoded(usable: DataFrame, width: int) -> DataFrame:
    """``label, vec_id, vector, code, factor``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, factors = rotated_codes.encode(rotated_codes.unit(matrix(batch.column(2), width)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(codes.view(np.int64)), pa.list_(pa.int64())), pa.array(factors)],
                                                 names=[*batch.schema.names, "code", "factor"])

    schema = usable.select("label", "vec_id", "vector", F.array(F.lit(0).cast("long")).alias("code"), F.lit(0.0).alias("factor")).schema
    return usable.select("label", "vec_id", "vector").mapInArrow(encode, schema)


def _links(encoded: DataFrame, width: int, least: float) -> DataFrame:
    """``vec_id, links, root`` of vectors linked to others, once per task that found some."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first, last in compared(batches, 1):
            counts, root = link(table, first, last, width, least)
            linked = np.flatnonzero(counts)
            ids = table.column("vec_id").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(counts[linked]), pa.array(ids[root[linked]])],
                                             names=["vec_id", "links", "root"])

    return deal_tiles(encoded, ["label"], "vec_id", BLOCK_VECTORS).mapInArrow(search, "vec_id bigint, links bigint, root bigint")


def link(table: pa.Table, first: np.ndarray, last: np.ndarray, width: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Number of links of each row, and the first row of those that links connect."""
    units = rotated_codes.unit(matrix(table.column("vector"), width))
    codes, factors = matrix(table.column("code"), width // 64).view(np.uint64), table.column("factor").to_numpy()
    rounded = rotated_codes.Rounded(units)
    counts, root = np.zeros(len(units), np.int64), np.arange(len(units))
    for rows, columns, asked in tiles(first, last):
        a, b = np.nonzero(asked & rounded.may_reach(least, codes[rows], factors[rows], columns))
        a, b = a + rows.start, b + columns.start
        for k in range(0, len(a), PAIRS):
            some, other = a[k:k + PAIRS], b[k:k + PAIRS]
            linked = np.einsum("ij,ij->i", units[some], units[other]) >= least
            some, other = some[linked], other[linked]
            counts += np.bincount(some, minlength=len(units)) + np.bincount(other, minlength=len(units))
            connect(root, some, other)
    return counts, root


def connect(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all rows that the links ``a, b`` connect the smallest of their roots."""
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root[:] = root[root]
