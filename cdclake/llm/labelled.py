"""A bounded sample of labelled documents, for fitting a model on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(column: str = "doc_id", folds: int = 5) -> Column:
    """The hold-out fold of a document: the checksum of its id modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    where: Column | None = None) -> DataFrame:
    """Texts of at most ``max_rows`` documents with a 0/1 ``label``, as columns ``doc_id, text, label``.

    Labels are drawn in the order of a hash of their ``doc_id``, so the same
    input gives the same sample at any partitioning.  Rows without id or label
    are left out; a document with several labels counts as 0 if one of them is 0.
    ``where`` restricts the labels by their ``doc_id`` (a condition on that name).
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    if where is not None:
        known = known.where(where)
    drawn = known.groupBy("doc_id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # the drawn labels are at most max_rows pairs of numbers, so they fit every executor
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def one_row_each(sample: DataFrame) -> DataFrame:
    """One row per ``doc_id``, without the id: of documents that share one, the row that sorts first."""
    values = F.struct(*[c for c in sample.columns if c != "doc_id"])
    return sample.groupBy("doc_id").agg(F.min(values).alias("row")).select("row.*")
