"""Hard negatives: for an anchor and a similar vector of its label, the most similar vectors of other labels.

Components are whole numbers, and scores are exact integer inner products made
from subset-sum tables of the anchors (``subset_sums``).  Anchors are taken in
blocks of about ``BLOCK_ANCHORS``; only a block is ever sent to all tasks.  Each
block reads the vectors twice: for the anchors' positives, then for the negatives
whose scores lie within bounds that follow from the positives' scores.  A task
returns no more than its best rows for each anchor and positive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdclake.llm.subset_sums import SubsetSums
from cdclake.llm.vectors import complete, matrix, one_per_id
from cdclake.session import materialize, run_dir

BLOCK_ANCHORS = 4096
#: Anchors of one table set and vectors scored at once: their tables and scores fit a processor's cache.
TABLE_ANCHORS, SCORED_VECTORS = 512, 1024
SCALE = 256
#: Larger components could give scores that no long holds.
LARGEST = 1 << 20

_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   vector: str = "embedding", label: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A component x counts as floor(256 * x).  An anchor's positives are the
    ``positives`` other rows of its label with the highest scores.  For each of
    them the ``negatives`` highest-scoring rows of other labels are returned whose
    scores are ``low`` to ``high`` percent of the positive's.  Equal scores go by the
    smaller ``vec_id``; where there are fewer rows, all are taken.

    Rows without ``vec_id`` or label, NULL vectors and those with a NULL or
    non-finite component, or one of 2**20 or more in size, take no part.  Of rows
    that share a ``vec_id``, the one with the smallest label, then vector, does.
    A vector's components beyond the anchors' width are met by zeros.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "hard-negatives")
    rows = vectors.select("vec_id", F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"))
    rows = rows.where("vec_id is not null and label is not null").where(complete("vector") & F.forall("vector", lambda x: F.abs(x) < LARGEST))
    whole = F.transform("vector", lambda x: F.floor(SCALE * x.cast("double")).cast("int"))
    rows = materialize(one_per_id(rows.withColumn("vector", whole)), f"{folder}/vectors")
    anchors = rows.where(is_anchor)
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    spark.createDataFrame([], _RESULT).write.parquet(f"{folder}/found")
    for k in range(blocks):
        block = Anchors(anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k).orderBy("vec_id").toArrow())
        found = best(score_all(rows, block, positives), positives).toArrow()
        block.expect(found, positives, low, high)
        best(score_all(rows, block, negatives), negatives).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(f"{folder}/found")
    return spark.read.schema(_RESULT).parquet(f"{folder}/found")


class Anchors:
    """A block of anchors and, once ``expect`` has set them, the scores wanted for each of their positives.

    A slot is an anchor's place for best rows: one before, one per positive after.
    """

    def __init__(self, table: pa.Table):
        self.ids, self.labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
        width = int(table.column("vector").combine_chunks().value_lengths().to_numpy().max(initial=1))
        self.vectors = matrix(table.column("vector"), max(width, 1)).astype(np.int64)
        self.same_label = True
        largest = np.iinfo(np.int64).max
        self.least, self.most = (np.full((len(self.ids), 1), v) for v in (-largest, largest))
        self.positive_ids = self.positive_scores = np.zeros((len(self.ids), 1), np.int64)

    def expect(self, positives: pa.Table, count: int, low: int, high: int) -> None:
        """Ask for rows of other labels within ``low`` to ``high`` percent of each positive's score."""
        self.same_label = False
        anchor, rank, ids, scores = (positives.column(c).to_numpy() for c in ("anchor_id", "rank", "vec_id", "score"))
        place = np.searchsorted(self.ids, anchor), rank - 1
        self.least, self.most, self.positive_ids, self.positive_scores = (np.full((len(self.ids), count), v) for v in (1, 0, 0, 0))
        self.least[place], self.most[place] = -(-low * scores // 100), high * scores // 100
        self.positive_ids[place], self.positive_scores[place] = ids, scores


def score_all(rows: DataFrame, anchors: Anchors, count: int) -> DataFrame:
    """The ``count`` best rows of each task for every slot of ``anchors``."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        parts = [(slice(k, k + TABLE_ANCHORS), SubsetSums(block.vectors[k:k + TABLE_ANCHORS])) for k in range(0, len(block.ids), TABLE_ANCHORS)]
        leaders = Leaders(block.least.shape, count)
        for batch in batches:
            for start in range(0, batch.num_rows, SCORED_VECTORS):
                part = batch.slice(start, SCORED_VECTORS)
                ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
                vectors = matrix(part.column("vector"), block.vectors.shape[1])
                for own, sums in parts:
                    compete(leaders, block, own, sums.scores(vectors), ids, labels)
        slot, place = np.divmod(leaders.slot, block.least.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (
            block.ids[slot], block.positive_ids[slot, place], block.positive_scores[slot, place], leaders.ids, leaders.scores)],
            names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    return rows.mapInArrow(search, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")


def compete(leaders: Leaders, block: Anchors, own: slice, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
    """Enter the scores ``[vector, anchor]`` of the anchors ``own`` that can still be among the best."""
    least, most = np.maximum(block.least[own], leaders.floor[own]), block.most[own]
    asked = (labels[:, None] == block.labels[own]) == block.same_label
    asked &= (scores >= least.min(1)) & (scores <= most.max(1))
    if block.same_label:
        asked &= ids[:, None] != block.ids[own]
    row, anchor = np.nonzero(asked)
    score = scores[row, anchor].astype(np.int64)
    for place in range(least.shape[1]):
        fits = (score >= least[anchor, place]) & (score <= most[anchor, place])
        leaders.enter((anchor[fits] + own.start) * least.shape[1] + place, score[fits], ids[row[fits]])


class Leaders:
    """The ``count`` best (highest score, then smallest id) of every slot so far."""

    def __init__(self, shape: tuple[int, int], count: int):
        self.count = count
        self.slot = self.scores = self.ids = np.zeros(0, np.int64)
        #: A full slot's lowest score; less cannot enter it.
        self.floor = np.full(shape, -np.iinfo(np.int64).max)

    def enter(self, slot: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        if not len(slot):
            return
        slot, scores, ids = (np.concatenate(pair) for pair in ((self.slot, slot), (self.scores, scores), (self.ids, ids)))
        order = np.lexsort((ids, -scores, slot))
        slot = slot[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = order[rank < self.count]
        full = rank == self.count - 1
        self.floor.reshape(-1)[slot[full]] = scores[order[full]]
        self.slot, self.scores, self.ids = slot[rank < self.count], scores[kept], ids[kept]


def best(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best rows over all tasks for every anchor and positive, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
