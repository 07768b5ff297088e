"""Quality scores from gradient-boosted trees over document statistics.

The trees are fitted on the driver from a bounded sample of labelled documents
and then score every document inside Spark tasks, whole texts at a time.

An empty or NULL text is scored like any other, from all-zero statistics.
Repeated rows get equal scores.  Without any usable label every document gets
the score 0.5.  Other columns never influence a score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from cdclake.llm import boosting
from cdclake.llm.batches import map_texts
from cdclake.llm.labelled import labelled_sample, one_row_each
from cdclake.llm.textstats import FEATURES, feature_matrix

#: Labelled documents used for fitting, at most.
TRAINING_ROWS = 20_000
#: A document counts as good from this score on.
GOOD_FROM = 0.3


def document_features(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with an array column ``features`` (see ``textstats.FEATURES``)."""
    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        x = feature_matrix(texts)
        ends = np.arange(0, x.size + 1, len(FEATURES), dtype=np.int32)
        return {"features": pa.ListArray.from_arrays(ends, x.ravel())}

    added = T.StructType([T.StructField("features", T.ArrayType(T.DoubleType()))])
    return map_texts(docs, "text", compute, added, keep)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", where: Column | None = None,
                max_rows: int = TRAINING_ROWS) -> boosting.Trees:
    """Trees fitted on at most ``max_rows`` labelled documents; ``where`` restricts them by ``doc_id``."""
    sample = labelled_sample(docs, labels, label, max_rows, where)
    rows = one_row_each(document_features(sample, ["doc_id", "label"])).toPandas()
    # tasks finish in any order; sorting makes the fitted sums the same every time
    x = np.array(rows["features"].tolist(), dtype=np.float64).reshape(-1, len(FEATURES))
    y = rows["label"].to_numpy(dtype=np.float64)
    order = np.lexsort((*x.T, y))
    return boosting.fit(x[order], y[order])


def score_quality(docs: DataFrame, trees: boosting.Trees, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a column ``score``: the probability of label 1."""
    added = T.StructType([T.StructField("score", T.DoubleType())])
    return map_texts(docs, "text", lambda texts: {"score": pa.array(trees.scores(feature_matrix(texts)))}, added, keep)
