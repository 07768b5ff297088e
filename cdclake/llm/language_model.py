"""Scoring texts by language models counted over a whole training corpus.

``count_corpus`` counts every token and every byte in context of the training
texts.  ``score_texts`` gives each text the log10 probability of a smoothed
word model and of a byte model (prediction by partial matching).

Every count plays its part, however rare.  Scores of tokens, and of bytes in
context, that make up at least a ``SHARE``-th of the corpus are sent to all tasks:
there can be no more than ``SHARE`` of each, however large the corpus.  The rest is
scored by a join, which no single one of them can make uneven.

Tokens are words, lower-cased in A-Z, and one end per text; they are compared by
a 64-bit hash.  A NULL text is empty: its only token is the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdclake.llm.batches import map_texts, slices
from cdclake.llm.ppm import ORDER, ByteModel, KeyValues, symbol_keys
from cdclake.llm.textstats import Texts
from cdclake.session import materialize, run_dir

SHARE = 1 << 20
#: Text whose counts leave a task together.
COUNTED_BYTES = 4 << 20
#: Context bytes whose counts lie in one place.
TAIL = 3
#: Stands for the kind of a key whose score is asked for.
ASKED = -2
END_TOKEN = np.uint64(0)

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def text_tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and the text of each."""
    texts.data = _LOWER[texts.data]
    return (np.concatenate([texts.word_hashes(), np.full(texts.n, END_TOKEN)]),
            np.concatenate([texts.word_doc, np.arange(texts.n)]))


@dataclass
class CorpusCounts:
    """``counts(kind, key, n)``: tokens (kind -1) and bytes after contexts of 0..ORDER bytes."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int


def count_corpus(training: DataFrame) -> CorpusCounts:
    """Count tokens and bytes in context over all of ``training``'s texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0, COUNTED_BYTES):
                texts = Texts(part.column(0))
                for kind, keys in ((ORDER, symbol_keys(texts)[0]), (-1, text_tokens(texts)[0])):
                    found, n = np.unique(keys, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), kind, np.int32)), pa.array(found.view(np.int64)), pa.array(n)],
                                                     names=["kind", "key", "n"])

    folder = run_dir(training.sparkSession, "corpus-counts")
    found = training.select(F.col("text").cast("string")).mapInArrow(count, "kind int, key bigint, n bigint")
    full = materialize(found.groupBy("kind", "key").agg(F.sum("n").alias("n")), f"{folder}/full")
    # a context's shorter endings: the same keys without their first bytes
    sizes = F.explode(F.array(*[F.lit(k) for k in range(ORDER)])).alias("kind")
    endings = full.where(F.col("kind") == ORDER).select(sizes, "key", "n").select(
        "kind", F.expr("key & (shiftleft(1L, 8 * (kind + 1)) - 1)").alias("key"), "n")
    counts = materialize(full.union(endings.groupBy("kind", "key").agg(F.sum("n").alias("n"))), f"{folder}/counts")
    total = counts.where("kind = -1").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    return CorpusCounts(counts, *total)


def _arrays(table: pa.Table, names: tuple[str, ...]) -> list[np.ndarray]:
    return [table.column(c).to_numpy() for c in names]


def byte_scores(corpus: CorpusCounts, keys: DataFrame) -> DataFrame:
    """``key, score``: log10 probability of the last byte of each ``key`` after the bytes before it.

    What a context's last three bytes have in common is scored in one place: 65,536
    keys at most.  Counts of shorter contexts, of three bytes with the symbol, go to all tasks.
    """
    near = corpus.counts.where((F.col("kind") >= 0) & (F.col("kind") < TAIL)).toArrow()
    spark = keys.sparkSession
    shared = spark.sparkContext.broadcast(_arrays(near, ("kind", "key", "n")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [shared.value, *([b.column(k).to_numpy() for k in range(3)] for b in batches)]
        kind, key, n = (np.concatenate(column) for column in zip(*own))
        key = key.view(np.uint64)
        levels = []
        for k in range(ORDER + 1):
            at = np.flatnonzero(kind == k)
            at = at[np.argsort(key[at])]
            levels.append((key[at], n[at]))
        asked = key[kind == ASKED]
        yield pa.RecordBatch.from_arrays([pa.array(asked.view(np.int64)), pa.array(ByteModel(levels).log_probability(asked))], names=["key", "score"])

    rows = corpus.counts.where(F.col("kind") >= TAIL).select("kind", "key", "n").unionByName(
        keys.select(F.lit(ASKED).alias("kind"), "key", F.lit(0).cast("long").alias("n")))
    tail = F.shiftright("key", 8).bitwiseAND((1 << 8 * TAIL) - 1)
    return rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), tail).mapInArrow(score, "key bigint, score double")


def score_texts(docs: DataFrame, corpus: CorpusCounts, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``word_score`` and ``byte_score`` (both log10 probabilities).

    Without any training text all tokens are unknown and all bytes equally likely.
    """
    folder = run_dir(docs.sparkSession, "text-scores")
    size = corpus.tokens + 0.5 * (corpus.distinct_tokens + 1)
    symbols = corpus.counts.where("kind = 0").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    word_scores = corpus.counts.where("kind = -1").select("key", F.log10((F.col("n") + 0.5) / F.lit(size)).alias("score"), "n")
    common = corpus.counts.where((F.col("kind") == ORDER) & (F.col("n") >= symbols / SHARE)).select("key")
    tables = [KeyValues(key.view(np.uint64), score) for key, score in (
        _arrays(word_scores.where(F.col("n") >= corpus.tokens / SHARE).toArrow(), ("key", "score")),
        _arrays(byte_scores(corpus, common).toArrow(), ("key", "score")))]
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    def score(column: pa.Array) -> dict[str, pa.Array]:
        texts, out = Texts(column), {}
        in_context = symbol_keys(texts)  # before the texts are lower-cased
        for (name, found), table in zip((("word", text_tokens(texts)), ("byte", in_context)), shared.value):
            keys, doc = found
            values, known = table.find(keys)
            out[f"{name}_score"] = pa.array(np.bincount(doc, values, texts.n).astype(np.float64))
            out[f"__rare_{name}s"] = _counted(keys[~known], doc[~known], texts.n)
            if name == "word":
                out |= {"n_tokens": pa.array(texts.n_words + 1), "n_known": pa.array(np.bincount(doc[known], minlength=texts.n))}
        return out

    keys = T.ArrayType(T.StructType([T.StructField("key", T.LongType()), T.StructField("times", T.LongType())]))
    added = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()), T.StructField("word_score", T.DoubleType()),
                          T.StructField("byte_score", T.DoubleType()), T.StructField("__rare_words", keys), T.StructField("__rare_bytes", keys)])
    # row numbers are fixed by writing them
    scored = materialize(map_texts(docs, "text", score, added, keep).withColumn("__row", F.monotonically_increasing_id()), f"{folder}/common")
    met = lambda column: scored.select("__row", F.inline(column))
    rare_bytes = met("__rare_bytes")
    sums = _sums(met("__rare_words"), word_scores, "word", F.log10(F.lit(0.5 / size))).join(
        _sums(rare_bytes, byte_scores(corpus, rare_bytes.select("key").distinct()).withColumn("n", F.lit(1)), "byte", F.lit(0.0)), "__row", "full_outer")
    return scored.drop("__rare_words", "__rare_bytes").join(sums, "__row", "left").withColumns({
        "n_known": F.col("n_known") + F.coalesce("__known_word", F.lit(0)),
        "word_score": F.col("word_score") + F.coalesce("__word", F.lit(0.0)),
        "byte_score": F.col("byte_score") + F.coalesce("__byte", F.lit(0.0))}).drop("__row", "__known_word", "__word", "__known_byte", "__byte")


def _counted(keys: np.ndarray, doc: np.ndarray, texts: int) -> pa.Array:
    """For each text, its different keys and how often it has them."""
    order = np.lexsort((keys, doc))
    keys, doc = keys[order], doc[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])
    heads = np.flatnonzero(new)
    items = pa.StructArray.from_arrays([pa.array(keys[heads].view(np.int64)), pa.array(np.diff(np.append(heads, len(keys))))], names=["key", "times"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc[heads], np.arange(texts + 1)).astype(np.int32)), items)


def _sums(met: DataFrame, scores: DataFrame, name: str, unknown: Column) -> DataFrame:
    """Per ``__row``, how many of its keys have a score, and the sum of all (``unknown`` for the others)."""
    return met.join(scores, "key", "left").groupBy("__row").agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias(f"__known_{name}"),
                                      F.sum(F.col("times") * F.coalesce("score", unknown)).alias(f"__{name}"))
