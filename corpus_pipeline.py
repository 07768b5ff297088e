"""Preparing a text corpus for training, stage by stage.

Each stage takes all documents that the one before kept and writes what it
keeps, so a failed run loses one stage at most:

1. ``quality``: documents that the quality classifier rejects go.
2. ``near_duplicates``: one document of each near-duplicate group stays.
3. ``benchmarks``: documents with too much benchmark text go.
4. ``personal_data``: addresses, numbers and identifiers give way to their kind.
5. ``tokens``: texts become token ids, checked by decoding them.

Columns a stage does not know pass through it unchanged, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclake.llm import byte_bpe, decontaminate, personal_data, quality_model, simhash
from cdclake.llm.labelled import fold
from cdclake.session import materialize, run_dir
from cdclake.sources.tables import read_table


def _apart(docs: DataFrame, known: tuple[str, ...], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``stage`` while all columns but ``known`` bear private names, and return the columns of ``docs``."""
    names = {c: c if c in known else f"__own_{c}" for c in docs.columns}
    out = stage(docs.withColumnsRenamed(names))
    return out.select(*[F.col(f"`{private}`").alias(name) for name, private in names.items()])


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    trees = quality_model.fit_quality(docs, read_table(spark, tables, "labels"), where=fold() != 0)
    good = lambda d: quality_model.score_quality(d, trees).where(F.col("score") >= quality_model.GOOD_FROM)
    return _apart(docs, ("doc_id", "text"), good)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return _apart(docs, ("doc_id", "text"), lambda d: simhash.drop_near_duplicates(d, words_per_shingle=4, bits=4))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    benchmark = read_table(spark, tables, "benchmark")
    return _apart(docs, ("doc_id", "text"), lambda d: decontaminate.find_passages(d, benchmark).where(~decontaminate.contaminated()))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return _apart(docs, ("doc_id", "text", "n_chars"), lambda d: personal_data.redact(personal_data.find_personal_data(d)))


def encode_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` and whether the ids decode to the very same text."""
    encoded = byte_bpe.encode_and_decode(docs.select("doc_id", "text"), byte_bpe.read_vocabulary())
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", same.alias("exact"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmarks", drop_benchmark_copies),
    ("personal_data", redact_personal_data),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Send the table ``documents`` through all stages; each writes to the shared folder."""
    folder, docs = run_dir(spark, "corpus"), read_table(spark, tables, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = materialize(stage(spark, docs, tables), f"{folder}/{number}-{name}")
    return docs
