"""Append-only lake tables written one micro-batch at a time, idempotently.

A lake table is a folder with one Parquet folder per written batch, named by the
writer (the query's identity) and the batch id, plus a hidden ``_schema.json``
holding the table's column types.  Rewriting a batch replaces its folder, so a
batch replayed after a crash between the write and the checkpoint commit is
stored once.  Each batch is checked against the table schema before any of its
rows is written: new columns are accepted (older rows read them as NULL), a
column whose type changed is refused.

A batch may carry rows that the table refuses, told by the column ``rejected``.
They are written in the same pass, into a part of the batch folder that only
``read_rejected`` reads.

A rewrite (``replace_batches``) puts its rows into a batch folder of its own and
lists the folders it stands for in ``_replaced``.  The list counts from the moment
the new folder has committed, so readers see the old rows or the new ones.

Where Delta Lake is on the class path, ``format='delta'`` appends through its
idempotent writer options instead.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdclake.sinks import fs

log = logging.getLogger(__name__)

SCHEMA_FILE = "_schema.json"
#: Marks refused rows; batches that have it are laid out by it.
REJECTED = "rejected"
REWRITTEN = "rewritten-"
#: Up to how many partition folders a task writes side by side.
OPEN_FOLDERS = "spark.sql.maxConcurrentOutputFileWriters"


class SchemaConflict(ValueError):
    """A batch changes the type of an existing column."""


def table_schema(spark: SparkSession, table: str) -> T.StructType | None:
    text = fs.read_text(spark, f"{table}/{SCHEMA_FILE}")
    return T.StructType.fromJson(json.loads(text)) if text else None


def merged_schema(current: T.StructType | None, incoming: T.StructType) -> T.StructType:
    """The table schema after accepting ``incoming``; raises on a changed type."""
    if current is None:
        return incoming
    known = {f.name: f for f in current.fields}
    for f in incoming.fields:
        if f.name in known and known[f.name].dataType != f.dataType:
            raise SchemaConflict(
                f"column {f.name!r} is {known[f.name].dataType.simpleString()} in the table "
                f"but {f.dataType.simpleString()} in the batch")
    added = [f for f in incoming.fields if f.name not in known]
    return T.StructType(list(current.fields) + added)


def ensure_table(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Create an empty lake table with ``schema`` unless the table exists, so a
    query that never receives a record still leaves a readable (empty) table."""
    if table_schema(spark, table) is None:
        fs.write_text(spark, f"{table}/{SCHEMA_FILE}", schema.json())


def writer_id(checkpoint_location: str) -> str:
    """A stable identity for the query that owns a checkpoint."""
    return hashlib.sha1(checkpoint_location.encode("utf-8")).hexdigest()[:12]


@contextmanager
def _parts_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Tasks keep the files of accepted and of refused rows open together.  Otherwise
    each would first sort all its rows by that column, and hold them in memory for it."""
    before = spark.conf.get(OPEN_FOLDERS)
    spark.conf.set(OPEN_FOLDERS, str(max(int(before), 2)))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FOLDERS, before)


def append_batch(batch: DataFrame, table: str, writer: str, batch_id: int, fmt: str = "parquet", notes: tuple[str, ...] = ()) -> None:
    """Write one batch to the table, replacing an earlier write of the same batch.

    ``notes`` names columns that are kept for ``rejected`` rows only.
    """
    spark = batch.sparkSession
    if fmt == "delta":  # a table of its own for refused rows, as Delta tables have one schema
        parts = {table: batch.where(~F.col(REJECTED)).drop(REJECTED, *notes), f"{table}_rejected": batch.where(REJECTED).select(*notes)} \
            if REJECTED in batch.columns else {table: batch}
        for path, rows in parts.items():
            rows.write.format("delta").mode("append").option("mergeSchema", "true") \
                .option("txnAppId", writer).option("txnVersion", batch_id).save(path)
        return
    current = table_schema(spark, table)
    new_schema = merged_schema(current, batch.drop(REJECTED, *notes).schema)
    if new_schema != current:
        # Widen the table schema first: a crash before the data lands leaves only
        # a column that reads as NULL, never data that readers cannot see.
        fs.write_text(spark, f"{table}/{SCHEMA_FILE}", new_schema.json())
    out, folder = batch.write.mode("overwrite"), f"{table}/{writer}-{batch_id:012d}"
    if REJECTED in batch.columns:
        with _parts_side_by_side(spark):
            out.partitionBy(REJECTED).parquet(folder)
    else:
        out.parquet(folder)


def read_lake(spark: SparkSession, table: str, fmt: str = "parquet",
              exclude: tuple[str, int] | None = None) -> DataFrame:
    """All rows of a lake table under its current schema; ``exclude`` leaves out
    the folder of one (writer, batch id), as a replayed batch must not see itself."""
    if fmt == "delta":
        return spark.read.format("delta").load(table)
    schema = table_schema(spark, table)
    if schema is None:
        raise FileNotFoundError(f"no lake table at {table}")
    names = batches(spark, table)
    if exclude is not None:
        names = [n for n in names if n != f"{exclude[0]}-{exclude[1]:012d}"]
    return read_batches(spark, table, names)


def _folders(spark: SparkSession, table: str) -> tuple[list[str], set[str]]:
    """Committed batch folders, and those of them that a committed rewrite stands for."""
    committed = [marker.rsplit("/", 2)[1] for marker in fs.glob(spark, f"{table}/*-*/_SUCCESS")]
    lists = [fs.read_text(spark, f"{table}/_replaced/{name}.json") for name in committed if name.startswith(REWRITTEN)]
    return committed, {name for text in lists for name in json.loads(text or "[]")}


def batches(spark: SparkSession, table: str) -> list[str]:
    """Names of the batch folders that hold the table's rows now."""
    committed, replaced = _folders(spark, table)
    return [name for name in committed if name not in replaced]


def data_folders(spark: SparkSession, table: str, names: list[str], rejected: bool = False) -> list[str]:
    """Where some batches keep their accepted or their rejected rows; batches that have none are left out."""
    parts = [path.rsplit("/", 2)[1:] for path in fs.glob(spark, f"{table}/*-*/{REJECTED}=*")]
    wanted = {name for name, part in parts if part == f"{REJECTED}={str(rejected).lower()}"}
    whole = set() if rejected else set(names) - {name for name, _ in parts}
    return [f"{table}/{name}" if name in whole else f"{table}/{name}/{REJECTED}={str(rejected).lower()}" for name in names if name in whole | wanted]


def read_batches(spark: SparkSession, table: str, names: list[str]) -> DataFrame:
    """The rows of some batch folders under the table's schema."""
    schema, folders = table_schema(spark, table), data_folders(spark, table, names)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_rejected(spark: SparkSession, table: str, schema: T.StructType | str) -> DataFrame:
    """What the table has refused, in the columns ``schema``; rewriting a table does not change it."""
    folders = data_folders(spark, table, _folders(spark, table)[0], rejected=True)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_batches(df: DataFrame, table: str, names: list[str]) -> None:
    """Let the rows of ``df`` stand for the batch folders ``names``, in one commit.

    ``df`` may read those folders.  Batches appended meanwhile stay, and a stream
    that writes a replaced batch again after a crash adds nothing.  Replaced
    folders stay in place for readers that started earlier.
    """
    spark = df.sparkSession
    committed, replaced = _folders(spark, table)
    # numbers are never used twice, also not that of a rewrite that was cut off
    tried = [path.rsplit("-", 1)[1].removesuffix(".json") for path in fs.glob(spark, f"{table}/_replaced/{REWRITTEN}*.json")]
    name = f"{REWRITTEN}{max(map(int, tried), default=-1) + 1:012d}"
    fs.write_text(spark, f"{table}/_replaced/{name}.json", json.dumps(sorted(replaced | set(names))))
    df.write.mode("errorifexists").parquet(f"{table}/{name}")
