"""Consumer groups over a topic store: bounded reads that go on where the last one ended.

A group keeps the next offset of every topic partition in a table of its own.  The
start position counts only when the group first joins; from then on its committed
positions do.  A read writes its records first and commits its positions after
that, and a read that was cut off in between is written again under the same
number, so every record is delivered once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclake.sinks import topic_store
from cdclake.sinks.lake import append_batch, batches, read_batches
from cdclake.sinks.tables import read_current, replace_table, versions
from cdclake.streaming.sources import start_condition


def join_group(spark: SparkSession, store: str, topics: Sequence[str], group: str, start: str = "latest") -> None:
    """Fix where the group at folder ``group`` starts (``earliest`` or ``latest``), unless it has committed positions."""
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
    if not versions(spark, f"{group}/positions"):
        ends = topic_store.last_offsets(spark, store, list(topics)).withColumn("next_offset", F.col("last_offset") + 1)
        replace_table(spark, ends.drop("last_offset").where(F.lit(start == "latest")), f"{group}/positions")


def read_new(spark: SparkSession, store: str, topics: Sequence[str], group: str) -> DataFrame:
    """Deliver the records past the committed positions, with the number of the ``run`` that read them, and commit."""
    held = read_current(spark, f"{group}/positions")
    run, first = len(versions(spark, f"{group}/positions")), {}
    for row in held.collect():  # a row per topic partition
        first.setdefault(row["topic"], {})[row["partition"]] = row["next_offset"]
    records = topic_store.read(spark, store, list(topics)).where(start_condition(first))
    append_batch(records.withColumn("run", F.lit(run)), f"{group}/records", "run", run)
    delivered = read_batches(spark, f"{group}/records", [f"run-{run:012d}"])
    ends = delivered.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
    replace_table(spark, held.unionByName(ends).groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset")), f"{group}/positions")
    return delivered


def delivered_records(spark: SparkSession, group: str) -> DataFrame:
    """All records the group has read so far."""
    return read_batches(spark, f"{group}/records", batches(spark, f"{group}/records"))
