"""Streaming reads of change topics, from a topic store or a Kafka cluster."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclake.sinks.topic_store import RECORD_COLUMNS, last_offsets, record_schema


#: Files that a micro-batch takes; a file is a good deal smaller.
BATCH_BYTES = 512 << 20


def store_stream(spark: SparkSession, root: str, topics: Iterable[str] | None = None,
                 start: str | dict | None = "earliest", max_files_per_trigger: int | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Records of a topic store as a stream, each tagged with its topic.

    A micro-batch takes new files up to ``batch_bytes`` (one at least), or
    ``max_files_per_trigger`` of them, so a long backlog is worked off in bounded steps.

    ``start`` is ``'earliest'``, ``'latest'`` (only records published after this
    call), or a mapping ``{topic: {partition: offset}}``
    of first offsets to deliver (partitions not named start at their earliest
    offset), like Kafka's ``startingOffsets``.
    """
    bound = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", batch_bytes)
    df = spark.readStream.schema(record_schema()).option(*bound).parquet(root).select(*RECORD_COLUMNS)
    if topics is not None:
        df = df.filter(F.col("topic").isin(list(topics)))
    if start == "latest":
        start = {}
        for row in last_offsets(spark, root, None if topics is None else list(topics)).collect():  # a row per partition
            start.setdefault(row["topic"], {})[row["partition"]] = row["last_offset"] + 1
    return df.filter(start_condition(start))


def start_condition(start: str | dict | None) -> Column:
    """Row condition for a start position (see ``store_stream``)."""
    if start in (None, "earliest"):
        return F.lit(True)
    if isinstance(start, str):
        start = json.loads(start)
    cond = F.lit(True)
    for topic, parts in start.items():
        for part, offset in parts.items():
            cond = cond & ~((F.col("topic") == topic) & (F.col("partition") == int(part))
                            & (F.col("offset") < int(offset)))
    return cond


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: Iterable[str],
                 starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Records of Kafka topics as a stream with the same columns as ``store_stream``.

    Needs the Spark Kafka connector on the class path.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers) \
        .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(*RECORD_COLUMNS)
