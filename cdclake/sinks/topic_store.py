"""A topic store: topic records kept as Parquet, one folder per topic.

It plays the part of a Kafka cluster where no broker is available: records have
Kafka's columns, a (topic, partition, offset) position is unique, offsets grow
per partition, and Structured Streaming reads the store incrementally, file by
file, resuming from its checkpoint.  With a broker, the same jobs read
``format('kafka')`` instead (see ``cdclake.streaming.sources``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdclake.sinks import fs
from cdclake.sources.tables import POSITION, TOPIC_RECORD_DDL

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]

#: Records that one task sorts, in bytes as they lie in memory.
RANGE_BYTES = 64 << 20
#: What a record takes in memory besides its key and value.
ROW_BYTES = 112


def record_schema() -> T.StructType:
    return T.StructType.fromDDL(TOPIC_RECORD_DDL)


def ranges(df: DataFrame) -> int:
    """Into how many parts records are cut for sorting so that each takes about ``RANGE_BYTES``."""
    size = F.lit(ROW_BYTES) + F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    return math.ceil((df.agg(F.sum(size)).first()[0] or 0) / RANGE_BYTES)


def _first_of_equals(records: DataFrame, order: list[str]) -> DataFrame:
    """Equal rows once.  They are found side by side in the sort by ``order`` that publishing needs
    anyway; a hash aggregate would hold all records of a range twice more."""
    equal = Window.partitionBy(*order, "key", "value").orderBy("offset")
    return records.withColumn("__copy", F.row_number().over(equal)).where(F.col("__copy") == 1).drop("__copy")


def publish(df: DataFrame, root: str, records_per_file: int = 0, repeated: bool = False) -> None:
    """Append records to the store, laid out by topic and sorted by time inside
    each file.  ``records_per_file`` caps file size so a stream over the store can
    take small micro-batches; ``repeated`` records (equal rows) are stored once."""
    # Range partitioning by time and position makes each file a stretch of time, splits a
    # very busy partition over many tasks, and brings equal rows together in the same shuffle.
    order = ["topic", "timestamp", "partition", "offset"]
    out, parts = df.select(*RECORD_COLUMNS), ranges(df)
    # Adaptive execution joins ranges by their compressed size, which says little about
    # the memory they take, so it only has a say while every core has a small share.
    out = out.repartitionByRange(parts, *order) if parts > df.sparkSession.sparkContext.defaultParallelism else out.repartitionByRange(*order)
    out = (_first_of_equals(out, order) if repeated else out).sortWithinPartitions(*order)
    writer = out.write.mode("append").partitionBy("topic")
    if records_per_file:
        writer = writer.option("maxRecordsPerFile", records_per_file)
    writer.parquet(root)


def publish_archive(archive: DataFrame, root: str, records_per_file: int = 0) -> None:
    """Load an archive export (which may repeat records) into a store: one
    record per position, as a broker holds it.  Positions the store already
    holds are left out, so publishing an archive again adds only what is new.

    Copies of a record have its time, so only files of the archive's time span are
    compared with it: publishing newer records reads no older ones."""
    spark, records = archive.sparkSession, archive.select(*RECORD_COLUMNS)
    if fs.exists(spark, root):
        first, last = records.agg(F.min("timestamp"), F.max("timestamp")).first()
        known = read(spark, root).where(F.col("timestamp").between(first, last) | F.col("timestamp").isNull()).select(*POSITION)
        if not known.isEmpty():
            records = records.join(known, list(POSITION), "left_anti")
    publish(records, root, records_per_file, repeated=True)


def read(spark: SparkSession, root: str, topics: list[str] | None = None) -> DataFrame:
    """The store's records; a topic list prunes the other topics' folders."""
    df = spark.read.schema(record_schema()).parquet(root).select(*RECORD_COLUMNS)
    if topics is not None:
        df = df.filter(F.col("topic").isin(list(topics)))
    return df


def last_offsets(spark: SparkSession, root: str, topics: list[str] | None = None) -> DataFrame:
    """(topic, partition, last_offset) of every partition in the store."""
    return read(spark, root, topics).groupBy("topic", "partition").agg(F.max("offset").alias("last_offset"))


__all__ = ["RECORD_COLUMNS", "POSITION", "publish", "publish_archive", "ranges", "read", "last_offsets", "record_schema"]
