"""Reading the input tables and the topic archive."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The change topics, one per captured table, and the capture's heartbeat topic.
PRODUCTS_TOPIC = "pg_server.public.products"
TRANSACTIONS_TOPIC = "pg_server.public.transactions"
USERS_TOPIC = "pg_server.public.users"
CHANGE_TOPICS = (PRODUCTS_TOPIC, TRANSACTIONS_TOPIC, USERS_TOPIC)
HEARTBEAT_TOPIC = "__heartbeat.pg_server"

# Columns of a topic record, as a Kafka source delivers them.
TOPIC_RECORD_DDL = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
POSITION = ("topic", "partition", "offset")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    The archive may hold a record more than once, always as identical rows, so
    dropping repeated rows keeps one row per position; it runs as a hash
    aggregate, where keeping one row per position by key alone would need a
    sort-based one for the binary columns.  Select only the columns a job needs
    (the position included) before calling this, so the shuffle carries no
    more than that.
    """
    missing = [c for c in POSITION if c not in df.columns]
    if missing:
        raise ValueError(f"distinct records need the position columns; missing {missing}")
    return df.distinct()


def topic_records(spark: SparkSession, tables_dir: str, topics: Iterable[str] | None = None,
                  columns: Iterable[str] | None = None, distinct: bool = True) -> DataFrame:
    """Records of the archive, optionally limited to some topics and columns.

    The topic filter and the column list reach the Parquet scan.  With
    ``distinct=False`` repeated copies are kept, for jobs whose result does not
    change when a record appears twice (such as picking the last event per key).
    """
    df = read_table(spark, tables_dir, "topic_records")
    if topics is not None:
        df = df.filter(F.col("topic").isin(list(topics)))
    if columns is not None:
        wanted = list(dict.fromkeys([*POSITION, *columns]))
        df = df.select(*wanted)
    return distinct_records(df) if distinct else df
