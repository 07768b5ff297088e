"""Keyed tables in a relational database, read and appended over JDBC.

The same load jobs work on keyed tables stored in a database: the natural key
is read with a partitioned JDBC scan (one range of ``id`` per task) and new rows
are appended in batches.  Needs the database's JDBC driver on the class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_keyed_table(spark: SparkSession, url: str, table: str, properties: dict,
                     columns: list[str] | None = None, partition_column: str = "id",
                     num_partitions: int = 64) -> DataFrame:
    """A keyed table read in ``num_partitions`` ranges of ``partition_column``.

    The bounds come from one ``min``/``max`` query; only ``columns`` are selected
    (for a key scan, just the natural key).
    """
    bounds = spark.read.jdbc(url, f"(SELECT min({partition_column}) AS lo, max({partition_column}) AS hi "
                                  f"FROM {table}) b", properties=properties).first()
    select = ", ".join(dict.fromkeys([partition_column, *(columns or ["*"])]))
    query = f"(SELECT {select} FROM {table}) t"
    if bounds is None or bounds.lo is None:
        return spark.read.jdbc(url, query, properties=properties)
    return spark.read.jdbc(url, query, column=partition_column, lowerBound=int(bounds.lo),
                           upperBound=int(bounds.hi) + 1, numPartitions=num_partitions, properties=properties)


def append_rows(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 10_000) -> None:
    """Append rows to a database table in JDBC batches."""
    df.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=properties)
