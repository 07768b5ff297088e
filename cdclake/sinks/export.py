"""Exporting table rows to another storage root."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], dest: str) -> DataFrame:
    """Write each table's rows (only rows: no logs, schemas or checkpoints) as
    Parquet under ``<dest>/<table>/`` and return a manifest of (table_name, rows)
    counted from the written copies."""
    parts = []
    for name, df in tables.items():
        target = f"{dest.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(target)
        copied = spark.read.schema(df.schema).parquet(target)
        parts.append(copied.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    return reduce(DataFrame.unionByName, parts)
