"""Tables stored as Parquet versions that are replaced atomically.

A table at ``path`` is a folder of version folders ``v00000``, ``v00001``, ...
A version becomes visible only when Spark's job commit writes its ``_SUCCESS``
marker, so readers see either the old or the new version, never a half-written
one, and a version being written never overwrites the files it is read from.
Older versions stay in place for readers that started before the switch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdclake.sinks import fs

_PREFIX = "v"


def versions(spark: SparkSession, path: str) -> list[int]:
    """Committed versions of the table, oldest first."""
    names = fs.committed_folders(spark, path, _PREFIX)
    return sorted(int(n[len(_PREFIX):]) for n in names if n[len(_PREFIX):].isdigit())


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{_PREFIX}{version:05d}"


def next_version_path(spark: SparkSession, path: str) -> str:
    """Where the next version goes: past every version folder, also one whose write was cut off."""
    names = [folder.rsplit("/", 1)[1][len(_PREFIX):] for folder in fs.glob(spark, f"{path.rstrip('/')}/{_PREFIX}*")]
    return version_path(path, max((int(n) for n in names if n.isdigit()), default=-1) + 1)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The table's newest committed version."""
    found = versions(spark, path)
    if not found:
        raise FileNotFoundError(f"no committed version of table {path}")
    return spark.read.parquet(version_path(path, found[-1]))


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the table's next version and return the committed version.

    ``df`` may read the current version: the new one goes to its own folder.
    """
    target = next_version_path(spark, path)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def write_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Create or replace a table with ``df``; returns the written rows."""
    return replace_table(spark, df, path)
