"""Connected components of a link table, as repeated joins and aggregates.

The large-star and small-star steps re-hang every node below the smallest node
it knows, until each component is one star around its smallest node.  Each step
writes the smallest neighbour of every node and then its links to the shared
folder.  So a lost executor costs one step, and the links of a node that has very
many meet its one written row, which Spark can do in many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdclake.session import materialize, run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``; ``root`` is the smallest node of its component.

    Links may repeat, point either way or join a node to itself; rows with a
    NULL end are ignored.  Nodes without a link to another node get no row.
    """
    folder = run_dir(links.sparkSession, "components")
    links = links.where("a is not null and b is not null and a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    links, before, step = materialize(links, f"{folder}/links"), None, 0
    while (now := _summary(links)) != before:
        before, step = now, step + 1
        links = materialize(_large_star(links, f"{folder}/step{step}-around"), f"{folder}/step{step}-large")
        links = materialize(_small_star(links, f"{folder}/step{step}-below"), f"{folder}/step{step}")
    return links


def _summary(links: DataFrame) -> tuple:
    """Count and checksum, equal for two steps only if their links are."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(links: DataFrame, folder: str) -> DataFrame:
    """Hang each larger neighbour of a node below the smallest node around it."""
    both = links.union(links.select("root", "node"))
    least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
    least = materialize(least, folder)
    return both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()


def _small_star(links: DataFrame, folder: str) -> DataFrame:
    """Hang a node and its smaller neighbours below the smallest of them."""
    least = materialize(links.groupBy("node").agg(F.min("root").alias("least")), folder)
    moved = links.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.select("node", F.col("least").alias("root"))).distinct()
