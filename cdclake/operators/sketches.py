"""Quantiles and frequent items, exact and approximate, without gathering a group.

``exact_quantiles`` selects nearest-rank quantiles in two passes over a value
histogram: a fixed number of equal-width buckets per group locates the bucket
holding each target rank, then only the distinct values inside those buckets
are ordered.  No task ever holds more than one bucket of distinct values.

``heavy_keys`` reads frequent items from one mergeable sketch per group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdclake.operators.topic_audits import rank_of

BUCKETS = 4096


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                    quantiles: dict[str, float]) -> DataFrame:
    """Per group: ``records``, ``min``, ``max`` and each named nearest-rank quantile.

    The quantile q is the smallest value with at least q of the group's values at
    or below it.  ``value`` must be an integral column.
    """
    g = list(groups)
    hist = df.groupBy(*g, value).agg(F.count(F.lit(1)).alias("cnt"))
    stats = hist.groupBy(*g).agg(F.sum("cnt").alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi"))
    width = F.greatest(F.ceil((F.col("hi") - F.col("lo") + 1) / F.lit(BUCKETS)), F.lit(1))
    stats = stats.withColumn("width", width)
    located = hist.join(stats.select(*g, "lo", "width"), g) \
        .withColumn("b", F.floor((F.col(value) - F.col("lo")) / F.col("width")))
    per_bucket = located.groupBy(*g, "b").agg(F.sum("cnt").alias("bcnt"))
    cum = per_bucket.withColumn("cum", F.sum("bcnt").over(
        Window.partitionBy(*g).orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    targets = None
    for name, q in quantiles.items():
        t = stats.select(*g, F.lit(name).alias("q"), rank_of(q, F.col("n")).alias("r"))
        targets = t if targets is None else targets.unionByName(t)
    hit = cum.join(targets, g).filter((F.col("cum") - F.col("bcnt") < F.col("r")) & (F.col("r") <= F.col("cum"))) \
        .select(*g, "q", "b", (F.col("r") - (F.col("cum") - F.col("bcnt"))).alias("need"))
    inside = located.join(hit, [*g, "b"])
    inside = inside.withColumn("c", F.sum("cnt").over(
        Window.partitionBy(*g, "q").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    picked = inside.filter(F.col("c") >= F.col("need")).groupBy(*g, "q").agg(F.min(value).alias("v"))
    wide = picked.groupBy(*g).pivot("q", list(quantiles)).agg(F.first("v"))
    return stats.select(*g, F.col("n").alias("records"), F.col("lo").alias("min"), F.col("hi").alias("max")) \
        .join(wide, g, "left")


def approx_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                     quantiles: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Per group: exact ``records`` and approximate quantiles (rank error 1/accuracy)."""
    names = list(quantiles)
    qs = F.percentile_approx(value, [quantiles[n] for n in names], accuracy)
    agg = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("records"), qs.alias("__q"))
    return agg.select(*groups, "records", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(df: DataFrame, groups: Sequence[str], column: str, rsd: float = 0.01) -> DataFrame:
    """Per group: estimated distinct non-NULL values (HyperLogLog++) and exact rows."""
    return df.groupBy(*groups).agg(
        F.approx_count_distinct(column, rsd).alias("distinct"),
        F.count(F.lit(1)).alias("records"))


def heavy_keys(df: DataFrame, group_col: str, item_col: str, report_share: float = 0.0075,
               tracked: int = 10_000) -> DataFrame:
    """Binary items whose estimated share of their group reaches ``report_share``.

    NULL items are not counted as items but count towards their group's rows.
    One frequent-items sketch per group follows ``tracked`` items; no more than
    ``1 / report_share`` items can reach the share, so that many are read from it.
    """
    most = math.ceil(1 / report_share)
    top = F.expr(f"approx_top_k(hex({item_col}), {most}, {tracked})").alias("top")
    found = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("rows"), top).select(group_col, "rows", F.explode("top").alias("t"))
    return found.where(F.col("t.item").isNotNull() & (F.col("t.count") >= F.col("rows") * report_share)) \
        .select(group_col, F.unhex("t.item").alias(item_col), F.col("t.count").alias("est"))
