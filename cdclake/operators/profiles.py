"""Profiles and integrity checks of the keyed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdclake.functions.scalar import (amount_category, email_domain, is_usd, is_well_formed_currency,
                                      normalize_key, price_category)


def price_band_distribution(products: DataFrame) -> DataFrame:
    """Products per price band with the band's price range."""
    return products.groupBy(price_category("price").alias("price_category")).agg(
        F.count(F.lit(1)).alias("products"), F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def amount_band_by_currency(transactions: DataFrame) -> DataFrame:
    """Transactions and their exact total per stored currency value and amount band."""
    return transactions.groupBy("currency", amount_category("amount").alias("amount_category")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast("decimal(20,2)").alias("total_amount"))


def email_domain_counts(users: DataFrame) -> DataFrame:
    """Users per email domain (text after the first '@', case kept)."""
    return users.groupBy(email_domain("email").alias("email_domain")).agg(F.count(F.lit(1)).alias("users"))


def currency_code_audit(transactions: DataFrame) -> DataFrame:
    """Each stored currency value with its count, USD flag, shape check and canonical form."""
    counts = transactions.groupBy("currency").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("currency", "rows", is_usd("currency").alias("is_usd"),
                         is_well_formed_currency("currency").alias("well_formed"),
                         F.upper(F.trim("currency")).alias("canonical"))


def near_duplicate_keys(keys: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Natural keys distinct as stored but equal after trimming and lower-casing.

    ``keys`` maps a table name to (table, key column).
    """
    parts = [df.select(F.lit(name).alias("table_name"), F.col(col).alias("key")) for name, (df, col) in keys.items()]
    allkeys = reduce(DataFrame.unionByName, parts).withColumn("normalized_key", normalize_key("key"))
    per_value = allkeys.groupBy("table_name", "normalized_key", "key").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("table_name", "normalized_key").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows")).filter(F.col("variants") >= 2)


def orphan_transactions(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Transactions whose user_id matches no user id."""
    return transactions.join(users.select(F.col("id").alias("user_id")).distinct(), "user_id", "left_anti") \
        .select("id", "user_id", "amount", "currency")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each named table, repeats included."""
    # a global count gives a row for an empty table too
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
