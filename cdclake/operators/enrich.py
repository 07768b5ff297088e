"""Enriching decoded change records into history rows of the output tables.

One record in gives one row out: deletes and tombstones give rows of NULL
business columns (and the band a NULL falls into), each update its own row.
Every projection works on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdclake.functions.scalar import (amount_category, email_domain, is_usd, long_to_int, name_length,
                                      price_category, text_to_decimal)


def lineage_columns(processed_at: Column | None = None) -> list[Column]:
    """Processing time (one value per micro-batch) and the record's timestamp, partition and offset."""
    return [
        (processed_at if processed_at is not None else F.current_timestamp()).alias("processed_at"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
    ]


def product_columns(processed_at: Column | None = None) -> list[Column]:
    """product_id, product_name, price_decimal, category, lineage, price_category."""
    price = text_to_decimal(F.col("data.after.price"), 10, 2)
    return [
        long_to_int(F.col("data.after.id")).alias("product_id"),
        F.col("data.after.name").alias("product_name"),
        price.alias("price_decimal"),
        F.col("data.after.category").alias("category"),
        *lineage_columns(processed_at),
        price_category(price).alias("price_category")]


def transaction_columns(processed_at: Column | None = None) -> list[Column]:
    """transaction_id, user_id, amount_decimal, currency, lineage, amount_category, is_usd."""
    amount = text_to_decimal(F.col("data.after.amount"), 15, 2)
    return [
        long_to_int(F.col("data.after.id")).alias("transaction_id"),
        long_to_int(F.col("data.after.user_id")).alias("user_id"),
        amount.alias("amount_decimal"),
        F.col("data.after.currency").alias("currency"),
        *lineage_columns(processed_at),
        amount_category(amount).alias("amount_category"),
        is_usd(F.col("data.after.currency")).alias("is_usd")]


def user_columns(processed_at: Column | None = None) -> list[Column]:
    """user_id, user_name, email, lineage, email_domain, name_length."""
    return [
        long_to_int(F.col("data.after.id")).alias("user_id"),
        F.col("data.after.name").alias("user_name"),
        F.col("data.after.email").alias("email"),
        *lineage_columns(processed_at),
        email_domain(F.col("data.after.email")).alias("email_domain"),
        name_length(F.col("data.after.name")).cast("int").alias("name_length")]


def enrich_products(decoded: DataFrame, processed_at: Column | None = None) -> DataFrame:
    return decoded.select(*product_columns(processed_at))


def enrich_transactions(decoded: DataFrame, processed_at: Column | None = None) -> DataFrame:
    return decoded.select(*transaction_columns(processed_at))


def enrich_users(decoded: DataFrame, processed_at: Column | None = None) -> DataFrame:
    return decoded.select(*user_columns(processed_at))
