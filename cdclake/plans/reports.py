"""Batch jobs over the keyed tables, the incoming CSV lines and the topic archive.

Each job is a function of ``(spark, tables_dir)`` plus keyword parameters and
returns a DataFrame; jobs that must persist something (quarantines, replaced
tables, compacted archives) write under a fresh folder of the session's shared
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from cdclake.operators import capture, history, loading, profiles, sketches, topic_audits
from cdclake.operators.envelopes import decode_latest, entity_events, flatten
from cdclake.operators.avro_decode import decode_frames
from cdclake.sinks.tables import read_current, replace_table, write_table
from cdclake.functions.scalar import text_to_decimal, utc_timestamp
from cdclake.session import materialize, run_dir
from cdclake.sources.catalog import SchemaCatalog
from cdclake.streaming import ingest
from cdclake.sources.tables import (CHANGE_TOPICS, HEARTBEAT_TOPIC, PRODUCTS_TOPIC, TRANSACTIONS_TOPIC, USERS_TOPIC,
                                    read_table, topic_records)

OLD_DUMP = dt.date(2026, 3, 9)
NEW_DUMP = dt.date(2026, 3, 10)


def catalog(spark: SparkSession, tables_dir: str) -> SchemaCatalog:
    return SchemaCatalog.from_table(read_table(spark, tables_dir, "subject_schemas"))


# ---------------------------------------------------------------- keyed tables

def price_band_distribution(spark, tables_dir):
    """Which price band each stored product is in, as counts and price ranges per band."""
    return profiles.price_band_distribution(read_table(spark, tables_dir, "db_products"))


def amount_band_by_currency(spark, tables_dir):
    """Stored transactions counted and summed per currency value and amount band."""
    return profiles.amount_band_by_currency(read_table(spark, tables_dir, "db_transactions"))


def email_domain_counts(spark, tables_dir):
    """Stored users per email domain."""
    return profiles.email_domain_counts(read_table(spark, tables_dir, "db_users"))


def currency_code_audit(spark, tables_dir):
    """Stored currency values with the strict USD flag, a shape check and a canonical form."""
    return profiles.currency_code_audit(read_table(spark, tables_dir, "db_transactions"))


def near_duplicate_keys(spark, tables_dir):
    """Natural keys equal after trimming and case folding but distinct as stored."""
    return profiles.near_duplicate_keys({
        "db_users": (read_table(spark, tables_dir, "db_users"), "email"),
        "db_products": (read_table(spark, tables_dir, "db_products"), "name"),
    })


def orphan_transaction_check(spark, tables_dir):
    """Transactions whose user_id matches no user."""
    return profiles.orphan_transactions(read_table(spark, tables_dir, "db_transactions"),
                                        read_table(spark, tables_dir, "db_users"))


def table_row_counts(spark, tables_dir):
    """Rows in every keyed table and incoming CSV table."""
    names = ["db_users", "db_products", "db_transactions", "csv_users", "csv_products", "csv_transactions"]
    return profiles.row_counts({n: read_table(spark, tables_dir, n) for n in names})


# ---------------------------------------------------------------- change events

def product_dump(spark, tables_dir, day):
    """The rows of the product dump taken on ``day``."""
    return read_table(spark, tables_dir, "product_dumps").filter(F.col("dump_date") == F.lit(day)) \
        .select("id", "name", "price", "category")


def cdc_snapshot(spark, tables_dir):
    """Every stored product as a snapshot event."""
    return capture.snapshot_events(read_table(spark, tables_dir, "db_products"), capture.PRODUCTS)


def cdc_changes(spark, tables_dir, old=OLD_DUMP, new=NEW_DUMP):
    """Net inserts, updates and deletes (each delete followed by a tombstone) between two product dumps."""
    return capture.changes_between(product_dump(spark, tables_dir, old), product_dump(spark, tables_dir, new),
                                   capture.PRODUCTS)


def apply_product_changes(spark, tables_dir, old=OLD_DUMP, new=NEW_DUMP):
    """Apply the dump-to-dump changes to the older dump and store the result in its place.

    The stored result equals the newer dump row for row.
    """
    base = product_dump(spark, tables_dir, old)
    root = run_dir(spark, "apply_product_changes")
    write_table(spark, base, f"{root}/products")
    current = read_current(spark, f"{root}/products")
    changes = capture.changes_between(current, product_dump(spark, tables_dir, new), capture.PRODUCTS)
    merged = capture.apply_changes(current, changes, capture.PRODUCTS)
    return replace_table(spark, merged, f"{root}/products")


# ---------------------------------------------------------------- CSV lines

def csv_scan(spark, tables_dir, table="csv_products"):
    """Incoming CSV lines as text cells with missing-value tokens as NULL."""
    return loading.scan_lines(read_table(spark, tables_dir, table))


def csv_infer_schema(spark, tables_dir):
    """SQL type of every business column of the three incoming CSV tables."""
    parts = [loading.infer_types(read_table(spark, tables_dir, t), t)
             for t in ("csv_users", "csv_products", "csv_transactions")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def coerce_csv_rows(spark, tables_dir):
    """Product lines converted to the keyed table's types; rejected lines also go to a quarantine."""
    coerced = loading.coerce(read_table(spark, tables_dir, "csv_products"), loading.PRODUCTS_SPEC)
    root = run_dir(spark, "coerce_csv_rows")
    out = write_table(spark, coerced, f"{root}/lines")
    write_table(spark, out.filter(~F.col("valid")), f"{root}/quarantine")
    return out


def key_constraint_check(spark, tables_dir):
    """NULL or repeated natural keys per incoming file."""
    parts = [loading.key_violations(read_table(spark, tables_dir, f"csv_{s.table}"), s.key, f"csv_{s.table}")
             for s in (loading.USERS_SPEC, loading.PRODUCTS_SPEC, loading.TRANSACTIONS_SPEC)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def new_rows_by_key(spark, tables_dir):
    """Product lines whose name is not yet a stored product name."""
    return loading.new_lines(read_table(spark, tables_dir, "csv_products"),
                             read_table(spark, tables_dir, "db_products"), "name") \
        .select("file_name", "line_no", "name", "price", "category")


def assign_serial_ids(spark, tables_dir):
    """Dense ids after the largest stored id for each new product name, in file order."""
    products = read_table(spark, tables_dir, "db_products")
    new = loading.new_lines(read_table(spark, tables_dir, "csv_products"), products, "name")
    first = loading.first_line_per_key(new.select("name", "file_name", "line_no"), "name")
    top = products.agg(F.max("id")).first()[0] or 0
    return loading.serial_ids(first, int(top)).select("id", "name", "file_name", "line_no")


# ---------------------------------------------------------------- topic archive

def partition_offset_audit(spark, tables_dir):
    """Per topic partition: records, offset range, gaps, repeated rows and tombstones."""
    raw = read_table(spark, tables_dir, "topic_records").select("topic", "partition", "offset", "value")
    return topic_audits.partition_offset_audit(raw)


def timestamp_regressions(spark, tables_dir):
    """Records stamped earlier than the record just before them in their partition."""
    return topic_audits.timestamp_regressions(
        topic_records(spark, tables_dir, columns=["timestamp"]))


def dedupe_redelivered_records(spark, tables_dir):
    """Records published again after connector restarts, kept once at their first position."""
    return topic_audits.dedupe_redelivered(topic_records(spark, tables_dir, columns=["key", "value"]))


def replay_from_time(spark, tables_dir, since="2026-03-15 00:00:00"):
    """The change topics from each partition's first offset at or after ``since`` (UTC)."""
    records = topic_records(spark, tables_dir, CHANGE_TOPICS, ["timestamp"])
    return topic_audits.replay_from_time(records, utc_timestamp(since))


def compact_topic_archive(spark, tables_dir):
    """The archive compacted to the newest record per key, written as a new archive version."""
    records = topic_records(spark, tables_dir, distinct=False)
    compacted = topic_audits.compact(records)
    return write_table(spark, compacted, f"{run_dir(spark, 'compact_topic_archive')}/topic_records")


def tombstone_report(spark, tables_dir):
    """Tombstones of the change topics with the ids they remove."""
    records = topic_records(spark, tables_dir, CHANGE_TOPICS, ["key", "value"])
    return topic_audits.tombstones(records, catalog(spark, tables_dir)) \
        .select("topic", "partition", "offset", "key", "id")


def delete_without_tombstone_check(spark, tables_dir):
    """Deletes never followed by a tombstone and tombstones with no delete before them."""
    records = topic_records(spark, tables_dir, CHANGE_TOPICS, ["key", "value"], distinct=False)
    return topic_audits.delete_without_tombstone(records, catalog(spark, tables_dir))


def schema_version_usage(spark, tables_dir):
    """Records per topic and writer schema id, exposing unknown ids and unreadable frames."""
    return topic_audits.schema_version_usage(topic_records(spark, tables_dir, columns=["value"], distinct=False),
                                             read_table(spark, tables_dir, "subject_schemas"))


def change_counts_by_op(spark, tables_dir):
    """Change records per topic, day and kind of change."""
    records = topic_records(spark, tables_dir, CHANGE_TOPICS, ["value", "timestamp"], distinct=False)
    return topic_audits.change_counts_by_op(records, catalog(spark, tables_dir))


def hourly_change_counts(spark, tables_dir):
    """Decodable change events per topic and capture hour, with late arrivals."""
    records = topic_records(spark, tables_dir, CHANGE_TOPICS, ["value", "timestamp"], distinct=False)
    return topic_audits.hourly_change_counts(records, catalog(spark, tables_dir))


def late_record_report(spark, tables_dir, threshold_ms=600_000):
    """Change records delivered more than ``threshold_ms`` after capture."""
    records = topic_records(spark, tables_dir, CHANGE_TOPICS, ["value", "timestamp"], distinct=False)
    return topic_audits.late_records(records, catalog(spark, tables_dir), threshold_ms)


def capture_lag_stats(spark, tables_dir):
    """Exact capture-to-delivery delay per change topic: min, median, 99th percentile, max."""
    records = topic_records(spark, tables_dir, CHANGE_TOPICS, ["value", "timestamp"], distinct=False)
    lags = history.decoded_once(topic_audits.capture_lags(records, catalog(spark, tables_dir)))
    q = sketches.exact_quantiles(lags, ["topic"], "lag_ms", {"p50_ms": 0.5, "p99_ms": 0.99})
    return q.select("topic", "records", F.col("min").alias("min_ms"), "p50_ms", "p99_ms", F.col("max").alias("max_ms"))


def approx_capture_lag_quantiles(spark, tables_dir):
    """Approximate median, 90th and 99th percentile of delivery delay per change topic, in one pass."""
    records = topic_records(spark, tables_dir, CHANGE_TOPICS, ["value", "timestamp"], distinct=False)
    lags = topic_audits.capture_lags(records, catalog(spark, tables_dir))
    return sketches.approx_quantiles(lags, ["topic"], "lag_ms", {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99})


def approx_distinct_keys_per_topic(spark, tables_dir):
    """Estimated distinct keys per topic, with exact row counts."""
    raw = read_table(spark, tables_dir, "topic_records").select("topic", "key")
    return sketches.approx_distinct(raw, ["topic"], "key").select("topic", F.col("distinct").alias("keys"), "records")


def approx_heavy_keys(spark, tables_dir):
    """Keys holding a large share of their topic's rows, from per-partition frequent-item summaries."""
    raw = read_table(spark, tables_dir, "topic_records").select("topic", "key")
    return sketches.heavy_keys(raw, "topic", "key").select("topic", "key", F.col("est").alias("est_records"))


def hot_key_report(spark, tables_dir, k=10):
    """The ``k`` keys with most records in each change topic."""
    records = topic_records(spark, tables_dir, CHANGE_TOPICS, ["key"])
    return topic_audits.hot_keys(records, catalog(spark, tables_dir), k)


def heartbeat_gaps(spark, tables_dir, max_gap_ms=3_600_000):
    """Stretches with no heartbeat for longer than ``max_gap_ms``."""
    records = topic_records(spark, tables_dir, [HEARTBEAT_TOPIC], ["value"], distinct=False)
    return topic_audits.heartbeat_gaps(records, catalog(spark, tables_dir), HEARTBEAT_TOPIC, max_gap_ms)


# ---------------------------------------------------------------- decoding

def partition_lag_by_hour(spark, tables_dir):
    """Delivery delay per topic partition and capture hour (records, approximate
    median and 99th percentile), to tell a slow partition from a slow topic."""
    records = topic_records(spark, tables_dir, CHANGE_TOPICS, ["value", "timestamp"], distinct=False)
    lags = topic_audits.capture_lags_by_position(records, catalog(spark, tables_dir))
    return sketches.approx_quantiles(lags, ["topic", "partition", "hour_start"], "lag_ms",
                                     {"p50_ms": 0.5, "p99_ms": 0.99})


def _history(spark, tables_dir, table):
    records = topic_records(spark, tables_dir, [table.topic])
    return ingest.history_rows(ingest.enriched_records(records, catalog(spark, tables_dir), table))


def transactions_history(spark, tables_dir):
    """The transactions topic decoded and enriched in one batch (amount band, USD flag, lineage)."""
    return _history(spark, tables_dir, ingest.TRANSACTIONS)


def users_history(spark, tables_dir):
    """The users topic decoded and enriched in one batch (email domain, name length, lineage)."""
    return _history(spark, tables_dir, ingest.USERS)


def products_history(spark, tables_dir):
    """The products topic decoded and enriched in one batch: the history rows
    (typed columns, lineage, price band) that the streaming ingest appends."""
    records = topic_records(spark, tables_dir, [PRODUCTS_TOPIC])
    return ingest.history_rows(ingest.enriched_records(records, catalog(spark, tables_dir), ingest.PRODUCTS))


def topic_decode_latest(spark, tables_dir, topic=HEARTBEAT_TOPIC):
    """One topic decoded into its subject's latest schema; fails on the first undecodable record."""
    cat = catalog(spark, tables_dir)
    records = topic_records(spark, tables_dir, [topic])
    decoded = decode_latest(records, cat, topic)
    failure = F.raise_error(F.concat(
        F.lit("record at partition "), F.col("partition").cast("string"), F.lit(" offset "),
        F.col("offset").cast("string"), F.lit(" does not decode: "), F.col("error")))
    # A filter is never pruned, so every record is checked before any row is returned.
    checked = decoded.filter(F.when(~F.col("tombstone") & F.col("reason").isNotNull(), failure)
                             .otherwise(F.lit(True)))
    return checked.select(F.col("key").alias("message_key"), "data", "topic", "partition", "offset", "timestamp")


def flatten_envelope(spark, tables_dir, topic=PRODUCTS_TOPIC):
    """The products topic's envelopes as top-level columns."""
    records = topic_records(spark, tables_dir, [topic])
    return flatten(decode_latest(records, catalog(spark, tables_dir), topic))


def topic_decode_tolerant(spark, tables_dir):
    """Every record decoded with its own writer schema as JSON, or an error row."""
    records = topic_records(spark, tables_dir, columns=["value"])
    decoded = decode_frames(records, catalog(spark, tables_dir), as_json=True)
    return decoded.select("topic", "partition", "offset", "schema_id", "payload", "error")


def quarantine_corrupt_records(spark, tables_dir):
    """Change records whose values do not decode, with the reason, written to a quarantine."""
    records = topic_records(spark, tables_dir, CHANGE_TOPICS, ["value"], distinct=False) \
        .filter(F.col("value").isNotNull())
    decoded = decode_frames(records, catalog(spark, tables_dir), keep_column=True)
    # Positions are de-duplicated among the (few) failing records only.
    bad = decoded.filter(F.col("reason").isNotNull()).select("topic", "partition", "offset", "value", "reason") \
        .distinct()
    return write_table(spark, bad, f"{run_dir(spark, 'quarantine_corrupt_records')}/quarantine")


# ---------------------------------------------------------------- state from the log

def _events(spark, tables_dir, topic, distinct: bool = True):
    records = topic_records(spark, tables_dir, [topic], ["value"], distinct=distinct)
    return entity_events(decode_latest(records, catalog(spark, tables_dir), topic))


def materialize_current_products(spark, tables_dir):
    """The current products table rebuilt from the products change history."""
    # The last event per id is picked by log position, so repeated copies cannot change it.
    return history.current_state(_events(spark, tables_dir, PRODUCTS_TOPIC, distinct=False),
                                 history.product_columns())


def materialize_current_users(spark, tables_dir):
    """The current users table rebuilt from the users change history."""
    return history.current_state(_events(spark, tables_dir, USERS_TOPIC, distinct=False),
                                 {"name": F.col("after.name"), "email": F.col("after.email")})


def materialize_current_transactions(spark, tables_dir):
    """The current transactions table rebuilt from the transactions change history."""
    return history.current_state(_events(spark, tables_dir, TRANSACTIONS_TOPIC, distinct=False), {
        "user_id": F.col("after.user_id").cast("bigint"),
        "amount": text_to_decimal(F.col("after.amount"), 10, 2),
        "currency": F.col("after.currency")})


def transaction_totals_by_user(spark, tables_dir):
    """Current spend per user and currency from the transactions log, beside the current users.

    ``rule_kept`` tells whether the user has one current purchase, as the keyed load assumes.
    """
    totals = materialize_current_transactions(spark, tables_dir).groupBy("user_id", "currency").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").cast("decimal(20,2)").alias("total"))
    # by now a user has one row per currency, so no user is large
    totals = totals.withColumn("user_purchases", F.sum("purchases").over(Window.partitionBy("user_id")))
    users = materialize_current_users(spark, tables_dir).select(F.col("id").alias("__id"), "name", "email")
    return totals.join(users, F.col("user_id") == F.col("__id"), "left").select(
        "user_id", "currency", F.col("__id").isNotNull().alias("user_known"), "name", "email", "purchases", "total",
        "user_purchases", (F.col("user_purchases") == 1).alias("rule_kept"))


def upsert_changes_into_products(spark, tables_dir):
    """The products change history merged into a copy of the keyed products table, replaced atomically."""
    root = run_dir(spark, "upsert_changes_into_products")
    write_table(spark, read_table(spark, tables_dir, "db_products"), f"{root}/products")
    table = read_current(spark, f"{root}/products")
    merged = history.upsert(table, _events(spark, tables_dir, PRODUCTS_TOPIC, distinct=False),
                            history.product_columns(False))
    return replace_table(spark, merged, f"{root}/products")


def product_price_history(spark, tables_dir):
    """Price versions of each product with validity intervals."""
    # A repeated copy of an event never starts or ends a version, so copies need no de-duplication.
    return history.price_history(_events(spark, tables_dir, PRODUCTS_TOPIC, distinct=False))


def user_email_history(spark, tables_dir):
    """Every email change of every user in the users change log."""
    # A repeated copy of an event repeats the email before it, so it is never a change.
    return history.email_changes(_events(spark, tables_dir, USERS_TOPIC, distinct=False))


def daily_category_prices(spark, tables_dir):
    """The product range at the end of every day: products on sale and their prices per category."""
    states = history.product_states_by_day(_events(spark, tables_dir, PRODUCTS_TOPIC, distinct=False))
    return history.daily_category_prices(materialize(states, f"{run_dir(spark, 'daily_category_prices')}/states"))


def purchases_with_buyer_as_of(spark, tables_dir):
    """Each new purchase in the change log with the buyer's name and email at the time of the purchase."""
    return history.purchases_with_buyer(_events(spark, tables_dir, TRANSACTIONS_TOPIC, distinct=False),
                                        _events(spark, tables_dir, USERS_TOPIC, distinct=False))


def reconcile_users_with_topic(spark, tables_dir):
    """Users whose initial snapshot record and stored row disagree."""
    return history.reconcile(read_table(spark, tables_dir, "db_users"),
                             _events(spark, tables_dir, USERS_TOPIC, distinct=False),
                             {"name": ("string", F.col("a.name")), "email": ("string", F.col("a.email"))})


def reconcile_transactions_with_topic(spark, tables_dir):
    """Transactions whose initial snapshot record and stored row disagree."""
    return history.reconcile(read_table(spark, tables_dir, "db_transactions"),
                             _events(spark, tables_dir, TRANSACTIONS_TOPIC, distinct=False),
                             {"user_id": ("bigint", F.col("a.user_id")),
                              "amount": ("decimal(10,2)", text_to_decimal(F.col("a.amount"), 10, 2)),
                              "currency": ("string", F.col("a.currency"))})


def reconcile_products_with_topic(spark, tables_dir):
    """Products whose initial snapshot record and stored row disagree."""
    return history.reconcile(read_table(spark, tables_dir, "db_products"),
                             _events(spark, tables_dir, PRODUCTS_TOPIC, distinct=False))


# The jobs of this module, each a function of (spark, tables_dir).
__all__ = [
    "price_band_distribution",
    "amount_band_by_currency",
    "email_domain_counts",
    "currency_code_audit",
    "near_duplicate_keys",
    "orphan_transaction_check",
    "table_row_counts",
    "cdc_snapshot",
    "cdc_changes",
    "apply_product_changes",
    "csv_scan",
    "csv_infer_schema",
    "coerce_csv_rows",
    "key_constraint_check",
    "new_rows_by_key",
    "assign_serial_ids",
    "partition_offset_audit",
    "timestamp_regressions",
    "dedupe_redelivered_records",
    "replay_from_time",
    "compact_topic_archive",
    "tombstone_report",
    "delete_without_tombstone_check",
    "schema_version_usage",
    "change_counts_by_op",
    "hourly_change_counts",
    "late_record_report",
    "capture_lag_stats",
    "approx_capture_lag_quantiles",
    "approx_distinct_keys_per_topic",
    "approx_heavy_keys",
    "hot_key_report",
    "heartbeat_gaps",
    "partition_lag_by_hour",
    "transactions_history",
    "users_history",
    "products_history",
    "topic_decode_latest",
    "flatten_envelope",
    "topic_decode_tolerant",
    "quarantine_corrupt_records",
    "materialize_current_products",
    "materialize_current_users",
    "materialize_current_transactions",
    "transaction_totals_by_user",
    "upsert_changes_into_products",
    "product_price_history",
    "user_email_history",
    "daily_category_prices",
    "purchases_with_buyer_as_of",
    "reconcile_users_with_topic",
    "reconcile_transactions_with_topic",
    "reconcile_products_with_topic",
]
