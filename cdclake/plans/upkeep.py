"""Jobs that look after the history tables, and the way of new CSV lines into them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdclake.functions.scalar import text_to_decimal
from cdclake.operators import capture, sync, upkeep
from cdclake.plans import loads, streams
from cdclake.plans.reports import catalog
from cdclake.session import materialize, run_dir
from cdclake.operators.envelopes import decode_key_ids, decode_latest, entity_events, last_events
from cdclake.sinks import fs, lake, topic_store
from cdclake.sources.tables import CHANGE_TOPICS, PRODUCTS_TOPIC, TRANSACTIONS_TOPIC, USERS_TOPIC, read_table, topic_records


def compact_history_files(spark, tables_dir, target_bytes: int = 128 << 20, root: str | None = None):
    """The three history tables, filled in several micro-batches, rewritten into few files.

    One row per table: its rows, and its data files before and after.
    """
    root = root or run_dir(spark, "compact_history_files")
    records = read_table(spark, tables_dir, "topic_records").where(F.col("topic").isin(list(CHANGE_TOPICS))).count()
    store = streams.stage_store(spark, tables_dir, f"{root}/store", CHANGE_TOPICS, records_per_file=max(1, records // 8))
    files = len(fs.glob(spark, f"{store}/topic=*/part-*"))
    paths = streams.ingest_store(spark, catalog(spark, tables_dir), root, files_per_batch=max(4, files // 8))
    reports = []
    for name, path in paths.items():
        before, after = upkeep.compact(spark, path, target_bytes)
        reports.append(lake.read_lake(spark, path).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(before).cast("bigint").alias("files_before"), F.lit(after).cast("bigint").alias("files_after")))
    return reduce(DataFrame.unionByName, reports)


def erase_deleted_users(spark, tables_dir):
    """The users history without the people who were deleted; returns its remaining rows.

    The users topic is written anew without their records, under ``topics`` in the
    run's folder, and the history table without their rows.  Files of this run that
    still held them are removed.  The given archive is only read: put the new
    topic in its place to erase them there too.
    """
    root, users = run_dir(spark, "erase_deleted_users"), [USERS_TOPIC]
    streams.stream_users_to_lake(spark, tables_dir, root)
    records, history = topic_store.read(spark, f"{root}/store", users), f"{root}/lake/users"
    gone = materialize(upkeep.records_of_deleted(records, catalog(spark, tables_dir), USERS_TOPIC), f"{root}/erased")
    topic_store.publish(records.join(gone, ["topic", "partition", "offset"], "left_anti"), f"{root}/topics")
    names = lake.batches(spark, history)
    rows = lake.read_batches(spark, history, names)
    at = gone.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"))
    lake.replace_batches(rows.join(at, list(upkeep.HISTORY_POSITION), "left_anti").select(*rows.columns), history, names)
    for made_here in (f"{root}/store", *lake.data_folders(spark, history, names)):
        fs.remove_own(spark, made_here)
    return lake.read_lake(spark, history).select("user_id", "user_name", "email", "email_domain", "name_length",
                                                 "kafka_timestamp", "kafka_partition", "kafka_offset")


def _publish_inserted(spark, cat, store: str, table: DataFrame, stored: DataFrame, spec: capture.CapturedTable) -> None:
    """Publish rows past the last id on the topic (or, if it is empty, past the last of ``stored``) as create events."""
    last_id = stored.agg(F.max("id")).first()[0] or 0
    last = None
    if fs.exists(spark, store):
        last = topic_store.last_offsets(spark, store, [spec.topic])
        ids = decode_key_ids(topic_store.read(spark, store, [spec.topic]).select("topic", "key"), cat)
        last_id = max(last_id, ids.agg(F.max("key_id")).first()[0] or 0)
    events = capture.snapshot_events(table.where(F.col("id") > last_id), spec).withColumn("op", F.lit("c"))
    records = capture.assign_positions(capture.encode_events(events, spec, cat), ["id"], last_offsets=last)
    # written first, as the store cannot be read and appended to at once
    records = materialize(records.withColumn("timestamp", F.current_timestamp()).select(*topic_store.RECORD_COLUMNS), run_dir(spark, "inserted"))
    topic_store.publish(records, store)


def load_csv_into_history(spark, tables_dir, root: str | None = None):
    """New CSV lines taken into the keyed tables, published as create events and streamed into history.

    One row per history row.  Each step takes only what it has not yet taken, so a
    further run with the same ``root`` adds nothing, and one that was cut off is completed.
    """
    root, cat = root or run_dir(spark, "load_csv_into_history"), catalog(spark, tables_dir)
    jobs = loads.seed_jobs(spark, tables_dir, root)
    loads.sync_tables(spark, jobs)
    specs = {s.table: s for s in (capture.USERS, capture.PRODUCTS, capture.TRANSACTIONS)}
    for job, (_, _, stored) in zip(jobs, loads.SEED_LOADS):
        _publish_inserted(spark, cat, f"{root}/store", spark.read.parquet(job.table_path), read_table(spark, tables_dir, stored), specs[job.spec.table])
    paths = streams.ingest_store(spark, cat, root)
    shown = {"users": ("user_id", "email", "email_domain"), "products": ("product_id", "product_name", "price_category"),
             "transactions": ("transaction_id", "user_id", "amount_category")}
    return reduce(DataFrame.unionByName, [lake.read_lake(spark, paths[name]).select(
        F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("id"), F.col(natural).cast("string").alias("natural_key"),
        F.col(label).alias("label")) for name, (key, natural, label) in shown.items()])


def trace_csv_lines(spark, tables_dir):
    """Every CSV line with the stage it reached: rejected, not stored, ignored, or how its row stands on the change topic."""
    cat, traced = catalog(spark, tables_dir), []
    topics = {"users": USERS_TOPIC, "products": PRODUCTS_TOPIC, "transactions": TRANSACTIONS_TOPIC}
    for spec, csv, stored in loads.SEED_LOADS:
        topic, table = topics[spec.table], read_table(spark, tables_dir, stored)
        last = last_events(entity_events(decode_latest(topic_records(spark, tables_dir, [topic], ["value"], distinct=False), cat, topic)))
        image = [text_to_decimal(F.col(f"after.{c}"), 10, 2).alias(c) if kind.startswith("DECIMAL") else
                 F.col(f"after.{c}").cast(table.schema[c].dataType).alias(c) for c, kind in spec.columns]
        traced.append(sync.trace_lines(read_table(spark, tables_dir, csv), table, last.select("id", "op", *image), spec))
    return reduce(DataFrame.unionByName, traced)


# The jobs of this module, each a function of (spark, tables_dir).
__all__ = [
    "compact_history_files",
    "erase_deleted_users",
    "load_csv_into_history",
    "trace_csv_lines",
]
