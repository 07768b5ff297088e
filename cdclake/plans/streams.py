"""Streaming jobs over the change topics, run as bounded (available-now) queries.

The topic archive is first loaded into a topic store (one record per position,
one folder per topic), which the queries then read incrementally exactly as
they would read a Kafka topic.  Outputs, quarantines and checkpoints live under
a fresh folder of the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdclake.functions.scalar import long_to_int, text_to_decimal, utc_timestamp
from cdclake.operators.envelopes import decode_latest
from cdclake.plans.reports import catalog
from cdclake.session import run_dir
from cdclake.sinks import topic_store
from cdclake.sinks.export import export_tables
from cdclake.sinks.lake import SchemaConflict, append_batch, read_lake
from cdclake.sinks.tables import read_current
from cdclake.sources.tables import CHANGE_TOPICS, PRODUCTS_TOPIC, TRANSACTIONS_TOPIC, distinct_records, read_table
from cdclake.streaming import ingest, stateful
from cdclake.streaming.sources import BATCH_BYTES, kafka_stream, store_stream

# Records stamped from this UTC time on carry the added column.
EVOLUTION_CUTOVER = "2026-03-21 00:00:00"


def stage_store(spark, tables_dir, root: str, topics=None, records_per_file: int = 0) -> str:
    """Load the archive (optionally some topics only) into a topic store at ``root``."""
    archive = read_table(spark, tables_dir, "topic_records")
    if topics is not None:
        archive = archive.filter(F.col("topic").isin(list(topics)))
    topic_store.publish_archive(archive, root, records_per_file)
    return root


def _ingest_one(spark, tables_dir, name: str, root: str | None = None, batch_bytes: int = BATCH_BYTES, records_per_file: int = 0) -> DataFrame:
    table = ingest.INGEST_TABLES[name]
    root = root or run_dir(spark, f"stream_{name}_to_lake")
    store = stage_store(spark, tables_dir, f"{root}/store", [table.topic], records_per_file)
    q = ingest.start_ingest(store_stream(spark, store, [table.topic], batch_bytes=batch_bytes), catalog(spark, tables_dir), table,
                            f"{root}/lake/{name}", f"{root}/checkpoints/{name}")
    ingest.await_all([q])
    return read_lake(spark, f"{root}/lake/{name}")


def stream_products_to_lake(spark, tables_dir, **options):
    """Products change topic to its history table, one row per decodable record or tombstone.

    ``options`` of the three single streams: ``root`` (an earlier run's folder, to
    resume it), ``batch_bytes`` (files per micro-batch) and ``records_per_file``.
    """
    return _ingest_one(spark, tables_dir, "products", **options)


def stream_transactions_to_lake(spark, tables_dir, **options):
    """Transactions change topic to its history table."""
    return _ingest_one(spark, tables_dir, "transactions", **options)


def stream_users_to_lake(spark, tables_dir, root: str | None = None, **options):
    """Users change topic to its history table."""
    return _ingest_one(spark, tables_dir, "users", root, **options)


def run_three_tables(spark, tables_dir, root: str, records_per_file: int = 0, files_per_batch: int | None = None) -> dict[str, str]:
    """Run the three ingest queries together; returns each output table's path."""
    stage_store(spark, tables_dir, f"{root}/store", CHANGE_TOPICS, records_per_file)
    return ingest_store(spark, catalog(spark, tables_dir), root, files_per_batch)


def ingest_store(spark, cat, root: str, files_per_batch: int | None = None, brokers: str | None = None) -> dict[str, str]:
    """Take what is new in ``<root>/store``, or on the Kafka cluster at ``brokers``, into the three history tables under ``<root>/lake``."""
    queries, paths = [], {}
    for name, table in ingest.INGEST_TABLES.items():
        paths[name] = f"{root}/lake/{name}"
        records = kafka_stream(spark, brokers, [table.topic]) if brokers else \
            store_stream(spark, f"{root}/store", [table.topic], max_files_per_trigger=files_per_batch)
        queries.append(ingest.start_ingest(records, cat, table, paths[name], f"{root}/checkpoints/{name}"))
    ingest.await_all(queries)
    return paths


def run_three_table_streams(spark, tables_dir, root: str | None = None, brokers: str | None = None):
    """The three ingest streams run together; rows held by each output table at the end.

    With the ``root`` of an earlier run the streams resume from their checkpoints
    and take only records that are new in the archive.  With ``brokers`` they read
    the topics of that Kafka cluster instead; only the schema catalog is then read
    from ``tables_dir``.
    """
    root = root or run_dir(spark, "run_three_table_streams")
    paths = ingest_store(spark, catalog(spark, tables_dir), root, brokers=brokers) if brokers else run_three_tables(spark, tables_dir, root)
    # A global count gives one row per table, also for an empty table.
    parts = [read_lake(spark, p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("sink"), "rows")
             for n, p in paths.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


class InjectedStop(RuntimeError):
    """Raised on purpose right after a batch is written, before its commit."""


def resume_stream_after_crash(spark, tables_dir, records_per_file: int | None = None, crash_batch: int = 1):
    """Stop the products stream after a batch is written but before it is committed,
    restart it from the same checkpoint, and count how often each record was stored.

    The topic is cut into eight files or more, two to a batch, at every size.
    """
    root = run_dir(spark, "resume_stream_after_crash")
    records = read_table(spark, tables_dir, "topic_records").filter(F.col("topic") == PRODUCTS_TOPIC).count()
    records_per_file = records_per_file or max(1, records // 8)
    crash_batch = crash_batch if records > 2 else 0
    store = stage_store(spark, tables_dir, f"{root}/store", [PRODUCTS_TOPIC], records_per_file)
    cat = catalog(spark, tables_dir)
    paths = (f"{root}/lake/products", f"{root}/checkpoints/products")

    def stop_after_write(batch_id: int) -> None:
        if batch_id == crash_batch:
            raise InjectedStop(f"stopped after writing batch {batch_id}")

    first = ingest.start_ingest(store_stream(spark, store, [PRODUCTS_TOPIC], max_files_per_trigger=2), cat,
                                ingest.PRODUCTS, *paths, on_written=stop_after_write)
    try:
        ingest.await_all([first])
    except Exception as exc:
        if "InjectedStop" not in str(exc):
            raise
    else:
        if records:
            raise RuntimeError(f"the stream ended before batch {crash_batch}, so nothing was stopped")
    second = ingest.start_ingest(store_stream(spark, store, [PRODUCTS_TOPIC], max_files_per_trigger=2), cat,
                                 ingest.PRODUCTS, *paths)
    ingest.await_all([second])
    return read_lake(spark, paths[0]).groupBy("kafka_partition", "kafka_offset") \
        .agg(F.count(F.lit(1)).alias("copies"))


def export_lake_tables(spark, tables_dir):
    """Copy the rows of every output table of the three streams to another root, one folder per table."""
    root = run_dir(spark, "export_lake_tables")
    paths = run_three_tables(spark, tables_dir, root)
    return export_tables(spark, {n: read_lake(spark, p) for n, p in paths.items()}, f"{root}/export")


def lake_append_evolving(spark, tables_dir):
    """Append product history batches while the source gains a column; a batch
    with a changed column type is refused before anything is written."""
    cat = catalog(spark, tables_dir)
    root = run_dir(spark, "lake_append_evolving")
    records = topic_store.read(spark, stage_store(spark, tables_dir, f"{root}/store", [PRODUCTS_TOPIC]),
                               [PRODUCTS_TOPIC])
    decoded = decode_latest(records, cat, PRODUCTS_TOPIC).filter(F.col("tombstone") | F.col("reason").isNull())
    full = decoded.select(
        F.col("partition").cast("int").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        long_to_int(F.col("data.after.id")).alias("product_id"),
        text_to_decimal(F.col("data.after.price"), 10, 2).alias("price_decimal"),
        F.col("data.after.sku").alias("sku"), "timestamp")
    table = f"{root}/lake/products"
    cut = utc_timestamp(EVOLUTION_CUTOVER)
    first = full.filter(F.col("timestamp") < cut).drop("timestamp", "sku")
    second = full.filter(F.col("timestamp") >= cut).drop("timestamp")
    append_batch(first, table, "evolve", 0)
    append_batch(second, table, "evolve", 1)
    third = second.withColumn("price_decimal", F.col("price_decimal").cast("string"))
    try:
        append_batch(third, table, "evolve", 2)
    except SchemaConflict:
        pass
    else:
        raise AssertionError("a batch with a changed column type was accepted")
    return read_lake(spark, table)


def stream_current_state(spark, tables_dir):
    """The current products table kept up to date from the products change stream."""
    root = run_dir(spark, "stream_current_state")
    store = stage_store(spark, tables_dir, f"{root}/store", [PRODUCTS_TOPIC])
    q = stateful.start_current_state(store_stream(spark, store, [PRODUCTS_TOPIC]), catalog(spark, tables_dir),
                                     PRODUCTS_TOPIC, f"{root}/state", f"{root}/checkpoint")
    ingest.await_all([q])
    return stateful.read_state(spark, f"{root}/state")


def stream_hourly_counts(spark, tables_dir):
    """Per-topic hourly record counts maintained over the topic stream, late records included."""
    root = run_dir(spark, "stream_hourly_counts")
    store = stage_store(spark, tables_dir, f"{root}/store")
    q = stateful.start_hourly_counts(store_stream(spark, store), f"{root}/counts", f"{root}/checkpoint")
    ingest.await_all([q])
    return read_current(spark, f"{root}/counts")


def stream_dedupe(spark, tables_dir):
    """The change stream without the copies re-sent by connector restarts."""
    root = run_dir(spark, "stream_dedupe")
    store = stage_store(spark, tables_dir, f"{root}/store", CHANGE_TOPICS)
    q = stateful.start_dedupe(store_stream(spark, store, CHANGE_TOPICS), f"{root}/lake", f"{root}/checkpoint")
    ingest.await_all([q])
    return stateful.read_deduped(spark, f"{root}/lake")


def stream_price_band_counts(spark, tables_dir):
    """Running counts of product history rows per price band."""
    root = run_dir(spark, "stream_price_band_counts")
    store = stage_store(spark, tables_dir, f"{root}/store", [PRODUCTS_TOPIC])
    rows = ingest.history_rows(ingest.enriched_records(store_stream(spark, store, [PRODUCTS_TOPIC]),
                                                       catalog(spark, tables_dir), ingest.PRODUCTS))
    q = stateful.start_band_counts(rows, f"{root}/counts", f"{root}/checkpoint")
    ingest.await_all([q])
    return read_current(spark, f"{root}/counts")


def stream_daily_sales(spark, tables_dir, root: str | None = None, records_per_file: int = 0, files_per_batch: int | None = None):
    """Sales per day and currency, kept right while purchases are added, corrected and deleted.

    With the ``root`` of an earlier run the stream resumes and takes only new records.
    """
    root = root or run_dir(spark, "stream_daily_sales")
    store = stage_store(spark, tables_dir, f"{root}/store", [TRANSACTIONS_TOPIC], records_per_file)
    q = stateful.start_daily_sales(store_stream(spark, store, [TRANSACTIONS_TOPIC], max_files_per_trigger=files_per_batch),
                                   catalog(spark, tables_dir), TRANSACTIONS_TOPIC, f"{root}/purchases", f"{root}/checkpoint")
    ingest.await_all([q])
    return stateful.read_daily_sales(spark, f"{root}/purchases")


def stream_watermarked_window_counts(spark, tables_dir, watermark: str = "2 hours", steps: int = 4):
    """Change events per topic and hour of capture time; events later than the watermark are dropped.

    The archive is replayed in ``steps`` parts in the order its records arrived, each
    a micro-batch of the same query, so that an event is late if it was late then.
    """
    root, cat = run_dir(spark, "stream_watermarked_window_counts"), catalog(spark, tables_dir)
    archive = read_table(spark, tables_dir, "topic_records").filter(F.col("topic").isin(list(CHANGE_TOPICS)))
    cuts = archive.agg(F.percentile_approx("timestamp", [i / steps for i in range(1, steps)])).first()[0] or []
    part = sum((F.coalesce(F.col("timestamp") > F.lit(cut), F.lit(False)).cast("int") for cut in cuts), F.lit(0))
    for step in range(len(cuts) + 1):
        topic_store.publish(distinct_records(archive.filter(part == step).select(*topic_store.RECORD_COLUMNS)), f"{root}/store")
        q = stateful.start_window_counts(store_stream(spark, f"{root}/store", CHANGE_TOPICS), cat,
                                         f"{root}/lake", f"{root}/checkpoint", watermark=watermark)
        ingest.await_all([q])
    return read_lake(spark, f"{root}/lake")


def multi_topic_scan(spark, tables_dir, topics=CHANGE_TOPICS, start="earliest"):
    """The listed topics read as one stream, each record tagged with its topic."""
    root = run_dir(spark, "multi_topic_scan")
    store = stage_store(spark, tables_dir, f"{root}/store")
    q = stateful.start_topic_scan(store_stream(spark, store, topics, start), f"{root}/lake", f"{root}/checkpoint")
    ingest.await_all([q])
    return read_lake(spark, f"{root}/lake").select(*topic_store.RECORD_COLUMNS)


def log_change_topics(spark, tables_dir, topics=CHANGE_TOPICS, start="earliest"):
    """Decode log of the change topics: JSON payload or error per record; tombstones logged apart."""
    root = run_dir(spark, "log_change_topics")
    store = stage_store(spark, tables_dir, f"{root}/store")
    q = stateful.start_topic_log(store_stream(spark, store, topics, start), catalog(spark, tables_dir),
                                 f"{root}/log", f"{root}/tombstones", f"{root}/checkpoint")
    ingest.await_all([q])
    return read_lake(spark, f"{root}/log")


# The jobs of this module, each a function of (spark, tables_dir).
__all__ = [
    "stream_products_to_lake",
    "stream_transactions_to_lake",
    "stream_users_to_lake",
    "run_three_table_streams",
    "resume_stream_after_crash",
    "export_lake_tables",
    "lake_append_evolving",
    "stream_current_state",
    "stream_hourly_counts",
    "stream_dedupe",
    "stream_price_band_counts",
    "stream_daily_sales",
    "stream_watermarked_window_counts",
    "multi_topic_scan",
    "log_change_topics",
]
