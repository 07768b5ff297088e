"""Streaming ingest of change topics into append-only history tables.

Each table's query reads its topic, decodes every value into the subject's
latest schema, enriches it, and appends one history row per record (tombstones
included) to its own lake table; undecodable records go to the table's
quarantine in the same pass.  Writes are idempotent per micro-batch, so a restart from the
checkpoint stores every record once.  Queries run until stopped, or as bounded
runs (``available_now``) that stop at the end of the input.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdclake.operators.enrich import product_columns, transaction_columns, user_columns
from cdclake.operators.envelopes import decode_latest
from cdclake.sinks.lake import REJECTED, append_batch, ensure_table, read_batches, read_lake, read_rejected, writer_id
from cdclake.sources.catalog import SchemaCatalog
from cdclake.sources.tables import PRODUCTS_TOPIC, TRANSACTIONS_TOPIC, USERS_TOPIC

log = logging.getLogger(__name__)

POOL = "spark.scheduler.pool"


@dataclass(frozen=True)
class IngestTable:
    """An output table: its name, source topic and enrichment projection."""

    name: str
    topic: str
    columns: Callable[[], list[Column]]


PRODUCTS = IngestTable("products", PRODUCTS_TOPIC, product_columns)
TRANSACTIONS = IngestTable("transactions", TRANSACTIONS_TOPIC, transaction_columns)
USERS = IngestTable("users", USERS_TOPIC, user_columns)
INGEST_TABLES = {t.name: t for t in (PRODUCTS, TRANSACTIONS, USERS)}

#: What is kept of a record that cannot be decoded.
QUARANTINE = "topic string, partition int, offset bigint, reason string, error string"
QUARANTINE_COLUMNS = ("topic", "partition", "offset", "reason", "error")


def enriched_records(records: DataFrame, catalog: SchemaCatalog, table: IngestTable) -> DataFrame:
    """History rows of ``table``, whether each is ``rejected`` (neither decoded nor a tombstone), and the quarantine's columns."""
    decoded = decode_latest(records.filter(F.col("topic") == table.topic), catalog, table.topic)
    return decoded.select(*table.columns(), (~F.col("tombstone") & F.col("reason").isNotNull()).alias(REJECTED), *QUARANTINE_COLUMNS)


def history_rows(enriched: DataFrame) -> DataFrame:
    return enriched.filter(~F.col(REJECTED)).drop(REJECTED, *QUARANTINE_COLUMNS)


def batch_writer(table_path: str, writer: str, preview_rows: int = 0,
                 on_written: Callable[[int], None] | None = None, fmt: str = "parquet"):
    """The ``foreachBatch`` function of an ingest query: one pass decodes and writes history rows and quarantine."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, table_path, writer, batch_id, fmt, notes=QUARANTINE_COLUMNS)
        if preview_rows and fmt == "parquet":
            for row in read_batches(batch.sparkSession, table_path, [f"{writer}-{batch_id:012d}"]).limit(preview_rows).collect():
                log.info("batch %s of %s: %s", batch_id, table_path, row)
        log.info("batch %s written to %s", batch_id, table_path)
        if on_written is not None:
            on_written(batch_id)
    return write


def start_ingest(records: DataFrame, catalog: SchemaCatalog, table: IngestTable, table_path: str,
                 checkpoint: str, available_now: bool = True,
                 preview_rows: int = 0, on_written: Callable[[int], None] | None = None,
                 fmt: str = "parquet") -> StreamingQuery:
    """Start the ingest query of one table over a stream of topic records.

    Its jobs run in a scheduler pool of the table's name, so under fair scheduling
    a busy table leaves the others their share of the executors.
    """
    enriched = enriched_records(records, catalog, table)
    context = records.sparkSession.sparkContext
    ensure_table(records.sparkSession, table_path, history_rows(enriched).schema)
    writer = writer_id(checkpoint)
    stream = enriched.writeStream.queryName(f"ingest_{table.name}_{writer}") \
        .option("checkpointLocation", checkpoint) \
        .foreachBatch(batch_writer(table_path, writer, preview_rows, on_written, fmt))
    if available_now:
        stream = stream.trigger(availableNow=True)
    pool = context.getLocalProperty(POOL)
    context.setLocalProperty(POOL, table.name)  # a query keeps the pool of the thread that starts it
    try:
        return stream.start()
    finally:
        context.setLocalProperty(POOL, pool)


def quarantined(spark: SparkSession, table_path: str) -> DataFrame:
    """The records that the ingest query of this table could not decode and that have not been stored since."""
    refused = read_rejected(spark, table_path, QUARANTINE)
    at = [F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset")]
    # few records are refused, so the history is narrowed to them before the two are compared
    stored = read_lake(spark, table_path).select(*at).join(refused.select("partition", "offset"), ["partition", "offset"], "left_semi")
    return refused.join(stored, ["partition", "offset"], "left_anti").select(*QUARANTINE_COLUMNS)


def await_all(queries: Sequence[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait until every query ends; when one fails, stop the others and raise its error."""
    pending = list(queries)
    while pending:
        for q in list(pending):
            try:
                done = q.awaitTermination(poll_seconds)
            except Exception:
                for other in queries:
                    if other is not q and other.isActive:
                        other.stop()
                raise
            if done:
                pending.remove(q)
