"""Stateful streaming jobs over change topics.

* ``start_current_state``: keeps a current-state table up to date, merging each
  micro-batch by log position so an older event never overwrites a newer one.
* ``start_hourly_counts``: per-topic hourly record counts kept in Spark's state
  store (no watermark, so no record is dropped for lateness), merged into a
  result table after every micro-batch.
* ``start_dedupe``: reduces re-sent copies to one per group; readers join the
  groups that fell into several micro-batches.
* ``start_band_counts``: running counts per price band.
* ``start_daily_sales``: purchases followed through corrections and deletes, totalled per day.
* ``start_window_counts``: event-time windows closed by a watermark.
* ``start_topic_scan`` and ``start_topic_log``: tagged multi-topic reads and
  a decode log that never stops on bad records.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cdclake.operators.avro_decode import decode_frames
from cdclake.operators.envelopes import decode_heads, decode_latest, decodable, entity_events, last_events
from cdclake.functions.scalar import text_to_decimal
from cdclake.sinks import fs, topic_store
from cdclake.sinks.lake import append_batch, ensure_table, read_lake, writer_id
from cdclake.sinks.tables import next_version_path, read_current, replace_table, version_path, versions
from cdclake.sources.catalog import SchemaCatalog

log = logging.getLogger(__name__)

RECORD_ORDER = ["key", "value", "topic", "partition", "offset", "timestamp"]

# Hash buckets of the current-state table; a micro-batch rewrites only the
# buckets its ids fall in.
STATE_BUCKETS = 64


def _start(df: DataFrame, name: str, checkpoint: str, write, mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    stream = df.writeStream.queryName(f"{name}_{writer_id(checkpoint)}").outputMode(mode) \
        .option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        stream = stream.trigger(availableNow=True)
    return stream.start()


# ---------------------------------------------------------------- current state

def _state_buckets(spark: SparkSession, state_path: str) -> dict[int, str]:
    """The newest committed folder of each hash bucket."""
    newest = {}
    for version in versions(spark, state_path):
        for folder in fs.glob(spark, f"{version_path(state_path, version)}/bucket=*"):
            newest[int(folder.rsplit("=", 1)[1])] = folder
    return newest


def merge_into_state(spark: SparkSession, events: DataFrame, state_path: str, buckets: int = STATE_BUCKETS) -> None:
    """Merge change events into a state table of the last event per id.

    The state keeps deletes too, so a late older event cannot bring a deleted
    row back.  Only touched hash buckets are read; their new contents go to a
    version folder of their own, which counts once it is complete, so a merge
    that is cut off leaves the state as it was.
    """
    latest, bucket = last_events(events), F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
    newest = _state_buckets(spark, state_path)
    if newest:
        touched = {r[0] for r in latest.select(bucket).distinct().collect()}
        old = [folder for k, folder in newest.items() if k in touched]
        if old:
            latest = last_events(spark.read.schema(latest.schema).parquet(*old).unionByName(latest))
    latest.withColumn("bucket", bucket).write.partitionBy("bucket").parquet(next_version_path(spark, state_path))


STATE_COLUMNS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)), T.StructField("category", T.StringType()),
    T.StructField("sku", T.StringType()), T.StructField("last_op", T.StringType()),
    T.StructField("last_ts_ms", T.LongType())])


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    """Current rows: ids whose last event is not a delete (empty before any event)."""
    folders = _state_buckets(spark, state_path).values()
    if not folders:
        return spark.createDataFrame([], STATE_COLUMNS)
    state = spark.read.parquet(*folders)
    return state.filter(F.col("op") != "d").select(
        F.col("id").cast("bigint").alias("id"), F.col("after.name").alias("name"),
        text_to_decimal(F.col("after.price"), 10, 2).alias("price"), F.col("after.category").alias("category"),
        F.col("after.sku").alias("sku"), F.col("op").alias("last_op"), F.col("ts_ms").alias("last_ts_ms"))


def start_current_state(records: DataFrame, catalog: SchemaCatalog, topic: str, state_path: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    events = entity_events(decode_latest(records.filter(F.col("topic") == topic), catalog, topic))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the touched buckets are found before the merge
        try:
            merge_into_state(batch.sparkSession, batch, state_path)
        finally:
            batch.unpersist()
    return _start(events, "current_state", checkpoint, write, available_now=available_now)


# ---------------------------------------------------------------- counts

def _ensure_result(spark: SparkSession, result_path: str, schema: T.StructType) -> None:
    if not versions(spark, result_path):
        replace_table(spark, spark.createDataFrame([], schema), result_path)


def _merge_counts(batch: DataFrame, result_path: str, keys: list[str]) -> None:
    spark = batch.sparkSession
    if versions(spark, result_path):
        old = read_current(spark, result_path)
        batch = old.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
    replace_table(spark, batch, result_path)


def start_hourly_counts(records: DataFrame, result_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    counts = records.groupBy("topic", F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("records")).select("topic", F.col("w.start").alias("window_start"), "records")
    _ensure_result(records.sparkSession, result_path, counts.schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        _merge_counts(batch, result_path, ["topic", "window_start"])
    return _start(counts, "hourly_counts", checkpoint, write, mode="update", available_now=available_now)


def start_band_counts(rows: DataFrame, result_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    counts = rows.groupBy("price_category").agg(F.count(F.lit(1)).alias("rows"))
    _ensure_result(rows.sparkSession, result_path, counts.schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        _merge_counts(batch, result_path, ["price_category"])
    return _start(counts, "band_counts", checkpoint, write, mode="update", available_now=available_now)


def start_window_counts(records: DataFrame, catalog: SchemaCatalog, table_path: str, checkpoint: str,
                        watermark: str = "2 hours", window: str = "1 hour",
                        available_now: bool = True) -> StreamingQuery:
    """Decodable change events per topic and event-time window (capture time),
    emitted once the watermark passes the window end; later events are dropped."""
    heads = decodable(decode_heads(records.select("topic", "partition", "offset", "value", "timestamp"), catalog))
    events = heads.select("topic", F.timestamp_millis(F.col("data.ts_ms")).alias("event_time")) \
        .filter(F.col("event_time").isNotNull())
    counts = events.withWatermark("event_time", watermark).groupBy("topic", F.window("event_time", window).alias("w")) \
        .agg(F.count(F.lit(1)).alias("events")) \
        .select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events")
    ensure_table(records.sparkSession, table_path, counts.schema)
    writer = writer_id(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, table_path, writer, batch_id)
    return _start(counts, "window_counts", checkpoint, write, mode="append", available_now=available_now)


# ---------------------------------------------------------------- daily sales

def start_daily_sales(records: DataFrame, catalog: SchemaCatalog, topic: str, table_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Follow every purchase: its day, and its buyer, amount and currency as of its last event.

    Spark's state store keeps the last event and the last insert of each id, by log
    position, so neither late nor repeated records change the outcome.  A micro-batch
    appends only the purchases that it touched; ``read_daily_sales`` adds them up.
    """
    events = entity_events(decode_latest(records.filter(F.col("topic") == topic), catalog, topic))
    row = [F.col("after.user_id").alias("user_id"), text_to_decimal(F.col("after.amount"), 15, 2).alias("amount"), F.col("after.currency").alias("currency")]
    purchases = events.groupBy("id").agg(F.max(F.struct("seq", "op", *row)).alias("last"),
                                         F.max(F.when(F.col("op") == "c", F.struct("seq", "ts_ms"))).alias("bought"))
    ensure_table(records.sparkSession, table_path, purchases.schema)
    writer = writer_id(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, table_path, writer, batch_id)
    return _start(purchases, "daily_sales", checkpoint, write, mode="update", available_now=available_now)


def read_daily_sales(spark: SparkSession, table_path: str) -> DataFrame:
    """Purchases, distinct buyers and total per UTC day and currency, for all records read so far.

    Deleted purchases do not count, nor do rows that were never seen being inserted.
    """
    # both positions only ever grow, so the newest state of an id is its largest
    now = read_lake(spark, table_path).groupBy("id").agg(F.max("last").alias("last"), F.max("bought").alias("bought"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("bought.ts_ms") / 86_400_000).cast("int"))
    return now.where(F.col("bought").isNotNull() & (F.col("last.op") != "d")).groupBy(day.alias("day"), F.col("last.currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("last.user_id").alias("buyers"), F.sum("last.amount").alias("total"))


# ---------------------------------------------------------------- record streams

COPY_OF = ["topic", "key", "value"]


def _joined_copies(parts: DataFrame, gap: Column) -> DataFrame:
    """Parts of groups of copies joined wherever one begins at most ``gap`` after those before it end."""
    earlier = Window.partitionBy(*COPY_OF).orderBy("first_seen", "last_seen")
    reach = F.max("last_seen").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.withColumn("__starts", F.coalesce(F.col("first_seen") > reach + gap, F.lit(True)).cast("int"))
    numbered = starts.withColumn("__group", F.sum("__starts").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*COPY_OF, "__group").agg(
        F.min("kept").alias("kept"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")).drop("__group")


def copy_groups(records: DataFrame, within_seconds: int) -> DataFrame:
    """One row per group of copies: records equal in topic, key and value, each at most ``within_seconds`` after the one before.

    ``kept`` is the lowest position in the group, ``first_seen`` and ``last_seen`` its span.
    Copies in one slice of that length always belong together, so they are
    aggregated first and even a record sent endlessly leaves few rows to order.
    """
    slices = F.floor(F.unix_micros("timestamp") / (within_seconds * 1_000_000))
    parts = records.groupBy(*COPY_OF, slices.alias("__slice")).agg(
        F.min(F.struct("partition", "offset", "timestamp")).alias("kept"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")).drop("__slice")
    return _joined_copies(parts, F.make_dt_interval(secs=F.lit(within_seconds)))


def start_dedupe(records: DataFrame, table_path: str, checkpoint: str, within_seconds: int = 3600,
                 available_now: bool = True) -> StreamingQuery:
    """Append the groups of copies of every micro-batch; ``read_deduped`` joins those that were cut apart.

    The query keeps no state between micro-batches, and no record is too late.
    """
    wide = records.select(*RECORD_ORDER)
    ensure_table(records.sparkSession, table_path, copy_groups(wide, within_seconds).schema)
    writer = writer_id(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(copy_groups(batch, within_seconds), table_path, writer, batch_id)
    return _start(wide, "dedupe", checkpoint, write, available_now=available_now)


def read_deduped(spark: SparkSession, table_path: str, within_seconds: int = 3600) -> DataFrame:
    """The first copy (lowest position) of every group, however the stream was cut into micro-batches.

    The whole table is sorted by record, so it is dealt out by the memory it takes.
    """
    parts = read_lake(spark, table_path)
    tasks = topic_store.ranges(parts)
    if tasks > spark.sparkContext.defaultParallelism:  # fewer are left to adaptive execution, as in publishing
        parts = parts.repartition(tasks, *COPY_OF)
    groups = _joined_copies(parts, F.make_dt_interval(secs=F.lit(within_seconds)))
    return groups.select("key", "value", "topic", "kept.partition", "kept.offset", "kept.timestamp")


def start_topic_scan(records: DataFrame, table_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    ensure_table(records.sparkSession, table_path, records.schema)
    writer = writer_id(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, table_path, writer, batch_id)
    return _start(records, "topic_scan", checkpoint, write, available_now=available_now)


def start_topic_log(records: DataFrame, catalog: SchemaCatalog, log_path: str, tombstone_path: str,
                    checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Decode every non-tombstone record with its own writer schema into a log
    of JSON payloads or errors; tombstones go to their own log with their key."""
    spark, entry, tombstone = records.sparkSession, ["topic", "partition", "offset", "payload", "error"], ["topic", "partition", "offset", "key"]
    decoded = lambda batch: decode_frames(batch.filter(F.col("value").isNotNull()), catalog, as_json=True).select(*entry)
    ensure_table(spark, log_path, decoded(records).schema)
    ensure_table(spark, tombstone_path, records.select(*tombstone).schema)
    writer = writer_id(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        # told apart before decoding: reading the records twice takes less than keeping their JSON for a second look
        append_batch(decoded(batch), log_path, writer, batch_id)
        append_batch(batch.filter(F.col("value").isNull()).select(*tombstone), tombstone_path, writer, batch_id)
        log.info("batch %s of the topic log written", batch_id)
    return _start(records, "topic_log", checkpoint, write, available_now=available_now)
