"""Health checks and reports over the topic archive.

A record may appear more than once in the archive, always as identical rows.
Jobs that only need a few columns of the decoded value decode the raw rows (a
narrow step) and de-duplicate positions afterwards on those few columns, so the
shuffle never carries the payload bytes.  Aggregations are partial (map-side),
so a hot key, partition or topic never has to fit in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdclake.functions.avro import frame_schema_id
from cdclake.functions.scalar import utc_date, utc_hour
from cdclake.operators.envelopes import decode_heads, decode_key_ids, decode_latest, decodable, skip_tombstones
from cdclake.operators.ordered import with_previous
from cdclake.sources.catalog import SchemaCatalog

# Offsets per bucket in ordered scans over a topic partition.
OFFSET_BUCKET = 1 << 17


def partition_offset_audit(raw: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, missing offsets, repeated rows, tombstones."""
    per_offset = raw.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.col("value").isNull().cast("int")).alias("tomb"))
    return per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("rows").alias("rows"),
        F.sum("tomb").cast("bigint").alias("tombstones"),
    ).select(
        "topic", "partition", "records", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        (F.col("rows") - F.col("records")).alias("repeated_rows"),
        "tombstones")


def timestamp_regressions(records: DataFrame) -> DataFrame:
    """Records whose producer timestamp is earlier than the previous offset's."""
    df = with_previous(records.select("topic", "partition", "offset", "timestamp"),
                       keys=["topic", "partition"], order=["offset"],
                       bucket=F.floor(F.col("offset") / OFFSET_BUCKET), cols=["timestamp"])
    return df.filter(F.col("timestamp") < F.col("prev_timestamp")).select(
        "topic", "partition", "offset", "timestamp", F.col("prev_timestamp"),
        F.floor((F.unix_micros("prev_timestamp") - F.unix_micros("timestamp")) / 1000).cast("bigint").alias("back_ms"))


def dedupe_redelivered(records: DataFrame) -> DataFrame:
    """One row per group of copies (equal topic, key bytes and value bytes,
    NULL values equal) at its lowest position, with the group's size."""
    first = records.groupBy("topic", "key", "value").agg(
        F.min(F.struct("partition", "offset")).alias("first"), F.count(F.lit(1)).alias("copies"))
    return first.select("topic", "first.partition", "first.offset", "copies")


def replay_from_time(records: DataFrame, since: Column) -> DataFrame:
    """Records at or after each partition's first offset stamped at or after ``since``."""
    starts = records.filter(F.col("timestamp") >= since).groupBy("topic", "partition") \
        .agg(F.min("offset").alias("start_offset"))
    return records.join(starts, ["topic", "partition"]) \
        .filter(F.col("offset") >= F.col("start_offset")) \
        .select("topic", "partition", "offset", "timestamp")


def compact(records: DataFrame) -> DataFrame:
    """Log compaction: newest record per (topic, key) by (partition, offset),
    dropped when it is a tombstone; records without a key are all kept.

    ``records`` may repeat positions: the newest record per key is the same
    whichever copy wins, so only the keyless records are de-duplicated.
    """
    cols = records.columns
    keyed = records.filter(F.col("key").isNotNull())
    newest = keyed.groupBy("topic", "key").agg(
        F.max_by(F.struct(*cols), F.struct("partition", "offset")).alias("r")).select("r.*")
    kept = newest.filter(F.col("value").isNotNull())
    return kept.unionByName(records.filter(F.col("key").isNull()).distinct()).select(*cols)


def tombstones(records: DataFrame, catalog: SchemaCatalog) -> DataFrame:
    """Tombstones with their key bytes and the id decoded from the key."""
    _, tomb = skip_tombstones(records)
    return decode_key_ids(tomb, catalog).withColumnRenamed("key_id", "id")


def delete_without_tombstone(records: DataFrame, catalog: SchemaCatalog) -> DataFrame:
    """Deletes with no later tombstone of the same key in their partition, and
    tombstones with no earlier delete of that key."""
    heads = decode_heads(records.filter(F.col("value").isNotNull())
                         .select("topic", "partition", "offset", "key", "value"), catalog)
    # ``records`` may repeat positions; only the small columns kept are de-duplicated.
    deletes = decodable(heads).filter(F.col("data.op") == "d") \
        .select("topic", "partition", "key", "offset").distinct()
    tombs = records.filter(F.col("value").isNull()).select("topic", "partition", "key", "offset").distinct()
    k = ["topic", "partition", "key"]
    last_tomb = tombs.groupBy(*k).agg(F.max("offset").alias("last_tomb"))
    first_del = deletes.groupBy(*k).agg(F.min("offset").alias("first_del"))
    bad_del = deletes.join(last_tomb, k, "left") \
        .filter(F.col("last_tomb").isNull() | (F.col("last_tomb") <= F.col("offset"))) \
        .select("topic", "partition", "offset", F.lit("delete_without_tombstone").alias("problem"))
    bad_tomb = tombs.join(first_del, k, "left") \
        .filter(F.col("first_del").isNull() | (F.col("first_del") >= F.col("offset"))) \
        .select("topic", "partition", "offset", F.lit("tombstone_without_delete").alias("problem"))
    return bad_del.unionByName(bad_tomb)


def schema_version_usage(records: DataFrame, schemas: DataFrame) -> DataFrame:
    """Records per topic and frame schema id (NULL for unreadable frames), with
    that id's registered version.  ``records`` may repeat positions."""
    ids = records.filter(F.col("value").isNotNull()) \
        .select("topic", "partition", "offset", frame_schema_id("value").alias("schema_id")).distinct()
    counts = ids.groupBy("topic", "schema_id").agg(F.count(F.lit(1)).alias("records"))
    versions = schemas.select("schema_id", "version")
    return counts.join(versions, "schema_id", "left").select("topic", "schema_id", "version", "records")


def _kind(decoded: DataFrame) -> Column:
    return F.when(F.col("tombstone"), F.lit("tombstone")) \
        .when(F.col("reason").isNull(), F.col("data.op")).otherwise(F.lit("undecodable"))


def change_counts_by_op(records: DataFrame, catalog: SchemaCatalog) -> DataFrame:
    """Records per topic, UTC day and kind (op, tombstone or undecodable).
    ``records`` may repeat positions."""
    heads = decode_heads(records.select("topic", "partition", "offset", "value", "timestamp"), catalog)
    kinds = heads.select("topic", "partition", "offset", utc_date("timestamp").alias("day"),
                         _kind(heads).alias("kind")).distinct()
    return kinds.groupBy("topic", "day", "kind").agg(F.count(F.lit(1)).alias("records"))


def _lagged(records: DataFrame, catalog: SchemaCatalog) -> DataFrame:
    """Decodable records with capture time and delivery delay, one row per position."""
    heads = decode_heads(records.select("topic", "partition", "offset", "value", "timestamp"), catalog)
    return decodable(heads).select(
        "topic", "partition", "offset", "timestamp", F.col("data.ts_ms").alias("ts_ms"),
        (F.unix_millis("timestamp") - F.col("data.ts_ms")).alias("lag_ms")).distinct()


def hourly_change_counts(records: DataFrame, catalog: SchemaCatalog, late_ms: int = 600_000) -> DataFrame:
    """Decodable events per topic and hour of their capture time, with how many arrived late."""
    ev = _lagged(records, catalog).filter(F.col("ts_ms").isNotNull())
    return ev.groupBy("topic", utc_hour(F.timestamp_millis("ts_ms")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum((F.col("lag_ms") > late_ms).cast("bigint")).alias("late"))


def late_records(records: DataFrame, catalog: SchemaCatalog, threshold_ms: int = 600_000) -> DataFrame:
    """Records delivered more than ``threshold_ms`` after their capture time."""
    return _lagged(records, catalog).filter(F.col("lag_ms") > threshold_ms).select(
        "topic", "partition", "offset", F.timestamp_millis("ts_ms").alias("event_time"), "lag_ms")


def capture_lags(records: DataFrame, catalog: SchemaCatalog) -> DataFrame:
    """(topic, lag_ms) for every decodable change record with a capture time."""
    return _lagged(records, catalog).filter(F.col("lag_ms").isNotNull()).select("topic", "lag_ms")


def capture_lags_by_position(records: DataFrame, catalog: SchemaCatalog) -> DataFrame:
    """(topic, partition, hour_start, lag_ms) for every decodable change record with a capture time."""
    return _lagged(records, catalog).filter(F.col("lag_ms").isNotNull()).select(
        "topic", "partition", utc_hour(F.timestamp_millis("ts_ms")).alias("hour_start"), "lag_ms")


def hot_keys(records: DataFrame, catalog: SchemaCatalog, k: int = 10, spread: int = 64) -> DataFrame:
    """The ``k`` ids with most records per topic (ties to the smaller id).

    Counts are taken per key bytes first (partial aggregation), only distinct
    keys are decoded, and the top ``k`` is found per hash slice of the ids
    before the final per-topic ranking, which then sees at most
    ``spread * k`` rows per topic.
    """
    per_key = records.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    ids = decode_key_ids(per_key, catalog).groupBy("topic", F.col("key_id").alias("id")) \
        .agg(F.sum("records").alias("records"))
    order = [F.col("records").desc(), F.col("id").asc_nulls_last()]
    sliced = ids.withColumn("__slice", F.pmod(F.xxhash64("id"), F.lit(spread)))
    local = sliced.withColumn("__r", F.row_number().over(Window.partitionBy("topic", "__slice").orderBy(*order))) \
        .filter(F.col("__r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("topic").orderBy(*order))) \
        .filter(F.col("rank") <= k)
    totals = records.groupBy("topic").agg(F.count(F.lit(1)).alias("total"))
    return ranked.join(totals, "topic").select(
        "topic", F.col("rank").cast("int"), "id", "records",
        (F.col("records") / F.col("total")).cast("double").alias("share"))


def heartbeat_gaps(records: DataFrame, catalog: SchemaCatalog, topic: str, max_gap_ms: int = 3_600_000) -> DataFrame:
    """Stretches between consecutive distinct heartbeat times longer than ``max_gap_ms``."""
    decoded = decode_latest(records.select("topic", "partition", "offset", "value"), catalog, topic)
    beats = decodable(decoded).select(F.timestamp_millis(F.col("data.ts_ms")).alias("beat")) \
        .filter(F.col("beat").isNotNull()).distinct()
    paired = with_previous(beats, keys=[], order=["beat"], bucket=F.date_trunc("day", "beat"), cols=["beat"])
    gap = F.unix_millis("beat") - F.unix_millis("prev_beat")
    return paired.filter(gap > max_gap_ms).select(
        F.col("prev_beat").alias("gap_start"), F.col("beat").alias("gap_end"), gap.alias("gap_ms"))


def rank_of(q: float, n: Column) -> Column:
    """Nearest rank of quantile ``q`` among ``n`` values (1-based), exact."""
    return F.greatest(F.ceil(F.lit(Decimal(str(q))) * n), F.lit(1)).cast("bigint")
