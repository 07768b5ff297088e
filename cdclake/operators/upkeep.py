"""Looking after history tables: fewer files, missing or doubled rows, erased people.

Each job rewrites a lake table in one commit, so readers see its old rows or its
new ones, and streams go on from their checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclake.operators.envelopes import decode_key_ids, decode_latest
from cdclake.session import materialize, run_dir
from cdclake.sinks import fs, lake
from cdclake.sources.catalog import SchemaCatalog
from cdclake.sources.tables import POSITION, distinct_records
from cdclake.streaming import ingest

HISTORY_POSITION = ("kafka_partition", "kafka_offset")


def _file_sizes(spark: SparkSession, table: str, names: list[str]) -> list[int]:
    return [size for folder in lake.data_folders(spark, table, names) for size in fs.sizes(spark, f"{folder}/part-*")]


def compact(spark: SparkSession, table: str, target_bytes: int) -> tuple[int, int]:
    """Rewrite a lake table into files of about ``target_bytes``; returns its number of data files before and after.

    Files are joined as they are, without a shuffle.  A table that has no more
    files than it needs stays as it is.
    """
    names = lake.batches(spark, table)
    sizes = _file_sizes(spark, table, names)
    wanted = max(1, round(sum(sizes) / target_bytes))
    if len(sizes) > wanted:
        lake.replace_batches(lake.read_batches(spark, table, names).coalesce(wanted), table, names)
    return len(sizes), len(_file_sizes(spark, table, lake.batches(spark, table)))


def repair_history(spark: SparkSession, path: str, records: DataFrame, catalog: SchemaCatalog, table: ingest.IngestTable) -> DataFrame:
    """Add the rows that a history table lacks for ``records`` and drop surplus copies.

    Returns the mended rows with ``repair``: ``added``, ``deduplicated`` or ``none``.
    Of several copies the one processed first stays.  Only missing records are
    decoded, and a table without faults is not written.
    """
    names = lake.batches(spark, path)
    held = lake.read_batches(spark, path, names)
    columns = held.columns
    kept = held.groupBy(*HISTORY_POSITION).agg(F.count("*").alias("copies"), F.min(F.struct("processed_at", *[c for c in columns if c != "processed_at"])).alias("row"))
    kept = kept.select(*[F.col("row").getField(c).alias(c) for c in columns],
                       F.when(F.col("copies") > 1, "deduplicated").otherwise("none").alias("repair"))
    known = held.select(F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"))
    missing = distinct_records(records.where(F.col("topic") == table.topic).join(known, ["partition", "offset"], "left_anti"))
    added = ingest.history_rows(ingest.enriched_records(missing, catalog, table)).withColumn("repair", F.lit("added"))
    mended = materialize(kept.unionByName(added), f"{run_dir(spark, 'repair')}/{table.name}")
    if not mended.where(F.col("repair") != "none").isEmpty():
        lake.replace_batches(mended.drop("repair"), path, names)
    return mended


def retry_quarantined(spark: SparkSession, path: str, records: DataFrame, catalog: SchemaCatalog, table: ingest.IngestTable) -> DataFrame:
    """Decode the quarantined records of a history table again and append those that now decode.

    Returns each with its history columns and ``state``: ``recovered`` or ``quarantined``
    (then without product, user or purchase columns).  A record is in quarantine while
    the history lacks its position, so the one commit that stores recovered rows also
    takes them out, and a run that was cut off can be repeated.  Run one retry at a time.
    """
    waiting = ingest.quarantined(spark, path).select("partition", "offset")
    again = records.where(F.col("topic") == table.topic).join(waiting, ["partition", "offset"], "left_semi")
    tried = materialize(ingest.enriched_records(distinct_records(again), catalog, table), f"{run_dir(spark, 'retry')}/{table.name}")
    recovered = ingest.history_rows(tried)
    if not recovered.isEmpty():
        lake.append_batch(recovered, path, "retried", len(fs.glob(spark, f"{path}/retried-*/_SUCCESS")))
    lineage = ("kafka_timestamp", "kafka_partition", "kafka_offset")
    return tried.select(*[c if c in lineage else F.when(~F.col(lake.REJECTED), F.col(c)).alias(c) for c in recovered.columns],
                        F.when(F.col(lake.REJECTED), "quarantined").otherwise("recovered").alias("state"))


def records_of_deleted(records: DataFrame, catalog: SchemaCatalog, topic: str) -> DataFrame:
    """Positions of the records that hold data of ids whose last event is a delete.

    A record belongs to an id that its key or a row image names, also if its value
    cannot be decoded.  Decodable deletes and tombstones hold no personal data and
    are left out, and so are ids inserted again after their delete.
    """
    decoded = decode_latest(decode_key_ids(records, catalog), catalog, topic)
    valid, op = ~F.col("tombstone") & F.col("reason").isNull(), F.col("data.op")
    before, after = F.col("data.before.id"), F.col("data.after.id")
    events = materialize(decoded.select(
        *POSITION, F.when(valid, F.when(op == "d", before).otherwise(after)).alias("id"), F.when(valid, op).alias("op"),
        F.col("data.source.lsn").alias("lsn"), (F.col("tombstone") | F.coalesce(valid & (op == "d"), F.lit(False))).alias("bare"),
        F.array_compact(F.array_distinct(F.array("key_id", before, after))).alias("names")), f"{run_dir(records.sparkSession, 'deleted')}/events")
    last = events.where(F.col("op").isNotNull()).groupBy("id").agg(F.max_by("op", F.struct("lsn", "offset", "partition")).alias("last_op"))
    named = events.where(~F.col("bare")).select(*POSITION, F.explode("names").alias("id"))
    return named.join(last.where(F.col("last_op") == "d"), "id").select(*POSITION).distinct()
