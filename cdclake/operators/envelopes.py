"""Change envelopes: decoding change topics and turning them into keyed events.

A change envelope carries ``before`` and ``after`` row images, ``source``
metadata (including the log sequence number ``lsn``), ``op`` (r snapshot,
c insert, u update, d delete) and ``ts_ms``, the capture time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdclake.operators.avro_decode import decode_frames
from cdclake.sources.catalog import SchemaCatalog

# Reader schema with only the envelope fields every change topic shares, so
# records of all topics decode into one column type.
ENVELOPE_HEAD = {
    "type": "record", "name": "Envelope", "fields": [
        {"name": "op", "type": ["null", "string"], "default": None},
        {"name": "ts_ms", "type": ["null", "long"], "default": None},
        {"name": "source", "default": None, "type": ["null", {
            "type": "record", "name": "Source", "fields": [
                {"name": "ts_ms", "type": ["null", "long"], "default": None},
                {"name": "lsn", "type": ["null", "long"], "default": None},
            ]}]},
    ]}

# Reader schema for a record key: the row id.
ID_KEY = {"type": "record", "name": "Key", "fields": [{"name": "id", "type": ["null", "long"], "default": None}]}

ENVELOPE_FIELDS = ("before", "after", "source", "op", "ts_ms", "transaction")


def decode_latest(records: DataFrame, catalog: SchemaCatalog, topic: str) -> DataFrame:
    """Decode one topic's values into the latest version of ``<topic>-value``.

    Adds ``schema_id``, ``reason``, ``error`` and ``data``.
    """
    _, _, latest = catalog.latest(f"{topic}-value")
    return decode_frames(records, catalog, reader=latest)


def decode_heads(records: DataFrame, catalog: SchemaCatalog) -> DataFrame:
    """Decode values of any change topic into the shared envelope head
    (``data.op``, ``data.ts_ms``, ``data.source.ts_ms``, ``data.source.lsn``)."""
    return decode_frames(records, catalog, reader=ENVELOPE_HEAD)


def decode_key_ids(df: DataFrame, catalog: SchemaCatalog, column: str = "key") -> DataFrame:
    """Add ``key_id``: the id in a framed ``{id}`` key, NULL when it does not decode."""
    cols = df.columns
    decoded = decode_frames(df, catalog, column=column, suffix="-key", reader=ID_KEY, data_col="__key")
    return decoded.select(*cols, F.when(F.col("reason").isNull(), F.col("__key.id")).alias("key_id"))


def skip_tombstones(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records with a value, tombstones as topic/partition/offset/key).

    Downstream decoding receives the first; the second reports which keys
    deletes removed.
    """
    values = records.filter(F.col("value").isNotNull())
    tombs = records.filter(F.col("value").isNull()).select("topic", "partition", "offset", "key")
    return values, tombs


def decodable(df: DataFrame) -> DataFrame:
    """Rows whose value decoded (tombstones and undecodable values removed)."""
    return df.filter(~F.col("tombstone") & F.col("reason").isNull())


def flatten(decoded: DataFrame) -> DataFrame:
    """Envelope fields as columns between the record key and the record position.

    Undecodable records are dropped; tombstones keep a row of NULL envelope fields.
    """
    kept = decoded.filter(F.col("tombstone") | F.col("reason").isNull())
    return kept.select(
        F.col("key").alias("message_key"),
        *[F.col("data").getField(f).alias(f) for f in ENVELOPE_FIELDS],
        "topic", "partition", "offset", "timestamp")


def entity_events(decoded: DataFrame) -> DataFrame:
    """Decodable change events with the row id they apply to.

    ``id`` is ``after.id``, or ``before.id`` for a delete.  Events of one id are
    ordered by ``lsn`` then ``offset`` (then ``partition``), kept in ``seq``.
    """
    ev = decodable(decoded)
    return ev.select(
        F.when(F.col("data.op") == "d", F.col("data.before.id")).otherwise(F.col("data.after.id")).alias("id"),
        F.col("data.op").alias("op"),
        F.col("data.ts_ms").alias("ts_ms"),
        F.col("data.source.lsn").alias("lsn"),
        "partition", "offset",
        F.col("data.after").alias("after"),
        F.struct(F.col("data.source.lsn").alias("lsn"), "offset", "partition").alias("seq"))


def last_events(events: DataFrame) -> DataFrame:
    """The deciding (last by ``seq``) event of each id.

    ``max_by`` aggregates partially before the shuffle, so an id with a huge
    number of events never lands whole in one task.
    """
    return events.groupBy("id").agg(F.max_by(F.struct(*[c for c in events.columns if c != "id"]), "seq").alias("e")) \
        .select("id", "e.*")
