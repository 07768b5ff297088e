"""Decoding framed Avro values inside Spark tasks.

A framed value is byte 0x00, a 4-byte big-endian schema id, then one Avro binary
datum written with that schema.  Spark's own Avro functions are a separate
package, so payloads are decoded by ``mapInArrow``: the rows of an Arrow batch are
grouped by their writer schema, and each group is read column by column
(``avro_columns``).  Records, unions and primitive types are read.

Each value is read with its writer schema (the id in its frame, which must be
registered under ``<topic><suffix>``) and then mapped by field name into a reader
schema: fields the reader lacks are dropped, reader fields the writer lacks take
their defaults.  Undecodable values are reported, never silently dropped.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdclake.operators.avro_columns import ERRORS, PADDING, Datums, arrow_type
from cdclake.sources.catalog import SchemaCatalog, UnsupportedSchema, parse_schema, spark_type

# Reasons an undecodable value is rejected, in the order they are checked.
REASONS = ("short", "magic", "unknown_schema", "bad_payload")


class Frames:
    """The framed values of one Arrow batch: where they lie, their schema ids, and what is wrong with them."""

    def __init__(self, values: pa.Array, topics: pa.Array):
        values = values.cast(pa.large_binary())
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64)[values.offset:values.offset + len(values) + 1]
        body = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
        self.data = np.concatenate([body, np.zeros(PADDING, np.uint8)])
        self.starts, self.ends = bounds[:-1] - bounds[0], bounds[1:] - bounds[0]
        self.given = values.is_valid().to_numpy(zero_copy_only=False)
        self.reason = np.full(len(values), -1)
        self.error, self.messages = np.full(len(values), -1), []
        sizes, first = self.ends - self.starts, self.data[self.starts]
        self.fail(self.given & (sizes < 5), "short", "value shorter than the 5-byte frame")
        self.fail(self.given & (sizes >= 5) & (first != 0), "magic", "first byte is not 0x00")
        self.framed = self.given & (self.reason < 0)
        id_bytes = self.data[self.starts[:, None] + np.arange(1, 5)]
        self.schema_ids = np.ascontiguousarray(id_bytes).view(">i4")[:, 0].astype(np.int64)
        self.topics = topics.dictionary_encode()

    def fail(self, rows: np.ndarray, reason: str, message: str) -> None:
        """Mark rows (a mask or indices) as undecodable."""
        self.reason[rows], self.error[rows] = REASONS.index(reason), len(self.messages)
        self.messages.append(message)

    def by_schema(self) -> Iterator[tuple[str | None, int, np.ndarray]]:
        """Topic, schema id and rows of each group of equally written values."""
        rows = np.flatnonzero(self.framed)
        codes = self.topics.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        keys = (codes[rows] << 32) + self.schema_ids[rows]
        while len(rows):  # once per group, and there are few
            schema_id, own = int(self.schema_ids[rows[0]]), keys == keys[0]
            yield self.topics.dictionary[codes[rows[0]]].as_py() if codes[rows[0]] >= 0 else None, schema_id, rows[own]
            rows, keys = rows[~own], keys[~own]

    def status(self) -> list[pa.Array]:
        """The columns ``schema_id``, ``reason`` and ``error``."""
        pick = lambda texts, at: pa.array(texts, pa.string()).take(pa.array(at, mask=at < 0))
        return [pa.array(self.schema_ids.astype(np.int32), mask=~self.framed), pick(list(REASONS), self.reason), pick(self.messages, self.error)]


class Shape:
    """One output column: values read so far in the shape of ``reader``, each with its row."""

    def __init__(self, reader):
        self.reader, self.parts, self.rows = reader, [], []

    def take(self, n: int) -> pa.Array:
        """The column over all ``n`` rows, NULL where none was read; starts anew."""
        if not self.parts:
            return pa.nulls(n, arrow_type(self.reader))
        rows, place = np.concatenate(self.rows), np.full(n, -1)
        place[rows[rows >= 0]] = np.flatnonzero(rows >= 0)
        column = pa.concat_arrays(self.parts).take(pa.array(place, mask=place < 0))
        self.parts, self.rows = [], []
        return column


def decode_frames(df: DataFrame, catalog: SchemaCatalog, *, column: str = "value",
                  topic_col: str = "topic", suffix: str = "-value",
                  reader: str | dict | None = None, as_json: bool = False,
                  data_col: str = "data", keep_column: bool | None = None) -> DataFrame:
    """Decode the framed Avro in ``column`` of every row.

    Adds ``schema_id`` (int, from the frame), ``reason`` (one of ``REASONS`` or
    NULL) and ``error`` (a message or NULL).  With ``reader`` (schema JSON or a
    parsed tree) a struct column ``data_col`` holds the value mapped into it; with
    ``as_json`` a ``payload`` column holds the value as JSON text under its writer
    schema.  A NULL value (tombstone) gives NULL everywhere.  Runs unchanged on
    streaming DataFrames.

    Decoding ``value`` adds a ``tombstone`` flag and, unless ``keep_column``,
    leaves the value bytes out of the result so they do not travel back from
    Python; other decoded columns are kept by default.
    """
    if keep_column is None:
        keep_column = column != "value"
    registered = {key: text for key, text in catalog.registered().items() if key[0].endswith(suffix)}
    writers = {key: tree for key, text in registered.items() if (tree := readable_schema(text)) is not None}
    if isinstance(reader, (dict, list)):
        reader = json.dumps(reader)
    # the columns to read: the reader's, and for JSON one for every different writer schema
    readers = {data_col: parse_schema(reader)} if reader else {}
    written = {f"__payload{k}": json.loads(text) for k, text in enumerate(sorted({json.dumps(w) for w in writers.values()}))} if as_json else {}
    status = [T.StructField("tombstone", T.BooleanType(), False)] if column == "value" else []
    status += [T.StructField("schema_id", T.IntegerType()), T.StructField("reason", T.StringType()), T.StructField("error", T.StringType())]
    kept = [f for f in df.schema.fields if keep_column or f.name != column]
    out_schema = T.StructType(kept + status + [T.StructField(name, spark_type(tree)) for name, tree in (readers | written).items()])
    value_at, topic_at = df.columns.index(column), df.columns.index(topic_col)
    kept_at = [i for i, name in enumerate(df.columns) if keep_column or name != column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = {name: Shape(tree) for name, tree in (readers | written).items()}
        for batch in batches:
            frames = Frames(batch.column(value_at), batch.column(topic_at))
            for topic, schema_id, rows in frames.by_schema():
                writer = writers.get((f"{topic}{suffix}", schema_id))
                if writer is None:
                    lacks = "readable" if (f"{topic}{suffix}", schema_id) in registered else "registered"
                    frames.fail(rows, "unknown_schema", f"schema id {schema_id} is not {lacks} for {topic}{suffix}")
                    continue
                # without a column to read, values are still read to check them
                for shape in [s for name, s in shapes.items() if name in readers or s.reader == writer] or [Shape(writer)]:
                    datums = Datums(frames.data, frames.starts[rows] + 5, frames.ends[rows])
                    shape.parts.append(datums.column(writer, shape.reader))
                    shape.rows.append(np.where(datums.errors == 0, rows, -1))
                for error in np.unique(datums.errors[datums.errors > 0]):
                    frames.fail(rows[datums.errors == error], "bad_payload", f"payload does not match schema {schema_id}: {ERRORS[error]}")
            flags = [pa.array(~frames.given)] if column == "value" else []
            arrays = [batch.column(i) for i in kept_at] + flags + frames.status() + [s.take(batch.num_rows) for s in shapes.values()]
            yield pa.RecordBatch.from_arrays(arrays, names=out_schema.names)

    decoded = df.mapInArrow(run, out_schema)
    if not as_json:
        return decoded
    return decoded.withColumn("payload", F.coalesce(F.lit(None).cast("string"), *[_json(c, tree) for c, tree in written.items()])).drop(*written)


def readable_schema(text: str):
    """The parsed schema, or None if it has a type that is not read here."""
    try:
        tree = parse_schema(text)
        spark_type(tree)
        return tree
    except UnsupportedSchema:
        return None


def _json(column: str, tree) -> Column:
    """A value as JSON text, NULL fields included."""
    with_nulls = {"ignoreNullFields": "false"}
    if isinstance(spark_type(tree), T.StructType):
        return F.to_json(column, with_nulls)
    wrapped = F.to_json(F.struct(F.col(column).alias("v")), with_nulls)  # only structs can be written: {"v":...}
    return F.when(F.col(column).isNotNull(), F.substring(wrapped, F.lit(6), F.length(wrapped) - 6))
