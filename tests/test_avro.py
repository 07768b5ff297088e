"""Avro framing, encoding and decoding against independent byte vectors."""

from __future__ import annotations

import json
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from avro_reference import ReferenceDecodeError, compile_reader, decode_datum
from cdclake.operators.avro_columns import (BAD_BOOLEAN, BAD_LENGTH, BAD_UNION, BYTES_LEFT, ENDS_EARLY, LARGE_INTEGER, LONG_INTEGER, NOT_TEXT,
                                            PADDING, Datums)
from cdclake.operators.avro_decode import decode_frames
from cdclake.sources.catalog import SchemaCatalog, parse_schema, type_name

# A trimmed product envelope (no source block); its byte vectors below were
# produced by the Java Avro library 1.12.1.
ENVELOPE_V1 = {"type": "record", "name": "Envelope", "fields": [
    {"name": "before", "default": None, "type": ["null", {"type": "record", "name": "Value", "fields": [
        {"name": "id", "type": "int"},
        {"name": "name", "type": "string"},
        {"name": "price", "type": ["null", "string"], "default": None},
        {"name": "category", "type": ["null", "string"], "default": None}]}]},
    {"name": "after", "type": ["null", "Value"], "default": None},
    {"name": "op", "type": "string"},
    {"name": "ts_ms", "type": ["null", "long"], "default": None}]}
ENVELOPE_V2 = json.loads(json.dumps(ENVELOPE_V1))
ENVELOPE_V2["fields"][0]["type"][1]["fields"].append({"name": "sku", "type": ["null", "string"], "default": None})

INSERT_PAYLOAD = "0002020650656e0208392e3939020c4f666669636502630280d08fa59863"
DELETE_PAYLOAD = "020200000000026400"
SNAPSHOT_V2_PAYLOAD = "0002d80410c5bbc3b3c582c48700020641727402045a31027200"

TOPIC = "shop.products"


def catalog():
    return SchemaCatalog([(1, f"{TOPIC}-value", 1, json.dumps(ENVELOPE_V1)),
                          (2, f"{TOPIC}-value", 2, json.dumps(ENVELOPE_V2))])


def test_decoder_reads_java_vectors():
    v1, v2 = compile_reader(parse_schema(ENVELOPE_V1)), compile_reader(parse_schema(ENVELOPE_V2))
    insert = decode_datum(bytes.fromhex(INSERT_PAYLOAD), v1)
    assert insert["after"] == {"id": 1, "name": "Pen", "price": "9.99", "category": "Office"}
    assert insert["ts_ms"] == 1704067200000
    snap = decode_datum(bytes.fromhex(SNAPSHOT_V2_PAYLOAD), v2)
    assert snap["after"] == {"id": 300, "name": "Żółć", "price": None, "category": "Art", "sku": "Z1"}


def test_schema_resolution_both_ways(spark):
    rows = [(f"00{sid:08x}{payload}", n) for n, (sid, payload) in enumerate(
        [(1, INSERT_PAYLOAD), (2, SNAPSHOT_V2_PAYLOAD), (1, DELETE_PAYLOAD)])]
    df = spark.createDataFrame([(bytes.fromhex(h), TOPIC, n) for h, n in rows], "value binary, topic string, n int")
    latest = decode_frames(df, catalog(), reader=json.dumps(ENVELOPE_V2)).orderBy("n").collect()
    assert latest[0].data.after.sku is None and latest[0].data.after.name == "Pen"
    assert latest[1].data.after.sku == "Z1"
    assert latest[2].data.before.id == 1 and latest[2].data.after is None
    oldest = decode_frames(df, catalog(), reader=json.dumps(ENVELOPE_V1)).orderBy("n").collect()
    assert "sku" not in oldest[1].data.after.asDict()


@pytest.mark.parametrize("hex_value,reason", [
    ("01" + "00000001" + INSERT_PAYLOAD, "magic"),
    ("000000", "short"),
    ("00000003e7" + INSERT_PAYLOAD, "unknown_schema"),
    ("0000000001" + INSERT_PAYLOAD[:10], "bad_payload"),
    ("0000000001" + INSERT_PAYLOAD + "00", "bad_payload"),
])
def test_corrupt_values_are_reported(spark, hex_value, reason):
    df = spark.createDataFrame([(bytes.fromhex(hex_value), TOPIC)], "value binary, topic string")
    row = decode_frames(df, catalog(), reader=json.dumps(ENVELOPE_V2), as_json=True).first()
    assert row.reason == reason and row.error and row.payload is None and row.data is None


def test_tombstone_decodes_to_nulls(spark):
    df = spark.createDataFrame([(None, TOPIC)], "value binary, topic string")
    row = decode_frames(df, catalog(), reader=json.dumps(ENVELOPE_V2), as_json=True).first()
    assert row.reason is None and row.error is None and row.data is None and row.schema_id is None


def padded(values):
    """The values in one buffer, and where each starts and ends."""
    ends = np.cumsum([len(v) for v in values], dtype=np.int64)
    data = np.frombuffer(b"".join(values) + bytes(PADDING), np.uint8)
    return Datums(data, ends - [len(v) for v in values], ends)


KINDS = {"null": st.none(), "boolean": st.booleans(), "int": st.integers(-(2 ** 31), 2 ** 31 - 1), "long": st.integers(-(2 ** 63), 2 ** 63 - 1),
         "double": st.floats(allow_nan=False), "string": st.text(max_size=20), "bytes": st.binary(max_size=20)}


def written(node, value):
    """A plain Avro writer; a union's value is (branch, value)."""
    def varint(n):
        n, out = (n << 1) ^ (n >> 63), b""
        while n > 127:
            n, out = n >> 7, out + bytes([n & 127 | 128])
        return out + bytes([n])

    kind = type_name(node)
    if kind == "record":
        return b"".join(written(f["type"], value[f["name"]]) for f in node["fields"])
    if kind == "union":
        return varint(value[0]) + written(node["branches"][value[0]], value[1])
    body = value.encode() if kind == "string" else value
    return {"null": lambda: b"", "boolean": lambda: bytes([value]), "int": lambda: varint(value), "long": lambda: varint(value),
            "double": lambda: struct.pack("<d", value), "string": lambda: varint(len(body)) + body, "bytes": lambda: varint(len(body)) + body}[kind]()


def values_of(node):
    kind = type_name(node)
    if kind == "record":
        return st.fixed_dictionaries({f["name"]: values_of(f["type"]) for f in node["fields"]})
    if kind == "union":
        return st.one_of(*[st.tuples(st.just(k), values_of(b)) for k, b in enumerate(node["branches"])])
    return KINDS[kind]


def plain(node, value):
    """The value as Arrow returns it: branches and empty unions are gone."""
    if type_name(node) == "union":
        return plain(node["branches"][value[0]], value[1])
    return {f["name"]: plain(f["type"], value[f["name"]]) for f in node["fields"]} if type_name(node) == "record" else value


def schemas(depth=2):
    leaf = st.sampled_from(sorted(KINDS.keys() - {"null"}))
    if not depth:
        return leaf
    record = st.lists(st.one_of(leaf, schemas(depth - 1)), min_size=1, max_size=4).map(
        lambda kinds: {"type": "record", "name": "R", "fullname": "R", "fields": [{"name": f"f{i}", "type": k} for i, k in enumerate(kinds)]})
    some = st.one_of(leaf, record)
    return st.one_of(some, some.flatmap(lambda t: st.permutations(["null", t]).map(lambda b: {"type": "union", "branches": b})).filter(
        lambda t: type_name(t["branches"][0]) != "union"))


@settings(max_examples=150, deadline=None)
@given(schemas().flatmap(lambda s: st.tuples(st.just(s), st.lists(values_of(s), min_size=1, max_size=12), st.data())))
def test_columns_of_any_schema(case):
    schema, values, data = case
    encoded = [written(schema, v) for v in values]
    datums = padded(encoded)
    assert datums.column(schema, schema).to_pylist() == [plain(schema, v) for v in values] and not datums.errors.any()
    # the same values, some of them cut off or with a byte too many: only those are reported
    cuts = [data.draw(st.integers(-len(e), 1)) for e in encoded]
    damaged = [e + b"\0" if c > 0 else e[:len(e) + c] for e, c in zip(encoded, cuts)]
    datums = padded(damaged)
    got = datums.column(schema, schema).to_pylist()
    reader = compile_reader(schema)
    for value, bytes_, error, read in zip(values, damaged, datums.errors, got, strict=True):
        try:
            assert read == decode_datum(bytes_, reader) and error == 0
        except ReferenceDecodeError:
            assert error > 0


@pytest.mark.parametrize("schema,value,error", [
    ("string", "02ff", NOT_TEXT), ("boolean", "02", BAD_BOOLEAN), ("int", "8080808010", LARGE_INTEGER), ("string", "01", BAD_LENGTH),
    ("long", "ff" * 10 + "01", LONG_INTEGER), ("bytes", "0a00", BAD_LENGTH), ("double", "00" * 7, ENDS_EARLY), ("long", "0000", BYTES_LEFT),
    ({"type": "union", "branches": ["null", "long"]}, "04", BAD_UNION)])
def test_broken_rules_are_named(schema, value, error):
    good = {"string": "0261", "boolean": "01", "int": "02", "long": "02", "bytes": "0261", "double": "00" * 8}.get(str(schema), "0202")
    datums = padded([bytes.fromhex(v) for v in (good, value, good)])
    datums.column(schema, schema)
    assert datums.errors.tolist() == [0, error, 0]


def test_json_of_several_writers(spark):
    odd = SchemaCatalog([*catalog().rows, (7, "plain-value", 1, '"long"'), (8, "plain-value", 2, '{"type":"array","items":"long"}')])
    rows = [(bytes.fromhex("0000000001" + INSERT_PAYLOAD), TOPIC), (bytes.fromhex("0000000002" + SNAPSHOT_V2_PAYLOAD), TOPIC), (None, TOPIC),
            (bytes.fromhex("000000000754"), "plain"), (bytes.fromhex("0000000008" + "00"), "plain"), (bytes.fromhex("0000000001"), None)]
    got = decode_frames(spark.createDataFrame(rows, "value binary, topic string").coalesce(1), odd, as_json=True).collect()
    v1, v2 = (compile_reader(parse_schema(s)) for s in (ENVELOPE_V1, ENVELOPE_V2))
    assert json.loads(got[0].payload) == decode_datum(bytes.fromhex(INSERT_PAYLOAD), v1)
    assert json.loads(got[1].payload) == decode_datum(bytes.fromhex(SNAPSHOT_V2_PAYLOAD), v2)
    assert [r.payload for r in got[2:]] == [None, "42", None, None]
    assert [r.reason for r in got] == [None] * 4 + ["unknown_schema"] * 2
