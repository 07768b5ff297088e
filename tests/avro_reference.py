"""A plain, schema-walking Avro reader used as an independent reference in tests."""

from __future__ import annotations

import struct

from cdclake.sources.catalog import type_name


class ReferenceDecodeError(ValueError):
    pass


def _read_long(buf: bytes, pos: int):
    b = buf[pos]
    pos += 1
    n = b & 0x7F
    shift = 7
    while b & 0x80:
        if shift > 63:
            raise ReferenceDecodeError("varint longer than 10 bytes")
        b = buf[pos]
        pos += 1
        n |= (b & 0x7F) << shift
        shift += 7
    return (n >> 1) ^ -(n & 1), pos


def _read_null(buf, pos):
    return None, pos


def _read_boolean(buf, pos):
    v = buf[pos]
    if v > 1:
        raise ReferenceDecodeError(f"invalid boolean byte {v}")
    return v == 1, pos + 1


def _read_float(buf, pos):
    return struct.unpack_from("<f", buf, pos)[0], pos + 4


def _read_double(buf, pos):
    return struct.unpack_from("<d", buf, pos)[0], pos + 8


def _read_bytes(buf, pos):
    n, pos = _read_long(buf, pos)
    end = pos + n
    if n < 0 or end > len(buf):
        raise ReferenceDecodeError("length runs past the end of the value")
    return bytes(buf[pos:end]), end


def _read_string(buf, pos):
    n, pos = _read_long(buf, pos)
    end = pos + n
    if n < 0 or end > len(buf):
        raise ReferenceDecodeError("length runs past the end of the value")
    return bytes(buf[pos:end]).decode("utf-8"), end


_PRIMITIVE_READERS = {
    "null": _read_null, "boolean": _read_boolean, "int": _read_long, "long": _read_long,
    "float": _read_float, "double": _read_double, "bytes": _read_bytes, "string": _read_string,
}


def compile_reader(node):
    """A function ``(buf, pos) -> (value, pos)`` reading one datum of ``node``."""
    kind = type_name(node)
    if kind in _PRIMITIVE_READERS:
        return _PRIMITIVE_READERS[kind]
    if kind == "record":
        fields = [(f["name"], compile_reader(f["type"])) for f in node["fields"]]

        def read_record(buf, pos):
            out = {}
            for name, read in fields:
                out[name], pos = read(buf, pos)
            return out, pos
        return read_record
    if kind == "union":
        branches = [compile_reader(b) for b in node["branches"]]
        count = len(branches)

        def read_union(buf, pos):
            index, pos = _read_long(buf, pos)
            if index < 0 or index >= count:
                raise ReferenceDecodeError(f"union index {index} out of range")
            return branches[index](buf, pos)
        return read_union
    raise ReferenceDecodeError(f"cannot read {kind!r}")


def _record_branches(node):
    if type_name(node) == "record":
        return [node]
    if type_name(node) == "union":
        return [b for b in node["branches"] if type_name(b) == "record"]
    return []


def compile_resolver(writer, reader):
    """A function mapping a value decoded with ``writer`` to the shape of ``reader``.

    Records are matched field by field on names; a reader field missing from the
    writer takes its default and fails resolution when it has none.
    """
    w_recs, r_recs = _record_branches(writer), _record_branches(reader)
    if not r_recs:
        return None
    if not w_recs:
        raise ReferenceDecodeError("writer has no record where the reader expects one")
    w_rec, r_rec = w_recs[0], r_recs[0]
    w_fields = {f["name"]: f for f in w_rec["fields"]}
    plan = []
    for f in r_rec["fields"]:
        name = f["name"]
        if name in w_fields:
            plan.append((name, True, compile_resolver(w_fields[name]["type"], f["type"])))
        elif "default" in f:
            plan.append((name, False, f["default"]))
        else:
            raise ReferenceDecodeError(f"reader field {name!r} has no writer field and no default")

    def resolve(value):
        if value is None:
            return None
        out = {}
        for name, from_writer, how in plan:
            if from_writer:
                v = value[name]
                out[name] = how(v) if how is not None and v is not None else v
            else:
                out[name] = how
        return out
    return resolve


def decode_datum(payload: bytes, reader_fn):
    """Decode exactly one datum; trailing bytes make the value invalid."""
    try:
        value, pos = reader_fn(payload, 0)
    except (IndexError, struct.error, UnicodeDecodeError, ReferenceDecodeError) as exc:
        raise ReferenceDecodeError(f"{type(exc).__name__}: {exc}") from None
    if pos != len(payload):
        raise ReferenceDecodeError(f"{len(payload) - pos} bytes left after the datum")
    return value


def frame_schema_id(value: bytes | None):
    """Schema id named by a frame, or None when the value is too short or not framed."""
    if value is None or len(value) < 5 or value[0] != 0:
        return None
    return int.from_bytes(value[1:5], "big", signed=True)


def check_frame(value: bytes, subject: str, registered: dict):
    """(reason, schema id) for a framed value; reason is None when the frame is usable."""
    if len(value) < 5:
        return "short", None
    if value[0] != 0:
        return "magic", None
    sid = int.from_bytes(value[1:5], "big", signed=True)
    if (subject, sid) not in registered:
        return "unknown_schema", sid
    return None, sid


