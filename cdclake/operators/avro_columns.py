"""Reading many Avro datums of one schema at once, field by field.

``Datums`` keeps a position in each of many byte ranges of one buffer.  Reading a
value moves all positions past it and returns a whole Arrow column, so the work
per record is done in numpy and Arrow, and Python only walks the schema.  A datum
that breaks the rules is marked with its first error and read as blanks from
there on; the others are not affected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_type

from cdclake.sources.catalog import UnsupportedSchema, nullable_inner, spark_type, type_name

#: What can be wrong with a datum; 0 stands for nothing.
ERRORS = ("", "the value ends early", "integer longer than 10 bytes", "integer out of range", "length runs past the end of the value",
          "text is not UTF-8", "invalid boolean byte", "union index out of range", "bytes left after the datum")
ENDS_EARLY, LONG_INTEGER, LARGE_INTEGER, BAD_LENGTH, NOT_TEXT, BAD_BOOLEAN, BAD_UNION, BYTES_LEFT = range(1, len(ERRORS))
#: Zero bytes that must follow the data, so that reads past the last datum stay inside it.
PADDING = 16


class Datums:
    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.pos, self.end = data, starts.astype(np.int64), ends.astype(np.int64)
        self.errors = np.zeros(len(starts), np.int8)

    def column(self, writer, reader) -> pa.Array:
        """All datums, written with the schema ``writer``, in the shape of ``reader`` (parsed schemas).

        Fields are matched by name: those the reader lacks are passed over, those the writer lacks take their defaults.
        """
        rows = np.arange(len(self.pos))
        values = self._read(writer, reader, rows)
        self._fail(rows, self.pos != self.end, BYTES_LEFT)
        return values

    def _fail(self, rows: np.ndarray, wrong: np.ndarray, error: int) -> None:
        bad = rows[wrong]
        self.errors[bad] = np.where(self.errors[bad] == 0, error, self.errors[bad])
        self.pos[bad] = self.end[bad]

    def _longs(self, rows: np.ndarray) -> np.ndarray:
        pos, value, more = self.pos[rows], np.zeros(len(rows), np.uint64), np.arange(len(rows))
        for shift in range(0, 70, 7):
            byte = self.data[pos[more]]
            value[more] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            pos[more] += 1
            more = more[byte >= 0x80]
            if not len(more):
                break
        self.pos[rows] = pos
        self._fail(rows, pos > self.end[rows], ENDS_EARLY)
        self._fail(rows[more], np.ones(len(more), bool), LONG_INTEGER)
        return (value >> np.uint64(1)).view(np.int64) ^ -(value & np.uint64(1)).view(np.int64)

    def _fixed(self, rows: np.ndarray, kind: str) -> np.ndarray:
        width = np.dtype(kind).itemsize
        pos = self.pos[rows]
        self.pos[rows] += width
        self._fail(rows, pos + width > self.end[rows], ENDS_EARLY)
        return np.ascontiguousarray(self.data[pos[:, None] + np.arange(width)]).view(kind)[:, 0]

    def _sized(self, rows: np.ndarray) -> pa.Array:
        sizes = self._longs(rows)
        starts = self.pos[rows]
        wrong = (sizes < 0) | (sizes > self.end[rows] - starts)
        sizes[wrong] = 0
        self.pos[rows] += sizes
        self._fail(rows, wrong, BAD_LENGTH)
        offsets = np.zeros(len(rows) + 1, np.int32)
        np.cumsum(sizes, out=offsets[1:])
        body = self.data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(body)])

    def _primitive(self, kind: str, rows: np.ndarray) -> pa.Array:
        if kind in ("int", "long"):
            values = self._longs(rows)
            if kind == "int":
                wrong = values != values.astype(np.int32)
                self._fail(rows, wrong, LARGE_INTEGER)
                values = np.where(wrong, 0, values).astype(np.int32)
            return pa.array(values)
        if kind in ("float", "double"):
            return pa.array(self._fixed(rows, "<f4" if kind == "float" else "<f8"))
        if kind == "boolean":
            values = self._fixed(rows, "u1")
            self._fail(rows, values > 1, BAD_BOOLEAN)
            return pa.array(values == 1)
        values = self._sized(rows)
        if kind == "bytes":
            return values
        wrong = not_text(values)
        if wrong.any():
            self._fail(rows, wrong, NOT_TEXT)
            values = pc.if_else(pa.array(wrong), pa.scalar(b""), values)
        return values.cast(pa.string())

    def _read(self, writer, reader, rows: np.ndarray) -> pa.Array | None:
        """The next value of ``rows`` in the shape of ``reader``; None if that is None."""
        kind, wanted = type_name(writer), None if reader is None else nullable_inner(reader) or reader
        if kind == "union":
            return self._union(writer["branches"], wanted, rows)
        if kind == "null":
            return None if wanted is None else pa.nulls(len(rows), arrow_type(wanted))
        if wanted is not None and (kind == "record") != (type_name(wanted) == "record"):
            raise UnsupportedSchema(f"a {kind} cannot be read as a {type_name(wanted)}")
        if kind != "record":
            values = self._primitive(kind, rows)
            return None if wanted is None else values.cast(arrow_type(wanted))
        fields = {} if wanted is None else {f["name"]: f for f in wanted["fields"]}
        values = {f["name"]: self._read(f["type"], fields[f["name"]]["type"] if f["name"] in fields else None, rows) for f in writer["fields"]}
        if wanted is None:
            return None
        for name in fields.keys() - values.keys():
            if "default" not in fields[name]:
                raise UnsupportedSchema(f"reader field {name!r} has no writer field and no default")
            values[name] = pa.repeat(pa.scalar(fields[name]["default"], arrow_type(fields[name]["type"])), len(rows))
        if not fields:
            return pa.array([{}] * len(rows), pa.struct([]))
        return pa.StructArray.from_arrays([values[name] for name in fields], fields=list(arrow_type(wanted)))

    def _union(self, branches: list, wanted, rows: np.ndarray) -> pa.Array | None:
        branch = self._longs(rows)
        self._fail(rows, (branch < 0) | (branch >= len(branches)), BAD_UNION)
        place, parts, filled = np.zeros(len(rows), np.int64), [], 0
        given = np.zeros(len(rows), bool)
        for k, writer in enumerate(branches):
            own = np.flatnonzero(branch == k)
            if writer != "null" and len(own):
                parts.append(self._read(writer, wanted, rows[own]))
                place[own], given[own] = np.arange(filled, filled + len(own)), True
                filled += len(own)
        if wanted is None:
            return None
        if not parts:
            return pa.nulls(len(rows), arrow_type(wanted))
        return (parts[0] if len(parts) == 1 else pa.concat_arrays(parts)).take(pa.array(place, mask=~given))


def arrow_type(node) -> pa.DataType:
    return to_arrow_type(spark_type(node))


def not_text(values: pa.Array) -> np.ndarray:
    """Which binary values are not UTF-8, found by halving: all at once if none is."""
    try:
        values.cast(pa.string())
        return np.zeros(len(values), bool)
    except pa.ArrowInvalid:
        half = len(values) // 2
        return np.concatenate([not_text(values[:half]), not_text(values[half:])]) if half else np.ones(1, bool)
