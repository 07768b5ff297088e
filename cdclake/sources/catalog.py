"""The schema catalog: Avro schemas registered per subject and version.

A subject is ``<topic>-key`` or ``<topic>-value``; every framed record names the
id of the schema it was written with.  The catalog is metadata (a handful of rows
per topic), read once per job the way a registry client fetches schemas at start
up, and its size is checked before it is brought to the driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# More registered schemas than this means the table is not a schema catalog.
MAX_CATALOG_ROWS = 100_000

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")


class UnsupportedSchema(ValueError):
    """The schema uses an Avro construct this library does not handle."""


def parse_schema(schema: str | dict | list) -> dict | str:
    """Parse Avro schema JSON into a tree with named references expanded.

    Supported: primitives, records and unions.  Records keep their short name
    and full name; every field keeps its default when it has one.
    """
    if isinstance(schema, str) and schema.strip()[:1] in ("{", "[", '"'):
        schema = json.loads(schema)
    names: dict[str, dict] = {}

    def walk(node, namespace):
        if isinstance(node, str):
            if node in PRIMITIVES:
                return node
            full = node if "." in node else (f"{namespace}.{node}" if namespace else node)
            if full in names:
                return names[full]
            if node in names:
                return names[node]
            raise UnsupportedSchema(f"unknown type name {node!r}")
        if isinstance(node, list):
            return {"type": "union", "branches": [walk(b, namespace) for b in node]}
        kind = node.get("type")
        if kind in PRIMITIVES:
            return kind
        if kind == "record":
            name = node["name"]
            ns = node.get("namespace", namespace if "." not in name else name.rsplit(".", 1)[0])
            short = name.rsplit(".", 1)[-1]
            full = f"{ns}.{short}" if ns else short
            rec = {"type": "record", "name": short, "fullname": full, "fields": []}
            names[full] = rec
            names.setdefault(short, rec)
            for f in node["fields"]:
                entry = {"name": f["name"], "type": walk(f["type"], ns)}
                if "default" in f:
                    entry["default"] = f["default"]
                rec["fields"].append(entry)
            return rec
        if isinstance(kind, (dict, list)):
            return walk(kind, namespace)
        raise UnsupportedSchema(f"Avro type {kind!r} is not supported")

    return walk(schema, None)


def as_tree(schema):
    """A parsed tree for schema JSON, a schema dict, or an already parsed tree."""
    if isinstance(schema, dict) and ("fullname" in schema or "branches" in schema):
        return schema
    return parse_schema(schema)


def type_name(node) -> str:
    return node if isinstance(node, str) else node["type"]


def nullable_inner(node):
    """For a union of null and one other type, that type; otherwise None."""
    if type_name(node) != "union":
        return None
    others = [b for b in node["branches"] if b != "null"]
    if len(others) == 1 and len(node["branches"]) == 2:
        return others[0]
    return None


_SPARK_PRIMITIVES = {
    "boolean": T.BooleanType(), "int": T.IntegerType(), "long": T.LongType(),
    "float": T.FloatType(), "double": T.DoubleType(), "bytes": T.BinaryType(),
    "string": T.StringType(), "null": T.NullType(),
}


def spark_type(node) -> T.DataType:
    """The Spark type a decoded value of this schema is carried in."""
    kind = type_name(node)
    if kind in _SPARK_PRIMITIVES:
        return _SPARK_PRIMITIVES[kind]
    if kind == "record":
        return T.StructType([T.StructField(f["name"], spark_type(f["type"]), True) for f in node["fields"]])
    if kind == "union":
        inner = nullable_inner(node)
        if inner is not None:
            return spark_type(inner)
        if node["branches"] == ["null"]:
            return T.NullType()
    raise UnsupportedSchema(f"no Spark type for {kind!r}")


@dataclass
class SchemaCatalog:
    """Registered schemas keyed by id, with their subject and version."""

    rows: list[tuple[int, str, int, str]]
    _by_id: dict = field(init=False, repr=False)

    def __post_init__(self):
        self._by_id = {int(r[0]): (r[1], int(r[2]), r[3]) for r in self.rows}

    @classmethod
    def from_table(cls, df: DataFrame, max_rows: int = MAX_CATALOG_ROWS) -> "SchemaCatalog":
        """Read a ``(schema_id, subject, version, schema_json)`` table, checking its size."""
        small = df.select("schema_id", "subject", "version", "schema_json").limit(max_rows + 1).collect()
        if len(small) > max_rows:
            raise ValueError(f"schema catalog has more than {max_rows} rows")
        return cls([(r[0], r[1], r[2], r[3]) for r in small])

    def schema_json(self, schema_id: int) -> str | None:
        entry = self._by_id.get(schema_id)
        return entry[2] if entry else None

    def subject_of(self, schema_id: int) -> str | None:
        entry = self._by_id.get(schema_id)
        return entry[0] if entry else None

    def version_of(self, schema_id: int) -> int | None:
        entry = self._by_id.get(schema_id)
        return entry[1] if entry else None

    def registered(self) -> dict[tuple[str, int], str]:
        """Map of (subject, schema id) to schema JSON."""
        return {(s, i): j for i, (s, _, j) in self._by_id.items()}

    def versions(self, subject: str) -> list[tuple[int, int, str]]:
        """(version, schema id, schema JSON) of a subject, oldest first."""
        return sorted((v, i, j) for i, (s, v, j) in self._by_id.items() if s == subject)

    def latest(self, subject: str) -> tuple[int, int, str]:
        """(version, schema id, schema JSON) of the subject's highest version."""
        found = self.versions(subject)
        if not found:
            raise KeyError(f"no schema registered for subject {subject!r}")
        return found[-1]

    def version(self, subject: str, version: int) -> tuple[int, int, str]:
        for v, i, j in self.versions(subject):
            if v == version:
                return v, i, j
        raise KeyError(f"subject {subject!r} has no version {version}")
