"""Insert-only, idempotent loads of CSV lines into keyed tables.

Every line gets one outcome:

* ``rejected`` when its key is NULL (or does not convert) or a cell is invalid
  for its declared type, or when it repeats a new key with different cells;
* ``ignored`` when its key is already in the table, or it repeats the inserted
  line of its key with equal cells;
* ``inserted`` for the first valid line of each new key by (file_name, line_no).

Inserted lines get ids after the table's largest id in
(file_name, line_no) order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdclake.operators.loading import LINE, LoadSpec, convert_cells, invalid_reason, scan_lines
from cdclake.operators.ordered import numbered


def classify(lines: DataFrame, table: DataFrame, spec: LoadSpec) -> DataFrame:
    """Lines with converted values and ``outcome`` / ``reason`` columns."""
    converted = convert_cells(scan_lines(lines, spec.names), spec)
    df = converted.select(*LINE, *spec.names, *[f"v_{c}" for c in spec.names],
                          invalid_reason(spec).alias("invalid_reason"))
    key = f"v_{spec.key}"
    df = df.withColumn("reason", F.when(F.col(key).isNull() & F.col("invalid_reason").isNull(),
                                        F.lit(f"{spec.key}: NULL key")).otherwise(F.col("invalid_reason")))
    # one row per new or known key of the valid lines, so each line is joined once
    firsts = df.filter(F.col("reason").isNull()).groupBy(key).agg(
        F.min(F.struct(*LINE, *[F.col(c) for c in spec.names])).alias("first"))
    stored = table.select(F.col(spec.key).alias("__known")).distinct()
    # the line's key is cast to the stored type, which may be wider
    firsts = firsts.join(stored, F.col(key).cast(table.schema[spec.key].dataType) == F.col("__known"), "left") \
        .select(key, "first", F.col("__known").isNotNull().alias("known"))
    df = df.join(firsts, key, "left")
    is_first = (F.col("first.file_name") == F.col("file_name")) & (F.col("first.line_no") == F.col("line_no"))
    same_cells = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"first.{c}")) for c in spec.names])
    outcome = F.when(F.col("reason").isNotNull(), F.lit("rejected")) \
        .when(F.col("known"), F.lit("ignored")) \
        .when(is_first, F.lit("inserted")) \
        .when(same_cells, F.lit("ignored")) \
        .otherwise(F.lit("rejected"))
    reason = F.when(F.col("reason").isNotNull(), F.col("reason")) \
        .when(outcome == "rejected", F.lit(f"{spec.key}: repeated with different cells"))
    return df.select(*LINE, *spec.names, *[f"v_{c}" for c in spec.names],
                     outcome.alias("outcome"), reason.alias("reason"))


def inserted_rows(classified: DataFrame, spec: LoadSpec, max_id: int) -> DataFrame:
    """The inserted lines as table rows with ids after ``max_id`` in file order."""
    ins = classified.filter(F.col("outcome") == "inserted")
    return numbered(ins, LINE, "__id", max_id).select(F.col("__id").alias("id"), *LINE, *[F.col(f"v_{c}").alias(c) for c in spec.names])


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("outcome") == "rejected").select(*LINE, "reason")


def ignored_edits(lines: DataFrame, table: DataFrame, spec: LoadSpec) -> DataFrame:
    """Where the last valid line of a stored key differs from the stored row, one row per column.

    An insert-only load passes such edits over.  Values are compared after
    conversion and shown as text.
    """
    converted = convert_cells(scan_lines(lines, spec.names), spec).withColumn("__reason", invalid_reason(spec))
    key, others = F.col(f"v_{spec.key}"), [c for c in spec.names if c != spec.key]
    last = converted.filter(F.col("__reason").isNull() & key.isNotNull()).groupBy(key.alias("__key")).agg(
        F.max(F.struct(*LINE, *[F.col(f"v_{c}").alias(c) for c in others])).alias("line"))
    stored = table.select(F.col(spec.key).alias("__stored"), F.struct(*others).alias("row"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"row.{c}").cast("string").alias("stored_value"),
                               F.col(f"line.{c}").cast("string").alias("csv_value"),
                               F.col(f"row.{c}").eqNullSafe(F.col(f"line.{c}")).alias("same")) for c in others])
    edits = last.join(stored, F.col("__key").cast(table.schema[spec.key].dataType) == F.col("__stored")) \
        .select(F.col("__key").cast("string").alias("key_value"), F.filter(pairs, lambda cell: ~cell["same"]).alias("cells"))
    return edits.select("key_value", F.explode("cells").alias("cell")).select(
        F.lit(spec.table).alias("table_name"), "key_value", "cell.column_name", "cell.stored_value", "cell.csv_value")


def trace_lines(lines: DataFrame, table: DataFrame, last: DataFrame, spec: LoadSpec) -> DataFrame:
    """Where each line stopped on its way into the keyed table and on to the change topic.

    ``last`` holds the last change event per ``id``: ``op`` and the row image's columns
    in the table's types.  ``stage`` is the first that applies: ``rejected`` (NULL key or
    invalid cell), ``not_stored``, ``ignored`` (the stored row differs), ``not_captured``
    (no event), ``deleted``, ``changed`` (the topic's row differs) or ``arrived``.
    ``id`` is that of the stored row.  Stored rows meet their events first, so each
    line is joined once and a key with very many lines can be split.
    """
    same = lambda left, right, names: reduce(lambda a, b: a & b, [F.col(left + c).eqNullSafe(F.col(right + c)) for c in names])
    rows = table.select("id", *[F.col(c).alias(f"s_{c}") for c in spec.names])
    events = last.select(F.col("id").alias("e_id"), "op", *[F.col(c).alias(f"e_{c}") for c in spec.names])
    rows = rows.join(events, F.col("id") == F.col("e_id"), "left").select(
        "id", *[f"s_{c}" for c in spec.names],
        F.when(F.col("e_id").isNull(), "not_captured").when(F.col("op") == "d", "deleted")
        .when(same("s_", "e_", spec.names), "arrived").otherwise("changed").alias("captured"))
    converted = convert_cells(scan_lines(lines, spec.names), spec)
    key = F.col(f"v_{spec.key}")
    converted = converted.select(*LINE, *[f"v_{c}" for c in spec.names], (key.isNull() | invalid_reason(spec).isNotNull()).alias("bad"))
    stage = F.when(F.col("bad"), "rejected").when(F.col("id").isNull(), "not_stored") \
        .when(~same("v_", "s_", [c for c in spec.names if c != spec.key]), "ignored").otherwise(F.col("captured"))
    return converted.join(rows, key.cast(table.schema[spec.key].dataType) == F.col(f"s_{spec.key}"), "left").select(
        F.lit(spec.table).alias("table_name"), *LINE, F.when(~F.col("bad"), F.col("id")).alias("id"), stage.alias("stage"))
