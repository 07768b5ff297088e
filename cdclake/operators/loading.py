"""Loading incoming CSV lines into keyed tables.

Incoming lines are rows of ``(file_name, line_no, <cells as text>)``.  A keyed
table has a surrogate ``id`` plus a NOT NULL UNIQUE natural key.  Loading is
insert-only: a line is new when its key is not in the table yet.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdclake.functions.scalar import (MAX_TEXT_LENGTH, _rounded_number, is_integer_text, is_number,
                                      null_tokens_to_null, text_too_long)
from cdclake.operators.ordered import numbered, with_running_sum
from cdclake.sinks import fs

LINE = ("file_name", "line_no")


@dataclass(frozen=True)
class LoadSpec:
    """How a CSV table loads: its columns with declared SQL types and its natural key."""

    table: str
    columns: tuple[tuple[str, str], ...]
    key: str

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]


USERS_SPEC = LoadSpec("users", (("name", "VARCHAR(255)"), ("email", "VARCHAR(255)")), "email")
PRODUCTS_SPEC = LoadSpec("products", (("name", "VARCHAR(255)"), ("price", "DECIMAL(10,2)"),
                                      ("category", "VARCHAR(255)")), "name")
TRANSACTIONS_SPEC = LoadSpec("transactions", (("user_id", "INTEGER"), ("amount", "DECIMAL(10,2)"),
                                              ("currency", "VARCHAR(255)")), "user_id")


def scan_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """CSV lines with missing-value tokens turned into NULL; other cells unchanged."""
    business = columns or [c for c in lines.columns if c not in LINE]
    return lines.select(*LINE, *[null_tokens_to_null(c).alias(c) for c in business])


def read_csv_files(spark, path: str, columns: list[str] | None = None) -> DataFrame:
    """Header CSV files (one, or a folder of ``*.csv``) as lines of text cells with their file name and line number.

    Cells are read as text (no inference) and found by the header of their own file, so
    files may order their columns differently; a column that a file lacks is NULL.
    ``line_no`` counts data lines from 1 within each file; blank lines do not count.
    Quoted cells may hold line breaks, so a file is read by one task and many files in parallel.
    """
    groups: dict[str, list[str]] = {}
    for file in [path] if path.endswith(".csv") else fs.glob(spark, f"{path}/*.csv"):
        groups.setdefault(fs.first_line(spark, file), []).append(file)
    reads = [spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(files) for files in groups.values()]
    business = columns or list(dict.fromkeys(c for df in reads for c in df.columns))
    cell = lambda df, c: F.col(f"`{c}`") if c in df.columns else F.lit(None).cast("string").alias(c)
    lines = reduce(DataFrame.unionByName, [df.select(
        F.url_decode(F.replace(F.element_at(F.split("_metadata.file_path", "/"), -1), F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.monotonically_increasing_id().alias("__at"), *[cell(df, c) for c in business]) for df in reads])
    # a file lies in one task, whose rows are numbered in the order of its lines
    lines = with_running_sum(lines, keys=["file_name"], order=["__at"], bucket=F.shiftright("__at", 17), value=F.lit(1), out="line_no")
    return lines.select("file_name", F.col("line_no").cast("bigint"), *[f"`{c}`" for c in business])


def infer_types(lines: DataFrame, table: str, sample_rows: int | None = None) -> DataFrame:
    """SQL type of every business column, from all its cells (or the first
    ``sample_rows`` lines in file order).

    INTEGER: no NULL and every cell a whole number; DECIMAL(10,2): every non-NULL
    cell a number, or all NULL; BOOLEAN: no NULL and every cell true/false in any
    case; otherwise VARCHAR(255).  Dates are not recognised.
    """
    cols = [c for c in lines.columns if c not in LINE]
    if sample_rows is not None:
        lines = lines.orderBy(*LINE).limit(sample_rows)
    scanned = scan_lines(lines, cols)
    aggs = []
    for c in cols:
        v = F.col(c)
        aggs += [
            F.count(F.lit(1)).alias(f"{c}__rows"),
            F.count(v).alias(f"{c}__filled"),
            F.sum(F.when(v.isNotNull() & ~is_integer_text(v), 1).otherwise(0)).alias(f"{c}__not_int"),
            F.sum(F.when(v.isNotNull() & ~is_number(v), 1).otherwise(0)).alias(f"{c}__not_num"),
            F.sum(F.when(v.isNotNull() & ~F.lower(v).isin("true", "false"), 1).otherwise(0)).alias(f"{c}__not_bool"),
        ]
    types = []
    for c in cols:
        rows, filled = F.col(f"{c}__rows"), F.col(f"{c}__filled")
        no_null = filled == rows
        sql_type = F.when(no_null & (F.col(f"{c}__not_int") == 0) & (rows > 0), F.lit("INTEGER")) \
            .when((F.col(f"{c}__not_num") == 0), F.lit("DECIMAL(10,2)")) \
            .when(no_null & (F.col(f"{c}__not_bool") == 0), F.lit("BOOLEAN")) \
            .otherwise(F.lit(f"VARCHAR({MAX_TEXT_LENGTH})"))
        types.append(F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), sql_type.alias("sql_type")))
    return scanned.agg(*aggs).select(F.inline(F.array(*types)))  # one scan for all columns


def convert_cells(df: DataFrame, spec: LoadSpec) -> DataFrame:
    """Add ``v_<c>`` (the cell in its declared type, NULL when invalid) and
    ``bad_<c>`` (a non-NULL cell that does not convert) for every spec column.

    Built in stages (pieces of the number, then the rounded value, then the
    range check) so every stage stays a small expression.
    """
    pieces, rounded, final = [], [], []
    for c, sql_type in spec.columns:
        v = F.col(c)
        if sql_type in ("INTEGER", "DECIMAL(10,2)"):
            scale = 0 if sql_type == "INTEGER" else 2
            pieces += [F.when(is_number(v), F.trim(v)).alias(f"__t_{c}")]
            rounded.append(_rounded_number(F.col(f"__t_{c}"), scale).alias(f"__r_{c}"))
            if sql_type == "INTEGER":
                fits = (F.col(f"__r_{c}") >= F.lit(-(2 ** 31))) & (F.col(f"__r_{c}") <= F.lit(2 ** 31 - 1))
                final.append(F.when(fits, F.col(f"__r_{c}").cast("int")).alias(f"v_{c}"))
            else:
                fits = F.abs(F.col(f"__r_{c}")) < F.lit(10 ** 8)
                final.append(F.when(fits, F.col(f"__r_{c}").cast("decimal(10,2)")).alias(f"v_{c}"))
        elif sql_type == "BOOLEAN":
            final.append(F.when(F.lower(v) == "true", True).when(F.lower(v) == "false", False).alias(f"v_{c}"))
        else:
            final.append(F.when(~text_too_long(v), v).alias(f"v_{c}"))
    staged = df.select("*", *pieces).select("*", *rounded).select("*", *final)
    staged = staged.drop(*[c for c in staged.columns if c.startswith("__t_") or c.startswith("__r_")])
    return staged.select("*", *[(F.col(c).isNotNull() & F.col(f"v_{c}").isNull()).alias(f"bad_{c}")
                                for c in spec.names])


def _reason(c: str, sql_type: str) -> str:
    if sql_type == "INTEGER":
        return f"{c}: not a 32-bit integer"
    if sql_type.startswith("DECIMAL"):
        return f"{c}: not a decimal(10,2) value"
    if sql_type == "BOOLEAN":
        return f"{c}: neither true nor false"
    return f"{c}: longer than {MAX_TEXT_LENGTH} characters"


def invalid_reason(spec: LoadSpec) -> Column:
    """Reasons of the invalid cells of a converted line, NULL when none."""
    any_bad = reduce(lambda a, b: a | b, [F.col(f"bad_{c}") for c in spec.names])
    return F.when(any_bad, F.concat_ws("; ", *[F.when(F.col(f"bad_{c}"), F.lit(_reason(c, t)))
                                              for c, t in spec.columns]))


def coerce(lines: DataFrame, spec: LoadSpec) -> DataFrame:
    """Lines converted to the declared types, with ``valid`` and ``reason``.

    NULL cells are valid here; a failed cell becomes NULL and is named in the
    reason.
    """
    converted = convert_cells(scan_lines(lines, spec.names), spec)
    reason = invalid_reason(spec)
    return converted.select(*LINE, *[F.col(f"v_{c}").alias(c) for c in spec.names],
                            reason.isNull().alias("valid"), reason.alias("reason"))


def key_violations(lines: DataFrame, key: str, table: str) -> DataFrame:
    """Per file, natural keys that are NULL or on two or more lines."""
    scanned = scan_lines(lines, [key])
    counts = scanned.groupBy("file_name", F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("lines"))
    return counts.filter(F.col("key_value").isNull() | (F.col("lines") >= 2)) \
        .select(F.lit(table).alias("table_name"), "file_name", "key_value", "lines")


def key_scan(table: DataFrame, key: str) -> DataFrame:
    """Only the natural key of a keyed table, distinct (the scan reads one column)."""
    return table.select(key).distinct()


def new_lines(lines: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Lines (NULL tokens mapped) whose key is not NULL and not in the table."""
    scanned = scan_lines(lines)
    existing = key_scan(table, key).withColumnRenamed(key, "__k")
    return scanned.filter(F.col(key).isNotNull()) \
        .join(existing, scanned[key] == existing["__k"], "left_anti")


def serial_ids(first_lines: DataFrame, start_after: int) -> DataFrame:
    """Dense ids ``start_after + 1, + 2, ...`` in (file_name, line_no) order."""
    return numbered(first_lines, LINE, "id", start_after)


def first_line_per_key(lines: DataFrame, key: str) -> DataFrame:
    """Per key, its first line by (file_name, line_no), all columns kept."""
    cols = [c for c in lines.columns if c != key]
    return lines.groupBy(key).agg(F.min(F.struct(*LINE, *[c for c in cols if c not in LINE])).alias("__f")) \
        .select(key, "__f.*")
