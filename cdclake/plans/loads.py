"""Loading incoming CSV lines into keyed tables, once or file by file.

A load is described by data: the table spec (columns, declared types, natural
key), where its lines are (a Parquet table or a folder of header CSV files), where
its keyed table is (a Parquet folder or a database table) and where rejected lines
go.  Every input is checked before anything is written; a missing keyed table
is created with ``id`` plus the spec columns.  Outcomes are computed in one
distributed pass and written to the shared folder before the table is appended
to, so counting them later cannot see the new rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdclake.operators import sync
from cdclake.operators.loading import LINE, PRODUCTS_SPEC, TRANSACTIONS_SPEC, USERS_SPEC, LoadSpec, infer_types, read_csv_files
from cdclake.session import materialize, run_dir
from cdclake.sinks import fs
from cdclake.sources import jdbc

_SQL_TYPES = {"VARCHAR(255)": T.StringType(), "DECIMAL(10,2)": T.DecimalType(10, 2), "INTEGER": T.IntegerType(),
              "BOOLEAN": T.BooleanType()}


@dataclass(frozen=True)
class LoadJob:
    """``database`` holds the JDBC ``url`` and ``properties`` if ``table_path`` names a table there, which must exist."""

    spec: LoadSpec
    lines_path: str
    table_path: str
    quarantine_path: str
    database: dict | None = None


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a load: header CSV files if ``path`` is one or a folder of them, else a Parquet table."""
    is_csv = path.endswith(".csv") or fs.glob(spark, f"{path}/*.csv")
    return read_csv_files(spark, path) if is_csv else spark.read.parquet(path)


def read_keyed(spark: SparkSession, job: LoadJob) -> DataFrame:
    """The keyed table of a load as it is now."""
    if job.database:
        return jdbc.read_keyed_table(spark, job.database["url"], job.table_path, job.database["properties"])
    return spark.read.parquet(job.table_path)


def append_keyed(job: LoadJob, rows: DataFrame) -> None:
    if job.database:
        jdbc.append_rows(rows, job.database["url"], job.table_path, job.database["properties"])
    else:
        rows.write.mode("append").parquet(job.table_path)


def _table_schema(spec: LoadSpec) -> T.StructType:
    return T.StructType([T.StructField("id", T.LongType(), False)] +
                        [T.StructField(c, _SQL_TYPES[t], True) for c, t in spec.columns])


def prepare(spark: SparkSession, jobs: list[LoadJob]) -> None:
    """Check that every file of lines exists, then create missing keyed tables."""
    missing = [j.lines_path for j in jobs if not fs.exists(spark, j.lines_path)]
    if missing:
        raise FileNotFoundError(f"missing input lines: {', '.join(missing)}")
    for j in jobs:
        if not j.database and not fs.exists(spark, j.table_path):
            spark.createDataFrame([], _table_schema(j.spec)).write.parquet(j.table_path)


def _load(spark: SparkSession, job: LoadJob, lines: DataFrame) -> DataFrame:
    """Load ``lines`` against the table as it is now; (inserted, rejected)."""
    table = read_keyed(spark, job)
    classified = materialize(sync.classify(lines, table, job.spec), run_dir(spark, f"outcomes-{job.spec.table}"))
    top = table.agg(F.max("id")).first()[0] or 0
    typed = table.schema
    rows = sync.inserted_rows(classified, job.spec, int(top))
    # ``rows`` reads only the written outcomes, never the table it is appended to.
    rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in typed.fields])
    rejected = sync.rejected_lines(classified)
    if fs.exists(spark, job.quarantine_path):  # a repeated load quarantines no line twice
        rejected = rejected.join(spark.read.parquet(job.quarantine_path).select(*LINE), list(LINE), "left_anti")
    materialize(rejected, run_dir(spark, f"rejected-{job.spec.table}")).write.mode("append").parquet(job.quarantine_path)
    append_keyed(job, rows)
    count = lambda outcome: F.count(F.when(F.col("outcome") == outcome, 1))
    return classified.agg(count("inserted").alias("inserted"), count("rejected").alias("rejected"))


def _each(jobs: list[LoadJob], load) -> list[DataFrame]:
    # Tables are independent, so their loads are submitted as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        return list(pool.map(load, jobs))


def _load_once(spark: SparkSession, job: LoadJob) -> DataFrame:
    return _load(spark, job, read_lines(spark, job.lines_path)).select(F.lit(job.spec.table).alias("table_name"), "inserted", "rejected")


def sync_tables(spark: SparkSession, jobs: list[LoadJob]) -> DataFrame:
    """Load every table once over all its lines; (table_name, inserted, rejected) per table."""
    prepare(spark, jobs)
    return reduce(DataFrame.unionByName, _each(jobs, lambda job: _load_once(spark, job)))


def sync_file_by_file(spark: SparkSession, jobs: list[LoadJob]) -> DataFrame:
    """Load each table file by file in file-name order, each file seeing the rows
    of the files before it; (table_name, file_name, inserted, rejected) per file.
    """
    prepare(spark, jobs)
    return reduce(DataFrame.unionByName, _each(jobs, lambda job: _load_by_file(spark, job)))


def _load_by_file(spark: SparkSession, job: LoadJob) -> DataFrame:
    lines = read_lines(spark, job.lines_path)
    files = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    loaded = [_load(spark, job, lines.filter(F.col("file_name").eqNullSafe(name))).select(
        F.lit(job.spec.table).alias("table_name"), F.lit(name).cast("string").alias("file_name"), "inserted", "rejected") for name in files]
    if not loaded:
        return spark.createDataFrame([], "table_name string, file_name string, inserted bigint, rejected bigint")
    return reduce(DataFrame.unionByName, loaded)


SEED_LOADS = ((USERS_SPEC, "csv_users", "db_users"), (PRODUCTS_SPEC, "csv_products", "db_products"),
              (TRANSACTIONS_SPEC, "csv_transactions", "db_transactions"))


def table_spec(spark: SparkSession, lines_path: str, table_path: str, table: str, key: str) -> LoadSpec:
    """How to load a table: by its own columns if it exists, else by the types of the cells of its lines."""
    if fs.exists(spark, table_path):
        names = {kind.simpleString(): name for name, kind in _SQL_TYPES.items()} | {"bigint": "INTEGER"}
        columns = [(f.name, names[f.dataType.simpleString()]) for f in spark.read.parquet(table_path).schema if f.name != "id"]
    else:
        columns = [(r.column_name, r.sql_type) for r in infer_types(read_lines(spark, lines_path), table).collect()]  # a row per column
    return LoadSpec(table, tuple(columns), key)


def create_tables_from_csv(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Set up the keyed tables from the CSV lines alone: columns typed by their cells, then loaded.

    Returns a row per column with its SQL type and the number of rows with a value in it.
    With the ``root`` of an earlier run its tables keep their columns and take only new keys.
    """
    root, jobs = root or run_dir(spark, "create_tables_from_csv"), []
    for given, csv, _ in SEED_LOADS:
        lines, table = f"{tables_dir}/{csv}.parquet", f"{root}/tables/{given.table}"
        jobs.append(LoadJob(table_spec(spark, lines, table, given.table, given.key), lines, table, f"{root}/quarantine/{given.table}"))
    sync_tables(spark, jobs)
    reports = []
    for job in jobs:
        columns = [F.struct(F.lit(job.spec.table).alias("table_name"), F.lit(i).alias("position"), F.lit(name).alias("column_name"),
                            F.lit(kind).alias("sql_type"), F.count(name).alias("stored"))
                   for i, (name, kind) in enumerate([("id", "SERIAL"), *job.spec.columns], 1)]
        reports.append(spark.read.parquet(job.table_path).agg(F.array(*columns).alias("columns")).select(F.inline("columns")))
    return reduce(DataFrame.unionByName, reports)


def seed_jobs(spark: SparkSession, tables_dir: str, root: str, csv_dir: str | None = None) -> list[LoadJob]:
    """Load jobs over copies of the given keyed tables, made under ``root`` unless they are there.

    Lines come from the tables of CSV lines, or from the files in ``<csv_dir>/<table>``.
    """
    jobs = [LoadJob(spec, f"{csv_dir}/{spec.table}" if csv_dir else f"{tables_dir}/{csv}.parquet", f"{root}/tables/{spec.table}",
                    f"{root}/quarantine/{spec.table}") for spec, csv, _ in SEED_LOADS]
    sources = {spec.table: f"{tables_dir}/{db}.parquet" for spec, _, db in SEED_LOADS}

    def copy(job: LoadJob) -> None:
        if not fs.exists(spark, f"{job.table_path}/_SUCCESS"):
            spark.read.parquet(sources[job.spec.table]).write.parquet(job.table_path)
    _each(jobs, copy)
    return jobs


def sync_seed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users, products and transactions lines loaded into copies of their keyed tables."""
    return sync_tables(spark, seed_jobs(spark, tables_dir, run_dir(spark, "sync_seed_tables")))


def sync_file_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same load run once per CSV file in file-name order."""
    return sync_file_by_file(spark, seed_jobs(spark, tables_dir, run_dir(spark, "sync_file_sequence")))


def load_csv_folder(spark: SparkSession, jobs: list[LoadJob]) -> DataFrame:
    """Load header CSV files into the keyed tables; returns the rows that this run inserted.

    Each job's ``lines_path`` is a folder of files; one without a file stops the load
    before any write.  Columns of the other tables are NULL in the result.
    """
    empty = [j.lines_path for j in jobs if not (j.lines_path.endswith(".csv") or fs.glob(spark, f"{j.lines_path}/*.csv"))]
    if empty:
        raise FileNotFoundError(f"no CSV file in {', '.join(empty)}")
    prepare(spark, jobs)
    tops = _each(jobs, lambda job: read_keyed(spark, job).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])
    sync_tables(spark, jobs)
    new = [read_keyed(spark, job).where(F.col("id") > top).select(F.lit(job.spec.table).alias("table_name"), "id", *job.spec.names)
           for job, top in zip(jobs, tops)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), new)


def ignored_csv_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits to lines of stored users and products, which the insert-only loads leave out."""
    return reduce(DataFrame.unionByName, [
        sync.ignored_edits(spark.read.parquet(f"{tables_dir}/{csv}.parquet"), spark.read.parquet(f"{tables_dir}/{db}.parquet"), spec)
        for spec, csv, db in SEED_LOADS if spec is not TRANSACTIONS_SPEC])


# The jobs of this module, each a function of (spark, tables_dir).
__all__ = [
    "sync_seed_tables",
    "sync_file_sequence",
    "ignored_csv_edits",
    "create_tables_from_csv",
]
