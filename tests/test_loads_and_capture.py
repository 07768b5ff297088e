"""Keyed loads, change capture and ordered scans on small hand-made tables."""

from __future__ import annotations

import random
from decimal import Decimal

from hypothesis import given
from pyspark.sql import functions as F

from cdclake.operators import sync
from cdclake.operators.loading import PRODUCTS_SPEC, TRANSACTIONS_SPEC, coerce, infer_types
from cdclake.plans import loads, reports
from cdclake.session import run_dir

LINES = "file_name string, line_no bigint, name string, price string, category string"


def test_coerce_flags_each_bad_cell(spark):
    # Made-up product lines for the test, including deliberately bad cells.
    lines = spark.createDataFrame([
        ("a.csv", 1, "Pen", "9.995", "Office"),
        ("a.csv", 2, "x" * 256, "1", None),
        ("a.csv", 3, "Cup", "1,200.00", "NA"),
        ("a.csv", 4, "Mug", "100000000.00", ""),
        ("a.csv", 5, "Żółć", None, "Art"),
    ], LINES)
    got = {r.line_no: r for r in coerce(lines, PRODUCTS_SPEC).collect()}
    assert got[1].valid and got[1].price == Decimal("10.00")
    assert not got[2].valid and got[2].name is None and "name" in got[2].reason
    assert not got[3].valid and got[3].price is None and got[3].category is None
    assert not got[4].valid and "price" in got[4].reason
    assert got[5].valid and got[5].price is None


def test_infer_types_follows_the_rules(spark):
    df = spark.createDataFrame([
        ("f", 1, "1", "1.5", "", "true", "2024-01-01", "007"),
        ("f", 2, "2", "2.5", "3", "False", "2024-01-02", "008"),
    ], "file_name string, line_no bigint, a string, b string, c string, d string, e string, g string")
    got = {r.column_name: r.sql_type for r in infer_types(df, "t").collect()}
    assert got == {"a": "INTEGER", "b": "DECIMAL(10,2)", "c": "DECIMAL(10,2)", "d": "BOOLEAN",
                   "e": "VARCHAR(255)", "g": "INTEGER"}


def test_classify_first_line_wins_and_conflicts_are_rejected(spark):
    # Made-up transaction lines: a known user, repeats with equal and different cells, a NULL key.
    lines = spark.createDataFrame([
        ("t1.csv", 1, "7", "10.00", "USD"),
        ("t1.csv", 2, "8", "5", "EUR"),
        ("t1.csv", 3, "8", "5", "EUR"),
        ("t1.csv", 4, "8", "6", "EUR"),
        ("t1.csv", 5, "NA", "1", "USD"),
        ("t1.csv", 6, "2.5", "1", "USD"),
        ("t2.csv", 1, "9", "1", "GBP"),
        ("t2.csv", 2, "8", "99", "EUR"),
    ], "file_name string, line_no bigint, user_id string, amount string, currency string")
    table = spark.createDataFrame([(1, 7, Decimal("1.00"), "USD")],
                                  "id bigint, user_id bigint, amount decimal(10,2), currency string")
    once = {(r.file_name, r.line_no): r.outcome for r in sync.classify(lines, table, TRANSACTIONS_SPEC).collect()}
    assert once == {("t1.csv", 1): "ignored", ("t1.csv", 2): "inserted", ("t1.csv", 3): "ignored",
                    ("t1.csv", 4): "rejected", ("t1.csv", 5): "rejected", ("t1.csv", 6): "inserted",
                    ("t2.csv", 1): "inserted", ("t2.csv", 2): "rejected"}
    early = sync.classify(lines.filter("file_name = 't1.csv'"), table, TRANSACTIONS_SPEC)
    grown = table.unionByName(sync.inserted_rows(early, TRANSACTIONS_SPEC, 1).drop("file_name", "line_no"))
    later = sync.classify(lines.filter("file_name = 't2.csv'"), grown, TRANSACTIONS_SPEC)
    assert {r.line_no: r.outcome for r in later.collect()}[2] == "ignored"
    far = table.withColumn("user_id", F.lit(2**40)).unionByName(table)  # a stored key wider than a line's
    assert {(r.file_name, r.line_no): r.outcome for r in sync.classify(lines, far, TRANSACTIONS_SPEC).collect()} == once
    ids = sync.inserted_rows(sync.classify(lines, table, TRANSACTIONS_SPEC), TRANSACTIONS_SPEC, 1)
    assert [(r.id, r.user_id) for r in ids.orderBy("id").collect()] == [(2, 8), (3, 3), (4, 9)]


def test_seed_load_is_idempotent_and_file_sequence_adds_up(spark, sf001):
    jobs = loads.seed_jobs(spark, sf001, run_dir(spark, "idempotence"))
    first = {r.table_name: r.inserted for r in loads.sync_tables(spark, jobs).collect()}
    quarantined = [spark.read.parquet(j.quarantine_path).count() for j in jobs]
    second = {r.table_name: r.inserted for r in loads.sync_tables(spark, jobs).collect()}
    assert [spark.read.parquet(j.quarantine_path).count() for j in jobs] == quarantined
    assert second == {"users": 0, "products": 0, "transactions": 0}
    per_file = {}
    for r in loads.sync_file_sequence(spark, sf001).collect():
        per_file[r.table_name] = per_file.get(r.table_name, 0) + r.inserted
    assert per_file == first
    products = spark.read.parquet(jobs[1].table_path)
    assert products.count() == products.select("id").distinct().count()
    assert products.count() == products.select("name").distinct().count()
    serial = reports.assign_serial_ids(spark, sf001)
    assert first["products"] == serial.count()


def test_header_csv_files_become_numbered_lines(spark, tmp_path):
    from cdclake.operators.loading import read_csv_files, scan_lines
    folder = tmp_path / "incoming"
    folder.mkdir()
    # Made-up CSV files for the test: a quoted comma, a NULL token and a blank cell.
    (folder / "products_0001.csv").write_text('name,price,category\nPen,9.99,Office\n"Desk, big",200.00,NA\nLamp,,Home')
    (folder / "products_0002.csv").write_text("name,price,category\nCup,1.00,Kitchen\n")
    got = [tuple(r) for r in scan_lines(read_csv_files(spark, str(folder))).orderBy("file_name", "line_no").collect()]
    assert got == [("products_0001.csv", 1, "Pen", "9.99", "Office"),
                   ("products_0001.csv", 2, "Desk, big", "200.00", None),
                   ("products_0001.csv", 3, "Lamp", None, "Home"),
                   ("products_0002.csv", 1, "Cup", "1.00", "Kitchen")]


def test_row_counts_name_empty_tables(spark):
    from cdclake.operators.profiles import row_counts
    rows = row_counts({"none": spark.range(0), "three": spark.range(3)}).collect()
    assert {r.table_name: r.rows for r in rows} == {"none": 0, "three": 3}


def test_ignored_edits_are_the_last_valid_line_of_a_stored_key(spark):
    lines = [("p1.csv", 1, "tea", "12.5", "hot"), ("p2.csv", 1, "tea", "12.50", None), ("p2.csv", 2, "tea", "no price", "cold"),
             ("p2.csv", 3, "mug", "3", "ware"), ("p2.csv", 4, "new", "1", "x"), ("p2.csv", 5, None, "1", "x")]
    stored = [(1, "tea", Decimal("12.50"), "hot"), (2, "mug", None, "ware"), (3, "lid", Decimal("1.00"), None)]
    got = sync.ignored_edits(spark.createDataFrame(lines, "file_name string, line_no bigint, name string, price string, category string"),
                             spark.createDataFrame(stored, "id bigint, name string, price decimal(10,2), category string"), PRODUCTS_SPEC)
    assert sorted(map(tuple, got.collect())) == [("products", "mug", "price", None, "3.00"), ("products", "tea", "category", "hot", None)]


def test_a_folder_of_header_csv_files_loads_like_its_lines(spark, sf0001, tmp_path):
    from cdclake.operators.loading import PRODUCTS_SPEC
    from cdclake.plans import loads
    lines = spark.read.parquet(f"{sf0001}/csv_products.parquet").where("name not like '%\n%'")
    first = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    for name in first:
        own = lines.where(F.col("file_name") == name).orderBy("line_no").select("name", "price", "category").toPandas()
        (tmp_path / "csv").mkdir(exist_ok=True)
        own.to_csv(tmp_path / "csv" / name, index=False)
    lines.write.parquet(str(tmp_path / "lines"))
    results = []
    for source in ("csv", "lines"):
        job = loads.LoadJob(PRODUCTS_SPEC, str(tmp_path / source), str(tmp_path / f"{source}-table"), str(tmp_path / f"{source}-rejected"))
        report = [tuple(r) for r in loads.sync_tables(spark, [job]).collect()]
        table = sorted(map(tuple, spark.read.parquet(job.table_path).collect()))
        assert [row[0] for row in table] == list(range(1, len(table) + 1))
        results.append((report, table))
    assert results[0] == results[1] and results[0][0][0][1] > 0


def test_a_load_into_a_database_table_uses_its_connector(spark, sf0001, tmp_path, monkeypatch):
    from cdclake.operators.loading import USERS_SPEC
    from cdclake.plans import loads
    stored, appended = spark.read.parquet(f"{sf0001}/db_users.parquet"), []
    # stand-ins for the connector, as there is no database here
    monkeypatch.setattr(loads.jdbc, "read_keyed_table", lambda spark, url, table, properties: stored if (url, table) == ("jdbc:x", "users") else None)
    monkeypatch.setattr(loads.jdbc, "append_rows", lambda rows, url, table, properties: appended.append((url, table, rows.count())))
    job = loads.LoadJob(USERS_SPEC, f"{sf0001}/csv_users.parquet", "users", str(tmp_path / "rejected"), {"url": "jdbc:x", "properties": {}})
    report = loads.sync_tables(spark, [job]).first()
    assert appended == [("jdbc:x", "users", report.inserted)] and report.inserted > 0


def test_changes_join_the_versions_once_and_types_come_from_one_scan(spark, sf0001):
    from cdclake.operators.loading import infer_types
    from cdclake.plans import reports
    plan = reports.cdc_changes(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join FullOuter") == 1
    lines = spark.read.parquet(f"{sf0001}/csv_products.parquet")
    assert infer_types(lines, "products")._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_stage_of_a_line_is_the_first_that_applies(spark):
    cells = [("1", "tea", "12.5", "hot"), ("2", "tea", "12.50", "cold"), ("3", "NA", "1", None), ("4", "tea", "dear", "hot"), ("5", "new", "1", None),
             ("6", "mug", None, None), ("7", "lid", "1", None), ("8", "cup", "2.00", "ware"), ("9", "tea", "12.5", "hot")]
    lines = spark.createDataFrame([("p.csv", int(n), *rest) for n, *rest in cells], LINES)
    ddl = "id bigint, name string, price decimal(10,2), category string"
    stored = [(1, "tea", Decimal("12.50"), "hot"), (2, "mug", None, None), (3, "lid", Decimal("1.00"), None), (4, "cup", Decimal("2.00"), "ware")]
    last = [(1, "u", "tea", Decimal("12.50"), "hot"), (3, "d", None, None, None), (4, "c", "cup", Decimal("2.00"), None), (9, "c", "new", None, None)]
    got = sync.trace_lines(lines, spark.createDataFrame(stored, ddl), spark.createDataFrame(last, ddl.replace("name", "op string, name", 1)), PRODUCTS_SPEC)
    assert {r.line_no: (r.id, r.stage) for r in got.collect()} == {
        1: (1, "arrived"), 2: (1, "ignored"), 3: (None, "rejected"), 4: (None, "rejected"), 5: (None, "not_stored"),
        6: (2, "not_captured"), 7: (3, "deleted"), 8: (4, "changed"), 9: (1, "arrived")}


def test_csv_cells_and_headers_as_people_write_them(spark, sf0001, tmp_path):
    import pytest
    folder = tmp_path / "csv"
    # Made-up files for the test: quotes, line breaks, outer spaces, blank lines, a short line, another column order, one column more.
    files = {"users/u 1%+.csv": 'name,email\n"Ann ""A"", x",ann@made.up\n\n" Bo\r\nB ",bo@made.up\n',
             "users/u2.csv": "email,shoe size,name\r\ncy@made.up,43,Żoë \\ 🐈\r\ndi@made.up\r\n",
             "products/p1.csv": "category,name,price\nKitchen,made-up pot,9.995\n"}
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    jobs = loads.seed_jobs(spark, sf0001, str(tmp_path / "run"), str(folder))
    before = [spark.read.parquet(j.table_path).count() for j in jobs]
    with pytest.raises(FileNotFoundError, match="transactions"):
        loads.load_csv_folder(spark, jobs)
    assert [spark.read.parquet(j.table_path).count() for j in jobs] == before
    (folder / "transactions").mkdir()
    (folder / "transactions" / "t1.csv").write_text("user_id,amount,currency\n2000000001,5, USD\nsomebody,1,USD\n")
    new = loads.load_csv_folder(spark, jobs)
    assert [(r.name, r.email) for r in new.where("table_name = 'users'").orderBy("id").collect()] == [
        ('Ann "A", x', "ann@made.up"), (" Bo\r\nB ", "bo@made.up"), ("Żoë \\ 🐈", "cy@made.up"), (None, "di@made.up")]
    assert [(r.name, r.price, r.category, r.email) for r in new.where("table_name = 'products'").collect()] == [("made-up pot", Decimal("10.00"), "Kitchen", None)]
    assert [(r.user_id, r.currency) for r in new.where("table_name = 'transactions'").collect()] == [(2000000001, " USD")]
    assert [(r.file_name, r.line_no) for r in spark.read.parquet(jobs[2].quarantine_path).collect()] == [("t1.csv", 2)]
    assert {r.file_name for r in loads.read_lines(spark, jobs[0].lines_path).collect()} == {"u 1%+.csv", "u2.csv"}
    assert loads.load_csv_folder(spark, jobs).count() == 0
