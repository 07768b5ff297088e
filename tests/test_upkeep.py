"""Looking after history tables, consumer groups, and tables and topics made from their inputs alone."""

from __future__ import annotations

import json
import struct
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from cdclake.operators import upkeep
from cdclake.plans import loads, reports, streams
from cdclake.plans import upkeep as jobs
from cdclake.session import run_dir
from cdclake.sinks import lake, topic_store
from cdclake.sinks.tables import version_path, versions
from cdclake.sources.tables import CHANGE_TOPICS, USERS_TOPIC, read_table
from cdclake.streaming import groups, ingest


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_compaction_keeps_rows_and_streams_go_on(spark, sf0001):
    root = run_dir(spark, "compaction")
    report = {r.table_name: r for r in jobs.compact_history_files(spark, sf0001, root=root).collect()}
    held = {r.sink: r.rows for r in streams.run_three_table_streams(spark, sf0001).collect()}
    assert {n: r.rows for n, r in report.items()} == held
    assert all(r.files_before > r.files_after == 1 for r in report.values())
    again = {r.sink: r.rows for r in streams.run_three_table_streams(spark, sf0001, root).collect()}
    assert again == held


def test_a_rewrite_shows_only_once_it_has_committed(spark, tmp_path):
    table = str(tmp_path / "lake")
    lake.append_batch(spark.range(3), table, "w", 0)
    lake.append_batch(spark.range(3, 5), table, "w", 1)
    names = lake.batches(spark, table)
    lake.append_batch(spark.range(5, 6), table, "w", 2)  # arrives during the rewrite
    lake.replace_batches(lake.read_batches(spark, table, names).where("id > 0"), table, names)
    assert rows(lake.read_lake(spark, table)) == [(i,) for i in range(1, 6)]
    marker = next((tmp_path / "lake").glob("rewritten-*/_SUCCESS"))
    marker.rename(tmp_path / "marker")  # as if the rewrite had been cut off
    assert rows(lake.read_lake(spark, table)) == [(i,) for i in range(6)]
    lake.replace_batches(spark.range(1), table, lake.batches(spark, table))
    lake.append_batch(spark.range(3), table, "w", 0)  # a replayed batch that was replaced
    assert rows(lake.read_lake(spark, table)) == [(0,)]


def test_repair_restores_lost_and_doubled_rows(spark, sf0001, tmp_path):
    sound, path = streams.stream_products_to_lake(spark, sf0001), str(tmp_path / "products")
    lost, doubled = F.col("kafka_offset") % 3 == 0, F.col("kafka_offset") % 4 == 1
    lake.append_batch(sound.where(~lost), path, "made", 0)
    lake.append_batch(sound.where(~lost & doubled), path, "made", 1)
    records, cat = read_table(spark, sf0001, "topic_records"), reports.catalog(spark, sf0001)
    mended = upkeep.repair_history(spark, path, records, cat, ingest.PRODUCTS)
    expected = sound.withColumn("repair", F.when(lost, "added").when(doubled, "deduplicated").otherwise("none"))
    assert rows(mended.drop("processed_at")) == rows(expected.drop("processed_at"))
    assert rows(mended.where("repair <> 'added'").drop("repair")) == rows(sound.where(~lost))
    assert rows(lake.read_lake(spark, path)) == rows(mended.drop("repair"))
    before = lake.batches(spark, path)
    assert upkeep.repair_history(spark, path, records, cat, ingest.PRODUCTS).where("repair <> 'none'").count() == 0
    assert lake.batches(spark, path) == before


def test_erasing_leaves_no_trace_of_deleted_users(spark, sf001):
    left = rows(jobs.erase_deleted_users(spark, sf001))
    events = reports._events(spark, sf001, USERS_TOPIC).select("id", "op", "lsn", "offset", "partition").collect()
    last = {}
    for e in sorted(events, key=lambda e: (e.lsn is not None, e.lsn, e.offset, e.partition)):
        last[e.id] = e.op
    deleted = {i for i, op in last.items() if op == "d"}
    history = reports.users_history(spark, sf001).select("user_id", "user_name", "email", "email_domain", "name_length",
                                                         "kafka_timestamp", "kafka_partition", "kafka_offset")
    assert deleted and left == rows(history.where(~F.coalesce(F.col("user_id").isin(deleted), F.lit(False))))
    root = max(Path(spark.conf.get("spark.checkpoint.dir")).glob("erase_deleted_users-*"), key=lambda p: p.stat().st_mtime)
    gone = [r.email for r in history.where(F.col("user_id").isin(deleted)).collect()]
    kept = spark.read.option("recursiveFileLookup", True).schema("value binary").parquet(str(root / "topics"))
    text = "\n".join(bytes(r.value).decode("latin-1") for r in kept.where("value IS NOT NULL").collect())
    assert gone and not any(email in text for email in gone) and not (root / "store").exists()
    # rows of the history lie in the rewritten batch only; the quarantine holds positions and errors
    assert len({f.parent for f in (root / "lake" / "users").glob("*-*/**/part-*.parquet") if f.parent.name != "rejected=true"}) == 1


def test_group_starts_once_and_resumes_from_its_positions(spark, tmp_path):
    topic, store, group = "t", str(tmp_path / "store"), str(tmp_path / "group")

    def arrive(*offsets, partition=0):
        made = [(b"k", None, topic, partition, o, datetime(2026, 1, 1, tzinfo=timezone.utc)) for o in offsets]
        topic_store.publish(spark.createDataFrame(made, topic_store.record_schema()), store)

    read = lambda: rows(groups.read_new(spark, store, [topic], group).select("partition", "offset", "run"))
    arrive(0, 1)
    groups.join_group(spark, store, [topic], group, "latest")
    arrive(2, 4)
    arrive(0, partition=1)
    assert read() == [(0, 2, 1), (0, 4, 1), (1, 0, 1)]
    arrive(5)
    groups.join_group(spark, store, [topic], group, "earliest")  # committed positions win
    newest = Path(version_path(f"{group}/positions", versions(spark, f"{group}/positions")[-1]))
    (newest / "_SUCCESS").rename(tmp_path / "marker")  # as if the first read had ended before its commit
    assert read() == [(0, 2, 1), (0, 4, 1), (0, 5, 1), (1, 0, 1)]
    assert read() == []
    assert groups.delivered_records(spark, group).count() == 4
    groups.join_group(spark, store, [topic], str(tmp_path / "all"), "earliest")
    assert groups.read_new(spark, store, [topic], str(tmp_path / "all")).count() == 6
    with pytest.raises(ValueError):
        groups.join_group(spark, store, [topic], group, "middle")


def test_new_lines_reach_history_once(spark, sf0001):
    root = run_dir(spark, "lines")
    first = rows(jobs.load_csv_into_history(spark, sf0001, root))
    inserted = {r.table_name: r.inserted for r in loads.sync_seed_tables(spark, sf0001).collect()}
    assert {t: sum(r[0] == t for r in first) for t in inserted} == inserted
    emails = {r.id: r.email for r in spark.read.parquet(f"{root}/tables/users").collect()}
    assert all(emails[r[1]] == r[2] for r in first if r[0] == "users")
    assert rows(jobs.load_csv_into_history(spark, sf0001, root)) == first


def test_tables_created_from_lines(spark, tmp_path):
    made = {"users": [("f", 1, "Ann", "a@x"), ("f", 2, "NA", "b@x"), ("f", 3, "Bo", "a@x")],
            "products": [("f", 1, "true", "1.5"), ("f", 2, "FALSE", "x")], "transactions": [("f", 1, "7", "1"), ("f", 2, "8", "2")]}
    columns = {"users": "name string, email string", "products": "name string, note string", "transactions": "user_id string, amount string"}
    for table, lines in made.items():
        spark.createDataFrame(lines, f"file_name string, line_no bigint, {columns[table]}").write.parquet(str(tmp_path / f"csv_{table}.parquet"))
    root = run_dir(spark, "created")
    report = rows(loads.create_tables_from_csv(spark, str(tmp_path), root))
    assert report == sorted([
        ("users", 1, "id", "SERIAL", 2), ("users", 2, "name", "VARCHAR(255)", 1), ("users", 3, "email", "VARCHAR(255)", 2),
        ("products", 1, "id", "SERIAL", 2), ("products", 2, "name", "BOOLEAN", 2), ("products", 3, "note", "VARCHAR(255)", 2),
        ("transactions", 1, "id", "SERIAL", 2), ("transactions", 2, "user_id", "INTEGER", 2), ("transactions", 3, "amount", "INTEGER", 2)], key=repr)
    assert rows(spark.read.parquet(f"{root}/tables/users")) == [(1, "Ann", "a@x"), (2, None, "b@x")]
    assert rows(loads.create_tables_from_csv(spark, str(tmp_path), root)) == report


def test_quarantined_records_are_stored_once_their_schema_is_known(spark, sf0001, tmp_path):
    from cdclake.sources.catalog import SchemaCatalog
    from cdclake.streaming.sources import store_stream
    full, topic, path = reports.catalog(spark, sf0001), ingest.PRODUCTS.topic, str(tmp_path / "products")
    newest = full.latest(f"{topic}-value")[1]
    store = streams.stage_store(spark, sf0001, str(tmp_path / "store"), [topic])
    lacking = SchemaCatalog([r for r in full.rows if r[0] != newest])
    ingest.await_all([ingest.start_ingest(store_stream(spark, store, [topic]), lacking, ingest.PRODUCTS, path, str(tmp_path / "checkpoint"))])
    records, held = topic_store.read(spark, store, [topic]), lake.read_lake(spark, path).count()
    assert {r.state for r in upkeep.retry_quarantined(spark, path, records, lacking, ingest.PRODUCTS).collect()} == {"quarantined"}
    assert lake.read_lake(spark, path).count() == held
    tried = upkeep.retry_quarantined(spark, path, records, full, ingest.PRODUCTS)
    left = tried.where("state = 'quarantined'").count()
    whole = reports.products_history(spark, sf0001).drop("processed_at")
    assert rows(lake.read_lake(spark, path).select(*whole.columns)) == rows(whole) and whole.count() > held
    upkeep.compact(spark, path, 1 << 30)  # rewriting the history does not bring the quarantine back
    assert ingest.quarantined(spark, path).count() == left > 0
    assert upkeep.retry_quarantined(spark, path, records, full, ingest.PRODUCTS).count() == left
    assert lake.read_lake(spark, path).count() == whole.count()
