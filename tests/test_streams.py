"""Streaming jobs: bounded runs equal their batch counterparts, restarts store records once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cdclake.plans import reports, streams

HISTORY_KEY = ["kafka_partition", "kafka_offset"]


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_products_stream_equals_batch_history(spark, sf001):
    cols = ["product_id", "product_name", "price_decimal", "category", "kafka_timestamp",
            "kafka_partition", "kafka_offset", "price_category"]
    streamed = streams.stream_products_to_lake(spark, sf001)
    assert streamed.columns == ["product_id", "product_name", "price_decimal", "category", "processed_at",
                                "kafka_timestamp", "kafka_partition", "kafka_offset", "price_category"]
    assert rows(streamed, cols) == rows(reports.products_history(spark, sf001), cols)


def test_three_streams_match_single_streams(spark, sf0001):
    counts = {r.sink: r.rows for r in streams.run_three_table_streams(spark, sf0001).collect()}
    assert counts["products"] == streams.stream_products_to_lake(spark, sf0001).count()
    assert counts["transactions"] == streams.stream_transactions_to_lake(spark, sf0001).count()
    assert counts["users"] == streams.stream_users_to_lake(spark, sf0001).count()


def test_three_streams_resume_and_take_only_new_records(spark, sf0001, tmp_path):
    archive = spark.read.parquet(f"{sf0001}/topic_records.parquet")
    cut = archive.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    part, root = str(tmp_path / "part"), str(tmp_path / "root")
    archive.filter(F.col("timestamp") < F.lit(cut)).write.parquet(f"{part}/topic_records.parquet")
    spark.read.parquet(f"{sf0001}/subject_schemas.parquet").write.parquet(f"{part}/subject_schemas.parquet")
    held = lambda tables: {r.sink: r.rows for r in streams.run_three_table_streams(spark, tables, root).collect()}
    first = held(part)
    assert held(part) == first
    assert held(sf0001) == {r.sink: r.rows for r in streams.run_three_table_streams(spark, sf0001).collect()} != first


def test_latest_start_skips_what_is_stored(spark, sf0001, tmp_path):
    from cdclake.sinks import topic_store
    from cdclake.streaming.sources import store_stream
    archive = spark.read.parquet(f"{sf0001}/topic_records.parquet")
    root = str(tmp_path / "store")
    topic_store.publish_archive(archive, root)
    stream = store_stream(spark, root, start="latest")
    new = archive.withColumn("offset", F.col("offset") + 10**9).limit(7)
    topic_store.publish_archive(new, root)
    query = stream.writeStream.format("memory").queryName("latest").option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("latest").count() == new.distinct().count()


def test_readers_skip_a_batch_that_has_not_committed(spark, tmp_path):
    from cdclake.sinks.lake import append_batch, read_lake
    table = str(tmp_path / "lake")
    append_batch(spark.range(3), table, "w", 0)
    append_batch(spark.range(4), table, "w", 1)
    (tmp_path / "lake" / "w-000000000001" / "_SUCCESS").rename(tmp_path / "marker")  # as if the job had not ended
    assert read_lake(spark, table).count() == 3


def test_restart_after_write_before_commit_stores_each_record_once(spark, sf001):
    result = streams.resume_stream_after_crash(spark, sf001, records_per_file=300, crash_batch=1)
    assert result.filter(F.col("copies") != 1).count() == 0
    want = {tuple(r) for r in reports.products_history(spark, sf001).select(*HISTORY_KEY).collect()}
    assert {(r.kafka_partition, r.kafka_offset) for r in result.collect()} == want


def test_stream_current_state_equals_materialized(spark, sf001):
    cols = ["id", "name", "price", "category", "sku", "last_op", "last_ts_ms"]
    assert rows(streams.stream_current_state(spark, sf001), cols) == \
        rows(reports.materialize_current_products(spark, sf001), cols)


def test_stream_dedupe_keeps_first_copies(spark, sf001):
    kept = {(r.topic, r.partition, r.offset) for r in streams.stream_dedupe(spark, sf001).collect()}
    want = {(r.topic, r.partition, r.offset) for r in reports.dedupe_redelivered_records(spark, sf001).collect()
            if r.topic.startswith("pg_server.public.")}
    assert kept == want


def test_stream_band_counts_equal_history_counts(spark, sf001):
    got = {r.price_category: r.rows for r in streams.stream_price_band_counts(spark, sf001).collect()}
    history = reports.products_history(spark, sf001).groupBy("price_category").count().collect()
    assert got == {r.price_category: r["count"] for r in history}


def test_window_counts_never_exceed_hourly_counts(spark, sf001):
    windowed = {(r.topic, r.window_start): r.events
                for r in streams.stream_watermarked_window_counts(spark, sf001).collect()}
    hourly = {(r.topic, r.hour_start): r.events for r in reports.hourly_change_counts(spark, sf001).collect()}
    assert windowed and all(n <= hourly[k] for k, n in windowed.items())


def test_windows_lose_exactly_the_late_events(spark, sf001):
    from collections import Counter

    from cdclake.operators.envelopes import decodable, decode_heads
    from cdclake.sources.tables import CHANGE_TOPICS, topic_records
    steps, hour, allowed = 4, 3_600_000, 7_200_000
    archive = spark.read.parquet(f"{sf001}/topic_records.parquet").filter(F.col("topic").isin(list(CHANGE_TOPICS)))
    cuts = archive.agg(F.percentile_approx("timestamp", [i / steps for i in range(1, steps)])).first()[0]
    heads = decodable(decode_heads(topic_records(spark, sf001, CHANGE_TOPICS, ["value", "timestamp"]), reports.catalog(spark, sf001)))
    events = heads.select("topic", F.col("data.ts_ms").alias("ms"), "timestamp").where("ms IS NOT NULL").collect()
    mark, counts, late = 0, Counter(), 0
    for step in range(steps):
        arrived = [e for e in events if sum(e.timestamp > cut for cut in cuts) == step]
        in_time = [e for e in arrived if (e.ms // hour + 1) * hour > mark]
        late += len(arrived) - len(in_time)
        counts.update((e.topic, e.ms // hour * hour) for e in in_time)
        mark = max(mark, *(e.ms - allowed for e in arrived))
    got = {(r.topic, r.ms): r.events for r in streams.stream_watermarked_window_counts(spark, sf001, steps=steps)
           .withColumn("ms", F.unix_millis("window_start")).collect()}
    assert late > 0 and got == {key: n for key, n in counts.items() if key[1] + hour <= mark}


def test_topic_log_matches_tolerant_decode(spark, sf001):
    logged = {(r.topic, r.partition, r.offset): (r.payload is None, r.error is None)
              for r in streams.log_change_topics(spark, sf001).collect()}
    tolerant = {(r.topic, r.partition, r.offset): (r.payload is None, r.error is None)
                for r in reports.topic_decode_tolerant(spark, sf001).collect()
                if r.topic.startswith("pg_server.public.") and not (r.payload is None and r.error is None)}
    assert logged == tolerant


def test_multi_topic_scan_start_position(spark, sf0001):
    start = {"pg_server.public.users": {"0": 5}}
    got = streams.multi_topic_scan(spark, sf0001, topics=["pg_server.public.users"], start=start)
    assert got.filter((F.col("partition") == 0) & (F.col("offset") < 5)).count() == 0
    assert got.filter(F.col("partition") != 0).count() > 0


def test_lake_append_refuses_changed_type(spark, sf001):
    table = streams.lake_append_evolving(spark, sf001)
    assert table.columns == ["kafka_partition", "kafka_offset", "product_id", "price_decimal", "sku"]
    assert dict(table.dtypes)["price_decimal"] == "decimal(10,2)"
    early = table.filter(F.col("sku").isNotNull()).count()
    assert early > 0
    assert table.count() == reports.products_history(spark, sf001).count()


def test_export_copies_rows(spark, sf0001):
    manifest = {r.table_name: r.rows for r in streams.export_lake_tables(spark, sf0001).collect()}
    assert set(manifest) == {"products", "transactions", "users"}
    assert manifest["products"] == streams.stream_products_to_lake(spark, sf0001).count()


@pytest.mark.parametrize("job", ["stream_hourly_counts", "multi_topic_scan"])
def test_stream_jobs_run_on_odd_tables(spark, odd, job):
    assert getattr(streams, job)(spark, odd).count() > 0


def test_dedupe_across_micro_batches_respects_the_window(spark, tmp_path):
    import datetime as dt

    from cdclake.sinks import topic_store
    from cdclake.streaming import ingest, stateful
    from cdclake.streaming.sources import store_stream

    t0 = dt.datetime(2026, 3, 5, 12, 0, 0)
    schema = topic_store.record_schema()
    # Made-up records: k1 re-sent 10 minutes later, k2 re-sent 3 hours later, k3 once, a repeated tombstone.
    first = [(b"k1", b"v1", "t", 0, 0, t0), (b"k2", b"v2", "t", 0, 1, t0), (b"k3", b"v3", "t", 1, 0, t0),
             (b"k4", None, "t", 1, 1, t0)]
    later = [(b"k1", b"v1", "t", 0, 2, t0 + dt.timedelta(minutes=10)),
             (b"k4", None, "t", 1, 2, t0 + dt.timedelta(minutes=20)),
             (b"k2", b"v2", "t", 0, 3, t0 + dt.timedelta(hours=3))]
    store = str(tmp_path / "store")
    topic_store.publish(spark.createDataFrame(first, schema), store)
    topic_store.publish(spark.createDataFrame(later, schema), store)
    q = stateful.start_dedupe(store_stream(spark, store, max_files_per_trigger=1), str(tmp_path / "out"),
                              str(tmp_path / "ckpt"))
    ingest.await_all([q])
    kept = sorted((r.partition, r.offset) for r in stateful.read_deduped(spark, str(tmp_path / "out")).collect())
    assert kept == [(0, 0), (0, 1), (0, 3), (1, 0), (1, 1)]


def test_dedupe_does_not_depend_on_the_cut_into_batches(spark, tmp_path):
    import datetime as dt
    import random

    from cdclake.sinks import topic_store
    from cdclake.sinks.lake import append_batch
    from cdclake.streaming import stateful

    # Made-up records: few keys, re-sent after up to two hours, positions in no order of time.
    rng, t0 = random.Random(5), dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)
    minutes = {key: [0] for key in range(6)}
    for times in minutes.values():
        for _ in range(12):
            times.append(times[-1] + rng.choice([0, 5, 59, 60, 61, 120]))
    made = [(f"k{k}".encode(), None if k == 0 else b"v", "t", rng.randrange(3), t0 + dt.timedelta(minutes=m)) for k, ms in minutes.items() for m in ms]
    rng.shuffle(made)
    records = [(key, value, topic, part, offset, at) for offset, (key, value, topic, part, at) in enumerate(made)]
    expected, groups = [], {}
    for r in sorted(records, key=lambda r: r[5]):
        group = groups.setdefault(r[0], [])
        if group and r[5] - group[-1][5] > dt.timedelta(hours=1):
            expected.append(min(group, key=lambda g: g[3:5]))
            group.clear()
        group.append(r)
    expected += [min(g, key=lambda g: g[3:5]) for g in groups.values()]
    for cuts in (1, 5):
        table = str(tmp_path / f"out{cuts}")
        for i in range(cuts):
            batch = spark.createDataFrame(records[i::cuts], topic_store.record_schema())
            append_batch(stateful.copy_groups(batch, 3600), table, "w", i)
        kept = stateful.read_deduped(spark, table)
        assert kept.columns == ["key", "value", "topic", "partition", "offset", "timestamp"]
        assert sorted((r.partition, r.offset) for r in kept.collect()) == sorted(r[3:5] for r in expected)


def test_one_failing_stream_stops_the_others(spark, sf0001, tmp_path):
    from cdclake.plans.reports import catalog
    from cdclake.plans.streams import stage_store
    from cdclake.streaming import ingest
    from cdclake.streaming.sources import store_stream

    store = stage_store(spark, sf0001, str(tmp_path / "store"), records_per_file=50)
    cat = catalog(spark, sf0001)

    def fail(batch_id):
        raise RuntimeError("made-up sink failure for the test")

    queries = []
    for name, table in ingest.INGEST_TABLES.items():
        hook = fail if name == "users" else None
        queries.append(ingest.start_ingest(
            store_stream(spark, store, [table.topic], max_files_per_trigger=1), cat, table,
            str(tmp_path / "lake" / name), str(tmp_path / "ckpt" / name),
            available_now=False, on_written=hook))
    with pytest.raises(Exception, match="made-up sink failure"):
        ingest.await_all(queries)
    assert not any(q.isActive for q in queries)


def test_streams_over_an_empty_topic_leave_empty_tables(spark, sf0001, tmp_path):
    tables = tmp_path / "tables"
    for t in ("subject_schemas", "db_products", "db_users", "db_transactions", "product_dumps"):
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(str(tables / f"{t}.parquet"))
    spark.read.parquet(f"{sf0001}/topic_records.parquet").filter(F.col("topic") == "__heartbeat.pg_server") \
        .write.parquet(str(tables / "topic_records.parquet"))
    assert streams.stream_products_to_lake(spark, str(tables)).count() == 0
    assert streams.stream_current_state(spark, str(tables)).count() == 0
    counts = {r.sink: r.rows for r in streams.run_three_table_streams(spark, str(tables)).collect()}
    assert counts == {"products": 0, "transactions": 0, "users": 0}


def test_ingest_previews_rows_of_each_batch(spark, sf0001, tmp_path, caplog):
    import logging

    from cdclake.plans.reports import catalog
    from cdclake.plans.streams import stage_store
    from cdclake.streaming import ingest
    from cdclake.streaming.sources import store_stream

    store = stage_store(spark, sf0001, str(tmp_path / "store"), ["pg_server.public.users"])
    with caplog.at_level(logging.INFO, logger="cdclake.streaming.ingest"):
        q = ingest.start_ingest(store_stream(spark, store, ["pg_server.public.users"]), catalog(spark, sf0001),
                                ingest.USERS, str(tmp_path / "lake"), str(tmp_path / "ckpt"), preview_rows=3)
        ingest.await_all([q])
    previews = [r for r in caplog.records if "Row(" in r.getMessage()]
    assert 0 < len(previews) <= 3


def test_state_survives_a_merge_that_is_cut_off(spark, tmp_path):
    from pathlib import Path

    from cdclake.streaming import stateful
    kind = "id bigint, op string, ts_ms bigint, after struct<name:string,price:string,category:string,sku:string>, seq struct<lsn:bigint>"
    event = lambda i, op, lsn: (i, op, lsn, (f"name {lsn}", "1.00", None, None), (lsn,))
    state = str(tmp_path / "state")
    current = lambda: {r.id: r.name for r in stateful.read_state(spark, state).collect()}
    stateful.merge_into_state(spark, spark.createDataFrame([event(i, "c", i) for i in range(9)], kind), state, buckets=2)
    before = current()
    assert before == {i: f"name {i}" for i in range(9)}
    second = spark.createDataFrame([event(1, "u", 20), event(2, "d", 21), event(3, "u", 0)], kind)
    stateful.merge_into_state(spark, second, state, buckets=2)
    after = current()
    assert after == {**{i: n for i, n in before.items() if i != 2}, 1: "name 20"}
    # a write that stopped before its commit: data files without the marker
    (marker,) = Path(state).glob("v00001/_SUCCESS")
    marker.rename(tmp_path / "marker")
    assert current() == before
    stateful.merge_into_state(spark, second, state, buckets=2)
    assert current() == after


@pytest.mark.parametrize("name", ["products", "transactions", "users"])
def test_small_micro_batches_give_the_same_rows_and_quarantine(spark, sf001, tmp_path, name):
    from cdclake.sinks import lake
    from cdclake.streaming import ingest
    stream, root = getattr(streams, f"stream_{name}_to_lake"), str(tmp_path / "run")
    cut = stream(spark, sf001, root=root, batch_bytes=60_000, records_per_file=500)
    assert len(lake.batches(spark, f"{root}/lake/{name}")) > 3
    columns = [c for c in cut.columns if c != "processed_at"]
    assert rows(cut, columns) == rows(stream(spark, sf001), columns) and cut.count() > 1000
    topic = f"pg_server.public.{name}"
    bad = {(r.topic, r.partition, r.offset, r.reason) for r in ingest.quarantined(spark, f"{root}/lake/{name}").collect()}
    assert bad == {(r.topic, r.partition, r.offset, r.reason) for r in reports.quarantine_corrupt_records(spark, sf001).collect() if r.topic == topic}


def test_each_table_has_a_scheduler_pool_of_its_own(spark, sf0001, tmp_path):
    from cdclake.plans.reports import catalog
    from cdclake.streaming import ingest
    from cdclake.streaming.sources import store_stream
    assert spark.sparkContext.getConf().get("spark.scheduler.mode") == "FAIR"
    store, pools = streams.stage_store(spark, sf0001, str(tmp_path / "store")), {}
    for name, table in ingest.INGEST_TABLES.items():
        seen = lambda batch_id, name=name: pools.setdefault(name, spark.sparkContext.getLocalProperty("spark.scheduler.pool"))
        ingest.await_all([ingest.start_ingest(store_stream(spark, store, [table.topic]), catalog(spark, sf0001), table,
                                              str(tmp_path / name), str(tmp_path / f"{name}-checkpoint"), on_written=seen)])
    assert pools == {name: name for name in ingest.INGEST_TABLES}
    assert spark.sparkContext.getLocalProperty("spark.scheduler.pool") is None


def test_publishing_newer_records_skips_older_files(spark, tmp_path):
    import datetime as dt

    from cdclake.sinks import topic_store
    t0, store = dt.datetime(2026, 3, 5), str(tmp_path / "store")
    make = lambda days: spark.createDataFrame([(b"k", b"v", "t", 0, 10 * d, t0 + dt.timedelta(days=d)) for d in days], topic_store.record_schema())
    for days in ([0, 1, 1], [2, 3, 3], [1, 2, 4], [4]):  # with copies inside an archive and of stored records
        topic_store.publish_archive(make(days), store)
    assert sorted(r.offset for r in topic_store.read(spark, store).collect()) == [0, 10, 20, 30, 40]


def test_loading_an_archive_shuffles_it_once(spark, sf0001, tmp_path, monkeypatch):
    from cdclake.sinks import topic_store
    archive, plans = spark.read.parquet(f"{sf0001}/topic_records.parquet"), []
    write = type(archive).write
    monkeypatch.setattr(type(archive), "write", property(lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write.fget(df)))
    topic_store.publish_archive(archive, str(tmp_path / "store"))
    assert plans[-1].count("Exchange ") == 1


def test_loading_an_archive_finds_copies_in_its_one_sort(spark, sf0001, tmp_path, monkeypatch):
    from cdclake.sinks import topic_store
    archive, plans = spark.read.parquet(f"{sf0001}/topic_records.parquet"), []
    write = type(archive).write
    monkeypatch.setattr(type(archive), "write", property(lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write.fget(df)))
    topic_store.publish_archive(archive.unionByName(archive), str(tmp_path / "store"))
    assert plans[-1].count("Sort [") == 1 and "Aggregate" not in plans[-1], plans[-1]
    stored = topic_store.read(spark, str(tmp_path / "store"))
    expected = archive.select(*topic_store.RECORD_COLUMNS).distinct()
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()


def test_streams_read_a_broker_when_given_one(spark, sf0001, tmp_path, monkeypatch):
    from cdclake.streaming.sources import store_stream
    store = streams.stage_store(spark, sf0001, str(tmp_path / "store"))
    # a topic store stands in for the cluster
    monkeypatch.setattr(streams, "kafka_stream", lambda spark, brokers, topics: store_stream(spark, store, topics) if brokers == "b:9092" else None)
    counts = lambda df: {r.sink: r.rows for r in df.collect()}
    assert counts(streams.run_three_table_streams(spark, sf0001, brokers="b:9092")) == counts(streams.run_three_table_streams(spark, sf0001))


def test_topic_log_keeps_no_copy_of_its_records(spark, sf0001, monkeypatch):
    from cdclake.streaming import stateful
    kept, append, cached = [], stateful.append_batch, lambda: set(spark.sparkContext._jsc.getPersistentRDDs())
    before = cached()

    def appended(*args, **options):
        append(*args, **options)
        kept.append(cached() - before)

    monkeypatch.setattr(stateful, "append_batch", appended)
    assert streams.log_change_topics(spark, sf0001).count() > 0
    assert len(kept) >= 2 and not any(kept)


def test_publishing_cuts_records_by_the_memory_they_take(spark, tmp_path, monkeypatch):
    from cdclake.sinks import topic_store
    # the values are made up for the test; all alike, they take next to nothing when compressed
    monkeypatch.setattr(topic_store, "RANGE_BYTES", 100_000, raising=False)
    records = spark.range(20_000).select(
        F.lit(b"k").alias("key"), F.lit(b"v" * 87).alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.col("id").alias("offset"), F.timestamp_seconds(F.col("id")).alias("timestamp"))
    topic_store.publish_archive(records.unionByName(records), f"{tmp_path}/store")
    stored = topic_store.read(spark, f"{tmp_path}/store")
    per_file = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert sum(per_file) == stored.select("offset").distinct().count() == 20_000
    assert max(per_file) < 1500  # 500 records and their copies fill a range; ranges are cut by a sample


def test_reading_deduped_records_deals_them_out_by_the_memory_they_take(spark, tmp_path, monkeypatch):
    from cdclake.sinks import topic_store
    from cdclake.sinks.lake import append_batch
    from cdclake.streaming import stateful
    # the values are made up for the test; nearly all alike, they take next to nothing when compressed
    monkeypatch.setattr(topic_store, "RANGE_BYTES", 100_000)
    records = spark.range(20_000).select(
        F.col("id").cast("string").cast("binary").alias("key"), F.lit(b"v" * 87).alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds(F.col("id")).alias("timestamp"))
    for batch in range(2):  # the second holds a copy of every record, sent a minute later
        sent = records.withColumns({"offset": F.col("offset") + 20_000 * batch, "timestamp": F.col("timestamp") + F.make_dt_interval(mins=F.lit(batch))})
        append_batch(stateful.copy_groups(sent, 3600), f"{tmp_path}/out", "w", batch)
    kept = stateful.read_deduped(spark, f"{tmp_path}/out")
    assert {r.offset for r in kept.select("offset").collect()} == set(range(20_000))
    per_task = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 20_000
    assert max(per_task) < 1000


def test_history_rows_are_written_without_sorting_them(spark, sf0001, tmp_path):
    from cdclake.plans.reports import catalog
    from cdclake.sinks import lake
    from cdclake.streaming import ingest
    records = spark.read.parquet(f"{sf0001}/topic_records.parquet")
    enriched = ingest.enriched_records(records, catalog(spark, sf0001), ingest.PRODUCTS).coalesce(1)  # one task writes both kinds of rows
    table, setting = str(tmp_path / "products"), spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    ingest.batch_writer(table, "w")(enriched, 0)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [executions.apply(i).physicalPlanDescription() for i in range(executions.size())]
    (write,) = [plan for plan in plans if f"{table}/w-" in plan and "WriteFiles" in plan]
    assert "Sort" not in write, write
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == setting
    kinds = {r[lake.REJECTED]: r["count"] for r in enriched.groupBy(lake.REJECTED).count().collect()}
    assert {lake.read_lake(spark, table).count(), ingest.quarantined(spark, table).count()} == set(kinds.values()) and len(kinds) == 2
