"""Topic jobs checked against brute-force Python over the same small tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from avro_reference import compile_reader, compile_resolver, decode_datum
from cdclake.operators import history
from cdclake.plans import reports
from cdclake.sources.catalog import parse_schema

PRODUCTS = "pg_server.public.products"
USERS = "pg_server.public.users"
CHANGE = ("pg_server.public.products", "pg_server.public.transactions", "pg_server.public.users")


class Archive:
    """The archive decoded one record at a time in plain Python."""

    def __init__(self, tables_dir):
        self.schemas = {(r["subject"], r["schema_id"]): r["schema_json"]
                        for r in pq.read_table(f"{tables_dir}/subject_schemas.parquet").to_pylist()}
        rows = pq.read_table(f"{tables_dir}/topic_records.parquet").to_pylist()
        self.records = list({(r["topic"], r["partition"], r["offset"]): r for r in rows}.values())

    def latest(self, subject):
        return max((sid for s, sid in self.schemas if s == subject),
                   key=lambda sid: sid)

    def decode(self, record, reader_subject=None):
        """Decoded value (resolved to the latest schema of reader_subject), or None when undecodable."""
        v = record["value"]
        subject = record["topic"] + "-value"
        if v is None or len(v) < 5 or v[0] != 0:
            return None
        sid = int.from_bytes(v[1:5], "big", signed=True)
        if (subject, sid) not in self.schemas:
            return None
        writer = parse_schema(self.schemas[(subject, sid)])
        try:
            value = decode_datum(v[5:], compile_reader(writer))
        except ValueError:
            return None
        if reader_subject:
            versions = sorted((s2, json) for (s, s2), json in self.schemas.items() if s == reader_subject)
            reader = parse_schema(versions[-1][1])
            value = compile_resolver(writer, reader)(value)
        return value


@pytest.fixture(scope="module")
def archive(sf001):
    return Archive(sf001)


def lag_values(archive):
    out = defaultdict(list)
    for r in archive.records:
        if r["topic"] in CHANGE:
            d = archive.decode(r)
            if d is not None and d["ts_ms"] is not None:
                ts = r["timestamp"]
                ms = int(ts.timestamp() * 1000) if ts.tzinfo else int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
                out[r["topic"]].append(ms - d["ts_ms"])
    return out


def nearest_rank(values, q):
    s = sorted(values)
    return s[max(math.ceil(Decimal(str(q)) * len(s)), 1) - 1]


def test_capture_lag_stats_exact(spark, sf001, archive):
    want = {t: (len(v), min(v), nearest_rank(v, 0.5), nearest_rank(v, 0.99), max(v))
            for t, v in lag_values(archive).items()}
    got = {r.topic: (r.records, r.min_ms, r.p50_ms, r.p99_ms, r.max_ms)
           for r in reports.capture_lag_stats(spark, sf001).collect()}
    assert got == want


def test_approx_lag_quantiles_within_rank_error(spark, sf001, archive):
    values = lag_values(archive)
    for r in reports.approx_capture_lag_quantiles(spark, sf001).collect():
        s = sorted(values[r.topic])
        n = len(s)
        assert r.records == n
        for q, got in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            assert got in s
            lo = s.index(got) + 1
            hi = len(s) - s[::-1].index(got)
            assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n


def test_approx_distinct_keys_within_five_percent(spark, sf001):
    rows = pq.read_table(f"{sf001}/topic_records.parquet").to_pylist()
    exact = defaultdict(set)
    counts = Counter()
    for r in rows:
        counts[r["topic"]] += 1
        if r["key"] is not None:
            exact[r["topic"]].add(r["key"])
    for r in reports.approx_distinct_keys_per_topic(spark, sf001).collect():
        assert r.records == counts[r.topic]
        assert abs(r.keys - len(exact[r.topic])) <= 0.05 * len(exact[r.topic])


def test_approx_heavy_keys_guarantees(spark, sf001):
    rows = pq.read_table(f"{sf001}/topic_records.parquet").to_pylist()
    per_topic = Counter(r["topic"] for r in rows)
    per_key = Counter((r["topic"], r["key"]) for r in rows if r["key"] is not None)
    got = {(r.topic, bytes(r.key)): r.est_records for r in reports.approx_heavy_keys(spark, sf001).collect()}
    for (topic, key), n in per_key.items():
        share = n / per_topic[topic]
        if share >= 0.01:
            assert (topic, key) in got
        if share < 0.005:
            assert (topic, key) not in got
    for (topic, key), est in got.items():
        assert abs(est - per_key[(topic, key)]) <= 0.005 * per_topic[topic]


def test_hot_key_report_matches_counts(spark, sf001, archive):
    counts = defaultdict(Counter)
    for r in archive.records:
        if r["topic"] in CHANGE:
            key = r["key"]
            kid = None
            if key is not None and len(key) >= 5 and key[0] == 0:
                try:
                    kid = decode_datum(key[5:], compile_reader(parse_schema(
                        archive.schemas[(r["topic"] + "-key", int.from_bytes(key[1:5], "big"))])))["id"]
                except (ValueError, KeyError):
                    kid = None
            counts[r["topic"]][kid] += 1
    got = defaultdict(list)
    for r in reports.hot_key_report(spark, sf001, k=5).collect():
        got[r.topic].append((r.rank, r.id, r.records))
    for topic, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or 0))[:5]
        assert sorted(got[topic]) == [(i + 1, k, n) for i, (k, n) in enumerate(ranked)]


def _events(archive, topic):
    out = defaultdict(list)
    for r in archive.records:
        if r["topic"] != topic:
            continue
        d = archive.decode(r, topic + "-value")
        if d is None:
            continue
        rid = d["before"]["id"] if d["op"] == "d" else d["after"]["id"]
        lsn = d["source"]["lsn"]
        out[rid].append(((lsn is not None, lsn or 0, r["offset"], r["partition"]), d))
    for evs in out.values():
        evs.sort(key=lambda e: e[0])
    return out


def money(text):
    if text is None:
        return None
    try:
        v = Decimal(text.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < 10 ** 8 else None


def test_materialize_current_products(spark, sf001, archive):
    want = {}
    for rid, evs in _events(archive, PRODUCTS).items():
        last = evs[-1][1]
        if last["op"] != "d":
            a = last["after"]
            want[rid] = (a["name"], money(a["price"]), a["category"], a["sku"], last["op"], last["ts_ms"])
    got = {r.id: (r.name, r.price, r.category, r.sku, r.last_op, r.last_ts_ms)
           for r in reports.materialize_current_products(spark, sf001).collect()}
    assert got == want


def test_user_email_history(spark, sf001, archive):
    want = []
    for rid, evs in _events(archive, USERS).items():
        prev, n = None, 0
        for i, (_, d) in enumerate([e for e in evs if e[1]["op"] in ("r", "c", "u")]):
            email = d["after"]["email"]
            if i > 0 and email != prev:
                n += 1
                want.append((rid, n, prev, email, d["ts_ms"]))
            prev = email
    got = [(r.id, r.change_no, r.old_email, r.new_email,
            int(r.changed_at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000))
           for r in reports.user_email_history(spark, sf001).collect()]
    assert sorted(got) == sorted(want)


def test_product_price_history(spark, sf001, archive):
    want = []
    for rid, evs in _events(archive, PRODUCTS).items():
        versions, current = [], None
        for _, d in evs:
            if d["op"] == "d":
                if current is not None:
                    current[3] = d["ts_ms"]
                    current = None
                continue
            price = money(d["after"]["price"])
            if current is None or current[1] != price:
                if current is not None:
                    current[3] = d["ts_ms"]
                current = [rid, price, d["ts_ms"], None]
                versions.append(current)
        want += [(v[0], i + 1, v[1], v[2], v[3]) for i, v in enumerate(versions)]

    def ms(t):
        return None if t is None else int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    got = [(r.id, r.version_no, r.price, ms(r.valid_from), ms(r.valid_to))
           for r in reports.product_price_history(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_daily_category_prices(spark, sf001, archive):
    day = lambda d: d["ts_ms"] // 86_400_000
    products = _events(archive, PRODUCTS)
    days = [day(d) for evs in products.values() for _, d in evs]
    prices = defaultdict(list)
    for evs in products.values():
        for end in range(min(days), max(days) + 1):
            past = [d for _, d in evs if day(d) <= end]
            if past and past[-1]["op"] != "d":
                after = past[-1]["after"]
                prices[dt.date(1970, 1, 1) + dt.timedelta(end), after["category"]].append(money(after["price"]))
    want = {}
    for key, all_prices in prices.items():
        known = [p for p in all_prices if p is not None]
        want[key] = (len(all_prices), len(known), *((min(known), max(known), sum(known)) if known else (None,) * 3))
    got = {(r.day, r.category): tuple(r)[2:] for r in reports.daily_category_prices(spark, sf001).collect()}
    assert got == want


def test_purchases_with_buyer_as_of(spark, sf001, archive):
    users, want = _events(archive, USERS), {}
    for rid, evs in _events(archive, "pg_server.public.transactions").items():
        created = [d for _, d in evs if d["op"] == "c"]
        if created:
            after, at = created[-1]["after"], created[-1]["ts_ms"]
            past = [d for _, d in users.get(after["user_id"], []) if d["ts_ms"] <= at]
            buyer = "unknown" if not past else "deleted" if past[-1]["op"] == "d" else "known"
            person = (past[-1]["after"]["name"], past[-1]["after"]["email"]) if buyer == "known" else (None, None)
            want[rid] = (after["user_id"], after["currency"], at, buyer, *person)
    rows = reports.purchases_with_buyer_as_of(spark, sf001).collect()
    got = {r.transaction_id: (r.user_id, r.currency, round(r.purchased_at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000),
                              r.buyer, r.user_name, r.email) for r in rows}
    assert len(rows) == len(want) and got == want
    assert {"known", "deleted"} <= {r.buyer for r in rows}


def test_buyer_is_unknown_before_the_first_user_event(spark):
    head = "id bigint, op string, ts_ms bigint, seq struct<lsn:bigint,offset:bigint>"
    hour = 3_600_000
    users = spark.createDataFrame([(1, "c", 5 * hour, (1, 0), ("Ann", "a@x.org")), (1, "u", 9 * hour, (2, 0), ("Ann B", None)),
                                   (None, "c", 0, (3, 0), ("Nobody", None))], f"{head}, after struct<name:string,email:string>")
    bought = [(1, 5 * hour - 1), (1, 5 * hour), (1, 8 * hour), (1, 30 * hour), (2, 9 * hour), (None, 9 * hour), (1, None)]
    purchases = spark.createDataFrame([(i, "c", at, (i, 0), (user, "1.005", "USD")) for i, (user, at) in enumerate(bought)],
                                      f"{head}, after struct<user_id:bigint,amount:string,currency:string>")
    got = {r.transaction_id: (r.buyer, r.user_name) for r in history.purchases_with_buyer(purchases, users).collect()}
    unknown = ("unknown", None)
    assert got == {0: unknown, 1: ("known", "Ann"), 2: ("known", "Ann"), 3: ("known", "Ann B"), 4: unknown, 5: unknown, 6: unknown}


def test_heartbeat_gaps(spark, sf001, archive):
    beats = sorted({archive.decode(r)["ts_ms"] for r in archive.records
                    if r["topic"] == "__heartbeat.pg_server" and archive.decode(r) is not None})
    want = [(a, b, b - a) for a, b in zip(beats, beats[1:]) if b - a > 3_600_000]
    got = [(int(r.gap_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000),
            int(r.gap_end.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), r.gap_ms)
           for r in reports.heartbeat_gaps(spark, sf001).collect()]
    assert sorted(got) == want


def test_delete_without_tombstone(spark, sf001, archive):
    deletes, tombs = [], []
    for r in archive.records:
        if r["topic"] not in CHANGE:
            continue
        if r["value"] is None:
            tombs.append(r)
        else:
            d = archive.decode(r)
            if d is not None and d["op"] == "d":
                deletes.append(r)
    want = set()
    for d in deletes:
        if not any(t["topic"] == d["topic"] and t["partition"] == d["partition"] and t["key"] == d["key"]
                   and t["offset"] > d["offset"] for t in tombs):
            want.add((d["topic"], d["partition"], d["offset"], "delete_without_tombstone"))
    for t in tombs:
        if not any(d["topic"] == t["topic"] and d["partition"] == t["partition"] and d["key"] == t["key"]
                   and d["offset"] < t["offset"] for d in deletes):
            want.add((t["topic"], t["partition"], t["offset"], "tombstone_without_delete"))
    got = {tuple(r) for r in reports.delete_without_tombstone_check(spark, sf001).collect()}
    assert got == want


def test_quarantine_and_tolerant_decode_agree(spark, sf001, archive):
    bad = {(r["topic"], r["partition"], r["offset"]) for r in archive.records
           if r["topic"] in CHANGE and r["value"] is not None and archive.decode(r) is None}
    got = {(r.topic, r.partition, r.offset) for r in reports.quarantine_corrupt_records(spark, sf001).collect()}
    assert got == bad
    tolerant = reports.topic_decode_tolerant(spark, sf001).collect()
    assert {(r.topic, r.partition, r.offset) for r in tolerant if r.error is not None} == bad
    assert len(tolerant) == len(archive.records)


def test_topic_decode_latest_fails_on_change_topic(spark, sf001):
    with pytest.raises(Exception, match="does not decode"):
        reports.topic_decode_latest(spark, sf001, topic=PRODUCTS).collect()
    assert reports.topic_decode_latest(spark, sf001).count() > 0


def test_flatten_envelope_rows(spark, sf001, archive):
    want = {(r["partition"], r["offset"]) for r in archive.records
            if r["topic"] == PRODUCTS and (r["value"] is None or archive.decode(r) is not None)}
    df = reports.flatten_envelope(spark, sf001)
    assert df.columns[:7] == ["message_key", "before", "after", "source", "op", "ts_ms", "transaction"]
    assert {(r.partition, r.offset) for r in df.collect()} == want


def test_reconcile_products_with_topic(spark, sf001, archive):
    snapshot = {}
    for rid, evs in _events(archive, PRODUCTS).items():
        snaps = [d for _, d in evs if d["op"] == "r"]
        if snaps:
            a = snaps[-1]["after"]
            snapshot[rid] = (a["name"], money(a["price"]), a["category"])
    stored = {r["id"]: (r["name"], r["price"], r["category"])
              for r in pq.read_table(f"{sf001}/db_products.parquet").to_pylist()}
    want = {rid: "missing_in_topic" for rid in stored.keys() - snapshot.keys()}
    want.update({rid: "missing_in_table" for rid in snapshot.keys() - stored.keys()})
    want.update({rid: "different" for rid in stored.keys() & snapshot.keys() if stored[rid] != snapshot[rid]})
    got = {r.id: r.status for r in reports.reconcile_products_with_topic(spark, sf001).collect()}
    assert got == want


def test_utc_buckets_do_not_depend_on_the_session_zone(spark, sf001):
    def snapshot():
        hours = sorted((r.topic, r.hour_start, r.events) for r in reports.hourly_change_counts(spark, sf001).collect())
        days = sorted((r.topic, r.day, r.kind, r.records) for r in reports.change_counts_by_op(spark, sf001).collect())
        return hours, days, reports.replay_from_time(spark, sf001).count()
    utc = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted[1:] == utc[1:]
    assert [(t, n) for t, _, n in shifted[0]] == [(t, n) for t, _, n in utc[0]]


def test_transaction_totals_add_up(spark, sf001):
    current = reports.materialize_current_transactions(spark, sf001).collect()
    users = {r.id: (r.name, r.email) for r in reports.materialize_current_users(spark, sf001).collect()}
    spent, per_user = defaultdict(list), Counter(r.user_id for r in current)
    for r in current:
        spent[r.user_id, r.currency].append(r.amount)
    rows = reports.transaction_totals_by_user(spark, sf001).collect()
    assert len(rows) == len(spent) and sum(r.purchases for r in rows) == len(current)
    for r in rows:
        amounts = spent[r.user_id, r.currency]
        known = [a for a in amounts if a is not None]
        assert (r.purchases, r.total) == (len(amounts), sum(known) if known else None)
        assert (r.user_known, (r.name, r.email)) == (r.user_id in users, users.get(r.user_id, (None, None)))
        assert (r.user_purchases, r.rule_kept) == (per_user[r.user_id], per_user[r.user_id] == 1)


def test_daily_sales_follow_corrections_and_deletes(spark, sf001, archive, tmp_path):
    from cdclake.plans import streams
    from cdclake.sinks import lake
    amounts, buyers = defaultdict(list), defaultdict(set)
    for evs in _events(archive, "pg_server.public.transactions").values():
        bought, last = [d["ts_ms"] for _, d in evs if d["op"] == "c"], evs[-1][1]
        if bought and last["op"] != "d":
            key = (dt.date(1970, 1, 1) + dt.timedelta(milliseconds=bought[-1]), last["after"]["currency"])
            amounts[key].append(money(last["after"]["amount"]))
            buyers[key].add(last["after"]["user_id"])
    want = {k: (len(v), len(buyers[k]), sum(a for a in v if a is not None) if any(a is not None for a in v) else None) for k, v in amounts.items()}
    root = str(tmp_path / "run")
    for attempt in range(2):  # a further run with the same folder counts nothing twice
        got = streams.stream_daily_sales(spark, sf001, root=root, records_per_file=500, files_per_batch=2).collect()
        assert {(r.day, r.currency): (r.purchases, r.buyers, r.total) for r in got} == want and len(got) == len(want)
    assert len(lake.batches(spark, f"{root}/purchases")) > 2


def test_lines_are_traced_to_the_topic(spark, sf001, archive):
    from cdclake.plans import upkeep
    read = lambda name: pq.read_table(f"{sf001}/{name}.parquet").to_pylist()
    clean = lambda cell: None if cell in (None, "", "NA", "N/A", "null", "None") else cell
    stored, events, want = {r["email"]: r for r in read("db_users")}, _events(archive, USERS), {}
    for line in read("csv_users"):
        name, email = clean(line["name"]), clean(line["email"])
        row = stored.get(email)
        if email is None or len(email) > 255 or len(name or "") > 255:
            stage, row = "rejected", None
        elif row is None:
            stage = "not_stored"
        elif row["name"] != name:
            stage = "ignored"
        elif row["id"] not in events:
            stage = "not_captured"
        else:
            last = events[row["id"]][-1][1]
            stage = "deleted" if last["op"] == "d" else \
                "arrived" if (last["after"]["name"], last["after"]["email"]) == (name, email) else "changed"
        want[line["file_name"], line["line_no"]] = (row and row["id"], stage)
    got = upkeep.trace_csv_lines(spark, sf001)
    assert {(r.file_name, r.line_no): (r.id, r.stage) for r in got.where("table_name = 'users'").collect()} == want
    assert got.count() == sum(len(read(f"csv_{name}")) for name in ("users", "products", "transactions"))


def millis(time):
    return (time - dt.datetime(1970, 1, 1, tzinfo=time.tzinfo)) // dt.timedelta(milliseconds=1)


def test_counts_by_hour_and_kind_and_late_records(spark, sf001, archive):
    hours, kinds, late = defaultdict(lambda: [0, 0]), Counter(), {}
    for r in archive.records:
        if r["topic"] not in CHANGE:
            continue
        d = archive.decode(r)
        kinds[r["topic"], r["timestamp"].date(), "tombstone" if r["value"] is None else d["op"] if d else "undecodable"] += 1
        if d:
            lag = millis(r["timestamp"]) - d["ts_ms"]
            hour = hours[r["topic"], d["ts_ms"] // 3_600_000]
            hour[0] += 1
            if lag > 600_000:
                hour[1] += 1
                late[r["topic"], r["partition"], r["offset"]] = (d["ts_ms"], lag)
    assert {(r.topic, r.day, r.kind): r.records for r in reports.change_counts_by_op(spark, sf001).collect()} == kinds
    got = reports.hourly_change_counts(spark, sf001).selectExpr("topic", "unix_millis(hour_start) div 3600000 AS hour", "events", "late").collect()
    assert {(r.topic, r.hour): [r.events, r.late] for r in got} == hours
    got = reports.late_record_report(spark, sf001).selectExpr("topic", "partition", "offset", "unix_millis(event_time) AS at", "lag_ms").collect()
    assert {(r.topic, r.partition, r.offset): (r.at, r.lag_ms) for r in got} == late and late


def test_tombstones_name_the_removed_ids(spark, sf001, archive):
    def key_id(r):
        reader = compile_reader(parse_schema(archive.schemas[r["topic"] + "-key", int.from_bytes(r["key"][1:5], "big")]))
        return decode_datum(r["key"][5:], reader)["id"]
    want = {(r["topic"], r["partition"], r["offset"]): (r["key"], key_id(r)) for r in archive.records if r["topic"] in CHANGE and r["value"] is None}
    got = {(r.topic, r.partition, r.offset): (bytes(r.key), r.id) for r in reports.tombstone_report(spark, sf001).collect()}
    assert got == want and want


def test_changes_merged_into_the_stored_products(spark, sf001, archive):
    want = {r["id"]: (r["name"], r["price"], r["category"]) for r in pq.read_table(f"{sf001}/db_products.parquet").to_pylist()}
    for rid, evs in _events(archive, PRODUCTS).items():
        last = evs[-1][1]
        want.pop(rid, None)
        if last["op"] != "d":
            want[rid] = (last["after"]["name"], money(last["after"]["price"]), last["after"]["category"])
    assert {r.id: (r.name, r.price, r.category) for r in reports.upsert_changes_into_products(spark, sf001).collect()} == want


def test_history_rows_of_users_and_purchases(spark, sf001, archive):
    """The streams append these same rows, which their own tests compare."""
    def label(amount):
        return "Large" if amount is None or amount >= 1000 else "Medium" if amount >= 100 else "Small"

    def user(a):
        email = a["email"]
        return a["id"], a["name"], email, None if email is None else email.partition("@")[2], None if a["name"] is None else len(a["name"])

    def purchase(a):
        amount = money(a["amount"])
        return a["id"], a["user_id"], amount, a["currency"], label(amount), None if a["currency"] is None else a["currency"] == "USD"
    shown = {"users": (user, (None,) * 5, reports.users_history, ["user_id", "user_name", "email", "email_domain", "name_length"]),
             "transactions": (purchase, (None,) * 4 + ("Large", None), reports.transactions_history,
                              ["transaction_id", "user_id", "amount_decimal", "currency", "amount_category", "is_usd"])}
    for name, (row, blank, job, columns) in shown.items():
        want = {}
        for r in archive.records:
            if r["topic"] == f"pg_server.public.{name}":
                d = archive.decode(r, r["topic"] + "-value")
                if d or r["value"] is None:
                    want[r["partition"], r["offset"]] = row(d["after"]) if d and d["after"] else blank
        got = job(spark, sf001).select("kafka_partition", "kafka_offset", *columns).collect()
        assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want and len(got) == len(want)
