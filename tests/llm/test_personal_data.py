"""Personal data against plain Python.  All addresses and numbers are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from cdclake.llm import jobs, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def plain_spans(text):
    found = [(m.start(), k, m.end()) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return sorted(found)


def spans(rows):
    return [(s.start, s.kind, s.end) for s in rows]


def test_fixed_kinds_equal_plain_python(spark):
    rng, texts = random.Random(6), [None, "", "a@b.c_d@e.f", "a@b..c x@y.z.", "1.2.3.4.5.6.7.8", "é 4111 1111 1111 1111, 4111-1111-1111--1111", "+1 (234) 555-0100 +1+22", "000255.1.1.1 256.1.1.1",
                                    "1 " * 30_000, "7" * 40_000 + " a@" + "b." * 9000 + "c", "\x01 4\x01111 1 1", "@" * 50]
    parts = ["a", "b1", "@", ".", "-", " ", "+", "(", ")", "4111111111111111", "192.168.0.1", "5", "12", "x@y.zz", "é", "%", "_", "\n", "+12345678901", "\x01"]
    texts += ["".join(rng.choices(parts, k=rng.randint(3, 25))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id bigint, text string, base string")
    from pyspark.sql import functions as F
    for row in docs.select("text", personal_data.base_spans(F.col("text")).alias("found")).collect():
        assert spans(row.found) == plain_spans(row.text), row.text[:80]


def member_rows():
    """Sentences that name members by e-mail or phone, or by a number no fixed pattern knows."""
    rows = [f"Please write to member m{i}@example.org today." if i % 2 else f"Please write to member +1 (202) 555-01{i:02d} today." for i in range(40)]
    rows += [f"Please write to member QX-{7000 + i}-{i}Z9 today." for i in range(6)]
    return rows + [f"The part numbered PN{90000 + i}AB was sold." for i in range(20)]


def test_context_discovers_other_identifiers(spark):
    texts = member_rows() + [None, "", member_rows()[41]]
    docs = spark.createDataFrame([(i % 60, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    rows = personal_data.find_personal_data(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        new = [r.text[s.start:s.end] for s in r.spans if s.kind == 4]
        assert spans(r.base) == plain_spans(r.text) and set(spans(r.base)) <= set(spans(r.spans))
        assert new == (re.findall(r"QX-\S+", r.text or "")), r.text


def test_redaction(spark):
    docs = spark.createDataFrame([(1, "é a@b.cc, 10.0.0.1!", 19), (2, "clean text", 99), (3, None, None), (4, "+1.22.33.4455667", 16)], "doc_id bigint, text string, n_chars int")
    rows = {r.doc_id: r for r in personal_data.redact(personal_data.find_personal_data(docs)).collect()}
    assert rows[1].text == "é <EMAIL>, <IP>!" and rows[1].n_chars == len(rows[1].text)
    assert (rows[2].text, rows[2].n_chars, rows[3].text) == ("clean text", 99, None)
    assert rows[4].text == "<PHONE>" and set(rows[1].asDict()) == {"doc_id", "text", "n_chars"}
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_a_common_identifier_stays_whatever_stands_beside_it(spark):
    words = [a + b for a in "bcdfghjklmnpr" for b in ("ata", "elo", "iru", "omi", "uva", "axe", "ebi", "ify", "ogo", "udu", "arn", "est")]
    texts = [f"The {w} standard ISO-8601-2019 {w} applies." for w in words[:150]] + [f"Ask {w} at {w} u{i}@example.org {w} now." for i, w in enumerate(words[:150])]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + member_rows())], "doc_id bigint, text string")
    new = {r.text[s.start:s.end] for r in personal_data.find_personal_data(docs).collect() for s in r.spans if s.kind == 4}
    assert "ISO-8601-2019" not in new and len(new) == 6


def test_texts_with_very_many_matches(spark):
    text = " ".join(f"é user{i}@mail{i % 7}.example.org or AB-{10_000 + i}-X" for i in range(4000))
    docs = spark.createDataFrame([(1, text), (2, "x@y.zz " * 255), (3, "x@y.zz " * 256), (4, "x@y.zz " * 257)], "doc_id bigint, text string")
    for row in personal_data.find_personal_data(docs).collect():
        assert spans(row.base) == plain_spans(row.text)


def test_report_counts_each_kind(spark, tmp_path):
    texts = [None, "", "a@b.cc a@b.cc x@y.zz", "10.0.0.1 and 10.0.0.2, then a@b.cc", "4111 1111 1111 1111", "+1 (234) 555-0100 or 10.0.0.1",
             "a@b.cc 10.0.0.1 4111111111111111 +12345678901", "+12345678901 4111111111111111 10.0.0.1 a@b.cc"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.personal_data_report(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        found, r = plain_spans(text), rows[i]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(kind == k for _, kind, _ in found) for k in range(4)], text
        named = ",".join(f"{personal_data.KINDS[kind]}:{start}:{end}" for start, kind, end in found)
        assert r.base_sha256 == hashlib.sha256(named.encode()).hexdigest()
