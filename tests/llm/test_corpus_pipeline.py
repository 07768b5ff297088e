"""The whole pipeline over odd rows made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def corpus(spark, folder):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)) + "."
    passage, docs, labels = prose(20), [], []
    for i in range(200):
        text = prose(400 if i == 1 else 60) if i % 4 else prose(60).upper().replace(" ", "!! $$ ")
        docs.append((i, text))
        labels.append((i, int(i % 4 != 0), 0))
    docs += [(300, docs[1][1]), (301, docs[1][1] + " x"), (301, docs[1][1] + " x"), (302, prose(30) + " " + passage), (303, prose(50) + " me@site.example " + prose(9)),
             (None, prose(40)), (None, prose(40))]
    frame = spark.createDataFrame([(i, t, "en", None, len(t), "own") for i, t in docs], "doc_id bigint, text string, lang string, source string, n_chars bigint, score string")
    frame.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return frame


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    docs = corpus(spark, str(tmp_path))
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = docs.collect()
        assert name == "tokens" or docs.columns == columns
    ids = {name: sorted(r.doc_id if r.doc_id is not None else -1 for r in rows) for name, rows in kept.items()}
    clean = [i for i in range(200) if i % 4]
    assert ids["quality"] == [-1, -1, *clean, 300, 301, 301, 302, 303]
    assert ids["near_duplicates"] == [-1, -1, *clean, 302, 303]
    assert ids["benchmarks"] == ids["personal_data"] == ids["tokens"] == [-1, -1, *clean, 303]
    redacted = next(r for r in kept["personal_data"] if r.doc_id == 303)
    assert " <EMAIL> " in redacted.text and redacted.n_chars == len(redacted.text) and redacted.score == "own"
    assert all(r.exact and r.n_tokens > 0 for r in kept["tokens"])


def test_run_on_an_empty_table(spark, tmp_path):
    for table, ddl in (("documents", "doc_id bigint, text string, n_chars int"), ("labels", "doc_id bigint, quality int"), ("benchmark", "item_id bigint, text string")):
        spark.createDataFrame([], ddl).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
