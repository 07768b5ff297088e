"""Document statistics against plain Python, and held-out accuracy of rules and trees."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cdclake.llm import quality_model, quality_rules
from cdclake.llm.boosting import fit
from cdclake.llm.textstats import feature_matrix, rule_statistics

WORD = r"[^\x20\x09-\x0D]+"


def plain_statistics(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts, covered, seen, repeated = Counter(windows), set(), set(), 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered |= set(range(i, i + 5))
    for line in (text or "").split("\n"):
        if re.search(WORD, line):
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered))


def counted(texts):
    made = rule_statistics(pa.array(texts, pa.string()))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return [tuple(int(made[n][i]) for n in names) for i in range(len(texts))]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab \n\té#\x0b\x1c |", max_size=60)), max_size=8))
def test_statistics_equal_plain_python(texts):
    assert counted(texts) == [plain_statistics(t) for t in texts]


def test_statistics_of_odd_texts():
    texts = ["", None, " \n ", "a", "a b c d e " * 40_000, "x\r\nx\nx", "a\n" * 3]
    assert counted(texts) == [plain_statistics(t) for t in texts]
    assert np.isfinite(feature_matrix(pa.array(texts))).all()
    assert feature_matrix(pa.array([], pa.string())).shape[0] == 0


def made_up_corpus(spark, rows=600):
    """Prose (label 1) against shouted or symbol-laden debris (label 0), made up for the test."""
    rng = random.Random(3)
    docs, labels = [], []
    for i in range(rows):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 90))]
        good = i % 3 != 0
        text = " ".join(words) + "." if good else " ".join(w.upper() + "!!" if i % 2 else w + "$$|" for w in words)
        docs.append((i, text, "src"))
        labels.append((i, int(good)))
    docs += [(rows, None, None), (rows + 1, "", "src"), (0, docs[0][1], "src"), (None, "loose text", None)]
    labels += [(rows, None), (None, 1), (5, 1)]
    return (spark.createDataFrame(docs, "doc_id bigint, text string, score string"),
            spark.createDataFrame(labels, "doc_id bigint, quality int"))


def test_trees_tell_held_out_documents_apart(spark):
    docs, labels = made_up_corpus(spark)
    from pyspark.sql import functions as F
    trees = quality_model.fit_quality(docs, labels, where=F.col("doc_id") % 5 != 0)
    rows = quality_model.score_quality(docs, trees).collect()  # the old column "score" gives way
    assert len(rows) == 604 and all(0 <= r.score <= 1 for r in rows)
    held = [(r.score >= 0.3) == (r.doc_id % 3 != 0) for r in rows if r.doc_id is not None and r.doc_id % 5 == 0 and r.doc_id < 600]
    assert np.mean(held) > 0.97


def test_rules_reject_debris_and_keep_prose(spark):
    docs, labels = made_up_corpus(spark)
    rules = quality_rules.learn_rules(docs, labels)
    assert rules and all(r.conditions for r in rules)
    rows = quality_rules.with_statistics(docs).select("doc_id", quality_rules.verdict(rules).alias("kept"),
                                                     quality_rules.fired_rule(rules).alias("rule")).collect()
    known = [r for r in rows if r.doc_id is not None and r.doc_id < 600]
    assert np.mean([r.kept == (r.doc_id % 3 != 0) for r in known]) > 0.97
    assert all(r.kept == (r.rule is None) for r in rows)


def test_without_labels_everything_is_kept(spark):
    docs, labels = made_up_corpus(spark)
    assert quality_rules.learn_rules(docs, labels.limit(0)) == []
    trees = quality_model.fit_quality(docs, labels.limit(0))
    assert {r.score for r in quality_model.score_quality(docs, trees).collect()} == {0.5}
    assert quality_model.score_quality(docs.limit(0), trees).count() == 0


@pytest.mark.parametrize("share", [0.2, 0.9])
def test_trees_learn_an_interaction(share):
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > share) ^ (x[:, 1] > 0.5)).astype(float)
    trees = fit(x[:3000], y[:3000])
    assert ((trees.scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
