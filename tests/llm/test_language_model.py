"""The byte model against a plain implementation, and word scores against exact counts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from cdclake.llm import language_model, ppm


def plain_counts(texts):
    """Counts of each symbol after each context, as nested dictionaries."""
    counts = defaultdict(Counter)
    for text in texts:
        data = [ppm.START] * ppm.ORDER + [*(text or "").encode(), ppm.END]
        for i in range(ppm.ORDER, len(data)):
            for size in range(ppm.ORDER + 1):
                counts[tuple(data[i - size:i])][data[i]] += 1
    return counts


def plain_probability(counts, context, symbol):
    p, excluded = 1.0, set()
    for size in range(ppm.ORDER, -1, -1):
        here = {s: n for s, n in counts.get(tuple(context[len(context) - size:]), {}).items() if s not in excluded}
        if not here:
            continue
        total = sum(here.values()) + len(here)
        if symbol in here:
            return p * here[symbol] / total
        p *= len(here) / total
        excluded |= set(here)
    return p / (ppm.SYMBOLS - len(excluded))


def plain_score(counts, text):
    data = [ppm.START] * ppm.ORDER + [*(text or "").encode(), ppm.END]
    return sum(math.log10(plain_probability(counts, data[i - ppm.ORDER:i], data[i])) for i in range(ppm.ORDER, len(data)))


def tokens(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


@pytest.mark.parametrize("share", [1 << 20, 64])
def test_scores(spark, monkeypatch, share):
    monkeypatch.setattr(language_model, "SHARE", share)
    rng = random.Random(2)
    make = lambda: " ".join("".join(rng.choices("abcé", k=rng.randint(1, 4))) for _ in range(rng.randint(0, 30)))
    texts = [make() for _ in range(40)] + [None, "", "A a\nB"]
    train = spark.createDataFrame([(t,) for t in texts], "text string")
    asked = texts[:5] + ["zz unseen ñ", None, "", "Abc abc", texts[0]]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(asked)], "doc_id bigint, text string, n_known string")
    corpus = language_model.count_corpus(train)
    rows = sorted(language_model.score_texts(docs, corpus).collect(), key=lambda r: r.doc_id)
    words, counts = Counter(t for text in texts for t in tokens(text)), plain_counts(texts)
    size = sum(words.values()) + 0.5 * (len(words) + 1)
    assert corpus.tokens == sum(words.values()) and len(rows) == len(asked)
    for row, text in zip(rows, asked):
        assert (row.n_tokens, row.n_known) == (len(tokens(text)), sum(words[t] > 0 for t in tokens(text)))
        assert row.word_score == pytest.approx(sum(math.log10((words[t] + 0.5) / size) for t in tokens(text)))
        assert row.byte_score == pytest.approx(plain_score(counts, text))


def test_probabilities_add_up_to_one():
    counts = plain_counts(["abab", "abc", "bb"])
    for context in ([ppm.START] * 4, [97, 98, 97, 98], [1, 2, 3, 97]):
        assert sum(plain_probability(counts, context, s) for s in range(256)) == pytest.approx(1)


def test_no_training_text(spark):
    docs = spark.createDataFrame([(1, "ab c")], "doc_id bigint, text string")
    row = language_model.score_texts(docs, language_model.count_corpus(docs.limit(0))).first()
    assert (row.n_tokens, row.n_known) == (3, 0) and row.byte_score == pytest.approx(-5 * math.log10(256))
    assert language_model.score_texts(docs.limit(0), language_model.count_corpus(docs)).count() == 0
