"""Spelling variants against comparing all words with all."""

from __future__ import annotations

import random

import pytest

from cdclake.llm import spelling


def one_edit(a, b):
    """Whether b is a with one character inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_groups(counts, ratio):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f is not None and counts[f] >= ratio * counts[w] else None for w, f in form.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {w: (counts[w], form[w], counts.get(form[w]), len(near[w]), root(w)) for w in counts}


@pytest.mark.parametrize("block_words,ratio", [(1024, 5), (4, 2)])
def test_groups_equal_brute_force(spark, monkeypatch, block_words, ratio):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    rng, counts = random.Random(block_words), {}
    for _ in range(150):
        word = "".join(rng.choices("abé😀", k=rng.randint(1, 7)))
        counts[word] = rng.choice([1, 2, 5, 5, 30, 200])
    counts |= {"colour" * 30: 9, "colour" * 30 + "s": 90, "colour" * 30 + "sx": 900, "zz\0": 3}
    rows = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), ratio).collect()
    assert {r.word: (r.n, r.form, r.form_n, r.n_near, r.root) for r in rows} == plain_groups(counts, ratio)
    assert len(rows) == len(counts)


def test_counted_words(spark):
    docs = spark.createDataFrame([(1, "Éclair ÉCLAIR, abcdef_ABCDEF2abcdef", "x"), (2, None, "y"), (3, "", "z"), (None, "abcdef Abc", "z")],
                                 "doc_id long, text string, word string")
    words = spelling.words_of(docs)
    assert sorted(r.word for r in words.where("doc_id = 1").collect()) == ["abcdef"] * 3 + ["Éclair", "Éclair"]
    assert {tuple(r) for r in spelling.count_words(words, 6, 2).collect()} == {("abcdef", 4), ("Éclair", 2)}


def test_no_words_and_null_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    row = spelling.group_variants(spark.createDataFrame([(None, 7)], "word string, n int")).first()
    assert tuple(row) == (None, 7, None, None, 0, None)
