"""The FM-index and whole passage searches against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from cdclake.llm import decontaminate
from cdclake.llm.fm_index import FMIndex

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


@pytest.mark.parametrize("seed", range(4))
def test_index_counts_and_locates_every_occurrence(seed):
    rng = random.Random(seed)
    text = [s for _ in range(40) for s in [*(rng.randint(1, 3) for _ in range(rng.randint(1, 30))), 0]]
    index = FMIndex(np.array(text), 3)
    for width in (1, 2, 5):
        phrases = [[rng.randint(1, 3) for _ in range(width)] for _ in range(30)]
        low, high = index.count(np.array(phrases))
        for phrase, a, b in zip(phrases, low, high):
            want = [i for i in range(len(text)) if text[i:i + width] == phrase]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == want


def plain_search(text, items, window):
    words, hit, found = re.findall(WORD, lower(text)), set(), set()
    for item, passage in items:
        p = re.findall(WORD, lower(passage))
        n = min(window, len(p))
        windows = {tuple(p[i:i + n]) for i in range(len(p) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(item)
    return len(words), len(hit), sorted(map(str, found))


@pytest.mark.parametrize("block_words", [10**6, 25])
def test_passages_equal_brute_force(spark, block_words):
    rng = random.Random(9)
    draw = lambda n, letters: " ".join(rng.choice(letters) for _ in range(n))
    items = [(i, draw(rng.randint(1, 12), "abcdé")) for i in range(9)] + [(9, None), (10, " .,"), (3, draw(9, "ab")), (20, "A-b c_7")]
    docs = [(i, draw(rng.randint(0, 60), "abcdéxy")) for i in range(40)]
    docs += [(50, None), (51, ""), (52, items[0][1]), (52, items[0][1]), (None, "x " + items[1][1] * 300), (53, "a.B\nc 7 d")]
    frame = spark.createDataFrame([(i, t, "own") for i, t in docs], "doc_id bigint, text string, spans string")
    got = decontaminate.find_passages(frame, spark.createDataFrame(items, "item_id bigint, text string"), 5, block_words=block_words)
    rows = got.select("doc_id", "text", "n_words", decontaminate.hit_words().alias("hit"), "item_ids", "spans").collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert (r.n_words, r.hit, r.item_ids) == plain_search(r.text, items, 5)
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "item_id bigint, text string")
    row = decontaminate.find_passages(docs, none).select("*", decontaminate.contaminated().alias("bad")).first()
    assert (row.n_words, row.spans, row.item_ids, row.bad) == (2, [], [], False)
    assert decontaminate.find_passages(docs.limit(0), none).count() == 0
