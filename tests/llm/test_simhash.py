"""Fingerprints, the Gray-order index and whole groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from cdclake.llm import simhash
from cdclake.llm.components import connected_components
from cdclake.llm.gray_index import GrayIndex, gray_rank


def roots(n, pairs):
    """Smallest reachable index of each of ``n`` nodes."""
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def brute_links(words, limit, exact=0):
    return [(i, j) for i in range(len(words)) for j in range(i)
            if (words[i] ^ words[j]).bit_count() <= limit and not (words[i] ^ words[j]) & exact]


def clustered(rng, n):
    """Distinct words: some random, some a few bits from a shared centre."""
    centre, out = rng.getrandbits(64), set()
    while len(out) < n:
        w = rng.getrandbits(64) if rng.random() < 0.4 else centre
        for _ in range(rng.randint(0, 5)):
            w ^= 1 << rng.randrange(64)
        out.add(w)
    return rng.sample(sorted(out), n)


@pytest.mark.parametrize("n,exact", [(1, 0), (2, 0), (9, 0), (300, 0), (700, 0), (300, (1 << 13) - 1)])
def test_index_finds_exactly_the_components(n, exact):
    words = clustered(random.Random(n), n)
    got = GrayIndex(np.array(words, np.uint64), 4, exact).components()
    assert got.tolist() == roots(n, brute_links(words, 4, exact))


def test_gray_rank_orders_single_bit_steps():
    codes = [k ^ (k >> 1) for k in range(1000)]
    assert gray_rank(np.array(codes, np.uint64)).tolist() == list(range(1000))


def test_sections_cover_the_word_once():
    for bits in range(1, 9):
        assert sum(simhash.sections(bits)) == (1 << 64) - 1


def plain_fingerprint(text, k):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c d", "A b  c\td\ne", "a b c d " * 9, "é Ü ß x y"])
def test_fingerprint_of_a_text(text):
    assert simhash.text_fingerprint(text, 4) == plain_fingerprint(text, 4)


def test_groups_equal_brute_force(spark, tmp_path):
    rng, rows = random.Random(5), []
    for i in range(60):
        words = [rng.choice("abcdefghijklm") * rng.randint(1, 4) for _ in range(200)]
        rows.append((i * 3, " ".join(words)))
        for copy in range(rng.randint(0, 3)):  # near copies: one word changed
            words[rng.randrange(200)] = "zz"
            rows.append((i * 3 + 500 - copy, " ".join(words)))
    rows += [(900, None), (901, ""), (902, "  "), (None, rows[0][1]), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    marked = simhash.with_fingerprints(docs)
    marked.write.parquet(str(tmp_path / "marked"))
    got = simhash.near_duplicate_groups(spark.read.parquet(str(tmp_path / "marked"))).collect()
    prints = [plain_fingerprint(t, 4) for _, t in rows]
    root, least = roots(len(rows), brute_links(prints, 4)), {}
    for (doc_id, _), r in zip(rows, root):
        if doc_id is not None:
            least[r] = min(least.get(r, doc_id), doc_id)
    key = lambda r: (r[0] is None, r)
    assert sorted(((r.doc_id, r.component_id) for r in got), key=key) == sorted(((d, least.get(r)) for (d, _), r in zip(rows, root)), key=key)


def test_no_documents(spark):
    marked = simhash.with_fingerprints(spark.createDataFrame([], "doc_id bigint, text string"))
    assert simhash.near_duplicate_groups(marked).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 199), (199, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)} | {200: 199}
