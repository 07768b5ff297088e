"""Token ids against encoding whole texts at once, and exact round trips."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cdclake.llm import byte_bpe


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_vocabulary()


def odd_texts():
    rng = random.Random(4)
    soup = lambda n: "".join(rng.choice(["a", "b", "é", " ", "  ", "\n", "'", "'re", "'s", "7", "!", "　", "漢", "🙂", "x" * 30]) for _ in range(n))
    return ["", "a", "it's\n\n we'll  go", "a" * 500, " " * 300, "\n" * 90 + "b", "'" * 200, "<|endoftext|>", *(soup(n) for n in (20, 99, 300, 700, 1500))]


def test_chunks_join_as_if_split_at_once():
    for text in odd_texts() * 2:
        for size, overlap in ((40, 20), (64, 33), (150, 40)):
            chunks = [text[i:i + size + overlap] for i in range(0, max(len(text), 1), size)]
            whole, starts = byte_bpe.join_chunks([(c, byte_bpe.piece_starts(c)) for c in chunks], size, overlap)
            assert whole == text and starts.tolist() == byte_bpe.piece_starts(text).tolist()


@pytest.mark.parametrize("size,overlap", [(byte_bpe.CHUNK_CHARS, byte_bpe.OVERLAP), (100, 40)])
def test_ids_and_round_trip(spark, vocabulary, size, overlap):
    texts = [None, *odd_texts(), *odd_texts()[-2:]]
    docs = spark.createDataFrame([(i % 7, t, "own") for i, t in enumerate(texts)], "doc_id bigint, text string, decoded string")
    rows = byte_bpe.encode_and_decode(docs, vocabulary, None, size, overlap).collect()
    encoding = byte_bpe._encoding(vocabulary)
    assert sorted((r.doc_id, r.text or "") for r in rows) == sorted((i % 7, t or "") for i, t in enumerate(texts))
    for r in rows:
        assert bytes(r.decoded) == (r.text or "").encode()
        assert np.frombuffer(r.token_ids, "<u4").tolist() == encoding.encode_ordinary(r.text or "")


def test_no_documents(spark, vocabulary):
    assert byte_bpe.encode_and_decode(spark.createDataFrame([], "doc_id bigint, text string"), vocabulary).count() == 0
