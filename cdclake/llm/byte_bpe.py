"""Byte-level BPE token ids of whole texts, and the bytes they stand for.

A text of up to ``chunk_chars`` characters is encoded where it lies.  A longer
one is cut into overlapping chunks that are spread over the cluster and split
into pre-tokens side by side.  Two neighbours' pre-tokens fall back into step
within their overlap; they are joined at the first boundary both have, and the
joined pre-tokens are then encoded.  Where neighbours share no boundary (a word
longer than the overlap), splitting goes on from the last sure one.

The result equals encoding the whole text at once, without special tokens.
NULL counts as an empty text, which has no token.  Equal long texts are encoded once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdclake.llm.batches import map_texts

#: Splits a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 1 << 15
OVERLAP = 1 << 10
#: A boundary this many characters before a chunk's end does not depend on what follows.
GUARD = 16

ADDED = T.StructType([T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.BinaryType())])


def read_vocabulary(path: str | None = None) -> bytes:
    """The rank file at ``path``; by default the multilingual one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _encoding(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines()) if token}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _columns(encoding: tiktoken.Encoding, texts: Iterable[list[int]]) -> tuple[list[bytes], list[bytes]]:
    """Packed ids and decoded bytes; only one text's ids are held as Python numbers."""
    packed, decoded = [], []
    for ids in texts:
        packed.append(np.array(ids, "<u4").tobytes())
        decoded.append(encoding.decode_bytes(ids))
    return packed, decoded


def piece_starts(text: str, start: int = 0) -> np.ndarray:
    """Where the pre-tokens of ``text`` start, from a start on."""
    return np.fromiter((m.start() for m in regex.finditer(PATTERN, text, pos=start)), np.int64)


def join_chunks(chunks: list[tuple[str, np.ndarray]], chunk_chars: int, overlap: int) -> tuple[str, np.ndarray]:
    """The whole text of overlapping ``(text, piece starts)`` chunks in order, and all its piece starts."""
    whole, starts = chunks[0]
    for k, (text, own) in enumerate(chunks[1:], 1):
        offset = k * chunk_chars
        sure = starts[starts < len(whole) - GUARD]
        shared = np.intersect1d(sure[sure >= offset], own + offset)
        whole = whole[:offset] + text
        if len(shared):
            starts = np.concatenate([starts[starts < shared[0]], (own + offset)[own + offset >= shared[0]]])
        else:
            starts = np.concatenate([sure[:-1], piece_starts(whole, int(sure[-1]) if len(sure) else 0)])
    return whole, starts


def encode_and_decode(docs: DataFrame, vocabulary: bytes, keep: list[str] | None = None,
                      chunk_chars: int = CHUNK_CHARS, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with ``token_ids`` (little-endian unsigned 32-bit) and ``decoded`` (bytes) of each text."""
    names = [c for c in (docs.columns if keep is None else keep) if c not in ADDED.names]

    def whole_texts(texts: pa.Array) -> dict[str, pa.Array]:
        encoding = _encoding(vocabulary)
        ids, decoded = _columns(encoding, (encoding.encode_ordinary(t or "") for t in texts.to_pylist()))
        return {"token_ids": pa.array(ids, pa.binary()), "decoded": pa.array(decoded, pa.binary())}

    size = F.coalesce(F.length("text"), F.lit(0))
    short = map_texts(docs.where(size <= chunk_chars), "text", whole_texts, ADDED, names)
    long = docs.where(size > chunk_chars)
    encoded = _encode_long(long.select("text"), vocabulary, chunk_chars, overlap)
    # the digest column is joined under a name no column of ``docs`` can clash with
    keyed = long.select(F.sha2("text", 256).alias("__digest"), *[F.col(f"`{c}`") for c in names])
    return short.unionByName(keyed.join(encoded, "__digest").drop("__digest"))


def _encode_long(texts: DataFrame, vocabulary: bytes, chunk_chars: int, overlap: int) -> DataFrame:
    """``__digest, token_ids, decoded`` of each distinct text."""
    first = F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk_chars))
    chunks = texts.select(F.sha2("text", 256).alias("__digest"), "text", F.posexplode(first).alias("no", "start")).select(
        "__digest", "no", F.substring("text", F.col("start") + 1, F.lit(chunk_chars + overlap)).alias("text"))
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.dropDuplicates(["__digest", "no"]).repartition(parts, "__digest", "no")

    def split(column: pa.Array) -> dict[str, pa.Array]:
        return {"starts": pa.array([piece_starts(t).astype("<i4").tobytes() for t in column.to_pylist()], pa.binary())}

    pieces = map_texts(spread, "text", split, T.StructType([T.StructField("starts", T.BinaryType())]))

    def encode(group: pd.DataFrame) -> pd.DataFrame:
        encoding, group = _encoding(vocabulary), group.sort_values("no")
        text, starts = join_chunks([(t, np.frombuffer(s, "<i4").astype(np.int64)) for t, s in zip(group["text"], group["starts"])],
                                   chunk_chars, overlap)
        cuts, known = [*starts.tolist(), len(text)], {}
        ids = []
        for a, b in zip(cuts, cuts[1:]):
            piece = text[a:b]
            if piece not in known:
                known[piece] = encoding.encode_ordinary(piece)
            ids += known[piece]
        tokens, decoded = _columns(encoding, [ids])
        return pd.DataFrame({"__digest": group["__digest"].iloc[:1], "token_ids": tokens, "decoded": decoded})

    schema = T.StructType([T.StructField("__digest", T.StringType()), *ADDED.fields])
    return pieces.groupBy("__digest").applyInPandas(encode, schema)
