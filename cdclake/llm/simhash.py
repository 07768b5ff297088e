"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

A fingerprint bit is set if it is set in more than half of the hashes of a
document's word shingles.  Documents link if their fingerprints differ in at
most ``bits`` bits; a group is everything that such links connect.

Equal texts share one fingerprint, so only distinct fingerprints are compared,
however many copies there are.  Two fingerprints within ``bits`` bits agree on
at least one of ``bits + 1`` sections of the word: each fingerprint goes to one
task per section value, and an index over each task's fingerprints finds the
links, which leave the task as one star per group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdclake.llm.batches import map_texts
from cdclake.llm.components import connected_components
from cdclake.llm.gray_index import GrayIndex
from cdclake.session import materialize, run_dir

SEED = 42
WORD_BITS = 64


def text_fingerprint(text: str | None, words_per_shingle: int) -> int:
    """Fingerprint of one text; 0 if it has no word."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= words_per_shingle:
        return digest(joined, SEED)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts, stops = (ends - sizes).tolist(), ends[words_per_shingle - 1:].tolist()
    hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(starts, stops)], np.uint64)
    return int(majority(hashes))


def majority(hashes: np.ndarray) -> np.uint64:
    """The word whose bits are set where more than half of ``hashes`` have them set."""
    bits = np.zeros(WORD_BITS, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start:start + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0]


def with_fingerprints(docs: DataFrame, words_per_shingle: int = 4, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a bigint column ``fingerprint``; NULL and wordless texts get 0."""
    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        made = np.array([text_fingerprint(t, words_per_shingle) for t in texts.to_pylist()], np.uint64)
        return {"fingerprint": pa.array(made.view(np.int64))}

    return map_texts(docs, "text", compute, T.StructType([T.StructField("fingerprint", T.LongType())]), keep)


def sections(bits: int) -> list[int]:
    """Masks that split the word into ``bits + 1`` sections of nearly equal width."""
    edges = [WORD_BITS * k // (bits + 1) for k in range(bits + 2)]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]


def fingerprint_links(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``bits`` bits, without listing every pair.

    ``fingerprints`` has one row per distinct value of its only column.
    """
    name = fingerprints.columns[0]
    masks = [m - (1 << WORD_BITS) if m >> (WORD_BITS - 1) else m for m in sections(bits)]
    tagged = fingerprints.select(F.col(name).alias("f"), F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("section", "mask"))
    parts = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = tagged.select("f", F.col("section").cast("int"), F.col("f").bitwiseAND(F.col("mask")).alias("value"))
    dealt = dealt.repartition(parts, "section", "value").select("f", "section")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [(np.zeros(0, np.int64), np.zeros(0, np.int32)), *((b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches)]
        f, section = (np.concatenate(c) for c in zip(*columns))
        f = f.view(np.uint64)
        for k, mask in enumerate(sections(bits)):
            own = f[section == k]
            root = GrayIndex(own, bits, mask).components() if len(own) else np.zeros(0, np.int64)
            linked = root != np.arange(len(own))
            yield pa.RecordBatch.from_arrays([pa.array(own[linked].view(np.int64)), pa.array(own[root[linked]].view(np.int64))], names=["a", "b"])

    return dealt.mapInArrow(link, "a bigint, b bigint")


def fingerprint_groups(fingerprinted: DataFrame, bits: int = 4) -> DataFrame:
    """``fingerprint, root, component_id`` of each distinct fingerprint in ``fingerprinted(doc_id, fingerprint, ...)``.

    ``root`` is the same throughout a group; ``component_id`` is the group's
    smallest ``doc_id``, or NULL if none of its rows has one.
    """
    folder = run_dir(fingerprinted.sparkSession, "simhash")
    firsts = materialize(fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), f"{folder}/distinct")
    roots = connected_components(fingerprint_links(firsts.select("fingerprint"), bits))
    rooted = firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    # written, so that a group holding much of the corpus can be joined by many tasks
    smallest = materialize(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), f"{folder}/smallest")
    return materialize(rooted.join(smallest, "root").select("fingerprint", "root", "component_id"), f"{folder}/groups")


def near_duplicate_groups(fingerprinted: DataFrame, bits: int = 4) -> DataFrame:
    """``fingerprinted`` with ``component_id``; repeated rows stay repeated.

    The input is read more than once: pass a written table.
    """
    groups = fingerprint_groups(fingerprinted, bits).drop("root")
    return fingerprinted.drop("component_id").join(groups, "fingerprint")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 4, bits: int = 4) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest ``doc_id``, any one of them if several share it."""
    folder = run_dir(docs.sparkSession, "unique-documents")
    # row numbers are fixed by writing them
    marked = with_fingerprints(docs, words_per_shingle).withColumn("__row", F.monotonically_increasing_id())
    marked = materialize(marked, f"{folder}/marked")
    groups = fingerprint_groups(marked.select("doc_id", "fingerprint"), bits).drop("component_id")
    order = F.struct(F.isnull("doc_id"), "doc_id", "__row")
    kept = marked.select("doc_id", "fingerprint", "__row").join(groups, "fingerprint").groupBy("root").agg(F.min(order)["__row"].alias("__row"))
    return marked.join(kept.select("__row"), "__row", "left_semi").drop("__row", "fingerprint")
