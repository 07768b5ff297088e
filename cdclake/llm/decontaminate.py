"""Finding benchmark passages in documents with an FM-index per shard of text.

Words are runs of letters and digits (ASCII upper case lowered; everything
beyond ASCII counts as a letter).  Each run of ``window`` consecutive words of a
benchmark item is searched for, or the whole item if it is shorter.

A task indexes one slice of documents at a time.  Words no item uses cannot be
part of a match: they only part the runs of known words, and runs shorter than
every window are left out, so the index stays small.  A large benchmark is
searched for in blocks, each against all documents.

A NULL or wordless text has no passages, and neither has an item without words.
Repeated documents and items are handled like any others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdclake.llm.batches import map_texts
from cdclake.llm.fm_index import FMIndex
from cdclake.session import materialize, run_dir

WINDOW = 13
#: Words of benchmark items searched for in one pass over the documents.
BLOCK_WORDS = 2_000_000
#: Text indexed at once.
SHARD_BYTES = 8 << 20

_LETTERS = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
_TO_WORDS = bytes(b if b in _LETTERS else 0x20 for b in bytes(range(256)).lower())

SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])


def split_words(text: str | None) -> list[bytes]:
    """The words of a text, lower-cased."""
    return (text or "").encode().translate(_TO_WORDS).split()


class Phrases:
    """The windows of a block of benchmark items, as numbered words."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.ids = list(dict.fromkeys(item for item, _ in items))
        number, rows = {item: k for k, item in enumerate(self.ids)}, defaultdict(dict)
        for item, words in items:
            symbols = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            width = min(window, len(symbols))
            for i in range(len(symbols) - width + 1 if width else 0):
                rows[width][(*symbols[i:i + width], number[item])] = None
        #: Per length: the phrases, and the number of the item each comes from.
        self.by_length = {n: (a[:, :-1], a[:, -1]) for n, found in rows.items() for a in [np.array(list(found), np.int64)]}

    def search(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """Word counts, merged hit ranges (in words) and found items of each text."""
        words = [split_words(t) for t in texts]
        bounds = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
        codes = np.fromiter((s for w in words for s in map(self.vocabulary.get, w, repeat(0))), np.int64, int(bounds[-1]))
        covered, found = np.zeros(len(codes) + 1, np.int64), [np.zeros((0, 2), np.int64)]
        text, source = self._runs(codes, bounds)
        if len(text):
            index = FMIndex(text, len(self.vocabulary))
            for width, (phrases, items) in self.by_length.items():
                low, high = index.count(phrases)
                times = high - low
                suffixes = np.repeat(low, times) + np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
                starts = source[index.locate(suffixes)]
                np.add.at(covered, starts, 1)
                np.add.at(covered, starts + width, -1)
                found.append(np.column_stack([np.searchsorted(bounds, starts, side="right") - 1, np.repeat(items, times)]))
        pairs = np.unique(np.concatenate(found), axis=0)
        return {"n_words": pa.array(np.diff(bounds)), "spans": _spans(np.cumsum(covered[:-1]) > 0, bounds),
                "item_ids": pa.ListArray.from_arrays(_offsets(pairs[:, 0], len(words)), pa.array(self.ids, pa.string()).take(pa.array(pairs[:, 1])))}

    def _runs(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs of known words within a text that a window fits in, each closed by 0, and where each word came from."""
        known = codes > 0
        opens, closes = known.copy(), known.copy()
        opens[1:] &= ~known[:-1]
        closes[:-1] &= ~known[1:]
        edges = bounds[(bounds > 0) & (bounds < len(codes))]
        opens[edges], closes[edges - 1] = known[edges], known[edges - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        long = ends - starts >= min(self.by_length, default=1)
        starts, sizes = starts[long], (ends - starts)[long] + 1
        inside = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        source = np.repeat(starts, sizes) + inside
        return np.where(inside == np.repeat(sizes - 1, sizes), 0, np.append(codes, 0)[source]), source


def _offsets(rows: np.ndarray, n: int) -> pa.Array:
    """List offsets of ``n`` rows whose sorted entries name their row."""
    return pa.array(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32))


def _spans(hit: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Maximal hit ranges of each text, counted from the text's first word."""
    opens, closes = hit.copy(), hit.copy()
    opens[1:] &= ~hit[:-1]
    closes[:-1] &= ~hit[1:]
    edges = bounds[(bounds > 0) & (bounds < len(hit))]
    opens[edges], closes[edges - 1] = hit[edges], hit[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    doc = np.searchsorted(bounds, starts, side="right") - 1
    ranges = pa.StructArray.from_arrays([pa.array(starts - bounds[doc]), pa.array(ends - bounds[doc])], names=["start", "end"])
    return pa.ListArray.from_arrays(_offsets(doc, len(bounds) - 1), ranges)


def _blocks(benchmark: DataFrame, most_words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = split_words(row["text"])
        if size and size + len(words) > most_words:
            yield block
            block, size = [], 0
        block.append((row["item_id"], words))
        size += len(words)
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, keep: list[str] | None = None,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` (merged word ranges to remove) and ``item_ids`` (sorted as strings).

    These three replace columns of the same names.
    """
    added = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(SPAN)),
                          T.StructField("item_ids", T.ArrayType(T.StringType()))])
    names = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    folder, out = run_dir(docs.sparkSession, "passages"), docs
    for k, items in enumerate(_blocks(benchmark, block_words)):
        phrases = Phrases(items, window)
        if k:  # one block at a time holds the workers' memory
            out = materialize(out.withColumnsRenamed({"spans": "__spans", "item_ids": "__items"}), f"{folder}/block{k}")
        out = map_texts(out, "text", lambda texts, p=phrases: p.search(texts.to_pylist()), added,
                        list(dict.fromkeys([*names, "text", *(["__spans", "__items"] if k else [])])), SHARD_BYTES)
        if k:
            out = out.withColumns({"spans": F.expr(MERGE_SPANS), "item_ids": F.array_union("__items", "item_ids")}).drop("__spans", "__items")
    return out.select(*names, "n_words", "spans", F.array_sort("item_ids").alias("item_ids"))


#: Unites the sorted ranges of two searches where they touch.
MERGE_SPANS = """
aggregate(array_sort(concat(__spans, spans)), slice(spans, 1, 0), (done, s) ->
    if(size(done) > 0 and element_at(done, -1).end >= s.start,
       concat(slice(done, 1, size(done) - 1),
              array(named_struct('start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, s.end)))),
       concat(done, array(s))))
"""


def hit_words() -> Column:
    """Words inside ``spans``."""
    return F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")


def contaminated() -> Column:
    """Whether passages make up a twentieth of a document or more."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col("n_words"))
