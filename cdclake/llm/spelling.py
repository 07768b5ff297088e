"""Grouping spelling variants: words one inserted, deleted or replaced character apart.

Two words are near if their common prefix and common suffix together reach the
longer word's length less one.  Words are held as padded code-point matrices,
and tiles of words are compared with each other densely.

One edit cannot touch both the first and the last half of a word, so near words
share one of them: only words that do are compared, however many words there
are.  Groups of any size are spread over tasks, and what leaves a task is one row
per word: how many near words it has met, and the commonest of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdclake.llm.tiles import compared, deal_tiles, tiles
from cdclake.session import materialize, run_dir

#: Latin letters, accented ones included.
LETTERS = r"[A-Za-zÀ-ÿ]+"
BLOCK_WORDS = 1024
#: How many times commoner than a word its form has to be.
RATIO = 5


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of letters in every whole text, lower-cased in A-Z; a NULL text has none."""
    runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def count_words(words: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word, n`` of the words that are long and common enough."""
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def group_variants(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``word, n, form, form_n, n_near, root`` for every row of ``counts(word, n)``.

    ``n_near`` counts a word's near words.  Its form is the commonest of them
    (ties: the first in code-point order) if that is ``ratio`` times as common
    or more, else NULL.  ``root`` is reached by following forms to the last.
    Words are taken to stand in ``counts`` once; NULL words get no near ones.
    """
    folder = run_dir(counts.sparkSession, "spelling")
    counts = materialize(counts.select("word", F.col("n").cast("long").alias("n")), f"{folder}/counts")
    near = _near_words(counts, folder).groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct("rank", "best")).alias("first"))
    form_n = -F.col("first.rank")
    found = counts.join(near, "word", "left").withColumn("fits", F.coalesce(form_n >= ratio * F.col("n"), F.lit(False))).select(
        "word", "n", F.when(F.col("fits"), F.col("first.best")).alias("form"), F.when(F.col("fits"), form_n).alias("form_n"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"))
    found = materialize(found, f"{folder}/forms")
    return found.join(_roots(found, folder), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _near_words(counts: DataFrame, folder: str) -> DataFrame:
    """``word, near, rank, best``: per word and task, the number of near words and the commonest (``rank`` is -n)."""
    # pairs are sought among words of which the longer has ``longest`` code points; both are at least twice as long as ``half``
    sized = counts.where("word is not null").withColumn("longest", F.explode(F.array(F.length("word"), F.length("word") + 1)))
    half = F.expr("int((longest - 1) / 2)")
    sides = F.explode(F.array(*[F.struct(F.lit(k).alias("side"), part.alias("part")) for k, part in enumerate(
        (F.substring("word", F.lit(1), half), F.expr("right(word, int((longest - 1) / 2))")))])).alias("key")
    keyed = materialize(sized.select("longest", sides, "word", "n").select("longest", "key.side", "key.part", "word", "n"), f"{folder}/keyed")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first, last in compared(batches, 3):
            yield near_in_tiles(table, first, last)

    dealt = deal_tiles(keyed, ["longest", "side", "part"], "word", BLOCK_WORDS)
    return dealt.mapInArrow(search, "word string, near bigint, rank bigint, best string")


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matrices of code points, padded with zeros: words from the left, words read backwards; and their lengths."""
    sizes = np.fromiter(map(len, words), np.int32, len(words))
    width = max(int(sizes.max(initial=0)), 1)
    forward = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)
    forward = forward.astype(np.min_scalar_type(forward.max(initial=0)))  # narrow cells compare faster
    places = sizes[:, None] - 1 - np.arange(width)
    return forward, np.where(places >= 0, np.take_along_axis(forward, np.maximum(places, 0), 1), 0), sizes


def common_start(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row of ``a`` and of ``b``, how many leading columns are equal."""
    length, equal = np.zeros((len(a), len(b)), np.int16), np.ones((len(a), len(b)), bool)
    for k in range(a.shape[1]):
        equal &= a[:, k, None] == b[:, k]
        if not equal.any():
            break
        length += equal
    return length


def near_in_tiles(table: pa.Table, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    """Near words among the rows of ``table`` that are to be compared, summed up per word."""
    words, n = table.column("word").to_pylist(), table.column("n").to_numpy()
    longest, side = table.column("longest").to_numpy(), table.column("side").to_numpy()
    forward, backward, sizes = code_points(words)
    found = []
    for rows, columns, asked in tiles(first, last):
        longer, shorter = np.maximum(sizes[rows, None], sizes[columns]), np.minimum(sizes[rows, None], sizes[columns])
        asked &= longer == longest[rows, None]
        start = np.minimum(common_start(forward[rows], forward[columns]), shorter)
        end = np.minimum(common_start(backward[rows], backward[columns]), shorter)
        near = asked & (start + end >= longer - 1) & ((start < longer) | (shorter < longer))
        # words that share both halves meet twice; the first half counts
        near &= (side[rows, None] == 0) | (start < (longest[rows, None] - 1) // 2)
        a, b = np.nonzero(near)
        found.append((a + rows.start, b + columns.start))
    a, b = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (zip(*found) if found else ((), ())))
    word, other = np.concatenate([a, b]), np.concatenate([b, a])
    # of each word's near ones, the commonest; ties go to the first in code-point order, which is that of UTF-8
    place = np.empty(len(words), np.int64)
    place[pc.sort_indices(table.column("word").cast(pa.binary())).to_numpy()] = np.arange(len(words))
    order = np.lexsort((place[other], -n[other], word))
    heads, near = np.unique(word[order], return_index=True, return_counts=True)[1:]
    word, best = word[order][heads], other[order][heads]
    text = table.column("word").combine_chunks()
    return pa.RecordBatch.from_arrays([text.take(pa.array(word)), pa.array(near), pa.array(-n[best]), text.take(pa.array(best))],
                                      names=["word", "near", "rank", "best"])


def _roots(found: DataFrame, folder: str) -> DataFrame:
    """``word, root`` of words with a form.  Each step doubles how far ``root`` has come; forms grow commoner, so none leads back."""
    roots, step, open_ = found.where("form is not null").select("word", F.col("form").alias("root")), 0, True
    while open_:
        step += 1
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved"))
        moved = materialize(moved, f"{folder}/roots{step}")
        roots, open_ = moved.select("word", "root"), not moved.where("moved").isEmpty()
    return roots
