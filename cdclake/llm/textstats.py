"""Document statistics computed over Arrow string buffers with numpy.

A ``Texts`` object views the UTF-8 bytes of many texts as one array.  Words and
lines are byte ranges; equal ranges are found through 64-bit polynomial hashes
salted with the document, so no Python object is made per word.  Two different
words of one document share a hash with probability of about 2**-64.

Words are runs of anything but ASCII white space.  NULL counts as an empty text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_rng = np.random.default_rng(20240229)
BYTE_CODE = _rng.integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
BASE, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _class(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


IS_SYMBOL = _class("#*$%&|<>")
#: Classes of bytes whose share of a text tells prose from debris.
BYTE_CLASSES = {
    "upper": _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "digit": _class("0123456789"),
    "symbol": IS_SYMBOL,
    "shout": _class("!?"),
    "stop": _class(".,;:"),
    "bracket": _class("()[]{}\"'=/\\_@+-~^`"),
}


def powers(n: int) -> np.ndarray:
    """``BASE ** 0 .. n-1`` modulo 2**64."""
    out = np.full(max(n, 1), BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the word, so that sums of hashes do not cancel."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per key: whether it occurs more than once, and whether an equal one stands before it."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later


class Texts:
    """The bytes of an Arrow string array with its documents' and words' ranges."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        low, high = int(bounds[0]), int(bounds[-1])
        self.n = len(column)
        self.data = np.frombuffer(data, np.uint8)[low:high] if high > low else np.zeros(0, np.uint8)
        self.bounds = bounds - low
        self.sizes = np.diff(self.bounds)
        filled = ~IS_SPACE[self.data]
        begins, ends = filled.copy(), filled.copy()
        begins[1:] &= ~filled[:-1]
        ends[:-1] &= ~filled[1:]
        # texts lie side by side: a word also starts and ends at its text's bounds
        first = self.bounds[:-1][self.sizes > 0]
        last = self.bounds[1:][self.sizes > 0] - 1
        begins[first] = filled[first]
        ends[last] = filled[last]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        #: Word ranges per document, and the document of each word.
        self.word_bounds = np.searchsorted(self.starts, self.bounds)
        self.n_words = np.diff(self.word_bounds)
        self.word_doc = np.repeat(np.arange(self.n), self.n_words)

    def per_doc(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each document are set in ``mask``."""
        return self._sums(mask, self.bounds)

    def per_doc_words(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per word over each document's words."""
        return self._sums(values, self.word_bounds)

    @staticmethod
    def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sizes = np.diff(bounds)
        out = np.zeros(len(sizes), np.int64)
        if len(values):
            out[sizes > 0] = np.add.reduceat(values, bounds[:-1][sizes > 0], dtype=np.int64)
        return out

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range; ranges ascend and do not overlap or lie empty."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        sizes = ends - starts
        inside = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        codes = BYTE_CODE[self.data[np.repeat(starts, sizes) + inside]] * powers(int(sizes.max()))[inside]
        return mix(np.add.reduceat(codes, np.cumsum(sizes) - sizes) + sizes.astype(np.uint64))

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def salt(self, docs: np.ndarray) -> np.ndarray:
        return mix(docs.astype(np.uint64) * STEP + np.uint64(1))

    def repeated_window_words(self, word_hash: np.ndarray, width: int = 5) -> np.ndarray:
        """Per document: words that lie in a window of ``width`` words found twice or more in it."""
        count = len(word_hash) - width + 1
        if count <= 0:
            return np.zeros(self.n, np.int64)
        keys = np.zeros(count, np.uint64)
        for k, factor in enumerate(powers(width)):
            keys += word_hash[k:k + count] * factor
        inside = np.flatnonzero(self.word_doc[:count] == self.word_doc[width - 1:])
        twice, _ = repeats(mix(keys[inside]) ^ self.salt(self.word_doc[inside]))
        edge = np.zeros(len(word_hash) + 1, np.int64)
        np.add.at(edge, inside[twice], 1)
        np.add.at(edge, inside[twice] + width, -1)
        return self.per_doc_words(np.cumsum(edge[:-1]) > 0)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Lines that hold a word: their document, and whether an equal line stands before them in it."""
        feeds = np.flatnonzero(self.data == 0x0A)
        starts = np.union1d(self.bounds[:-1][self.sizes > 0], feeds + 1)
        starts = starts[starts < len(self.data)]
        stops = np.searchsorted(feeds, starts)
        ends = np.append(feeds, len(self.data))[stops]
        docs = np.searchsorted(self.bounds, starts, side="right") - 1
        ends = np.minimum(ends, self.bounds[docs + 1])
        worded = np.searchsorted(self.starts, ends) > np.searchsorted(self.starts, starts)
        starts, ends, docs = starts[worded], ends[worded], docs[worded]
        _, later = repeats(self.hashes(starts, ends) ^ self.salt(docs))
        return docs, later

    def code_points(self) -> np.ndarray:
        """Whether a byte starts a code point."""
        return (self.data & 0xC0) != 0x80


def rule_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts per text: words, their code points, symbols, repeated lines and words in repeated windows."""
    t = Texts(column)
    docs, later = t.lines()
    return {
        "n_words": t.n_words,
        "word_chars": t.per_doc(t.code_points() & ~IS_SPACE[t.data]),
        "n_symbols": t.per_doc(IS_SYMBOL[t.data]),
        "n_dup_lines": np.bincount(docs[later], minlength=t.n).astype(np.int64),
        "n_repeat_words": t.repeated_window_words(t.word_hashes()),
    }


#: Names of the columns of ``feature_matrix``, in order.
FEATURES = ("log_words", "log_chars", "word_length", "long_words", "distinct_words", "distinct_pairs", "commonest_word",
            "lines_per_word", "repeated_lines", "non_ascii", *(f"{name}_share" for name in BYTE_CLASSES))


def feature_matrix(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; shares lie in 0..1 and are 0 for a text without words."""
    t = Texts(column)
    words, chars = np.maximum(t.n_words, 1), np.maximum(t.sizes, 1)
    hashes = t.word_hashes()
    salted = hashes ^ t.salt(t.word_doc)
    order = np.argsort(salted, kind="stable")
    first = np.ones(len(order), bool)
    first[1:] = salted[order[1:]] != salted[order[:-1]]
    heads = np.flatnonzero(first)
    runs = np.diff(np.append(heads, len(order)))
    commonest = np.zeros(t.n, np.int64)
    np.maximum.at(commonest, t.word_doc[order[heads]], runs)
    _, pair_later = repeats(mix(hashes[:-1] * BASE + hashes[1:]) ^ t.salt(t.word_doc[1:])) if len(hashes) > 1 else (None, np.zeros(0, bool))
    pairs_later = t.per_doc_words(np.append(pair_later, np.zeros(len(hashes) - len(pair_later), bool)))
    lines, later = t.lines()
    n_lines, n_later = np.bincount(lines, minlength=t.n), np.bincount(lines[later], minlength=t.n)
    lengths = t.ends - t.starts
    columns = [np.log1p(t.n_words), np.log1p(t.sizes), t.per_doc_words(lengths) / words, t.per_doc_words(lengths > 12) / words,
               np.bincount(t.word_doc[order[heads]], minlength=t.n) / words, 1 - pairs_later / words, commonest / words,
               n_lines / words, n_later / np.maximum(n_lines, 1), t.per_doc(t.data > 0x7F) / chars,
               *(t.per_doc(table[t.data]) / chars for table in BYTE_CLASSES.values())]
    return np.column_stack(columns).astype(np.float64)
