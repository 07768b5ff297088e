"""Prediction by partial matching over bytes, from fixed counts.

A text is a start mark, its bytes and an end mark.  The model is a trie of byte
contexts of up to ``ORDER`` bytes with the counts of what follows each.  A byte
is predicted by the longest context that knows it; every longer context that
does not adds the cost of an escape, and its symbols are excluded further down
(escape estimate: as many counts as the context has different symbols).
"""

from __future__ import annotations

import numpy as np

from cdclake.llm.textstats import Texts

ORDER = 4
START, END = 0xFE, 0xFF  # bytes that UTF-8 never uses
SYMBOLS = 256


def symbol_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For every byte and end mark: its ``ORDER`` bytes of context and itself as one number, and its text."""
    sizes = texts.sizes + ORDER + 1
    ends = np.cumsum(sizes)
    padded = np.full(int(ends[-1]) if len(ends) else 0, START, np.uint8)
    padded[ends - 1] = END
    where = np.arange(len(texts.data)) + np.repeat(ends - sizes + ORDER - texts.bounds[:-1], texts.sizes)
    padded[where] = texts.data
    n = max(len(padded) - ORDER, 0)
    keys = np.zeros(n, np.uint64)
    for k in range(ORDER + 1):
        keys <<= np.uint64(8)
        keys |= padded[k:n + k]
    doc = np.repeat(np.arange(texts.n), sizes)[ORDER:]
    real = padded[ORDER:] != START
    return keys[real], doc[real]


def _mask(size: int) -> np.uint64:
    return np.uint64((1 << 8 * size) - 1)


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Index of each key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[place] == keys, place, -1)


class ByteModel:
    """Built from sorted ``(keys, counts)`` per context length 0..ORDER.

    A symbol counted after a context must also be counted after its shorter
    endings, at least as often.
    """

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]]):
        self.keys = [keys for keys, _ in counts]
        self.counts = [n.astype(np.float64) for _, n in counts]
        self.contexts, self.total, self.kinds, self.left, self.left_kinds = [], [], [], [], []
        for size, (keys, n) in enumerate(zip(self.keys, self.counts)):
            context, first, kinds = np.unique(keys >> np.uint64(8), return_index=True, return_counts=True)
            self.contexts.append(context)
            self.total.append(np.add.reduceat(n, first) if len(n) else np.zeros(0))
            self.kinds.append(kinds.astype(np.float64))
            if size and len(n):  # what the next shorter context keeps once this one's symbols are excluded
                parent = _find(self.contexts[size - 1], context & _mask(size - 1))
                taken = np.add.reduceat(self.counts[size - 1][_find(self.keys[size - 1], keys & _mask(size))], first)
                self.left.append(np.maximum(self.total[size - 1][parent] - taken, 0))
                self.left_kinds.append(self.kinds[size - 1][parent] - kinds)
            else:
                self.left.append(np.zeros(0))
                self.left_kinds.append(np.zeros(0))

    def log_probability(self, keys: np.ndarray) -> np.ndarray:
        """log10 of the probability of each key's symbol after its context."""
        out, open_, child = np.zeros(len(keys)), np.arange(len(keys)), np.full(len(keys), -1)
        for size in range(ORDER, -1, -1):
            context = _find(self.contexts[size], (keys[open_] >> np.uint64(8)) & _mask(size))
            symbol = _find(self.keys[size], keys[open_] & _mask(size + 1))
            known, escaped = context >= 0, child >= 0
            n, kinds = np.zeros(len(open_)), np.zeros(len(open_))
            n[known], kinds[known] = self.total[size][context[known]], self.kinds[size][context[known]]
            if size < ORDER and escaped.any():
                n[escaped], kinds[escaped] = self.left[size + 1][child[escaped]], self.left_kinds[size + 1][child[escaped]]
            hit = symbol >= 0
            out[open_[hit]] += np.log10(self.counts[size][symbol[hit]] / (n + kinds)[hit])
            escape = ~hit & (kinds > 0)  # a context whose symbols are all excluded is passed for free
            out[open_[escape]] += np.log10(kinds[escape] / (n + kinds)[escape])
            open_, child = open_[~hit], context[~hit]
        used = self.kinds[0][0] if len(self.kinds[0]) else 0
        out[open_] -= np.log10(max(SYMBOLS - used, 1))
        return out


class KeyValues:
    """A hash table of 64-bit keys and their values, looked up many at a time."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.shift = np.uint64(64 - max(int(4 * len(keys)).bit_length(), 8))
        self.slots, self.values = np.zeros(1 << (64 - int(self.shift)), np.uint64), np.zeros(1 << (64 - int(self.shift)))
        self.taken = np.zeros(len(self.slots), bool)
        self.slots[self._slot(keys)], self.taken[self._slot(keys)] = keys, True
        won = self.slots[self._slot(keys)] == keys
        self.values[self._slot(keys[won])] = values[won]
        order = np.argsort(keys[~won])  # keys that lost their slot are found by search
        self.others, self.other_values = keys[~won][order], values[~won][order]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key (0 if it has none), and whether it has one."""
        slot = self._slot(keys)
        known = (self.slots[slot] == keys) & self.taken[slot]
        values = np.where(known, self.values[slot], 0.0)
        rest = np.flatnonzero(~known)
        place = _find(self.others, keys[rest])
        values[rest[place >= 0]], known[rest[place >= 0]] = self.other_values[place[place >= 0]], True
        return values, known
