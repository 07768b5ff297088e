"""An FM-index over integer symbols with a wavelet matrix, in numpy.

The indexed sequence is made of runs of symbols 1, 2, ..., each closed by a 0.
``count`` narrows the suffix range of many equally long phrases at once, from
their last symbol backwards; ``locate`` walks from each suffix to the nearest
sampled position.  Runs are sampled at their start, so a walk never leaves one.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; each 0 counts as smaller than the next one."""
    n = len(text)
    # distinct ranks for the closing zeros end every comparison within a run
    zeros = text == 0
    rank = np.where(zeros, np.cumsum(zeros) - 1, text.astype(np.int64) + zeros.sum())
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:n - step] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        fresh = np.ones(n, np.int64)
        fresh[1:] = key[order[1:]] != key[order[:-1]]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(fresh) - 1
        if fresh.all():
            return order
        step *= 2


class WaveletMatrix:
    """Ranks of symbols in prefixes of a sequence, one bit of the symbols per level."""

    def __init__(self, symbols: np.ndarray, top: int):
        self.bits = range(max(int(top).bit_length(), 1) - 1, -1, -1)
        self.levels = []
        for bit in self.bits:
            ones = (symbols >> bit & 1).astype(bool)
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs in the first ``end`` places."""
        start = np.zeros_like(end)
        for bit, (ones, zeros) in zip(self.bits, self.levels):
            one = (symbol >> bit & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start

    def symbol_at(self, place: np.ndarray) -> np.ndarray:
        out = np.zeros_like(place)
        for ones, zeros in self.levels:
            one = ones[place + 1] > ones[place]
            out = 2 * out + one
            place = np.where(one, zeros + ones[place], place - ones[place])
        return out


class FMIndex:
    """Counts and locates phrases in ``text``; symbols are 1..``top``, and 0 closes each run."""

    def __init__(self, text: np.ndarray, top: int):
        text = text.astype(np.int64)
        order = suffix_order(text)
        before = text[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top + 1))])
        self.tree = WaveletMatrix(before, top)
        opens = np.ones(len(text), bool)
        opens[1:] = text[:-1] == 0
        self.sampled = (order % SAMPLE == 0) | opens[order]
        self.place = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def count(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix range of each row of ``phrases``; it is empty where the phrase does not occur."""
        low, high = self.first[phrases[:, -1]], self.first[phrases[:, -1] + 1]
        for symbol in phrases.T[-2::-1]:
            low, high = (self.first[symbol] + self.tree.rank(symbol, x) for x in (low, high))
        return low, np.maximum(low, high)

    def locate(self, suffix: np.ndarray) -> np.ndarray:
        """Text position of each suffix."""
        out, steps, left = np.zeros_like(suffix), 0, np.arange(len(suffix))
        while len(left):
            done = self.sampled[suffix]
            out[left[done]] = self.samples[self.place[suffix[done]]] + steps
            left, suffix, steps = left[~done], suffix[~done], steps + 1
            symbol = self.tree.symbol_at(suffix)
            suffix = self.first[symbol] + self.tree.rank(symbol, suffix)
        return out
