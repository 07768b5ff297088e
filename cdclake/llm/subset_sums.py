"""Integer inner products by table lookup, after the "Four Russians".

Anchors' components are taken in groups of eight dimensions.  For each group a
table holds the sums of all 256 subsets of them.  Another vector is a stack of bit
planes: eight dimensions of one plane are a byte, and that byte's table row is
this plane's share of the scores with all anchors at once.  Shares are added up
from the highest plane down, doubling in between, which gives the exact scores.
"""

from __future__ import annotations

import numpy as np


def narrowest(bound: int) -> type:
    """The smallest signed type that holds all numbers up to ``bound`` in size."""
    return next(t for t in (np.int16, np.int32, np.int64) if bound <= np.iinfo(t).max)


class SubsetSums:
    """Tables of ``anchors``, a matrix of whole numbers with one row per anchor."""

    def __init__(self, anchors: np.ndarray):
        self.anchors, width = anchors.shape
        self.groups = -(-width // 8)
        columns = np.zeros((self.groups * 8, self.anchors), np.int64)
        columns[:width] = anchors.T
        #: No sum over any dimensions is larger than this.
        self.bound = int(np.abs(columns).sum(0).max(initial=0))
        self.tables = np.zeros((self.groups, 256, self.anchors), narrowest(self.bound))
        for k in range(8):
            self.tables[:, 1 << k:2 << k] = self.tables[:, :1 << k] + columns[k::8, None]

    def planes(self, vectors: np.ndarray) -> np.ndarray:
        """Bytes ``[plane, vector, group]`` of whole numbers in two's complement, the sign's plane last."""
        bits = max(int(vectors.max(initial=0)).bit_length(), int(~vectors.min(initial=0)).bit_length()) + 1
        return np.stack([np.packbits((vectors >> k & 1).astype(np.uint8), axis=1, bitorder="little") for k in range(bits)])

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Inner products ``[vector, anchor]``; ``vectors`` are as wide as the anchors."""
        planes = self.planes(vectors)
        kind = narrowest(self.bound << (len(planes) - 1))
        total = np.zeros((len(vectors), self.anchors), kind)
        share, row = (np.empty(total.shape, self.tables.dtype) for _ in range(2))
        for k in range(len(planes) - 1, -1, -1):
            share[:] = 0
            for table, byte in zip(self.tables, planes[k].T):
                share += np.take(table, byte, axis=0, out=row, mode="clip")
            if k == len(planes) - 1:  # the sign's plane counts below zero
                np.subtract(total, share, out=total)
            else:
                total += total
                total += share
        return total
