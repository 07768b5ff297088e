"""A hierarchical index over fingerprints in Gray order, for links within a few bits.

Fingerprints sorted by their rank in the reflected Gray code stand next to ones
that share many bits.  Equal-sized runs of them form groups, groups form larger
groups, and each group keeps the bits on which all its members agree.  Bits that
a parent already holds are left out of its children, so a search adds up the
differences from the top down and drops a whole group once they exceed the limit.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
#: (query, group) pairs compared at once, at most; more queries are split.
FRONTIER = 2_000_000


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Position of each 64-bit word in the reflected Gray code."""
    x = x.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        x ^= x >> np.uint64(shift)
    return x


class GrayIndex:
    """Groups over distinct fingerprints; ``exact`` masks bits that must agree fully."""

    def __init__(self, fingerprints: np.ndarray, limit: int, exact: int = 0):
        self.order = np.argsort(gray_rank(fingerprints), kind="stable")
        self.words, self.limit, self.exact = fingerprints[self.order], limit, np.uint64(exact)
        both, either = self.words, self.words
        agreed = [(np.full(len(both), ~np.uint64(0)), both)]
        while len(both) > FANOUT:
            heads = np.arange(0, len(both), FANOUT)
            both, either = np.bitwise_and.reduceat(both, heads), np.bitwise_or.reduceat(either, heads)
            agreed.append((~(both ^ either), both))
        #: From the top level to the fingerprints: (bits new at this level, their values).
        self.levels = []
        for depth, (mask, value) in enumerate(reversed(agreed)):
            above = np.repeat(agreed[len(agreed) - depth][0], FANOUT)[:len(mask)] if depth else np.uint64(0)
            self.levels.append((mask & ~above, value))

    def components(self) -> np.ndarray:
        """For each fingerprint, in the given order, the smallest index it is linked to by steps.

        Groups whose members all belong to the query's component are skipped, so
        a dense cluster costs little more than one pass.
        """
        n = len(self.words)
        parent = np.arange(n)
        if n > 1:
            near = self._near(np.bitwise_count(self.words[1:] ^ self.words[:-1]), self.words[1:] ^ self.words[:-1])
            unite(parent, np.flatnonzero(near), np.flatnonzero(near) + 1)
        start, size = 0, 32
        while start < n:
            self._link(np.arange(start, min(n, start + size)), parent)
            start, size = start + size, min(2 * size, 4096)
        # name components by the smallest index of the given order
        least = np.full(n, n)
        np.minimum.at(least, parent, self.order)
        out = np.empty(n, np.int64)
        out[self.order] = least[parent]
        return out

    def _near(self, differences: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (differences <= self.limit) & ((bits & self.exact) == 0)

    def _link(self, queries: np.ndarray, parent: np.ndarray) -> None:
        """Unite each query with every fingerprint within the limit."""
        uniform = [parent]
        low = high = parent
        for _ in self.levels[1:]:
            heads = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, heads), np.maximum.reduceat(high, heads)
            uniform.append(np.where(low == high, low, -1))  # the one component of a group, if it has one
        uniform.reverse()
        top = len(self.levels[0][0])
        query, group = np.repeat(queries, top), np.tile(np.arange(top), len(queries))
        spent = np.zeros(len(query), np.uint8)
        for level, (mask, value) in enumerate(self.levels):
            if level:
                query, spent = np.repeat(query, FANOUT), np.repeat(spent, FANOUT)
                group = (group[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                real = group < len(mask)
                query, group, spent = query[real], group[real], spent[real]
            bits = (self.words[query] ^ value[group]) & mask[group]
            spent = spent + np.bitwise_count(bits)
            keep = self._near(spent, bits) & (uniform[level][group] != parent[query])
            query, group, spent = query[keep], group[keep], spent[keep]
            if len(query) * FANOUT > FRONTIER and len(queries) > 1:
                half = len(queries) // 2
                self._link(queries[:half], parent)
                self._link(queries[half:], parent)
                return
        unite(parent, query, group)


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components of ``a[i]`` and ``b[i]``; ``parent`` holds each element's root before and after."""
    while len(a):
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while True:
            jumped = parent[parent]
            if (jumped == parent).all():
                break
            parent[:] = jumped
