"""Binary codes of randomly rotated vectors, with bounds on the cosines they stand for.

A unit vector is rotated at random and keeps one bit per component, its sign: the
corner of a cube.  The stored correction factor is the cosine between vector and
corner.  For another vector, its inner product with the corner over that factor
is an unbiased estimate of the cosine of the two vectors.  How far the estimate
can be off follows from the factor alone, so ``may_reach`` is certain: pairs it
rules out are below the limit, and only the others need their exact cosine.

The other vector is rounded to ``PLANES`` bits per component, so that the inner
product is a few ANDs and bit counts; its rounding error is part of the bound.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SEED = 20240517
PLANES = 6
_TOP = (1 << PLANES) - 1


@lru_cache(maxsize=2)
def rotation(width: int) -> np.ndarray:
    """A random rotation of ``width`` dimensions, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def padded_width(width: int) -> int:
    return max(-(-width // 64) * 64, 64)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; none may be zero."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # squares neither overflow nor vanish
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes as rows of 64-bit words, and the correction factors."""
    turned = units @ rotation(units.shape[1])
    return np.packbits(turned > 0, axis=1, bitorder="little").view("<u8"), np.abs(turned).sum(1) / np.sqrt(units.shape[1])


class Rounded:
    """Rotated unit vectors as bit planes, to be held against codes."""

    def __init__(self, units: np.ndarray):
        turned = units @ rotation(units.shape[1])
        self.reach = float(np.abs(turned).max(initial=1e-9))
        self.step = 2 * self.reach / _TOP
        levels = np.rint((turned + self.reach) / self.step).clip(0, _TOP).astype(np.uint8)
        near = levels * self.step - self.reach
        self.planes = [np.packbits(levels >> k & 1, axis=1, bitorder="little").view("<u8") for k in range(PLANES)]
        self.sums = near.sum(1)
        self.errors = np.sqrt(((turned - near) ** 2).sum(1))

    def may_reach(self, cosine: float, codes: np.ndarray, factors: np.ndarray, columns: slice) -> np.ndarray:
        """For every code and every vector of ``columns``: whether their cosine can be ``cosine`` or more."""
        root = np.sqrt(64 * codes.shape[1])
        # inner product of corner and vector if the vectors' angle is the largest allowed and leads straight away from the corner
        factors = np.minimum(factors, 1)
        least = factors * cosine - np.sqrt(1 - factors ** 2) * np.sqrt(1 - cosine ** 2)
        # the same as a least value of the bit counts' sum: one part of the code, one of the vector
        bits = np.bitwise_count(codes).sum(1, dtype=np.int64)
        of_code = np.floor((root * least / 2 + self.reach * bits) / self.step - 1e-6).astype(np.int32)
        of_vector = np.floor((self.sums[columns] - root * self.errors[columns]) / 2 / self.step - 1e-6).astype(np.int32)
        total = np.zeros((len(codes), columns.stop - columns.start), np.int32)
        for k, plane in enumerate(self.planes):
            for word in range(codes.shape[1]):
                total += np.bitwise_count(codes[:, word, None] & plane[columns, word]).astype(np.int32) << k
        return total - of_code[:, None] >= of_vector
