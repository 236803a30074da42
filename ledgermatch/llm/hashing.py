"""Word and window hashes shared by the jobs that compare passages.

Words are runs of characters other than ASCII white space, so that
``bytes.split()`` finds them. A window hash is a polynomial in the hashes of
its words, computed for all positions of a text at once.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

BASE = 0x9E3779B97F4A7C15


class WordHashes:
    """64-bit hashes of words. They are computed anew for every text, which takes less
    time than looking words up in a large vocabulary, and no memory."""

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` values; empty when there are fewer."""
    count = len(values) - width + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    total, covered = None, 0
    power, size = values, 1            # hashes of runs of 1, 2, 4, ... values
    while True:
        if width & size:
            part = power[covered:covered + count]
            shift = np.uint64(pow(BASE, size, 1 << 64))
            total = part.copy() if total is None else total * shift + part
            covered += size
        if covered == width:
            break
        shift = np.uint64(pow(BASE, size, 1 << 64))
        power = power[:-size] * shift + power[size:]
        size *= 2
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(32))


def is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` occur in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
