"""Word shingles of texts as 64-bit hashes, and MinHash signatures of them."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
REMEMBERED_WORDS = 500_000
# Odd multipliers that tell a shingle's word positions apart.
PLACES = np.random.default_rng(5).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hash of each word, remembered for the words met lately."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, words: WordHashes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of each run of ``size`` words.

    A shorter text is one shingle of all its words; a text without words has none.
    """
    hashes = np.array([words[w] for w in (text or "").split()], np.uint64)
    size = min(size, len(hashes))
    if not size:
        return hashes
    last = len(hashes) - size + 1
    total = np.zeros(last, np.uint64)
    for i in range(size):
        total += hashes[i : i + last] * PLACES[i]
    return np.unique(mixed(total))


def signature(shingles: np.ndarray, hashes: int, seed: int = 1) -> np.ndarray:
    """``hashes`` minima of the set under as many random functions."""
    rng = np.random.default_rng(seed)
    times = rng.integers(1, 2**32, hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    plus = rng.integers(1, 2**63, hashes, dtype=np.uint64)
    least = np.full(hashes, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[at : at + 1024, None] * times + plus).min(axis=0), out=least)
    return least
