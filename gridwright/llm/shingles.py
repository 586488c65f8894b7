"""Hashed word shingles of texts, and min-hash signatures over them."""

from __future__ import annotations

import numpy as np
import xxhash

WORDS = 5
#: Odd multipliers that tell the places of a shingle apart, and the constants of a 64-bit finalizer (SplitMix64).
STEP = np.uint64(0x9E3779B97F4A7C15)
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class WordHashes(dict):
    """64-bit hash of each word, remembered for the words met so far; emptied when it grows large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 400_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * MIX[0]
    x = (x ^ (x >> np.uint64(27))) * MIX[1]
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of five words, A-Z in lower case.

    A text of fewer words has one shingle, its whole word sequence; without words it has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(h))
    runs = np.full(len(h) - width + 1, width, np.uint64)
    for k in range(width):
        runs = runs * STEP + h[k:len(h) - width + 1 + k]
        runs ^= runs >> np.uint64(29)
    return np.unique(mixed(runs))


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """Per coordinate, the smallest value of the shingles under that coordinate's own hash."""
    salts = mixed(np.arange(1, size + 1, dtype=np.uint64) * STEP)
    out = np.empty(size, np.int32)
    for k, salt in enumerate(salts):
        x = (shingles ^ salt) * MIX[k % 2]
        out[k] = int((x ^ (x >> np.uint64(32))).min() >> np.uint64(32)) - (1 << 31)
    return out
