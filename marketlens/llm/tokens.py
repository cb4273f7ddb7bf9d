"""Words of a text and Rabin-Karp hashes of its word windows."""

from __future__ import annotations

import numpy as np
import xxhash

# Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
OTHER_BASE = 0xC2B2AE3D27D4EB4F
CACHED_WORDS = 300_000
#: Longer words are hashed each time, so that the memory for known words is bounded.
CACHED_BYTES = 64


class WordHashes(dict):
    """64-bit hash of each word, remembered up to a fixed number of words."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(word) <= CACHED_BYTES:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


class Powers:
    """Powers of ``base`` modulo 2**64, extended when a longer text needs them."""

    def __init__(self, base: int):
        self.base = np.uint64(base)
        self.values = np.ones(1, np.uint64)

    def first(self, n: int) -> np.ndarray:
        if n > len(self.values):
            factors = np.full(max(n, 2 * len(self.values)), self.base, np.uint64)
            factors[0] = 1
            self.values = np.cumprod(factors, dtype=np.uint64)
        return self.values[:n]


_POWERS = {base: (Powers(base), Powers(pow(base, -1, 1 << 64))) for base in (BASE, OTHER_BASE)}


def words_of(text: bytes | None) -> list[bytes]:
    """Words ``[^\\x20\\x09-\\x0D]+`` of a UTF-8 text; a null text has none."""
    return text.split() if text else []


def window_hashes(tokens: np.ndarray, width: int, base: int = BASE) -> np.ndarray:
    """Hash of every window of ``width`` token hashes, in order of its start.

    Differences of one running sum of ``token * base**position`` give each
    window's polynomial; the inverse power moves it to position 0.
    """
    n = len(tokens) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    up, down = _POWERS[base]
    sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * up.first(len(tokens)), dtype=np.uint64, out=sums[1:])
    return (sums[width:] - sums[:n]) * down.first(n)
