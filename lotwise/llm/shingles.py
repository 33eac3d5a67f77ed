"""Hashed words, word shingles and their MinHash signatures."""

from __future__ import annotations

import numpy as np

#: Bytes of a text that are hashed at once; a piece ends at white space.
PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, at least `size` of each."""
    if len(_powers[0]) < size:
        size = max(size, 1 << 16)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _piece_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    letters = np.frombuffer(data, np.uint8)
    gaps = np.concatenate(([True], _SPACE[letters], [True]))
    edges = np.flatnonzero(gaps[1:] != gaps[:-1])
    begin, end = edges[::2], edges[1::2]
    power, inverse = _power_tables(len(letters))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((letters + np.uint64(1)) * power[:len(letters)], dtype=np.uint64)))
    return mixed((sums[end] - sums[begin]) * inverse[begin]), begin


def words_at(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word between ASCII white space, and where it begins."""
    found, begins, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while at < len(data):
        stop = min(len(data), at + PIECE)
        while stop < len(data) and not _SPACE[data[stop]]:
            stop += 1
        hashes, begin = _piece_words(data[at:stop])
        found.append(hashes)
        begins.append(begin + at)
        at = stop
    return np.concatenate(found), np.concatenate(begins)


def word_hashes(text: str | None) -> np.ndarray:
    """The hashes of a text's words in order."""
    return words_at((text or "").encode("utf-8", "surrogatepass"))[0]


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted hashes of the different runs of `words` words.

    A shorter text is one shingle; a text without a word has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    total = hashes[:len(hashes) - width + 1].copy()
    for k in range(1, width):
        total = total * np.uint64(_BASE) + hashes[k:len(hashes) - width + 1 + k]
    return np.unique(mixed(total + np.uint64(width)))


class MinHash:
    """`size` MinHash values of a set, 16 bits of each.

    Two sets agree in a value as often as their Jaccard similarity says.
    """

    def __init__(self, size: int, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.factor = (draw.integers(0, 1 << 32, (size, 1), np.uint64) | np.uint64(1)).astype(np.uint32)
        self.shift = draw.integers(0, 1 << 32, (size, 1), np.uint64).astype(np.uint32)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        low = np.full(len(self.factor), 0xFFFFFFFF, np.uint32)
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(short), 2048):
            part = short[at:at + 2048] * self.factor
            part ^= part >> np.uint32(15)
            part += self.shift
            part *= np.uint32(0x85EBCA6B)
            np.minimum(low, part.min(axis=1), out=low)
        return ((low * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(">u2")
