"""Hashed word shingles and minwise signatures of texts, vectorised over the bytes of a text."""

from __future__ import annotations

import numpy as np

WORDS = 5  # words in a shingle

_rng = np.random.default_rng(20170101)
_BYTE = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_PLACE = _rng.integers(1, 2**64, WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


_BLOCK = 1 << 15
_UP = _powers(int(_BASE), _BLOCK + 1)
_DOWN = _powers(pow(int(_BASE), -1, 2**64), _BLOCK + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word: a run without ASCII white space, A-Z in lower case.

    Bytes are weighted by their place, summed up over the text, and each word's share is
    scaled back to its own start, so equal words hash alike wherever they stand.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    if not len(data):
        return np.zeros(0, dtype=np.uint64)
    blank = np.ones(len(data) + 2, dtype=bool)
    blank[1:-1] = _BLANK[data]
    edge = np.flatnonzero(blank[1:] != blank[:-1])
    start, end = edge[::2], edge[1::2]
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    weights = _BYTE[data]
    blocks = -(-len(data) // _BLOCK)
    up, down = _powers(int(_UP[-1]), blocks), _powers(int(_DOWN[-1]), blocks)
    for i in range(blocks):
        part = weights[i * _BLOCK:(i + 1) * _BLOCK]
        part *= _UP[:len(part)]
        if i:
            part *= up[i]
    np.cumsum(weights, out=total[1:])
    back = _DOWN[start & (_BLOCK - 1)]
    return mix((total[end] - total[start]) * (back * down[start // _BLOCK] if blocks > 1 else back))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))]


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of a text's five-word shingles.

    A text with fewer words has one element for its whole word sequence; a text without
    words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(WORDS, len(words))
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        total += words[i:len(words) - size + 1 + i] * _PLACE[i]
    return _distinct(mix(total))


class MinHasher:
    """Minwise tokens of a set: for each of ``count`` hash functions, the smallest value over the set."""

    def __init__(self, count: int, seed: int = 7):
        self.factors = np.random.default_rng(seed).integers(0, 2**32, count, dtype=np.uint32) | np.uint32(1)

    def __call__(self, values: np.ndarray, block: int = 2048) -> np.ndarray:
        low = (values >> np.uint64(32)).astype(np.uint32)
        out = np.full(len(self.factors), np.uint32(0xFFFFFFFF))
        for i in range(0, len(low), block):
            np.minimum(out, (self.factors[:, None] * low[None, i:i + block]).min(axis=1), out=out)
        return out
