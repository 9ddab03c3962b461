"""Hashed word shingles of many texts at once."""

from __future__ import annotations

import numpy as np

from wikisift.llm.common import mixed

WORDS = 5  # words in a shingle

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32  # A-Z
_CODE = mixed(np.arange(1, 257, dtype=np.uint64))[_LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MULTIPLIERS = mixed(np.arange(1000, 1000 + WORDS, dtype=np.uint64)) | np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def _power(base: np.uint64, n: int, name: str) -> np.ndarray:
    """base ** 0 to base ** (n - 1) modulo 2 ** 64, kept between calls."""
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(n, base)
        steps[0] = 1
        _powers[name] = np.cumprod(steps)
    return _powers[name][:n]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word (run of bytes other than white space, A-Z
    lower-cased) and, per text, where its words start in that array."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    space = _SPACE[data]
    edge = np.ones(len(data) + 1, bool)  # before this byte, a word may start or end
    edge[1:-1] = space[1:] | space[:-1]
    edge[starts] = True
    begin = np.flatnonzero(~space & edge[:-1])
    end = np.flatnonzero(~space & edge[1:]) + 1
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODE[data] * _power(_BASE, n, "up"), out=total[1:])
    hashes = (total[end] - total[begin]) * _power(_INVERSE, n, "down")[begin]
    return mixed(hashes), np.searchsorted(begin, starts)


def shingle_sets(data: np.ndarray, starts: np.ndarray, size: int = WORDS) -> list[np.ndarray]:
    """The sorted, distinct shingle hashes of each text. A text of fewer words
    than a shingle has one, of all its words; a text without words has none."""
    words, at = word_hashes(data, starts)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    grams = np.zeros(len(words), np.uint64)
    for k in range(size):
        grams += padded[k:k + len(words)] * _MULTIPLIERS[k]
    grams = mixed(grams)
    sets = []
    for i, j in zip(at[:-1].tolist(), at[1:].tolist()):
        if j - i >= size:
            sets.append(np.unique(grams[i:j - size + 1]))
        elif j > i:
            sets.append(mixed((words[i:j] * _MULTIPLIERS[:j - i]).sum(keepdims=True) + np.uint64(j - i)))
        else:
            sets.append(grams[:0])
    return sets
