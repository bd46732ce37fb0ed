"""Hashes of words and of runs of five words, for whole slices of texts."""

from __future__ import annotations

import numpy as np

from gamelake.llm.words import Words

SIZE = 5
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread differences over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # of the last size asked for


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    if size in _POWERS:
        return _POWERS[size]
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    _POWERS.clear()
    _POWERS[size] = both[0], both[1]
    return _POWERS[size]


def word_hashes(words: Words) -> np.ndarray:
    """A hash of each word's letters, the same in every slice."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << int(len(words.raw)).bit_length())
    sums = np.append(np.uint64(0), np.cumsum((words.raw.astype(np.uint64) + np.uint64(1)) * up[:len(words.raw)], dtype=np.uint64))
    return mix((sums[words.ends] - sums[words.starts]) * down[words.starts])


def shingle_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A hash per run of five words, in text order, and the offsets that
    delimit each text.  A text of one to four words is a single run."""
    hashes, counts = word_hashes(words), np.diff(words.docs)
    sizes = np.where(counts >= SIZE, counts - SIZE + 1, np.minimum(counts, 1))
    offsets = np.append(0, np.cumsum(sizes))
    first = np.arange(offsets[-1]) + np.repeat(words.docs[:-1] - offsets[:-1], sizes)
    end = np.repeat(words.docs[1:], sizes)
    out = np.zeros(len(first), np.uint64)
    padded = np.append(hashes, np.zeros(SIZE, np.uint64))
    for k in range(SIZE):
        out = out * np.uint64(BASE) + np.where(first + k < end, padded[first + k], np.uint64(0))
    return mix(out), offsets


def label_occurrences(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Make equal hashes within a text differ by how often they occurred before."""
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    key = hashes ^ mix(owner + np.uint64(1))
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    new = np.append(True, ranked[1:] != ranked[:-1]) if len(ranked) else np.zeros(0, bool)
    if new.all():
        return hashes
    start = np.maximum.accumulate(np.where(new, np.arange(len(ranked)), 0))
    nth = np.empty(len(hashes), np.uint64)
    nth[order] = np.arange(len(ranked)) - start
    return np.where(nth > 0, mix(hashes + nth * np.uint64(BASE)), hashes)
