"""An FM-index over integer symbols, with ranks from a wavelet matrix."""

from __future__ import annotations

import numpy as np

SAMPLE = 16  # every 16th text position keeps its place


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """All suffixes in order, by prefix doubling; a shorter suffix comes first."""
    n = len(symbols)
    _, rank = np.unique(symbols, return_inverse=True)
    rank = rank.astype(np.int64) + 1
    width = 1
    while True:
        key = rank * (n + 2)
        key[:n - width] += rank[width:]
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.append(1, sorted_key[1:] != sorted_key[:-1]))
        rank = new
        width *= 2
        if rank[order[-1]] == n or width >= n:
            return order


class FMIndex:
    def __init__(self, symbols: np.ndarray):
        """``symbols``: positive integers, and 0 where no pattern may pass."""
        text = np.append(symbols, 0).astype(np.int64)
        order = suffix_order(text)
        last = text[order - 1]  # the symbol before each suffix
        self.size, self.bits = len(text), max(1, int(text.max()).bit_length())
        self.before = np.append(0, np.cumsum(np.bincount(text)))
        self.levels = []
        column = last
        for bit in range(self.bits - 1, -1, -1):
            ones = (column >> bit & 1).astype(bool)
            words = np.zeros(-(-(self.size + 1) // 64) * 8, np.uint8)
            packed = np.packbits(ones, bitorder="little")
            words[:len(packed)] = packed
            words = words.view(np.uint64)
            counts = np.append(0, np.cumsum(np.bitwise_count(words).astype(np.int64)))
            self.levels.append((bit, words, counts, self.size - int(ones.sum())))
            column = np.concatenate([column[~ones], column[ones]])
        kept = (order % SAMPLE == 0) | (last == 0)  # a walk back never passes a 0
        self.sampled = np.packbits(kept, bitorder="little")
        self.places = order[kept]
        self.place_ranks = np.append(0, np.cumsum(kept)).astype(np.int32)
        self.base = self._down(np.arange(len(self.before) - 1), np.zeros(len(self.before) - 1, np.int64))

    @staticmethod
    def _ones(level: tuple, at: np.ndarray) -> np.ndarray:
        _, words, counts, _ = level
        block, rest = at >> 6, (at & 63).astype(np.uint64)
        return counts[block] + np.bitwise_count(words[block] & ((np.uint64(1) << rest) - np.uint64(1)))

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level in self.levels:
            ones = self._ones(level, at)
            at = np.where(symbol >> level[0] & 1, level[3] + ones, at - ones)
        return at

    def step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where rows before ``at`` that follow ``symbol`` end among its own rows."""
        return self.before[symbol] + self._down(symbol, at) - self.base[symbol]

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Patterns (rows, padded on the right) that occur, and their ranges of suffixes."""
        found = np.flatnonzero((lengths > 0) & (patterns.max(1, initial=0) < len(self.before) - 1))
        first, last = np.zeros(len(found), np.int64), np.full(len(found), self.size)
        for back in range(1, patterns.shape[1] + 1):
            live = lengths[found] >= back
            symbol = patterns[found[live], lengths[found[live]] - back]
            first[live], last[live] = self.step(symbol, first[live]), self.step(symbol, last[live])
            keep = last > first
            found, first, last = found[keep], first[keep], last[keep]
        return found, first, last

    def _symbol(self, at: np.ndarray) -> np.ndarray:
        symbol = np.zeros(len(at), np.int64)
        for level in self.levels:
            one = (level[1][at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
            ones = self._ones(level, at)
            at = np.where(one, level[3] + ones, at - ones)
            symbol |= one.astype(np.int64) << level[0]
        return symbol

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: walk back to the next one that kept its place."""
        out, at, open_, steps = np.zeros(len(rows), np.int64), rows.astype(np.int64), np.arange(len(rows)), 0
        while len(open_):
            kept = (self.sampled[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
            out[open_[kept]] = self.places[self.place_ranks[at[kept]]] + steps
            open_, at = open_[~kept], at[~kept]
            at = self.step(self._symbol(at), at)
            steps += 1
        return out
