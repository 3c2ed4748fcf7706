"""FM-index over a sequence of small integers, with searches for many phrases at once."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order; the last symbol must be the smallest and unique."""
    rank, step = np.unique(symbols, return_inverse=True)[1], 1
    while rank.max() + 1 < len(rank):
        ahead = np.zeros(len(rank), np.int64)
        ahead[:-step] = rank[step:] + 1
        rank, step = np.unique(rank.astype(np.int64) * (len(rank) + 1) + ahead, return_inverse=True)[1], 2 * step
    return np.argsort(rank)


class WaveletTree:
    """Ranks of symbols below ``2 ** levels`` in a sequence: one bit row per level, high bits first."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.levels, self.ones, self.zeros = levels, [], []
        for level in reversed(range(levels)):
            bits = (symbols >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bits, dtype=np.int32)]))
            self.zeros.append(len(bits) - int(bits.sum()))
            symbols = symbols[np.argsort(bits, kind="stable")]

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        start = np.zeros_like(end)
        for level, ones, zeros in zip(reversed(range(self.levels)), self.ones, self.zeros):
            bit = (symbol >> level) & 1 == 1
            start = np.where(bit, zeros + ones[start], start - ones[start])
            end = np.where(bit, zeros + ones[end], end - ones[end])
        return end - start


class FmIndex:
    """Index of a sequence of positive integers; every ``sample``-th position is stored."""

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        text = np.concatenate([symbols, [0]]).astype(np.int64)
        order = suffix_order(text)
        self.last_column = text[order - 1]
        self.tree = WaveletTree(self.last_column, max(1, int(text.max()).bit_length()))
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sampled = order % sample == 0
        self.stored = order[self.sampled]
        self.slot = np.cumsum(self.sampled) - 1

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the sorted suffixes that begin with each phrase (a row of the matrix): start and end."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last_column))
        for symbol in phrases.T[::-1]:
            low, high = (self.before[symbol] + self.tree.rank(symbol, at) for at in (low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position of each sorted suffix: walk to the left until a stored one."""
        rows, steps, found = rows.copy(), np.zeros(len(rows), np.int64), np.empty(len(rows), np.int64)
        open_ = np.arange(len(rows))
        while len(open_):
            here = rows[open_]
            done = self.sampled[here]
            found[open_[done]] = self.stored[self.slot[here[done]]] + steps[open_[done]]
            open_, here = open_[~done], here[~done]
            symbol = self.last_column[here]
            rows[open_] = self.before[symbol] + self.tree.rank(symbol, here)
            steps[open_] += 1
        return found
