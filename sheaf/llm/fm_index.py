"""An FM-index over integer symbols, for many searches at once."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    size, width = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        following = np.zeros(size, np.int64)
        following[:-width] = rank[width:] + 1
        key = rank * (size + 1) + following
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.concatenate([[False], key[order[1:]] != key[order[:-1]]]))
        width *= 2
        if rank[order[-1]] == size - 1 or width >= size:
            return order


class FmIndex:
    """Backward search over the Burrows-Wheeler transform of ``symbols``.

    ``symbols`` are non-negative integers; an end mark smaller than all of
    them is added.  Ranks come from a wavelet matrix, one bit vector for each
    bit of a symbol.  Only every ``step``-th text position is kept; the others
    are found by walking back to the nearest kept one.
    """

    def __init__(self, symbols: np.ndarray, step: int = 8):
        text = np.concatenate([symbols.astype(np.int64) + 1, [0]])
        order = suffix_order(text)
        last = text[order - 1]
        self.size = len(text)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])  # symbols smaller than each
        self.levels = []
        column = last
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (column >> bit) & 1 == 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]), int((~ones).sum())))
            column = np.concatenate([column[~ones], column[ones]])
        self.kept = order % step == 0
        self.kept_before = np.cumsum(self.kept) - 1
        self.positions = order[self.kept]

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that ``symbol`` extends, counted up to ``row``."""
        start = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit) & 1 == 1
            row = np.where(up, zeros + ones[row], row - ones[row])
            start = np.where(up, zeros + ones[start], start - ones[start])
        return self.before[symbol] + row - start

    def _symbol(self, row: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            up = ones[row + 1] > ones[row]
            symbol |= up.astype(symbol.dtype) << bit
            row = np.where(up, zeros + ones[row], row - ones[row])
        return symbol

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: the index of the phrase and its position in the text.

        A phrase is a row of symbols, filled up with -1 on the left.
        """
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for place in reversed(range(phrases.shape[1])):
            symbol = phrases[which, place] + 1
            on = np.flatnonzero((symbol > 0) & (symbol < len(self.before) - 1))
            gone = symbol >= len(self.before) - 1
            low[on], high[on] = self._step(symbol[on], low[on]), self._step(symbol[on], high[on])
            left = np.flatnonzero((high > low) & ~gone)
            which, low, high = which[left], low[left], high[left]
        count = high - low
        rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(which, count), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        position, steps = np.zeros(len(rows), np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            kept = self.kept[rows]
            position[open_[kept]] = self.positions[self.kept_before[rows[kept]]] + steps
            open_, rows, steps = open_[~kept], rows[~kept], steps + 1
            rows = self._step(self._symbol(rows), rows)
        return position
