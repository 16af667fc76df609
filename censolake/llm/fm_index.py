"""An FM-index over integer symbols: backward search through wavelet ranks and sampled positions.

All operations take arrays of queries, so one pass of numpy answers thousands of patterns.
"""

from __future__ import annotations

import numpy as np

SAMPLING = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix starts in lexical order, by prefix doubling; the last symbol must be the unique smallest."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    n, step = len(text), 1
    while True:
        key = rank * (n + 1)
        key[:n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        ranks = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        rank[order] = ranks
        if ranks[-1] == n - 1:
            return order
        step = min(2 * step, n - 1)


class WaveletMatrix:
    """Ranks of symbols in a sequence, one bit level after the other."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(int(symbols.max()).bit_length(), 1)
        self.levels, self.zeros = [], []
        for shift in range(self.bits - 1, -1, -1):
            ones = (symbols >> shift & 1).astype(bool)
            self.levels.append(np.concatenate(([0], np.cumsum(ones, dtype=np.int64))))
            self.zeros.append(len(symbols) - int(self.levels[-1][-1]))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def place(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where position ``at`` lands once the sequence is sorted by the levels, following ``symbol``."""
        for level, (ones, zeros) in enumerate(zip(self.levels, self.zeros)):
            bit = symbol >> self.bits - 1 - level & 1
            at = np.where(bit == 1, zeros + ones[at], at - ones[at])
        return at

    def symbols_at(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros(len(at), dtype=np.int64)
        for ones, zeros in zip(self.levels, self.zeros):
            bit = ones[at + 1] - ones[at]
            out = out * 2 + bit
            at = np.where(bit == 1, zeros + ones[at], at - ones[at])
        return out


class FmIndex:
    """Index of a text of positive symbols; 0 is reserved for its end."""

    def __init__(self, text: np.ndarray, sampling: int = SAMPLING):
        text = np.append(text, 0).astype(np.int64)
        order = suffix_order(text)
        self.size = len(text)
        self.ranks = WaveletMatrix(text[order - 1])
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=1 << self.ranks.bits))))
        self.origin = self.ranks.place(np.arange(1 << self.ranks.bits), np.zeros(1 << self.ranks.bits, dtype=np.int64))
        self.sampled = order % sampling == 0
        self.sample_no = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def _step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.smaller[symbol] + self.ranks.place(symbol, at) - self.origin[symbol]

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each pattern (rows of a padded matrix)."""
        low, high = np.zeros(len(patterns), dtype=np.int64), np.full(len(patterns), self.size)
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbol = patterns[:, column]
            live = np.flatnonzero((column < lengths) & (low < high))
            known = symbol[live] < 1 << self.ranks.bits
            high[live[~known]] = low[live[~known]]
            live = live[known]
            low[live], high[live] = self._step(symbol[live], low[live]), self._step(symbol[live], high[live])
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, walking back to the nearest sampled one."""
        at, walked = suffixes.copy(), np.zeros(len(suffixes), dtype=np.int64)
        left = np.flatnonzero(~self.sampled[at])
        while len(left):
            at[left] = self._step(self.ranks.symbols_at(at[left]), at[left])
            walked[left] += 1
            left = left[~self.sampled[at[left]]]
        return self.samples[self.sample_no[at]] + walked
