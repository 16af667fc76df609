"""Locally consistent parsing of word sequences by recompression.

Each round names runs or pairs of neighbouring symbols.  A name is a hash of
what it stands for and a pair is chosen by its two names alone, so every task
names equal stretches of text equally without a shared dictionary.  Near its
ends a repeated stretch may be parsed differently, because a symbol can depend
on its neighbours; each symbol therefore carries the range of words that
decided it.  A symbol whose range lies inside a window appears in every other
copy of that window, wherever it stands.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from censolake.llm.words import mix

ROUNDS = 3


@dataclass
class Symbols:
    """Symbols of one round in text order: names, first words, word counts, and the deciding range [low, high]."""

    names: np.ndarray
    first: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _named(a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
    return mix(a * np.uint64(3) + mix(b + np.uint64(level)))


def name_runs(words: np.ndarray, rows: np.ndarray) -> Symbols:
    """Round 0: every maximal run of one repeated word within a row becomes a symbol."""
    begins = np.ones(len(words), dtype=bool)
    begins[1:] = words[1:] != words[:-1]
    begins[rows[:-1][rows[:-1] < len(words)]] = True
    first = np.flatnonzero(begins)
    size = np.diff(np.append(first, len(words)))
    names = np.where(size > 1, _named(words[first], size.astype(np.uint64), 0), words[first])
    # A run ends where other words stand, so both neighbours decide it.
    return Symbols(names, first, size, first - 1, first + size)


def name_pairs(s: Symbols, ends_row: np.ndarray, level: int, most_words: int) -> tuple[Symbols, np.ndarray]:
    """One round: split all names into left and right ones by a hash bit and join each left-right pair."""
    right = (mix(s.names + np.uint64(0x51ED + level)) & np.uint64(1)).astype(bool)
    pair = np.zeros(len(s.names), dtype=bool)
    pair[:-1] = ~right[:-1] & right[1:] & ~ends_row[:-1] & (s.size[:-1] + s.size[1:] <= most_words)
    second = np.zeros_like(pair)
    second[1:] = pair[:-1]
    following = np.minimum(np.arange(len(pair)) + 1, len(pair) - 1)
    before = np.maximum(np.arange(len(pair)) - 1, 0)
    # A left name left alone was decided by its right neighbour, a right one by its left neighbour.
    # At the end of a row, that neighbour is the row's end itself, a position that no window holds.
    low = np.where(right, np.minimum(s.low[before], s.low), s.low)
    high = np.where(right, s.high, np.maximum(s.high[following], s.high))
    names, size = s.names.copy(), s.size.copy()
    at = np.flatnonzero(pair)
    names[at] = _named(s.names[at], s.names[at + 1], level)
    size[at] = s.size[at] + s.size[at + 1]
    low[at], high[at] = np.minimum(s.low[at], s.low[at + 1]), np.maximum(s.high[at], s.high[at + 1])
    keep = ~second
    ended = ends_row.copy()
    ended[at] = ends_row[at + 1]
    return Symbols(names[keep], s.first[keep], size[keep], low[keep], high[keep]), ended[keep]


def window_symbols(words: np.ndarray, rows: np.ndarray, window: int, rounds: int = ROUNDS) -> np.ndarray:
    """For every window start, the symbol that stands for the window.

    Of the last round's symbols decided inside the window it is the longest,
    ties broken by name, so equal windows get equal symbols and neighbouring
    windows mostly share one.  Windows without any (such as one word repeated
    throughout) are named by their middle word.
    """
    n = max(len(words) - window + 1, 0)
    middle = mix(words[window // 2:window // 2 + n] + np.uint64(7)) | np.uint64(1 << 63)
    if not n:
        return middle
    s = name_runs(words, rows)
    ends_row = np.zeros(len(s.names), dtype=bool)
    ends_row[np.searchsorted(s.first, rows[1:][np.diff(rows) > 0]) - 1] = True
    for level in range(1, rounds + 1):
        s, ends_row = name_pairs(s, ends_row, level, window - 2)
    # Longer symbols sort first; both ends of the deciding ranges grow with the text.
    least = [(np.uint64(31) - np.minimum(s.size, 31).astype(np.uint64) << np.uint64(58)) | (s.names >> np.uint64(6))]
    while 2 << len(least) - 1 <= window:
        step, top = 1 << len(least) - 1, least[-1]
        least.append(np.minimum(top, np.append(top[step:], top[-1:].repeat(min(step, len(top))))[:len(top)]))
    begin = np.cumsum(np.bincount(np.maximum(s.low + 1, 0), minlength=n + window + 1))[:n]
    end = np.cumsum(np.bincount(np.minimum(s.high, n + window - 1), minlength=n + window))[window - 1:window - 1 + n]
    count = end - begin
    chosen = middle
    for depth, table in enumerate(least):
        at = np.flatnonzero((count >= 1 << depth) & (count < 2 << depth))
        chosen[at] = np.minimum(table[begin[at]], table[end[at] - (1 << depth)])
    return chosen
