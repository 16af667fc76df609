"""Splitting whole texts into hashed words with numpy, straight from Arrow's UTF-8 buffers.

A word is a maximal run of bytes of one class, so every separator must be
ASCII; all bytes of a multi-byte character belong to words.  Hashes depend on
the bytes of the word alone, so every task gives equal words equal hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_P = 0x9E3779B97F4A7C15 | 1
_P_INVERSE = pow(_P, -1, 1 << 64)


def byte_table(separators: str) -> np.ndarray:
    """True for every byte that belongs to a word, given the ASCII separators."""
    table = np.ones(256, dtype=bool)
    table[[ord(c) for c in separators]] = False
    return table


# Words between white space: [^\x20\x09-\x0D]+
SPACED = byte_table(" \t\n\x0b\x0c\r")
# Words of ASCII letters, digits and any non-ASCII character: [^\x00-\x2F\x3A-\x60\x7B-\x7F]+ after folding A-Z.
ALPHANUMERIC = byte_table("".join(chr(i) for i in range(128) if not (chr(i).isalnum())))

FOLD_ASCII = np.arange(256, dtype=np.uint8)
FOLD_ASCII[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_P, n), _powers(_P_INVERSE, n)
        return cls.up, cls.down


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray,
                fold: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word starts, ends and hashes of all rows, and the offsets of each row's words.

    Works through the bytes in blocks cut where a word begins, so that extra memory does not grow with the texts.
    """
    starts, ends, hashes = [], [], []
    row_starts = offsets[:-1][np.diff(offsets) > 0]
    at, size = 0, BLOCK_BYTES
    while at < len(data):
        block = data[at:at + size]
        inside = table[block]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        rows = row_starts[np.searchsorted(row_starts, at):np.searchsorted(row_starts, at + len(block))] - at
        begins[rows] = inside[rows]
        start = np.flatnonzero(begins)
        stops = np.flatnonzero(inside & np.append(begins[1:] | ~inside[1:], True)) + 1
        consumed = len(block)
        if at + len(block) < len(data) and len(start) and stops[-1] == len(block):
            if start[-1] == 0:  # one word fills the block: look at more bytes
                size *= 2
                continue
            consumed, start, stops = int(start[-1]), start[:-1], stops[:-1]
        up, down = _Powers.upto(len(block) + 1)
        values = (fold[block] if fold is not None else block).astype(np.uint64)
        values += np.uint64(1)
        values *= up[:len(block)]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(values, out=sums[1:])
        hashes.append(mix((sums[stops] - sums[start]) * down[start]))
        starts.append(start + at)
        ends.append(stops + at)
        at, size = at + consumed, BLOCK_BYTES
    starts, ends = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (starts, ends))
    hashes = np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64)
    return starts, ends, hashes, np.searchsorted(starts, offsets)


def column_words(column: pa.Array, table: np.ndarray = SPACED,
                 fold: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a whole string column and the offsets of each row's words."""
    data, offsets = text_buffer(column)
    _, _, hashes, rows = split_words(data, offsets, table, fold)
    return hashes, rows


def sequence_hashes(words: np.ndarray, length: int, salt: int = 0) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, by its first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.full(n, salt, dtype=np.uint64)
    for i in range(length):
        out *= np.uint64(_P)
        out += words[i:i + n]
        out ^= out >> np.uint64(32)
    return mix(out)


def inside_rows(rows: np.ndarray, length: int) -> np.ndarray:
    """Mask over sequence starts: True where ``length`` words fit in one row."""
    n = max(int(rows[-1]) - length + 1, 0)
    ok = np.ones(n, dtype=bool)
    for back in range(1, length):
        cut = rows[1:-1] - back
        ok[cut[(cut >= 0) & (cut < n)]] = False
    return ok


def cut_words(data: np.ndarray, begins: np.ndarray, gone: np.ndarray) -> str:
    """The text without the words marked as gone, each removed together with the space after it."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
    out, at = [], 0
    for first, after in edges.reshape(-1, 2):
        out.append(data[at:begins[first]].tobytes())
        at = begins[after] if after < len(begins) else len(data)
    return b"".join([*out, data[at:].tobytes()]).decode("utf-8", "replace")
