"""Cutting dBase and CSV tables at row borders while they are read.

A table comes in pieces of a bounded size, one row each, so neither a task nor a stored row ever holds a whole table, and the pieces
of one large table are parsed by many tasks.  Rows are the same at any piece size.
"""

from __future__ import annotations

import csv
import io
import json
import re
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from censolake.sources.dbf_header import read_header

# Spark's Parquet reader and writer hold a hundred rows and more at once, so pieces of several megabytes would fill an executor.
PIECE_BYTES = 1 << 20
# Python's reader refuses longer cells; the default is 131,072 characters.
CELL_LIMIT = 1 << 31

COLUMNS = ["path", "member", "format", "piece_no", "kept_before", "head", "data", "status", "error"]
# ``head`` is JSON: a dBase table's row size and fields, or a CSV's header cells, each byte as one character.
# ``status`` is piece, unreadable (a table without usable header), corrupt or no_data (an archive without tables).
SCHEMA = ("path string, member string, format string, piece_no int, kept_before long, head string, data binary, "
          "status string, error string")

# A quoted part: the quote opens it only where a cell begins; elsewhere a quote is text.
QUOTED = re.compile(rb'(?:\A|(?<=[,\r\n]))"(?:[^"]++|"")*+(?:"|\Z)')


def after_last_break(data: bytes) -> int:
    """Where the last row that surely ends in ``data`` ends: after a line break outside quoted cells; 0 if there is none.

    The quote byte is the same in code page 850, Latin-1 and UTF-8 (where it never occurs inside a character).
    """
    last, start = 0, 0

    def look(stop: int) -> int:
        # A carriage return at the very end may be half of a line break.
        return max(last, data.rfind(b"\n", start, stop) + 1, data.rfind(b"\r", start, min(stop, len(data) - 1)) + 1)

    for quoted in QUOTED.finditer(data) if b'"' in data else ():
        last, start = look(quoted.start()), quoted.end()
    return look(len(data))


def _first_row(data: bytes) -> list[str] | None:
    return next((row for row in csv.reader(io.StringIO(data.decode("latin-1"), newline="")) if row), None)


def csv_pieces(file: BinaryIO, size: int) -> Iterator[dict]:
    csv.field_size_limit(CELL_LIMIT)
    left, header, number, ask = b"", None, 0, size
    while True:
        more = file.read(ask)
        left += more
        cut = after_last_break(left) if more else len(left)
        if more and not cut:  # one row fills the piece: look at more bytes
            ask = len(left)
            continue
        data, left, ask = left[:cut], left[cut:], size
        if header is None:
            try:
                header = _first_row(data)
            except csv.Error as exc:
                yield {"piece_no": 0, "status": "unreadable", "error": f"CSV ilegible: {exc}"}
                return
        if header is not None and data:  # blank lines before the header are no rows
            yield {"piece_no": number, "head": json.dumps(header), "data": data, "status": "piece"}
            number += 1
        if not more:
            break
    if header is None:
        yield {"piece_no": 0, "status": "unreadable", "error": "El CSV no tiene ninguna fila"}


def dbf_pieces(file: BinaryIO, size: int) -> Iterator[dict]:
    try:
        start = file.read(32)
        fields, left, row_size = read_header(start + file.read(max(0, int.from_bytes(start[8:10], "little") - 32)))
    except Exception as exc:
        yield {"piece_no": 0, "status": "unreadable", "error": f"Cabecera de dBase ilegible: {exc}"}
        return
    head, number, kept = json.dumps({"row_size": row_size, "fields": fields}), 0, 0
    while True:
        asked = min(left, max(1, size // row_size))
        data = file.read(asked * row_size)
        rows = len(data) // row_size
        flags = np.frombuffer(data[:rows * row_size], dtype=np.uint8)[::row_size]
        ends = np.flatnonzero(flags == 0x1A)
        if ends.size:
            rows = int(ends[0])
        if rows or not number:
            yield {"piece_no": number, "kept_before": kept, "head": head, "data": data[:rows * row_size], "status": "piece"}
        number, left, kept = number + 1, left - rows, kept + int((flags[:rows] != ord("*")).sum())
        if not left or rows < asked:
            return


CUTTERS = {"dbf": dbf_pieces, "csv": csv_pieces}


def frame(row: dict) -> pd.DataFrame:
    """One row of the pieces table, null where ``row`` has no value."""
    return pd.DataFrame([[row.get(c) for c in COLUMNS]], columns=COLUMNS, dtype=object)


def rows_of(path: str, member: str, kind: str, file: BinaryIO, size: int) -> Iterator[pd.DataFrame]:
    """The pieces of one table, each as a frame of one row."""
    for piece in CUTTERS[kind](file, size):
        yield frame({"path": path, "member": member, "format": kind} | piece)


def as_pieces(tables: DataFrame) -> DataFrame:
    """Tables that come whole, with their ``content``, cut in pieces; others as they are."""
    if "content" not in tables.columns:
        return tables
    size = PIECE_BYTES

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, member, kind, content in zip(*(batch[c] for c in ("path", "member", "format", "content"))):
                yield from rows_of(path, member, kind, io.BytesIO(bytes(content)), size)

    return tables.select("path", "member", "format", "content").mapInPandas(cut, SCHEMA)
