"""Removing passages that already stand in an earlier document.

A window is ``window`` consecutive words.  A word goes when a window over it
also starts in a document with a smaller id.  Recompression gives each window
one of a few symbols per passage; symbols that stand in one document only rule
their windows out, and what is left is compared by exact window hashes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censolake.llm.common import arrow_map, documents, release_finished, row_numbers, signed, stored
from censolake.llm.recompression import window_symbols
from censolake.llm.words import (SPACED, column_words, cut_words, inside_rows, sequence_hashes, split_words,
                                 text_buffer)

WINDOW = 13
# Shared symbols are sent to every task while they fit in this many entries (8 bytes each); beyond, they are joined.
MAX_SENT_SYMBOLS = 4_000_000


def _symbol_rows(ids: np.ndarray, column: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct neighbouring (document, symbol) pairs of a batch."""
    words, rows = column_words(column)
    symbols = window_symbols(words, rows, window)
    ok = np.flatnonzero(inside_rows(rows, window))
    doc, symbols = row_numbers(rows)[ok], symbols[ok]
    new = np.ones(len(ok), dtype=bool)
    new[1:] = (symbols[1:] != symbols[:-1]) | (doc[1:] != doc[:-1])
    return ids[doc[new]], symbols[new]


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)


def shared_symbols(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Symbols that stand for windows of at least two documents."""
    def symbols(batch: pa.RecordBatch) -> dict:
        doc, names = _symbol_rows(_ids(batch), batch.column("text"), window)
        return {"doc_id": doc, "symbol": signed(names)}

    return (arrow_map(docs, symbols, "doc_id long, symbol long")
            .groupBy("symbol").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
            .filter("low < high").select("symbol"))


def candidate_windows(docs: DataFrame, window: int = WINDOW, max_sent: int = MAX_SENT_SYMBOLS) -> DataFrame:
    """Window hashes with document and position, for the windows whose symbol is shared."""
    spark = docs.sparkSession
    shared = stored(shared_symbols(docs, window), "shared_symbols")
    schema = "doc_id long, text_key long, position int, hash long"

    def rows(batch: pa.RecordBatch, is_shared) -> dict:
        words, offsets = column_words(batch.column("text"))
        symbols = window_symbols(words, offsets, window)
        at = np.flatnonzero(inside_rows(offsets, window))
        doc = row_numbers(offsets)[at]
        keep = is_shared(batch, signed(symbols)[at], doc)
        at, doc = at[keep], doc[keep]
        return {"doc_id": _ids(batch)[doc], "position": at - offsets[doc],
                "text_key": batch.column("text_key").to_numpy()[doc],
                "hash": signed(sequence_hashes(words, window))[at]}

    if shared.count() <= max_sent:
        sent = spark.sparkContext.broadcast(np.sort(shared.toArrow()["symbol"].to_numpy()))

        def listed(_, symbols: np.ndarray, __) -> np.ndarray:
            names = sent.value
            if not len(names):
                return np.zeros(len(symbols), dtype=bool)
            return names[np.minimum(np.searchsorted(names, symbols), len(names) - 1)] == symbols

        return arrow_map(docs, lambda batch: rows(batch, listed), schema)

    def pairs(batch: pa.RecordBatch) -> dict:
        doc, names = _symbol_rows(_ids(batch), batch.column("text"), window)
        return {"doc_id": doc, "symbol": signed(names)}

    own = (arrow_map(docs, pairs, "doc_id long, symbol long").join(shared, "symbol")
           .groupBy("doc_id").agg(F.collect_set("symbol").alias("symbols")))

    def joined(batch: pa.RecordBatch, symbols: np.ndarray, doc: np.ndarray) -> np.ndarray:
        found, ends = np.zeros(len(symbols), dtype=bool), np.searchsorted(doc, np.arange(batch.num_rows + 1))
        for i, names in enumerate(batch.column("symbols")):
            found[ends[i]:ends[i + 1]] = np.isin(symbols[ends[i]:ends[i + 1]], names.values.to_numpy())
        return found

    return arrow_map(docs.join(own, "doc_id"), lambda batch: rows(batch, joined), schema)


def repeated_windows(docs: DataFrame, window: int = WINDOW, max_sent: int = MAX_SENT_SYMBOLS) -> DataFrame:
    """Per document the first words of its windows that also start in a document with a smaller id."""
    windows = stored(candidate_windows(docs, window, max_sent), "candidate_windows")
    first = stored(windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                   .filter("first < last").select("hash", "first"), "first_windows")
    return (windows.join(first, "hash").filter("doc_id > first")
            .groupBy("doc_id", "text_key").agg(F.collect_set("position").alias("positions")))


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
                   max_sent: int = MAX_SENT_SYMBOLS, carry: Sequence[str] = ()) -> DataFrame:
    """Texts without passages that an earlier document holds: doc_id, n_words, n_removed, text.

    One row per input row.  Words lie between ASCII white space; spacing around kept words stays.
    A null text has no words and stays null; texts shorter than a window stay whole, as do rows
    without an id, which count as no one's earlier copy.  Repeated rows (equal id) keep each other's
    passages.  Columns named in ``carry`` come back inside ``carried``; others are ignored.
    """
    docs = documents(docs, id_col, text_col, carry)
    # Rows with one id are told apart by their texts; where ids are unique, a constant keeps the window rows short.
    repeated_ids = docs.groupBy("doc_id").count().filter("count > 1").limit(1).count()
    docs = docs.withColumn("text_key", F.xxhash64("text") if repeated_ids else F.lit(0).cast("long"))
    usable = docs.select("doc_id", "text_key", "text").filter("doc_id is not null and text is not null")
    positions = stored(repeated_windows(usable, window, max_sent), "repeated_windows")
    release_finished(docs.sparkSession)
    joined = docs.join(positions, ["doc_id", "text_key"], "left")

    def cut(batch: pa.RecordBatch) -> dict:
        data, offsets = text_buffer(batch.column("text"))
        begins, _, _, rows = split_words(data, offsets, SPACED)
        texts, removed = [], np.zeros(batch.num_rows, dtype=np.int64)
        for i, (text, found) in enumerate(zip(batch.column("text"), batch.column("positions"))):
            if not found.is_valid:
                texts.append(text.as_py())
                continue
            steps = np.zeros(rows[i + 1] - rows[i] + 1, dtype=np.int64)
            at = found.values.to_numpy()
            np.add.at(steps, at, 1)
            np.add.at(steps, at + window, -1)
            gone = np.cumsum(steps)[:-1] > 0
            removed[i] = gone.sum()
            texts.append(cut_words(data[offsets[i]:offsets[i + 1]], begins[rows[i]:rows[i + 1]] - offsets[i], gone))
        return {"doc_id": batch.column("doc_id"), "n_words": np.diff(rows), "n_removed": removed, "text": texts}

    return arrow_map(joined, cut, "doc_id long, n_words long, n_removed long, text string")
