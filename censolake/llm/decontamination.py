"""Finding and removing benchmark passages in training documents.

Each batch of documents becomes a small FM-index, in which all benchmark
windows are searched at once.  Words that no benchmark item uses cannot be
part of a match, so the index only holds the stretches of benchmark words that
are long enough for a window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censolake.llm.common import arrow_map, documents, stored
from censolake.llm.fm_index import FmIndex
from censolake.llm.words import ALPHANUMERIC, FOLD_ASCII, cut_words, split_words, text_buffer

WINDOW = 10
# Benchmark text sent to every task at once; larger benchmarks are searched in several passes.
MAX_SENT_CHARS = 20_000_000
# Words indexed together.  Longer stretches are cut with an overlap, so no window is lost.
INDEX_WORDS = 1_000_000
FOUND = "doc_id long, text string, n_words long, spans array<struct<first:int,after:int>>, items array<string>"


@dataclass
class Windows:
    """Distinct benchmark windows as rows of word codes from 2 upwards, and the items each belongs to."""

    vocabulary: np.ndarray
    patterns: np.ndarray
    lengths: np.ndarray
    window_of: np.ndarray
    item_of: np.ndarray
    items: list


def benchmark_windows(ids: list, texts: list, size: int) -> Windows:
    data, offsets = text_buffer(pa.array(texts, type=pa.string()))
    _, _, hashes, rows = split_words(data, offsets, ALPHANUMERIC, FOLD_ASCII)
    vocabulary, codes = np.unique(hashes, return_inverse=True)
    found, windows, owners = {}, [], []
    for item, (first, after) in enumerate(zip(rows[:-1], rows[1:])):
        for at in range(first, max(after - size, first) + 1 if after > first else first):
            windows.append(found.setdefault(tuple(codes[at:min(at + size, after)] + 2), len(found)))
            owners.append(item)
    patterns, lengths = np.zeros((len(found), size), dtype=np.int64), np.array([len(w) for w in found], dtype=np.int64)
    for row, window in enumerate(found):
        patterns[row, :len(window)] = window
    links = np.unique(np.array([windows, owners], dtype=np.int64).reshape(2, -1), axis=1)
    return Windows(vocabulary, patterns, lengths, links[0], links[1], ids)


def _stretches(codes: np.ndarray, rows: np.ndarray, least: int) -> np.ndarray:
    """Positions of words in runs of known words of one row that can hold the shortest window."""
    known = codes > 0
    begins = known.copy()
    begins[1:] &= ~known[:-1]
    starts = rows[:-1][np.diff(rows) > 0]
    begins[starts] = known[starts]
    run = np.cumsum(begins)
    return np.flatnonzero(known & (np.bincount(run[known], minlength=run[-1] + 1 if len(run) else 1)[run] >= least))


def occurrences(hashes: np.ndarray, rows: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """First word and window number of every occurrence of a window inside one row."""
    none = np.zeros(0, dtype=np.int64)
    if not len(hashes) or not len(windows.patterns):
        return none, none
    code = np.minimum(np.searchsorted(windows.vocabulary, hashes), len(windows.vocabulary) - 1)
    codes = np.where(windows.vocabulary[code] == hashes, code + 2, 0)
    words = _stretches(codes, rows, int(windows.lengths.min()))
    row_of = np.searchsorted(rows, words, side="right")
    places, numbers = [none], [none]
    overlap = windows.patterns.shape[1] - 1
    for begin in range(0, len(words), INDEX_WORDS):
        at = words[begin:begin + INDEX_WORDS + overlap]
        row = row_of[begin:begin + INDEX_WORDS + overlap]
        apart = np.concatenate(([0], np.cumsum((np.diff(at) != 1) | (np.diff(row) != 0))))
        text = np.ones(len(at) + apart[-1], dtype=np.int64)
        spot = np.arange(len(at)) + apart
        text[spot] = codes[at]
        word_at = np.zeros(len(text), dtype=np.int64)
        word_at[spot] = at
        index = FmIndex(text)
        low, high = index.search(windows.patterns, windows.lengths)
        count = np.maximum(high - low, 0)
        number = np.repeat(np.arange(len(count)), count)
        suffixes = np.repeat(low, count) + np.arange(len(number)) - np.repeat(np.cumsum(count) - count, count)
        places.append(word_at[index.locate(suffixes)])
        numbers.append(number)
    return np.concatenate(places), np.concatenate(numbers)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                            text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                            max_sent: int = MAX_SENT_CHARS, carry: Sequence[str] = ()) -> DataFrame:
    """Benchmark passages per document: doc_id, text, n_words, spans and items, one row per input row.

    Words are runs of ASCII letters and digits and all non-ASCII characters, with A-Z as a-z.  A window is
    ``window`` consecutive words of an item, or a shorter item as a whole.  ``spans`` are word ranges that
    windows cover, merged; ``items`` are the ids, as text, of the items found, in order.  Null and wordless
    texts and items match nothing; items without an id mark spans but are not listed.
    Columns named in ``carry`` come back inside ``carried``; others are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")) \
        .filter("text is not null").distinct()
    chars = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(chars / max_sent))
    docs = documents(docs, id_col, text_col, carry)
    found = docs.select(
        *docs.columns, F.lit(0).cast("long").alias("n_words"),
        F.lit(None).cast("array<struct<first:int,after:int>>").alias("spans"),
        F.lit(None).cast("array<string>").alias("items"))
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        windows = sent(benchmark_windows([r.item for r in rows], [r.text for r in rows], window))
        found = arrow_map(found, _searcher(windows), FOUND)
        if part + 1 < parts:
            found = stored(found, "benchmark_passages")
    return found


def _searcher(sent):
    def search(batch: pa.RecordBatch) -> dict:
        windows = sent.value
        data, offsets = text_buffer(batch.column("text"))
        _, _, hashes, rows = split_words(data, offsets, ALPHANUMERIC, FOLD_ASCII)
        place, number = occurrences(hashes, rows, windows)
        doc = np.searchsorted(rows, place, side="right") - 1
        steps = np.zeros(len(hashes) + 1, dtype=np.int64)
        np.add.at(steps, place, 1)
        np.add.at(steps, place + windows.lengths[number], -1)
        covered = np.cumsum(steps)[:-1] > 0
        pairs = np.unique(np.array([doc, number]).reshape(2, -1), axis=1)
        first, after = (np.searchsorted(windows.window_of, pairs[1], side=s) for s in ("left", "right"))
        names: dict[int, set] = {}
        for row, a, b in zip(pairs[0], first, after):
            names.setdefault(int(row), set()).update(windows.items[i] for i in windows.item_of[a:b])
        spans, items = [], []
        for i, (old, known) in enumerate(zip(batch.column("spans"), batch.column("items"))):
            if i not in names:
                spans.append(old.as_py() or [])
                items.append(known.as_py() or [])
                continue
            gone = covered[rows[i]:rows[i + 1]].copy()
            for span in old.as_py() or []:
                gone[span["first"]:span["after"]] = True
            edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8))).reshape(-1, 2)
            spans.append([{"first": int(a), "after": int(b)} for a, b in edges])
            items.append(sorted((names[i] | set(known.as_py() or [])) - {None}))
        return {"doc_id": batch.column("doc_id"), "text": batch.column("text"), "n_words": np.diff(rows),
                "spans": spans, "items": items}

    return search


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, **columns) -> DataFrame:
    """Texts without the spans that ``find_benchmark_passages`` reports: doc_id, text, n_hit."""
    def cut(batch: pa.RecordBatch) -> dict:
        texts, hits = batch.column("text").to_pylist(), np.zeros(batch.num_rows, dtype=np.int64)
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            if spans:
                data, offsets = text_buffer(batch.column("text").slice(i, 1))
                begins, _, _, _ = split_words(data, offsets, ALPHANUMERIC, FOLD_ASCII)
                gone = np.zeros(len(begins), dtype=bool)
                for span in spans:
                    gone[span["first"]:span["after"]] = True
                texts[i], hits[i] = cut_words(data, begins, gone), gone.sum()
        return {"doc_id": batch.column("doc_id"), "text": texts, "n_hit": hits}

    return arrow_map(find_benchmark_passages(docs, benchmark, window, **columns), cut,
                     "doc_id long, text string, n_hit long")
