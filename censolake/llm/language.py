"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censolake.llm.common import arrow_map, documents
from censolake.llm.words import mix

BUCKETS = 1 << 15
NGRAMS = (1, 2, 3)
SMOOTHING = 0.5
# Characters scored at once; longer texts are scored piece by piece.
PIECE = 400_000
# The matrix takes 128 KB per language; more labels than there are languages point to a wrong column.
MAX_LANGUAGES = 2_000
UNDETERMINED = "und"


def letters(text: Column) -> Column:
    """Lower-case letters with single spaces for everything else; blank when there are none."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))


def _pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers, start offsets and code points of groups of texts, each text padded with spaces."""
    rows, parts, size = [], [], 0

    def joined():
        starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
        return np.array(rows), starts, np.frombuffer("".join(parts).encode("utf-32-le", "replace"), dtype=np.uint32)

    for row, text in enumerate(texts.to_pylist()):
        padded = f" {text}  " if text else ""
        for at in range(0, max(len(padded) - 2, 0), PIECE):
            rows.append(row)
            parts.append(padded[at:at + PIECE + 2])
            size += len(parts[-1])
            if size >= PIECE:
                yield joined()
                rows, parts, size = [], [], 0
    if parts:
        yield joined()


def _grams(starts: np.ndarray, codes: np.ndarray, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all n-grams by first character, and which characters may begin one."""
    begins = np.ones(len(codes), dtype=bool)
    ends = np.append(starts[1:], len(codes))
    begins[np.concatenate((ends - 1, ends - 2))] = False
    codes = codes.astype(np.uint64)
    value = np.zeros(len(codes), dtype=np.uint64)
    for n in range(1, max(NGRAMS) + 1):
        value[:len(codes) - n + 1] = value[:len(codes) - n + 1] * np.uint64(0x110000) + codes[n - 1:]
        if n in NGRAMS:
            yield (mix(value + np.uint64(n)) & np.uint64(buckets - 1)).astype(np.int64), begins


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", buckets: int = BUCKETS) -> dict:
    """Log-probabilities of every n-gram bucket per language, counted over all rows with a language and letters."""
    labelled = docs.filter(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), letters(F.col(text_col)).alias("text")).filter("text != ''")
    languages = sorted(r[0] for r in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} values")
    number = {name: i for i, name in enumerate(languages)}

    def count(batch: pa.RecordBatch) -> dict:
        lang = np.array([number[x] for x in batch.column("lang").to_pylist()])
        present, own = np.unique(lang, return_inverse=True)
        total = np.zeros(len(present) * buckets)
        for rows, starts, codes in _pieces(batch.column("text")):
            owner = np.repeat(own[rows], np.diff(np.append(starts, len(codes)))) * buckets
            for grams, begins in _grams(starts, codes, buckets):
                total += np.bincount((owner + grams)[begins], minlength=len(total))
        used = np.flatnonzero(total)
        return {"lang": present[used // buckets], "bucket": used % buckets, "n": total[used]}

    table = np.full((buckets, len(languages)), SMOOTHING)
    counted = arrow_map(labelled, count, "lang int, bucket int, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counted.toPandas()  # at most buckets x languages rows
    table[found["bucket"], found["lang"]] += found["n"]
    return {"languages": languages, "weights": np.log(table / table.sum(axis=0)).astype(np.float32)}


def identify(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The most likely language of every whole text: doc_id, lang_pred, score, one row per input row.

    ``score`` is the language's posterior probability among those learned.  Null texts, texts without
    letters, and all texts of a model that learned nothing are ``und`` with score 0.  Other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> dict:
        languages, weights = sent.value["languages"], sent.value["weights"]
        scores = np.zeros((batch.num_rows, max(len(languages), 1)))
        seen = np.zeros(batch.num_rows, dtype=bool)
        for rows, starts, codes in _pieces(batch.column("text")) if languages else ():
            seen[rows] = True
            for grams, begins in _grams(starts, codes, len(weights)):
                found = weights[grams]
                found[~begins] = 0
                np.add.at(scores, rows, np.add.reduceat(found, starts, axis=0, dtype=np.float64))
        best = scores.argmax(axis=1)
        posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return {"doc_id": batch.column("doc_id"), "score": np.where(seen, posterior, 0.0),
                "lang_pred": [languages[b] if ok else UNDETERMINED for b, ok in zip(best, seen)]}

    return arrow_map(documents(docs, id_col, text_col).select("doc_id", letters(F.col("text")).alias("text")), predict,
                     "doc_id long, lang_pred string, score double")
