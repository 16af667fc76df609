"""Grading documents with one set of text weights and ordered thresholds (a cumulative-link regression)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from censolake.llm.common import arrow_map, documents, lists, row_numbers
from censolake.llm.words import ALPHANUMERIC, FOLD_ASCII, mix, split_words, text_buffer

# Rated documents used for fitting, and the length of their texts together; the rest are left out by the order of a hash of their id.
MAX_RATED = 20_000
MAX_RATED_CHARS = 100_000_000
# Bytes at the start of a longer word that count as a token too.
BEGINNINGS = (6,)
# Tokens share 2 to this many weights.
WEIGHT_BITS = 24
LEAST_DOCUMENTS = 5
ROUNDS = 320
DOCUMENTS_A_STEP = 2500
RATE = 0.1
PENALTY = 1e-4

SIGNS = np.zeros(256, dtype=bool)
SIGNS[33:127] = ~ALPHANUMERIC[33:127]
CAPITALS = np.zeros(256, dtype=bool)
CAPITALS[65:91] = True
SHOUTED, REPEATED = (np.uint64(i << 64 - 24) for i in (1, 2))


def _beginnings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and hashes of the first letters of every longer word, which words of one family share."""
    hashes, words = [], []
    for length in BEGINNINGS:
        longer = np.flatnonzero(ends - starts > length)
        found = np.full(len(longer), length, dtype=np.uint64)
        for i in range(length):
            found = found * np.uint64(257) + FOLD_ASCII[data[starts[longer] + i]]
        words.append(longer)
        hashes.append(mix(found))
    return np.concatenate(words), np.concatenate(hashes)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every token: folded words and their beginnings, runs of signs, and marks for words in capitals or said again at once."""
    data, offsets = text_buffer(column)
    starts, ends, words, rows = split_words(data, offsets, ALPHANUMERIC, FOLD_ASCII)
    _, _, signs, sign_rows = split_words(data, offsets, SIGNS)
    begins, stops, _, capital_rows = split_words(data, offsets, CAPITALS)
    shouted = row_numbers(capital_rows)[stops - begins > 2]
    row = row_numbers(rows)
    again = row[1:][(words[1:] == words[:-1]) & (row[1:] == row[:-1])]
    family, beginnings = _beginnings(data, starts, ends)
    return (np.concatenate((row, row[family], row_numbers(sign_rows), shouted, again)),
            np.concatenate((words, beginnings, signs, np.full(len(shouted), SHOUTED), np.full(len(again), REPEATED))))


def _hashed(token: np.ndarray) -> np.ndarray:
    """The number of each token's weight."""
    return (token >> np.uint64(64 - WEIGHT_BITS)).astype(np.int32)


def _counts(row: np.ndarray, token: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, token number) pairs with the logarithm of their counts as value."""
    pairs, counts = np.unique(row * tokens + token, return_counts=True)
    return pairs // tokens, pairs % tokens, np.log1p(counts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(rated: DataFrame, grade_col: str = "grade", id_col: str = "doc_id", text_col: str = "text",
        max_rated: int = MAX_RATED, max_chars: int = MAX_RATED_CHARS) -> dict:
    """Weights and thresholds from documents with integer grades, 0 being the worst.

    Fits at most ``max_rated`` documents of ``max_chars`` characters together, so that the fit's memory has a bound; rows without
    grade or text do not count.
    """
    rated = rated.filter(F.col(grade_col).isNotNull() & F.col(text_col).isNotNull())
    order = F.xxhash64(F.col(id_col), F.lit(7))
    first = rated.select(order.alias("h"), F.length(text_col).alias("n")).orderBy("h").limit(max_rated)
    within = first.withColumn("total", F.sum("n").over(Window.orderBy("h", "n"))).filter(F.col("total") <= max_chars)
    rated = rated.filter(order <= F.coalesce(F.lit(within.agg(F.max("h")).first()[0]), F.lit(-(1 << 63))))

    def tokens(batch: pa.RecordBatch) -> dict:
        row, token = _tokens(batch.column("text"))
        token = _hashed(token)
        order = np.lexsort((token, row))
        row, token = row[order], token[order]
        new = np.append(True, (row[1:] != row[:-1]) | (token[1:] != token[:-1]))[:len(row)]
        counts = np.diff(np.append(np.flatnonzero(new), len(row)))
        ends = np.searchsorted(row[new], np.arange(batch.num_rows + 1))
        return {"grade": batch.column("grade"), "tokens": lists(token[new], ends),
                "counts": lists(counts.astype(np.int32), ends)}

    found = arrow_map(rated.select(F.col(grade_col).cast("int").alias("grade"), F.col(text_col).alias("text")),
                      tokens, "grade int, tokens array<int>, counts array<int>").toArrow()
    # A token list can take much of the memory here, so each column goes as soon as it is used.
    column = lambda name: np.concatenate([np.zeros(0, dtype=np.int32), *(c.flatten().to_numpy() for c in found[name].chunks)])
    grades, rated_grade = np.unique(found["grade"].to_numpy(), return_inverse=True)
    row = np.repeat(np.arange(len(found), dtype=np.int32), pc.list_value_length(found["tokens"]).to_numpy())
    value, token = np.log1p(column("counts"), dtype=np.float32), column("tokens")
    del found
    known, documents_with = np.unique(token, return_counts=True)
    known = known[documents_with >= LEAST_DOCUMENTS]
    number = np.minimum(np.searchsorted(known, token), max(len(known) - 1, 0)).astype(np.int32)
    keep = known[number] == token if len(known) else np.zeros(len(token), dtype=bool)
    del token
    row, value, number = row[keep], value[keep], number[keep]
    weights, cuts = _fit_ordinal(row, number, value, rated_grade, len(known), len(grades))
    return {"tokens": known, "weights": weights, "cuts": cuts, "grades": grades}


def _fit_ordinal(row, number, value, grade, n_tokens, n_grades) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the penalised likelihood of P(grade > j) = sigmoid(score - cut_j) by adaptive gradient steps over parts of the documents.

    Entries come by document.  With several parts steps shrink to nothing, which evens out the differences between the parts.
    """
    above = grade[:, None] > np.arange(n_grades - 1)
    share = np.clip(above.mean(axis=0) if len(grade) else np.zeros(0), 1e-3, 1 - 1e-3)
    state = np.concatenate((np.zeros(n_tokens), -np.log(share / (1 - share))))
    mean, square = np.zeros_like(state), np.zeros_like(state)
    parts = max(1, round(len(grade) / DOCUMENTS_A_STEP))
    bounds = np.linspace(0, len(grade), parts + 1).astype(int)
    places = np.searchsorted(row, bounds)
    for step in range(1, ROUNDS + 1 if n_grades > 1 else 1):
        part = step % parts
        (first, last), within = bounds[part:part + 2], slice(*places[part:part + 2])
        rows, tokens, values, rated = row[within] - first, number[within], value[within], grade[first:last]
        weights, cuts = state[:n_tokens], np.concatenate(([-np.inf], state[n_tokens:], [np.inf]))
        score = np.bincount(rows, weights[tokens] * values, minlength=len(rated))
        upper, lower = _sigmoid(cuts[rated + 1] - score), _sigmoid(cuts[rated] - score)
        slope_up, slope_low = upper * (1 - upper), lower * (1 - lower)
        likely = np.maximum(upper - lower, 1e-9)
        by_score = (slope_up - slope_low) / likely / len(rated)
        by_cut = np.array([(slope_low / likely)[rated == j + 1].sum() - (slope_up / likely)[rated == j].sum()
                           for j in range(n_grades - 1)]) / len(rated)
        gradient = np.concatenate((np.bincount(tokens, by_score[rows] * values, minlength=n_tokens) + PENALTY * weights, by_cut))
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        rate = RATE * (1 - (step - 1) / ROUNDS) if parts > 1 else RATE
        state = state - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        state[n_tokens:] = np.sort(state[n_tokens:])
    return state[:n_tokens], state[n_tokens:]


def grade(docs: DataFrame, model: dict, select_from: int, least: float = 0.5, id_col: str = "doc_id",
          text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """doc_id, text, expected_grade, tail_probability (of ``select_from`` or better) and kept, one row per input row.

    ``kept`` asks for a tail probability of at least ``least``.  Null and empty texts show no sign of a
    fault: they get the grade of a text without known words.  Columns named in ``carry`` come back
    inside ``carried``; others are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> dict:
        model = sent.value
        total = np.zeros(batch.num_rows)
        if len(model["tokens"]):
            row, token = _tokens(batch.column("text"))
            token = _hashed(token)
            number = np.minimum(np.searchsorted(model["tokens"], token), len(model["tokens"]) - 1)
            known = model["tokens"][number] == token
            row, number, value = _counts(row[known], number[known], len(model["tokens"]))
            total = np.bincount(row, model["weights"][number] * value, minlength=batch.num_rows)
        above = _sigmoid(total[:, None] - model["cuts"])
        grades = model["grades"]
        tail = int(np.searchsorted(grades, select_from))
        chance = np.ones(len(total)) if tail == 0 else above[:, tail - 1] if tail < len(grades) else np.zeros(len(total))
        expected = (grades[0] if len(grades) else 0) + (above * np.diff(grades)).sum(axis=1)
        return {"doc_id": batch.column("doc_id"), "text": batch.column("text"), "expected_grade": expected,
                "tail_probability": chance, "kept": chance >= least}

    return arrow_map(documents(docs, id_col, text_col, carry), score,
                     "doc_id long, text string, expected_grade double, tail_probability double, kept boolean")
