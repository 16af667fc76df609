"""Exact search for the largest inner products, long vectors first.

Vectors are rotated to the axes of their singular value decomposition, which gathers most of every inner product in the
first coordinates.  Such a partial sum plus the product of the remaining lengths bounds the whole (Cauchy-Schwarz), so most
pairs are given up before their last coordinates.  As vectors come by descending length, good results raise the bar early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from censolake.functions.partitions import python_tasks, spread
from censolake.llm.common import arrow_map, pieces, stored
from censolake.llm.vectors import distinct_vectors, matrix, summed

# The longest vectors, with which every query is compared first to set its bar.
LONGEST = 4096
# Bytes of query vectors that are sent to all tasks at once, and rows on each side of a comparison.
SENT_BYTES = 32 << 20
TOGETHER = 1024
# Parts of the coordinates after which pairs are given up.
STEPS = 4


class _Side:
    """Vectors as they are, rotated, and with the length that is left after each step."""

    def __init__(self, x: np.ndarray, axes: np.ndarray):
        self.x, self.turned = x, x.astype(np.float64) @ axes
        self.edges = [len(axes) * step // STEPS for step in range(STEPS + 1)]
        squares = np.add.accumulate(self.turned[:, ::-1] ** 2, axis=1)[:, ::-1]
        rest = np.sqrt(np.column_stack((squares, np.zeros(len(x)))))
        self.left = rest[:, self.edges]


def _open_pairs(queries: _Side, asked: np.ndarray, bar: np.ndarray, block: _Side) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of queries (out of ``asked``) and of vectors whose inner product can reach the query's bar."""
    longest = block.left[:, 0].max()
    bar = bar - 1e-9 * (np.abs(bar) + queries.left[asked, 0] * longest)  # more than rounding can take away
    rows, columns = np.flatnonzero(queries.left[asked, 0] * longest >= bar), np.arange(len(block.x))
    total = np.zeros((len(rows), len(columns)))
    for step in range(1, STEPS + 1):
        part = slice(*block.edges[step - 1:step + 1])
        total += queries.turned[asked[rows], part] @ block.turned[columns, part].T
        within = total + queries.left[asked[rows], step, None] * block.left[columns, step] >= bar[rows, None]
        keep_rows, keep_columns = within.any(axis=1), within.any(axis=0)
        if step == STEPS:
            found = np.nonzero(within)
            return asked[rows[found[0]]], columns[found[1]]
        if keep_rows.mean() < 0.9 or keep_columns.mean() < 0.9 or not len(rows):
            rows, columns, total = rows[keep_rows], columns[keep_columns], total[keep_rows][:, keep_columns]


def _best(found: tuple[np.ndarray, ...], k: int) -> tuple[np.ndarray, ...]:
    """Of (query, score, class) the ``k`` best of each query, sorted by query, score and class."""
    query, score, name = found
    order = np.lexsort((name, -score, query))
    query = query[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return tuple(part[order[place < k]] for part in found)


def _bar(found: tuple[np.ndarray, ...], k: int, bar: np.ndarray) -> np.ndarray:
    """The ``k``-th best score of each query that has so many, and the earlier bar of the others."""
    query, score, _ = found
    if len(query) >= k:
        last = np.flatnonzero(np.append(query[k - 1:] == query[:len(query) - k + 1], np.zeros(k - 1, dtype=bool)))
        bar = bar.copy()
        bar[query[last]] = np.maximum(bar[query[last]], score[last + k - 1])
    return bar


def _search(batches: Iterator[pa.RecordBatch], names: np.ndarray, queries: _Side, bar: np.ndarray, axes: np.ndarray, k: int) -> Iterator[dict]:
    """Classes and scores of the ``k`` best vectors of the batches for each query, those that reach its bar."""
    chunks = [np.arange(at, min(at + TOGETHER, len(names))) for at in range(0, len(names), TOGETHER)]
    none = np.zeros(0, dtype=np.int64)
    best = [(none, none, none)] * len(chunks)
    for whole in batches:
        for piece in pieces(whole):
            for at in range(0, piece.num_rows, TOGETHER):
                part = piece.slice(at, TOGETHER)
                block, classes = _Side(matrix(part.column("x"), np.int64), axes), part.column("class").to_numpy()
                for i, asked in enumerate(chunks):
                    query, column = _open_pairs(queries, asked, bar[asked], block)
                    if len(query):
                        score = np.einsum("ij,ij->i", queries.x[query], block.x[column])
                        best[i] = _best(tuple(np.concatenate(x) for x in zip(best[i], (query, score, classes[column]))), k)
                        bar = _bar(best[i], k, bar)
    for query, score, found in best:
        yield {"class": names[query], "found": found, "score": score}


def largest_products(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the ``k`` vectors with the largest inner product with each query.

    ``vectors`` holds id and x, equally long arrays of integers, as ``fixed_point`` makes them; ``is_query`` is a condition on
    ``id``.  Scores are exact as long as they fit 64 bits.  Ties go to the smaller id, and a query never finds its own id.
    Repeated rows count once; equal vectors are compared once.  A query gets fewer rows only if there are fewer vectors.
    """
    spark, most = vectors.sparkSession, k + 1  # one more, as a query may find itself
    schema = "class long, found long, score long"
    classes = stored(distinct_vectors(vectors, most)
                     .withColumn("length", F.aggregate("x", F.lit(0).cast("long"), lambda n, c: n + c * c)), "distinct_vectors")
    second = summed(spread(classes.select("x")), lambda batch: (x := matrix(batch.column("x"))).T @ x)
    if not len(second):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    axes = np.linalg.eigh(second)[1][:, ::-1]
    queries = stored(vectors.filter(is_query).distinct().join(classes.select("x", "class"), "x").select("id", "class"), "queries")
    ordered = stored(classes.select("class", "x", "length").repartitionByRange(python_tasks(spark), F.desc("length"), "class")
                     .sortWithinPartitions(F.desc("length"), "class"), "vectors_by_length")

    longest = ordered.orderBy(F.desc("length"), "class").limit(LONGEST).toArrow().combine_chunks()
    head = spark.sparkContext.broadcast(matrix(longest["x"].combine_chunks(), np.int64))

    def first_bar(batch: pa.RecordBatch) -> dict:
        x, long = matrix(batch.column("x"), np.int64), _Side(head.value, axes)
        bar = np.full(len(x), -np.inf)
        for at in range(0, len(x) if len(long.x) >= most else 0, TOGETHER):
            part = _Side(x[at:at + TOGETHER], axes)
            products = part.turned @ long.turned.T
            bar[at:at + TOGETHER] = np.partition(products, -most, axis=1)[:, -most] - 1e-9 * part.left[:, 0] * long.left[:, 0].max()
        return {"class": batch.column("class"), "x": batch.column("x"), "bar": bar}

    asked = classes.join(queries.select("class").distinct(), "class", "left_semi").select("class", "x")
    asked = stored(arrow_map(spread(asked), first_bar, "class long, x array<long>, bar double"), "queries_with_bar")
    parts = max(1, -(-asked.count() * len(axes) * 8 // SENT_BYTES))
    results = []
    for part in range(parts):
        table = asked.filter(F.pmod(F.xxhash64("class"), F.lit(parts)) == part).toArrow().combine_chunks()
        if not len(table):
            continue
        sent = spark.sparkContext.broadcast((table["class"].to_numpy(), matrix(table["x"].combine_chunks(), np.int64), table["bar"].to_numpy()))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            names, x, bar = sent.value
            for found in _search(batches, names, _Side(x, axes), bar, axes, most):
                yield pa.RecordBatch.from_pydict(found, schema=pa.schema([(c, pa.int64()) for c in found]))

        results.append(stored(ordered.select("class", "x").mapInArrow(search, schema), "large_products"))
        sent.unpersist()
    found = results[0] if results else spark.createDataFrame([], schema)
    for more in results[1:]:
        found = found.union(more)

    def top(df: DataFrame, by: str, name: str, n: int) -> DataFrame:
        return df.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), name))).filter(F.col("rank") <= n)

    found = top(found, "class", "found", most).join(classes.select(F.col("class").alias("found"), "ids"), "found")
    found = top(found.select("class", "score", F.explode("ids").alias("vec_id")), "class", "vec_id", most).drop("rank")
    return top(queries.select(F.col("id").alias("query_id"), "class").join(found, "class").filter("query_id != vec_id"),
               "query_id", "vec_id", k).select("query_id", "rank", "vec_id", "score")
