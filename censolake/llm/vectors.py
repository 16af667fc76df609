"""Helpers for tables of vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from censolake.llm.common import PIECE_BYTES, lists, pieces


def matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    """The rows of a list column whose lists are equally long."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def fixed_point(vectors: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """id and ``x``, the vector with each component c as floor(scale * c), so that sums over any order agree exactly.

    Vectors that are null or empty or hold null or non-finite components are left out, as are rows without id and vectors of
    another length than the most common one (of several, the shortest).
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).filter(
        F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))))
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usable.filter(F.size("vector") == (length["n"] if length else 0)).select(
        "id", F.transform("vector", lambda c: F.floor(c * float(scale)).cast("long")).alias("x"))


def distinct_vectors(vectors: DataFrame, most_ids: int) -> DataFrame:
    """Each vector once: x, its ``most_ids`` smallest ids and ``class``, the smallest of them.

    Spark cuts every group to that many rows before the shuffle, so a very common vector costs no more than others.
    """
    first = Window.partitionBy("x").orderBy("id")
    return (vectors.distinct().withColumn("n", F.row_number().over(first)).filter(F.col("n") <= most_ids)
            .groupBy("x").agg(F.array_sort(F.collect_list("id")).alias("ids")).withColumn("class", F.element_at("ids", 1)))


def summed(df: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of the matrices that ``part`` makes of all batches; each task adds up its own first.

    Only the sum, whose size does not depend on the number of rows, comes to the driver.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 2 * PIECE_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for whole in batches:
            for batch in pieces(whole):
                total = total + part(batch)
        if np.ndim(total):
            ends = np.arange(len(total) + 1) * total.shape[1]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), lists(total.ravel(), ends)],
                                             names=["line", "cells"])

    cells = df.mapInArrow(run, f"line int, cells array<{kind}>").select("line", F.posexplode("cells").alias("place", "cell"))
    found = cells.groupBy("line", "place").agg(F.sum("cell").alias("cell")).orderBy("line", "place").toArrow()
    lines = len(found["line"].unique())
    return found["cell"].to_numpy().reshape(lines, -1) if lines else np.zeros((0, 0))
