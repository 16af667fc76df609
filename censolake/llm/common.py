"""Helpers shared by the corpus operators."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from censolake.functions.partitions import PIECE_BYTES, materialize, pieces, spread


def release_finished(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of plans that nothing refers to any more.

    It does so only once the garbage collectors have seen them, which a long job on a quiet driver may never reach.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    This cuts lineage, and a long job needs disk for a step or two, not for all of them.
    """
    release_finished(df.sparkSession)
    return materialize(df, name)


def documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """The id (long) and the text of each row, spread over all cores.

    Columns named in ``carry`` travel along inside one struct, ``carried``, so that no name can clash.
    """
    kept = [F.struct(*(F.col(c) for c in carry)).alias("carried")] if carry else []
    return spread(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                              F.col(text_col).cast("string").alias("text"), *kept))


def arrow_map(df: DataFrame, fn: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """``mapInArrow`` with a function from a batch to columns.

    Columns are cast to the declared schema, so functions may return numpy arrays or lists.  A ``carried``
    column is passed on unchanged; functions then return one row per input row.

    Sets the session's limit for Arrow batches to a few megabytes: Spark and Python both hold every batch
    in memory, and the limit counts when the result is computed, which may be long after this call.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 2 * PIECE_BYTES)
    import pyspark.sql.pandas.types as arrow_types

    spark_schema = StructType.fromDDL(schema)
    if "carried" in df.columns:
        spark_schema = spark_schema.add(df.schema["carried"])
    target = arrow_types.to_arrow_schema(spark_schema)

    def column(values, kind: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, type=kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole):
                made = fn(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("carried") if f.name == "carried" else column(made[f.name], f.type) for f in target],
                    schema=target)
        pa.default_memory_pool().release_unused()  # the worker lives on and shares its machine with others

    return df.mapInArrow(run, spark_schema)


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark longs."""
    return values.view(np.int64)


def lists(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """A list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), pa.array(values, type=kind))


def row_numbers(rows: np.ndarray) -> np.ndarray:
    """For every word its row, from the offsets of each row's words."""
    return np.repeat(np.arange(len(rows) - 1), np.diff(rows))
