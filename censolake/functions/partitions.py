"""Partition helpers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores when its scan yields fewer partitions than cores.

    A small file written as one Parquet row group is read by one task; before
    a Python-heavy stage that would serialise the work.  Large inputs already
    split into many partitions and pass through unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# Input that one task of a Python-heavy stage reads.
TASK_BYTES = 128 << 20


def python_tasks(spark, n_bytes: int = 0) -> int:
    """Partitions for a Python-heavy stage: the shuffle partition count, and at least one per core and per ``TASK_BYTES`` of input.

    An explicit count keeps adaptive execution from coalescing a small input
    into one task, which would run the Python work serially; Arrow batches
    into each task stay bounded by ``spark.sql.execution.arrow.maxBytesPerBatch``.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism, -(-n_bytes // TASK_BYTES))


# Bytes of input that a task works on at once; a batch from Spark can hold several times as much.
PIECE_BYTES = 2 << 20


def small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few megabytes, or one row if that is larger.

    Spark and Python both hold every batch in memory, so this bounds what a task needs at any size of the input.  The limit
    counts when the result is computed, which may be long after this call.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 2 * PIECE_BYTES)


def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Halve a batch until each part is small or a single row."""
    if batch.num_rows > 1 and batch.nbytes > PIECE_BYTES:
        half = batch.num_rows // 2
        yield from pieces(batch.slice(0, half))
        yield from pieces(batch.slice(half))
    elif batch.num_rows:
        yield batch


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table below the cluster's shared folder and read it back.

    This cuts lineage (a lost executor recomputes from the written table, not
    from the inputs) and, unlike an unpersisted checkpoint, computes the plan
    a single time.
    """
    from censolake.session import new_output_dir

    path = new_output_dir(df.sparkSession, f"stages/{name}")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
