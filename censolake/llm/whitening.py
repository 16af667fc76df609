"""Whitening of vectors along their main components, with every distinct vector handled once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censolake.functions.partitions import spread
from censolake.llm.common import arrow_map, lists, stored
from censolake.llm.vectors import matrix, summed

COMPONENTS = 4


def whiten(vectors: DataFrame, components: int = COMPONENTS, weigh_copies: bool = False) -> DataFrame:
    """vec_id, component (from 1), n, deviation, whitened, explained and identity_error for every vector and component.

    ``vectors`` holds id and x, equally long arrays of integers, as ``fixed_point`` makes them.  The fit counts each distinct
    vector once, or as often as it occurs with ``weigh_copies``; ``n`` is that number and S the sums per dimension.  Components are
    eigenvectors of the covariance, largest variance first; those without variance are left out, so equal vectors alone give no rows.
    ``deviation`` is the sum of (n * x - S)^2, exact as long as a vector's squared length fits 64 bits, ``whitened`` the centred vector along the component over its
    standard deviation, ``explained`` the component's part of all variance.  ``identity_error`` is how far the covariance of the
    whitened vectors is from the identity at most.  Repeated rows give repeated rows.
    """
    distinct = stored(vectors.groupBy("x").agg(F.count("*").alias("copies")), "distinct_vectors")
    weights = lambda batch: batch.column("copies").to_numpy() if weigh_copies else np.ones(batch.num_rows, dtype=np.int64)

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        weight = weights(batch)
        return np.append(weight.sum(), weight @ matrix(batch.column("x"), np.int64))[None]

    fit = spread(distinct)
    totals = summed(fit, sums, "long")
    n, sum_ = (int(totals[0, 0]), totals[0, 1:]) if len(totals) else (1, np.zeros(0, dtype=np.int64))

    def products(batch: pa.RecordBatch) -> np.ndarray:
        centred = matrix(batch.column("x")) - sum_ / n
        return centred.T @ (centred * weights(batch)[:, None])

    covariance = summed(fit, products) / n
    variance, axes = np.linalg.eigh(covariance) if len(covariance) else (np.zeros(0), covariance)
    variance, axes = variance[::-1], axes[:, ::-1]
    used = min(components, int((variance > 1e-13 * variance.sum()).sum()))
    squares = sum(int(s) ** 2 for s in sum_)

    def project(batch: pa.RecordBatch) -> dict:
        x = matrix(batch.column("x"), np.int64)
        found = (x - sum_ / n) @ axes[:, :used] / np.sqrt(variance[:used])
        # Python's integers: the sum outgrows 64 bits long before its parts do.
        deviation = [n * (n * int(own) - 2 * int(mixed)) + squares for own, mixed in zip((x * x).sum(axis=1), x @ sum_)]
        return {"x": batch.column("x"), "copies": batch.column("copies"), "deviation": deviation,
                "whitened": lists(found.ravel(), np.arange(len(x) + 1) * used)}

    white = stored(arrow_map(fit, project, "x array<long>, copies long, deviation decimal(38,0), whitened array<double>"), "whitened")
    error = 0.0
    if used:
        mean = summed(white, lambda batch: (weights(batch) @ matrix(batch.column("whitened")))[None]) / n

        def spread_of(batch: pa.RecordBatch) -> np.ndarray:
            centred = matrix(batch.column("whitened")) - mean
            return centred.T @ (centred * weights(batch)[:, None])

        error = float(np.abs(summed(white, spread_of) / n - np.eye(used)).max())
    explained = F.array(*(F.lit(float(part)) for part in variance[:used] / variance.sum())) if used else F.array().cast("array<double>")
    return (vectors.join(white, "x").select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
