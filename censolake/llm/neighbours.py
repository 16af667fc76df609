"""Nearest neighbours through shifted Hilbert orderings.

Each ordering projects the vectors to a few dimensions, shifts the grid and sorts by the position on a Hilbert
curve.  Near vectors tend to stand near each other in some ordering, so a query is compared, exactly, with its own
stretch of every ordering and the two next to it.  The distances found so far then bound the search through the rest:
a query visits every further stretch that can hold a nearer vector, so the result is exact at any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from censolake.functions.partitions import python_tasks, spread
from censolake.llm.common import arrow_map, stored

ORDERINGS = 12
DIMENSIONS = 8
BITS = 7
# Vectors per stretch of an ordering; a query meets three stretches in each.
STRETCH = 2048
# Bytes of query vectors that are sent to all tasks at once, and queries that a task compares at once.
SENT_BYTES = 32 << 20
TOGETHER = 1024


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions of grid cells (rows of integers below ``2**bits``) on the Hilbert curve."""
    x, one = cells.astype(np.int64).T.copy(), 1
    for level in range(bits - 1, 0, -1):
        low = (one << level) - 1
        for axis in x:
            turned = axis >> level & 1 == 1
            swapped = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swapped)
            axis ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1 == 1, (one << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(flip)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> level & 1
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _valid(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Vectors of the most common length with finite components that are not all zero; single precision stays as it is."""
    vector = F.col(vector_col)
    if vectors.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).filter(
        F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usable.filter(F.size("vector") == (length["n"] if length else 0))


def _grids(vectors: DataFrame, orderings: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per ordering a projection and its offset, such that most vectors fall into the unit cube."""
    def moments(batch: pa.RecordBatch) -> dict:
        x = _matrix(batch.column("vector"))
        return {"axis": np.arange(x.shape[1]), "n": np.full(x.shape[1], len(x)), "s": x.sum(axis=0), "q": (x ** 2).sum(axis=0)}

    found = (arrow_map(vectors, moments, "axis int, n long, s double, q double").groupBy("axis")
             .agg(F.sum("n"), F.sum("s"), F.sum("q")).orderBy("axis").collect())
    if not found:
        return []
    _, n, s, q = np.array(found, dtype=np.float64).T
    mean = s / n
    spread_ = np.sqrt(max((q / n - mean ** 2).mean(), 1e-30))
    random, grids = np.random.default_rng(0), []
    for _ in range(orderings):
        axes = np.linalg.qr(random.normal(size=(len(s), min(DIMENSIONS, len(s)))))[0] / (8 * spread_)
        grids.append((axes, 0.5 + random.uniform(-0.12, 0.12, axes.shape[1]) - mean @ axes))
    return grids


def _positions(ordered: DataFrame) -> DataFrame:
    """Adds each row's task and place, in the order in which the task reads its rows."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            places = pa.array(np.arange(at, at + batch.num_rows))
            at += batch.num_rows
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(batch.num_rows, task)), places],
                                             names=[*batch.schema.names, "task", "place"])

    schema = StructType(list(ordered.schema.fields)).add("task", "long").add("place", "long")
    return ordered.mapInArrow(number, schema)


def _nearer(stretch: pa.RecordBatch, queries: tuple[np.ndarray, np.ndarray, np.ndarray], k: int) -> Iterator[tuple]:
    """Class, ids and distances of up to ``k`` vectors of a stretch for each query that they can matter to.

    Queries are classes, vectors and the distance within which each still looks for neighbours.
    """
    ids = stretch.column("ids")
    owner, ids = np.repeat(np.arange(len(ids)), ids.value_lengths().to_numpy()), ids.flatten().to_numpy()
    x = _matrix(stretch.column("vector"))
    centre = x.mean(axis=0)
    near = x - centre
    square = (near ** 2).sum(axis=1)
    radius = np.sqrt(square.max())
    for at in range(0, len(queries[0]), TOGETHER):
        name, y, reach = (part[at:at + TOGETHER] for part in queries)
        away = ((y - centre) ** 2).sum(axis=1)
        # Comparisons are negated and have some room, so that neither rounding nor overflow can hide a vector.
        visiting = np.flatnonzero(~(np.sqrt(away) * (1 - 1e-9) > (radius + reach) * (1 + 1e-9)))
        name, y, reach, away = name[visiting], y[visiting], reach[visiting], away[visiting]
        total = away[:, None] + square
        found = ~(total - 2 * (y - centre) @ near.T > reach[:, None] ** 2 + 1e-9 * total)
        for i in np.flatnonzero(found.any(axis=1)):
            rows = np.flatnonzero(found[i])
            distance = np.full(len(x), np.inf)
            distance[rows] = np.sqrt(((x[rows] - y[i]) ** 2).sum(axis=1))
            places = np.flatnonzero(found[i][owner])
            best = places[np.lexsort((ids[places], distance[owner[places]]))[:k]]
            yield name[i], ids[best], distance[owner[best]]


def _search_rest(ordered: DataFrame, asked: DataFrame, k: int, stretch: int) -> DataFrame:
    """class, vec_id and score of all vectors that can be among the ``k`` nearest of the queries (class, vector, reach).

    The vectors are written once in the order of the curve.  Tasks read them and are sent the queries, in parts of a bounded size.
    """
    spark = ordered.sparkSession
    length = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    parts = max(1, -(-length[0] * (length[1] or 0) * 8 // SENT_BYTES))
    schema, found = "class long, vec_id long, score double", None
    along = stored(ordered.filter("ordering = 0").select("key", "class", "ids", "vector")
                   .repartitionByRange(python_tasks(spark), "key", "class").sortWithinPartitions("key", "class")
                   .select("ids", "vector"), "vectors_along_curve")
    for part in range(parts):
        table = asked.filter(F.pmod(F.xxhash64("class"), F.lit(parts)) == part).toArrow().combine_chunks()
        if not len(table):
            continue
        sent = spark.sparkContext.broadcast((table.column("class").to_numpy(), _matrix(table.column("vector").combine_chunks()),
                                             table.column("reach").to_numpy()))

        def compare(batch: pa.RecordBatch, sent=sent) -> dict:
            hits = [hit for at in range(0, batch.num_rows, stretch) for hit in _nearer(batch.slice(at, stretch), sent.value, k)]
            return {"class": np.repeat(np.array([name for name, _, _ in hits], dtype=np.int64), [len(ids) for _, ids, _ in hits]),
                    "vec_id": np.concatenate([np.zeros(0, dtype=np.int64), *(ids for _, ids, _ in hits)]),
                    "score": np.concatenate([np.zeros(0), *(distance for _, _, distance in hits)])}

        more = stored(arrow_map(spread(along), compare, schema), "nearer_vectors")
        sent.unpersist()
        found = more if found is None else found.union(more)
    return spark.createDataFrame([], schema) if found is None else found


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", orderings: int = ORDERINGS, stretch: int = STRETCH) -> DataFrame:
    """query_id, rank (from 1), vec_id and score, the ``k`` nearest vectors of each query.

    ``is_query`` is a condition on ``id``.  Nearness is the Euclidean distance in double precision, ties go to the
    smaller id, and a query never finds its own id.  Null vectors, zero vectors, vectors with null or non-finite components
    and vectors of an unusual length take no part.  Equal vectors are indexed once, with their ``k + 1`` smallest ids, which
    is all that can be returned.  The result is exact; ``orderings`` and ``stretch`` only decide how fast the search narrows.
    """
    valid = spread(_valid(vectors, id_col, vector_col).distinct())
    grids = _grids(valid, orderings)
    none = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not grids:
        return none
    first = Window.partitionBy("vector").orderBy("id")
    classes = stored(valid.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k + 1)
                     .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
                     .withColumn("class", F.element_at("ids", 1)), "distinct_vectors")
    queries = stored(valid.filter(is_query).join(classes.select("vector", "class"), "vector").select("id", "class"), "queries")
    asked = queries.select("class").distinct().withColumn("asked", F.lit(True))
    sent = vectors.sparkSession.sparkContext.broadcast(grids)

    def keys(batch: pa.RecordBatch) -> dict:
        x, top = _matrix(batch.column("vector")), (1 << BITS) - 1
        found = [hilbert_keys(np.clip((x @ axes + offset) * (top + 1), 0, top), BITS) for axes, offset in sent.value]
        rows = np.tile(np.arange(len(x)), len(found))
        return {"ordering": np.repeat(np.arange(len(found)), len(x)), "key": np.concatenate(found),
                **{name: batch.column(name).take(pa.array(rows)) for name in ("class", "ids", "vector", "asked")}}

    keyed = arrow_map(spread(classes.join(asked, "class", "left")), keys,
                      f"ordering int, key long, class long, ids array<long>, vector {dict(classes.dtypes)['vector']}, asked boolean")
    ordered = stored(_positions(keyed.repartitionByRange("ordering", "key", "class")
                                .sortWithinPartitions("ordering", "key", "class")), "orderings")
    # Tasks hold consecutive ranges, so counts per task turn places into positions along each ordering.
    before = Window.partitionBy("ordering").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy("ordering", "task").agg(F.count("*").alias("n"), F.min("place").alias("start")).select(
        "ordering", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("start")).alias("offset"))
    placed = (ordered.join(F.broadcast(offsets), ["ordering", "task"])  # one row per ordering and task
              .withColumn("part", F.floor((F.col("place") + F.col("offset")) / stretch))
              .select("ordering", "part", "class", "ids", "vector", F.coalesce("asked", F.lit(False)).alias("asked")))
    visits = placed.filter("asked").withColumn("part", F.explode(F.array(*(F.col("part") + i for i in (-1, 0, 1)))))
    meeting = placed.withColumn("asked", F.lit(False)).unionByName(visits)

    def compare(table: pa.Table) -> pa.Table:
        asked = table.column("asked").to_numpy()
        stand = table.filter(pa.array(~asked)).combine_chunks()
        query = table.filter(pa.array(asked)).combine_chunks()
        out = {"class": [], "vec_id": [], "score": []}
        if len(stand) and len(query):
            ids = stand.column("ids").combine_chunks()
            owner, ids = np.repeat(np.arange(len(stand)), ids.value_lengths().to_numpy()), ids.flatten().to_numpy()
            x = _matrix(stand.column("vector").combine_chunks())
            for name, y in zip(query.column("class").to_numpy(), _matrix(query.column("vector").combine_chunks())):
                distance = np.sqrt(((x - y) ** 2).sum(axis=1))[owner]
                best = np.lexsort((ids, distance))[:k + 1]
                out["class"] += [name] * len(best)
                out["vec_id"] += ids[best].tolist()
                out["score"] += distance[best].tolist()
        return pa.table(out, schema=pa.schema([("class", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    nearest = Window.partitionBy("class").orderBy("score", "vec_id")

    def best(found: DataFrame) -> DataFrame:
        return (found.dropDuplicates(["class", "vec_id"]).withColumn("n", F.row_number().over(nearest))
                .filter(F.col("n") <= k + 1).drop("n"))

    met = stored(best(meeting.groupBy("ordering", "part").applyInArrow(compare, "class long, vec_id long, score double")), "met_vectors")
    reach = met.groupBy("class").agg(F.when(F.count("*") > k, F.max("score")).otherwise(float("inf")).alias("reach"))
    merged = best(met.union(_search_rest(ordered, classes.select("class", "vector").join(reach, "class"), k + 1, stretch)))
    by_query = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (queries.select(F.col("id").alias("query_id"), "class").join(stored(merged, "neighbours"), "class")
            .filter("query_id != vec_id").withColumn("rank", F.row_number().over(by_query)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
