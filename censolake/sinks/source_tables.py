"""Publishing every loaded source as a typed table of its own.

Column types are found from all values of a source.  Sources with the same columns are written by one job, split by source, so
the number of jobs follows the number of layouts, not that of sources.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censolake.functions.joins import dimension
from censolake.functions.partitions import materialize
from censolake.functions.payload import last_values, parsed
from censolake.functions.text import strip

MISSING = ("***", "N/D", "NS")
# Layouts that are written at the same time.
TOGETHER = 8
KEYS = ("source_id", "id")


def source_values(catalog: DataFrame, records: DataFrame, missing: Sequence[str] = MISSING) -> DataFrame:
    """source_id, id and cells (name, kind, text) of every record that belongs to a source and holds a JSON object.

    Texts that stand for missing data have the kind ``missing``.
    """
    known = records.join(dimension(catalog.select("source_id").distinct()), "source_id", "left_semi")
    # Range partitioning reads its input twice, so payloads are parsed after it.
    ranged = known.select("source_id", "id", "payload").repartitionByRange("source_id", "id")
    objects = ranged.select("source_id", "id", parsed("payload").alias("p")).filter("p.kind = 'object'")

    def cell(m: Column) -> Column:
        code = (m["kind"] == "string") & strip(m["text"]).isin(*missing) if missing else F.lit(False)
        return F.struct(m["name"].alias("name"), F.when(code, "missing").otherwise(m["kind"]).alias("kind"), m["text"].alias("text"))

    return objects.select("source_id", "id", F.transform(last_values(F.col("p.members")), cell).alias("cells"))


def column_types(values: DataFrame) -> DataFrame:
    """source_id, name, type, filled, missing and place (where the name first stands) of every column."""
    cells = values.select("source_id", F.posexplode("cells").alias("place", "c")).select("source_id", "place", "c.*")
    kind, filled = F.col("kind"), ~F.col("kind").isin("null", "missing")
    whole = (kind == "int") & F.col("text").try_cast("long").isNotNull()
    counts = cells.groupBy("source_id", "name").agg(
        F.min("place").alias("place"), F.count_if(filled).alias("filled"), F.count_if(kind == "missing").alias("missing"),
        *(F.count_if(filled & fits).alias(name) for name, fits in (("booleans", kind == "bool"), ("longs", whole), ("numbers", kind.isin("int", "float")))))
    of_all = lambda name: (F.col("filled") > 0) & (F.col(name) == F.col("filled"))
    kinds = F.when(of_all("booleans"), "boolean").when(of_all("longs"), "bigint").when(of_all("numbers"), "double").otherwise("string")
    return counts.select("source_id", "name", kinds.alias("type"), "filled", "missing", "place")


def stored_names(names: Sequence[str]) -> list[str]:
    """Column names for member names.  Spark's tables take no names that differ only in case, so later ones get a number."""
    used, out = set(KEYS), []
    for name in names:
        found, n = name or "_", 2
        while found.lower() in used:
            found, n = f"{name}_{n}", n + 1
        used.add(found.lower())
        out.append(found)
    return out


def publish_source_tables(catalog: DataFrame, records: DataFrame, out_dir: str, missing: Sequence[str] = MISSING) -> DataFrame:
    """Write one typed Parquet table per source below ``out_dir`` and return its columns: source_id, name, type, filled, missing.

    A source's table has a row per record with its ``id`` and a column per member name, in the order in which names first stand.
    Texts in ``missing`` become null.  Columns are boolean, bigint, double or string, whichever holds all their values as they are.
    ``<out_dir>/columns`` lists for every source its ``folder`` and, for every name, the ``column`` that holds it.  An earlier publication in
    ``out_dir`` is replaced.
    """
    spark = records.sparkSession
    values = materialize(source_values(catalog, records, missing).sortWithinPartitions("source_id", "id"), "source_values")
    columns = materialize(column_types(values), "source_columns")
    layout = F.transform(F.array_sort(F.collect_list(F.struct("place", "name", "type"))), lambda c: F.struct(c["name"], c["type"]))
    by_source = values.select("source_id").distinct().join(columns.groupBy("source_id").agg(layout.alias("layout")), "source_id", "left")
    layouts = by_source.groupBy("layout").agg(F.array_sort(F.collect_list("source_id")).alias("sources")).orderBy(F.get("sources", F.lit(0))).collect()

    tables = f"{out_dir}/tables"
    spark.createDataFrame([], "source_id long").write.mode("overwrite").parquet(tables)  # clears what an earlier run left

    def write(number: int) -> list[tuple]:
        names, sources = [(c[0], c[1]) for c in layouts[number]["layout"] or ()], layouts[number]["sources"]
        own = stored_names([name for name, _ in names])
        present = F.filter("cells", lambda c: ~c["kind"].isin("null", "missing"))
        by_name = F.map_from_arrays(F.transform(present, lambda c: c["name"]), F.transform(present, lambda c: c["text"]))
        folder = f"{tables}/layout={number}"
        (values.filter(F.col("source_id").isin(sources)).select("source_id", "id", by_name.alias("texts"))
         .select("source_id", "id", *(F.try_element_at("texts", F.lit(name)).cast(kind).alias(column) for (name, kind), column in zip(names, own)))
         .write.mode("overwrite").partitionBy("source_id").parquet(folder))
        return [(source, f"{folder}/source_id={source}", name, column) for source in sources for (name, _), column in zip(names, own)]

    with ThreadPoolExecutor(TOGETHER) as pool:
        written = [row for rows in pool.map(inheritable_thread_target(write), range(len(layouts))) for row in rows]
    places = spark.createDataFrame(written, "source_id long, folder string, name string, column string")
    columns.join(places, ["source_id", "name"]).write.mode("overwrite").parquet(f"{out_dir}/columns")
    return columns.select("source_id", "name", "type", "filled", "missing")
