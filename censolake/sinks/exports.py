"""Exports of filtered record selections and the partitioned bulk publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from censolake.operators.browse import decoded_data, record_filter
from censolake.operators.views import consolidated_view

EXPORT_HEADER = ["id", "censo", "nivel", "año", "periodo", "modulo", "clave_geo", "entidad",
                 "municipio"]
EXPORT_COLUMNS = ["id", "census", "level", "year", "period", "module", "geo_key", "state",
                  "municipality"]


def export_selection(catalog: DataFrame, records: DataFrame, census=None, year=None,
                     source_id=None, module=None, state=None, max_rows: int = 10_000) -> DataFrame:
    """Joined records filtered, sorted by census, year and id, the first ``max_rows``."""
    if max_rows is None or not 1 <= max_rows <= 100_000:
        raise ValueError("max_rows must be between 1 and 100000")
    matches = record_filter(catalog, records, census=census, year=year, module=module,
                            state=state, source_id=source_id)
    return (matches.orderBy("census", "year", "id").limit(max_rows)
            .select(*EXPORT_COLUMNS, "payload"))


def export_csv(catalog: DataFrame, records: DataFrame, out_dir: str, census=None, year=None,
               source_id=None, module=None, state=None, max_rows: int = 10_000) -> DataFrame:
    """Write the selection as one UTF-8 CSV file with CRLF line ends and return its rows.

    Values are quoted only when they hold a comma, quote or line break, quotes
    are doubled, nulls are empty and surrounding spaces are kept.
    """
    rows = export_selection(catalog, records, census, year, source_id, module, state, max_rows)
    quoted = [F.when(F.col(c).cast("string").rlike('[,"\r\n]'),
                     F.concat(F.lit('"'), F.replace(F.col(c).cast("string"), F.lit('"'), F.lit('""')), F.lit('"')))
              .otherwise(F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in [*EXPORT_COLUMNS, "payload"]]
    lines = rows.select(F.monotonically_increasing_id().alias("at"), F.concat_ws(",", *quoted).alias("value"))
    header = rows.sparkSession.createDataFrame([(-1, ",".join([*EXPORT_HEADER, "datos"]))], "at long, value string")
    # Spark's CSV writer would change line breaks inside values, so the lines are written as text.
    (header.union(lines).coalesce(1).sortWithinPartitions("at").select("value")
     .write.mode("overwrite").option("lineSep", "\r\n").text(out_dir))
    return rows


def export_json(catalog: DataFrame, records: DataFrame, out_dir: str, census=None, year=None,
                source_id=None, module=None, state=None, max_rows: int = 10_000) -> DataFrame:
    """Write the selection as JSON lines (payload nested as ``datos``) and return its rows."""
    rows = (export_selection(catalog, records, census, year, source_id, module, state, max_rows)
            .select(*EXPORT_COLUMNS, decoded_data(after_limit=True).alias("data")))
    head = F.to_json(F.struct(*[F.col(c).alias(h) for c, h in zip(EXPORT_COLUMNS, EXPORT_HEADER)]),
                     {"ignoreNullFields": "false"})
    line = F.concat(F.expr("left(_head, length(_head) - 1)"), F.lit(',"datos":'), F.col("data"),
                    F.lit("}"))
    (rows.withColumn("_head", head).select(line.alias("value"))
     .coalesce(1).write.mode("overwrite").option("lineSep", "\n").text(out_dir))
    return rows


PUBLISHED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("level", T.StringType()),
    T.StructField("period", T.IntegerType()), T.StructField("module", T.StringType()),
    T.StructField("source_type", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("municipality", T.StringType()), T.StructField("geo_key", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("census", T.StringType()), T.StructField("year", T.IntegerType()),
])


def published_rows(catalog: DataFrame, records: DataFrame, tasks: int) -> DataFrame:
    """Every consolidated record in ``tasks`` ranges of census, year and id.

    Payloads are decoded after the partitioning, which reads its input twice.
    """
    ranged = (consolidated_view(catalog, records).withColumnRenamed("publication_year", "year")
              .repartitionByRange(tasks, "census", "year", "id"))
    return (ranged.select("id", "level", "period", "module", "source_type", "state", "municipality", "geo_key",
                          decoded_data().alias("data"), "census", "year")
            .sortWithinPartitions("census", "year", "id"))


def export_by_census_partitioned(spark: SparkSession, catalog: DataFrame, records: DataFrame,
                                 out_dir: str, files_per_task_rows: int = 5_000_000) -> DataFrame:
    """Publish every consolidated record under ``census=<c>/year=<y>/`` folders.

    The rows are range-partitioned on (census, year, id) so each task writes a
    contiguous slice: one large census-year spreads over many tasks instead of
    one, and small ones share a task instead of scattering tiny files.  The
    publication replaces any earlier one and the returned rows are read back
    from the written folders.
    """
    (published_rows(catalog, records, int(spark.conf.get("spark.sql.shuffle.partitions")))
     .write.mode("overwrite").option("maxRecordsPerFile", files_per_task_rows)
     .partitionBy("census", "year").parquet(out_dir))
    back = spark.read.schema(PUBLISHED_SCHEMA).parquet(out_dir)
    return back.select("id", "census", "level", F.col("year").alias("publication_year"), "period",
                       "module", "source_type", "state", "municipality", "geo_key", "data")


# Equivalent SQL for the default export selection (no filters, first 10,000 rows).
EXPORT_SELECTION_SQL = """
SELECT r.id, c.census, c.level, c.year, c.period, c.module, r.geo_key, r.state, r.municipality, r.payload
FROM records r JOIN source_catalog c ON r.source_id = c.source_id
ORDER BY c.census, c.year, r.id LIMIT 10000
"""
