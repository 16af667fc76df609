"""Quality audits and coverage reports over the loaded catalog and records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censolake.functions.joins import dimension
from censolake.functions.partitions import spread
from censolake.functions.payload import canonical_payload, parsed, python_text
from censolake.operators.views import joined_records


def record_counts(records: DataFrame) -> DataFrame:
    """Stored records per source id (partial aggregation absorbs a hot source)."""
    return records.groupBy("source_id").agg(F.count(F.lit(1)).alias("actual"))


def catalog_count_audit(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Claimed versus stored record counts per catalog source."""
    counts = record_counts(records)
    j = catalog.select("source_id", "table_name", F.col("record_count").alias("claimed")) \
        .join(counts, "source_id", "left")
    actual = F.coalesce(F.col("actual"), F.lit(0)).cast("long")
    status = (F.when(actual == 0, "empty")
              .when(F.col("claimed").isNotNull() & (F.col("claimed") == actual), "ok")
              .otherwise("mismatch"))
    return j.select("source_id", "table_name", "claimed", actual.alias("actual"), status.alias("status"))


def orphan_records(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Records whose source id has no catalog row."""
    ids = catalog.select("source_id")
    return records.join(dimension(ids), "source_id", "left_anti").select("id", "source_id", "payload")


def invalid_payloads(records: DataFrame) -> DataFrame:
    """Records whose payload is not strict JSON, or is JSON but not an object."""
    p = spread(records.select("id", "source_id", "payload")).select(
        "id", "source_id", "payload", parsed("payload").alias("p"))
    reason = (F.when(~F.col("p.valid"), "invalid_json")
              .when(F.col("p.kind") != "object", "not_object"))
    return (p.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("id", "source_id", "reason", F.length("payload").cast("int").alias("length")))


def module_year_coverage(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Sources and stored records per census, module and year, with their source types."""
    counts = record_counts(records)
    j = catalog.select("source_id", "census", "module", "year", "source_type") \
        .join(counts, "source_id", "left")
    return (j.groupBy("census", "module", "year")
            .agg(F.count(F.lit(1)).alias("sources"),
                 F.coalesce(F.sum("actual"), F.lit(0)).cast("long").alias("records"),
                 F.array_sort(F.collect_set("source_type")).alias("source_types")))


def double_loaded_sources(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Table names loaded more than once, with per-load counts and a content comparison.

    Loads hold the same content when every distinct payload (compared as
    parsed JSON in member order, invalid ones as text) occurs equally often in each load.  The
    comparison is exact: multiplicities are counted per (table, payload, load),
    never by collecting a load's payloads.
    """
    loads = (catalog.groupBy("table_name")
             .agg(F.count(F.lit(1)).alias("loads"), F.array_sort(F.collect_list("source_id")).alias("source_ids"))
             .filter(F.col("loads") >= 2))
    dup_sources = catalog.join(loads.select("table_name"), "table_name").select("source_id", "table_name")
    recs = spread(records).join(dimension(dup_sources), "source_id")
    counts = recs.groupBy("source_id").agg(F.count(F.lit(1)).alias("n"))
    canon = recs.select("table_name", "source_id", canonical_payload(F.col("payload")).alias("canon"))
    mult = canon.groupBy("table_name", "canon", "source_id").agg(F.count(F.lit(1)).alias("m"))
    per_payload = mult.groupBy("table_name", "canon").agg(
        F.count(F.lit(1)).alias("holders"), F.min("m").alias("lo"), F.max("m").alias("hi"))
    differs = (per_payload.join(loads.select("table_name", "loads"), "table_name")
               .filter((F.col("holders") != F.col("loads")) | (F.col("lo") != F.col("hi")))
               .select("table_name").distinct().withColumn("_differs", F.lit(True)))
    per_load = (loads.select("table_name", "loads", "source_ids",
                             F.posexplode("source_ids").alias("pos", "source_id"))
                .join(counts, "source_id", "left")
                .groupBy("table_name", "loads", "source_ids")
                .agg(F.array_sort(F.collect_list(F.struct("pos", F.coalesce("n", F.lit(0)).cast("long").alias("n"))))
                     .alias("_c")))
    return (per_load.join(differs, "table_name", "left")
            .select("table_name", F.col("loads").cast("int").alias("loads"), "source_ids",
                    F.transform("_c", lambda x: x["n"]).alias("counts"),
                    F.col("_differs").isNull().alias("same_content")))


def duplicate_loads_plan(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept catalog rows, removed source ids): the first load of each table name is kept."""
    first = catalog.groupBy("table_name").agg(F.min("source_id").alias("source_id"))
    kept = catalog.join(first, ["table_name", "source_id"], "left_semi")
    removed = catalog.join(first, ["table_name", "source_id"], "left_anti").select("source_id")
    return kept, removed


def remove_duplicate_loads(catalog: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(catalog, records) without repeated loads; orphan records stay as they are."""
    kept, removed = duplicate_loads_plan(catalog)
    recs = records.join(dimension(removed), "source_id", "left_anti") \
        .select("id", "source_id", "payload", "geo_key", "state", "municipality")
    return kept, recs


def payload_field_filter(records: DataFrame, name: str, value: str) -> DataFrame:
    """Records whose payload member ``name`` (last occurrence) prints exactly as ``value``.

    A cheap JVM-side test (the name's text, or any escape, occurs in the
    payload) skips parsing payloads that cannot match.
    """
    cand = spread(records.filter(F.col("payload").contains(name) | F.col("payload").contains("\\")))
    p = cand.select("id", "source_id", parsed("payload").alias("p"))
    hits = p.select("id", "source_id", F.filter("p.members", lambda m: m["name"] == F.lit(name)).alias("ms"))
    last = F.element_at("ms", -1)
    return (hits.filter(F.size("ms") > 0)
            .select("id", "source_id", last.alias("m"))
            .filter(F.col("m.kind") != "null")
            .select("id", "source_id", python_text(F.col("m")).alias("value"))
            .filter(F.col("value") == F.lit(value)))


def dataset_info(spark: SparkSession, catalog: DataFrame, records: DataFrame) -> DataFrame:
    """One row: record, source and indexed-record counts, censuses and years available."""
    total_records = records.select(F.count(F.lit(1))).scalar()
    total_sources = catalog.select(F.count(F.lit(1))).scalar()
    indexed = records.join(dimension(catalog.select("source_id")), "source_id", "left_semi") \
        .select(F.count(F.lit(1))).scalar()
    censuses = catalog.select(F.array_sort(F.collect_set("census"))).scalar()
    years = catalog.select(F.array_sort(F.collect_set("year"))).scalar()
    return spark.range(1).select(total_records.cast("long").alias("total_records"),
                                 total_sources.cast("long").alias("total_sources"),
                                 indexed.cast("long").alias("indexed_records"),
                                 censuses.alias("censuses"), years.alias("years"))


def load_statistics(records: DataFrame) -> DataFrame:
    """Exact record count and distinct sources, geographic keys and states."""
    return records.agg(F.countDistinct("source_id").alias("sources"),
                       F.count(F.lit(1)).alias("records"),
                       F.countDistinct("geo_key").alias("geo_keys"),
                       F.countDistinct("state").alias("states"))


def records_by_state(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Records, sources and geographic keys per census and stored state."""
    j = joined_records(catalog, records)
    return j.groupBy("census", "state").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("source_id").alias("sources"),
        F.countDistinct("geo_key").alias("geo_keys"))


def geo_coverage_by_census(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Distinct keys and states, and records with a key, per census and year."""
    j = joined_records(catalog, records)
    return j.groupBy("census", "year").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("geo_key").alias("geo_keys"),
        F.countDistinct("state").alias("states"), F.count("geo_key").alias("with_key"))


def field_dictionary(records: DataFrame) -> DataFrame:
    """Per source and member name: first position, value kinds, records holding it and filled.

    A name repeated inside one payload counts once per record, with its last
    value (as a JSON parser keeps it); its first position is its earliest one.
    """
    p = (spread(records.select("source_id", "payload")).select("source_id", parsed("payload").alias("p"))
         .filter(F.col("p.kind") == "object"))
    m = p.select("source_id", F.transform("p.members", lambda x: x["name"]).alias("names"),
                 F.posexplode("p.members").alias("pos", "m"))
    n = F.size("names")
    is_last = (n - F.array_position(F.reverse("names"), F.col("m.name"))) == F.col("pos")
    return (m.withColumn("is_last", is_last)
            .groupBy("source_id", F.col("m.name").alias("name"))
            .agg(F.min(F.col("pos") + 1).cast("int").alias("first_pos"),
                 F.array_sort(F.collect_set(F.when(F.col("is_last"), F.col("m.kind")))).alias("kinds"),
                 F.count(F.when(F.col("is_last"), 1)).alias("present"),
                 F.count(F.when(F.col("is_last") & (F.col("m.kind") != "null"), 1)).alias("filled")))


def geo_key_conflicts(records: DataFrame) -> DataFrame:
    """Geographic keys recorded with more than one state or municipality name, across all sources.

    Such keys point at inconsistent gazetteers between censuses or at keys promoted from the wrong field.
    Names compare exactly; the name lists are bounded by the number of distinct names, not by the records.
    """
    named = records.filter(F.col("geo_key").isNotNull() & F.coalesce("state", "municipality").isNotNull())
    per_name = named.groupBy("geo_key", "state", "municipality").agg(F.count(F.lit(1)).alias("n"))
    return (per_name.groupBy("geo_key")
            .agg(F.array_sort(F.collect_set("state")).alias("states"),
                 F.array_sort(F.collect_set("municipality")).alias("municipalities"), F.sum("n").alias("records"))
            .filter((F.size("states") > 1) | (F.size("municipalities") > 1)))


def staged_vs_loaded(staging_lines: DataFrame, catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Per staged table: lines staged, lines a load keeps, and the loads and records stored for it.

    ``status`` is ``not_loaded`` when no catalog row has the table name, ``complete`` when the loads store as
    many records as the staged tables of that name keep lines, else ``partial``.  Folders can hold tables of the
    same name, and a table can be loaded twice, so the distinct counts of both sides are compared.
    """
    from censolake.sources.staging import staged_lines

    per_folder = staged_lines(staging_lines).groupBy("folder", "table_name").agg(
        F.count(F.lit(1)).alias("staged"),
        F.count(F.when(~F.col("_blank") & F.col("_p.valid") & (F.col("_p.kind") == "object"), 1)).alias("kept"))
    s = per_folder.groupBy("table_name").agg(F.sum("staged").alias("staged_lines"), F.sum("kept").alias("kept_lines"),
                                             F.array_sort(F.collect_set("kept")).alias("_kept"))
    loads = catalog.select("source_id", "table_name").join(record_counts(records), "source_id", "left")
    stored = F.coalesce("actual", F.lit(0)).cast("long")
    per_table = loads.groupBy("table_name").agg(F.count(F.lit(1)).alias("loads"), F.sum(stored).alias("loaded_records"),
                                                F.array_sort(F.collect_set(stored)).alias("_stored"))
    j = s.join(per_table, "table_name", "left")
    status = (F.when(F.col("loads").isNull(), "not_loaded")
              .when(F.col("_stored") == F.col("_kept"), "complete").otherwise("partial"))
    return j.select("table_name", "staged_lines", "kept_lines", F.coalesce("loads", F.lit(0)).cast("long").alias("loads"),
                    F.coalesce("loaded_records", F.lit(0)).cast("long").alias("loaded_records"), status.alias("status"))


# Equivalent SQL (tables registered as views under their names) for the audits.
CATALOG_COUNT_AUDIT_SQL = """
WITH n AS (SELECT source_id, count(*) AS actual FROM records GROUP BY source_id)
SELECT c.source_id, c.table_name, c.record_count AS claimed, coalesce(n.actual, 0) AS actual,
       CASE WHEN coalesce(n.actual, 0) = 0 THEN 'empty'
            WHEN c.record_count = coalesce(n.actual, 0) THEN 'ok' ELSE 'mismatch' END AS status
FROM source_catalog c LEFT JOIN n ON c.source_id = n.source_id
"""

ORPHAN_RECORDS_SQL = """
SELECT id, source_id, payload FROM records
WHERE source_id NOT IN (SELECT source_id FROM source_catalog)
"""

MODULE_YEAR_COVERAGE_SQL = """
WITH n AS (SELECT source_id, count(*) AS actual FROM records GROUP BY source_id)
SELECT c.census, c.module, c.year, count(*) AS sources, coalesce(sum(n.actual), 0) AS records,
       list_sort(list(DISTINCT c.source_type)) AS source_types
FROM source_catalog c LEFT JOIN n ON c.source_id = n.source_id
GROUP BY c.census, c.module, c.year
"""

DATASET_INFO_SQL = """
SELECT (SELECT count(*) FROM records) AS total_records,
       (SELECT count(*) FROM source_catalog) AS total_sources,
       (SELECT count(*) FROM records WHERE source_id IN (SELECT source_id FROM source_catalog)) AS indexed_records,
       (SELECT list_sort(list(DISTINCT census)) FROM source_catalog) AS censuses,
       (SELECT list_sort(list(DISTINCT year)) FROM source_catalog) AS years
"""

LOAD_STATISTICS_SQL = """
SELECT count(DISTINCT source_id) AS sources, count(*) AS records, count(DISTINCT geo_key) AS geo_keys,
       count(DISTINCT state) AS states
FROM records
"""

RECORDS_BY_STATE_SQL = """
SELECT c.census, r.state, count(*) AS records, count(DISTINCT r.source_id) AS sources,
       count(DISTINCT r.geo_key) AS geo_keys
FROM records r JOIN source_catalog c ON r.source_id = c.source_id
GROUP BY c.census, r.state
"""

GEO_COVERAGE_BY_CENSUS_SQL = """
SELECT c.census, c.year, count(*) AS records, count(DISTINCT r.geo_key) AS geo_keys,
       count(DISTINCT r.state) AS states, count(r.geo_key) AS with_key
FROM records r JOIN source_catalog c ON r.source_id = c.source_id
GROUP BY c.census, c.year
"""

REMOVE_DUPLICATE_LOADS_SQL = """
WITH removed AS (
  SELECT source_id FROM source_catalog c
  WHERE source_id > (SELECT min(source_id) FROM source_catalog d WHERE d.table_name = c.table_name))
SELECT id, source_id, payload, geo_key, state, municipality FROM records
WHERE source_id NOT IN (SELECT source_id FROM removed)
"""

GEO_KEY_CONFLICTS_SQL = """
SELECT geo_key, coalesce(list_sort(list(DISTINCT state) FILTER (WHERE state IS NOT NULL)), []) AS states,
       coalesce(list_sort(list(DISTINCT municipality) FILTER (WHERE municipality IS NOT NULL)), []) AS municipalities,
       count(*) AS records
FROM records WHERE geo_key IS NOT NULL AND coalesce(state, municipality) IS NOT NULL
GROUP BY geo_key HAVING count(DISTINCT state) > 1 OR count(DISTINCT municipality) > 1
"""
