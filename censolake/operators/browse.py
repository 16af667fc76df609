"""Browsing the catalog and records: filtered, sorted, paged, with totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censolake.functions.partitions import spread
from censolake.functions.payload import parsed
from censolake.operators.views import (CATALOG_COLUMNS, apply_filters, contains, equal,
                                       equal_lower, equal_upper, joined_records, page_bounds,
                                       with_total)


def source_filter(catalog: DataFrame, census=None, level=None, year=None, module=None,
                  source_type=None) -> DataFrame:
    return apply_filters(catalog, [
        equal_upper("census", census), equal_lower("level", level), equal("year", year),
        contains("module", module), equal_upper("source_type", source_type)])


def list_sources(catalog: DataFrame, census=None, level=None, year=None, module=None,
                 source_type=None, page: int = 1, page_size: int = 50) -> DataFrame:
    """One page of catalog sources sorted by census, year, module and id, with the total."""
    offset, size = page_bounds(page, page_size, 500)
    matches = source_filter(catalog, census, level, year, module, source_type)
    page_df = (matches.orderBy("census", "year", "module", "source_id")
               .limit(offset + size).offset(offset).select(*CATALOG_COLUMNS))
    return with_total(page_df, matches)


def record_filter(catalog: DataFrame, records: DataFrame, census=None, level=None, year=None,
                  period=None, module=None, state=None, geo_key=None, municipality=None,
                  source_type=None, source_id=None) -> DataFrame:
    """Records joined to their sources with the given filters applied.

    ``period`` compares the stored period (not the defaulted one); ``module``,
    ``state`` and ``municipality`` are contains matches, the rest equality.
    """
    cat = source_filter(catalog, census, level, year, module, source_type)
    cat = apply_filters(cat, [equal("period", period), equal("source_id", source_id)])
    recs = apply_filters(records, [
        equal("geo_key", geo_key), contains("state", state), contains("municipality", municipality),
        equal("source_id", source_id)])
    return joined_records(cat, recs)


def decoded_data(payload_col: str = "payload", after_limit: bool = False) -> F.Column:
    """The payload parsed and re-written as compact JSON, ``{}`` when invalid."""
    p = parsed(payload_col, after_limit)
    return F.when(p["valid"], p["compact"]).otherwise(F.lit("{}"))


def query_records(catalog: DataFrame, records: DataFrame, census=None, level=None, year=None,
                  period=None, module=None, state=None, geo_key=None, municipality=None,
                  source_type=None, page: int = 1, page_size: int = 100) -> DataFrame:
    """One page of records sorted by census, year and id, payloads decoded, with the total."""
    offset, size = page_bounds(page, page_size, 1000)
    matches = record_filter(catalog, records, census, level, year, period, module, state,
                            geo_key, municipality, source_type)
    page_df = (matches.orderBy("census", "year", "id").limit(offset + size).offset(offset)
               .select("id", "census", "level", "year", "period", "module", "geo_key", "state",
                       "municipality", decoded_data(after_limit=True).alias("data")))
    return with_total(page_df, matches)


def decode_payloads(records: DataFrame) -> DataFrame:
    """Every record's payload parsed: validity and compact JSON (``{}`` when invalid)."""
    p = spread(records.select("id", "payload")).select("id", parsed("payload").alias("p"))
    return p.select("id", F.col("p.valid").alias("valid"),
                    F.when(F.col("p.valid"), F.col("p.compact")).otherwise(F.lit("{}")).alias("data"))


# Equivalent SQL for the first catalog page without filters.
LIST_SOURCES_FIRST_PAGE_SQL = """
SELECT source_id, census, level, year, period, module, source_type, table_name, origin_file,
       record_count, field_count, ingested_at, (SELECT count(*) FROM source_catalog) AS total
FROM source_catalog ORDER BY census, year, module, source_id LIMIT 50
"""

# Equivalent SQL for counting joined records without filters.
COUNT_JOINED_RECORDS_SQL = """
SELECT 'records' AS target, count(*) AS total
FROM records r JOIN source_catalog c ON r.source_id = c.source_id
"""
