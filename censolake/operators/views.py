"""Record views joined to their sources, and shared filter and paging helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censolake.functions.joins import dimension
from censolake.functions.text import like_contains

CATALOG_COLUMNS = ["source_id", "census", "level", "year", "period", "module", "source_type",
                   "table_name", "origin_file", "record_count", "field_count", "ingested_at"]

RECORD_COLUMNS = ["id", "source_id", "payload", "geo_key", "state", "municipality"]


def joined_records(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Records inner-joined to their source; the catalog side is broadcast when small.

    Records of a missing source drop out.  The catalog is small next to the
    records, so broadcasting it avoids shuffling (and skewing) the record table.
    """
    cat = catalog.select("source_id", "census", "level", "year", "period", "module", "source_type",
                         "table_name")
    return records.join(dimension(cat), "source_id")


def period_view(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Records with their publication year and reference period.

    A source without a stored period takes the publication year minus one.
    """
    j = joined_records(catalog, records)
    return j.select(
        "id", "census", F.col("year").alias("publication_year"),
        F.coalesce(F.col("period"), F.col("year") - 1).cast("int").alias("period"),
        "module", "level", "state", "municipality", "geo_key", "payload")


def consolidated_view(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """The period view plus the source type: the table users query."""
    j = joined_records(catalog, records)
    return j.select(
        "id", "census", "level", F.col("year").alias("publication_year"),
        F.coalesce(F.col("period"), F.col("year") - 1).cast("int").alias("period"),
        "module", "source_type", "state", "municipality", "geo_key", "payload")


# --- filters ---------------------------------------------------------------------------

def given(value) -> bool:
    """Empty strings, zero and None mean "no filter"."""
    return value is not None and value != "" and value != 0


def equal_upper(col: str, value) -> Column | None:
    return F.col(col) == str(value).upper() if given(value) else None


def equal_lower(col: str, value) -> Column | None:
    return F.col(col) == str(value).lower() if given(value) else None


def equal(col: str, value) -> Column | None:
    return F.col(col) == F.lit(value) if given(value) else None


def contains(col: str, value) -> Column | None:
    return like_contains(F.col(col), str(value)) if given(value) else None


def apply_filters(df: DataFrame, predicates: list[Column | None]) -> DataFrame:
    for p in predicates:
        if p is not None:
            df = df.filter(p)
    return df


def page_bounds(page: int, page_size: int, max_size: int) -> tuple[int, int]:
    if page is None or page < 1:
        raise ValueError("page must be 1 or more")
    if page_size is None or not 1 <= page_size <= max_size:
        raise ValueError(f"page_size must be between 1 and {max_size}")
    return (page - 1) * page_size, page_size


def with_total(page: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``total``, the number of matches before paging, as a scalar subquery."""
    return page.withColumn("total", matches.select(F.count(F.lit(1))).scalar())


# Equivalent SQL (tables registered as views under their names) stating what the
# views return; the tests compare the DataFrame jobs with it.
PERIOD_VIEW_SQL = """
SELECT r.id, c.census, c.year AS publication_year, CAST(coalesce(c.period, c.year - 1) AS INTEGER) AS period,
       c.module, c.level, r.state, r.municipality, r.geo_key, r.payload
FROM records r JOIN source_catalog c ON r.source_id = c.source_id
"""

CONSOLIDATED_VIEW_SQL = """
SELECT r.id, c.census, c.level, c.year AS publication_year,
       CAST(coalesce(c.period, c.year - 1) AS INTEGER) AS period, c.module, c.source_type,
       r.state, r.municipality, r.geo_key, r.payload
FROM records r JOIN source_catalog c ON r.source_id = c.source_id
"""
