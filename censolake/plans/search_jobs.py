"""Search jobs over a loaded dataset.

Each takes ``index_dir``, an index that ``build_text_index`` or ``load_dataset`` stored.  Without one,
the job tokenises the dataset and keeps only what its query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censolake.operators import browse, search, search_many
from censolake.operators.migrate import migrate
from censolake.session import new_output_dir
from censolake.sources.tables import catalog_and_records


def _index(spark: SparkSession, data_dir: str, index_dir: str | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    if index_dir:
        return search.read_text_index(spark, index_dir)
    return search.unstored_index(*catalog_and_records(spark, data_dir))


def build_search_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.build_search_text(*catalog_and_records(spark, data_dir))


def build_text_index(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """Store the index of a dataset, in ``index_dir`` if given, and return its postings."""
    index_dir = index_dir or new_output_dir(spark, "build_text_index")
    search.write_text_index(*catalog_and_records(spark, data_dir), index_dir)
    return search.read_text_index(spark, index_dir)[0].select("term", "id", "col", "positions")


def search_prefix(spark: SparkSession, data_dir: str, q: str = "agua", index_dir: str | None = None) -> DataFrame:
    return search.search_prefix(_index(spark, data_dir, index_dir)[0], q)


def search_phrase(spark: SparkSession, data_dir: str, q: str = "agua potable", index_dir: str | None = None) -> DataFrame:
    return search.search_phrase(_index(spark, data_dir, index_dir)[0], q)


def search_records(spark: SparkSession, data_dir: str, q: str = "agua", index_dir: str | None = None,
                   **kwargs) -> DataFrame:
    return search.search_records(*_index(spark, data_dir, index_dir), q=q, **kwargs)


def search_stored_index(spark: SparkSession, data_dir: str, queries: list[str] | None = None, page_size: int = 20,
                        index_dir: str | None = None) -> DataFrame:
    """First pages of many searches, answered together from an index that is stored first.

    Without ``queries`` every module name of the catalog is searched for.  The index replaces an earlier one in ``index_dir``.
    """
    index_dir = index_dir or new_output_dir(spark, "search_stored_index")
    catalog, records = catalog_and_records(spark, data_dir)
    search.write_text_index(catalog, records, index_dir)
    if queries is None:
        asked = catalog.select(F.col("module").alias("q")).distinct().filter(F.length("q").between(1, search.MAX_QUERY))
    else:
        asked = spark.createDataFrame([(q,) for q in queries], "q string")
    return search_many.search_many(*search.read_text_index(spark, index_dir), asked, page_size)


def search_facets(spark: SparkSession, data_dir: str, q: str = "agua", index_dir: str | None = None,
                  **kwargs) -> DataFrame:
    return search.search_facets(*_index(spark, data_dir, index_dir), q=q, **kwargs)


def term_document_frequency(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    return search.term_document_frequency(_index(spark, data_dir, index_dir)[0])


def count_matches(spark: SparkSession, data_dir: str, target: str = "records", q: str = "agua",
                  index_dir: str | None = None, **filters) -> DataFrame:
    """Matches of a catalog, record or search filter over all pages; paging parameters change nothing."""
    filters = {k: v for k, v in filters.items() if k not in ("page", "page_size")}
    catalog, records = catalog_and_records(spark, data_dir)
    if target == "records":
        total = browse.record_filter(catalog, records, **filters).agg(F.count(F.lit(1)).alias("total"))
    elif target == "source_catalog":
        total = browse.source_filter(catalog, **filters).agg(F.count(F.lit(1)).alias("total"))
    elif target == "search":
        total = search.search_count(*_index(spark, data_dir, index_dir), q=q, **filters)
    else:
        raise ValueError(f"unknown target {target!r}")
    return total.select(F.lit(target).alias("target"), F.col("total").cast("long"))


def migrate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the compact, renumbered dataset and its rebuilt index; return the new records.

    A one-row report of sources, records and dropped orphans is written next to it.
    """
    out = new_output_dir(spark, "migrate_dataset")
    catalog, records = catalog_and_records(spark, data_dir)
    new_catalog, new_records = migrate(catalog, records)
    new_catalog.write.mode("overwrite").parquet(f"{out}/source_catalog")
    new_records.write.mode("overwrite").parquet(f"{out}/records")
    cat2 = spark.read.parquet(f"{out}/source_catalog")
    rec2 = spark.read.parquet(f"{out}/records")
    search.write_text_index(cat2, rec2, f"{out}/index")
    before = records.select(F.count(F.lit(1))).scalar()
    after = rec2.select(F.count(F.lit(1))).scalar()
    (spark.range(1).select(
        catalog.select(F.count(F.lit(1))).scalar().alias("sources_before"),
        cat2.select(F.count(F.lit(1))).scalar().alias("sources_after"),
        before.alias("records_before"), after.alias("records_after"),
        (before - after).alias("dropped_orphans"))
     .write.mode("overwrite").json(f"{out}/report"))
    return rec2
