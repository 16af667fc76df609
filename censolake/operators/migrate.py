"""Compaction and renumbering of a loaded dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from censolake.functions.joins import dimension
from censolake.functions.partitions import spread
from censolake.functions.payload import compact_payload
from censolake.functions.ranking import rank_within
from censolake.operators.views import CATALOG_COLUMNS


def compacted(records: DataFrame) -> DataFrame:
    """``records`` with ``payload`` compacted in place and the stored text as ``_stored``."""
    stored = spread(records).withColumnRenamed("payload", "_stored")
    return stored.withColumn("payload", F.coalesce(compact_payload("_stored"), "_stored"))


def compact_payloads(records: DataFrame) -> DataFrame:
    """Each payload as compact JSON; invalid payloads stay as stored.

    ``changed`` tells whether the text differs from the stored one.
    """
    c = compacted(records.select("id", "payload"))
    return c.select("id", "payload", (F.col("payload") != F.col("_stored")).alias("changed"))


def source_id_map(catalog: DataFrame) -> DataFrame:
    """Old to new source ids: the 1-based rank of each catalog row by old id.

    The catalog is a small dimension, so one window over it is cheap.
    """
    w = Window.orderBy("source_id")
    return catalog.select(F.col("source_id").alias("old_source_id"),
                          F.row_number().over(w).cast("long").alias("new_source_id"))


def rekey(catalog: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Renumber catalog and records densely and drop records of missing sources.

    Returns ``(new_catalog, new_records)``; records carry ``old_id`` and
    ``old_source_id`` next to their new keys.  Record ids are ranked with the
    bucketed numbering, never a single-partition window.
    """
    ids = source_id_map(catalog)
    new_catalog = (catalog.join(ids, catalog.source_id == ids.old_source_id)
                   .withColumn("source_id", F.col("new_source_id"))
                   .select(*CATALOG_COLUMNS))
    kept = (records.join(dimension(ids), records.source_id == ids.old_source_id)
            .drop("source_id").withColumnRenamed("id", "old_id"))
    ranked = rank_within(kept, [], "old_id", "id")
    new_records = ranked.select("id", "old_id", F.col("new_source_id").alias("source_id"),
                                "old_source_id", "payload", "geo_key", "state", "municipality")
    return new_catalog, new_records


def rekey_dataset(catalog: DataFrame, records: DataFrame, catalog_out: str | None = None) -> DataFrame:
    """Renumbered records (see :func:`rekey`); the renumbered catalog is written to ``catalog_out``."""
    new_catalog, new_records = rekey(catalog, records)
    if catalog_out:
        new_catalog.write.mode("overwrite").parquet(catalog_out)
    return new_records


def migrate(catalog: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compact payloads, then renumber: the dataset's compact form, load times kept."""
    recs = compacted(records).drop("_stored")
    new_catalog, new_records = rekey(catalog, recs)
    return new_catalog, new_records.select("id", "source_id", "payload", "geo_key", "state",
                                           "municipality")


# Equivalent SQL for the renumbered records.
REKEY_RECORDS_SQL = """
WITH ids AS (SELECT source_id AS old_source_id, row_number() OVER (ORDER BY source_id) AS new_source_id
             FROM source_catalog)
SELECT row_number() OVER (ORDER BY r.id) AS id, r.id AS old_id, ids.new_source_id AS source_id,
       r.source_id AS old_source_id, r.payload, r.geo_key, r.state, r.municipality
FROM records r JOIN ids ON r.source_id = ids.old_source_id
"""
