"""The end-to-end rebuild: standardise names, ingest, load, index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censolake.functions.joins import dimension
from censolake.operators import names
from censolake.plans import ingest, loading, workbook_ingest
from censolake.sources.files import folder_contents


def renamed_listing(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """The listing with valid planned renames applied (paths and names), contents unchanged."""
    moves = manifest.filter("valid").select(F.col("old_path").alias("path"), "new_path")
    j = files.join(dimension(moves), "path", "left")
    path = F.coalesce("new_path", "path")
    return j.select(*[path.alias("path") if c == "path" else
                      (F.regexp_extract(path, r"([^/]*)$", 1).alias("name") if c == "name" else F.col(c))
                      for c in files.columns])


def ingest_download_folder(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Stage all archives and workbooks in the download folders below ``root``, an absolute folder.

    Returns path, table_name, line_no and payload of every staged record.  Staged files and sidecars go to ``<out_dir>/archives/staging`` and
    ``<out_dir>/workbooks/staging``, the outcome of every file, empty and damaged ones included, to ``<out_dir>/ingest_report``.
    """
    files = folder_contents(spark, root)
    archive_lines, archive_report = ingest.ingest_archives(spark, files, f"{out_dir}/archives")
    workbook_lines, workbook_report = workbook_ingest.ingest_workbooks(spark, files, f"{out_dir}/workbooks")
    ingest.with_totals(archive_report.unionByName(workbook_report)).write.mode("overwrite").parquet(f"{out_dir}/ingest_report")
    return archive_lines.unionByName(workbook_lines)


def build_from_files(spark: SparkSession, files: DataFrame, aliases: DataFrame, out_dir: str) -> DataFrame:
    """Rebuild the searchable dataset from raw downloads below ``out_dir``.

    Writes the rename manifest and unparsed names, the staged archive and
    workbook tables, the ingest report, the loaded catalog and records, the
    text index and the load statistics.  Returns the records with their
    source's table name.
    """
    manifest, unparsed = names.standardize_file_names(files, aliases)
    manifest.write.mode("overwrite").parquet(f"{out_dir}/manifest")
    unparsed.write.mode("overwrite").parquet(f"{out_dir}/unparsed_names")
    listing = renamed_listing(files, spark.read.parquet(f"{out_dir}/manifest"))
    _, a_report = ingest.ingest_archives(spark, listing, f"{out_dir}/archives")
    _, w_report = workbook_ingest.ingest_workbooks(spark, listing, f"{out_dir}/workbooks")
    ingest.with_totals(a_report.unionByName(w_report)).write.mode("overwrite").parquet(f"{out_dir}/ingest_report")
    lines = (spark.read.parquet(f"{out_dir}/archives/staging/staging_lines")
             .unionByName(spark.read.parquet(f"{out_dir}/workbooks/staging/staging_lines")))
    meta = (spark.read.parquet(f"{out_dir}/archives/staging/staging_meta")
            .unionByName(spark.read.parquet(f"{out_dir}/workbooks/staging/staging_meta")))
    records = loading.load_dataset(spark, lines, meta, f"{out_dir}/dataset", with_index=True)
    catalog = spark.read.parquet(f"{out_dir}/dataset/source_catalog").select("source_id", "table_name")
    return (records.join(dimension(catalog), "source_id", "left")
            .select("id", "source_id", "table_name", "payload", "geo_key", "state", "municipality"))
