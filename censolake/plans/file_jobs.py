"""Jobs over the published file listing (``source_files``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from censolake.functions.partitions import materialize
from censolake.operators import collection
from censolake.plans import ingest
from censolake.session import new_output_dir
from censolake.sinks.staging_writer import write_staging as write_staging_files
from censolake.sources import archives, csvfiles, dbf, files
from censolake.sources.tables import read_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_files")


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.extract_archives(_files(spark, data_dir))


def _tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.extract_tables(_files(spark, data_dir))


def discover_files(spark: SparkSession, data_dir: str, pattern: str = "*.dbf.zip",
                   max_files: int | None = None) -> DataFrame:
    return files.discover_files(_files(spark, data_dir), pattern, max_files)


def duplicate_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.duplicate_file_contents(_files(spark, data_dir))


def list_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.list_archive_members(_files(spark, data_dir))


def extract_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return _members(spark, data_dir)


def read_dbf(spark: SparkSession, data_dir: str) -> DataFrame:
    return dbf.read_dbf(_tables(spark, data_dir))


def coerce_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return dbf.coerce_declared_types(_tables(spark, data_dir))


def describe_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _tables(spark, data_dir)
    return dbf.describe_dbf_fields(m).unionByName(csvfiles.describe_csv_fields(m))


def decode_legacy_text(spark: SparkSession, data_dir: str, encoding: str = "cp850") -> DataFrame:
    return csvfiles.decode_legacy_text(_members(spark, data_dir), encoding)


def read_legacy_csv(spark: SparkSession, data_dir: str, encoding: str = "cp850") -> DataFrame:
    return csvfiles.read_legacy_csv(_tables(spark, data_dir), encoding)


def infer_cell_types(spark: SparkSession, data_dir: str, encoding: str = "cp850") -> DataFrame:
    return csvfiles.infer_cell_types(_tables(spark, data_dir), encoding)


def write_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every extracted table of every archive; return the staged lines."""
    out = new_output_dir(spark, "write_staging")
    tables = ingest.archive_tables(ingest.extract_once(spark, _files(spark, data_dir), out))
    lines, meta = ingest.staging_tables(tables)
    write_staging_files(lines, meta, f"{out}/staging")
    return tables["lines"].select("path", "member", "table_name", "line_no", "line")


def ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    staged, _ = ingest.ingest_archives(spark, _files(spark, data_dir), new_output_dir(spark, "ingest_archives"))
    return staged


def ingest_csv_keep_codes(spark: SparkSession, data_dir: str, text_columns: Sequence[str] | None = None) -> DataFrame:
    """The archives' CSV tables with geographic codes, or the columns named, as text."""
    return ingest.ingest_csv_keep_codes(spark, _files(spark, data_dir), new_output_dir(spark, "ingest_csv_keep_codes"), text_columns)


def missing_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published files without an intact download; published names that stand for no archive or workbook are written beside."""
    missing, unknown = collection.missing_downloads(
        read_table(spark, data_dir, "published_names"), _files(spark, data_dir), read_table(spark, data_dir, "module_aliases"))
    unknown.write.mode("overwrite").parquet(f"{new_output_dir(spark, 'missing_downloads')}/unknown_names")
    return missing


def republished_tables(spark: SparkSession, data_dir: str, min_share: float = 0.5) -> DataFrame:
    """Tables of different archives that hold the same records, wholly or in part."""
    tables = materialize(_tables(spark, data_dir), "archive_tables")
    columns = ["path", "member", "fields"]
    return collection.republished_tables(dbf.read_dbf(tables).select(*columns).unionByName(csvfiles.read_legacy_csv(tables).select(*columns)), min_share)
