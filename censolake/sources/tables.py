"""Loading the stored Parquet tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("source_files", "staging_lines", "staging_meta", "source_catalog", "records", "module_aliases")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def catalog_and_records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "source_catalog"), read_table(spark, data_dir, "records")
