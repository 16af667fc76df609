"""Jobs over the workbooks of the published file listing (``source_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from censolake.operators import sheets as sh
from censolake.plans import ingest, workbook_ingest
from censolake.session import new_output_dir
from censolake.sources import workbooks
from censolake.sources.tables import read_table


def _steps(spark: SparkSession, data_dir: str, job: str) -> workbook_ingest.SheetSteps:
    out = new_output_dir(spark, job)
    workbooks.workbook_table(read_table(spark, data_dir, "source_files")).write.mode("overwrite").parquet(f"{out}/cells")
    return workbook_ingest.recover_tables(spark.read.parquet(f"{out}/cells"), materialize=True)


def read_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.read_workbook_cells(read_table(spark, data_dir, "source_files"))


def profile_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps(spark, data_dir, "profile_sheet_rows")["profile"]


def classify_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.classify_header_rows(_steps(spark, data_dir, "classify_header_rows")["profile"])


def detect_sheet_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps(spark, data_dir, "detect_sheet_layout")["layout"]


def flatten_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps(spark, data_dir, "flatten_headers")["headers"]


def extract_sheet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps(spark, data_dir, "extract_sheet_records")["records"]


def tag_workbook_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps(spark, data_dir, "tag_workbook_records")["tagged"]


def union_workbook_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.union_workbook_fields(_steps(spark, data_dir, "union_workbook_fields")["tagged"])


def sheet_layout_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _steps(spark, data_dir, "sheet_layout_failures")
    return sh.sheet_layout_failures(s["layout"], s["headers"], s["records"])


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, _ = workbook_ingest.ingest_workbooks(spark, read_table(spark, data_dir, "source_files"),
                                                new_output_dir(spark, "ingest_workbooks"))
    return lines


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of ingesting every archive and workbook, with run totals per kind."""
    out = new_output_dir(spark, "ingest_report")
    files = read_table(spark, data_dir, "source_files")
    _, archive_report = ingest.ingest_archives(spark, files, f"{out}/archives")
    _, workbook_report = workbook_ingest.ingest_workbooks(spark, files, f"{out}/workbooks")
    report = ingest.with_totals(archive_report.unionByName(workbook_report))
    report.write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")
