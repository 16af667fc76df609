"""Ingesting published workbooks: cells, layout, headers, records, tags, staging, report."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censolake.functions.ranking import rank_within
from censolake.operators import sheets as sh
from censolake.plans.ingest import batch_of
from censolake.functions.partitions import materialize as written
from censolake.sinks.staging_writer import staged_line, write_staging
from censolake.sources.files import select_files
from censolake.sources.workbooks import workbook_table


class SheetSteps:
    """The table-recovery steps over a workbook cell table, each built on first use.

    With ``materialize`` the layout, headers and records are written as
    tables in the shared folder when first used, so steps consumed several
    times (staging, sidecars, report) are computed once and a lost executor
    restarts from the last written step; jobs that need only the early steps
    never compute the later ones.  Steps are read like a mapping.
    """

    def __init__(self, table: DataFrame, materialize: bool = False):
        self.table = table
        self.materialize = materialize

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def _step(self, df: DataFrame, name: str) -> DataFrame:
        return written(df, name) if self.materialize else df

    @cached_property
    def cells(self) -> DataFrame:
        return self.table.filter(F.col("status") == "cell").select(
            "path", "sheet_no", "sheet", "row_no", "col_no", "kind", "text")

    @cached_property
    def sheets(self) -> DataFrame:
        return self.table.filter(F.col("status") == "sheet").select("path", "sheet_no", "sheet")

    @cached_property
    def errors(self) -> DataFrame:
        return self.table.filter(F.col("status") == "error")

    @cached_property
    def profile(self) -> DataFrame:
        return sh.profile_sheet_rows(self.cells, self.sheets)

    @cached_property
    def layout(self) -> DataFrame:
        return self._step(sh.detect_sheet_layout(self.profile, self.sheets), "sheet_layout")

    @cached_property
    def headers(self) -> DataFrame:
        return self._step(sh.flatten_headers(self.cells, self.layout), "sheet_headers")

    @cached_property
    def records(self) -> DataFrame:
        return self._step(sh.extract_sheet_records(self.cells, self.layout, self.headers), "sheet_records")

    @cached_property
    def tagged(self) -> DataFrame:
        return sh.tag_workbook_records(self.records, self.sheets)


def recover_tables(table: DataFrame, materialize: bool = False) -> SheetSteps:
    """All table-recovery steps over a workbook cell table (cells, sheet rows, error rows)."""
    return SheetSteps(table, materialize)


def workbook_lines(tagged: DataFrame) -> DataFrame:
    """Staged lines: path, table_name, line_no (sheets in order, then rows) and the JSON line."""
    order = F.col("sheet_no").cast("long") * F.lit(1 << 32) + F.col("row_no").cast("long")
    stem = F.regexp_replace(F.regexp_extract("path", r"([^/]*)$", 1), r"\.xlsx$", "")
    keyed = tagged.select("path", F.translate(stem, ".", "_").alias("table_name"), order.alias("_order"),
                          staged_line(F.col("fields")).alias("line"))
    return rank_within(keyed, ["path", "table_name"], "_order", "line_no").drop("_order")


def workbook_report(steps: SheetSteps, files: DataFrame) -> DataFrame:
    """One row per workbook: ok, sheets with data, records and errors."""
    failures = sh.sheet_layout_failures(steps["layout"], steps["headers"], steps["records"])
    sheet_errors = failures.filter(F.col("reason") != "no_records").groupBy("path").agg(F.count(F.lit(1)).alias("se"))
    counts = steps["tagged"].groupBy("path").agg(F.count(F.lit(1)).alias("records"),
                                                 F.countDistinct("sheet").alias("tables"))
    bad = steps["errors"].groupBy("path").agg(F.count_if(F.col("sheet_no").isNull()).alias("_unopened"))
    j = files.select("path").join(counts, "path", "left").join(sheet_errors, "path", "left").join(bad, "path", "left")
    records = F.coalesce("records", F.lit(0)).cast("long")
    errors = (F.coalesce("se", F.lit(0)) + F.when(F.col("_unopened").isNotNull(), 1).when(records == 0, 1).otherwise(0))
    return j.select(F.lit("workbook").alias("kind"), "path", (F.coalesce("_unopened", F.lit(0)) == 0).alias("ok"),
                    F.lit("xlsx").alias("format"), F.coalesce("tables", F.lit(0)).cast("int").alias("tables"),
                    F.lit(0).alias("failed"), records.alias("records"), errors.cast("int").alias("errors"))


def workbook_meta(steps: SheetSteps, lines: DataFrame) -> DataFrame:
    """Sidecar per staged workbook: file, census, year, module, records, sheets, fields, errors."""
    fields = sh.union_workbook_fields(steps["tagged"])
    campos = fields.groupBy("path", "sheets_with_data").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "name"))), lambda x: x["name"]).alias("campos"))
    failures = sh.sheet_layout_failures(steps["layout"], steps["headers"], steps["records"]) \
        .filter(F.col("reason") != "no_records")
    errs = failures.groupBy("path").agg(F.array_sort(F.collect_list(
        F.concat(F.lit("Hoja "), F.col("sheet"), F.lit(": "), F.col("reason")))).alias("errores"))
    tags = steps["tagged"].groupBy("path").agg(F.first("census").alias("censo"), F.first("year").alias("año"),
                                               F.first("module").alias("modulo"))
    n = lines.groupBy("path", "table_name").agg(F.count(F.lit(1)).alias("total_registros"))
    j = n.join(tags, "path").join(campos, "path", "left").join(errs, "path", "left")
    content = F.to_json(F.struct(
        F.regexp_extract("path", r"([^/]*)$", 1).alias("archivo"), F.lower("censo").alias("censo"),
        F.col("año"), "modulo", "total_registros", F.col("sheets_with_data").alias("total_hojas"),
        F.coalesce("campos", F.array().cast("array<string>")).alias("campos"),
        F.coalesce("errores", F.array().cast("array<string>")).alias("errores")))
    return j.select("path", "table_name", content.alias("content"))


def ingest_workbooks(spark: SparkSession, files: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stage every discovered ``*.xlsx`` workbook below ``out_dir``; return (lines, report)."""
    chosen = select_files(files, "*.xlsx")
    found = chosen.select("path")
    workbook_table(chosen).write.mode("overwrite").parquet(f"{out_dir}/cells")
    steps = recover_tables(spark.read.parquet(f"{out_dir}/cells"), materialize=True)
    workbook_lines(steps["tagged"]).write.mode("overwrite").parquet(f"{out_dir}/workbook_lines")
    lines = spark.read.parquet(f"{out_dir}/workbook_lines")
    meta = workbook_meta(steps, lines)
    folder = F.concat(batch_of(F.col("path")), F.lit("xlsx"))
    write_staging(lines.select(folder.alias("folder"), F.concat("table_name", F.lit(".jsonl")).alias("file_name"),
                               "line_no", "line"),
                  meta.select(folder.alias("folder"), F.concat("table_name", F.lit(".meta.json")).alias("file_name"),
                              "content"),
                  f"{out_dir}/staging")
    workbook_report(steps, found).write.mode("overwrite").parquet(f"{out_dir}/workbook_report")
    return (lines.select("path", "table_name", "line_no", F.col("line").alias("payload")),
            spark.read.parquet(f"{out_dir}/workbook_report"))
