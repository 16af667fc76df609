"""Recovering tables from presentation-style worksheets.

Input is the cell table of :mod:`censolake.sources.workbooks`.  A sheet is
the key (path, sheet_no).  Only the first rows of a sheet are profiled, so
the layout steps work on at most 50 rows per sheet; the record step is a
join and two aggregations keyed by sheet row, which spread a huge sheet
over many tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from censolake.functions.text import collapse_ws

SHEET = ["path", "sheet_no"]

# Words that mark a column-header row (matched in the lower-cased first cell).
HEADER_KEYWORDS = ["clave", "entidad", "municipio", "total", "número", "núm", "año", "sexo", "ámbito",
                   "concepto", "variable", "institución", "instituci", "sector", "ramo", "función",
                   "prestadores", "servicio", "cobertura", "población", "presupuesto", "recursos",
                   "personal", "hombres", "mujeres", "indicador"]

# Leading words of notes and subtitles ("por entidad", "según sexo", ...).
NOTE_PREFIXES = ["por ", "de ", "en ", "según ", "para ", "con ", "sin "]

# Header parts that are labels of the table rather than of a column.
DROPPED_PART = r"(?i)^(cuadro|\d+a?\.\s?\d+|parte)$"


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def shown_text(kind: Column, text: Column) -> Column:
    """A cell's value as Python prints it (booleans as ``True``/``False``)."""
    return F.when(kind == "bool", F.when(text == "true", "True").otherwise("False")).otherwise(text)


def profile_sheet_rows(cells: DataFrame, sheets: DataFrame, max_rows: int = 50) -> DataFrame:
    """Per sheet row 1..min(max_rows, last row with a cell): filled, distinct, first, has_number."""
    last = cells.groupBy(*SHEET).agg(F.max("row_no").alias("_last"))
    grid = (sheets.select(*SHEET).distinct().join(last, SHEET)
            .select(*SHEET, F.explode(F.sequence(F.lit(1), F.least(F.col("_last"), F.lit(max_rows)))).alias("row_no")))
    top = cells.filter(F.col("row_no") <= max_rows).withColumn("_t", strip_ws(shown_text(F.col("kind"), F.col("text"))))
    agg = top.groupBy(*SHEET, "row_no").agg(
        F.count(F.when(F.col("_t") != "", 1)).cast("int").alias("filled"),
        F.countDistinct(F.when(F.col("_t") != "", F.col("_t"))).cast("int").alias("distinct"),
        F.max(F.when(F.col("col_no") == 1, shown_text(F.col("kind"), F.col("text")))).alias("first"),
        F.max(F.col("kind").isin("int", "float", "bool")).alias("has_number"))
    return (grid.join(agg, [*SHEET, "row_no"], "left")
            .select(*SHEET, F.col("row_no").cast("int"), F.coalesce("filled", F.lit(0)).alias("filled"),
                    F.coalesce("distinct", F.lit(0)).alias("distinct"),
                    F.when(F.col("first") != "", F.col("first")).alias("first"),
                    F.coalesce("has_number", F.lit(False)).alias("has_number")))


def header_rule(first: Column, filled: Column, distinct: Column | None,
                keywords: list[str] = HEADER_KEYWORDS) -> Column:
    """The number of the first rule that decides whether a row is a column header.

    Rules 1-4 say no, 5-6 say yes, 7 says yes when three or more distinct
    values exist (only when ``distinct`` is given), 8 says no.
    """
    t = strip_ws(F.coalesce(first, F.lit("")))
    notes = "^(" + "|".join(re.escape(p.strip()) for p in NOTE_PREFIXES) + ") "
    words = "(" + "|".join(re.escape(k) for k in keywords) + ")"
    rule = (F.when((t == "") | (F.length(t) > 50), 1)
            .when(t.contains("INEGI") & t.contains("Censo Nacional"), 2)
            .when(t.rlike(r"^\d{4}$") & (filled <= 2), 3)
            .when(F.lower(t).rlike(notes), 4)
            .when(t.contains("\n") | t.contains("\r"), 5)
            .when(F.lower(t).rlike(words), 6))
    if distinct is not None:
        rule = rule.when(distinct >= 3, 7)
    return rule.otherwise(8)


def classify_header_rows(profile: DataFrame, keywords: list[str] = HEADER_KEYWORDS) -> DataFrame:
    """Header or not, and the deciding rule, for each profiled row."""
    rule = header_rule(F.col("first"), F.col("filled"), F.col("distinct"), keywords)
    return profile.select(*SHEET, "row_no", rule.isin(5, 6, 7).alias("is_header"), rule.cast("int").alias("rule"))


def detect_sheet_layout(profile: DataFrame, sheets: DataFrame, keywords: list[str] = HEADER_KEYWORDS) -> DataFrame:
    """(header_start, header_end, data_start) per sheet, or zeros when no table is found."""
    t = F.col("_t")
    rule6 = F.col("_rule6")
    rule7 = F.when(rule6 == 8, F.when(F.col("distinct") >= 3, 7).otherwise(8)).otherwise(rule6)
    p = (profile.withColumn("_t", strip_ws(F.coalesce(F.col("first"), F.lit(""))))
         .withColumn("_rule6", header_rule(F.col("first"), F.col("filled"), None, keywords))).select(
        *SHEET, "row_no",
        (F.col("has_number") | t.rlike(r"^\d{3,9}$") | F.lower(t).contains("mexicanos")).alias("data_like"),
        (F.col("first").isNotNull() & (F.length(t) <= 80) & ~(t.rlike(r"^\d{4}$") & (F.col("filled") <= 2))
         & rule7.isin(5, 6, 7)).alias("starts"),
        (F.col("first").isNotNull() & ~rule6.isin(5, 6)).alias("stops"))
    hs = p.groupBy(*SHEET).agg(F.min(F.when(F.col("starts"), F.col("row_no"))).alias("hs"),
                               F.max("row_no").alias("_last"))
    q = p.join(hs, SHEET).filter(F.col("hs").isNotNull() & (F.col("row_no") > F.col("hs")))
    walk = q.groupBy(*SHEET).agg(
        F.min(F.when(F.col("data_like") | F.col("stops"), F.struct("row_no", "data_like"))).alias("_stop"))
    he = (hs.join(walk, SHEET, "left")
          .select(*SHEET, "hs", F.when(F.col("hs").isNull(), None)
                  .when(F.col("_stop").isNull(), F.col("_last"))
                  .when(F.col("_stop.data_like"), F.col("_stop.row_no") - 1)
                  .otherwise(F.col("_stop.row_no")).alias("he")))
    ds = (p.join(he, SHEET).filter(F.col("he").isNotNull() & (F.col("row_no") > F.col("he")) & F.col("data_like"))
          .groupBy(*SHEET).agg(F.min("row_no").alias("ds")))
    j = sheets.select(*SHEET, "sheet").distinct().join(he, SHEET, "left").join(ds, SHEET, "left")
    found = F.col("hs").isNotNull() & F.col("ds").isNotNull()
    return j.select(*SHEET, "sheet", *[F.when(found, F.col(c)).otherwise(0).cast("int").alias(n)
                                       for c, n in (("hs", "header_start"), ("he", "header_end"),
                                                    ("ds", "data_start"))])


def flatten_headers(cells: DataFrame, layout: DataFrame) -> DataFrame:
    """One name per column: header rows filled rightwards, parts joined top-down with `` | ``."""
    lay = layout.filter(F.col("header_start") > 0)
    width = cells.groupBy(*SHEET).agg(F.max("col_no").alias("_w"))
    grid = (lay.join(width, SHEET)
            .select(*SHEET, F.explode(F.sequence("header_start", "header_end")).alias("row_no"), "_w")
            .select(*SHEET, "row_no", F.explode(F.sequence(F.lit(1), F.col("_w"))).alias("col_no")))
    vals = cells.select(*SHEET, "row_no", "col_no", shown_text(F.col("kind"), F.col("text")).alias("v")) \
        .filter(F.col("v") != "")
    w = Window.partitionBy(*SHEET, "row_no").orderBy("col_no").rowsBetween(Window.unboundedPreceding, 0)
    filled = (grid.join(vals, [*SHEET, "row_no", "col_no"], "left")
              .withColumn("v", F.last("v", ignorenulls=True).over(w))
              .withColumn("part", collapse_ws(F.col("v")))
              .filter(F.col("part").isNotNull() & (F.col("part") != "") & ~F.col("part").rlike(r"^\d{4}$")
                      & ~F.col("part").rlike(DROPPED_PART)))
    return (filled.groupBy(*SHEET, "col_no")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row_no", "part"))),
                                          lambda x: x["part"]), " | ").alias("name"))
            .select(*SHEET, F.col("col_no").cast("int"), "name"))


def extract_sheet_records(cells: DataFrame, layout: DataFrame, headers: DataFrame) -> DataFrame:
    """Sparse records of every data row under the flattened column names.

    A name shared by several columns appears once, at its first non-empty
    column, with the rightmost non-empty value.
    """
    lay = layout.filter(F.col("data_start") > 0).select(*SHEET, "data_start")
    c = (cells.join(lay, SHEET)
         .filter((F.col("row_no") >= F.col("data_start")) & (strip_ws(F.col("text")) != ""))
         .join(headers, [*SHEET, "col_no"]))
    per_name = c.groupBy(*SHEET, "row_no", "name").agg(
        F.min("col_no").alias("pos"),
        F.max_by(F.struct("kind", "text"), "col_no").alias("v"))
    return (per_name.groupBy(*SHEET, "row_no")
            .agg(F.array_sort(F.collect_list(F.struct("pos", "name", F.col("v.kind").alias("kind"),
                                                      F.col("v.text").alias("text")))).alias("_f"))
            .select(*SHEET, F.col("row_no").cast("int"),
                    F.transform("_f", lambda f: F.struct(f["name"].alias("name"), f["kind"].alias("kind"),
                                                         f["text"].alias("text"))).alias("fields")))


WORKBOOK_NAME = r"^(cnge|cngf|cngmd)_(\d{4})_(.+)_tabulados"


def tag_workbook_records(records: DataFrame, sheets: DataFrame) -> DataFrame:
    """Records with ``_hoja``, ``_censo``, ``_año`` and ``_modulo`` appended from the workbook name."""
    stem = F.regexp_replace(F.regexp_extract("path", r"([^/]*)$", 1), r"\.xlsx$", "")
    ok = stem.rlike(WORKBOOK_NAME)
    census = F.upper(F.when(ok, F.regexp_extract(stem, WORKBOOK_NAME, 1)).otherwise("desconocido"))
    year = F.when(ok, F.regexp_extract(stem, WORKBOOK_NAME, 2).cast("int")).otherwise(0)
    module = F.when(ok, F.regexp_extract(stem, WORKBOOK_NAME, 3)).otherwise("desconocido")
    names = sheets.select(*SHEET, "sheet").distinct()
    r = records.join(names, SHEET).select(*SHEET, "row_no", "fields", strip_ws(F.col("sheet")).alias("sheet"),
                                          census.alias("census"), year.alias("year"), module.alias("module"))
    tags = F.array(
        F.struct(F.lit("_hoja").alias("name"), F.lit("string").alias("kind"), F.col("sheet").alias("text")),
        F.struct(F.lit("_censo").alias("name"), F.lit("string").alias("kind"), F.col("census").alias("text")),
        F.struct(F.lit("_año").alias("name"), F.lit("int").alias("kind"), F.col("year").cast("string").alias("text")),
        F.struct(F.lit("_modulo").alias("name"), F.lit("string").alias("kind"), F.col("module").alias("text")))
    return r.select(*SHEET, "row_no", F.concat("fields", tags).alias("fields"), "sheet", "census", "year", "module")


def union_workbook_fields(tagged: DataFrame) -> DataFrame:
    """Each workbook's distinct field names in first-seen order and its number of sheets with data."""
    f = tagged.select("path", "sheet_no", "row_no", "sheet", F.posexplode("fields").alias("i", "f")) \
        .filter(~F.col("f.name").startswith("_"))
    first = f.groupBy("path", F.col("f.name").alias("name")).agg(F.min(F.struct("sheet_no", "row_no", "i")).alias("_at"))
    sheets = tagged.groupBy("path").agg(F.countDistinct("sheet").cast("int").alias("sheets_with_data"))
    w = Window.partitionBy("path").orderBy("_at")
    return (first.withColumn("pos", F.row_number().over(w).cast("int")).join(sheets, "path")
            .select("path", "pos", "name", "sheets_with_data"))


def sheet_layout_failures(layout: DataFrame, headers: DataFrame, records: DataFrame) -> DataFrame:
    """Non-index sheets that gave no records, with ``no_structure``, ``no_names`` or ``no_records``."""
    named = headers.select(*SHEET).distinct().withColumn("_named", F.lit(True))
    with_rows = records.select(*SHEET).distinct().withColumn("_rows", F.lit(True))
    j = layout.join(named, SHEET, "left").join(with_rows, SHEET, "left").filter(F.col("_rows").isNull())
    reason = (F.when(F.col("data_start") == 0, "no_structure").when(F.col("_named").isNull(), "no_names")
              .otherwise("no_records"))
    return j.select(*SHEET, "sheet", reason.alias("reason"))
