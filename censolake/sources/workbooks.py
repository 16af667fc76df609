"""Workbooks (XLSX): cached cell values of every sheet as a cell table.

Each workbook is opened in memory inside an Arrow-batched task that cuts its
sheets into row chunks; the chunks are parsed in parallel with ``iterparse``.
Only the cell table leaves Python, and table recovery (layout, headers,
records) runs as Spark aggregates and windows over it.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censolake.functions.values import inferred

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times.
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}


def is_index_sheet(name: str) -> bool:
    low = name.strip().lower()
    return low.startswith("índice") or low.startswith("indice")


def _col_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch.upper()) - 64)
    return n


def _is_date_code(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return code.lower() != "general" and re.search(r"[dmyhs]", stripped, re.I) is not None


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {int(n.get("numFmtId")): n.get("formatCode", "") for n in root.iter(f"{NS}numFmt")}
    dates, xfs = set(), root.find(f"{NS}cellXfs")
    if xfs is None:
        return dates
    for i, xf in enumerate(xfs.findall(f"{NS}xf")):
        fid = int(xf.get("numFmtId", "0"))
        if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_code(custom[fid])):
            dates.add(i)
    return dates


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    out = []
    for _, el in ET.iterparse(io.BytesIO(data)):
        if el.tag == f"{NS}si":
            out.append("".join(t.text or "" for t in el.iter(f"{NS}t")
                               if not _inside_phonetic(el, t)))
            el.clear()
    return out


def _inside_phonetic(si, t) -> bool:
    for rph in si.iter(f"{NS}rPh"):
        if any(x is t for x in rph.iter()):
            return True
    return False


def _serial_to_text(serial: float, date1904: bool) -> str:
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    if not date1904 and serial < 60:
        serial += 1
    value = base + dt.timedelta(seconds=round(serial * 86400))
    return value.strftime("%Y-%m-%d %H:%M:%S")


BATCH_ROWS = 100_000


CHUNK_BYTES = 4 << 20

SPLIT_SCHEMA = ("path string, sheet_no int, sheet string, date1904 boolean, dates array<int>, "
                "data binary, idx int, text string, status string, error string")
SPLIT_COLUMNS = ["path", "sheet_no", "sheet", "date1904", "dates", "data", "idx", "text", "status", "error"]
RAW_SCHEMA = ("path string, sheet_no int, sheet string, row_no int, col_no int, kind string, text string, "
              "sst int, status string, error string")
RAW_COLUMNS = ["path", "sheet_no", "sheet", "row_no", "col_no", "kind", "text", "sst", "status", "error"]

ROW_START = re.compile(rb"<(?:[\w.-]+:)?row(?=[\s>/])[^>]*>")
ROW_NUMBER = re.compile(rb"""\sr\s*=\s*["'](\d+)["']""")
SHEET_DATA = re.compile(rb"<(?:[\w.-]+:)?sheetData[^>]*>(.*)</(?:[\w.-]+:)?sheetData>", re.S)
ROOT = re.compile(rb"<(?:[\w.-]+:)?worksheet\b[^>]*>")
NAMESPACE = re.compile(rb"""xmlns(?::[\w.-]+)?\s*=\s*(?:"[^"]*"|'[^']*')""")


def row_chunks(sheet_xml: bytes, target: int = None) -> list[bytes]:
    """The ``sheetData`` content of a sheet cut at row starts into documents of about ``target`` bytes.

    Each is wrapped with the namespaces that the sheet declares, since rows use their prefixes, and with the number
    of the row before it, since rows may leave out their own.
    """
    target = target or CHUNK_BYTES
    m = SHEET_DATA.search(sheet_xml)
    if not m:
        return []
    body, root = m.group(1), ROOT.search(sheet_xml)
    declared = b" ".join(NAMESPACE.findall(root.group(0))) if root else b""
    cuts, next_cut, row_no = [(0, 0)], target, 0
    for row in ROW_START.finditer(body):
        if row.start() >= next_cut:
            cuts.append((row.start(), row_no))
            next_cut = row.start() + target
        number = ROW_NUMBER.search(row.group(0))
        row_no = int(number.group(1)) if number else row_no + 1
    ends = [at for at, _ in cuts[1:]] + [len(body)]
    return [b'<rows before="%d" %s>%s</rows>' % (before, declared, body[at:end])
            for (at, before), end in zip(cuts, ends) if end > at]


def split_workbook(path: str, content: bytes) -> list[list]:
    """Sheets as row-chunk rows, shared strings as index rows, one ``sheet`` row per kept sheet."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = wb.find(f"{NS}workbookPr")
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    rels = {r.get("Id"): r.get("Target") for r in
            ET.fromstring(zf.read("xl/_rels/workbook.xml.rels")).iter(f"{PKG_NS}Relationship")}
    dates = sorted(_date_styles(zf))
    rows = [[path, None, None, None, None, None, i, t, "sst", None] for i, t in enumerate(_shared_strings(zf))]
    sheets = wb.find(f"{NS}sheets")
    for sheet_no, sh in enumerate(sheets.findall(f"{NS}sheet") if sheets is not None else [], 1):
        name = sh.get("name", "")
        if is_index_sheet(name):
            continue
        target = rels.get(sh.get(f"{REL_NS}id"), "")
        target = target.lstrip("/") if target.startswith("/") else "xl/" + target
        xml = zf.read(target)
        rows.append([path, sheet_no, name, None, None, None, None, None, "sheet", None])
        for i, chunk in enumerate(row_chunks(xml)):
            rows.append([path, sheet_no, name, date1904, dates, chunk, i, None, "chunk", None])
    return rows


def _cell_value(el, dates: set[int], date1904: bool) -> tuple[str, str | None, int | None] | None:
    """Kind, text and shared-string index of a cell, or nothing for a cell without a value."""
    t, v = el.get("t", "n"), el.find(f"{NS}v")
    if t == "inlineStr":
        node = el.find(f"{NS}is")
        return None if node is None else ("string", "".join(x.text or "" for x in node.iter(f"{NS}t")), None)
    if v is None or v.text is None:
        return None
    if t == "s":
        return "string", None, int(v.text)
    if t in ("str", "e"):
        return "string", v.text, None
    if t == "b":
        return "bool", "true" if v.text.strip() in ("1", "true") else "false", None
    try:
        if int(el.get("s", "0")) in dates:
            return "string", _serial_to_text(float(v.text), date1904), None
    except (ValueError, OverflowError):  # no date has this number: show it as it is
        pass
    return *inferred(v.text), None


def parse_chunk(path: str, sheet_no: int, sheet: str, date1904: bool, dates: set[int], chunk: bytes):
    """Cell rows of one row chunk; shared strings are left as indexes for a join.

    Rows and cells that leave out their position follow the one before them.
    """
    row_no = col_no = 0
    for event, el in ET.iterparse(io.BytesIO(chunk), events=("start", "end")):
        if event == "start":
            if el.tag == "rows" or el.tag == f"{NS}rows":
                row_no = int(el.get("before"))
            elif el.tag == f"{NS}row":
                row_no, col_no = int(el.get("r") or row_no + 1), 0
        elif el.tag == f"{NS}row":
            el.clear()
        elif el.tag == f"{NS}c":
            m = re.fullmatch(r"([A-Za-z]+)\d+", el.get("r") or "")
            col_no = _col_number(m.group(1)) if m else col_no + 1
            value = _cell_value(el, dates, date1904)
            if value:
                kind, text, sst = value
                yield [path, sheet_no, sheet, row_no, col_no, kind, text, sst, "cell", None]


def _split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                rows = split_workbook(path, bytes(content))
            except Exception as exc:  # not a readable workbook
                rows = [[path, None, None, None, None, None, None, None, "error", f"No se pudo abrir el libro: {exc}"]]
            for i in range(0, max(len(rows), 1), 256):
                yield pd.DataFrame(rows[i:i + 256], columns=SPLIT_COLUMNS)


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, sheet_no, sheet, d1904, dates, data in zip(batch["path"], batch["sheet_no"], batch["sheet"],
                                                           batch["date1904"], batch["dates"], batch["data"]):
            try:
                rows = list(parse_chunk(path, int(sheet_no), sheet, bool(d1904), set(dates), bytes(data)))
            except Exception as exc:  # a damaged sheet part
                rows = [[path, sheet_no, sheet, None, None, None, None, None, "error", f"Hoja dañada: {exc}"]]
            for i in range(0, max(len(rows), 1), BATCH_ROWS):
                yield pd.DataFrame(rows[i:i + BATCH_ROWS], columns=RAW_COLUMNS)


def workbook_table(files: DataFrame) -> DataFrame:
    """Cells of every ``.xlsx`` file plus one ``sheet`` row per kept sheet and ``error`` rows.

    A first pass per workbook cuts every sheet at row starts into chunks and
    lists the shared strings; the chunks are spread over the cluster and
    parsed in parallel, and shared-string cells get their text by a join on
    (path, index), so a workbook holding many rows does not pin one task.
    The split output is written once to the shared folder so the chunks,
    strings and outcomes come from one pass over the workbooks.
    """
    from censolake.functions.partitions import materialize, python_tasks, small_batches

    small_batches(files.sparkSession)
    wb = files.filter(F.col("name").endswith(".xlsx")).select("path", "content")
    split = materialize(wb.mapInPandas(_split, SPLIT_SCHEMA), "workbook_split")
    raw = (split.filter(F.col("status") == "chunk")
           .repartition(python_tasks(files.sparkSession), "path", "sheet_no", "idx")
           .select("path", "sheet_no", "sheet", "date1904", "dates", "data")
           .mapInPandas(_parse, RAW_SCHEMA))
    strings = split.filter(F.col("status") == "sst").select("path", F.col("idx").alias("sst"),
                                                            F.col("text").alias("_sst_text"))
    raw = materialize(raw, "workbook_cells")
    columns = ["path", "sheet_no", "sheet", "row_no", "col_no", "kind", "text", "status", "error"]
    shared = raw.filter(F.col("sst").isNotNull()).drop("text").join(strings, ["path", "sst"], "left")
    cells = (raw.filter(F.col("sst").isNull()).select(*columns)
             .unionByName(shared.withColumnRenamed("_sst_text", "text").select(*columns)))
    outcomes = split.filter(F.col("status").isin("sheet", "error")).select(
        "path", "sheet_no", "sheet", F.lit(None).cast("int").alias("row_no"), F.lit(None).cast("int").alias("col_no"),
        F.lit(None).cast("string").alias("kind"), F.lit(None).cast("string").alias("text"), "status", "error")
    return cells.unionByName(outcomes)


def read_workbook_cells(files: DataFrame) -> DataFrame:
    """One row per cell holding a value: path, sheet_no, sheet, row_no, col_no, kind, text."""
    return (workbook_table(files).filter(F.col("status") == "cell")
            .select("path", "sheet_no", "sheet", "row_no", "col_no", "kind", "text"))
