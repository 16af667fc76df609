"""Legacy CSV members: decoding, splitting with each file's own header, typing."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from censolake.functions.partitions import materialize, python_tasks, small_batches
from censolake.functions.payload import MEMBERS
from censolake.functions.text import strip
from censolake.functions.values import code_text, inferred
from censolake.sources.pieces import CELL_LIMIT, as_pieces

ENCODINGS = ("cp850", "latin-1", "utf-8")

# The 128 upper characters of code page 850, in byte order 0x80..0xFF.
CP850_HIGH = bytes(range(0x80, 0x100)).decode("cp850")
LATIN1_HIGH = bytes(range(0x80, 0x100)).decode("latin-1")


def decode_column(content: Column, encoding: str = "cp850") -> Column:
    """Decode a binary column natively on the JVM.

    Code page 850 and Latin-1 map every byte to one character: the bytes are
    read as Latin-1 and the upper half is translated to code page 850.
    """
    enc = _norm(encoding)
    latin = F.decode(content, "ISO-8859-1")
    if enc == "latin-1":
        return latin
    if enc == "cp850":
        return F.translate(latin, LATIN1_HIGH, CP850_HIGH)
    return F.decode(content, "UTF-8")


def _norm(encoding: str) -> str:
    e = encoding.lower().replace("_", "-")
    if e in ("cp850", "850", "ibm850"):
        return "cp850"
    if e in ("latin-1", "latin1", "iso-8859-1", "iso8859-1"):
        return "latin-1"
    if e in ("utf-8", "utf8"):
        return "utf-8"
    raise ValueError(f"unsupported encoding {encoding!r}")


def csv_members(members: DataFrame) -> DataFrame:
    return members.filter(F.col("format") == "csv")


def decode_legacy_text(members: DataFrame, encoding: str = "cp850") -> DataFrame:
    """Each CSV member's bytes decoded to text, line ends and white space unchanged."""
    enc = _norm(encoding)
    m = csv_members(members)
    if enc == "utf-8":
        return m.select("path", "member", "content").mapInPandas(
            _utf8, "path string, member string, text string")
    return m.select("path", "member", decode_column(F.col("content"), enc).alias("text"))


def _utf8(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        yield pd.DataFrame({"path": b["path"], "member": b["member"],
                            "text": [bytes(c).decode("utf-8", errors="replace") for c in b["content"]]})


BATCH_CELLS = 50_000  # parsed before they leave Python

PARSED = ["path", "member", "piece_no", "row_no", "header", "cells", "status", "error", "err_no"]
PARSED_SCHEMA = ("path string, member string, piece_no int, row_no long, header array<string>, "
                 "cells array<string>, status string, error string, err_no long")


def _parse(encoding: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(CELL_LIMIT)
        for batch in batches:
            for path, member, piece_no, head, data, status, error in zip(*(batch[c] for c in (
                    "path", "member", "piece_no", "head", "data", "status", "error"))):
                if status != "piece":
                    yield pd.DataFrame([[path, member, piece_no, None, None, None, "empty", error, 1],
                                        [path, member, piece_no, 0, None, None, "count", None, 1]], columns=PARSED)
                    continue
                header = [cell.encode("latin-1").decode(encoding, errors="replace") for cell in json.loads(head)]
                text = bytes(data).decode(encoding, errors="replace")
                out, rows, errs, skip_header = [], 0, 0, piece_no == 0
                try:
                    for r in csv.reader(io.StringIO(text, newline="")):
                        if not r:
                            continue
                        if skip_header:
                            skip_header = False
                            continue
                        if len(out) * len(header) >= BATCH_CELLS:
                            yield pd.DataFrame(out, columns=PARSED)
                            out = []
                        if len(r) > len(header):
                            errs += 1
                            out.append([path, member, piece_no, None, header, r, "rejected",
                                        f"{len(r)} campos, se esperaban {len(header)}", errs])
                            continue
                        rows += 1
                        out.append([path, member, piece_no, rows, header, r + [None] * (len(header) - len(r)),
                                    "row", None, None])
                except csv.Error as exc:
                    errs += 1
                    out.append([path, member, piece_no, None, header, None, "rejected", f"CSV ilegible: {exc}", errs])
                out.append([path, member, piece_no, rows, header, None, "count", None, errs])
                yield pd.DataFrame(out, columns=PARSED)
    return run


def csv_pieces(tables: DataFrame) -> DataFrame:
    return as_pieces(tables.filter(F.col("format") == "csv"))


def csv_rows(tables: DataFrame, encoding: str = "cp850") -> DataFrame:
    """Rows of CSV tables: ``row`` rows, ``rejected`` rows with surplus cells and an ``empty`` outcome per table without rows.

    Tables come in pieces that are spread over the cluster and parsed in parallel, so one huge CSV does not
    pin one task.  Rows and rejected rows are numbered per piece and then
    shifted by the running counts of the pieces before them, computed on the
    small per-piece table.  The parsed pieces are written once to the shared
    folder so that the counts and the rows come from one parse.
    """
    small_batches(tables.sparkSession)
    pieces = csv_pieces(tables).select("path", "member", "piece_no", "head", "data", "status", "error")
    parsed = materialize(pieces.repartition(python_tasks(tables.sparkSession), "path", "member", "piece_no")
                         .mapInPandas(_parse(_norm(encoding)), PARSED_SCHEMA), "csv_pieces")
    counts = parsed.filter(F.col("status") == "count").select("path", "member", "piece_no",
                                                              F.col("row_no").alias("_rows"),
                                                              F.col("err_no").alias("_errs"))
    before = Window.partitionBy("path", "member").orderBy("piece_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("path", "member", "piece_no",
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_row_off"),
                            F.coalesce(F.sum("_errs").over(before), F.lit(0)).alias("_err_off"))
    return (parsed.filter(F.col("status") != "count").join(offsets, ["path", "member", "piece_no"])
            .select("path", "member", (F.col("row_no") + F.col("_row_off")).cast("long").alias("row_no"),
                    "header", "cells", "status", "error",
                    (F.col("err_no") + F.col("_err_off")).cast("long").alias("err_no")))


def _types(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        kinds, texts = [], []
        for cells, as_text in zip(b["cells"], b["as_text"]):
            typed = [code_text(c) if kept else inferred(c) for c, kept in zip(cells, as_text)]
            kinds.append([k for k, _ in typed])
            texts.append([t for _, t in typed])
        yield b.drop(columns="as_text").assign(kinds=kinds, texts=texts)


def typed_csv_rows(members: DataFrame, encoding: str = "cp850", split: DataFrame | None = None,
                   keeps_text: Callable[[Column], Column] = lambda name: F.lit(False)) -> DataFrame:
    """Kept CSV rows with per-cell kinds and texts; ``split`` reuses a :func:`csv_rows` result.

    ``keeps_text`` tells from a header name, lower-cased and trimmed, whether its cells stay text.
    """
    split = split if split is not None else csv_rows(members, encoding)
    as_text = F.transform("header", lambda name: keeps_text(F.lower(strip(name))))
    rows = split.filter(F.col("status") == "row").drop("status", "error", "err_no").withColumn("as_text", as_text)
    return rows.mapInPandas(_types, "path string, member string, row_no long, header array<string>, "
                                    "cells array<string>, kinds array<string>, texts array<string>")


def read_legacy_csv(members: DataFrame, encoding: str = "cp850", split: DataFrame | None = None,
                    keeps_text: Callable[[Column], Column] = lambda name: F.lit(False)) -> DataFrame:
    """CSV rows as ordered records typed per cell (header order, short rows padded)."""
    t = typed_csv_rows(members, encoding, split, keeps_text)
    fields = F.zip_with(F.arrays_zip("header", "kinds"), "texts",
                        lambda hk, txt: F.struct(hk["header"].alias("name"), hk["kinds"].alias("kind"),
                                                 txt.alias("text"))).cast(MEMBERS)
    return t.select("path", "member", "row_no", fields.alias("fields"))


def infer_cell_types(members: DataFrame, encoding: str = "cp850") -> DataFrame:
    """One row per CSV row and header column: raw cell, inferred kind and text."""
    t = typed_csv_rows(members, encoding)
    z = F.arrays_zip("header", "cells", "kinds", "texts")
    return (t.select("path", "member", "row_no", F.posexplode(z).alias("p", "c"))
            .select("path", "member", "row_no", (F.col("p") + 1).cast("int").alias("pos"),
                    F.col("c.header").alias("name"), F.col("c.cells").alias("raw"),
                    F.col("c.kinds").alias("kind"), F.col("c.texts").alias("text")))


def describe_csv_fields(tables: DataFrame, encoding: str = "cp850") -> DataFrame:
    """Header cells of every CSV table as fields of type C, length 0, decimals 0; no row is parsed."""
    heads = csv_pieces(tables).filter("status = 'piece' and piece_no = 0")
    cells = F.from_json("head", "array<string>")
    return (heads.select("path", "member", F.posexplode(cells).alias("at", "name"))
            .select("path", "member", (F.col("at") + 1).alias("pos"), decode_column(F.encode("name", "ISO-8859-1"), encoding).alias("name"),
                    F.lit("C").alias("type"), F.lit(0).alias("length"), F.lit(0).alias("decimals")))
