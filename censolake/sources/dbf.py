"""dBase III tables: field descriptors and typed rows.

Tables come in pieces of whole rows (see ``pieces``), which are spread over the cluster and decoded in parallel.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from censolake.functions.partitions import python_tasks, small_batches
from censolake.functions.payload import MEMBERS
from censolake.functions.values import declared
from censolake.sources.dbf_header import ENCODING
from censolake.sources.pieces import as_pieces

BATCH_CELLS = 50_000  # decoded before they leave Python; a cell takes many times its bytes there


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, member, before, desc, data in zip(batch["path"], batch["member"], batch["kept_before"],
                                                   batch["head"], batch["data"]):
            table = json.loads(desc)
            row_size = table["row_size"]
            # Equal bytes of a field share one cell, which saves typing and holding it again.
            fields = [(f["name"], f["type"], f["offset"], min(f["offset"] + f["length"], row_size), {}) for f in table["fields"]]
            data = bytes(data)
            out_rows, out_fields = [], []
            row_no = int(before)
            for start in range(0, len(data) - row_size + 1, row_size):
                if data[start] == 0x2A:  # deleted
                    continue
                row_no += 1
                values = []
                for name, declared_type, first, end, known in fields:
                    raw = data[start + first:start + end]
                    cell = known.get(raw)
                    if cell is None:
                        kind, text = declared(raw.decode(ENCODING), declared_type)
                        cell = known[raw] = {"name": name, "kind": kind, "text": text, "type": declared_type}
                    values.append(cell)
                out_rows.append(row_no)
                out_fields.append(values)
                if len(out_rows) * len(fields) >= BATCH_CELLS:
                    yield pd.DataFrame({"path": path, "member": member, "row_no": out_rows, "cells": out_fields})
                    out_rows, out_fields = [], []
                    for *_, known in fields:
                        known.clear()
            if out_rows:
                yield pd.DataFrame({"path": path, "member": member, "row_no": out_rows,
                                    "cells": out_fields})


CELLS = "array<struct<name:string,kind:string,text:string,type:string>>"


def dbf_pieces(tables: DataFrame) -> DataFrame:
    return as_pieces(tables.filter(F.col("format") == "dbf"))


def dbf_cells(tables: DataFrame, cells: str = CELLS) -> DataFrame:
    """Kept rows of every dBase table with typed cells; ``cells`` tells which of name, kind, text and type they have."""
    schema = StructType.fromDDL(f"path string, member string, row_no long, cells {cells}")
    arrow = to_arrow_schema(schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single = (batch.slice(at, 1).to_pandas() for batch in batches for at in range(batch.num_rows))
        for rows in _decode(single):
            yield pa.RecordBatch.from_pandas(rows, arrow, preserve_index=False)

    small_batches(tables.sparkSession)
    pieces = dbf_pieces(tables).filter(F.col("status") == "piece").select("path", "member", "piece_no", "kept_before", "head", "data")
    return (pieces.repartition(python_tasks(tables.sparkSession), "path", "member", "piece_no")
            .mapInArrow(decode, schema))


def read_dbf(tables: DataFrame) -> DataFrame:
    """Decoded DBF rows: path, member, row_no and typed fields in declared order."""
    cells = dbf_cells(tables, "array<struct<name:string,kind:string,text:string>>")
    return cells.select("path", "member", "row_no", F.col("cells").cast(MEMBERS).alias("fields"))


def coerce_declared_types(tables: DataFrame) -> DataFrame:
    """One row per kept DBF row and declared field with its type, kind and text."""
    cells = dbf_cells(tables)
    return (cells.select("path", "member", "row_no", F.posexplode("cells").alias("p", "c"))
            .select("path", "member", "row_no", (F.col("p") + 1).cast("int").alias("pos"),
                    F.col("c.name").alias("name"), F.col("c.type").alias("type"),
                    F.col("c.kind").alias("kind"), F.col("c.text").alias("text")))


def describe_dbf_fields(tables: DataFrame) -> DataFrame:
    """path, member, pos, name, type, length and decimals of every field, from the tables' headers alone."""
    heads = dbf_pieces(tables).filter("status = 'piece' and piece_no = 0")
    fields = F.from_json("head", "fields array<struct<name:string,type:string,length:int,decimals:int>>")["fields"]
    return heads.select("path", "member", F.posexplode(fields).alias("at", "f")).select(
        "path", "member", (F.col("at") + 1).alias("pos"), "f.name", "f.type", "f.length", "f.decimals")
