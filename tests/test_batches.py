"""What Python holds at a time.  All contents are made up for the tests."""

import io
import json
import tracemalloc

import pandas as pd
import pyarrow as pa
import pytest
from censolake.operators import search
from censolake.sources import archives, csvfiles, dbf, pieces, workbooks
from tests.fixtures import dbf_bytes, files_frame


def piece_frame(found) -> pd.DataFrame:
    return pd.concat([pieces.frame({"path": "p", "member": "m"} | piece) for piece in found])


def test_dbf_rows_leave_in_batches_of_few_cells():
    table = dbf_bytes([("A", "N", 6, 0), ("B", "C", 3, 0)], [(str(i), "x") for i in range(60_000)])
    out = list(dbf._decode(iter([piece_frame(pieces.dbf_pieces(io.BytesIO(table), 8 << 20))])))
    assert max(len(batch) * 2 for batch in out) <= 50_000
    assert [n for batch in out for n in batch["row_no"]] == list(range(1, 60_001))
    assert [cells[0]["text"] for batch in out for cells in batch["cells"]] == [str(i) for i in range(60_000)]


def test_equal_dbf_cells_are_held_once():
    table = dbf_bytes([("A", "N", 6, 0), ("B", "C", 3, 0)], [(str(i % 2), "x") for i in range(100)])
    [batch] = dbf._decode(iter([piece_frame(pieces.dbf_pieces(io.BytesIO(table), 8 << 20))]))
    assert len({id(cell) for cells in batch["cells"] for cell in cells}) == 3


@pytest.mark.parametrize("read", [archives.extract_tables, workbooks.workbook_table])
def test_files_reach_python_in_small_batches(spark, read):
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(limit)
    read(files_frame(spark, []))
    assert int(spark.conf.get(limit)) <= 4 << 20


def test_csv_rows_leave_in_batches_of_few_cells():
    header = ",".join(f"c{i}" for i in range(100))
    table = "\n".join([header, *(",".join([str(i)] * 100) for i in range(2_000))]).encode()
    out = list(csvfiles._parse("cp850")(iter([piece_frame(pieces.csv_pieces(io.BytesIO(table), 8 << 20))])))
    assert max(len(batch) * 100 for batch in out) <= 50_100  # the last batch also counts the rows
    assert [cells[0] for batch in out for cells in batch["cells"] if cells] == [str(i) for i in range(2_000)]


def test_postings_are_made_from_few_texts_at_a_time():
    texts = [f"{i} " + "agua potable " * 100 for i in range(5_000)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(5_000)), "text": texts, "census": ["C"] * 5_000, "module": ["m"] * 5_000, "state": [None] * 5_000})
    postings = list(search._batch_postings(iter([batch])))
    assert max(len(part.column("positions").values) for part in postings) <= 500_000
    assert sum(len(part.column("positions").values) for part in postings) == 5_000 * 203
