"""Files as other programs save them: spreadsheet attributes, long or nested values, padded rows, odd quotes."""

import csv
import io
import json

import pytest
from censolake.plans import search_jobs
from censolake.sinks import exports
from censolake.sources import csvfiles, dbf, pieces, workbooks
from tests.fixtures import dbf_bytes, files_frame, xlsx_bytes, zip_bytes

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def workbook(sheet: str) -> bytes:
    """A workbook whose only sheet is the given XML."""
    import zipfile

    with zipfile.ZipFile(io.BytesIO(xlsx_bytes([("Hoja", [["x"]])]))) as zf:
        members = {n: zf.read(n) for n in zf.namelist()}
    return zip_bytes(members | {"xl/worksheets/sheet1.xml": sheet.encode()})


ROWS = "".join(f'<row r="{i}" spans="1:2" x14ac:dyDescent="0.25"><c r="A{i}"><v>{i}</v></c><c r="B{i}" t="str"><v>t{i}</v></c></row>'
               for i in range(1, 30))
SHEETS = {
    "descent": f'<worksheet xmlns="{MAIN}" xmlns:x14ac="urn:ac"><sheetData>{ROWS}</sheetData></worksheet>',
    "prefixed": f'<x:worksheet xmlns:x="{MAIN}" xmlns:x14ac="urn:ac"><x:sheetData>'
                + ROWS.replace("<", "<x:").replace("<x:/", "</x:") + "</x:sheetData></x:worksheet>",
    "positions": f'<worksheet xmlns="{MAIN}"><sheetData>'
                 + "".join(f'<row><c><v>{i}</v></c><c t="str"><v>t{i}</v></c></row>' for i in range(1, 30)) + "</sheetData></worksheet>",
}


@pytest.mark.parametrize("chunk", [60, 1 << 20])
@pytest.mark.parametrize("kind", SHEETS)
def test_sheets_of_other_programs(spark, monkeypatch, kind, chunk):
    monkeypatch.setattr(workbooks, "CHUNK_BYTES", chunk)
    cells = workbooks.read_workbook_cells(files_frame(spark, [("a/b.xlsx", workbook(SHEETS[kind]))])).collect()
    expected = {(i, 1, "int", str(i)) for i in range(1, 30)} | {(i, 2, "string", f"t{i}") for i in range(1, 30)}
    assert {(c.row_no, c.col_no, c.kind, c.text) for c in cells} == expected


def test_impossible_dates_and_numbers_keep_their_text(spark):
    sheet = f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" s="1"><v>99999999999</v></c><c r="B1" s="1"><v>43831</v></c>' \
            '<c r="C1"><v>1e999</v></c></row></sheetData></worksheet>'
    cells = workbooks.read_workbook_cells(files_frame(spark, [("b.xlsx", workbook(sheet))])).collect()
    assert sorted((c.col_no, c.kind, c.text) for c in cells) == [
        (1, "int", "99999999999"), (2, "string", "2020-01-01 00:00:00"), (3, "string", "1e999")]


def csv_table(spark, data: bytes):
    return spark.createDataFrame([("a.zip", "m.csv", "csv", bytearray(data))], "path string, member string, format string, content binary")


def test_csv_rows_do_not_depend_on_the_chunk_size(spark, monkeypatch):
    text = "a,b\r\n" + "".join(f'5" pipe {i},"line\none ""{i}"""\r\nx"y,"z"w\r\n' for i in range(40)) + "long," + "q" * 200_000 + "\r\nlast,1\r\n"
    expected = [r for r in csv.reader(io.StringIO(text.replace("q" * 200_000, "Q"), newline=""))][1:]
    for chunk in (40, 1 << 20):
        monkeypatch.setattr(pieces, "PIECE_BYTES", chunk)
        rows = csvfiles.csv_rows(csv_table(spark, text.encode())).filter("status = 'row'").orderBy("row_no").collect()
        assert [[c.replace("q" * 200_000, "Q") for c in r.cells] for r in rows] == expected


def test_dbf_rows_longer_than_their_fields(spark, monkeypatch):
    data = bytearray(dbf_bytes([("K", "C", 3, 0), ("PAD", "C", 2, 0)], [("abc", "!!"), ("def", "!!"), ("ghi", "!!")]))
    data = data[:64] + data[96:]  # drop the second descriptor: its bytes stay in the rows as padding
    data[8:10] = (65).to_bytes(2, "little")
    table = spark.createDataFrame([("a.zip", "m.dbf", "dbf", data)], "path string, member string, format string, content binary")
    for size in (20, 1000):
        monkeypatch.setattr(pieces, "PIECE_BYTES", size)
        assert [r.fields[0].text for r in dbf.read_dbf(table).orderBy("row_no").collect()] == ["abc", "def", "ghi"]


def test_exported_file_keeps_line_breaks(spark, tmp_path):
    catalog = spark.createDataFrame([(1, "CNGE", "estatal", 2021, 2020, "m", "DBF", "t")],
                                    "source_id long, census string, level string, year int, period int, module string, source_type string, table_name string")
    payloads = ['{"a":"x"}', '{\n"a": "b,c"}', "{}"]
    records = spark.createDataFrame([(i, 1, p, None, " Ñ ", 'q"') for i, p in enumerate(payloads)],
                                    "id long, source_id long, payload string, geo_key string, state string, municipality string")
    exports.export_csv(catalog, records, str(tmp_path / "o"))
    data = next((tmp_path / "o").glob("part-*")).read_bytes().decode()
    rows = list(csv.reader(io.StringIO(data, newline="")))
    assert [r[-1] for r in rows] == ["datos", *payloads] and rows[1][7:9] == [" Ñ ", 'q"']
    assert data.count("\r\n") == 4 and data.count("\n") == 5


def test_paging_does_not_change_counts(spark, sf0001):
    assert search_jobs.count_matches(spark, sf0001, page=2, page_size=5).first() == search_jobs.count_matches(spark, sf0001).first()
