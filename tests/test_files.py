"""Archive, dBase, CSV and workbook readers on files built by the tests (contents made up)."""

import io

from pyspark.sql import functions as F

from censolake.plans import workbook_ingest
from censolake.sources import archives, csvfiles, dbf, pieces
from censolake.sources.workbooks import workbook_table
from tests.fixtures import dbf_bytes, files_frame, xlsx_bytes, zip_bytes

BASIC_FIELDS = [("CODIGO", "C", 5, 0), ("NOMBRE", "C", 20, 0), ("VALOR", "N", 8, 2)]
BASIC_ROWS = [("001", "Jalisco", "1500.50"), ("002", "Veracruz", "890.25"), ("003", "Oaxaca", "2340.00")]
ACCENT_FIELDS = [("CODIGO", "C", 5, 0), ("NOMBRE", "C", 20, 0), ("VALOR", "N", 6, 0)]
ACCENT_ROWS = [("014", "México", "5000"), ("015", "Michoacán", "3200")]
BASIC_CSV = "folio,entidad,municipio,valor\r\n1001,Jalisco,Guadalajara,95.2\r\n1002,Veracruz,Xalapa,88.5\r\n" \
            "1003,Oaxaca,Oaxaca,76.3\r\n"


def _fields(rows):
    return {(r.member, r.row_no): [(f.name, f.kind, f.text) for f in r.fields] for r in rows}


def test_dbf_layouts_values_and_categories(spark):
    table = dbf_bytes(BASIC_FIELDS, BASIC_ROWS)
    files = files_frame(spark, [
        ("b/microdatos_tabulados/a2017.dbf.zip", zip_bytes({"Bases_Datos/TEST_SAMPLE.DBF": table})),
        ("b/microdatos_tabulados/a2011.dbf.zip", zip_bytes({"Base de datos/TEST_SAMPLE.DBF": table})),
        ("b/microdatos_tabulados/a2013.dbf.zip",
         zip_bytes({"modulo_ejemplo_cngmd2013_dbf/Bases_de_datos/TEST_SAMPLE.DBF": table})),
    ])
    members = archives.extract_archives(files)
    assert sorted(r.category for r in members.collect()) == ["base"] * 3
    rows = dbf.read_dbf(members).collect()
    assert len(rows) == 9
    one = _fields([r for r in rows if r.path.endswith("a2017.dbf.zip")])
    assert one[("Bases_Datos/TEST_SAMPLE.DBF", 1)] == [
        ("CODIGO", "string", "001"), ("NOMBRE", "string", "Jalisco"), ("VALOR", "float", "1500.5")]
    assert one[("Bases_Datos/TEST_SAMPLE.DBF", 3)][2] == ("VALOR", "float", "2340.0")


def test_dbf_accents_deleted_rows_nul_names_and_end_byte(spark):
    table = dbf_bytes(ACCENT_FIELDS, ACCENT_ROWS + [("016", "Borrado", "1")], deleted={2},
                      nul_names=True, eof=True)
    files = files_frame(spark, [("b/microdatos_tabulados/x.dbf.zip", zip_bytes({"Bases_Datos/ACC.DBF": table}))])
    members = archives.extract_archives(files)
    got = _fields(dbf.read_dbf(members).collect())
    assert got == {("Bases_Datos/ACC.DBF", 1): [("CODIGO", "string", "014"), ("NOMBRE", "string", "México"),
                                                ("VALOR", "int", "5000")],
                   ("Bases_Datos/ACC.DBF", 2): [("CODIGO", "string", "015"), ("NOMBRE", "string", "Michoacán"),
                                                ("VALOR", "int", "3200")]}
    desc = [(r.pos, r.name, r.type, r.length, r.decimals) for r in
            dbf.describe_dbf_fields(members).orderBy("pos").collect()]
    assert desc == [(1, "CODIGO", "C", 5, 0), (2, "NOMBRE", "C", 20, 0), (3, "VALOR", "N", 6, 0)]


def test_dbf_rows_split_into_chunks_keep_numbering(spark, monkeypatch):
    monkeypatch.setattr(pieces, "PIECE_BYTES", 60)
    rows = [(f"{i:03d}", f"N{i}", str(i)) for i in range(7)]
    table = dbf_bytes(ACCENT_FIELDS, rows, deleted={1, 4})
    files = files_frame(spark, [("b/microdatos_tabulados/c.dbf.zip", zip_bytes({"T.DBF": table}))])
    got = sorted((r.row_no, r.fields[0].text) for r in dbf.read_dbf(archives.extract_archives(files)).collect())
    assert got == [(1, "000"), (2, "002"), (3, "003"), (4, "005"), (5, "006")]


def test_archive_outcomes_and_member_choice(spark):
    table = dbf_bytes(BASIC_FIELDS, BASIC_ROWS)
    good = zip_bytes({"Bases_Datos/T.DBF": table, "Bases_Datos/extra.csv": b"a,b\r\n1,2\r\n",
                      "Catalogos/CAT.DBF": table, "leeme.pdf": b"%PDF"})
    files = files_frame(spark, [
        ("b/microdatos_tabulados/good.dbf.zip", good),
        ("b/microdatos_tabulados/corrupt.dbf.zip", good[: len(good) // 2]),
        ("b/microdatos_tabulados/empty.dbf.zip", zip_bytes({"leeme.txt": b"nada"})),
        ("b/microdatos_tabulados/csvonly.dbf.zip", zip_bytes({"Bases_Datos/datos.csv": BASIC_CSV.encode("cp850")})),
    ])
    listed = sorted((r.path.rsplit("/", 1)[1], r.member, r.format, r.category)
                    for r in archives.list_archive_members(files).collect())
    assert ("good.dbf.zip", "Catalogos/CAT.DBF", "dbf", "catalogo") in listed
    assert ("good.dbf.zip", "Bases_Datos/extra.csv", "csv", "base") in listed
    extracted = sorted((r.path.rsplit("/", 1)[1], r.member) for r in archives.extract_archives(files).collect())
    assert extracted == [("csvonly.dbf.zip", "Bases_Datos/datos.csv"), ("good.dbf.zip", "Bases_Datos/T.DBF"),
                         ("good.dbf.zip", "Catalogos/CAT.DBF")]
    outcomes = {r.path.rsplit("/", 1)[1]: r.status for r in
                archives.extract_tables(files).filter("member is null").collect()}
    assert outcomes == {"corrupt.dbf.zip": "corrupt", "empty.dbf.zip": "no_data"}


def _csv_members(spark, entries):
    files = files_frame(spark, [(f"b/microdatos_tabulados/{n}.dbf.zip", zip_bytes({f"Bases_Datos/{n}.csv": c}))
                                for n, c in entries])
    return archives.extract_archives(files)


def test_csv_typing_padding_rejects_and_empty_files(spark):
    members = _csv_members(spark, [
        ("basic", BASIC_CSV.encode("cp850")),
        ("header", b"col1,col2\r\n"),
        ("nulls", b"a,b,c\n1,,3\n"),
        ("odd", "k,v,w\r\n 007 ,1e3,Año\r\n1,2,3,4\r\nnan\r\n".encode("cp850")),
        ("empty", b""),
    ])
    rows = csvfiles.read_legacy_csv(members).collect()
    got = {(r.member.split("/")[1], r.row_no): [(f.name, f.kind, f.text) for f in r.fields] for r in rows}
    assert got[("basic.csv", 1)] == [("folio", "int", "1001"), ("entidad", "string", "Jalisco"),
                                     ("municipio", "string", "Guadalajara"), ("valor", "float", "95.2")]
    assert len([k for k in got if k[0] == "basic.csv"]) == 3
    assert not [k for k in got if k[0] == "header.csv"]
    assert got[("nulls.csv", 1)] == [("a", "int", "1"), ("b", "null", None), ("c", "int", "3")]
    assert got[("odd.csv", 1)] == [("k", "int", "7"), ("v", "float", "1000.0"), ("w", "string", "Año")]
    assert got[("odd.csv", 2)] == [("k", "string", "nan"), ("v", "null", None), ("w", "null", None)]
    outcomes = {(r.member.split("/")[1], r.status) for r in csvfiles.csv_rows(members).collect()
                if r.status in ("rejected", "empty")}
    assert outcomes == {("odd.csv", "rejected"), ("empty.csv", "empty")}
    names = [r.name for r in csvfiles.describe_csv_fields(members).filter("member like '%header%'")
             .orderBy("pos").collect()]
    assert names == ["col1", "col2"]


def test_decode_legacy_text_round_trips_every_byte(spark):
    raw = bytes(range(256))
    members = _csv_members(spark, [("all", raw)])
    for enc, codec in (("cp850", "cp850"), ("latin-1", "latin-1")):
        text = csvfiles.decode_legacy_text(members, enc).first().text
        assert text.encode(codec) == raw
    assert csvfiles.decode_legacy_text(members).first().text[0xA4] == "ñ"


THEMATIC = [
    ["INEGI. Censo Nacional. Tabulados básicos"],
    ["Condición de existencia de disposiciones normativas"],
    ["2020"],
    ["Clave", "Entidad federativa", "Valor"],
    [],
    [1, "Aguascalientes", 31],
    [2, "Baja California", 28],
]


def test_workbook_layout_headers_and_records(spark):
    wb = xlsx_bytes([("Índice", [["Cuadro", "Título"]]), ("1", THEMATIC)])
    files = files_frame(spark, [("b/microdatos_tabulados/tabulado.xlsx", wb)])
    steps = workbook_ingest.recover_tables(workbook_table(files))
    layout = [(r.sheet_no, r.header_start, r.header_end, r.data_start) for r in steps["layout"].collect()]
    assert layout == [(2, 4, 5, 6)]
    names = [r.name for r in steps["headers"].orderBy("col_no").collect()]
    assert names == ["Clave", "Entidad federativa", "Valor"]
    recs = steps["tagged"].orderBy("row_no").collect()
    assert [[(f.name, f.kind, f.text) for f in r.fields] for r in recs][0] == [
        ("Clave", "int", "1"), ("Entidad federativa", "string", "Aguascalientes"), ("Valor", "int", "31"),
        ("_hoja", "string", "1"), ("_censo", "string", "DESCONOCIDO"), ("_año", "int", "0"),
        ("_modulo", "string", "desconocido")]
    assert len(recs) == 2


def test_workbook_cells_kinds_dates_and_merged_headers(spark):
    rows = [
        ["Entidad", "Personal", None],
        [None, "Hombres", "Mujeres"],
        ["Aguascalientes", 10, 2.5],
        [("date", 43831), True, "N/D"],
    ]
    wb = xlsx_bytes([("Hoja", rows)])
    files = files_frame(spark, [("b/microdatos_tabulados/cngmd_2019_agua_tabulados.xlsx", wb)])
    table = workbook_table(files)
    cells = {(r.row_no, r.col_no): (r.kind, r.text) for r in table.filter("status = 'cell'").collect()}
    assert cells[(4, 1)] == ("string", "2020-01-01 00:00:00")
    assert cells[(4, 2)] == ("bool", "true")
    assert cells[(3, 3)] == ("float", "2.5")
    from censolake.operators import sheets as sh
    layout = spark.createDataFrame([("b/microdatos_tabulados/cngmd_2019_agua_tabulados.xlsx", 1, "Hoja", 1, 2, 3)],
                                   "path string, sheet_no int, sheet string, header_start int, header_end int, "
                                   "data_start int")
    names = [r.name for r in sh.flatten_headers(table.filter("status = 'cell'"), layout).orderBy("col_no").collect()]
    assert names == ["Entidad", "Personal | Hombres", "Personal | Mujeres"]
    tagged = sh.tag_workbook_records(
        sh.extract_sheet_records(table.filter("status = 'cell'"), layout, sh.flatten_headers(
            table.filter("status = 'cell'"), layout)), table.filter("status = 'sheet'")).first()
    assert (tagged.census, tagged.year, tagged.module) == ("CNGMD", 2019, "agua")


def test_csv_chunks_keep_quoted_line_breaks_and_numbering(spark, monkeypatch):
    monkeypatch.setattr(pieces, "PIECE_BYTES", 20)
    lines = ["id,texto"]
    for i in range(1, 31):
        lines.append(f'{i},"línea\r\ncon salto {i}"' if i % 4 == 0 else (f"{i},x,sobra" if i % 7 == 0 else f"{i},v{i}"))
    content = ("\r\n".join(lines) + "\r\n").encode("cp850")
    assert len(list(pieces.csv_pieces(io.BytesIO(content), 20))) > 10
    members = _csv_members(spark, [("big", content)])
    rows = sorted((r.row_no, r.fields[0].text, r.fields[1].text) for r in csvfiles.read_legacy_csv(members).collect())
    kept = [i for i in range(1, 31) if i % 4 == 0 or i % 7 != 0]
    assert [r[0] for r in rows] == list(range(1, len(kept) + 1))
    assert [int(r[1]) for r in rows] == kept
    assert rows[kept.index(4)][2] == "línea\r\ncon salto 4"
    errs = sorted(r.err_no for r in csvfiles.csv_rows(members).collect() if r.status == "rejected")
    assert errs == [1, 2, 3]


def test_workbook_sheets_cut_into_row_chunks(spark, monkeypatch):
    from censolake.sources import workbooks as wbs

    monkeypatch.setattr(wbs, "CHUNK_BYTES", 64)
    rows = [["Clave", "Entidad", "Valor"]] + [[i, f"Estado {i % 3}", i * 1.5] for i in range(1, 40)]
    wb = xlsx_bytes([("Índice", [["x"]]), ("Datos", rows)])
    assert len(wbs.row_chunks(zip_bytes_read(wb, "xl/worksheets/sheet2.xml"), 64)) > 5
    files = files_frame(spark, [("b/microdatos_tabulados/big.xlsx", wb)])
    cells = {(r.row_no, r.col_no): (r.kind, r.text) for r in
             wbs.workbook_table(files).filter("status = 'cell'").collect()}
    assert len(cells) == 3 * 40
    assert cells[(1, 2)] == ("string", "Entidad")
    assert cells[(40, 2)] == ("string", "Estado 0")
    assert cells[(40, 3)] == ("float", "58.5")


def zip_bytes_read(data: bytes, name: str) -> bytes:
    import io
    import zipfile

    return zipfile.ZipFile(io.BytesIO(data)).read(name)
