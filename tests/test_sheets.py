"""Header-row rules and layout detection on cell tables built by the tests (contents made up)."""

from censolake.operators import sheets as sh

CELL_SCHEMA = "path string, sheet_no int, sheet string, row_no int, col_no int, kind string, text string"


def _cells(spark, rows):
    """rows: list of lists of cell values per row (None for no cell)."""
    cells = []
    for r, row in enumerate(rows, 1):
        for c, v in enumerate(row, 1):
            if v is None:
                continue
            kind = "int" if isinstance(v, int) and not isinstance(v, bool) else "string"
            cells.append(("w.xlsx", 1, "S", r, c, kind, str(v)))
    df = spark.createDataFrame(cells, CELL_SCHEMA)
    sheets = spark.createDataFrame([("w.xlsx", 1, "S")], "path string, sheet_no int, sheet string")
    return df, sheets


def _layout(spark, rows):
    cells, sheets = _cells(spark, rows)
    prof = sh.profile_sheet_rows(cells, sheets)
    r = sh.detect_sheet_layout(prof, sheets).first()
    return r.header_start, r.header_end, r.data_start


def test_rules_in_order(spark):
    rows = [
        ["INEGI. Censo Nacional de Gobierno"],
        ["x" * 51],
        ["2020"],
        ["Por entidad federativa"],
        ["Nombre\ndel municipio"],
        ["Total de personal"],
        ["Uno", "Dos", "Tres"],
        ["Nota", "b"],
        [None, "a", "b", "c"],
    ]
    cells, sheets = _cells(spark, rows)
    got = {r.row_no: (r.is_header, r.rule) for r in
           sh.classify_header_rows(sh.profile_sheet_rows(cells, sheets)).collect()}
    assert got == {1: (False, 2), 2: (False, 1), 3: (False, 3), 4: (False, 4), 5: (True, 5), 6: (True, 6),
                   7: (True, 7), 8: (False, 8), 9: (False, 1)}


def test_profile_counts_and_first_cell(spark):
    cells, sheets = _cells(spark, [["A", " A ", 3, "  "], [], [None, "x"]])
    got = {r.row_no: (r.filled, r.distinct, r.first, r.has_number) for r in
           sh.profile_sheet_rows(cells, sheets).collect()}
    assert got == {1: (3, 2, "A", True), 2: (0, 0, None, False), 3: (1, 1, None, False)}


def test_layout_examples(spark):
    title = [["INEGI. Censo Nacional. Tabulados básicos"], ["Título del cuadro"], ["2016"]]
    header = [["Entidad Federativa", "Total", "Hombres", "Mujeres"], []]
    data = [["Estados Unidos Mexicanos", 100, 55, 45], ["Aguascalientes", 10, 5, 5]]
    assert _layout(spark, title + header + data) == (4, 5, 6)
    two_rows = [["Entidad", "Personal", None], [None, "Hombres", "Mujeres"], ["Colima", 3, 4]]
    assert _layout(spark, two_rows) == (1, 2, 3)
    text_first_row = [["Clave", "Nombre", "Valor"], ["Norte", "Sur", "Este"], ["01001", "a", 5]]
    assert _layout(spark, text_first_row) == (1, 2, 3)


def test_header_after_row_fifty_gives_no_layout(spark):
    rows = [["nota"]] * 50 + [["Clave", "Entidad", "Total"], ["01", "Ags", 3]]
    assert _layout(spark, rows) == (0, 0, 0)
