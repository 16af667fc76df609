"""Writers of small archive, dBase, CSV and workbook files for tests.

All table contents here are made up for the tests.
"""

import io
import struct
import zipfile
from xml.sax.saxutils import escape


def dbf_bytes(fields, rows, deleted=(), nul_names=False, eof=False) -> bytes:
    """A dBase III table; ``fields`` are (name, type, length, decimals), rows are tuples of text."""
    header_size = 32 + 32 * len(fields) + 1
    row_size = 1 + sum(f[2] for f in fields)
    out = bytearray(struct.pack("<BBBBIHH20x", 3, 124, 1, 1, len(rows), header_size, row_size))
    for name, ftype, length, decimals in fields:
        raw = name.encode("cp850")
        raw = raw + (b"\x00" if nul_names else b" ") * (11 - len(raw))
        out += raw + ftype.encode() + b"\x00" * 4 + bytes([length, decimals]) + b"\x00" * 14
    out += b"\x0d"
    for i, row in enumerate(rows):
        out += b"*" if i in deleted else b" "
        for (name, ftype, length, decimals), value in zip(fields, row):
            v = "" if value is None else str(value)
            enc = v.encode("cp850")
            out += enc.rjust(length) if ftype == "N" else enc.ljust(length)
    if eof:
        out += b"\x1a"
    return bytes(out)


def zip_bytes(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def _col(n: int) -> str:
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def xlsx_bytes(sheets: list[tuple[str, list[list]]]) -> bytes:
    """A workbook; each sheet is (name, rows) and a cell is None, str, int, float, bool or ('date', serial)."""
    shared: list[str] = []

    def sid(s):
        if s not in shared:
            shared.append(s)
        return shared.index(s)

    sheet_xml = []
    for _, rows in sheets:
        parts = []
        for r, row in enumerate(rows, 1):
            cells = []
            for c, v in enumerate(row, 1):
                ref = f"{_col(c)}{r}"
                if v is None:
                    continue
                if isinstance(v, bool):
                    cells.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
                elif isinstance(v, (int, float)):
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                elif isinstance(v, tuple):
                    cells.append(f'<c r="{ref}" s="1"><v>{v[1]}</v></c>')
                else:
                    cells.append(f'<c r="{ref}" t="s"><v>{sid(v)}</v></c>')
            parts.append(f'<row r="{r}">{"".join(cells)}</row>')
        sheet_xml.append('<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/'
                         f'spreadsheetml/2006/main"><sheetData>{"".join(parts)}</sheetData></worksheet>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    wb = (f'<?xml version="1.0" encoding="UTF-8"?><workbook {ns} {rns}><sheets>'
          + "".join(f'<sheet name="{escape(n)}" sheetId="{i}" r:id="rId{i}"/>' for i, (n, _) in enumerate(sheets, 1))
          + "</sheets></workbook>")
    rels = ('<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/'
            '2006/relationships">' + "".join(
                f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>'
                for i in range(1, len(sheets) + 1)) + "</Relationships>")
    sst = (f'<?xml version="1.0" encoding="UTF-8"?><sst {ns}>'
           + "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared) + "</sst>")
    styles = (f'<?xml version="1.0" encoding="UTF-8"?><styleSheet {ns}><cellXfs count="2">'
              '<xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
    files = {"xl/workbook.xml": wb, "xl/_rels/workbook.xml.rels": rels, "xl/sharedStrings.xml": sst,
             "xl/styles.xml": styles}
    for i, xml in enumerate(sheet_xml, 1):
        files[f"xl/worksheets/sheet{i}.xml"] = xml
    return zip_bytes({k: v.encode("utf-8") for k, v in files.items()})


def files_frame(spark, entries: list[tuple[str, bytes]]):
    """A ``source_files``-shaped DataFrame from (path, content) pairs."""
    import datetime as dt

    rows = [(i, p, p.rsplit("/", 1)[-1], len(c), dt.datetime(2020, 1, 1), bytearray(c))
            for i, (p, c) in enumerate(entries, 1)]
    return spark.createDataFrame(rows, "file_id long, path string, name string, length long, "
                                       "modified timestamp, content binary")
