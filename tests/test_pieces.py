"""Tables read from archives in pieces.  All contents are made up for the tests."""

import csv
import io
import json
import random

import pytest
from pyspark.sql import functions as F

from censolake.sources import archives, csvfiles, dbf, pieces
from tests.fixtures import dbf_bytes, files_frame, zip_bytes


def parsed(data: bytes, size: int) -> list:
    found = list(pieces.csv_pieces(io.BytesIO(data), size))
    assert [p["piece_no"] for p in found] == list(range(len(found)))
    return [row for p in found for row in csv.reader(io.StringIO(p.get("data", b"").decode("latin-1"), newline="")) if row]


def test_csv_rows_are_the_same_at_any_piece_size():
    pick = random.Random(1)
    for _ in range(3000):
        text = "".join(pick.choices('aé,"\r\n', weights=[4, 1, 3, 2, 2, 3], k=pick.randrange(60)))
        whole = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
        for size in (1, 5, 1000):
            assert parsed(text.encode("latin-1"), size) == whole


class Endless:
    """A table that is larger than memory should ever hold; counts how much is asked for at once."""

    def __init__(self, head: bytes, row: bytes, rows: int):
        self.data, self.row, self.left, self.most = head, row, rows, 0

    def read(self, n: int) -> bytes:
        self.most = max(self.most, n)
        more = min(self.left, n // len(self.row) + 1)
        self.data, self.left = self.data + self.row * more, self.left - more
        out, self.data = self.data[:n], self.data[n:]
        return out


def test_large_tables_pass_through_in_small_pieces():
    table = Endless(b"a,b\r\n", b'1,"x\r\ny"\r\n', 2_000_000)
    sizes = [len(p["data"]) for p in pieces.csv_pieces(table, 1 << 16)]
    assert sum(sizes) == 5 + 10 * 2_000_000 and max(sizes) < 1 << 17 and table.most <= 1 << 17
    head = bytearray(dbf_bytes([("K", "C", 9, 0)], []).rstrip(b"\x1a"))
    head[4:8] = (2_000_000).to_bytes(4, "little")
    table = Endless(bytes(head), b" 123456789", 2_000_000)
    found = [(len(p["data"]), p["kept_before"]) for p in pieces.dbf_pieces(table, 1 << 16)]
    assert sum(n for n, _ in found) == 20_000_000 and found[-1][1] + found[-1][0] // 10 == 2_000_000 and table.most <= 1 << 16


@pytest.mark.parametrize("size", [30, 1 << 20])
def test_archives_give_the_same_rows_at_any_piece_size(spark, monkeypatch, size):
    monkeypatch.setattr(pieces, "PIECE_BYTES", size)
    table = dbf_bytes([("CLAVE", "C", 5, 0), ("N", "N", 4, 0)], [(f"{i:05d}", str(i)) for i in range(50)], deleted={3, 20})
    damaged = bytearray(zip_bytes({"T.csv": b"a,b\r\n1,2\r\n" * 500}))
    damaged[60] ^= 0xFF  # the directory is intact, the data isn't
    files = files_frame(spark, [
        ("a.dbf.zip", zip_bytes({"T.DBF": table, "BAD.dbf": b"short"})), ("b.dbf.zip", bytes(damaged)), ("d.dbf.zip", zip_bytes({"x.txt": b""})),
        ("c.dbf.zip", zip_bytes({"T.csv": "\r\n\r\nñame,b\r\n1,x\r\n2\r\n3,4,5\r\n".encode("cp850"), "E.csv": b"\n\n"}))])
    found = archives.extract_tables(files).cache()
    assert {(r.path, r.member, r.status) for r in found.filter("status != 'piece'").collect()} == {
        ("a.dbf.zip", "BAD.dbf", "unreadable"), ("b.dbf.zip", None, "corrupt"), ("d.dbf.zip", None, "no_data"), ("c.dbf.zip", "E.csv", "unreadable")}
    assert found.agg(F.max(F.length("data"))).first()[0] <= max(size, 30) or size > 30
    rows = dbf.read_dbf(found).orderBy("row_no").collect()
    assert [(r.row_no, r.fields[0].text, r.fields[1].text) for r in rows] == [
        (n, f"{i:05d}", str(i)) for n, i in enumerate([i for i in range(50) if i not in (3, 20)], 1)]
    lines = csvfiles.read_legacy_csv(found).orderBy("row_no").collect()
    assert [(r.row_no, [(f.name, f.text) for f in r.fields]) for r in lines] == [(1, [("ñame", "1"), ("b", "x")]), (2, [("ñame", "2"), ("b", None)])]
    assert [(r.name, r.pos) for r in csvfiles.describe_csv_fields(found).orderBy("pos").collect()] == [("ñame", 1), ("b", 2)]
    assert [(r.name, r.type, r.length) for r in dbf.describe_dbf_fields(found).orderBy("pos").collect()] == [("CLAVE", "C", 5), ("N", "N", 4)]
    # Tables that come whole give the same rows.
    assert dbf.read_dbf(archives.extract_archives(files)).count() == 48 and json.loads(found.filter("head is not null").first().head)
