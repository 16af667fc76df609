import hashlib
import io
import zipfile

import pytest

from censolake.llm.warc import archive_pages, list_members, read_records, write_packages
from censolake.llm.zip_archives import ZipWriter, read_directory


def test_round_trip(spark, tmp_path):
    long, other = "<p>é</p>" * 40, "x" * 99
    rows = [(5, "http://a/1 2", long), (3, "http://a/3", long), (9, None, long), (1, "u", other), (2, "u", other),
            (4, "u", None), (6, "u", ""), (7, "u", "a\r\n\r\nb\n"), (8, "u", "y" * 300_000)]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, payload int")
    out = {r.record_id: r for r in archive_pages(pages.repartition(3), str(tmp_path / "a")).collect()}
    assert len(out) == len(rows)
    for i, _, html in rows:
        raw = (html or "").encode()
        assert (out[i].payload_bytes, out[i].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (out[i].record_type, out[i].refers_to) == (("revisit", 3) if i in (5, 9) else ("response", None))
    assert out[5].uri == "http://a/1%202" and out[9].uri is None
    payloads = {r.record_id: r.payload for r in read_records(spark, str(tmp_path / "a"), with_payload=True).collect()}
    assert payloads[7] == b"a\r\n\r\nb\n" and payloads[3] == long.encode() and payloads[5] is None


def test_rows_without_id_keep_their_payload(spark, tmp_path):
    rows = [(None, "a", "x" * 200), (None, "b", "x" * 200), (7, "c", "x" * 200), (8, "d", "x" * 200), (7, "e", "x" * 200)]
    out = archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "n")).collect()
    assert {(r.uri, r.record_id, r.record_type, r.refers_to) for r in out} == {
        ("a", None, "response", None), ("b", None, "response", None), ("c", 7, "response", None), ("d", 8, "revisit", 7), ("e", 7, "response", None)}
    assert {r.payload_bytes for r in out} == {200}


def test_packages_are_ordinary_zip_files(spark, tmp_path):
    rows = spark.range(50).selectExpr("id record_id", "'u' uri", "cast(repeat('ab', id) as binary) payload", "cast(null as long) refers_to")
    write_packages(rows.coalesce(1), str(tmp_path / "z"), member_bytes=2000)
    files = [f for f in (tmp_path / "z").glob("part-*") if f.stat().st_size]
    names = [n for f in files for n in zipfile.ZipFile(f).namelist()]
    assert all(zipfile.ZipFile(f).testzip() is None for f in files)
    assert sorted(names) == sorted(r.member for r in list_members(spark, str(tmp_path / "z")).collect())
    assert len(names) > len(files) + 2


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert archive_pages(none, str(tmp_path / "e")).count() == 0


@pytest.mark.parametrize("small", [0xFFFFFFFF, 10])
def test_written_directories_including_zip64(small):
    writer = ZipWriter(gap=1, small=small)
    data = b"".join(writer.member(f"m{i}é", b"x" * i)[0] + b"\n" for i in range(5)) + writer.end() + b"\n"
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        assert {i.filename: i.file_size for i in archive.infolist()} == {f"m{i}é": i for i in range(5)}
    members = read_directory(io.BytesIO(data), len(data))
    assert [data[m.start:m.start + m.size] for m in members] == [b"x" * i for i in range(5)]


def test_directories_of_other_writers():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.comment = b"PK\5\6 a comment that looks like an end"
        archive.writestr("plain", b"abc")
        with archive.open("far", "w", force_zip64=True) as member:
            member.write(b"defg")
        archive.writestr("packed", b"z" * 100, zipfile.ZIP_DEFLATED)
    data = out.getvalue()
    members = {m.name: m for m in read_directory(io.BytesIO(data), len(data))}
    assert [data[members[n].start:][:members[n].size] for n in ("plain", "far")] == [b"abc", b"defg"]
    assert members["packed"].method == 8
    with pytest.raises(ValueError):
        read_directory(io.BytesIO(b"no archive"), 10)
