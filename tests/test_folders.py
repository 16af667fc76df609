"""Folders of downloads and of staged files: read as tables, written back as files.

All file contents here are made up for the tests.
"""

import json
import zipfile
from pathlib import Path

from censolake.plans import build
from censolake.sinks.staging_writer import archive_table_names, write_staging
from censolake.sources.files import discover_files, read_folder

LINE = "folder string, file_name string, line_no long, line string"
META = "folder string, file_name string, content string"


def _written(out: Path) -> dict:
    """Text per path below the staged files; what Spark leaves beside them doesn't count."""
    return {str(file.relative_to(out / "files")): file.read_text("utf-8") for file in (out / "files").rglob("*")
            if file.is_file() and file.name[0] not in "._"}


def test_tables_of_an_archive_never_share_a_name(spark):
    members = ["x/T.dbf", "y/T.dbf", "z/T.dbf", "T_2.dbf", "T_4.csv", "U.dbf"]
    found = archive_table_names(spark.createDataFrame([("p/a.b.dbf.zip", m) for m in members] + [("q/c.dbf.zip", "T.dbf")], "path string, member string"))
    assert {(r.path[0], r.member): r.table_name for r in found.collect()} == {
        ("p", "x/T.dbf"): "a_b__T", ("p", "y/T.dbf"): "a_b__T_3", ("p", "z/T.dbf"): "a_b__T_5", ("p", "T_2.dbf"): "a_b__T_2",
        ("p", "T_4.csv"): "a_b__T_4", ("p", "U.dbf"): "a_b__U", ("q", "T.dbf"): "c__T"}


def test_damaged_and_empty_downloads_are_reported(spark, tmp_path):
    folder = tmp_path / "in" / "lote 1" / "microdatos_tabulados"
    folder.mkdir(parents=True)
    with zipfile.ZipFile(folder / "cngf_2017_ñ a_microdatos.dbf.zip", "w") as archive:
        archive.writestr("Base/T.csv", "clave,n\r\n01,2\r\n")
    (folder / "b.dbf.zip").write_bytes(b"")
    (folder / "c.xlsx").write_bytes(b"PK broken")
    for _ in range(2):
        found = build.ingest_download_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        assert [tuple(r) for r in found.collect()] == [
            ("lote 1/microdatos_tabulados/cngf_2017_ñ a_microdatos.dbf.zip", "cngf_2017_ñ a_microdatos__T", 1, '{"clave": 1, "n": 2}')]
        report = spark.read.parquet(str(tmp_path / "out" / "ingest_report")).filter("path is not null").collect()
        assert {(r.path.split("/")[-1], r.ok, r.records) for r in report} == {
            ("cngf_2017_ñ a_microdatos.dbf.zip", True, 1), ("b.dbf.zip", False, 0), ("c.xlsx", False, 0)}
    assert (tmp_path / "out/archives/staging/files/lote 1/dbf/cngf_2017_ñ a_microdatos__T.jsonl").read_text("utf-8") == '{"clave": 1, "n": 2}\n'


def test_downloads_become_a_file_table(spark, tmp_path):
    folder = tmp_path / "lote 1" / "microdatos_tabulados"
    folder.mkdir(parents=True)
    (folder / "b+ñ.dbf.zip").write_bytes(b"zip")
    (tmp_path / "a.txt").write_bytes(b"a")
    (tmp_path / "empty.txt").write_bytes(b"")
    files = read_folder(spark, str(tmp_path))
    assert [(r.file_id, r.path, r.name, r.length, bytes(r.content)) for r in files.orderBy("file_id").collect()] == [
        (1, "a.txt", "a.txt", 1, b"a"), (2, "empty.txt", "empty.txt", 0, b""),
        (3, "lote 1/microdatos_tabulados/b+ñ.dbf.zip", "b+ñ.dbf.zip", 3, b"zip")]
    assert [r.name for r in discover_files(files).collect()] == ["b+ñ.dbf.zip"]
