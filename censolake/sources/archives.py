"""ZIP archives: listing and extracting their dBase and CSV members.

One task opens an archive, as a ZIP cannot be split, and passes its tables on in pieces; everything after that is Spark.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from censolake.functions.partitions import small_batches
from censolake.sources import pieces

DATA_EXTENSIONS = {".dbf": "dbf", ".csv": "csv"}
LISTED = "path string, member string, format string, size long"
READ_BYTES = 1 << 20


def _data_format(name: str) -> str | None:
    return next((kind for ending, kind in DATA_EXTENSIONS.items() if name.lower().endswith(ending)), None)


def _tables(archive: zipfile.ZipFile, select: bool) -> list[tuple[zipfile.ZipInfo, str]]:
    """Data members with their format; with ``select`` the CSVs only if there is no dBase table."""
    found = [(info, kind) for info in archive.infolist() if not info.is_dir() and (kind := _data_format(info.filename))]
    return [x for x in found if x[1] == "dbf"] or found if select else found


def _opened(path: str, content: bytes) -> tuple[zipfile.ZipFile | None, list, dict | None]:
    """An archive, its tables to extract, and the outcome to report if there are none.

    Every table is inflated once beforehand, a little at a time, so that a damaged one makes the archive corrupt before any
    of its rows are out.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        tables = _tables(archive, select=True)
        for info, _ in tables:
            with archive.open(info) as file:
                while file.read(READ_BYTES):
                    pass
    except Exception as exc:
        return None, [], {"path": path, "status": "corrupt", "error": f"Archivo ZIP dañado: {exc}"}
    return archive, tables, None if tables else {"path": path, "status": "no_data", "error": "El ZIP no contiene tablas dBase ni CSV"}


@F.pandas_udf(BooleanType())
def opens_as_archive(contents: pd.Series) -> pd.Series:
    """Whether a file opens as a ZIP container, which workbooks are too."""
    return pd.Series([content is not None and _opens(content) for content in contents])


def _opens(content: bytes) -> bool:
    try:
        zipfile.ZipFile(io.BytesIO(content)).close()
    except Exception:  # a damaged directory
        return False
    return True


def zip_files(files: DataFrame) -> DataFrame:
    return files.filter(F.lower("name").endswith(".zip")).select("path", "content")


def category(member: F.Column) -> F.Column:
    """``catalogo`` for lookup tables, ``base`` for data, else ``desconocida``."""
    up = F.upper(member)
    return (F.when(up.contains("CATALOG") | up.contains("CATÁLOG"), "catalogo")
            .when(up.contains("BASE"), "base").otherwise("desconocida"))


def list_archive_members(files: DataFrame) -> DataFrame:
    """DBF and CSV members of every archive that opens, with format, category and size."""
    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    found = _tables(zipfile.ZipFile(io.BytesIO(bytes(content))), select=False)
                except Exception:  # a truncated or corrupt archive
                    continue
                yield pd.DataFrame([[path, info.filename, kind, info.file_size] for info, kind in found],
                                   columns=["path", "member", "format", "size"])

    return zip_files(files).mapInPandas(members, LISTED).select("path", "member", "format", category(F.col("member")).alias("category"), "size")


def extract_archives(files: DataFrame) -> DataFrame:
    """Each archive's data members with their whole content: all DBFs, or its CSVs when it has no DBF."""
    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                archive, tables, _ = _opened(path, bytes(content))
                for info, kind in tables:
                    yield pd.DataFrame([[path, info.filename, kind, archive.read(info)]], columns=["path", "member", "format", "content"])

    found = zip_files(files).mapInPandas(members, "path string, member string, format string, content binary")
    return found.select("path", "member", "format", category(F.col("member")).alias("category"), "content")


def extract_tables(files: DataFrame) -> DataFrame:
    """The same members in pieces of whole rows (see ``pieces``), inflated piece by piece, and one outcome row per archive without any."""
    size = pieces.PIECE_BYTES

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                archive, tables, outcome = _opened(path, bytes(content))
                if outcome:
                    yield pieces.frame(outcome)
                for info, kind in tables:
                    with archive.open(info) as file:
                        yield from pieces.rows_of(path, info.filename, kind, file, size)

    small_batches(files.sparkSession)
    return zip_files(files).mapInPandas(cut, pieces.SCHEMA)
