"""The published file listing: discovery by name pattern and duplicate content."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from censolake.functions.joins import dimension

DOWNLOAD_FOLDER = "microdatos_tabulados/"


def below(path: F.Column, root: str) -> F.Column:
    """The part of a full path that follows ``root``, an absolute folder or its address."""
    base = F.lit("/" + re.sub(r"^[\w+.-]+:(//[^/]*)?", "", root).strip("/") + "/")
    return F.substr(path, F.instr(path, base) + F.length(base))


def list_folder(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """path, relative to ``root``, of every file below it whose name matches ``pattern``, empty files included.

    Like all of Spark's readers it passes over names that begin with a dot or an underscore.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).load(root).inputFiles()
    paths = spark.createDataFrame([(unquote(uri),) for uri in found], "path string")
    return paths.select(below(F.col("path"), root).alias("path"))


def folder_contents(spark: SparkSession, root: str) -> DataFrame:
    """path (relative to ``root``, an absolute folder), name, length, modified and content of all files below it.

    Spark's reader leaves out files of no length, so they come from the listing, without a time.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select(
        below(F.col("path"), root).alias("path"), "length", F.col("modificationTime").alias("modified"), "content")
    empty = list_folder(spark, root).join(found.select("path"), "path", "left_anti").select(
        "path", F.lit(0).cast("long").alias("length"), F.lit(None).cast("timestamp").alias("modified"), F.lit(b"").alias("content"))
    return found.unionByName(empty).withColumn("name", F.substring_index("path", "/", -1))


def read_folder(spark: SparkSession, root: str) -> DataFrame:
    """All files below ``root`` as (file_id, path, name, length, modified, content), numbered by path.

    Numbering reads only the listing, one row per file.
    """
    ids = list_folder(spark, root).select("path", F.row_number().over(Window.orderBy("path")).cast("long").alias("file_id"))
    return folder_contents(spark, root).join(dimension(ids), "path").select("file_id", "path", "name", "length", "modified", "content")


def glob_regex(pattern: str) -> str:
    """A case-sensitive whole-name regex for a glob with ``*`` and ``?``."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "(?s)^" + "".join(out) + "$"


def folder_of(path: F.Column) -> F.Column:
    """The download folder holding a path, up to and including ``microdatos_tabulados/``."""
    return F.regexp_extract(path, r"^(.*" + DOWNLOAD_FOLDER + r")[^/]*$", 1)


def discovered(pattern: str) -> F.Column:
    """True for files directly inside a download folder whose name matches ``pattern``."""
    folder = folder_of(F.col("path"))
    return (folder != "") & (F.col("path") == F.concat(folder, F.col("name"))) & F.col("name").rlike(glob_regex(pattern))


def select_files(files: DataFrame, pattern: str, max_files: int | None = None) -> DataFrame:
    """The files (with content) that :func:`discover_files` lists.

    Without a per-folder limit this is a plain filter, so file contents are
    never shuffled; with one, the small listing is joined back by path.
    """
    if max_files is None:
        return files.filter(discovered(pattern))
    listing = discover_files(files, pattern, max_files).select("path")
    return files.join(dimension(listing), "path", "left_semi")


def discover_files(files: DataFrame, pattern: str = "*.dbf.zip", max_files: int | None = None) -> DataFrame:
    """Files directly inside a download folder whose name matches ``pattern``, numbered by name.

    Only the listing columns are read (never the content); the per-folder
    window runs over file metadata, one row per file.
    """
    listing = (files.select("path", "name", "length").filter(discovered(pattern))
               .withColumn("folder", folder_of(F.col("path"))))
    w = Window.partitionBy("folder").orderBy("name", "path")
    out = listing.withColumn("file_no", F.row_number().over(w).cast("int"))
    if max_files is not None:
        out = out.filter(F.col("file_no") <= max_files)
    return out.select("folder", "path", "name", "length", "file_no")


def duplicate_file_contents(files: DataFrame) -> DataFrame:
    """Groups of two or more files with identical content (by MD5), with their sorted paths."""
    hashed = files.select("path", "length", F.md5("content").alias("md5"))
    return (hashed.groupBy("md5")
            .agg(F.count(F.lit(1)).cast("int").alias("files"), F.max("length").alias("length"),
                 F.array_sort(F.collect_list("path")).alias("paths"))
            .filter(F.col("files") >= 2))


# Equivalent SQL for discovering archives with the default pattern.
DISCOVER_ARCHIVES_SQL = r"""
SELECT folder, path, name, length,
       CAST(row_number() OVER (PARTITION BY folder ORDER BY name, path) AS INTEGER) AS file_no
FROM (SELECT regexp_extract(path, '^(.*microdatos_tabulados/)[^/]*$', 1) AS folder, path, name, length
      FROM source_files)
WHERE folder <> '' AND path = folder || name AND regexp_full_match(name, '.*\.dbf\.zip')
"""

# Equivalent SQL for groups of byte-identical files.
DUPLICATE_FILE_CONTENTS_SQL = """
SELECT md5(content) AS md5, CAST(count(*) AS INTEGER) AS files, max(length) AS length,
       list_sort(list(path)) AS paths
FROM source_files GROUP BY md5(content) HAVING count(*) >= 2
"""
