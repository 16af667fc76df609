"""Staging output: one ``<table>.jsonl`` and one ``<table>.meta.json`` per staged table.

The same lines and sidecars are also written as two Parquet tables in the shape that the loader reads.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from censolake.functions.partitions import python_tasks


def json_string(c: Column) -> Column:
    """A JSON string literal for ``c`` (non-ASCII kept literal)."""
    plain = ~c.rlike(r'["\\\x00-\x1f]')  # nothing to escape, as in most texts
    return F.when(plain, F.concat(F.lit('"'), c, F.lit('"'))).otherwise(F.regexp_extract(F.to_json(F.array(c)), r"(?s)^\[(.*)\]$", 1))


def json_value(f: Column) -> Column:
    return (F.when(f["kind"] == "string", json_string(f["text"]))
            .when((f["kind"] == "null") | f["text"].isNull(), F.lit("null"))
            .otherwise(f["text"]))


def staged_line(fields: Column) -> Column:
    """The record as one JSON object with ``, `` and ``: `` separators, in field order."""
    parts = F.transform(fields, lambda f: F.concat(json_string(f["name"]), F.lit(": "), json_value(f)))
    return F.concat(F.lit("{"), F.array_join(parts, ", "), F.lit("}"))


def archive_table_names(members: DataFrame) -> DataFrame:
    """(path, member, table_name) for staged archive tables.

    The archive name loses ``.dbf.zip`` and its dots become ``_``; then ``__``
    and the member's file stem.  Names repeated within one archive get ``_2``,
    ``_3`` in member order; numbers that would give another member's own name are left out.
    """
    archive = F.regexp_extract("path", r"([^/]*)$", 1)
    prefix = F.translate(F.replace(archive, F.lit(".dbf.zip"), F.lit("")), ".", "_")
    base = F.regexp_extract("member", r"([^/]*)$", 1)
    stem = F.regexp_replace(base, r"\.[^.]*$", "")
    named = members.select("path", "member", F.concat(prefix, F.lit("__"), stem).alias("_name"))
    same_name = Window.partitionBy("path", "_name")
    numbered = (named.withColumn("_n", F.row_number().over(same_name.orderBy("member")))
                .withColumn("_taken", F.collect_set("_name").over(Window.partitionBy("path"))))  # the members of one archive
    numbers = F.filter(F.sequence(F.lit(2), F.col("_n") + F.size("_taken")),
                       lambda i: ~F.array_contains("_taken", F.concat("_name", F.lit("_"), i.cast("string"))))
    return numbered.select("path", "member", F.when(F.col("_n") == 1, F.col("_name")).otherwise(
        F.concat("_name", F.lit("_"), F.get(numbers, F.col("_n") - 2).cast("string"))).alias("table_name"))


def _name_files(spark: SparkSession, root: str) -> None:
    """Give every text file that was just written below ``folder=<folder>/file_name=<name>`` its place, ``<folder>/<name>``.

    Only file names pass through the driver; the store moves the files.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    store = path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def below(parent, key: str):
        for status in store.listStatus(parent):
            name = status.getPath().getName()
            if name.startswith(key):
                value = unquote(name[len(key):])
                yield status.getPath(), "" if value == "__HIVE_DEFAULT_PARTITION__" else value

    for folder, folder_name in below(path(root), "folder="):
        target = path(path(root), folder_name) if folder_name else path(root)
        store.mkdirs(target)
        for named, file_name in below(folder, "file_name="):
            for part, _ in below(named, "part-"):
                if not store.rename(part, path(target, file_name)):
                    raise OSError(f"{part} can't become {target}/{file_name}")
        store.delete(folder, True)


def _create_empty(spark: SparkSession, files: list[str]) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path
    for file in files:
        path(file).getFileSystem(spark._jsc.hadoopConfiguration()).create(path(file)).close()


def write_staging(lines: DataFrame, meta: DataFrame, out_dir: str) -> None:
    """Write staged lines (folder, file_name, line_no, line) and sidecars (folder, file_name, content).

    Below ``<out_dir>/files`` every table has its file ``<folder>/<file_name>`` with a line feed after each line, and its sidecar beside it.
    A table with a sidecar but no lines has an empty file.  A second run replaces the first.  One task writes a file, line by line, so
    a table may be larger than a task's memory.
    """
    spark, files = lines.sparkSession, f"{out_dir}/files"
    lines.write.mode("overwrite").parquet(f"{out_dir}/staging_lines")
    meta.write.mode("overwrite").parquet(f"{out_dir}/staging_meta")
    lines = spark.read.parquet(f"{out_dir}/staging_lines").select("folder", "file_name", "line_no", "line")
    meta = spark.read.parquet(f"{out_dir}/staging_meta")
    sidecars = meta.select("folder", "file_name", F.lit(1).cast("long").alias("line_no"), F.col("content").alias("line"))
    (lines.unionByName(sidecars).repartition(python_tasks(spark), "folder", "file_name")
     .sortWithinPartitions("folder", "file_name", "line_no").select("folder", "file_name", "line")
     .write.mode("overwrite").option("maxRecordsPerFile", 0).partitionBy("folder", "file_name").text(files))
    _name_files(spark, files)
    tables = meta.select("folder", F.regexp_replace("file_name", r"\.meta\.json$", ".jsonl").alias("file_name"))
    empty = tables.join(lines.select("folder", "file_name").distinct(), ["folder", "file_name"], "left_anti").collect()
    _create_empty(spark, ["/".join(filter(None, (files, *row))) for row in empty])
