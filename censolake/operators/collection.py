"""The collection of downloads against what was published: missing files, and tables published again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from censolake.functions.joins import dimension
from censolake.functions.partitions import materialize
from censolake.operators.names import BASE_FOLDER, CONFORMING, first_pass
from censolake.sources.archives import opens_as_archive


def name_targets(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """spelling (lower-case name), target (the canonical name it stands for) and kind, of archives and workbooks."""
    spelt = names.select(F.lower("name").alias("name")).filter("name is not null").distinct()
    renamed, _ = first_pass(spelt.select(F.concat(F.lit(BASE_FOLDER), "name").alias("path"), "name"), aliases)
    found = spelt.filter(F.col("name").rlike(CONFORMING)).select("name", F.col("name").alias("target")).unionByName(renamed.select("name", "target"))
    kind = F.when(F.col("target").endswith(".dbf.zip"), "archive").when(F.col("target").endswith(".xlsx"), "workbook")
    return found.select(F.col("name").alias("spelling"), "target", kind.alias("kind")).filter("kind is not null")


def missing_downloads(listed: DataFrame, files: DataFrame, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(published archives and workbooks that no intact file has, published names that stand for neither).

    ``listed`` has a row (name, listed_at) per publication.  Names that lead to one canonical name are one target.  A target is
    ``damaged`` if files have it but none of them opens, and ``absent`` if there is none.
    """
    targets = materialize(name_targets(listed.select("name").union(files.select("name")), aliases), "name_targets")
    spelling = F.lower("name").alias("spelling")
    held = (files.select(spelling, opens_as_archive("content").alias("intact")).join(dimension(targets), "spelling")
            .groupBy("target").agg(F.bool_or("intact").alias("intact")))
    published = listed.select("name", "listed_at", spelling).join(dimension(targets), "spelling", "left")
    missing = (published.filter("target is not null").groupBy("target", "kind")
               .agg(F.count_distinct("name").alias("names"), F.count("*").alias("listings"),
                    F.min("listed_at").alias("first_listed"), F.max("listed_at").alias("last_listed"))
               .join(held, "target", "left").filter("intact is null or not intact"))
    status = F.when(F.col("intact").isNull(), "absent").otherwise("damaged")
    unknown = published.filter("target is null").groupBy("name").agg(F.count("*").alias("listings"))
    return missing.select("target", "kind", status.alias("status"), "names", "listings", "first_listed", "last_listed"), unknown


def republished_tables(rows: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Pairs of tables from different archives that share at least ``min_share`` of the smaller one's distinct records.

    ``rows`` holds path, member and the ordered ``fields`` of each record.  Records are equal if names, without case, and the
    values' text are the same in the same order.  The smaller table of such a pair must share one of its rarest records, so only
    those look for partners; the tables found are then compared in full.
    """
    record = F.transform("fields", lambda f: F.struct(F.lower(f["name"]).alias("n"), f["text"].alias("t")))
    held = materialize(rows.select("path", "member", F.md5(F.to_json(record)).alias("record")).distinct(), "table_records")
    tables = materialize(held.groupBy("path", "member").agg(F.count("*").alias("n"))
                         .withColumn("table", F.row_number().over(Window.orderBy("path", "member"))), "record_tables")
    holders = held.groupBy("record").agg(F.count("*").alias("holders"))
    placed = materialize(held.join(dimension(tables), ["path", "member"]).join(holders, "record").select("table", "path", "n", "record", "holders"),
                         "placed_records")

    # A table that shares s of its n records shares one of any n - s + 1.
    upward = Window.partitionBy("table").orderBy("holders")
    rarest = (placed.groupBy("table", "n", "holders").agg(F.count("*").alias("here"))
              .withColumn("before", F.sum("here").over(upward) - F.col("here"))
              .filter(F.col("before") <= F.col("n") - F.ceil(F.col("n") * min_share - 1e-9)).groupBy("table").agg(F.max("holders").alias("most")))
    seeking = placed.join(dimension(rarest), "table").filter("holders > 1 and holders <= most")
    shared = placed.filter("holders > 1")
    met = (seeking.alias("a").join(shared.alias("b"), "record").filter("a.path != b.path and a.n <= b.n")
           .select(F.least("a.table", "b.table").alias("a"), F.greatest("a.table", "b.table").alias("b")).distinct())
    met = materialize(met, "table_pairs")
    common = (met.join(shared.select(F.col("table").alias("a"), "record"), "a")
              .join(shared.select(F.col("table").alias("b"), "record"), ["b", "record"]).groupBy("a", "b").agg(F.count("*").alias("shared")))
    side = lambda x: dimension(tables.select(F.col("table").alias(x), *(F.col(c).alias(f"{name}_{x}") for c, name in
                                                                         (("path", "path"), ("member", "member"), ("n", "records")))))
    return (common.join(side("a"), "a").join(side("b"), "b").withColumn("share", F.col("shared") / F.least("records_a", "records_b"))
            .filter(F.col("share") >= min_share)
            .select("path_a", "member_a", "path_b", "member_b", "records_a", "records_b", "shared", "share"))
