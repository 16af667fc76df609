"""What loading newly staged tables would change in a loaded dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from censolake.functions.joins import dimension
from censolake.functions.partitions import materialize, spread
from censolake.functions.payload import comparable_payload
from censolake.functions.ranking import rank_within
from censolake.sources.staging import EDGES, kept_lines, staged_tables

CHANGED = ["table_name", "content", "change"]


def _unpaired(rows: DataFrame) -> DataFrame:
    """The rows beyond those that pair off with rows of the other kind; the lowest folders and numbers pair first.

    Only contents that both kinds hold, in different numbers, need an order.
    """
    mine, other = F.when(F.col("change") == "removed", F.col("records")).otherwise(F.col("lines")), F.least("records", "lines")
    counts = rows.groupBy("table_name", "content").agg(F.count_if(F.col("change") == "removed").alias("records"),
                                                       F.count_if(F.col("change") == "added").alias("lines")).filter("records != lines")
    left = materialize(rows.join(counts, ["table_name", "content"]).withColumn("paired", other).filter(mine > other)
                       .drop("records", "lines"), "unpaired_contents")
    some = left.filter("paired > 0")
    before = Window.partitionBy(*CHANGED).orderBy("folder").rowsBetween(Window.unboundedPreceding, -1)
    offsets = some.groupBy(*CHANGED, "folder").agg(F.count("*").alias("n")).select(
        *CHANGED, "folder", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = rank_within(some, [*CHANGED, "folder"], "number", "place").join(offsets, [*CHANGED, "folder"])
    return left.filter("paired = 0").unionByName(ranked.filter("before + place > paired").drop("before", "place"))


def preview_refresh(catalog: DataFrame, records: DataFrame, staging_lines: DataFrame) -> DataFrame:
    """Records that a refresh would remove (``removed``) and staged lines that it would add (``added``), for tables already loaded.

    Within a table, a record and a line with equal payloads cancel out, one for one.  Payloads are equal as parsed JSON: the order
    of members counts, the spelling of numbers does not.  Equal table names in several folders, and repeated loads, count
    together.  A staged table without usable lines removes all its records.
    """
    loaded = materialize(catalog.join(dimension(staged_tables(staging_lines).select("table_name").distinct()), "table_name", "left_semi")
                         .select("source_id", "table_name"), "staged_sources")
    stored = spread(records.join(dimension(loaded), "source_id")).select(
        "table_name", F.lit("removed").alias("change"), F.lit("").alias("folder"), F.col("id").alias("number"), "payload",
        F.sha2(comparable_payload("payload"), 256).alias("content"))
    staged = kept_lines(staging_lines).join(dimension(loaded.select("table_name").distinct()), "table_name", "left_semi").select(
        "table_name", F.lit("added").alias("change"), "folder", F.col("line_no").alias("number"), F.col("line").alias("payload"),
        F.sha2(comparable_payload(F.regexp_replace("line", EDGES, "")), 256).alias("content"))
    removed = F.col("change") == "removed"
    return _unpaired(materialize(stored.unionByName(staged), "compared_payloads")).select(
        "table_name", "change", F.when(removed, F.col("number")).alias("id"), F.when(~removed, F.col("folder")).alias("folder"),
        F.when(~removed, F.col("number")).alias("line_no"), "payload")
