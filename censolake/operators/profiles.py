"""Profiles of the values that the fields of loaded records hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from censolake.functions.partitions import materialize, spread
from censolake.functions.payload import parsed, python_text


def field_values(records: DataFrame) -> DataFrame:
    """source_id, name, kind and value of every payload member; a repeated name keeps its last value."""
    p = (spread(records.select("source_id", "payload")).select("source_id", parsed("payload").alias("p"))
         .filter(F.col("p.kind") == "object"))
    later = F.reverse(F.transform("p.members", lambda m: m["name"]))
    return (p.select("source_id", later.alias("later"), F.posexplode("p.members").alias("pos", "m"))
            .filter(F.size("later") - F.array_position("later", F.col("m.name")) == F.col("pos"))
            .select("source_id", "m.name", "m.kind", python_text(F.col("m")).alias("value")))


def field_value_profile(records: DataFrame, top: int | None = None) -> DataFrame:
    """Records per source, field and value, ranked from the most frequent value, to spot codes for missing data.

    Ties rank by kind, then value.  A field of a large source can hold a distinct value in every record,
    so ranks come from a range partitioning: each task numbers its own stretch of a field, and the
    stretches before it give the offset.  ``top`` keeps the first ranks of each field.
    """
    field, order = ["source_id", "name"], [F.desc("records"), "kind", "value"]
    counted = field_values(records).groupBy(*field, "kind", "value").agg(F.count(F.lit(1)).alias("records"))
    placed = materialize(counted.repartitionByRange(*field, *order).withColumn("part", F.spark_partition_id()), "field_values")
    earlier = Window.partitionBy(*field).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(*field, "part").agg(F.count(F.lit(1)).alias("n")).select(
        F.struct(*field, "part").alias("stretch"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("stretch").orderBy(*order)
    ranked = (placed.withColumn("stretch", F.struct(*field, "part")).join(offsets, "stretch")
              .withColumn("rank", (F.col("before") + F.row_number().over(within)).cast("long")))
    kept = ranked if top is None else ranked.filter(F.col("rank") <= top)
    return kept.select(*field, "rank", "kind", "value", "records")
