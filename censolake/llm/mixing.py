"""Mixing document sources to target weights by weighted sampling without replacement.

Each document gets an exponential key scaled by its quality weight (Efraimidis-Spirakis), so good documents
tend to come first.  A source repeats as a whole while its target allows (complete epochs); the rest of the
target is filled in key order up to the last word.  Everything is DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from censolake.functions.joins import dimension
from censolake.llm.common import stored

WEIGHTS = (1, 2, 3)
MOST_EPOCHS = 3
# Documents that are put in exact order together; all other documents only need a histogram.
ORDERED_TOGETHER = 20_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Between 0.1 and 1: falls with the share of characters that are neither letters nor white space."""
    signs = F.length(F.regexp_replace(text, r"[\p{L}\p{M}\s]+", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 3 * signs / F.nullif(F.length(text), F.lit(0))), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Adds ``target`` to rows (source, source_size): words to take from each source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share the total size.  A target stops at
    ``most_epochs`` times its source; what is cut goes to the others by weight.  In order of size per weight, the
    stopped sources come first, so the common level of the rest is found in one pass over the sources.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(everything) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("w", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int")))
    by_room = Window.orderBy(F.col("source_size") / F.col("w"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - most_epochs * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("w").over(after)
    open_level = F.when(level <= most_epochs * F.col("source_size") / F.col("w"), F.struct(F.row_number().over(by_room), level))
    levels = weighed.withColumn("open", open_level)
    return (levels.withColumn("level", F.min("open").over(Window.partitionBy())["col2"])
            .select("source", "source_size",
                    F.least(most_epochs * F.col("source_size"), F.col("level") * F.col("w")).cast("double").alias("target")))


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, most_epochs: int = MOST_EPOCHS, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                ordered_together: int = ORDERED_TOGETHER, carry: Sequence[str] = ()) -> DataFrame:
    """doc_id, source, size, source_size, target and taken (words of the document in the mix), one row per input row.

    Null and wordless texts have size 0 and are never taken; a null source is a source of its own.  Reruns agree,
    since keys come from a hash of the id.  Repeated rows are separate documents with equal keys.  Columns named in
    ``carry`` come back inside ``carried``; others are ignored.
    """
    uniform = (F.pmod(F.xxhash64(F.col(id_col).cast("long"), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = -F.log(uniform) / quality_weight(F.col(text_col))
    carried = [F.struct(*(F.col(c) for c in carry)).alias("carried")] if carry else []
    sized = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                               word_count(F.col(text_col)).alias("size"), key.alias("key"), *carried), "sized_documents")
    bins = max(1, math.ceil(sized.count() / ordered_together))
    bin_of = F.floor(bins * F.col("key") / (1 + F.col("key")))
    sized = sized.withColumn("bin", bin_of)
    histogram = stored(sized.groupBy("source", "bin").agg(F.sum("size").alias("words")), "source_histogram")
    targets = source_targets(histogram.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_epochs)
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    plan = targets.withColumn("epochs", epochs).withColumn(
        "rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))

    # The bin in which the rest of a source's target runs out; earlier bins are taken whole, later ones not at all.
    running = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    edges = (histogram.withColumn("ahead", F.coalesce(F.sum("words").over(running), F.lit(0)))
             .withColumnRenamed("source", "s").join(plan.select(F.col("source").alias("p"), "rest"), F.expr("s <=> p"))
             .filter("ahead <= rest").groupBy("p").agg(F.max(F.struct("bin", "ahead")).alias("edge")))
    plan = stored(plan.join(edges, F.expr("source <=> p"), "left").select(
        F.col("source").alias("p"), "source_size", "target", "epochs", "rest", "edge"), "source_plan")
    planned = sized.join(dimension(plan), F.expr("source <=> p"))
    at_edge = F.col("bin") == F.col("edge.bin")
    in_order = Window.partitionBy("source", "bin").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("edge.ahead") + F.coalesce(F.sum("size").over(in_order), F.lit(0))
    part = F.greatest(F.lit(0), F.least("size", F.col("rest") - ahead))
    whole = F.when(F.col("bin") < F.col("edge.bin"), F.col("size")).otherwise(0)
    out = planned.filter(at_edge).withColumn("part", part).unionByName(planned.filter(~at_edge).withColumn("part", whole))
    return out.select("doc_id", "source", "size", "source_size", "target",
                      (F.col("epochs") * F.col("size") + F.col("part")).cast("long").alias("taken"), *(["carried"] if carry else []))
