"""Grouping documents whose sets of word shingles overlap by a given Jaccard similarity.

A document's sketch is the smallest values of one hash over its shingles.
Two similar documents share many of them, so each document only enters the
inverted lists of its rarest shared values.  The sketch of the union estimates
the similarity of a candidate pair, and the full sets confirm it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censolake.functions.joins import dimension
from censolake.llm.common import arrow_map, documents, lists, signed, stored
from censolake.llm.components import connected_components
from censolake.llm.words import FOLD_ASCII, SPACED, column_words, mix, sequence_hashes

SHINGLE = 5
SIMILARITY_PERCENT = 80
SKETCH = 40
# Similar documents share at least this part of their sketches; at 80 % similarity
# a pair misses it with a probability of 6e-9.
LEAST_SHARED = 0.4


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes per row; a row with fewer words has its whole sequence as one."""
    words, rows = column_words(column, SPACED, FOLD_ASCII)
    counts = np.diff(rows)
    full = sequence_hashes(words, size)
    short = {n: sequence_hashes(words, n, salt=n) for n in range(1, size)}
    out = []
    for first, n in zip(rows[:-1], counts):
        if n >= size:
            out.append(np.unique(full[first:first + n - size + 1]))
        else:
            out.append(short[n][first:first + 1] if n else full[:0])
    return out


def sketches(docs: DataFrame, size: int, keep: int = SKETCH) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the whole set, and the ``keep`` smallest hashes."""
    def sketch(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch.column("text"), size)
        bottom = [s[:keep] for s in sets]
        ends = np.cumsum([0] + [len(b) for b in bottom])
        return {"doc_id": batch.column("doc_id"), "n_shingles": [len(s) for s in sets],
                "key": signed(np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64)),
                "key2": signed(np.array([mix(s + np.uint64(1)).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)),
                "sketch": lists(signed(np.concatenate(bottom)), ends)}

    return arrow_map(docs, sketch, "doc_id long, n_shingles long, key long, key2 long, sketch array<long>")


def inverted_lists(classes: DataFrame, percent: int) -> DataFrame:
    """Rows (value, band, doc_id): the lists in which a document can meet every similar one.

    Of ``s`` sketch values at least ``t`` are shared with a similar document, so one of them is among
    the document's ``s - t + 1`` rarest.  Similar sets have similar sizes: each document stands in
    the lists of its own size band and of the next.
    """
    values = classes.select("doc_id", "n_shingles", F.size("sketch").alias("s"), F.explode("sketch").alias("value"))
    shared = stored(values.groupBy("value").count().filter("count > 1"), "shared_values")
    rare = (values.join(shared, "value").groupBy("doc_id", "n_shingles", "s")
            .agg(F.array_sort(F.collect_list(F.struct("count", "value"))).alias("found")))
    emitted = F.size("found") - F.ceil(F.col("s") * LEAST_SHARED) + 1
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(100 / percent) + 1e-9)
    return (rare.withColumn("n", emitted.cast("int")).filter("n > 0")
            .select("doc_id", F.explode(F.array(band, band + 1)).alias("band"),
                    F.slice("found", 1, F.col("n")).alias("found"))
            .select("doc_id", "band", F.explode("found.value").alias("value")))


def exact_lists(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Inverted lists over whole shingle sets: documents meet only where their sizes and rare shingles allow a link.

    Sets of ``n`` and ``m`` shingles need an overlap of ``p / (100 + p) * (n + m)``.  So the shingle at place ``r``,
    rarest first, can only be the first one shared with sets of up to ``reach`` shingles.  A pair meets in the size
    band of its smaller set.  ``own`` counts the shingles that no other document has: few in the middle of a group.
    """
    def explode(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch.column("text"), size)
        n = np.array([len(s) for s in sets])
        return {"doc_id": np.repeat(batch.column("doc_id").to_numpy(), n), "n": np.repeat(n, n),
                "value": signed(np.concatenate(sets))}

    values = arrow_map(docs.select("doc_id", "text"), explode, "doc_id long, n long, value long")
    shared = stored(values.groupBy("value").count().filter("count > 1"), "shared_shingles")
    ordered = (values.join(shared, "value").groupBy("doc_id", "n")
               .agg(F.array_sort(F.collect_list(F.struct("count", "value"))).alias("found")))
    least = F.col("n") * percent / 100
    reach = (100 + percent) / percent * (F.size("found") - F.col("place")) - F.col("n")
    band = lambda n: F.floor(F.log(n) / math.log(1.03) + 1e-9)
    return (ordered.select("doc_id", "n", "found", F.posexplode("found").alias("place", "item"))
            .withColumn("reach", reach + 1e-9).filter(F.col("reach") >= least)
            .select("doc_id", "n", "reach", F.col("item.value").alias("value"), (F.col("n") - F.size("found")).alias("own"),
                    F.explode(F.sequence(band(least), band(F.least("reach", "n")))).alias("band")))


def apart(listed: DataFrame, parts: DataFrame) -> DataFrame:
    """The rows of lists that hold more than one component, with ``part``, the component."""
    named = stored(listed.join(parts.toDF("doc_id", "part"), "doc_id", "left")
                   .withColumn("part", F.coalesce("part", "doc_id")), "labelled_lists")
    split = stored(named.groupBy("value", "band").agg(F.min("part").alias("low"), F.max("part").alias("high"))
                   .filter("low < high").select("value", "band"), "open_lists")
    return named.join(split, ["value", "band"])


def similar_pairs(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    sketch = classes.select("doc_id", "sketch")
    union = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, SKETCH)
    both = F.size(F.array_intersect(F.array_intersect(union, F.col("sa")), F.col("sb")))
    likely = (pairs.join(sketch.toDF("a", "sa"), "a").join(sketch.toDF("b", "sb"), "b")
              .filter(both >= F.size(union) * LEAST_SHARED).select("a", "b"))
    likely = stored(likely, "likely_pairs")
    needed = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = stored(docs.join(dimension(needed), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "compared_texts")

    def confirm(batch: pa.RecordBatch) -> dict:
        a, b = (shingle_sets(batch.column(c), size) for c in ("ta", "tb"))
        common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)])
        union = np.array([len(x) + len(y) for x, y in zip(a, b)]) - common
        ok = pa.array(100 * common >= percent * union)
        return {c: batch.column(c).filter(ok) for c in ("a", "b")}

    both_texts = likely.join(texts.toDF("a", "ta"), "a").join(texts.toDF("b", "tb"), "b")
    return arrow_map(both_texts, confirm, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = SIMILARITY_PERCENT,
                    id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest id reachable over links) and kept, one row per input row.

    Words lie between ASCII white space and A-Z count as a-z.  Two documents are linked when
    ``100 * |intersection| >= percent * |union|``.  Null or wordless texts have no shingles and stand alone.
    Equal sets are one class from the start, so a large group of copies costs one row.  Within an
    inverted list all members are compared with the smallest.  Members that this leaves in different
    components are listed again by their whole sets and compared with the middle of each list, which leaves few
    pairs to compare directly.  Columns named in ``carry`` come back inside ``carried``; others are ignored.
    """
    docs = documents(docs, id_col, text_col, carry)
    sets = stored(sketches(docs, shingle), "sketches")
    docs = docs.select("doc_id", "text")
    identity = ["n_shingles", "key", "key2"]
    classes = stored(sets.filter("n_shingles > 0 and doc_id is not null").groupBy(*identity)
                     .agg(F.min("doc_id").alias("doc_id"), F.any_value("sketch").alias("sketch")), "shingle_classes")
    listed = stored(inverted_lists(classes, percent).select("value", "band", "doc_id"), "inverted_lists")
    hubs = stored(listed.groupBy("value", "band").agg(F.min("doc_id").alias("a"), F.count("*").alias("n"))
                  .filter("n > 1").drop("n"), "list_hubs")
    stars = stored(listed.join(hubs, ["value", "band"]).filter("doc_id > a")
                   .select("a", F.col("doc_id").alias("b")).distinct(), "hub_pairs")
    links = stored(similar_pairs(stars, classes, docs, shingle, percent), "links")
    parts = connected_components(links)

    undecided = apart(listed, parts).select("doc_id").distinct()
    texts = stored(docs.join(dimension(undecided), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "undecided_texts")
    listed = stored(exact_lists(texts, shingle, percent), "whole_set_lists")
    middles = stored(listed.groupBy("value", "band").agg(F.min(F.struct("own", "doc_id"))["doc_id"].alias("hub")), "list_middles")
    near = stored(listed.join(middles, ["value", "band"]).filter("doc_id != hub")
                  .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()
                  .join(stars, ["a", "b"], "left_anti"), "middle_pairs")
    links = stored(links.union(similar_pairs(near, classes, docs, shingle, percent)), "links")
    parts = connected_components(links)
    members = stored(apart(listed, parts), "open_members")
    side = lambda x: members.select("value", "band", *(F.col(c).alias(c + x) for c in ("doc_id", "part", "n", "reach")))
    rest = (side("_a").join(side("_b"), ["value", "band"])
            .filter("doc_id_a < doc_id_b and part_a != part_b and n_a <= reach_b and n_b <= reach_a")
            .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()
            .join(stars.union(near), ["a", "b"], "left_anti"))
    more = similar_pairs(rest, classes, docs, shingle, percent)
    parts = connected_components(links.union(more))
    labels = classes.join(parts.toDF("doc_id", "part"), "doc_id", "left").select(
        *identity, F.coalesce("part", "doc_id").alias("part"))
    return (sets.join(stored(labels, "class_components"), identity, "left")
            .select("doc_id", "n_shingles", F.coalesce("part", "doc_id").alias("component_id"), *(["carried"] if carry else []))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
