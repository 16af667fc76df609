"""Answering many searches with one plan over a stored index.

Queries are rows.  Their tokens are matched with the index's vocabulary, the matching terms with the postings, and phrases,
scores and first pages are grouped by query, so a thousand queries read the index as often as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from censolake.functions.joins import dimension
from censolake.functions.partitions import materialize
from censolake.functions.text import tokens
from censolake.operators.search import INDEXED_COLUMNS, MAX_QUERY, bm25

# What Python's strip() removes, so that a query here means what it means to search_records.
EDGES = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

TOGETHER, COUNT_BITS = 6, 10  # queries counted in one long, and the bits of each, which hold more than a query's tokens


def query_slots(queries: DataFrame) -> DataFrame:
    """q, size (its tokens), slot (from 0), token and prefix (whether longer terms match too) of every distinct query.

    ``query`` numbers the queries of one size from 0, so that large steps need not carry their text.
    """
    cleaned = F.regexp_replace(F.replace("q", F.lit('"'), F.lit(" ")), EDGES, "")
    words = (queries.select("q").distinct().select("q", tokens(cleaned).alias("words"), cleaned.contains(" ").alias("exact"))
             .withColumn("size", F.size("words"))
             .withColumn("query", F.row_number().over(Window.partitionBy("size").orderBy("q")) - 1))
    return (words.select("q", "query", "exact", "size", F.posexplode("words").alias("slot", "token"))
            .select("q", "query", "size", "slot", "token", (~F.col("exact") & (F.col("slot") == F.col("size") - 1)).alias("prefix")))


def matching_terms(postings: DataFrame, slots: DataFrame) -> DataFrame:
    """size, query, slot and term for every indexed term that a query's token matches.

    Prefixes are matched by equality: each term is cut to the lengths that prefix tokens have.
    """
    terms = postings.select("term").distinct()
    lengths = slots.filter("prefix").agg(F.array_sort(F.collect_set(F.length("token"))).alias("lengths"))
    cut = (terms.join(F.broadcast(lengths)).select("term", F.explode("lengths").alias("n"))  # one row of lengths
           .filter(F.length("term") >= F.col("n")).select("term", F.left("term", F.col("n")).alias("token")))
    same = terms.select("term", F.col("term").alias("token"))
    wanted = dimension(slots)
    return (same.join(wanted.filter("not prefix"), "token").unionByName(cut.join(wanted.filter("prefix"), "token"))
            .select("size", "query", "slot", "term"))


def _block() -> tuple[Column, Column]:
    """The queries that ``query`` is counted with, and where its bits begin."""
    return F.floor(F.col("query") / TOGETHER).alias("block"), (F.col("query") % TOGETHER * COUNT_BITS).alias("shift")


def terms_together(terms: DataFrame) -> DataFrame:
    """size, block, slot, term and found: one in the bits of each query of the block that has the term in this slot."""
    return (terms.select("size", "slot", "term", *_block()).groupBy("size", "block", "slot", "term")
            .agg(F.sum(F.expr("shiftleft(1L, shift)")).alias("found")))


def phrase_starts(postings: DataFrame, terms: DataFrame, phrases: DataFrame) -> DataFrame:
    """size, query and id once for every place where the tokens of a query stand next to each other in one column.

    Queries of one size are counted ``TOGETHER`` at a time, each in its own bits of one sum, as a frequent term would
    otherwise give a row for each of its places and queries.
    """
    together = materialize(terms_together(terms), "query_blocks")
    column = F.array_position(F.array(*map(F.lit, INDEXED_COLUMNS)), F.col("col")).alias("column")
    places = postings.join(dimension(together), "term").select("size", "block", "id", column, "slot", "found", F.explode("positions").alias("position"))
    starts = (places.groupBy("size", "block", "id", "column", (F.col("position") - F.col("slot")).alias("start"))
              .agg(F.sum("found").alias("found"), F.count("*").alias("n")).filter("n >= size"))
    asked = dimension(phrases.select("size", "query", *_block()))
    return (starts.join(asked, ["size", "block"]).filter(f"(shiftright(found, shift) & {(1 << COUNT_BITS) - 1}) = size")
            .select("size", "query", "id"))


def query_hits(postings: DataFrame, queries: DataFrame) -> DataFrame:
    """q, id and hits: how often each record holds the query's tokens next to each other in one column."""
    slots = materialize(query_slots(queries), "query_slots")
    terms, phrases = materialize(matching_terms(postings, slots), "query_terms"), slots.select("q", "size", "query").distinct()
    single = postings.join(dimension(terms.filter("size = 1")), "term").select("size", "query", "id", F.size("positions").cast("long").alias("n"))
    starts = phrase_starts(postings, terms.filter("size > 1"), phrases).withColumn("n", F.lit(1).cast("long"))
    hits = single.unionByName(starts).groupBy("size", "query", "id").agg(F.sum("n").alias("hits"))
    return hits.join(dimension(phrases), ["size", "query"]).select("q", "id", "hits")


def search_many(postings: DataFrame, lengths: DataFrame, docs: DataFrame, queries: DataFrame, page_size: int = 20) -> DataFrame:
    """First page of every query: q, position, id, rank, census, module, text and total.

    ``queries`` has a column q with 1 to 200 characters; repeated ones are answered once.  Each gets the rows that
    ``search_records`` gives it alone, and none without tokens or hits.
    """
    if not 1 <= page_size <= 100:
        raise ValueError("page_size must be 1 to 100")
    if queries.filter(F.coalesce(~F.length("q").between(1, MAX_QUERY), F.lit(True))).limit(1).count():
        raise ValueError(f"every query must have 1 to {MAX_QUERY} characters")
    hits = materialize(query_hits(postings, queries), "query_hits")
    totals = hits.groupBy("q").agg(F.count("*").alias("total"))
    rank = bm25(F.col("hits"), F.col("n_tokens"), F.col("total"), lengths.select(F.count(F.lit(1))).scalar(),
                lengths.select(F.avg("n_tokens")).scalar())
    first = Window.partitionBy("q").orderBy("rank", "id")
    page = materialize(hits.join(lengths, "id").join(dimension(totals), "q").select("q", "id", rank.alias("rank"), "total")
                       .withColumn("position", F.row_number().over(first)).filter(F.col("position") <= page_size), "query_pages")
    return (docs.select("id", "census", "module", "text").join(dimension(page), "id")
            .select("q", "position", "id", "rank", "census", "module", "text", "total"))
