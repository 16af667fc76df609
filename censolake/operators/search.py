"""Full-text search: searchable text, a positional index, prefix and phrase hits, BM25.

The index holds one row per (term, record, column) with the term's sorted
positions; it is never a list per term, so terms present in nearly every
record (census codes, field names) do not make hot rows.  Searches filter
postings by term (pushed into the Parquet scan when the index is stored
sorted by term), explode positions and group by record, a key that spreads
evenly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from censolake.functions.partitions import materialize, pieces, spread
from censolake.functions.payload import shown_members
from censolake.functions.text import like_contains, token_count, tokens_py, tokens_together
from censolake.operators.views import joined_records

INDEXED_COLUMNS = ("text", "census", "module", "state")
MAX_QUERY = 200  # characters
FILE_RECORDS = 100_000  # whose postings a task sorts in memory
HELD_PLACES = 2_000_000  # tokens that it sorts at a time; long records make several sorted runs in a file
BATCH_POSTINGS = 50_000

POSTINGS_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("col", T.StringType()), T.StructField("positions", T.ArrayType(T.IntegerType())),
    T.StructField("leads", T.BooleanType()),
])


def build_search_text(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Each joined record flattened to ``census | module | name: value | ...``.

    Members with null values or names starting with ``_`` are left out;
    values print as Python prints them.  An invalid or non-object payload acts
    as an empty object.
    """
    j = joined_records(catalog, spread(records)).select(
        "id", F.coalesce("census", F.lit("")).alias("census"),
        F.coalesce("module", F.lit("")).alias("module"),
        F.coalesce("state", F.lit("")).alias("state"), shown_members("payload").alias("members"))
    text = F.concat("census", F.lit(" | "), "module", "members")
    return j.select("id", "census", "module", "state", text.alias("text"))


def _batch_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The postings of records, given as id and the indexed columns.

    Places are ordered by record, term and column; each posting is then one run.
    """
    for batch in (piece for batch in batches for piece in pieces(batch)):
        columns, sizes = zip(*(tokens_together(batch.column(c)) for c in INDEXED_COLUMNS))
        record = np.concatenate([np.repeat(np.arange(len(n)), n) for n in sizes])
        if not record.size:
            continue
        position = np.concatenate([np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) for n in sizes]).astype(np.int32)
        column = np.repeat(np.arange(len(columns)), [n.sum() for n in sizes])
        terms = pa.concat_arrays(columns).dictionary_encode()
        held = record * len(terms.dictionary) + terms.indices.to_numpy()  # one number per record and term
        order = np.argsort(held * len(columns) + column, kind="stable")
        held, column = held[order], column[order]
        changes = np.diff(held, prepend=-1) != 0
        starts = np.flatnonzero(changes | (np.diff(column, prepend=-1) != 0))
        first = pa.array(order[starts])
        yield pa.RecordBatch.from_arrays([
            terms.dictionary.take(terms.indices.take(first)), batch.column("id").take(pa.array(record[order[starts]])),
            pa.array(INDEXED_COLUMNS).take(pa.array(column[starts])),
            pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)), pa.int32()), pa.array(position[order])),
            pa.array(changes[starts])], names=POSTINGS_SCHEMA.names)


def _by_term(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The postings of ``held`` sorted by term; those of one term keep their order."""
    postings = pa.Table.from_batches(held).combine_chunks()
    terms = postings["term"].combine_chunks().dictionary_encode()
    rank = np.empty(len(terms.dictionary), np.int32)
    rank[pc.array_sort_indices(terms.dictionary).to_numpy()] = np.arange(len(rank))
    order = np.argsort(rank[terms.indices.to_numpy()], kind="stable")
    for at in range(0, len(order), BATCH_POSTINGS):
        yield from postings.take(pa.array(order[at:at + BATCH_POSTINGS])).combine_chunks().to_batches()


def _sorted_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """As :func:`_batch_postings`, sorted by term.  Beyond ``HELD_PLACES`` tokens, the next ones are sorted apart."""
    held, places = [], 0
    for postings in _batch_postings(batches):
        held.append(postings)
        places += len(postings.column("positions").values)
        if places > HELD_PLACES:
            yield from _by_term(held)
            held, places = [], 0
    if held:
        yield from _by_term(held)


def build_text_index(docs: DataFrame, by_term: bool = False) -> tuple[DataFrame, DataFrame]:
    """(postings, doc_lengths) over the text, census, module and state columns.

    Tokens are folded runs of letters and digits.  Each record's postings are
    made from its own row, without a shuffle.  ``leads`` marks one posting per
    term and record, so that counting records needs no distinct ids.
    ``by_term`` sorts the postings of each partition by term.
    """
    rows = docs.select("id", *INDEXED_COLUMNS)
    postings = rows.mapInArrow(_sorted_postings if by_term else _batch_postings, POSTINGS_SCHEMA)
    if not docs.groupBy("id").count().filter("count > 1").isEmpty():  # rows with one id are one record
        postings = (postings.groupBy("term", "id", "col").agg(F.array_sort(F.flatten(F.collect_list("positions"))).alias("positions"))
                    .withColumn("leads", F.row_number().over(Window.partitionBy("term", "id").orderBy("col")) == 1))
        postings = postings.sortWithinPartitions("term", "id", "col") if by_term else postings
    return postings, record_lengths(docs)


def record_lengths(docs: DataFrame) -> DataFrame:
    """id and the number of tokens of each record."""
    return docs.select("id", token_count(F.concat_ws(" ", *INDEXED_COLUMNS)).alias("n_tokens"))


def write_text_index(catalog: DataFrame, records: DataFrame, index_dir: str) -> None:
    """Store search text, postings and lengths of a dataset for any number of searches, replacing an earlier index.

    Each file holds the postings of up to ``FILE_RECORDS`` records or so in runs sorted by term, so a term filter skips most of its pages
    and the postings, many times the text, are never shuffled.
    """
    spark = records.sparkSession
    build_search_text(catalog, records).write.mode("overwrite").parquet(f"{index_dir}/search_text")
    docs = spark.read.parquet(f"{index_dir}/search_text")
    files = max(spark.sparkContext.defaultParallelism, -(-docs.count() // FILE_RECORDS))
    postings, _ = build_text_index(docs.repartition(files).sortWithinPartitions("id"), by_term=True)
    postings.write.mode("overwrite").parquet(f"{index_dir}/postings")
    record_lengths(docs).write.mode("overwrite").parquet(f"{index_dir}/doc_lengths")


def read_text_index(spark: SparkSession, index_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(postings, lengths, search text) of a stored index."""
    return (spark.read.schema(POSTINGS_SCHEMA).parquet(f"{index_dir}/postings"),
            spark.read.parquet(f"{index_dir}/doc_lengths"), spark.read.parquet(f"{index_dir}/search_text"))


def unstored_index(catalog: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(postings, lengths, search text) for one search over a dataset without a stored index.

    Only the search text is written, as several steps read it.  The postings stay a plan, so that Spark
    filters terms before it shuffles them.
    """
    docs = materialize(build_search_text(catalog, records), "search_text")
    postings, lengths = build_text_index(docs)
    return postings, lengths, docs


# --- queries -------------------------------------------------------------------------------

def query_terms(q: str) -> tuple[list[str], bool]:
    """Tokens of a user query and whether the last one is a prefix.

    Double quotes become spaces and the query is trimmed; a query with an
    inner space is an exact phrase, otherwise its tokens form a phrase whose
    last token is a prefix.
    """
    cleaned = q.replace('"', " ").strip()
    return tokens_py(cleaned), " " not in cleaned


def phrase_hits(postings: DataFrame, terms: list[str], last_is_prefix: bool) -> DataFrame:
    """(id, hits): starting positions where ``terms`` occur adjacently in one column."""
    if not terms:
        return postings.sparkSession.createDataFrame([], "id bigint, hits bigint")
    k = len(terms)
    conds = []
    for j, t in enumerate(terms):
        hit = F.col("term").startswith(t) if (last_is_prefix and j == k - 1) else (F.col("term") == t)
        conds.append(F.when(hit, F.lit(j)))
    any_hit = F.col("term").isin(*set(terms[:-1] if last_is_prefix else terms))
    if last_is_prefix:
        any_hit = any_hit | F.col("term").startswith(terms[-1])
    slots = (postings.filter(any_hit)
             .select("id", "col", "positions", F.explode(F.array_compact(F.array(*conds))).alias("j"))
             .select("id", "col", "j", F.explode("positions").alias("pos"))
             .select("id", "col", (F.col("pos") - F.col("j")).alias("start")))
    if k == 1:
        return slots.groupBy("id").agg(F.count(F.lit(1)).alias("hits"))
    starts = slots.groupBy("id", "col", "start").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == k)
    return starts.groupBy("id").agg(F.count(F.lit(1)).alias("hits"))


def search_prefix(postings: DataFrame, q: str) -> DataFrame:
    """Records holding a token that starts with the one word ``q``, with hit counts."""
    terms, _ = query_terms(q)
    return phrase_hits(postings, terms, True)


def search_phrase(postings: DataFrame, q: str) -> DataFrame:
    """Records where the words of ``q`` occur adjacently and in order within one column."""
    terms, _ = query_terms(q)
    return phrase_hits(postings, terms, False)


def bm25(hits: Column, n_tokens: Column, matches: Column, n_docs: Column, mean_tokens: Column) -> Column:
    """Rank of a record with ``hits`` hits among ``matches`` of ``n_docs`` records, lower being better."""
    idf_raw = F.log((n_docs - matches + F.lit(0.5)) / (matches + F.lit(0.5)))
    idf = F.when(idf_raw > 0, idf_raw).otherwise(F.lit(1e-6))
    f = hits.cast("double")
    return -idf * f * F.lit(2.2) / (f + F.lit(1.2) * (F.lit(0.25) + F.lit(0.75) * n_tokens / mean_tokens))


def scored_matches(postings: DataFrame, lengths: DataFrame, docs: DataFrame, q: str) -> DataFrame:
    """Every match of ``q`` with its BM25 rank and its census, module and state.

    N, the mean length and n are taken over all indexed records before any
    filter, as scalar subqueries.  The searchable text is not carried here:
    pages join it for their own rows only.  The hits, one row per match, are
    stored because the ranks, their count and the page's total all need them.
    """
    if not 1 <= len(q) <= MAX_QUERY:
        raise ValueError(f"q must have 1 to {MAX_QUERY} characters")
    terms, prefix = query_terms(q)
    hits = materialize(phrase_hits(postings, terms, prefix), "search_hits")
    n_docs = lengths.select(F.count(F.lit(1))).scalar()
    avg_len = lengths.select(F.avg("n_tokens")).scalar()
    n_hit = hits.select(F.count(F.lit(1))).scalar()
    rank = bm25(F.col("hits"), F.col("n_tokens"), n_hit, n_docs, avg_len)
    return (hits.join(lengths, "id").join(docs.select("id", "census", "module", "state"), "id")
            .select("id", rank.alias("rank"), "census", "module", "state"))


def filter_matches(matches: DataFrame, census=None, module=None, state=None) -> DataFrame:
    if census:
        matches = matches.filter(F.col("census") == str(census).upper())
    if module:
        matches = matches.filter(F.col("module") == module)
    if state:
        matches = matches.filter(like_contains(F.col("state"), state))
    return matches


def search_records(postings: DataFrame, lengths: DataFrame, docs: DataFrame, q: str, census=None,
                   module=None, state=None, page: int = 1, page_size: int = 20) -> DataFrame:
    """One page of BM25-ranked matches (rank ascending, then id) with the filtered total."""
    if page < 1 or not 1 <= page_size <= 100:
        raise ValueError("page must be 1 or more and page_size 1 to 100")
    matches = filter_matches(scored_matches(postings, lengths, docs, q), census, module, state)
    skip = (page - 1) * page_size
    page_df = (matches.orderBy("rank", "id").limit(skip + page_size).offset(skip)
               .join(docs.select("id", "text"), "id").orderBy("rank", "id"))
    return page_df.select("id", "rank", "census", "module", "state", "text",
                          matches.select(F.count(F.lit(1))).scalar().alias("total"))


def search_facets(postings: DataFrame, lengths: DataFrame, docs: DataFrame, q: str, census=None,
                  module=None, state=None) -> DataFrame:
    """Matches of a search counted per census and module, with the best rank of each."""
    matches = filter_matches(scored_matches(postings, lengths, docs, q), census, module, state)
    return matches.groupBy("census", "module").agg(F.count(F.lit(1)).alias("matches"),
                                                  F.min("rank").alias("best_rank"))


def search_count(postings: DataFrame, lengths: DataFrame, docs: DataFrame, q: str, census=None,
                 module=None, state=None) -> DataFrame:
    matches = filter_matches(scored_matches(postings, lengths, docs, q), census, module, state)
    return matches.agg(F.count(F.lit(1)).alias("total"))


def term_document_frequency(postings: DataFrame) -> DataFrame:
    """Per term: records holding it, total occurrences, and the columns it occurs in."""
    held = [F.when(F.bool_or(F.col("col") == c), F.lit(c)) for c in sorted(INDEXED_COLUMNS)]
    return postings.groupBy("term").agg(
        F.count_if(F.col("leads") & F.col("id").isNotNull()).alias("records"),
        F.sum(F.size("positions")).cast("long").alias("occurrences"),
        F.array_compact(F.array(*held)).alias("columns"))
