"""Search hits and BM25 ranks, checked by brute force and against SQLite FTS5."""

import sqlite3

import pytest
from pyspark.sql import functions as F

from censolake.operators import search
from censolake.plans import search_jobs
from censolake.sources.tables import catalog_and_records


def _docs(spark, rows):
    return spark.createDataFrame(rows, "id long, census string, module string, state string, text string")


# Made-up records for the tests.
SMALL = [
    (1, "CNGMD", "agua", "Jalisco", "CNGMD | agua | servicio: Agua potable | total: 3"),
    (2, "CNGF", "", "México", "CNGF |  | Agua | potable"),
    (3, "CNGE", "residuos", "", "CNGE | residuos | nota: agua  pota"),
    (4, "CNGE", "", "", ""),
]


def test_prefix_and_phrase_examples(spark):
    postings, _ = search.build_text_index(_docs(spark, SMALL))
    def hits(df):
        return sorted((r.id, r.hits) for r in df.collect())
    assert hits(search.search_prefix(postings, "pot")) == [(1, 1), (2, 1), (3, 1)]
    assert hits(search.search_prefix(postings, "POT")) == [(1, 1), (2, 1), (3, 1)]
    assert hits(search.search_prefix(postings, "potablex")) == []
    assert hits(search.search_phrase(postings, "agua potable")) == [(1, 1), (2, 1)]
    assert hits(search.search_phrase(postings, "agua pot")) == []
    assert hits(search.search_phrase(postings, "agua | potable")) == [(1, 1), (2, 1)]
    assert hits(search.search_prefix(postings, "agua_pot")) == [(1, 1), (2, 1), (3, 1)]


def test_lengths_count_records_without_tokens(spark):
    _, lengths = search.build_text_index(_docs(spark, SMALL))
    got = {r.id: r.n_tokens for r in lengths.collect()}
    assert got[4] == 1 and got[1] == 7 + 1 + 1 + 1


@pytest.mark.parametrize("q", ["agua", "agua potable", "mexi", "cngmd", "las animas", "valor"])
def test_bm25_matches_fts5(spark, sf0001, q):
    docs = search.build_search_text(*catalog_and_records(spark, sf0001)).collect()
    con = sqlite3.connect(":memory:")
    con.execute("CREATE VIRTUAL TABLE f USING fts5(text, census, module, state)")
    con.executemany("INSERT INTO f(rowid, text, census, module, state) VALUES (?, ?, ?, ?, ?)",
                    [(d.id, d.text, d.census, d.module, d.state) for d in docs])
    terms, prefix = search.query_terms(q)
    match = '"' + " ".join(terms) + '"' + ("*" if prefix else "")
    want = sorted((r, round(s, 6)) for r, s in con.execute("SELECT rowid, rank FROM f WHERE f MATCH ?", (match,)))
    ddf = spark.createDataFrame(docs)
    postings, lengths = search.build_text_index(ddf)
    got = sorted((r.id, round(r.rank, 6)) for r in search.scored_matches(postings, lengths, ddf, q).collect())
    page = search.search_records(postings, lengths, ddf, q, page_size=100).collect()
    assert [(r.id, round(r.rank, 6)) for r in page] == sorted(want, key=lambda x: (x[1], x[0]))[:100]
    assert all(r.text == next(d.text for d in docs if d.id == r.id) for r in page[:3])
    assert got == want


def test_search_records_pages_and_totals(spark, sf0001):
    catalog, records = catalog_and_records(spark, sf0001)
    docs = search.build_search_text(catalog, records)
    postings, lengths = search.build_text_index(docs)
    all_hits = search.scored_matches(postings, lengths, docs, "agua").orderBy("rank", "id").collect()
    page2 = search.search_records(postings, lengths, docs, "agua", page=2, page_size=5).collect()
    assert [r.id for r in page2] == [r.id for r in all_hits[5:10]]
    assert all(r.total == len(all_hits) for r in page2)
    facets = search.search_facets(postings, lengths, docs, "agua").agg(F.sum("matches")).first()[0]
    assert facets == len(all_hits)


def test_a_stored_index_answers_as_the_dataset_does(spark, sf0001, tmp_path):
    index = str(tmp_path)
    for _ in range(2):
        search_jobs.build_text_index(spark, sf0001, index_dir=index)
    for job in (search_jobs.search_prefix, search_jobs.search_phrase, search_jobs.search_records, search_jobs.search_facets):
        stored = sorted(map(str, job(spark, "no such folder", index_dir=index).collect()))
        assert stored == sorted(map(str, job(spark, sf0001).collect())) and stored


def test_terms_are_filtered_before_the_shuffle(spark, sf0001):
    plan = search_jobs.search_phrase(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    lowest = plan.rindex("Aggregate")
    assert "term" in plan[lowest:] and "Filter term" in plan[lowest:].replace("(", "")


def test_postings_and_term_counts_need_no_shuffle_of_postings(spark):
    postings, _ = search.build_text_index(_docs(spark, SMALL))
    assert "Exchange" not in postings._jdf.queryExecution().sparkPlan().toString()
    counts = search.term_document_frequency(postings)
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {tuple(r) for r in map(lambda r: (r.term, r.records, r.occurrences, tuple(r.columns)), counts.collect())} >= {
        ("agua", 3, 5, ("module", "text")), ("cngmd", 1, 2, ("census", "text")), ("mexico", 1, 1, ("state",))}


def test_rows_with_one_id_are_indexed_as_one_record(spark):
    rows = [(1, "A", "b", "", "b c b"), (1, "A", "", "", "b a"), (2, "", "", "", "b")]
    postings, _ = search.build_text_index(_docs(spark, rows))
    assert {(r.term, r.id, r.col): r.positions for r in postings.collect()} == {
        ("a", 1, "census"): [0, 0], ("a", 1, "text"): [1], ("b", 1, "module"): [0], ("b", 1, "text"): [0, 0, 2], ("c", 1, "text"): [1],
        ("b", 2, "text"): [0]}
    assert {r.term: r.records for r in search.term_document_frequency(postings).collect()} == {"a": 1, "b": 2, "c": 1}


def test_an_index_is_stored_without_shuffling_postings(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "FILE_RECORDS", 100)
    catalog, records = catalog_and_records(spark, sf0001)
    search.write_text_index(catalog, records, str(tmp_path))
    postings = search.read_text_index(spark, str(tmp_path))[0]
    files = postings.select("term", F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("at"))
    terms = {}
    for r in files.orderBy("at").collect():
        terms.setdefault(r.file, []).append(r.term)
    assert len(terms) > 4 and all(found == sorted(found) for found in terms.values())
    of_a_record = postings.select("id", F.col("_metadata.file_name").alias("file")).distinct()
    assert of_a_record.count() == of_a_record.select("id").distinct().count()  # a record's postings stay together


@pytest.mark.parametrize("places", [10, 10_000_000])
def test_postings_are_sorted_where_they_are_made(spark, monkeypatch, places):
    monkeypatch.setattr(search, "HELD_PLACES", places)
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch_rows)
    spark.conf.set(batch_rows, 1)
    docs = _docs(spark, SMALL).coalesce(1)
    plain, by_term = search.build_text_index(docs)[0], search.build_text_index(docs, by_term=True)[0]
    assert "Sort" not in by_term._jdf.queryExecution().executedPlan().toString()
    found = by_term.collect()
    spark.conf.set(batch_rows, before)
    assert sorted(map(str, found)) == sorted(map(str, plain.collect()))
    terms = [r.term for r in found]
    assert (terms == sorted(terms)) == (places > 10)
