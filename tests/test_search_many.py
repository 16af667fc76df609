"""Many searches answered together, compared with each one answered alone.  Records and queries are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from censolake.operators import search
from censolake.operators.search_many import matching_terms, query_slots, search_many, terms_together
from censolake.plans import search_jobs
from censolake.sources.tables import catalog_and_records

QUERIES = ["agua", "AGUA", "Água", "agua potable", '"agua potable"', "agua-potable", "pot", " pot ", "\x1f pot", "agua pot", "a", "!!", "  ", "zzz", "agua agua",
           "agua servicio agua", "mexico", "cngf", "3", "% _", "servicio: agua"]

DOCS = [(1, "CNGMD", "agua", "Jalisco", "CNGMD | agua | servicio: Agua potable | total: 3"),
        (2, "CNGF", "", "México", "CNGF |  | Agua | potable agua agua agua"),
        (3, "CNGE", "residuos", "", "CNGE | residuos | nota: agua  pota"),
        (4, "CNGE", "", "", "")] + [(i, "CNGE", "x", "", "agua " * (i % 3) + "servicio agua") for i in range(5, 40)]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_each_query_gets_its_own_answer(spark):
    docs = spark.createDataFrame(DOCS, "id long, census string, module string, state string, text string")
    postings, lengths = search.build_text_index(docs)
    asked = spark.createDataFrame([(q,) for q in QUERIES + QUERIES[:3]], "q string")
    found = search_many(postings, lengths, docs, asked, page_size=7).orderBy("q", "position")
    got = {}
    for q, position, *rest in rows(found):
        got.setdefault(q, []).append(tuple(rest))
        assert position == len(got[q])
    for q in QUERIES:
        alone = search.search_records(postings, lengths, docs, q, page_size=7)
        assert got.get(q, []) == rows(alone.select("id", "rank", "census", "module", "text", F.col("total").cast("long")))
    for wrong in ("", "x" * 201, None):
        with pytest.raises(ValueError):
            search_many(postings, lengths, docs, spark.createDataFrame([("agua",), (wrong,)], "q string"))


def test_queries_with_a_common_term_are_counted_together(spark):
    rare = [f"tema{i}" for i in range(20)]
    docs = spark.createDataFrame([(i, "", f"{r}_microdatos", "", f"{r}_microdatos | microdatos {r}") for i, r in enumerate(rare)],
                                 "id long, census string, module string, state string, text string")
    postings, lengths = search.build_text_index(docs)
    asked = spark.createDataFrame([(f"{r}_microdatos",) for r in rare] + [("microdatos | tema3",)], "q string")
    assert {(r.q, r.id, r.total) for r in search_many(postings, lengths, docs, asked).collect()} == {
        (f"{r}_microdatos", i, 1) for i, r in enumerate(rare)} | {("microdatos | tema3", 3, 1)}
    terms = terms_together(matching_terms(postings, query_slots(asked)))
    assert terms.filter("term = 'microdatos' and slot = 1").count() == 4  # not one per query


def test_module_names_are_searched_in_the_stored_index(spark, sf0001, tmp_path):
    index = str(tmp_path / "index")
    for _ in range(2):
        found = search_jobs.search_stored_index(spark, sf0001, index_dir=index).cache()
    modules = {r.module for r in catalog_and_records(spark, sf0001)[0].collect() if r.module}
    assert {r.q for r in found.select("q").distinct().collect()} <= modules
    for q in sorted(modules)[:3]:
        alone = search_jobs.search_records(spark, sf0001, q, index_dir=index)
        assert rows(found.filter(F.col("q") == q).orderBy("position").select("id", "rank", "text", "total")) == rows(
            alone.select("id", "rank", "text", F.col("total").cast("long")))
