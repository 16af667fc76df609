"""Accuracy on held-out rows, the pipeline's effects, and all corpus jobs on tables with odd rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from censolake.llm import jobs, language, quality


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_languages_of_held_out_documents(spark):
    found = jobs.document_languages(spark, folder("sf0.1"))
    docs = spark.read.parquet(folder("sf0.1/documents.parquet")).select("doc_id", "lang")
    right = found.filter("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.99
    assert found.filter("score < 0 or score > 1").count() == 0


def test_languages_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "über", None), (4, None, "de"),
                                  (5, "12 !?", "en"), (6, "", None), (7, "und die Katze " * 100_000, None)], "doc_id long, text string, lang string")
    out = {r.doc_id: r.lang_pred for r in language.identify(docs, language.train(docs)).collect()}
    assert out == {1: "en", 2: "de", 3: "de", 4: "und", 5: "und", 6: "und", 7: "de"}
    nothing = language.train(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}
    assert language.identify(docs.limit(0), nothing).count() == 0


def test_grades_of_held_out_documents(spark):
    docs = spark.read.parquet(folder("sf0.1/documents.parquet"))
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    rated = spark.read.parquet(folder("sf0.1/labels.parquet")).select("doc_id", grade.alias("grade")).join(docs, "doc_id")
    held = jobs.held_out(F.col("doc_id"))
    out = quality.grade(rated.filter(held), quality.fit(rated.filter(~held)), 2).join(rated.select("doc_id", "grade"), "doc_id")
    kept = {r[0]: r[1] for r in out.groupBy("grade").agg(F.avg(F.col("kept").cast("int"))).collect()}
    assert kept[2] > 0.98 and kept[1] < 0.15 and kept[0] < 0.1


def test_grading_of_odd_texts(spark):
    rated = spark.createDataFrame([(i, ["bad words !!", "meh text", "a fine text"][i % 3], i % 3) for i in range(90)] + [(99, None, 1), (98, "x", None)],
                                  "doc_id long, text string, grade int")
    model = quality.fit(rated, max_rated=60)
    docs = spark.createDataFrame([(1, "fine text"), (2, "bad bad !!"), (3, None), (4, "")], "doc_id long, text string")
    out = {r.doc_id: r for r in quality.grade(docs, model, 2).collect()}
    assert out[1].expected_grade > out[2].expected_grade and out[3].expected_grade == out[4].expected_grade
    assert quality.grade(docs, quality.fit(rated.limit(0)), 2).count() == 4
    long = rated.withColumn("text", F.repeat("text", 1000))
    assert quality.grade(docs, quality.fit(long, max_chars=50_000), 2).count() == quality.grade(docs, quality.fit(long, max_chars=1), 2).count() == 4


@pytest.mark.parametrize("job", [jobs.document_languages, jobs.archived_pages, jobs.documents_without_repeats, jobs.document_grades,
                                 jobs.near_duplicate_documents, jobs.benchmark_leaks, jobs.source_mix, jobs.page_texts])
def test_jobs_return_a_row_per_input_row(spark, job):
    table = "pages" if job in (jobs.archived_pages, jobs.page_texts) else "documents"
    assert job(spark, folder("odd")).count() == spark.read.parquet(folder(f"odd/{table}.parquet")).count()


def test_pipeline(spark):
    docs = spark.read.parquet(folder("sf0.01/documents.parquet"))
    out = corpus_pipeline.run(spark, folder("sf0.01"))
    assert 0 < out.count() < docs.count()
    assert out.count() == out.select("doc_id").distinct().count()
    assert jobs.find_benchmark_passages(out, spark.read.parquet(folder("sf0.01/benchmark.parquet"))).filter("size(spans) > 0").count() == 0


def test_pipeline_stages_with_odd_rows(spark):
    """Made-up documents: repeated rows, several texts under one id, and rows without id, text or source."""
    fine = lambda i: " ".join(f"word{i}x{j} and" for j in range(40)) + "."
    docs = [(i, fine(i), "en", "web" if i % 2 else "books", 1) for i in range(60)]
    odd = [docs[3], docs[3], (4, fine(100), "en", "web", 1), (None, fine(101), "en", "web", 1), (None, fine(102), None, None, 1), (70, None, "en", "web", 0),
           (71, "", "en", None, 0), (72, fine(5), "en", "books", 1)]
    names = ["doc_id", "text", "lang", "source", "n_chars"]
    table = spark.createDataFrame(docs + odd, "doc_id long, text string, lang string, source string, n_chars long")
    single = corpus_pipeline.keep_one_of_each_group(spark, table, "")
    assert single.columns == names
    kept = [tuple(r) for r in single.collect()]
    assert len(kept) == len(set(kept)) and set(kept) == set(docs + odd[2:-1])
    out = corpus_pipeline.mix(spark, table, "")
    assert out.columns == [*names, "size", "target", "taken"]
    taken = [tuple(r)[:5] for r in out.collect()]
    assert set(taken) <= set(docs + odd) and all(taken.count(r) <= (docs + odd).count(r) for r in taken) and any(r[0] is None for r in taken)
    assert corpus_pipeline.mix(spark, table.limit(0), "").count() == 0
