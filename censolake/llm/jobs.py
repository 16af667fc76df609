"""Corpus jobs of ``(spark, data_dir)`` over the stored tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from censolake.functions.joins import dimension
from censolake.llm import language, quality
from censolake.llm.decontamination import find_benchmark_passages
from censolake.llm.inner_products import largest_products
from censolake.llm.licences import find_licences
from censolake.llm.mixing import mix_sources
from censolake.llm.near_duplicates import near_duplicates
from censolake.llm.neighbours import nearest_neighbours
from censolake.llm.pages import extract_main_text
from censolake.llm.substring_dedup import remove_repeats
from censolake.llm.vectors import fixed_point
from censolake.llm.warc import archive_pages
from censolake.llm.whitening import whiten
from censolake.session import new_output_dir
from censolake.sources.tables import read_table

# Grades of a document: 0 is abusive, 1 is noise, 2 is good text.
GOOD = 2


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, from which no model learns."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train(docs.filter(~held_out(F.col("doc_id"))))
    found = language.identify(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives in ZIP packages and read back by range."""
    pages = read_table(spark, data_dir, "pages")
    found = archive_pages(pages, new_output_dir(spark, "web_archives"))
    return found.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and the digest of every document after passages of earlier documents are removed."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    one_space = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(one_space), 256).alias("kept_sha256"))


def quality_model(spark: SparkSession, data_dir: str) -> dict:
    """Text weights from the rated documents: abusive ones are worse than noise, noise is worse than good text."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, GOOD).alias("grade"))
    # Sent to the texts, as long as they are few, so that texts are not shuffled.
    labels = dimension(labels.dropDuplicates(["doc_id"]))
    return quality.fit(read_table(spark, data_dir, "documents").select("doc_id", "text").join(labels, "doc_id"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, the chance that it is good text, and whether to keep it."""
    found = quality.grade(read_table(spark, data_dir, "documents"), quality_model(spark, data_dir), GOOD)
    return found.drop("text")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), "id % 100 = 0")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licences(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=4)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the words that stand in benchmark passages, and the items they come from."""
    found = find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["after"] - s["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty vectors with the largest inner product with every twentieth vector, in steps of 1/64."""
    return largest_products(fixed_point(read_table(spark, data_dir, "embeddings"), 64), "id % 20 = 0")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the four main components of all distinct ones, in steps of 1/256."""
    found = whiten(fixed_point(read_table(spark, data_dir, "embeddings"), 256))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
