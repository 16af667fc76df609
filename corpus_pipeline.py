"""The corpus pipeline: from raw documents to a clean training mix, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censolake.functions.joins import dimension
from censolake.llm import quality
from censolake.llm.common import stored
from censolake.llm.decontamination import remove_benchmark_passages
from censolake.llm.jobs import GOOD, quality_model
from censolake.llm.mixing import mix_sources
from censolake.llm.near_duplicates import near_duplicates
from censolake.llm.substring_dedup import remove_repeats
from censolake.session import new_output_dir
from censolake.sources.tables import read_table

OTHERS = ("lang", "source")


def _as_documents(df: DataFrame) -> DataFrame:
    """Rows with ``carried`` columns in the shape of the documents table, with the length of the text as it is now."""
    return df.select("doc_id", "text", *(f"carried.{c}" for c in OTHERS), F.length("text").cast("long").alias("n_chars"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model does not take for abuse or noise."""
    graded = quality.grade(docs, quality_model(spark, sf_dir), GOOD, carry=OTHERS)
    return _as_documents(graded.filter("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates, and one of each set of repeated rows.

    Decisions are joined back by id and a hash of the row, so different texts under one id are told apart.
    """
    row = F.xxhash64(*docs.columns)
    found = near_duplicates(docs.withColumn("row", row), carry=["row"]).groupBy("doc_id", "carried.row").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")).filter("not kept or n > 1")
    found = stored(found.select(F.col("doc_id").alias("id"), "row", "kept"), "dropped_documents")
    same = (F.col("hash") == F.col("row")) & F.col("doc_id").eqNullSafe(F.col("id"))
    hashed = docs.withColumn("hash", row)
    single = hashed.join(dimension(found), same, "left_anti")
    repeated = hashed.join(dimension(found.filter("kept")), same, "left_semi").dropDuplicates(["doc_id", "hash"])
    return single.unionByName(repeated).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that an earlier document holds; documents left without a word go."""
    found = remove_repeats(docs, carry=OTHERS)
    return _as_documents(found.filter("n_removed = 0 or n_removed < n_words"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that also stand in the benchmark."""
    return _as_documents(remove_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"), carry=OTHERS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix with ``taken``, the number of words to read from each, repeats counted."""
    found = mix_sources(docs, carry=docs.columns).filter("taken > 0")
    return found.select(*(f"carried.{c}" for c in docs.columns), "size", "target", "taken")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("substring dedup", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage reads the table that the one before it wrote."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_output_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
