"""Incremental ingest of downloads as they arrive, with exactly-once staging.

Arriving file rows (the ``source_files`` shape) are read as a stream from a
landing folder.  Each micro-batch stages only paths no earlier batch has
ingested: it anti-joins against the reports of batches with a smaller id, so
a file seen again adds nothing.  Every batch writes below its own folder
``batch=<id>`` with overwrite, so when a restart replays the last batch (the
checkpoint records it as not committed) it rewrites the same folder instead
of adding copies.  Progress lives in the stream checkpoint and in the batch
folders; late ``modified`` times never drop a file because nothing is
windowed on event time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from censolake.plans import ingest, workbook_ingest

SOURCE_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("length", T.LongType()),
    T.StructField("modified", T.TimestampType()), T.StructField("content", T.BinaryType()),
])

REPORT_SCHEMA = ("kind string, path string, ok boolean, format string, tables int, failed int, "
                 "records long, errors int, batch_id long")
LINES_SCHEMA = "path string, table_name string, line_no long, payload string, batch_id long"


def _batch_dir(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/batches/batch={batch_id}"


def _done_paths(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """Paths reported by batches before ``batch_id`` (empty when none ran)."""
    try:
        reports = spark.read.schema(REPORT_SCHEMA).parquet(f"{out_dir}/batches/*/report")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        # no batch has written a report yet
        return spark.createDataFrame([], "path string")
    return reports.filter(F.col("batch_id") < batch_id).select("path").distinct()


def ingest_batch(out_dir: str):
    """The foreachBatch function: stage the batch's new paths and append its report rows."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = _batch_dir(out_dir, batch_id)
        files = (batch.dropDuplicates(["path"])
                 .join(_done_paths(spark, out_dir, batch_id), "path", "left_anti"))
        files.write.mode("overwrite").parquet(f"{target}/files")
        files = spark.read.parquet(f"{target}/files")
        a_lines, a_report = ingest.ingest_archives(spark, files, f"{target}/archives")
        w_lines, w_report = workbook_ingest.ingest_workbooks(spark, files, f"{target}/workbooks")
        (a_lines.unionByName(w_lines).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{target}/lines"))
        (a_report.unionByName(w_report).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{target}/report"))
    return run


def start_incremental_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                             files_per_batch: int = 10, available_now: bool = True) -> StreamingQuery:
    """Start the stream over ``landing_dir``; returns the running query."""
    stream = (spark.readStream.schema(SOURCE_FILES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    writer = (stream.writeStream.foreachBatch(ingest_batch(out_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every staged record of every batch: path, table_name, line_no, payload."""
    return (spark.read.schema(LINES_SCHEMA).parquet(f"{out_dir}/batches/*/lines")
            .select("path", "table_name", "line_no", "payload"))


def ingest_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{out_dir}/batches/*/report")
