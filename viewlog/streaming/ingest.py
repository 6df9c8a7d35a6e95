"""Continuous parse-and-clean of arriving raw lines, exactly once.

Re-delivered files repeat (source_file, line_no) pairs at any later time, so
the stream drops pairs it has already seen with Spark's stateful
``dropDuplicates`` (the seen keys live in the checkpointed state store).
Each micro-batch then writes its clean rows and its corrupt lines under
``ingest_batch=<id>`` with dynamic partition overwrite: a batch re-run after
a restart replaces its own files, so no row is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from viewlog.operators.delivery import classify_lines
from viewlog.plans.daily import CLEAN_LINE_COLUMNS, clean_lines
from viewlog.sources.storage import path_exists, read_partitioned
from viewlog.sources.tables import CLEAN_LINE_SCHEMA

QUARANTINE_COLUMNS = ("run_date", "source_file", "line_no", "line", "reason")
QUARANTINE_SCHEMA = (
    T.StructType().add("run_date", "date").add("source_file", "string").add("line_no", "long")
    .add("line", "string").add("reason", "string")
)


def _paths(root: str) -> dict[str, str]:
    r = root.rstrip("/")
    return {"checkpoint": f"{r}/checkpoint", "clean": f"{r}/clean", "quarantine": f"{r}/quarantine"}


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("ingest_batch", F.lit(batch_id).cast("long"))
        .hint("rebalance", "run_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date", "ingest_batch")
        .parquet(path)
    )


def ingest_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Write one batch of first-seen lines to the clean and quarantine tables."""
    p = _paths(root)
    batch.persist()
    try:
        _write(clean_lines(batch), p["clean"], batch_id)
        bad = classify_lines(batch).where(F.col("status").isin("not_json", "not_object"))
        _write(bad.select(*QUARANTINE_COLUMNS[:-1], F.col("status").alias("reason")), p["quarantine"], batch_id)
    finally:
        batch.unpersist()


def start_clean_ingest(spark: SparkSession, lines: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream from a streaming DataFrame of raw lines."""
    p = _paths(root)
    first_seen = lines.dropDuplicates(["source_file", "line_no"])
    writer = (
        first_seen.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, root))
        .option("checkpointLocation", p["checkpoint"])
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_clean_table(spark: SparkSession, root: str) -> DataFrame:
    """The clean table written by the stream."""
    path = _paths(root)["clean"]
    if not path_exists(spark, path):
        return spark.createDataFrame([], CLEAN_LINE_SCHEMA)
    return spark.read.option("basePath", path).parquet(path).select(*CLEAN_LINE_COLUMNS)


def read_quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    """The corrupt lines diverted by the stream."""
    return read_partitioned(spark, _paths(root)["quarantine"], QUARANTINE_SCHEMA)
