"""Streaming jobs over the tables of a data folder.

Each job streams a table of the folder (every file of it is one unit of
arrival), keeps its report current under a fresh folder of the shared work
root, processes everything available, stops, and returns the stored report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlog.operators import quality
from viewlog.sources.storage import is_directory
from viewlog.sources.tables import VIEW_EVENTS_SCHEMA, VIEW_LOG_LINES_SCHEMA, read_quality_rules, table_path
from viewlog.sources.workspace import new_work_dir
from viewlog.streaming import ingest, reports
from viewlog.streaming.incremental import IncrementalReport, run_to_completion


def stream_table(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder``: the files of ``<name>.parquet/`` as they
    arrive, or the single file ``<name>.parquet`` when the table is one file."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "view_events", VIEW_EVENTS_SCHEMA)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "view_log_lines", VIEW_LOG_LINES_SCHEMA)


def _run(spark: SparkSession, source: DataFrame, report: IncrementalReport) -> DataFrame:
    return run_to_completion(spark, source, report, new_work_dir(spark, f"stream-{report.name}"))


def streaming_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, _events(spark, data_dir), reports.daily_metrics_report())


def streaming_late_bounded_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, _events(spark, data_dir), reports.late_bounded_metrics_report())


def streaming_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, _lines(spark, data_dir), reports.delivery_monitor_report())


def streaming_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = quality.enabled_rules(
        read_quality_rules(spark, data_dir), quality.ROW_COUNT, quality.NULL_RATIO, quality.ACCEPTED_VALUES
    )
    return _run(spark, _events(spark, data_dir), reports.quality_monitor_report(rules))


def streaming_first_seen_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, _events(spark, data_dir), reports.first_seen_users_report())


def streaming_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, _events(spark, data_dir), reports.top_titles_report())


def streaming_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, _events(spark, data_dir), reports.user_stats_report())


def streaming_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-clean-ingest")
    q = ingest.start_clean_ingest(spark, _lines(spark, data_dir), root)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return ingest.read_clean_table(spark, root)
