"""Declared schemas and readers of the input tables.

Every reader declares its schema instead of inferring it, so a scan costs no
extra pass and a drifting file cannot change column types.  Paths go through
Spark only, so any Hadoop file system URI (HDFS, S3, GCS, ...) works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The six fields of a raw viewing event, in their declared order.
RAW_FIELDS = ("user_id", "title_id", "watch_time_sec", "device", "country", "ts")

VIEW_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("title_id", T.StringType()),
        T.StructField("watch_time_sec", T.LongType()),
        T.StructField("device", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("ts", T.StringType()),
    ]
)

VIEW_LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CLEAN_SCHEMA = T.StructType(
    VIEW_EVENTS_SCHEMA.fields + [T.StructField("event_date", T.DateType())]
)

# Clean rows that keep their position in the delivered raw file.
CLEAN_LINE_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
    + VIEW_EVENTS_SCHEMA.fields[1:]
    + [T.StructField("event_date", T.DateType())]
)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("dau", T.LongType()),
        T.StructField("total_watch_sec", T.LongType()),
        T.StructField("events", T.LongType()),
    ]
)

TITLE_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("title_id", T.StringType()),
        T.StructField("runtime_sec", T.LongType()),
        T.StructField("genre", T.StringType()),
    ]
)

QUALITY_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("allowed_values", T.ArrayType(T.StringType())),
        T.StructField("expected_type", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
    ]
)

_SCHEMAS = {
    "view_events": VIEW_EVENTS_SCHEMA,
    "view_log_lines": VIEW_LOG_LINES_SCHEMA,
    "metrics_store": METRICS_SCHEMA,
    "quality_rules": QUALITY_RULES_SCHEMA,
    "title_catalog": TITLE_CATALOG_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one of the known tables of ``data_dir`` with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged raw viewing events: one row per delivered event, untouched."""
    return read_table(spark, data_dir, "view_events")


def read_view_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw JSON Lines deliveries, one row per line with its file and position."""
    return read_table(spark, data_dir, "view_log_lines")


def read_metrics_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics stored by earlier runs."""
    return read_table(spark, data_dir, "metrics_store")


def read_title_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runtime and genre per title."""
    return read_table(spark, data_dir, "title_catalog")


def read_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality rule definitions."""
    return read_table(spark, data_dir, "quality_rules")
