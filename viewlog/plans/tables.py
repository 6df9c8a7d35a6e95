"""Jobs that maintain stored tables: metrics store, user table, catalog, raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlog.operators.clean import CLEAN_COLUMNS, clean_events
from viewlog.operators.delivery import parse_lines
from viewlog.operators.metrics import METRIC_COLUMNS, daily_metrics
from viewlog.sources.log_files import read_log_files
from viewlog.sources.storage import (
    as_date,
    is_complete,
    list_children,
    read_partitioned,
    save_catalog_table,
    write_partitions,
)
from viewlog.sources.tables import METRICS_SCHEMA, RAW_FIELDS
from viewlog.sources.workspace import new_work_dir

USER_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("first_run_date", T.DateType()),
        T.StructField("first_event_date", T.DateType()),
        T.StructField("last_event_date", T.DateType()),
        T.StructField("active_runs", T.LongType()),
    ]
)


def seed_metrics_store(store: DataFrame, store_root: str) -> None:
    """Copy stored metric rows into a run-date partitioned table at ``store_root``."""
    write_partitions(store.select(*METRIC_COLUMNS), store_root, "run_date")


def upsert_metrics_store(spark: SparkSession, events: DataFrame, store_root: str) -> DataFrame:
    """Recompute metrics of every run date in ``events`` and replace those run dates.

    Run dates not in ``events`` keep their stored rows; a recomputed run date
    loses every stored row, even groups the recomputation lacks.  Repeating
    the merge gives the same store.
    """
    recomputed = daily_metrics(clean_events(events)).select(*METRIC_COLUMNS)
    write_partitions(recomputed, store_root, "run_date")
    return read_partitioned(spark, store_root, METRICS_SCHEMA).select(*METRIC_COLUMNS)


def load_events_table(spark: SparkSession, events: DataFrame, name: str, path: str) -> DataFrame:
    """Create or replace catalog table ``name`` of clean events, partitioned by run date."""
    save_catalog_table(clean_events(events).select(*CLEAN_COLUMNS), name, path, "run_date")
    return spark.table(name).select(*CLEAN_COLUMNS)


def write_raw_json(events: DataFrame, run_date, raw_root: str) -> str:
    """Replace one run date's raw log with JSON Lines of the six raw fields.

    Nulls are left out of each object (a missing key reads back as null);
    non-ASCII text is written as UTF-8 and control characters are escaped, so
    the ingest job reads every value back unchanged.
    """
    d = as_date(run_date)
    path = f"{raw_root.rstrip('/')}/watch_logs_{d.isoformat()}"
    day = events.where(F.col("run_date") == F.lit(d)).select(*RAW_FIELDS)
    day.write.mode("overwrite").option("compression", "none").json(path)
    return path


def read_raw_json(spark: SparkSession, path: str, run_date) -> DataFrame:
    """A raw JSON Lines log as raw lines, each with its file, folder included, and its true line number."""
    lines = read_log_files(spark, path, new_work_dir(spark, "raw-lines"))
    folder = path.rstrip("/").rpartition("/")[2]
    return lines.select(
        F.lit(as_date(run_date)).alias("run_date"),
        F.concat(F.lit(f"{folder}/"), "source_file").alias("source_file"),
        "line_no",
        "line",
    )


def export_raw_json(spark: SparkSession, events: DataFrame, run_date, raw_root: str) -> DataFrame:
    """Write a run date's staged events as a raw log and read it back as the ingest job does."""
    path = write_raw_json(events, run_date, raw_root)
    parsed = parse_lines(read_raw_json(spark, path, run_date))
    return parsed.select("run_date", *RAW_FIELDS, "is_corrupt")


def _user_versions(spark: SparkSession, table_root: str) -> list[str]:
    """Committed versions of the user table, oldest first (``through=<run date>``)."""
    names = [n for n in list_children(spark, table_root) if n.startswith("through=")]
    done = [n for n in names if is_complete(spark, f"{table_root}/{n}")]
    return sorted(done)


def read_user_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest committed version of the user table (empty before the first merge)."""
    versions = _user_versions(spark, table_root)
    if not versions:
        return spark.createDataFrame([], USER_TABLE_SCHEMA)
    return spark.read.schema(USER_TABLE_SCHEMA).parquet(f"{table_root}/{versions[-1]}")


def merge_first_seen(table: DataFrame, runs: DataFrame) -> DataFrame:
    """Merge clean rows of run dates later than the table's into the user table.

    Equivalent to merging the run dates one by one in ascending order: a new
    user takes the first pending run date and that run's least event date; an
    existing user keeps both; the last event date and the run count grow.
    """
    per_run = (
        runs.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
        .groupBy("user_id", "run_date")
        .agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    )
    first = F.min(F.struct("run_date", "lo"))
    pending = per_run.groupBy("user_id").agg(
        first.alias("first"), F.max("hi").alias("hi"), F.count(F.lit(1)).alias("runs")
    )
    t = table.alias("t")
    p = pending.alias("p")
    merged = t.join(p, F.col("t.user_id") == F.col("p.user_id"), "full_outer")
    known = F.col("t.user_id").isNotNull()
    return merged.select(
        F.coalesce("t.user_id", "p.user_id").alias("user_id"),
        F.when(known, F.col("t.first_run_date")).otherwise(F.col("p.first.run_date")).alias("first_run_date"),
        F.when(known, F.col("t.first_event_date")).otherwise(F.col("p.first.lo")).alias("first_event_date"),
        F.greatest("t.last_event_date", "p.hi").alias("last_event_date"),
        (F.coalesce("t.active_runs", F.lit(0)) + F.coalesce("p.runs", F.lit(0))).cast("bigint").alias("active_runs"),
    )


def user_first_seen_upsert(spark: SparkSession, clean: DataFrame, table_root: str) -> DataFrame:
    """Merge every run date not yet in the user table, in order, as a new table version.

    Each version is written to its own folder and only committed versions
    are read, so a stop at any point leaves the previous version intact and a
    re-run of merged run dates changes nothing.
    """
    versions = _user_versions(spark, table_root)
    through = as_date(versions[-1].split("=", 1)[1]) if versions else None
    table = read_user_table(spark, table_root)
    runs = clean if through is None else clean.where(F.col("run_date") > F.lit(through))
    last = runs.agg(F.max("run_date").alias("d")).first()["d"]
    if last is None:
        return table
    merged = merge_first_seen(table, runs)
    target = f"{table_root.rstrip('/')}/through={last.isoformat()}"
    merged.write.mode("overwrite").parquet(target)
    return read_user_table(spark, table_root)
