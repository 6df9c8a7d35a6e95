"""Ready-to-run jobs, raw-line reports and quality checks over a data folder.

Jobs that store tables write them under a fresh folder of the shared work
root (``spark.checkpoint.dir``) and return the stored rows read back.
Run-date parameters default to the data itself: a single-day job runs the
latest run date present, a backfill runs every run date present.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlog.operators import clean, delivery, metrics, quality
from viewlog.plans import daily, erasure, staging, summaries, tables, viewer_store
from viewlog.plans.reports import clean_view_events
from viewlog.sources import log_files
from viewlog.sources.storage import read_partitioned, read_range, write_partitions
from viewlog.sources.tables import (
    CLEAN_SCHEMA,
    read_metrics_store,
    read_quality_rules,
    read_view_events,
    read_view_log_lines,
)
from viewlog.sources.workspace import new_work_dir

# Run dates read back by the range reports: the last RANGE_DAYS run dates.
RANGE_DAYS = 7

# Users whose erasure the erasure job carries out.
ERASED_USERS = ("u_7", "u_1007")

# Catalog table created by the table-loading job.
EVENTS_TABLE = "viewing_events"


def latest_run_date(df: DataFrame) -> dt.date:
    """The greatest run date of a table (one small aggregate)."""
    return df.agg(F.max("run_date").alias("d")).first()["d"]


def first_and_last_run_date(df: DataFrame) -> tuple[dt.date, dt.date]:
    row = df.agg(F.min("run_date").alias("s"), F.max("run_date").alias("e")).first()
    return row["s"], row["e"]


# Raw lines ---------------------------------------------------------------


def ingest_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.ingest_raw_lines(read_view_log_lines(spark, data_dir))


def dedupe_redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.dedupe_redelivered_lines(read_view_log_lines(spark, data_dir))


def read_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw log files, then read every line back with its file and true line number."""
    work_dir = new_work_dir(spark, "log-files")
    log_files.write_log_files(read_view_log_lines(spark, data_dir), f"{work_dir}/raw", f"{work_dir}/written")
    return log_files.read_log_files(spark, f"{work_dir}/raw", f"{work_dir}/read")


def corrupt_line_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.corrupt_line_rate(read_view_log_lines(spark, data_dir))


def key_drift_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.key_drift_by_file(read_view_log_lines(spark, data_dir))


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    expected = quality.expected_schema(read_quality_rules(spark, data_dir))
    return delivery.schema_check(read_view_log_lines(spark, data_dir), expected)


def quarantine_corrupt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table (partitioned by run date) and read it back."""
    root = new_work_dir(spark, "quarantine")
    bad = delivery.quarantine_corrupt_lines(read_view_log_lines(spark, data_dir))
    write_partitions(bad, root, "run_date")
    return read_partitioned(spark, root, bad.schema)


def stage_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every raw record in a staging table partitioned by run date."""
    root = new_work_dir(spark, "staging")
    staged = delivery.stage_records(read_view_log_lines(spark, data_dir))
    write_partitions(staged, root, "run_date")
    return read_partitioned(spark, root, staged.schema)


def clean_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every raw record, then build the clean table from the staging table."""
    root = new_work_dir(spark, "staged-pipeline")
    staged = staging.stage_lines(spark, read_view_log_lines(spark, data_dir), root)
    return staging.clean_from_staging(spark, staged, root)


def quality_gated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of every run date whose staged records pass the enabled rules."""
    rules = quality.enabled_rules(read_quality_rules(spark, data_dir), *quality.GATE_CHECKS)
    lines = read_view_log_lines(spark, data_dir)
    return staging.quality_gated_runs(spark, lines, rules, new_work_dir(spark, "gated-runs"))


def ts_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staged events without a readable event date to a quarantine table."""
    root = new_work_dir(spark, "ts-quarantine")
    bad = clean.ts_parse_failures(read_view_events(spark, data_dir))
    write_partitions(bad, root, "run_date")
    events_schema = read_view_events(spark, data_dir).schema
    return read_partitioned(spark, root, events_schema).select(*events_schema.names)


# Quality checks ----------------------------------------------------------


def row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate the latest run date with the enabled row-count rule (default 1 row)."""
    events = read_view_events(spark, data_dir)
    rules = quality.enabled_rules(read_quality_rules(spark, data_dir), quality.ROW_COUNT)
    min_rows = int(rules[0].threshold) if rules else 1
    return quality.row_count_check(events, latest_run_date(events), min_rows)


def null_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = quality.enabled_rules(read_quality_rules(spark, data_dir), quality.NULL_RATIO)
    return quality.null_ratio_check(read_view_events(spark, data_dir), rules)


def accepted_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = quality.enabled_rules(read_quality_rules(spark, data_dir), quality.ACCEPTED_VALUES)
    return quality.accepted_values_check(read_view_events(spark, data_dir), rules)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-run-date quality report table and read it back."""
    rules = quality.enabled_rules(
        read_quality_rules(spark, data_dir), quality.ROW_COUNT, quality.NULL_RATIO, quality.ACCEPTED_VALUES
    )
    report = quality.quality_report(read_view_events(spark, data_dir), rules)
    root = new_work_dir(spark, "quality-report")
    write_partitions(report, root, "run_date")
    return read_partitioned(spark, root, report.schema)


# Daily pipeline ----------------------------------------------------------


def clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_view_log_lines(spark, data_dir)
    return daily.clean_job(spark, lines, latest_run_date(lines), new_work_dir(spark, "pipeline"))


def agg_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_view_events(spark, data_dir)
    root = new_work_dir(spark, "metrics")
    return daily.agg_job(spark, events, latest_run_date(events), root)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_view_log_lines(spark, data_dir)
    return daily.daily_run(spark, lines, latest_run_date(lines), new_work_dir(spark, "pipeline"))


def backfill_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_view_log_lines(spark, data_dir)
    start, end = first_and_last_run_date(lines)
    return daily.backfill_daily_runs(spark, lines, start, end, new_work_dir(spark, "pipeline"))


def read_clean_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all clean events by run date, then read back the last RANGE_DAYS run dates."""
    events = read_view_events(spark, data_dir)
    root = new_work_dir(spark, "clean")
    write_partitions(clean.clean_events(events), root, "run_date")
    end = latest_run_date(events)
    start = end - dt.timedelta(days=RANGE_DAYS - 1)
    return read_range(spark, root, CLEAN_SCHEMA, "run_date", start, end).select(*clean.CLEAN_COLUMNS)


def read_metrics_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored metrics of the last RANGE_DAYS stored run dates."""
    store = read_metrics_store(spark, data_dir)
    end = latest_run_date(store)
    start = end - dt.timedelta(days=RANGE_DAYS - 1)
    return metrics.read_metrics_range(store, start, end)


def upsert_metrics_store(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "metrics-store")
    tables.seed_metrics_store(read_metrics_store(spark, data_dir), root)
    return tables.upsert_metrics_store(spark, read_view_events(spark, data_dir), root)


def load_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_work_dir(spark, "catalog")
    return tables.load_events_table(spark, read_view_events(spark, data_dir), EVENTS_TABLE, path)


def export_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_view_events(spark, data_dir)
    return tables.export_raw_json(spark, events, latest_run_date(events), new_work_dir(spark, "raw"))


def user_first_seen_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "users")
    return tables.user_first_seen_upsert(spark, clean_view_events(spark, data_dir), root)


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all clean events and their metrics, then erase ERASED_USERS from both."""
    root = new_work_dir(spark, "erasure")
    write_partitions(clean_view_events(spark, data_dir), f"{root}/clean", "run_date")
    stored = read_partitioned(spark, f"{root}/clean", CLEAN_SCHEMA)
    write_partitions(metrics.daily_metrics(stored), f"{root}/metrics", "run_date")
    return erasure.erase_users(spark, root, ERASED_USERS)


def metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of the restated metrics by run date; storing one again replaces it."""
    root = new_work_dir(spark, "metrics-history")
    history = metrics.metrics_history(clean_view_events(spark, data_dir))
    write_partitions(history, root, "run_date")
    return read_partitioned(spark, root, history.schema)


def audience_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the viewers of every run date, then count those of all days, weeks and months from the store."""
    root = new_work_dir(spark, "viewer-store")
    viewer_store.load_viewers(spark, clean_view_events(spark, data_dir), root, f"{root}/work")
    return viewer_store.audience_reach(viewer_store.read_viewers(spark, root))


def watch_time_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = summaries.store_watch_times(spark, clean_view_events(spark, data_dir), new_work_dir(spark, "summaries"))
    return summaries.watch_time_drift(stored)


def retention_from_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = summaries.store_day_viewers(spark, clean_view_events(spark, data_dir), new_work_dir(spark, "summaries"))
    return summaries.retention_from_summaries(stored)


# Reference SQL (DuckDB dialect) of the jobs above, with the same parameters.
ROW_COUNT_CHECK_SQL = """
SELECT (SELECT max(run_date) FROM view_events) AS run_date, COUNT(*) AS row_count,
       COUNT(*) >= coalesce((SELECT min(threshold) FROM quality_rules
                             WHERE enabled AND check_name = 'row_count'), 1) AS passed
FROM view_events WHERE run_date = (SELECT max(run_date) FROM view_events)
"""

READ_METRICS_RANGE_SQL = f"""
SELECT * FROM metrics_store
WHERE run_date BETWEEN (SELECT max(run_date) FROM metrics_store) - {RANGE_DAYS - 1}
                   AND (SELECT max(run_date) FROM metrics_store)
"""

READ_CLEAN_RANGE_SQL = f"""
SELECT * FROM ({clean.CLEAN_EVENTS_SQL}) c
WHERE run_date BETWEEN (SELECT max(run_date) FROM view_events) - {RANGE_DAYS - 1}
                   AND (SELECT max(run_date) FROM view_events)
"""

LOAD_EVENTS_TABLE_SQL = clean.CLEAN_EVENTS_SQL

EXPORT_RAW_JSON_SQL = """
SELECT run_date, user_id, title_id, watch_time_sec, device, country, ts, false AS is_corrupt
FROM view_events WHERE run_date = (SELECT max(run_date) FROM view_events)
"""

USER_FIRST_SEEN_UPSERT_SQL = f"""
WITH c AS ({clean.CLEAN_EVENTS_SQL}),
  pr AS (SELECT user_id, run_date, min(event_date) AS lo, max(event_date) AS hi
         FROM c WHERE user_id IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2)
SELECT user_id, min(run_date) AS first_run_date, arg_min(lo, run_date) AS first_event_date,
       max(hi) AS last_event_date, COUNT(*) AS active_runs
FROM pr GROUP BY 1
"""

ERASE_USERS_SQL = erasure.erase_users_sql(ERASED_USERS)

READ_LOG_FILES_SQL = """
SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS line_no, line
FROM (SELECT DISTINCT source_file, line_no, line FROM view_log_lines) l
"""
