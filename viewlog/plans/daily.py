"""The daily pipeline: raw lines -> clean partition -> row-count gate -> metrics partition.

Layout under a pipeline root (any Hadoop file system URI)::

    <root>/clean/run_date=D/     clean events of run date D
    <root>/metrics/run_date=D/   daily metrics of run date D
    <root>/runs/run_date=D/      one status row per processed run date

Every step replaces whole run-date partitions, so re-running a date, or a
whole range after a stop, converges to the same stored rows and never
touches other dates.  A range is processed as one set of Spark jobs (not a
loop of per-day jobs): all its lines are parsed and cleaned together and the
partitions are replaced with dynamic partition overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlog.functions.json_lines import trimmed
from viewlog.operators.clean import clean_events
from viewlog.operators.delivery import PARSED_LINES_SQL, ingest_raw_lines, parse_lines
from viewlog.operators.metrics import DAILY_METRICS_SQL, METRIC_COLUMNS, daily_metrics
from viewlog.plans.tables import read_raw_json
from viewlog.sources.storage import (
    as_date,
    date_range,
    read_partitioned,
    read_range,
    replace_partition,
    write_partitions,
)
from viewlog.sources.tables import CLEAN_LINE_SCHEMA, METRICS_SCHEMA

CLEAN_LINE_COLUMNS = tuple(f.name for f in CLEAN_LINE_SCHEMA.fields)

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("status", T.StringType()),
    ]
)

# Cap on rows per written file, so one large day still lands as many files.
MAX_RECORDS_PER_FILE = 5_000_000


class GateFailed(RuntimeError):
    """Raised when a run date has too few clean rows to aggregate."""


def clean_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines (each position once, blank lines skipped) and clean them."""
    parsed = ingest_raw_lines(lines).drop("is_corrupt")
    return clean_events(parsed).select(*CLEAN_LINE_COLUMNS)


def _clean_root(root: str) -> str:
    return f"{root.rstrip('/')}/clean"


def _metrics_root(root: str) -> str:
    return f"{root.rstrip('/')}/metrics"


def _runs_root(root: str) -> str:
    return f"{root.rstrip('/')}/runs"


def read_clean(spark: SparkSession, root: str, start, end=None) -> DataFrame:
    """Stored clean rows of run dates ``start..end`` (inclusive), partitions pruned."""
    return read_range(spark, _clean_root(root), CLEAN_LINE_SCHEMA, "run_date", start, end or start)


def read_metrics(spark: SparkSession, root: str, start, end=None) -> DataFrame:
    """Stored metrics of run dates ``start..end`` (inclusive), partitions pruned."""
    return read_range(spark, _metrics_root(root), METRICS_SCHEMA, "run_date", start, end or start)


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """Status rows of every processed run date (``ok`` or ``gate_failed``)."""
    return read_partitioned(spark, _runs_root(root), RUNS_SCHEMA)


def write_clean(df: DataFrame, root: str, run_date) -> None:
    """Replace one run date's clean partition with ``df``."""
    replace_partition(df, _clean_root(root), "run_date", run_date, MAX_RECORDS_PER_FILE)


def write_metrics(df: DataFrame, root: str, run_date) -> None:
    """Replace one run date's metrics partition with ``df`` (a few hundred rows: one file)."""
    replace_partition(df.coalesce(1), _metrics_root(root), "run_date", run_date)


def raw_log_path(root: str, run_date) -> str:
    """Folder of one run date's raw JSON Lines log."""
    return f"{root.rstrip('/')}/raw/watch_logs_{as_date(run_date).isoformat()}"


def read_raw(spark: SparkSession, root: str, run_date, keep_corrupt: bool = False) -> DataFrame:
    """One run date's raw log parsed with the declared schema; a missing log is an error.

    With ``keep_corrupt`` the rows keep ``is_corrupt`` and the raw ``line``.
    """
    lines = read_raw_json(spark, raw_log_path(root, run_date), run_date)
    parsed = parse_lines(lines)
    if keep_corrupt:
        return parsed.join(lines.select("source_file", "line_no", "line"), ["source_file", "line_no"])
    return parsed.drop("is_corrupt")


def run_daily(spark: SparkSession, root: str, run_date) -> DataFrame:
    """The whole day from the raw log under ``root``, by :func:`daily_run`."""
    d = as_date(run_date)
    lines = read_raw_json(spark, raw_log_path(root, d), d)
    return daily_run(spark, lines, d, root)


def clean_job(spark: SparkSession, lines: DataFrame, run_date, root: str) -> DataFrame:
    """Parse and clean one run date's lines and replace its clean partition."""
    d = as_date(run_date)
    write_clean(clean_lines(lines.where(F.col("run_date") == F.lit(d))), root, d)
    return read_clean(spark, root, d)


def agg_job(spark: SparkSession, events: DataFrame, run_date, metrics_root: str) -> DataFrame:
    """Aggregate one run date's staged events and replace its metrics partition."""
    d = as_date(run_date)
    day = clean_events(events.where(F.col("run_date") == F.lit(d)))
    metrics = daily_metrics(day, by=("event_date", "country", "device"))
    # At most (event dates x 6 countries x 5 devices) rows: one file is enough.
    replace_partition(metrics.coalesce(1), metrics_root, "run_date", d)
    return read_range(spark, metrics_root, METRICS_SCHEMA, "run_date", d, d)


def run_dates(spark: SparkSession, lines: DataFrame, start, end, root: str, min_rows: int = 1):
    """Run the daily pipeline for every run date in ``start..end``.

    Returns ``(metrics, failed)``: the stored metrics of the range and the run
    dates whose gate failed.  Failed dates keep their clean partition (empty
    or too small) and get an empty metrics partition.
    """
    dates = date_range(start, end)
    if not dates:
        return read_metrics(spark, root, start, end), []
    s, e = dates[0], dates[-1]
    clean = clean_lines(lines.where(F.col("run_date").between(F.lit(s), F.lit(e))))
    write_partitions(clean, _clean_root(root), "run_date", MAX_RECORDS_PER_FILE)

    # Rows of an earlier run stay where a date has no lines any more, unless they are cleared.
    with_lines = lines.where(F.col("run_date").between(F.lit(s), F.lit(e)) & (trimmed("line") != ""))
    delivered = {r["run_date"] for r in with_lines.select("run_date").distinct().collect()}
    empty_clean = spark.createDataFrame([], CLEAN_LINE_SCHEMA)
    for d in dates:
        if d not in delivered:
            replace_partition(empty_clean, _clean_root(root), "run_date", d)

    stored = read_clean(spark, root, s, e)
    counts = {r["run_date"]: r["n"] for r in stored.groupBy("run_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    passed = [d for d in dates if counts.get(d, 0) >= min_rows]
    failed = [d for d in dates if counts.get(d, 0) < min_rows]
    if passed:
        metrics = daily_metrics(stored.where(F.col("run_date").isin(passed)))
        write_partitions(metrics.select(*METRIC_COLUMNS), _metrics_root(root), "run_date")
    empty_metrics = spark.createDataFrame([], METRICS_SCHEMA)
    for d in failed:
        replace_partition(empty_metrics, _metrics_root(root), "run_date", d)

    status = spark.createDataFrame(
        [(d, int(counts.get(d, 0)), d in passed, "ok" if d in passed else "gate_failed") for d in dates],
        RUNS_SCHEMA,
    )
    write_partitions(status, _runs_root(root), "run_date")
    return read_metrics(spark, root, s, e), failed


def daily_run(spark: SparkSession, lines: DataFrame, run_date, root: str, min_rows: int = 1) -> DataFrame:
    """Run one day end to end.

    The gate counts the clean rows while they are written.  If it fails, the date's
    stored metrics are cleared, so none of an earlier delivery remain, and
    :class:`GateFailed` is raised.
    """
    d = as_date(run_date)
    written = Observation()
    clean = clean_lines(lines.where(F.col("run_date") == F.lit(d)))
    write_clean(clean.observe(written, F.count(F.lit(1)).alias("rows")), root, d)
    rows = written.get.get("rows", 0)
    if rows < min_rows:
        replace_partition(spark.createDataFrame([], METRICS_SCHEMA), _metrics_root(root), "run_date", d)
        raise GateFailed(f"run date {d}: {rows} clean rows, fewer than {min_rows}")
    write_metrics(daily_metrics(read_clean(spark, root, d)), root, d)
    return read_metrics(spark, root, d)


def backfill_daily_runs(spark: SparkSession, lines: DataFrame, start, end, root: str) -> DataFrame:
    """Run every date of ``start..end``; a date whose gate fails does not stop the others.

    Restarting after a stop with the same range replaces the same partitions
    again, so no date is lost or counted twice.  Failed dates are listed in
    the run log (:func:`read_runs`).
    """
    metrics, _ = run_dates(spark, lines, start, end, root)
    return metrics


def _clean_lines_sql(where: str) -> str:
    return f"""
SELECT run_date, source_file, line_no, user_id, title_id,
       CAST(CASE WHEN watch_time_sec >= 0 THEN watch_time_sec ELSE 0 END AS BIGINT) AS watch_time_sec,
       CASE WHEN device IN ('ios', 'android', 'web', 'tv') THEN device ELSE 'other' END AS device,
       CASE WHEN country IN ('KR', 'US', 'JP', 'TW', 'TH') THEN country ELSE 'UNKNOWN' END AS country,
       ts,
       CASE WHEN regexp_matches(ts, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ]|$)')
            THEN TRY_CAST(substr(ts, 1, 10) AS DATE) END AS event_date
FROM ({PARSED_LINES_SQL}) p
WHERE {where}
"""


_LATEST_LINES = "run_date = (SELECT max(run_date) FROM view_log_lines)"

# Reference SQL (DuckDB dialect) of the daily jobs on the latest run date.
CLEAN_JOB_SQL = _clean_lines_sql(_LATEST_LINES)

DAILY_RUN_SQL = f"""
SELECT run_date, event_date, country, device, COUNT(DISTINCT user_id) AS dau,
       CAST(SUM(watch_time_sec) AS BIGINT) AS total_watch_sec, COUNT(*) AS events
FROM ({CLEAN_JOB_SQL}) c GROUP BY 1, 2, 3, 4
"""

BACKFILL_DAILY_RUNS_SQL = f"""
SELECT run_date, event_date, country, device, COUNT(DISTINCT user_id) AS dau,
       CAST(SUM(watch_time_sec) AS BIGINT) AS total_watch_sec, COUNT(*) AS events
FROM ({_clean_lines_sql("true")}) c GROUP BY 1, 2, 3, 4
"""


AGG_JOB_SQL = f"""
SELECT * FROM ({DAILY_METRICS_SQL}) m WHERE run_date = (SELECT max(run_date) FROM view_events)
"""

# Clean rows of every run date's lines (what the continuous ingest stores).
STREAMED_CLEAN_SQL = _clean_lines_sql("true")
