"""Daily metrics: distinct viewers, watch time and events per group.

``dau`` is an exact distinct count.  Spark plans a single distinct aggregate
as partial aggregation on (group, user), a shuffle on (group, user), then a
shuffle on the group alone; the first shuffle spreads a hot group (one
country/device holding a third of the rows) over many tasks, so no salting is
needed.  Distinct users never add up across groups or run dates, so every
roll-up that needs ``dau`` is computed from events, never by summing stored
``dau``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlog.operators.clean import CLEAN_EVENTS_SQL

METRIC_KEYS = ("run_date", "event_date", "country", "device")
METRIC_COLUMNS = METRIC_KEYS + ("dau", "total_watch_sec", "events")


def active_users(col: str = "user_id") -> Column:
    """Exact number of distinct non-null users."""
    return F.count_distinct(F.col(col)).alias("dau")


def total_watch_time(col: str = "watch_time_sec") -> Column:
    """Sum of (cleaned) watch time as a 64-bit integer."""
    return F.sum(F.col(col)).cast("bigint").alias("total_watch_sec")


def event_count() -> Column:
    """All rows, copies, null users and zero-second views included."""
    return F.count(F.lit(1)).alias("events")


def daily_metrics(clean: DataFrame, by=METRIC_KEYS) -> DataFrame:
    """``dau``, ``total_watch_sec`` and ``events`` per observed group of ``by``.

    A null key is a group of its own and unobserved groups do not appear.
    """
    return clean.groupBy(*by).agg(active_users(), total_watch_time(), event_count())


def restated_daily_metrics(clean: DataFrame) -> DataFrame:
    """Metrics by event date, country and device over all run dates together.

    ``dau`` is distinct over all deliveries of a day (not a sum of per-run
    counts); ``late_events`` counts rows delivered after their event date.
    """
    return (
        clean.where(F.col("event_date").isNotNull())
        .groupBy("event_date", "country", "device")
        .agg(
            active_users(),
            total_watch_time(),
            event_count(),
            F.count_if(F.col("run_date") > F.col("event_date")).alias("late_events"),
        )
    )


def metrics_history(clean: DataFrame) -> DataFrame:
    """Every version of the restated metrics: one row per run date and group that it delivered rows for.

    ``dau``, ``total_watch_sec`` and ``events`` cover all deliveries up to the run date;
    ``added_events`` are its own.  A user counts from the first run date on that
    delivered a row of theirs in the group, so distinct users become a running sum.
    """
    group = ["event_date", "country", "device"]
    delivered = (
        clean.where(F.col("event_date").isNotNull())
        .groupBy(*group, "user_id", "run_date")
        .agg(total_watch_time(), event_count())
    )
    first_run = F.min("run_date").over(Window.partitionBy(*group, "user_id"))
    new_user = (F.col("run_date") == F.col("first_run")) & F.col("user_id").isNotNull()
    added = delivered.withColumn("first_run", first_run).groupBy(*group, "run_date").agg(
        F.count_if(new_user).alias("dau"), F.sum("total_watch_sec").alias("total_watch_sec"), F.sum("events").alias("added_events")
    )
    so_far = Window.partitionBy(*group).orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    return added.select(
        "run_date", *group,
        F.sum("dau").over(so_far).alias("dau"),
        F.sum("total_watch_sec").over(so_far).alias("total_watch_sec"),
        F.sum("added_events").over(so_far).alias("events"),
        "added_events",
    )


def event_date_rollup_from_store(store: DataFrame) -> DataFrame:
    """Stored metrics summed across run dates per (event_date, country, device).

    ``max_run_dau`` is only a lower bound of the day's distinct viewers.
    """
    return store.groupBy("event_date", "country", "device").agg(
        F.sum("total_watch_sec").cast("bigint").alias("total_watch_sec"),
        F.sum("events").cast("bigint").alias("events"),
        F.count_distinct("run_date").alias("run_dates"),
        F.max("dau").cast("bigint").alias("max_run_dau"),
    )


def read_metrics_range(store: DataFrame, start, end) -> DataFrame:
    """Stored metric rows with ``start <= run_date <= end`` (pruned at the scan)."""
    return store.where(F.col("run_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def delivery_volume_drift(clean: DataFrame, window: int = 7) -> DataFrame:
    """Events of each run date, country and device against the mean of the days before.

    Every calendar day between the first and the last run date has a row for every
    group, so a missing feed shows as 0 events and counts as such in later means.
    """
    counts = clean.groupBy("run_date", "country", "device").agg(event_count())
    first, last = counts.agg(F.min("run_date")).scalar(), counts.agg(F.max("run_date")).scalar()
    groups = counts.select("country", "device").distinct()
    every_day = groups.withColumn("run_date", F.explode(F.sequence(first, last)))
    before = Window.partitionBy("country", "device").orderBy("run_date").rowsBetween(-window, -1)
    return (
        every_day.join(counts, ["run_date", "country", "device"], "left")
        .fillna(0, "events")
        .withColumn("usual_events", F.avg("events").over(before))
        .withColumn("ratio", F.when(F.col("usual_events") > 0, F.col("events") / F.col("usual_events")))
    )


def metrics_reconciliation(store: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Every group that differs between stored and recomputed metrics.

    Only run dates present on both sides are compared; a null event date
    matches a null.  ``status`` is ``only_stored``, ``only_recomputed`` or
    ``different``.
    """
    both = store.select("run_date").distinct().join(
        recomputed.select("run_date").distinct(), "run_date", "left_semi"
    )
    s = store.join(both, "run_date", "left_semi").alias("s")
    r = recomputed.join(both, "run_date", "left_semi").alias("r")
    cond = (
        (F.col("s.run_date") == F.col("r.run_date"))
        & F.col("s.event_date").eqNullSafe(F.col("r.event_date"))
        & (F.col("s.country") == F.col("r.country"))
        & (F.col("s.device") == F.col("r.device"))
    )
    joined = s.join(r, cond, "full_outer")
    in_s = F.col("s.run_date").isNotNull()
    in_r = F.col("r.run_date").isNotNull()
    status = (
        F.when(~in_r, F.lit("only_stored"))
        .when(~in_s, F.lit("only_recomputed"))
        .when(
            (F.col("s.dau") != F.col("r.dau"))
            | (F.col("s.total_watch_sec") != F.col("r.total_watch_sec"))
            | (F.col("s.events") != F.col("r.events")),
            F.lit("different"),
        )
    )

    def key(c: str) -> Column:
        return F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"r.{c}")).alias(c)

    return joined.select(
        key("run_date"),
        key("event_date"),
        key("country"),
        key("device"),
        F.col("s.dau").alias("stored_dau"),
        F.col("r.dau").alias("recomputed_dau"),
        F.col("s.total_watch_sec").alias("stored_total_watch_sec"),
        F.col("r.total_watch_sec").alias("recomputed_total_watch_sec"),
        F.col("s.events").alias("stored_events"),
        F.col("r.events").alias("recomputed_events"),
        status.alias("status"),
    ).where(F.col("status").isNotNull())


def merge_store_by_run_date(store: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Stored rows of run dates not recomputed, plus every recomputed row.

    Whole run dates are replaced: no stored row of a recomputed run date
    survives, even for groups the recomputation lacks.
    """
    kept = store.join(recomputed.select("run_date").distinct(), "run_date", "left_anti")
    return kept.select(*METRIC_COLUMNS).unionByName(recomputed.select(*METRIC_COLUMNS))


def late_arrivals_report(clean: DataFrame) -> DataFrame:
    """Events and users per run date by days between event date and run date."""
    return (
        clean.withColumn("lag_days", F.datediff("run_date", "event_date").cast("int"))
        .groupBy("run_date", "lag_days")
        .agg(event_count(), F.count_distinct("user_id").alias("users"))
    )


_METRICS_BODY = """
       COUNT(DISTINCT user_id) AS dau,
       CAST(SUM(watch_time_sec) AS BIGINT) AS total_watch_sec,
       COUNT(*) AS events
"""

# Reference SQL (DuckDB dialect) for the flagship daily metrics.
DAILY_METRICS_SQL = f"""
SELECT run_date, event_date, country, device,{_METRICS_BODY}
FROM ({CLEAN_EVENTS_SQL}) c
GROUP BY run_date, event_date, country, device
"""

RESTATED_DAILY_METRICS_SQL = f"""
SELECT event_date, country, device,{_METRICS_BODY},
       COUNT(*) FILTER (WHERE run_date > event_date) AS late_events
FROM ({CLEAN_EVENTS_SQL}) c
WHERE event_date IS NOT NULL
GROUP BY event_date, country, device
"""

EVENT_DATE_ROLLUP_FROM_STORE_SQL = """
SELECT event_date, country, device,
       CAST(SUM(total_watch_sec) AS BIGINT) AS total_watch_sec,
       CAST(SUM(events) AS BIGINT) AS events,
       COUNT(DISTINCT run_date) AS run_dates,
       MAX(dau) AS max_run_dau
FROM metrics_store
GROUP BY event_date, country, device
"""

LATE_ARRIVALS_REPORT_SQL = f"""
SELECT run_date, CAST(run_date - event_date AS INTEGER) AS lag_days,
       COUNT(*) AS events, COUNT(DISTINCT user_id) AS users
FROM ({CLEAN_EVENTS_SQL}) c
GROUP BY 1, 2
"""

RECOMPUTED_METRICS_SQL = f"""
SELECT run_date, event_date, country, device,{_METRICS_BODY}
FROM ({CLEAN_EVENTS_SQL}) c
GROUP BY run_date, event_date, country, device
"""

METRICS_RECONCILIATION_SQL = f"""
WITH r AS ({RECOMPUTED_METRICS_SQL}),
     both_dates AS (SELECT DISTINCT run_date FROM metrics_store
                    WHERE run_date IN (SELECT run_date FROM r)),
     s AS (SELECT * FROM metrics_store WHERE run_date IN (SELECT run_date FROM both_dates)),
     rr AS (SELECT * FROM r WHERE run_date IN (SELECT run_date FROM both_dates)),
     j AS (
       SELECT coalesce(s.run_date, rr.run_date) AS run_date,
              CASE WHEN s.run_date IS NOT NULL THEN s.event_date ELSE rr.event_date END AS event_date,
              coalesce(s.country, rr.country) AS country,
              coalesce(s.device, rr.device) AS device,
              s.dau AS stored_dau, rr.dau AS recomputed_dau,
              s.total_watch_sec AS stored_total_watch_sec, rr.total_watch_sec AS recomputed_total_watch_sec,
              s.events AS stored_events, rr.events AS recomputed_events,
              CASE WHEN rr.run_date IS NULL THEN 'only_stored'
                   WHEN s.run_date IS NULL THEN 'only_recomputed'
                   WHEN s.dau <> rr.dau OR s.total_watch_sec <> rr.total_watch_sec OR s.events <> rr.events
                   THEN 'different' END AS status
       FROM s FULL OUTER JOIN rr
         ON s.run_date = rr.run_date AND s.event_date IS NOT DISTINCT FROM rr.event_date
        AND s.country = rr.country AND s.device = rr.device)
SELECT * FROM j WHERE status IS NOT NULL
"""

UPSERT_METRICS_STORE_SQL = f"""
WITH r AS ({RECOMPUTED_METRICS_SQL})
SELECT run_date, event_date, country, device, dau, total_watch_sec, events
FROM metrics_store WHERE run_date NOT IN (SELECT run_date FROM r)
UNION ALL
SELECT * FROM r
"""

# Metrics by event date over rows delivered at most two days after their event date.
LATE_BOUNDED_METRICS_SQL = f"""
SELECT event_date, country, device,{_METRICS_BODY}
FROM ({CLEAN_EVENTS_SQL}) c
WHERE event_date IS NOT NULL AND run_date - event_date <= 2
GROUP BY event_date, country, device
"""

DELIVERY_VOLUME_DRIFT_SQL = f"""
WITH c AS (SELECT run_date, country, device, COUNT(*) AS events FROM ({CLEAN_EVENTS_SQL}) c GROUP BY 1, 2, 3),
  d AS (SELECT CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE) AS run_date FROM c),
  g AS (SELECT DISTINCT country, device FROM c),
  e AS (SELECT d.run_date, g.country, g.device, coalesce(c.events, 0) AS events
        FROM d CROSS JOIN g LEFT JOIN c ON c.run_date = d.run_date AND c.country = g.country AND c.device = g.device),
  u AS (SELECT *, avg(events) OVER (PARTITION BY country, device ORDER BY run_date
                                    ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_events FROM e)
SELECT *, CASE WHEN usual_events > 0 THEN events / usual_events END AS ratio FROM u
"""

# Each version counted anew from all rows delivered by then.
METRICS_HISTORY_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_EVENTS_SQL}) c WHERE event_date IS NOT NULL),
  v AS (SELECT run_date, event_date, country, device, COUNT(*) AS added_events FROM c GROUP BY 1, 2, 3, 4)
SELECT v.run_date, v.event_date, v.country, v.device, COUNT(DISTINCT c.user_id) AS dau,
       CAST(SUM(c.watch_time_sec) AS BIGINT) AS total_watch_sec, COUNT(*) AS events, any_value(v.added_events) AS added_events
FROM v JOIN c ON c.event_date = v.event_date AND c.country = v.country AND c.device = v.device AND c.run_date <= v.run_date
GROUP BY 1, 2, 3, 4
"""
