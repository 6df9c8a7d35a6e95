"""Cohort retention: daily, weekly and rolling.

A user's cohort is their first active date (or week) in the whole input, so
the input must hold the full history; filter the output, not the input.
Everything is computed from user-days: one window per user finds the first
date, and the cohort grid (cohorts x offsets) is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlog.operators.audience import ACTIVE_USER_DAYS_CTES, user_days, with_first_date


def _cells(active: DataFrame, cohort: str, offset: str) -> DataFrame:
    cells = active.groupBy(cohort, offset).agg(F.count(F.lit(1)).alias("retained_users"))
    size = F.max(F.when(F.col(offset) == 0, F.col("retained_users"))).over(Window.partitionBy(cohort))
    return cells.withColumn("cohort_size", size.cast("bigint")).select(
        cohort,
        offset,
        "cohort_size",
        "retained_users",
        (F.col("retained_users") / F.col("cohort_size")).alias("retention_rate"),
    )


def retention(clean: DataFrame) -> DataFrame:
    """Share of each daily cohort active exactly k days after its first date."""
    days = with_first_date(user_days(clean)).select(
        F.col("first_date").alias("cohort_date"),
        F.datediff("event_date", "first_date").cast("int").alias("day_offset"),
    )
    return _cells(days, "cohort_date", "day_offset")


def week_start(date_col) -> F.Column:
    """Monday on or before the date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def weekly_cohort_retention(clean: DataFrame) -> DataFrame:
    """Share of users first seen in a week (weeks start on Monday) active k weeks later."""
    weeks = (
        user_days(clean)
        .select("user_id", week_start("event_date").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    cells = weeks.select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    return _cells(cells, "cohort_week", "week_offset")


def rolling_retention(clean: DataFrame) -> DataFrame:
    """Share of each daily cohort whose last active date is k or more days after the first.

    Users are reduced to (cohort, span) counts; each span row is expanded only
    over the offsets it decides (from the previous span + 1 up to itself), so
    the output costs cohorts x offsets, not users x offsets.
    """
    spans = (
        user_days(clean)
        .groupBy("user_id")
        .agg(F.min("event_date").alias("cohort_date"), F.max("event_date").alias("last_date"))
        .select("cohort_date", F.datediff("last_date", "cohort_date").alias("span"))
        .groupBy("cohort_date", "span")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    w = Window.partitionBy("cohort_date")
    ordered = w.orderBy(F.desc("span"))
    spans = (
        spans.withColumn("retained_users", F.sum("users").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("cohort_size", F.sum("users").over(w))
        .withColumn("prev_span", F.lag("span").over(w.orderBy("span")))
    )
    first_k = F.coalesce(F.col("prev_span") + 1, F.lit(0))
    expanded = spans.select(
        "cohort_date",
        F.explode(F.sequence(first_k, F.col("span"))).alias("k"),
        "cohort_size",
        "retained_users",
    )
    return expanded.select(
        "cohort_date",
        F.col("k").cast("int").alias("day_offset"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.col("retained_users").cast("bigint").alias("retained_users"),
        (F.col("retained_users") / F.col("cohort_size")).alias("retention_rate"),
    )


RETENTION_SQL = f"""
WITH {ACTIVE_USER_DAYS_CTES},
  cells AS (SELECT f.first_date AS cohort_date, CAST(d.event_date - f.first_date AS INTEGER) AS day_offset,
                   COUNT(*) AS retained_users
            FROM days d JOIN firsts f USING (user_id) GROUP BY 1, 2),
  sizes AS (SELECT first_date AS cohort_date, COUNT(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT c.cohort_date, c.day_offset, s.cohort_size, c.retained_users,
       c.retained_users / s.cohort_size AS retention_rate
FROM cells c JOIN sizes s USING (cohort_date)
"""

WEEKLY_COHORT_RETENTION_SQL = f"""
WITH {ACTIVE_USER_DAYS_CTES},
  wk AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week FROM days),
  fw AS (SELECT user_id, min(week) AS cohort_week FROM wk GROUP BY 1),
  cells AS (SELECT fw.cohort_week, CAST((wk.week - fw.cohort_week) / 7 AS INTEGER) AS week_offset,
                   COUNT(*) AS retained_users
            FROM wk JOIN fw USING (user_id) GROUP BY 1, 2),
  sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM fw GROUP BY 1)
SELECT c.cohort_week, c.week_offset, s.cohort_size, c.retained_users,
       c.retained_users / s.cohort_size AS retention_rate
FROM cells c JOIN sizes s USING (cohort_week)
"""

ROLLING_RETENTION_SQL = f"""
WITH {ACTIVE_USER_DAYS_CTES},
  u AS (SELECT user_id, min(event_date) AS cohort_date, max(event_date) AS last_date FROM days GROUP BY 1),
  sizes AS (SELECT cohort_date, COUNT(*) AS cohort_size, max(last_date - cohort_date) AS max_span
            FROM u GROUP BY 1),
  grid AS (SELECT cohort_date, cohort_size, CAST(k AS INTEGER) AS day_offset
           FROM sizes, range(0, max_span + 1) r(k))
SELECT g.cohort_date, g.day_offset, g.cohort_size, COUNT(*) AS retained_users,
       COUNT(*) / g.cohort_size AS retention_rate
FROM grid g JOIN u ON u.cohort_date = g.cohort_date AND u.last_date >= g.cohort_date + g.day_offset
GROUP BY 1, 2, 3
"""
