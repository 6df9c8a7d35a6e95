"""Audience reports: active users per day, week and month, trends and churn.

All of them start from *user-days*, the distinct (user, day) pairs of clean
events with a known user and event date.  Events are dealt out by user and day
before they are made distinct: an account holding 1 % of all rows is spread over
the days it was active, and no task holds the users of a whole file.  Windows are
partitioned by user (bounded by the calendar per user) or by a scope whose
rows are already aggregated per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlog.operators.clean import CLEAN_EVENTS_SQL, active_events

ALL_COUNTRIES = "ALL"


def user_days(clean: DataFrame, *extra: str) -> DataFrame:
    """Distinct (user_id, event_date, *extra) of events with a user and a date."""
    return active_events(clean).select("user_id", "event_date", *extra).repartition("event_date", "user_id").distinct()


def with_first_date(days: DataFrame) -> DataFrame:
    """Add ``first_date``, the user's first active date over the whole input."""
    return days.withColumn("first_date", F.min("event_date").over(Window.partitionBy("user_id")))


def daily_viewers(clean: DataFrame) -> DataFrame:
    """Exact daily active users per event date: overall, by country, by device."""
    level = F.when(F.col("level") == "all", F.lit("total")).otherwise(F.col("level"))
    totals = dau_cube(clean).where(F.col("level") != "country,device")
    return totals.select("event_date", level.alias("level"), "country", "device", "dau")


def _one_per(keys: list[str], order: list[str]) -> Column:
    """1 for the first row of each group of ``keys``, 0 for the others."""
    rows = Window.partitionBy(*keys).orderBy(*order)
    return F.when(F.row_number().over(rows) == 1, 1).otherwise(0)


def dau_cube(clean: DataFrame) -> DataFrame:
    """Distinct viewers, events and watch time per day for every country/device subtotal.

    Events are dealt out by user and day before anything is grouped, so no task holds
    the users of all the events that it reads.  Where a user has several rows a day, one of
    them counts for each subtotal: viewers then add up like events, and every level comes
    from one small table of countries and devices.
    """
    seen = active_events(clean).repartition("event_date", "user_id").groupBy("event_date", "user_id", "country", "device").agg(
        F.count(F.lit(1)).alias("events"), F.sum("watch_time_sec").alias("watch")
    )
    user_day = ["event_date", "user_id"]
    counted = seen.select(
        "*",
        F.lit(1).alias("in_both"),
        _one_per([*user_day, "country"], ["device"]).alias("in_country"),
        _one_per([*user_day, "device"], ["country"]).alias("in_device"),
        _one_per(user_day, ["country", "device"]).alias("in_all"),
    )
    sums = [F.sum(c).alias(c) for c in ("in_both", "in_country", "in_device", "in_all", "events", "watch")]
    grouped = counted.groupBy("event_date", "country", "device").agg(*sums).groupingSets(
        [
            ["event_date", "country", "device"],
            ["event_date", "country"],
            ["event_date", "device"],
            ["event_date"],
        ],
        "event_date",
        "country",
        "device",
    )
    out = grouped.agg(F.grouping_id().alias("gid"), *sums)

    def by_level(both, country, device, everyone) -> Column:
        gid = F.col("gid")
        return F.when(gid == 0, both).when(gid == 1, country).when(gid == 2, device).otherwise(everyone)

    return out.select(
        "event_date",
        by_level(*map(F.lit, ("country,device", "country", "device", "all"))).alias("level"),
        "country",
        "device",
        by_level(*map(F.col, ("in_both", "in_country", "in_device", "in_all"))).alias("dau"),
        "events",
        F.col("watch").cast("bigint").alias("total_watch_sec"),
    )


def country_dau_trend(clean: DataFrame) -> DataFrame:
    """Daily active users per country and the change from the previous calendar day."""
    dau = active_events(clean).groupBy("event_date", "country").agg(
        F.count_distinct("user_id").alias("dau")
    )
    w = Window.partitionBy("country").orderBy("event_date")
    prev_date = F.lag("event_date").over(w)
    prev_dau = F.lag("dau").over(w)
    change = F.when(F.datediff("event_date", prev_date) == 1, F.col("dau") - prev_dau)
    return dau.select("event_date", "country", "dau", change.cast("bigint").alias("dau_change"))


def new_vs_returning(clean: DataFrame) -> DataFrame:
    """New (first active date) versus returning viewers per day."""
    days = with_first_date(user_days(clean))
    is_new = F.col("event_date") == F.col("first_date")
    out = days.groupBy("event_date").agg(
        F.count_if(is_new).alias("new_users"), F.count_if(~is_new).alias("returning_users")
    )
    return out.withColumn(
        "new_ratio", F.col("new_users") / (F.col("new_users") + F.col("returning_users"))
    )


def rolling_active_users(days: DataFrame, window_days: int, scope: str | None = None) -> DataFrame:
    """Distinct users active in the ``window_days`` days ending on each date.

    Works on user-days without multiplying them by the window: each user's
    active dates are merged into coverage intervals ``[first, last + W - 1]``,
    a +1/-1 sweep over interval ends gives the count per date, and only the
    dates where the count is positive are expanded (bounded by the calendar
    per scope).  Returns ``(scope, event_date, active_users)``.
    """
    by = [scope] if scope else []
    w_user = Window.partitionBy(*by, "user_id").orderBy("event_date")
    prev = F.lag("event_date").over(w_user)
    gaps = days.withColumn(
        "new_run",
        F.when(prev.isNull() | (F.datediff("event_date", prev) > window_days), 1).otherwise(0),
    ).withColumn(
        "run_id", F.sum("new_run").over(w_user.rowsBetween(Window.unboundedPreceding, 0))
    )
    runs = gaps.groupBy(*by, "user_id", "run_id").agg(
        F.min("event_date").alias("start"), F.max("event_date").alias("last")
    )
    deltas = runs.select(*by, F.col("start").alias("d"), F.lit(1).alias("delta")).unionByName(
        runs.select(*by, F.date_add("last", window_days).alias("d"), F.lit(-1).alias("delta"))
    )
    changes = deltas.groupBy(*by, "d").agg(F.sum("delta").alias("delta"))
    w_day = Window.partitionBy(*by).orderBy("d")
    level = changes.withColumn(
        "active_users", F.sum("delta").over(w_day.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("next_d", F.lead("d").over(w_day))
    spans = level.where(F.col("active_users") > 0).select(
        *by,
        F.explode(F.sequence("d", F.date_sub("next_d", 1))).alias("event_date"),
        F.col("active_users").cast("bigint").alias("active_users"),
    )
    return spans


def weekly_active_users(clean: DataFrame, window_days: int = 7) -> DataFrame:
    """Rolling seven-day active users per observed date, per country and for 'ALL'."""
    days = user_days(clean, "country")
    scoped = days.select("user_id", "event_date", "country").unionByName(
        days.select("user_id", "event_date", F.lit(ALL_COUNTRIES).alias("country")).distinct()
    )
    observed = days.select("event_date").distinct()
    rolling = rolling_active_users(scoped, window_days, "country")
    return rolling.join(F.broadcast(observed), "event_date", "left_semi").select(
        "event_date", "country", F.col("active_users").alias("wau")
    )


def monthly_active_users(clean: DataFrame) -> DataFrame:
    """Distinct active users per calendar month, per country and for 'ALL'."""
    return monthly_users(clean, F.count_distinct("user_id"), "mau")


def monthly_users(clean: DataFrame, measure, name: str) -> DataFrame:
    """``measure`` of active events per (month, country) and per month for 'ALL'."""
    rows = active_events(clean).withColumn("month", F.trunc("event_date", "month"))
    out = rows.groupingSets([["month", "country"], ["month"]], "month", "country").agg(
        F.grouping_id().alias("gid"), measure.alias(name)
    )
    country = F.when(F.col("gid") == 1, F.lit(ALL_COUNTRIES)).otherwise(F.col("country"))
    return out.select("month", country.alias("country"), name)


def dau_mau_ratio(clean: DataFrame, window_days: int = 30) -> DataFrame:
    """Daily active users over users active in the trailing thirty days."""
    days = user_days(clean)
    dau = days.groupBy("event_date").agg(F.count(F.lit(1)).alias("dau"))
    mau = rolling_active_users(days, window_days).withColumnRenamed("active_users", "mau_30")
    return dau.join(mau, "event_date").select(
        "event_date", "dau", "mau_30", (F.col("dau") / F.col("mau_30")).alias("stickiness")
    )


def reactivated_users(clean: DataFrame, gap: int = 7) -> DataFrame:
    """Per day, active users split into new, continuing and reactivated after a break."""
    days = user_days(clean)
    prev = F.lag("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))
    status = (
        F.when(prev.isNull(), F.lit("new"))
        .when(F.datediff("event_date", prev) > gap, F.lit("reactivated"))
        .otherwise(F.lit("continuing"))
    )
    return (
        days.withColumn("status", status)
        .groupBy("event_date", "status")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def churned_users(clean: DataFrame, as_of, idle_days: int = 14) -> DataFrame:
    """Users whose last activity up to ``as_of`` is at least ``idle_days`` old."""
    as_of = F.lit(as_of).cast("date")
    users = (
        active_events(clean)
        .where(F.col("event_date") <= as_of)
        .groupBy("user_id")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.count(F.lit(1)).alias("events"),
            F.sum("watch_time_sec").cast("bigint").alias("total_watch_sec"),
        )
    )
    idle = F.datediff(as_of, "last_date")
    return users.where(idle >= idle_days).select(
        "user_id", "first_date", "last_date", idle.cast("int").alias("idle"), "events", "total_watch_sec"
    )


def activity_streaks(clean: DataFrame) -> DataFrame:
    """Longest and current runs of consecutive active days per user."""
    days = user_days(clean)
    w_user = Window.partitionBy("user_id")
    island = F.date_sub("event_date", F.row_number().over(w_user.orderBy("event_date")).cast("int"))
    streaks = (
        days.withColumn("island", island)
        .groupBy("user_id", "island")
        .agg(
            F.min("event_date").alias("start"),
            F.max("event_date").alias("end"),
            F.count(F.lit(1)).cast("int").alias("length"),
        )
    )
    ranked = (
        streaks.withColumn("rk", F.row_number().over(w_user.orderBy(F.desc("length"), "start")))
        .withColumn("last_date", F.max("end").over(w_user))
        .withColumn("active_days", F.sum("length").over(w_user).cast("bigint"))
        .withColumn(
            "current_streak",
            F.max(F.when(F.col("end") == F.col("last_date"), F.col("length"))).over(w_user),
        )
    )
    return ranked.where(F.col("rk") == 1).select(
        "user_id",
        F.col("length").alias("longest_streak"),
        F.col("start").alias("longest_start"),
        F.col("current_streak").cast("int").alias("current_streak"),
        "last_date",
        "active_days",
    )


def device_watch_share(clean: DataFrame) -> DataFrame:
    """Each device's share of a day's watch time within each country."""
    per = (
        clean.where(F.col("event_date").isNotNull())
        .groupBy("event_date", "country", "device")
        .agg(
            F.sum("watch_time_sec").cast("bigint").alias("total_watch_sec"),
            F.count(F.lit(1)).alias("events"),
        )
    )
    day_total = F.sum("total_watch_sec").over(Window.partitionBy("event_date", "country"))
    return per.withColumn(
        "share", F.when(day_total != 0, F.col("total_watch_sec") / day_total)
    )


ACTIVE_USER_DAYS_CTES = f"""
  clean AS ({CLEAN_EVENTS_SQL}),
  act AS (SELECT * FROM clean WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
  days AS (SELECT DISTINCT user_id, event_date FROM act),
  firsts AS (SELECT user_id, min(event_date) AS first_date FROM days GROUP BY user_id)
"""

DAILY_VIEWERS_SQL = f"""
WITH {ACTIVE_USER_DAYS_CTES}
SELECT event_date, 'total' AS level, NULL AS country, NULL AS device, COUNT(DISTINCT user_id) AS dau
FROM act GROUP BY event_date
UNION ALL
SELECT event_date, 'country', country, NULL, COUNT(DISTINCT user_id) FROM act GROUP BY event_date, country
UNION ALL
SELECT event_date, 'device', NULL, device, COUNT(DISTINCT user_id) FROM act GROUP BY event_date, device
"""

DAU_CUBE_SQL = f"""
WITH {ACTIVE_USER_DAYS_CTES}
SELECT event_date, 'country,device' AS level, country, device,
       COUNT(DISTINCT user_id) AS dau, COUNT(*) AS events, CAST(SUM(watch_time_sec) AS BIGINT) AS total_watch_sec
FROM act GROUP BY event_date, country, device
UNION ALL
SELECT event_date, 'country', country, NULL, COUNT(DISTINCT user_id), COUNT(*), CAST(SUM(watch_time_sec) AS BIGINT)
FROM act GROUP BY event_date, country
UNION ALL
SELECT event_date, 'device', NULL, device, COUNT(DISTINCT user_id), COUNT(*), CAST(SUM(watch_time_sec) AS BIGINT)
FROM act GROUP BY event_date, device
UNION ALL
SELECT event_date, 'all', NULL, NULL, COUNT(DISTINCT user_id), COUNT(*), CAST(SUM(watch_time_sec) AS BIGINT)
FROM act GROUP BY event_date
"""

COUNTRY_DAU_TREND_SQL = f"""
WITH {ACTIVE_USER_DAYS_CTES},
  d AS (SELECT event_date, country, COUNT(DISTINCT user_id) AS dau FROM act GROUP BY 1, 2)
SELECT a.event_date, a.country, a.dau, a.dau - b.dau AS dau_change
FROM d a LEFT JOIN d b ON b.country = a.country AND b.event_date = a.event_date - 1
"""

NEW_VS_RETURNING_SQL = f"""
WITH {ACTIVE_USER_DAYS_CTES}
SELECT d.event_date,
       COUNT(*) FILTER (WHERE d.event_date = f.first_date) AS new_users,
       COUNT(*) FILTER (WHERE d.event_date > f.first_date) AS returning_users,
       (COUNT(*) FILTER (WHERE d.event_date = f.first_date)) / COUNT(*) AS new_ratio
FROM days d JOIN firsts f USING (user_id)
GROUP BY d.event_date
"""

WEEKLY_ACTIVE_USERS_SQL = f"""
WITH {ACTIVE_USER_DAYS_CTES},
  cdays AS (SELECT DISTINCT user_id, country, event_date FROM act),
  obs AS (SELECT DISTINCT event_date FROM act)
SELECT o.event_date, c.country, COUNT(DISTINCT c.user_id) AS wau
FROM obs o JOIN cdays c ON c.event_date BETWEEN o.event_date - 6 AND o.event_date
GROUP BY 1, 2
UNION ALL
SELECT o.event_date, 'ALL', COUNT(DISTINCT c.user_id)
FROM obs o JOIN cdays c ON c.event_date BETWEEN o.event_date - 6 AND o.event_date
GROUP BY 1
"""

MONTHLY_ACTIVE_USERS_SQL = f"""
WITH {ACTIVE_USER_DAYS_CTES}
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, country, COUNT(DISTINCT user_id) AS mau
FROM act GROUP BY 1, 2
UNION ALL
SELECT CAST(date_trunc('month', event_date) AS DATE), 'ALL', COUNT(DISTINCT user_id)
FROM act GROUP BY 1
"""

DAU_MAU_RATIO_SQL = f"""
WITH {ACTIVE_USER_DAYS_CTES},
  obs AS (SELECT event_date, COUNT(*) AS dau FROM days GROUP BY 1),
  m AS (SELECT o.event_date, COUNT(DISTINCT d.user_id) AS mau_30
        FROM obs o JOIN days d ON d.event_date BETWEEN o.event_date - 29 AND o.event_date GROUP BY 1)
SELECT o.event_date, o.dau, m.mau_30, o.dau / m.mau_30 AS stickiness
FROM obs o JOIN m USING (event_date)
"""

REACTIVATED_USERS_SQL = f"""
WITH {ACTIVE_USER_DAYS_CTES},
  s AS (SELECT event_date,
               CASE WHEN prev IS NULL THEN 'new'
                    WHEN event_date - prev > 7 THEN 'reactivated'
                    ELSE 'continuing' END AS status
        FROM (SELECT user_id, event_date,
                     lag(event_date) OVER (PARTITION BY user_id ORDER BY event_date) AS prev
              FROM days))
SELECT event_date, status, COUNT(*) AS users FROM s GROUP BY 1, 2
"""

CHURNED_USERS_SQL = f"""
WITH {ACTIVE_USER_DAYS_CTES}
SELECT user_id, min(event_date) AS first_date, max(event_date) AS last_date,
       CAST(DATE '2025-10-31' - max(event_date) AS INTEGER) AS idle,
       COUNT(*) AS events, CAST(SUM(watch_time_sec) AS BIGINT) AS total_watch_sec
FROM act WHERE event_date <= DATE '2025-10-31'
GROUP BY user_id
HAVING DATE '2025-10-31' - max(event_date) >= 14
"""

ACTIVITY_STREAKS_SQL = f"""
WITH {ACTIVE_USER_DAYS_CTES},
  isl AS (SELECT user_id, event_date,
                 event_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_date) AS INTEGER) AS island
          FROM days),
  st AS (SELECT user_id, min(event_date) AS start, max(event_date) AS "end", CAST(COUNT(*) AS INTEGER) AS length
         FROM isl GROUP BY user_id, island),
  r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY length DESC, start) AS rk,
               max("end") OVER (PARTITION BY user_id) AS last_date,
               SUM(length) OVER (PARTITION BY user_id) AS active_days
        FROM st)
SELECT r.user_id, r.length AS longest_streak, r.start AS longest_start,
       (SELECT s2.length FROM st s2 WHERE s2.user_id = r.user_id AND s2."end" = r.last_date) AS current_streak,
       r.last_date, CAST(r.active_days AS BIGINT) AS active_days
FROM r WHERE rk = 1
"""

DEVICE_WATCH_SHARE_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
  p AS (SELECT event_date, country, device, CAST(SUM(watch_time_sec) AS BIGINT) AS total_watch_sec,
               COUNT(*) AS events
        FROM clean WHERE event_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CASE WHEN SUM(total_watch_sec) OVER (PARTITION BY event_date, country) <> 0
               THEN total_watch_sec / SUM(total_watch_sec) OVER (PARTITION BY event_date, country) END AS share
FROM p
"""
