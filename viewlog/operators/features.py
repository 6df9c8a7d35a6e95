"""Features of every viewing as they were known before its day.

A model trained on features that already contain the day it is to predict looks better
than it is.  Here an event counts from the day after it was both watched and delivered,
so late deliveries never leak into the past either.  All sums are running totals over
days, with one row per user, title and day, so no viewing is joined with its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlog.operators.clean import CLEAN_EVENTS_SQL, drop_incomplete_events

# Days before a viewing in which a title's viewers are counted.
VIEWER_DAYS = 7


def recent_viewers(viewed: DataFrame, days: int = VIEWER_DAYS) -> DataFrame:
    """Distinct users per title and day who were known to have watched it in the ``days`` days before.

    Each viewing makes its user count for a span of days.  A user's spans for a title
    are trimmed so that they don't overlap; what is left can simply be counted.
    """
    spans = viewed.groupBy("title_id", "user_id", "event_date").agg(
        F.date_add(F.greatest("event_date", F.min("run_date")), 1).alias("since")
    ).withColumn("until", F.date_add("event_date", days)).where("since <= until")
    earlier = Window.partitionBy("title_id", "user_id").orderBy("since", "until").rowsBetween(Window.unboundedPreceding, -1)
    since = F.greatest("since", F.date_add(F.max("until").over(earlier), 1))  # greatest skips nulls
    return (
        spans.withColumn("since", since).where("since <= until")
        .select("title_id", F.explode(F.sequence("since", "until")).alias("day"))
        .groupBy("title_id", "day").agg(F.count(F.lit(1)).alias("viewers"))
    )


def features_at_viewing(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per user, title and day of viewing: its watch time and what was known before that day.

    ``catalog`` holds one row per title with its ``genre``.
    """
    viewed = drop_incomplete_events(clean)
    # Each event is something to learn on its own day, and something known from when it was delivered.
    moment = "struct({} AS day, {} AS watch_sec, {} AS events, {} AS known_sec, {} AS latest)".format
    to_learn = moment("event_date", "watch_time_sec", "0L", "0L", "DATE(NULL)")
    known = moment("greatest(event_date, run_date)", "BIGINT(NULL)", "1L", "watch_time_sec", "event_date")
    days = (
        viewed.selectExpr("user_id", "title_id", f"inline(array({to_learn}, {known}))")
        .groupBy("user_id", "title_id", "day")
        .agg(
            F.sum("watch_sec").alias("watch_sec"), F.sum("events").alias("events"),
            F.sum("known_sec").alias("known_sec"), F.max("latest").alias("latest"),
        )
        .join(catalog.select("title_id", "genre"), "title_id", "left")
        .withColumn("day_no", F.unix_date("day"))
    )

    def before(*keys: str):
        return Window.partitionBy(*keys).orderBy("day_no").rangeBetween(Window.unboundedPreceding, -1)

    by_user = before("user_id")
    described = days.select(
        "user_id", "title_id", "day", "watch_sec", "genre",
        F.coalesce(F.sum("events").over(by_user), F.lit(0)).alias("user_events"),
        F.coalesce(F.sum("known_sec").over(by_user), F.lit(0)).alias("user_watch_sec"),
        F.datediff("day", F.max("latest").over(by_user)).alias("recency_days"),
        F.coalesce(F.sum("events").over(before("user_id", "title_id")), F.lit(0)).alias("pair_events"),
        F.coalesce(F.sum("known_sec").over(before("user_id", "genre")), F.lit(0)).alias("genre_sec"),
    ).where(F.col("watch_sec").isNotNull())
    share = F.when(F.col("genre").isNotNull() & (F.col("user_watch_sec") != 0), F.col("genre_sec") / F.col("user_watch_sec"))
    return described.join(recent_viewers(viewed), ["title_id", "day"], "left").select(
        "user_id", "title_id", F.col("day").alias("event_date"), "watch_sec", "user_events", "user_watch_sec",
        "recency_days", "pair_events", F.coalesce("viewers", F.lit(0)).alias("title_viewers_7d"), share.alias("genre_share"),
    )


# Reference SQL (DuckDB dialect) over view_events and title_catalog: every viewing joined with its history.
FEATURES_AT_VIEWING_SQL = f"""
WITH v AS (SELECT * FROM ({CLEAN_EVENTS_SQL}) c
           WHERE user_id IS NOT NULL AND title_id IS NOT NULL AND event_date IS NOT NULL),
  t AS (SELECT user_id, title_id, event_date, CAST(SUM(watch_time_sec) AS BIGINT) AS watch_sec FROM v GROUP BY 1, 2, 3),
  g AS (SELECT v.*, genre FROM v LEFT JOIN title_catalog USING (title_id)),
  u AS (SELECT t.user_id, t.title_id, t.event_date, COUNT(*) AS user_events, SUM(g.watch_time_sec) AS user_watch_sec,
               max(g.event_date) AS latest, COUNT(*) FILTER (WHERE g.title_id = t.title_id) AS pair_events,
               coalesce(SUM(g.watch_time_sec) FILTER (WHERE g.genre = own.genre), 0) AS genre_sec
        FROM t LEFT JOIN title_catalog own ON own.title_id = t.title_id
        JOIN g ON g.user_id = t.user_id AND g.event_date < t.event_date AND g.run_date < t.event_date
        GROUP BY 1, 2, 3),
  d AS (SELECT DISTINCT title_id, event_date FROM t),
  w AS (SELECT d.title_id, d.event_date, COUNT(DISTINCT v.user_id) AS viewers
        FROM d JOIN v ON v.title_id = d.title_id AND v.run_date < d.event_date
                     AND v.event_date BETWEEN d.event_date - {VIEWER_DAYS} AND d.event_date - 1
        GROUP BY 1, 2)
SELECT t.user_id, t.title_id, t.event_date, watch_sec, coalesce(user_events, 0) AS user_events,
       CAST(coalesce(user_watch_sec, 0) AS BIGINT) AS user_watch_sec, CAST(t.event_date - latest AS INTEGER) AS recency_days,
       coalesce(pair_events, 0) AS pair_events, coalesce(viewers, 0) AS title_viewers_7d,
       CASE WHEN genre IS NOT NULL AND user_watch_sec <> 0 THEN genre_sec / user_watch_sec END AS genre_share
FROM t LEFT JOIN u USING (user_id, title_id, event_date) LEFT JOIN w USING (title_id, event_date)
LEFT JOIN title_catalog USING (title_id)
"""
