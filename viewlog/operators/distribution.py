"""Distributions and raw-value profiles of the staged events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlog.functions.cleaning import COUNTRIES, DEVICES, event_hour
from viewlog.operators.clean import CLEAN_EVENTS_SQL

# Lower bounds (seconds) of the watch-time histogram buckets.
WATCH_BUCKETS = (0, 60, 300, 900, 1800, 3600, 7200, 86401)

# Watch times above one day are kept by cleaning but flagged by the repair report.
ONE_DAY_SEC = 86400


def _ceil_share(n, numerator: int, denominator: int):
    """ceil(n * numerator / denominator) in exact integer arithmetic."""
    return F.floor((n * numerator + (denominator - 1)) / denominator).cast("bigint")


def watch_time_percentiles(clean: DataFrame) -> DataFrame:
    """Exact p50/p90/p99 and maximum of cleaned watch time per device.

    ``pXX`` is the smallest value with at least XX % of the device's rows at
    or below it.  Rows are first reduced to a (device, value) histogram,
    whose size is bounded by the distinct values, and the rank thresholds use
    exact integer arithmetic.
    """
    hist = clean.groupBy("device", "watch_time_sec").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("device")
    cum = hist.withColumn(
        "cum", F.sum("n").over(w.orderBy("watch_time_sec").rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("total", F.sum("n").over(w))

    def smallest_reaching(num: int, den: int):
        return F.min(F.when(F.col("cum") >= _ceil_share(F.col("total"), num, den), F.col("watch_time_sec")))

    return cum.groupBy("device").agg(
        F.max("total").cast("bigint").alias("events"),
        smallest_reaching(50, 100).alias("p50"),
        smallest_reaching(90, 100).alias("p90"),
        smallest_reaching(99, 100).alias("p99"),
        F.max("watch_time_sec").alias("max_watch"),
    )


def watch_time_histogram(clean: DataFrame, buckets=WATCH_BUCKETS) -> DataFrame:
    """Events per device and watch-time bucket, with the share of the device's rows."""
    bucket = F.lit(buckets[0])
    for lower in buckets[1:]:
        bucket = F.when(F.col("watch_time_sec") >= lower, F.lit(lower)).otherwise(bucket)
    per = clean.groupBy("device", bucket.cast("bigint").alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("events")
    )
    return per.withColumn("share", F.col("events") / F.sum("events").over(Window.partitionBy("device")))


def hourly_viewing_profile(clean: DataFrame) -> DataFrame:
    """Events, viewers and watch time per country and hour written by the client."""
    # Rows without an hour form one group that is dropped after aggregating,
    # so the time stamp is parsed once per row (a filter first would parse it twice).
    return (
        clean.withColumn("hour", event_hour("ts"))
        .groupBy("country", "hour")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("viewers"),
            F.sum("watch_time_sec").cast("bigint").alias("total_watch_sec"),
        )
        .where(F.col("hour").isNotNull())
    )


def watch_time_repairs(events: DataFrame) -> DataFrame:
    """Per run date, raw watch times that cleaning repairs and implausible ones it keeps."""
    w = F.col("watch_time_sec")
    out = events.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(w.isNull()).alias("null_watch"),
        F.count_if(w < 0).alias("negative_watch"),
        F.count_if(w == 0).alias("zero_watch"),
        F.count_if(w > ONE_DAY_SEC).alias("over_one_day"),
    )
    return out.withColumn(
        "repaired_share", (F.col("null_watch") + F.col("negative_watch")) / F.col("row_count")
    )


def invalid_value_profile(events: DataFrame, countries=COUNTRIES, devices=DEVICES) -> DataFrame:
    """Raw country and device values that cleaning replaces, counted per run date."""
    pairs = events.select(
        "run_date",
        F.explode(
            F.array(
                F.struct(F.lit("country").alias("column_name"), F.col("country").alias("raw_value")),
                F.struct(F.lit("device").alias("column_name"), F.col("device").alias("raw_value")),
            )
        ).alias("p"),
    ).select("run_date", "p.column_name", "p.raw_value")
    allowed = F.when(F.col("column_name") == "country", F.col("raw_value").isin(list(countries))).otherwise(
        F.col("raw_value").isin(list(devices))
    )
    return (
        pairs.where(~F.coalesce(allowed, F.lit(False)))
        .groupBy("run_date", "column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def duplicate_events_report(events: DataFrame) -> DataFrame:
    """Groups of exactly equal staged events (nulls equal) occurring more than once.

    Most events occur once, so they are dealt out before they are grouped: else a task
    would hold nearly every event that it reads.
    """
    cols = ["run_date", "user_id", "title_id", "watch_time_sec", "device", "country", "ts"]
    return (
        events.repartition("user_id", "title_id", "ts")
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


WATCH_TIME_PERCENTILES_SQL = f"""
WITH h AS (SELECT device, watch_time_sec, COUNT(*) AS n FROM ({CLEAN_EVENTS_SQL}) c GROUP BY 1, 2),
  c AS (SELECT *, SUM(n) OVER (PARTITION BY device ORDER BY watch_time_sec) AS cum,
               SUM(n) OVER (PARTITION BY device) AS total FROM h)
SELECT device, CAST(max(total) AS BIGINT) AS events,
       min(watch_time_sec) FILTER (WHERE cum * 100 >= total * 50) AS p50,
       min(watch_time_sec) FILTER (WHERE cum * 100 >= total * 90) AS p90,
       min(watch_time_sec) FILTER (WHERE cum * 100 >= total * 99) AS p99,
       max(watch_time_sec) AS max_watch
FROM c GROUP BY device
"""

WATCH_TIME_HISTOGRAM_SQL = f"""
WITH b AS (SELECT device,
                  CAST(CASE WHEN watch_time_sec >= 86401 THEN 86401 WHEN watch_time_sec >= 7200 THEN 7200
                       WHEN watch_time_sec >= 3600 THEN 3600 WHEN watch_time_sec >= 1800 THEN 1800
                       WHEN watch_time_sec >= 900 THEN 900 WHEN watch_time_sec >= 300 THEN 300
                       WHEN watch_time_sec >= 60 THEN 60 ELSE 0 END AS BIGINT) AS bucket_start
           FROM ({CLEAN_EVENTS_SQL}) c)
SELECT device, bucket_start, COUNT(*) AS events,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY device) AS share
FROM b GROUP BY 1, 2
"""

HOURLY_VIEWING_PROFILE_SQL = f"""
WITH h AS (SELECT *, CAST(substr(ts, 12, 2) AS INTEGER) AS hour
           FROM ({CLEAN_EVENTS_SQL}) c
           WHERE regexp_matches(ts, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?$')
             AND TRY_CAST(substr(ts, 1, 10) || ' ' || substr(ts, 12, 8) AS TIMESTAMP) IS NOT NULL)
SELECT country, hour, COUNT(*) AS events, COUNT(DISTINCT user_id) AS viewers,
       CAST(SUM(watch_time_sec) AS BIGINT) AS total_watch_sec
FROM h GROUP BY 1, 2
"""

WATCH_TIME_REPAIRS_SQL = """
SELECT run_date, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE watch_time_sec IS NULL) AS null_watch,
       COUNT(*) FILTER (WHERE watch_time_sec < 0) AS negative_watch,
       COUNT(*) FILTER (WHERE watch_time_sec = 0) AS zero_watch,
       COUNT(*) FILTER (WHERE watch_time_sec > 86400) AS over_one_day,
       (COUNT(*) FILTER (WHERE watch_time_sec IS NULL) + COUNT(*) FILTER (WHERE watch_time_sec < 0)) / COUNT(*)
         AS repaired_share
FROM view_events GROUP BY run_date
"""

INVALID_VALUE_PROFILE_SQL = """
SELECT run_date, 'country' AS column_name, country AS raw_value, COUNT(*) AS occurrences
FROM view_events WHERE country IS NULL OR country NOT IN ('KR', 'US', 'JP', 'TW', 'TH') GROUP BY 1, 3
UNION ALL
SELECT run_date, 'device', device, COUNT(*)
FROM view_events WHERE device IS NULL OR device NOT IN ('ios', 'android', 'web', 'tv') GROUP BY 1, 3
"""

DUPLICATE_EVENTS_REPORT_SQL = """
SELECT run_date, user_id, title_id, watch_time_sec, device, country, ts, COUNT(*) AS copies
FROM view_events GROUP BY ALL HAVING COUNT(*) > 1
"""
