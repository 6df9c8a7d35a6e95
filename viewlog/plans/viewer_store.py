"""Who watched, stored per run date in a form whose distinct counts add up.

Layout under a root (any Hadoop file system URI)::

    <root>/users/load=N/         numbers of the users first seen in load N
    <root>/viewers/run_date=D/   viewers of run date D, as bitmaps

Every user has a number for good, counted up from 1.  The viewers of a run date, event
date, country and device are the set bits of bitmaps, one for each 32,768 user numbers.
Any union of groups is an OR of bitmaps, so exact distinct viewers of a week or of all
countries come from the store alone.  Loading a run date again replaces its part;
numbers once given stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlog.operators.audience import user_days
from viewlog.operators.clean import CLEAN_EVENTS_SQL, active_events
from viewlog.operators.retention import week_start
from viewlog.sources.positions import number_stored_rows
from viewlog.sources.storage import is_complete, list_children, read_partitioned, write_partitions

USERS_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("number", T.LongType())])

VIEWERS_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("bucket", T.LongType()),
        T.StructField("viewers", T.BinaryType()),
    ]
)


def _loads(spark: SparkSession, root: str) -> list[str]:
    """Folders of user numbers whose load was completed."""
    folders = [f"{root}/users/{name}" for name in list_children(spark, f"{root}/users") if name.startswith("load=")]
    return [folder for folder in folders if is_complete(spark, folder)]


def read_user_numbers(spark: SparkSession, root: str) -> DataFrame:
    loads = _loads(spark, root)
    return spark.read.schema(USERS_SCHEMA).parquet(*loads) if loads else spark.createDataFrame([], USERS_SCHEMA)


def number_users(spark: SparkSession, users: DataFrame, root: str, work_dir: str) -> DataFrame:
    """Gives every user of ``users`` without a number the next free one; returns all numbers."""
    known = read_user_numbers(spark, root)
    last = known.agg(F.max("number").alias("n")).first()["n"] or 0
    new = users.select("user_id").distinct().join(known, "user_id", "left_anti")
    new.write.parquet(f"{work_dir}/new-users")
    stored = spark.read.schema("user_id string").parquet(f"{work_dir}/new-users")
    numbered = number_stored_rows(stored, f"{work_dir}/new-user-ranges")
    load = f"{root}/users/load={len(_loads(spark, root))}"
    numbered.select("user_id", (F.col("position") + last + 1).alias("number")).write.mode("overwrite").parquet(load)
    return read_user_numbers(spark, root)


def load_viewers(spark: SparkSession, clean: DataFrame, root: str, work_dir: str) -> None:
    """Replaces the viewers of every run date in ``clean``; other run dates stay as they are."""
    days = user_days(clean, "run_date", "country", "device")
    numbered = days.join(number_users(spark, active_events(clean), root, work_dir), "user_id")
    bitmaps = numbered.groupBy(
        "run_date", "event_date", "country", "device", F.bitmap_bucket_number("number").alias("bucket")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("viewers"))
    write_partitions(bitmaps, f"{root}/viewers", "run_date")


def read_viewers(spark: SparkSession, root: str) -> DataFrame:
    return read_partitioned(spark, f"{root}/viewers", VIEWERS_SCHEMA)


def audience_reach(viewers: DataFrame) -> DataFrame:
    """Exact distinct viewers per day, week (from Monday) and month from stored bitmaps.

    ``country`` and ``device`` are null where all are counted together.
    """
    either = F.bitmap_or_agg("viewers").alias("viewers")
    days = viewers.groupBy("event_date", "country", "device", "bucket").agg(either)
    periods = [("day", F.col("event_date")), ("week", week_start("event_date")), ("month", F.trunc("event_date", "month"))]
    dated = days.withColumn(
        "p", F.explode(F.array(*(F.struct(F.lit(name).alias("period"), start.alias("start")) for name, start in periods)))
    ).select("p.*", "country", "device", "bucket", "viewers")
    together = ["period", "start", "bucket"]
    levels = [[*together, "country", "device"], [*together, "country"], [*together, "device"], together]
    united = dated.groupingSets([[F.col(c) for c in level] for level in levels], *levels[0]).agg(either)
    return united.groupBy("period", F.col("start").alias("period_start"), "country", "device").agg(
        F.sum(F.bitmap_count("viewers")).alias("viewers")
    )


# Reference SQL (DuckDB dialect) over view_events.
AUDIENCE_REACH_SQL = f"""
WITH act AS (SELECT * FROM ({CLEAN_EVENTS_SQL}) c WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
  p AS (SELECT 'day' AS period, event_date AS period_start, country, device, user_id FROM act
        UNION ALL SELECT 'week', CAST(date_trunc('week', event_date) AS DATE), country, device, user_id FROM act
        UNION ALL SELECT 'month', CAST(date_trunc('month', event_date) AS DATE), country, device, user_id FROM act)
SELECT period, period_start, country, device, COUNT(DISTINCT user_id) AS viewers
FROM p GROUP BY period, period_start, GROUPING SETS ((country, device), (country), (device), ())
"""
