"""Reports from small summaries of each run date, so that new deliveries never need old events again.

Layout under a root (any Hadoop file system URI), partitioned by run date::

    <root>/watch_times/    a quantile sketch of the run date's watch times
    <root>/day_viewers/    a theta sketch of the viewers of each event date

The size of a sketch is bounded by its accuracy, not by the number of events or users.
Sketches merge, so late deliveries add to the days they belong to, and loading a run
date again replaces its summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlog.operators.clean import active_events
from viewlog.sources.storage import read_partitioned, write_partitions

# Quantile sketches of this size are off by about 0.3 % of the rows at any value.
WATCH_TIME_SKETCH_K = 1_000
# Equal shares of the rows, each with its watch time, by which two distributions are compared.
COMPARED_SHARES = 500
DRIFT_WINDOW, DRIFT_LIMIT = 7, 0.1

# Theta sketches count exactly up to 2**19 users a day; beyond, a set is off by at most about 0.14 % of all
# users, one time in three.
VIEWER_SKETCH_LG_K = 19

WATCH_TIMES_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("events", T.LongType()),
        T.StructField("watch_times", T.BinaryType()),
    ]
)

DAY_VIEWERS_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("viewers", T.BinaryType()),
    ]
)


def store_watch_times(spark: SparkSession, clean: DataFrame, root: str) -> DataFrame:
    """Summarises the watch times of every run date in ``clean``; returns all stored summaries."""
    sketch = F.kll_sketch_agg_bigint("watch_time_sec", WATCH_TIME_SKETCH_K).alias("watch_times")
    summaries = clean.groupBy("run_date").agg(F.count(F.lit(1)).alias("events"), sketch)
    write_partitions(summaries, f"{root}/watch_times", "run_date")
    return read_partitioned(spark, f"{root}/watch_times", WATCH_TIMES_SCHEMA)


def _sample(sketch: str) -> Column:
    """Watch times that stand for equal shares of a sketch's rows."""
    shares = F.array(*(F.lit((i + 0.5) / COMPARED_SHARES) for i in range(COMPARED_SHARES)))
    return F.kll_sketch_get_quantile_bigint(sketch, shares)


def watch_time_drift(watch_times: DataFrame, window: int = DRIFT_WINDOW, limit: float = DRIFT_LIMIT) -> DataFrame:
    """Compares each run date's watch times with those of the ``window`` run dates before it, taken together.

    ``drift`` is the largest difference, over all x, between the shares of watch times
    up to x; it is null, like ``drifted``, for the first run date.
    """
    before = Window.orderBy("run_date").rowsBetween(-window, -1)  # one row per run date
    usual = F.when(F.count("watch_times").over(before) > 0, F.kll_merge_agg_bigint("watch_times").over(before))
    compared = watch_times.withColumn("usual", usual).where(F.col("usual").isNotNull())
    steps = compared.select("run_date", F.explode(_sample("watch_times")).alias("x"), F.lit(1).alias("step")).unionAll(
        compared.select("run_date", F.explode(_sample("usual")), F.lit(-1))
    )
    # Equal watch times are peers in the window's frame, so the gap is taken behind all of them.
    gap = F.abs(F.sum("step").over(Window.partitionBy("run_date").orderBy("x"))) / COMPARED_SHARES
    drift = steps.withColumn("gap", gap).groupBy("run_date").agg(F.max("gap").alias("drift"))
    return (
        watch_times.select("run_date", "events").join(drift, "run_date", "left").withColumn("drifted", F.col("drift") > limit)
    )


def store_day_viewers(spark: SparkSession, clean: DataFrame, root: str) -> DataFrame:
    """Summarises who watched on each event date, for every run date in ``clean``; returns all stored summaries."""
    # Sketches pass over empty texts, which are users like others here.
    sketch = F.theta_sketch_agg(F.concat(F.lit("#"), "user_id"), VIEWER_SKETCH_LG_K).alias("viewers")
    summaries = active_events(clean).groupBy("run_date", "event_date").agg(sketch)
    write_partitions(summaries, f"{root}/day_viewers", "run_date")
    return read_partitioned(spark, f"{root}/day_viewers", DAY_VIEWERS_SCHEMA)


def retention_from_summaries(day_viewers: DataFrame) -> DataFrame:
    """Estimated size of each day's cohort of new viewers and how many of them watched k days later."""
    days = day_viewers.groupBy("event_date").agg(F.theta_union_agg("viewers", VIEWER_SKETCH_LG_K).alias("viewers"))
    earlier = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)  # one row per day
    seen = F.when(F.count("viewers").over(earlier) > 0, F.theta_union_agg("viewers", VIEWER_SKETCH_LG_K).over(earlier))
    new = F.when(F.col("seen").isNull(), F.col("viewers")).otherwise(F.theta_difference("viewers", "seen"))
    cohorts = days.withColumn("seen", seen).select(F.col("event_date").alias("cohort_date"), new.alias("cohort"))
    last = days.agg(F.max("event_date")).scalar()
    followed = cohorts.withColumn("event_date", F.explode(F.sequence("cohort_date", last)))
    return followed.join(days, "event_date").select(
        "cohort_date",
        F.datediff("event_date", "cohort_date").cast("int").alias("day_offset"),
        F.theta_sketch_estimate("cohort").alias("cohort_size"),
        F.theta_sketch_estimate(F.theta_intersection("cohort", "viewers")).alias("retained_users"),
    ).withColumn("retention_rate", F.try_divide("retained_users", "cohort_size"))
