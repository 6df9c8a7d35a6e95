"""Approximate audience and distribution reports with bounded memory.

Distinct counts use the DataSketches HyperLogLog sketch (``hll_sketch_agg``)
with 2^14 buckets: it keeps exact coupon lists while a group is small and
switches to a fixed-size sketch (about 0.8 % relative error) as it grows,
merged map-side, so a group's cost does not grow with its users.  Quantiles use Spark's
mergeable quantile summary with rank error ``1 / accuracy``.  Heavy hitters
use the frequent-items sketch followed by an exact recount of its few
candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlog.operators.audience import monthly_users
from viewlog.operators.clean import active_events

# log2 of the number of HyperLogLog buckets of the distinct-count sketches.
SKETCH_LG_K = 14


def approx_distinct(col: str, lg_k: int = SKETCH_LG_K) -> F.Column:
    """Estimated number of distinct non-null values of ``col``.

    The sketch skips empty strings, but an empty id is a value of its own,
    so every value gets a one-character prefix first (nulls stay null).
    """
    tagged = F.concat(F.lit("#"), F.col(col))
    return F.hll_sketch_estimate(F.hll_sketch_agg(tagged, lg_k)).cast("bigint")

# Quantile summary accuracy: rank error at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_daily_viewers(clean: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct viewers and exact events per (event_date, country, device)."""
    return (
        active_events(clean)
        .groupBy("event_date", "country", "device")
        .agg(
            approx_distinct("user_id", lg_k).alias("dau_estimate"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def approx_monthly_active_users(clean: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct users per (month, country) and per month for 'ALL'."""
    return monthly_users(clean, approx_distinct("user_id", lg_k), "mau_estimate")


def approx_title_reach(clean: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct viewers and exact events per title."""
    return (
        clean.where(F.col("user_id").isNotNull() & F.col("title_id").isNotNull())
        .groupBy("title_id")
        .agg(
            approx_distinct("user_id", lg_k).alias("viewers_estimate"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def approx_watch_time_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50/p90/p99 of cleaned watch time per device, exact event count."""
    q = F.percentile_approx("watch_time_sec", [0.5, 0.9, 0.99], accuracy)
    return (
        clean.groupBy("device")
        .agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
        .select(
            "device",
            "events",
            F.col("q")[0].cast("bigint").alias("q50"),
            F.col("q")[1].cast("bigint").alias("q90"),
            F.col("q")[2].cast("bigint").alias("q99"),
        )
    )


def approx_top_titles(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles holding at least ``share`` of the events, with their event counts.

    A frequent-items sketch with support ``share / 2`` keeps at most
    ``2 / share`` candidates and never misses a title above the support; the
    candidates (a proven small set) are broadcast and recounted, and titles
    below ``share`` are dropped.
    """
    titled = clean.where(F.col("title_id").isNotNull()).select("title_id")
    candidates = titled.freqItems(["title_id"], support=share / 2).select(
        F.explode("title_id_freqItems").alias("title_id"), F.lit(True).alias("candidate")
    )
    flagged = titled.join(F.broadcast(candidates), "title_id", "left")
    # One pass counts every candidate and, in the grand-total row, all titles.
    key = F.when(F.col("candidate"), F.col("title_id")).alias("key")
    counted = flagged.rollup(key).agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("events_estimate")
    )
    # At most 2 / share + 2 rows remain, so one window over all of them is cheap.
    total = F.max(F.when(F.col("gid") == 1, F.col("events_estimate"))).over(Window.partitionBy())
    return (
        counted.withColumn("total", total)
        .where((F.col("gid") == 0) & F.col("key").isNotNull())
        .where(F.col("events_estimate") >= F.col("total") * F.lit(share))
        .select(F.col("key").alias("title_id"), "events_estimate")
    )
