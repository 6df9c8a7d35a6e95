"""Learned churn risk: how likely each viewer is to stay away for the next two weeks.

The model learns from the past of the same log.  At several earlier cutoffs every
user known by then is described by what had been delivered by then, and labelled by
whether they came back within the horizon.  The latest of these cutoffs lies a whole
horizon before the one that is scored, so neither features nor labels see a row
that is dated or delivered later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlog.operators.clean import active_events

HORIZON_DAYS = 14
# Days before the scored cutoff, beyond the horizon, at which training examples are taken.
TRAINING_LAGS = (0, 3, 7)
RECENT_DAYS = (7, 14, 28)

FEATURES = (
    "recency", "tenure", "active_days", "events", "log_watch", "day_rate", "silence",
    *(f"days_{n}" for n in RECENT_DAYS),
)


def known_days(clean: DataFrame, cutoff: dt.date) -> DataFrame:
    """Each user's days of viewing by the run date that delivered them, up to ``cutoff``."""
    known = active_events(clean).where((F.col("run_date") <= F.lit(cutoff)) & (F.col("event_date") <= F.lit(cutoff)))
    # Dealt out by user once, for all groupings that follow.
    return known.repartition("user_id").groupBy("user_id", "event_date", "run_date").agg(
        F.count(F.lit(1)).alias("events"), F.sum("watch_time_sec").alias("watch_sec")
    )


def features(days: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """One row per cutoff and user known by then, described by nothing dated or delivered after it."""
    cutoff = F.explode(F.array(*map(F.lit, cutoffs))).alias("cutoff")
    age = F.datediff("cutoff", "event_date")
    seen = days.select("*", cutoff).where((F.col("run_date") <= F.col("cutoff")) & (age >= 0))
    # One row per day, whatever the run dates that delivered it: days are counted, not made distinct again.
    by_day = seen.groupBy("cutoff", "user_id", age.alias("age")).agg(
        F.sum("events").alias("events"), F.sum("watch_sec").alias("watch_sec")
    )
    days_within = [F.count_if(F.col("age") < n).alias(f"days_{n}") for n in RECENT_DAYS]
    described = by_day.groupBy("cutoff", "user_id").agg(
        F.min("age").alias("recency"),
        F.max("age").alias("tenure"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("events").alias("events"),
        F.log1p(F.sum("watch_sec")).alias("log_watch"),
        *days_within,
    )
    # How often the user watched while they did, and how many such days the present silence is long.
    rate = (F.col("active_days") + 1) / (F.col("tenure") - F.col("recency") + 4)
    return described.withColumn("day_rate", rate).withColumn("silence", F.col("recency") * rate)


def training_table(clean: DataFrame, cutoff: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Features at cutoffs at least ``horizon`` days before ``cutoff``, with ``left``: 1.0 for users who stayed away."""
    days = known_days(clean, cutoff)
    cutoffs = [cutoff - dt.timedelta(days=horizon + lag) for lag in TRAINING_LAGS]
    ahead = F.datediff("event_date", "cutoff")
    returned = (
        days.select("user_id", "event_date", F.explode(F.array(*map(F.lit, cutoffs))).alias("cutoff"))
        .where(ahead.between(1, horizon)).select("cutoff", "user_id").distinct().withColumn("left", F.lit(0.0))
    )
    return features(days, cutoffs).join(returned, ["cutoff", "user_id"], "left").fillna(1.0, "left")


def fit(examples: DataFrame, seed: int = 42) -> PipelineModel:
    """A forest over the training examples; its averaged votes are steady on few users, too.

    The model is returned as a copy, which leaves out the training summary: that holds the
    session, which cannot be sent to executors once it has observed a query.
    """
    forest = RandomForestClassifier(
        labelCol="left", featuresCol="features", numTrees=100, maxDepth=6, minInstancesPerNode=10, seed=seed
    )
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(examples).copy()


def _baseline(horizon: int) -> Column:
    """Risk by recency alone, for logs too short to learn from."""
    return 1 - F.exp(-(F.col("recency") + 1) / F.lit(float(horizon)))


def churn_risk_scores(clean: DataFrame, cutoff, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Probability, for each user known by ``cutoff``, of not watching in the ``horizon`` days after it.

    Where no earlier cutoff has both users who returned and users who left, the risk
    grows with the days since the last viewing.
    """
    cutoff = dt.date.fromisoformat(str(cutoff))
    users = features(known_days(clean, cutoff), [cutoff])
    examples = training_table(clean, cutoff, horizon).checkpoint()  # every level of the trees reads them again
    if examples.select("left").distinct().count() < 2:
        return users.select("user_id", _baseline(horizon).alias("churn_risk"))
    scored = fit(examples).transform(users)
    return scored.select("user_id", vector_to_array("probability")[1].alias("churn_risk"))
