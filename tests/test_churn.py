"""Churn risk: better than recency, and blind to what comes later."""

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.fixtures import events_df
from viewlog.operators import churn
from viewlog.operators.clean import active_events, clean_events
from viewlog.sources.tables import read_view_events

CUTOFF = dt.date(2025, 10, 17)


@pytest.fixture(scope="module")
def clean(spark):
    return clean_events(read_view_events(spark, data_dir("sf0.01"))).cache()


def area(scored, score):
    """Area under the ROC curve from rank sums, ties counting half."""
    by_score = scored.groupBy(score).agg(F.count_if("left").alias("left"), F.count_if(~F.col("left")).alias("stayed"))
    below = won = 0
    for row in by_score.orderBy(score).collect():
        won += row.left * (below + row.stayed / 2)
        below += row.stayed
    return won / (below * scored.where("left").count())


def test_beats_recency(spark, clean):
    back = active_events(clean).where(F.datediff("event_date", F.lit(CUTOFF)).between(1, 14)).select("user_id").distinct()
    known = churn.features(churn.known_days(clean, CUTOFF), [CUTOFF])
    scores = churn.churn_risk_scores(clean, CUTOFF)
    scored = known.join(scores, "user_id").join(back.withColumn("back", F.lit(True)), "user_id", "left")
    scored = scored.withColumn("left", F.col("back").isNull()).cache()
    assert scored.count() == scores.count() == known.count() > 1_000
    assert scored.where(~F.col("churn_risk").between(0, 1)).count() == 0
    assert area(scored, "churn_risk") >= area(scored, "recency") + 0.02


def test_later_rows_change_nothing_learned(spark, clean):
    later = (F.col("run_date") > F.lit(CUTOFF)) | (F.col("event_date") > F.lit(CUTOFF))
    moved = clean.where(later).withColumn("user_id", F.concat(F.lit("new_"), "user_id"))
    changed = clean.where(~F.coalesce(later, F.lit(False))).unionByName(moved.unionByName(moved))
    a, b = (churn.training_table(c, CUTOFF).select("cutoff", "user_id", *churn.FEATURES, "left") for c in (clean, changed))
    assert a.count() > 0 and a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_users_are_described_after_one_shuffle(spark, clean):
    plan = churn.features(churn.known_days(clean, CUTOFF), [CUTOFF])._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and plan.count("Exchange") == 1


def test_short_logs_fall_back_to_recency(spark):
    log = [("u_1", "t", 5, "ios", "KR", "2025-10-01T10:00:00"), ("u_2", "t", 5, "ios", "KR", "2025-10-17T10:00:00")]
    got = {r.user_id: r.churn_risk for r in churn.churn_risk_scores(clean_events(events_df(spark, log)), CUTOFF).collect()}
    assert 0 <= got["u_2"] < got["u_1"] <= 1
    assert churn.churn_risk_scores(clean_events(events_df(spark, [])), CUTOFF).count() == 0


def test_scores_after_an_observed_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    examples = spark.range(40).select(*(F.col("id").cast("double").alias(f) for f in churn.FEATURES), (F.col("id") % 2).cast("double").alias("left"))
    assert churn.fit(examples).transform(examples).select("probability").distinct().count() > 0
