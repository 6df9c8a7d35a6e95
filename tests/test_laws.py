"""Invariants between reports, checked on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from viewlog.operators import audience, metrics, retention
from viewlog.operators.clean import clean_events
from viewlog.sources.tables import read_view_events


@pytest.fixture(scope="module")
def events(spark):
    return read_view_events(spark, data_dir("sf0.01")).cache()


@pytest.fixture(scope="module")
def clean(events):
    return clean_events(events).cache()


def none(df) -> bool:
    return df.limit(1).count() == 0


def test_flagship_laws(events, clean):
    m = metrics.daily_metrics(clean)
    assert none(m.where(F.col("dau") > F.col("events")))
    assert m.agg(F.sum("events")).first()[0] == events.count()


def test_restated_adds_up_over_run_dates(clean):
    per_run = metrics.daily_metrics(clean).where(F.col("event_date").isNotNull())
    summed = per_run.groupBy("event_date", "country", "device").agg(
        F.sum("events").alias("e"), F.sum("total_watch_sec").alias("w"),
        F.max("dau").alias("lo"), F.sum("dau").alias("hi"),
    )
    r = metrics.restated_daily_metrics(clean).join(summed, ["event_date", "country", "device"], "full_outer")
    assert none(r.where((F.col("events") != F.col("e")) | (F.col("total_watch_sec") != F.col("w"))
                        | (F.col("dau") < F.col("lo")) | (F.col("dau") > F.col("hi")) | F.col("e").isNull()))


def test_daily_viewer_levels(clean):
    v = audience.daily_viewers(clean)
    total = v.where("level = 'total'").select("event_date", F.col("dau").alias("total"))
    assert none(v.join(total, "event_date").where(F.col("dau") > F.col("total")))
    nvr = audience.new_vs_returning(clean).join(total, "event_date")
    assert none(nvr.where(F.col("new_users") + F.col("returning_users") != F.col("total")))
    react = audience.reactivated_users(clean).groupBy("event_date").agg(F.sum("users").alias("s")).join(total, "event_date")
    assert none(react.where(F.col("s") != F.col("total")))
    firsts = audience.new_vs_returning(clean).agg(F.sum("new_users")).first()[0]
    assert firsts == clean.where("user_id IS NOT NULL AND event_date IS NOT NULL").select("user_id").distinct().count()


def test_rolling_and_monthly_bounds(clean):
    dau = audience.daily_viewers(clean).where("level = 'total'").select("event_date", "dau")
    wau = audience.weekly_active_users(clean).where("country = 'ALL'").join(dau, "event_date")
    assert none(wau.where(F.col("wau") < F.col("dau")))
    assert none(audience.dau_mau_ratio(clean).where((F.col("stickiness") <= 0) | (F.col("stickiness") > 1)))
    mau = audience.monthly_active_users(clean)
    parts = mau.where("country <> 'ALL'").groupBy("month").agg(F.max("mau").alias("lo"), F.sum("mau").alias("hi"))
    alls = mau.where("country = 'ALL'").join(parts, "month")
    assert none(alls.where((F.col("mau") < F.col("lo")) | (F.col("mau") > F.col("hi"))))


def test_cube_subtotals(clean):
    cube = audience.dau_cube(clean)
    leaf = cube.where("level = 'country,device'").groupBy("event_date", "country").agg(
        F.sum("events").alias("e"), F.sum("total_watch_sec").alias("w"), F.max("dau").alias("lo"), F.sum("dau").alias("hi"))
    sub = cube.where("level = 'country'").join(leaf, ["event_date", "country"])
    assert none(sub.where((F.col("events") != F.col("e")) | (F.col("total_watch_sec") != F.col("w"))
                          | (F.col("dau") < F.col("lo")) | (F.col("dau") > F.col("hi"))))


def test_retention_laws(clean):
    r = retention.retention(clean)
    assert none(r.where((F.col("day_offset") == 0) & (F.col("retention_rate") != 1)))
    assert none(r.where((F.col("retention_rate") <= 0) | (F.col("retention_rate") > 1)))
    w = retention.weekly_cohort_retention(clean)
    assert none(w.where((F.col("week_offset") == 0) & (F.col("retention_rate") != 1)))
