"""Approximate reports stay within their stated error against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from viewlog.operators import approximate
from viewlog.operators.clean import active_events, clean_events
from viewlog.sources.tables import read_view_events


@pytest.fixture(scope="module")
def clean(spark):
    return clean_events(read_view_events(spark, data_dir("sf0.01"))).cache()


def _check_relative(pairs):
    errs = [(est - exact) / exact for est, exact in pairs]
    assert all(abs(e) <= 0.2 for e in errs)
    assert math.sqrt(sum(e * e for e in errs) / len(errs)) <= 0.05


def test_daily_viewers(spark, clean):
    est = approximate.approx_daily_viewers(clean)
    exact = active_events(clean).groupBy("event_date", "country", "device").agg(
        F.count_distinct("user_id").alias("dau"), F.count(F.lit(1)).alias("n")
    )
    j = est.join(exact, ["event_date", "country", "device"], "full_outer").collect()
    assert all(r.dau_estimate is not None and r.dau is not None and r.events == r.n for r in j)
    _check_relative([(r.dau_estimate, r.dau) for r in j])


def test_quantile_rank_error(spark, clean):
    est = {r.device: r for r in approximate.approx_watch_time_quantiles(clean).collect()}
    for device, r in est.items():
        values = [x.watch_time_sec for x in clean.where(F.col("device") == device).select("watch_time_sec").collect()]
        n = len(values)
        assert r.events == n and r.q50 <= r.q90 <= r.q99
        for p, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert sum(v < q for v in values) / n <= p + 0.01
            assert sum(v <= q for v in values) / n >= p - 0.01


def test_heavy_hitters(spark, clean):
    titled = clean.where(F.col("title_id").isNotNull())
    n = titled.count()
    counts = {r.title_id: r.c for r in titled.groupBy("title_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.title_id: r.events_estimate for r in approximate.approx_top_titles(clean).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[t] >= 0.005 * n and abs(e - counts[t]) <= 0.001 * n for t, e in got.items())
