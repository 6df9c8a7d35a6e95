"""Reports from stored summaries against exact ones, and the viewer store's laws."""

import bisect
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.fixtures import events_df
from viewlog.operators.audience import dau_cube
from viewlog.operators.clean import active_events, clean_events
from viewlog.operators.retention import retention
from viewlog.plans import summaries, viewer_store
from viewlog.sources.tables import read_view_events


@pytest.fixture(scope="module")
def clean(spark):
    return clean_events(read_view_events(spark, data_dir("sf0.01"))).cache()


def log(watch_times):
    """Made-up events with the watch times of each September day."""
    return [(f"u_{n}", "t", w, "ios", "KR", f"2025-09-{day:02}T10:00:00") for day, ws in watch_times.items() for n, w in enumerate(ws)]


def test_drift_is_close_to_the_exact_gap(spark, scratch):
    draw = random.Random(6)
    usual = {day: [max(0, int(draw.gauss(900, 300))) for _ in range(2_000)] for day in range(1, 9)}
    days = usual | {9: [w // 2 for w in usual[1]], 10: [0] * 500 + usual[2], 11: sum((usual[d] for d in range(4, 9)), [])}
    clean = clean_events(events_df(spark, log(days)))
    got = {r.run_date.day: r for r in summaries.watch_time_drift(summaries.store_watch_times(spark, clean, scratch)).collect()}
    assert (got[1].drift, got[1].drifted, got[1].events) == (None, None, 2_000)
    for day in range(2, 12):
        now, before = sorted(days[day]), sorted(sum((days[d] for d in range(max(1, day - 7), day)), []))
        exact = max(abs(bisect.bisect(now, x) / len(now) - bisect.bisect(before, x) / len(before)) for x in {*now, *before})
        assert abs(got[day].drift - exact) <= 0.02 and got[day].drifted == (got[day].drift > 0.1)
    assert [day for day, r in sorted(got.items()) if r.drifted and day <= 10] == [9, 10]


def test_a_repeated_day_does_not_drift(spark, scratch):
    same = log(dict.fromkeys(range(1, 4), [0, 0, 5, 900, 900, 86_400]))
    stored = summaries.store_watch_times(spark, clean_events(events_df(spark, same)), scratch)
    assert [r.drift for r in summaries.watch_time_drift(stored).orderBy("run_date").collect()] == [None, 0, 0]


def within(spark, clean, root, lg_k, monkeypatch, error):
    monkeypatch.setattr(summaries, "VIEWER_SKETCH_LG_K", lg_k)
    found = summaries.retention_from_summaries(summaries.store_day_viewers(spark, clean, root))
    users = active_events(clean).select("user_id").distinct().count()
    exact = retention(clean).select("cohort_date", "day_offset", F.col("cohort_size").alias("size"), F.col("retained_users").alias("kept"))
    both = found.join(exact, ["cohort_date", "day_offset"], "full_outer").fillna(0).collect()
    assert all(abs(r.retained_users - r.kept) <= error * users for r in both)
    assert all(abs(r.cohort_size - r.size) <= error * users for r in both if r.kept)
    days = {r[0] for r in active_events(clean).select("event_date").distinct().collect()}
    assert len(both) == sum(a <= b for a in days for b in days)


def test_retention_from_summaries(spark, clean, scratch, monkeypatch):
    within(spark, clean, f"{scratch}/exact", 19, monkeypatch, 0)  # fewer users than a sketch holds
    within(spark, clean, f"{scratch}/rough", 9, monkeypatch, 5 * 2**-4.5)


def test_reach_adds_up_however_it_was_loaded(spark, clean, scratch):
    whole, parts = f"{scratch}/whole", f"{scratch}/parts"
    viewer_store.load_viewers(spark, clean, whole, f"{scratch}/0")
    first = F.col("run_date") < F.lit(dt.date(2025, 9, 20))
    for number, rows in enumerate([clean.where(~first), clean.where(first), clean.where(first)], 1):
        viewer_store.load_viewers(spark, rows, parts, f"{scratch}/{number}")
    numbers = viewer_store.read_user_numbers(spark, parts).agg(F.count("*"), F.count_distinct("user_id"), F.max("number")).first()
    assert len(set(numbers)) == 1
    a, b = (viewer_store.audience_reach(viewer_store.read_viewers(spark, root)) for root in (whole, parts))
    assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0

    days = a.where("period = 'day'").select(F.col("period_start").alias("event_date"), "country", "device", F.col("viewers").alias("dau"))
    cube = dau_cube(clean).select(*days.columns)
    assert days.exceptAll(cube).count() == cube.exceptAll(days).count() == 0


def test_only_the_loaded_run_date_is_replaced(spark, scratch):
    day = lambda n, user: (user, "t", 5, "ios", "KR", f"2025-09-0{n}T10:00:00")
    for number, rows in enumerate([[day(1, "a"), day(2, "b"), day(2, "")], [day(1, "c")]]):
        viewer_store.load_viewers(spark, clean_events(events_df(spark, rows)), scratch, f"{scratch}/{number}")
    reach = viewer_store.audience_reach(viewer_store.read_viewers(spark, scratch)).where("country is null and device is null")
    assert {(r.period, r.period_start.day): r.viewers for r in reach.collect()} == {
        ("day", 1): 1, ("day", 2): 2, ("week", 1): 3, ("month", 1): 3,
    }
