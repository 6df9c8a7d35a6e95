import datetime as dt

from pyspark.sql import functions as F

from tests.fixtures import DIRTY_DAY, DIRTY_DAY_METRICS, events_df
from viewlog.functions.cleaning import event_date, event_hour, event_ts
from viewlog.operators import clean, metrics


def test_dirty_day_metrics(spark):
    events = events_df(spark, DIRTY_DAY, dt.date(2025, 9, 12))
    cleaned = clean.clean_events(events)
    assert cleaned.count() == len(DIRTY_DAY)
    out = metrics.daily_metrics(cleaned, by=("event_date", "country", "device")).collect()
    got = {(r.event_date, r.country, r.device): (r.dau, r.total_watch_sec, r.events) for r in out}
    assert got == DIRTY_DAY_METRICS


def test_flagship_keeps_run_date_and_laws(spark):
    events = events_df(spark, DIRTY_DAY, dt.date(2025, 9, 12))
    out = metrics.daily_metrics(clean.clean_events(events))
    assert out.columns == ["run_date", "event_date", "country", "device", "dau", "total_watch_sec", "events"]
    rows = out.collect()
    assert all(r.run_date == dt.date(2025, 9, 12) for r in rows)
    assert sum(r.events for r in rows) == len(DIRTY_DAY)
    assert all(r.dau <= r.events for r in rows)


def test_cleaning_is_idempotent(spark):
    events = events_df(spark, DIRTY_DAY, dt.date(2025, 9, 12))
    once = clean.clean_events(events)
    twice = clean.clean_events(once.drop("event_date"))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_repairs(spark):
    events = events_df(spark, DIRTY_DAY, dt.date(2025, 9, 12))
    rows = clean.clean_events(events).collect()
    assert all(r.watch_time_sec is not None and r.watch_time_sec >= 0 for r in rows)
    assert {r.country for r in rows} <= {"KR", "US", "JP", "TW", "TH", "UNKNOWN"}
    assert {r.device for r in rows} <= {"ios", "android", "web", "tv", "other"}


def test_time_stamp_rules(spark):
    cases = [
        ("2025-09-12", dt.date(2025, 9, 12), dt.datetime(2025, 9, 12), None),
        ("2025-09-12T08:30:00", dt.date(2025, 9, 12), dt.datetime(2025, 9, 12, 8, 30), 8),
        ("2025-09-12 23:59:59.5", dt.date(2025, 9, 12), dt.datetime(2025, 9, 12, 23, 59, 59, 500000), 23),
        ("2025-09-12T23:30:00-05:00", dt.date(2025, 9, 12), dt.datetime(2025, 9, 12, 23, 30), 23),
        ("2025-09-12T01:00:00Z", dt.date(2025, 9, 12), dt.datetime(2025, 9, 12, 1), 1),
        ("2025-09-12Tgarbage", dt.date(2025, 9, 12), None, None),
        ("2025-02-30T10:00:00", None, None, None),
        ("2025-09-12T25:00:00", dt.date(2025, 9, 12), None, None),
        ("12/09/2025 08:00:00", None, None, None),
        (" 2025-09-12", None, None, None),
        ("2025-09-12\n", None, None, None),
        ("", None, None, None),
        (None, None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "ts string")
    got = df.select(event_date("ts").alias("d"), event_ts("ts").alias("t"), event_hour("ts").alias("h")).collect()
    for case, row in zip(cases, got):
        assert (row.d, row.t, row.h) == case[1:], case[0]


def test_time_zone_does_not_move_dates(spark):
    events = events_df(spark, DIRTY_DAY, dt.date(2025, 9, 12))
    before = clean.cast_event_types(clean.clean_events(events)).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
        after = clean.cast_event_types(clean.clean_events(events)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [tuple(r) for r in before] == [tuple(r) for r in after]


def test_event_ts_date_matches_event_date(spark):
    events = events_df(spark, DIRTY_DAY, dt.date(2025, 9, 12))
    rows = clean.cast_event_types(clean.clean_events(events)).where(F.col("event_ts").isNotNull()).collect()
    assert rows and all(r.event_ts.date() == r.event_date for r in rows)


def test_drop_incomplete_and_ts_failures(spark):
    events = events_df(spark, DIRTY_DAY, dt.date(2025, 9, 12))
    cleaned = clean.clean_events(events)
    kept = clean.drop_incomplete_events(cleaned)
    assert kept.count() == len(DIRTY_DAY) - 2
    failures = clean.ts_parse_failures(events)
    assert [r.ts for r in failures.collect()] == ["junk"]
    assert failures.count() + cleaned.where(F.col("event_date").isNotNull()).count() == len(DIRTY_DAY)
