"""Expected viewers: closer than last week's number, blind to later days, and quiet on ordinary ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.fixtures import events_df
from viewlog.operators.clean import clean_events
from viewlog.operators.forecast import expected_viewers
from viewlog.sources.tables import read_view_events

FIRST, LAST = dt.date(2025, 10, 1), dt.date(2025, 10, 31)


def viewers(counts, first=dt.date(2025, 9, 1)):
    """A log with this many viewers on each day from ``first`` on (made up for the tests)."""
    days = [(first + dt.timedelta(days=n), count) for n, count in enumerate(counts)]
    return [(f"u_{u}", "t", 9, "tv", "KR", f"{day}T20:00:00") for day, count in days for u in range(count)]


def by_day(spark, log, first=FIRST, last=LAST):
    rows = expected_viewers(clean_events(events_df(spark, log)), first, last).collect()
    return {r.event_date: r for r in rows}


def test_beats_the_number_of_a_week_before(spark):
    clean = clean_events(read_view_events(spark, data_dir("sf0.01"))).cache()
    found = expected_viewers(clean, FIRST, LAST).cache()
    assert found.count() == 31 * clean.select("country").distinct().count()
    assert found.where(~F.expr("lower <= expected AND expected <= upper")).count() == 0
    earlier = expected_viewers(clean, FIRST - dt.timedelta(days=7), LAST).select(
        F.date_add("event_date", 7).alias("event_date"), "country", F.col("dau").alias("week_before")
    )
    judged = found.join(earlier, ["event_date", "country"]).agg(
        F.avg(F.abs(F.col("dau") - F.col("expected"))).alias("error"),
        F.avg(F.abs(F.col("dau") - F.col("week_before"))).alias("baseline"),
        F.avg(F.col("upper") - F.col("lower")).alias("width"),
        F.avg(F.col("outside").cast("int")).alias("outside"),
    ).first()
    assert judged.error <= 0.8 * judged.baseline
    assert judged.width <= 4 * judged.baseline
    assert judged.outside <= 0.25


def test_later_days_change_no_forecast(spark):
    counts = [20 + n % 5 for n in range(61)]
    changed = counts[:45] + [3] * 16
    a, b = by_day(spark, viewers(counts)), by_day(spark, viewers(changed))
    until = dt.date(2025, 9, 1) + dt.timedelta(days=45)
    for day in a:
        same = [(r[day].expected, r[day].lower, r[day].upper) for r in (a, b)]
        assert day > until or same[0] == same[1]
    assert b[until].outside and b[until].dau == 3


def test_follows_growth_and_weekly_rhythm(spark):
    grown = by_day(spark, viewers(range(10, 71)))[LAST]
    assert grown.expected == pytest.approx(70) and not grown.outside
    weekly = by_day(spark, viewers([40 if n % 7 == 5 else 10 for n in range(61)]))
    assert all(r.expected == pytest.approx(r.dau) for r in weekly.values())


def test_short_logs(spark):
    assert by_day(spark, []) == {}
    only_later = by_day(spark, viewers([4, 6], first=FIRST), last=dt.date(2025, 10, 3))
    assert [(r.dau, r.expected, r.lower, r.upper, r.outside) for _, r in sorted(only_later.items())] == [
        (4, 0, 0, 0, True), (6, 4, 0, 8, False), (0, only_later[dt.date(2025, 10, 3)].expected, 0, 10, False),
    ]
    after = by_day(spark, viewers([5], first=dt.date(2025, 12, 1)))
    assert len(after) == 31 and not any(r.dau or r.expected or r.outside for r in after.values())
