"""Simultaneous viewings on small logs made up for the tests."""

import datetime as dt
import random

from tests.fixtures import events_df
from viewlog.operators.clean import clean_events
from viewlog.operators.concurrency import peak_concurrent_viewings

T = dt.datetime


def peaks(spark, log):
    found = peak_concurrent_viewings(clean_events(events_df(spark, log))).collect()
    return {(r.view_date, r.country): (r.peak_viewings, r.peak_at) for r in found}


def viewing(ts, seconds, country="KR", user="u"):
    return (user, "t", seconds, "ios", country, ts)


def test_midnight_ties_and_touching_viewings(spark):
    log = [
        viewing("2025-09-01T10:00:00", 60), viewing("2025-09-01T10:01:00", 60),  # one ends as the other starts
        viewing("2025-09-01T23:00:00", 7_200), viewing("2025-09-01T23:30:00+09:00", 7_200, user=None),
        viewing("2025-09-02T00:30:00", 1_800),  # three at once, until the first one ends
        viewing("2025-09-02T12:00:00", 5), viewing("2025-09-02T12:00:00", 5), viewing("2025-09-02T12:00:00", 5),
        viewing("2025-09-01T23:59:00", 60, "US"),  # ends at midnight and isn't running then
        viewing("2025-09-03T23:59:59.500000", 86_400, "JP"),
        viewing("2025-09-05T10:00:00", 0), viewing("2025-09-05T10:00:00", 86_401), viewing("2025-09-05", 60),
        viewing("junk", 60), viewing(None, 60),
    ]
    day = lambda n: dt.date(2025, 9, n)
    assert peaks(spark, log) == {
        (day(1), "KR"): (2, T(2025, 9, 1, 23, 30)),
        (day(2), "KR"): (3, T(2025, 9, 2, 0, 30)),
        (day(1), "US"): (1, T(2025, 9, 1, 23, 59)),
        (day(3), "JP"): (1, T(2025, 9, 3, 23, 59, 59, 500_000)),
        (day(4), "JP"): (1, T(2025, 9, 4)),
    }


def test_peak_carried_over_midnight(spark):
    log = [viewing("2025-09-01T22:00:00", 10_800)] * 3 + [viewing("2025-09-02T05:00:00", 60)]
    assert peaks(spark, log)[dt.date(2025, 9, 2), "KR"] == (3, T(2025, 9, 2))


def test_equals_counting_at_every_second(spark):
    draw, base = random.Random(4), T(2025, 9, 1, 20)
    starts = [(base + dt.timedelta(seconds=draw.randrange(0, 18_000, 300)), draw.randrange(1, 9_000, 100)) for _ in range(60)]
    got = peaks(spark, [viewing(s.isoformat(), n) for s, n in starts])
    wanted = {}
    for second in range(18_000 + 9_000):
        now = base + dt.timedelta(seconds=second)
        count = sum(s <= now < s + dt.timedelta(seconds=n) for s, n in starts)
        if count > wanted.get((now.date(), "KR"), (0, None))[0]:
            wanted[now.date(), "KR"] = (count, now)
    assert got == wanted


def test_no_events(spark):
    assert peaks(spark, []) == {}
