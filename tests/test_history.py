"""Versions of the restated metrics on a small log made up for the tests."""

import datetime as dt

from tests.fixtures import events_df
from viewlog.operators.clean import clean_events
from viewlog.operators.metrics import metrics_history


def test_each_delivery_adds_a_version(spark):
    event = lambda user, seconds, country="KR": (user, "t", seconds, "ios", country, "2025-09-01T10:00:00")
    deliveries = {1: [event("a", 5), event("a", 5), event(None, 1)], 2: [event("b", 0, "US")], 3: [event("a", 2), event("b", 3)], 5: [event("b", 4)]}
    parts = [events_df(spark, rows, dt.date(2025, 9, day)) for day, rows in deliveries.items()]
    log = parts[0].union(parts[1]).union(parts[2]).union(parts[3])
    got = {(r.run_date.day, r.country): tuple(r)[4:] for r in metrics_history(clean_events(log)).collect()}
    assert got == {(1, "KR"): (1, 11, 3, 3), (2, "US"): (1, 0, 1, 1), (3, "KR"): (2, 16, 5, 2), (5, "KR"): (2, 20, 6, 1)}
