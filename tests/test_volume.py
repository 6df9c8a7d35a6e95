"""Delivered volume and watched shares on small logs made up for the tests."""

import datetime as dt

from tests.fixtures import events_df
from viewlog.operators.clean import clean_events
from viewlog.operators.metrics import delivery_volume_drift

D = dt.date


def test_a_missing_feed_shows_as_zero(spark):
    first, third = ("u", "t", 5, "ios", "KR", "2025-09-01"), ("u", "t", 5, "ios", "KR", "2025-09-03")
    other = ("u", "t", 5, "tv", "US", "2025-09-01")
    found = delivery_volume_drift(clean_events(events_df(spark, [first, first, third, other])))
    assert {(r.run_date.day, r.country): (r.events, r.usual_events, r.ratio) for r in found.collect()} == {
        (1, "KR"): (2, None, None),
        (2, "KR"): (0, 2.0, 0.0),
        (3, "KR"): (1, 1.0, 1.0),
        (1, "US"): (1, None, None),
        (2, "US"): (0, 1.0, 0.0),
        (3, "US"): (0, 0.5, 0.0),
    }
    assert delivery_volume_drift(clean_events(events_df(spark, []))).collect() == []
