"""Features of viewings know nothing of their own day or of later deliveries (log made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.fixtures import events_df
from viewlog.operators.clean import clean_events
from viewlog.operators.features import features_at_viewing
from viewlog.sources.tables import read_title_catalog, read_view_events

D = dt.date


def test_known_only_after_delivery(spark):
    catalog = spark.createDataFrame([("a", 60, "drama"), ("b", 60, "drama"), ("c", 60, None)], "title_id string, runtime_sec long, genre string")

    def event(user, title, seconds, day):
        return (user, title, seconds, "ios", "KR", f"2025-09-{day:02}T10:00:00")

    early = [event("u", "a", 10, 1), event("u", "c", 30, 2), event("v", "a", 5, 2), event("u", "b", 7, 9), event("u", "a", 8, 9)]
    late = events_df(spark, [event("w", "a", 50, 5), event("u", "a", 100, 5)], run_date=D(2025, 9, 9))
    clean = clean_events(events_df(spark, early).unionByName(late))
    found = {(r.user_id, r.title_id, r.event_date.day): tuple(r)[3:] for r in features_at_viewing(clean, catalog).collect()}
    # watch time; then events, watch time, recency, events of the title, its viewers and the genre's share before
    assert found[("u", "a", 1)] == (10, 0, 0, None, 0, 0, None)
    assert found[("u", "c", 2)] == (30, 1, 10, 1, 0, 0, None)
    assert found[("u", "a", 5)] == (100, 2, 40, 3, 1, 2, 0.25)
    # What was watched on the 5th came on the 9th, so the 9th does not know it; the 2nd is seven days ago.
    assert found[("u", "a", 9)] == (8, 2, 40, 7, 1, 1, 0.25)
    assert found[("u", "b", 9)] == (7, 2, 40, 7, 0, 0, 0.25)
    assert len(found) == 7


def test_later_rows_change_nothing(spark):
    clean = clean_events(read_view_events(spark, data_dir("sf0.001")))
    catalog, day = read_title_catalog(spark, data_dir("sf0.001")), F.lit(D(2025, 10, 1))
    known = clean.where((F.col("run_date") < day) & (F.col("event_date") < day))
    all_rows = features_at_viewing(clean, catalog).where(F.col("event_date") < day).drop("watch_sec")
    before = features_at_viewing(known, catalog).drop("watch_sec")
    assert before.count() > 1_000 and before.exceptAll(all_rows).count() == 0
