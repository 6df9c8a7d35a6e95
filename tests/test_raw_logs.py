"""Daily runs that start from a folder of raw log files.  The events are made up for the tests."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from tests.fixtures import DIRTY_DAY, DIRTY_DAY_METRICS, events_df
from viewlog.operators.clean import cast_types
from viewlog.plans import daily
from viewlog.plans.tables import write_raw_json

DAY = dt.date(2025, 9, 12)


@pytest.fixture()
def logs(spark, scratch):
    write_raw_json(events_df(spark, DIRTY_DAY, DAY).coalesce(1), DAY, f"{scratch}/raw")
    return scratch


def test_run_daily_stores_clean_events_and_metrics(spark, logs):
    for _ in range(2):  # the second run replaces the first
        found = daily.run_daily(spark, logs, DAY).collect()
        assert {(r.event_date, r.country, r.device): (r.dau, r.total_watch_sec, r.events) for r in found} == DIRTY_DAY_METRICS
    assert daily.read_clean(spark, logs, DAY).count() == len(DIRTY_DAY)


def test_read_raw_gives_every_line_its_number(spark, logs):
    found = daily.read_raw(spark, logs, DAY).orderBy("line_no").collect()
    assert [(r.line_no, r.user_id, r.ts) for r in found] == [(n, e[0], e[5]) for n, e in enumerate(DIRTY_DAY, 1)]
    assert {r.source_file.split("/")[0] for r in found} == {"watch_logs_2025-09-12"}


def test_read_raw_keeps_corrupt_lines(spark, logs):
    spark.createDataFrame([("{not json",), ("[1]",)], "value string").coalesce(1).write.mode("append").text(daily.raw_log_path(logs, DAY))
    found = daily.read_raw(spark, logs, DAY, keep_corrupt=True)
    assert {r.line for r in found.where("is_corrupt").collect()} == {"{not json", "[1]"}
    assert found.count() == len(DIRTY_DAY) + 2


def test_a_missing_log_is_an_error(spark, logs):
    with pytest.raises(AnalysisException):
        daily.read_raw(spark, logs, DAY + dt.timedelta(days=1))


def test_values_that_do_not_convert_become_null(spark):
    rows = spark.createDataFrame([("1", "2025-09-01", "x"), ("one", "2025-02-30", "y")], "n string, day string, kept string")
    found = cast_types(rows, {"n": "bigint", "day": "date"})
    assert [tuple(r) for r in found.collect()] == [(1, dt.date(2025, 9, 1), "x"), (None, None, "y")]
