"""Which raw lines are one JSON object, how their fields read, and runs whose lines went away.

All lines are made up for the tests.
"""

import datetime as dt

import pytest
from viewlog.plans import daily, jobs

SCHEMA = "run_date date, source_file string, line_no long, line string"
DAY, NEXT = dt.date(2025, 9, 1), dt.date(2025, 9, 2)
STATUS = {
    '{"user_id":"a"} {"user_id":"b"}': "not_json",
    '{"user_id":"a"}, {"user_id":"b"}': "not_json",
    '{"user_id":"a"},"end of line"': "not_json",
    "502 Bad Gateway": "not_json",
    "null pointer exception": "not_json",
    "[1] [2]": "not_json",
    "]": "not_json",
    "{not json": "not_json",
    "[1, 2]": "not_object",
    "42": "not_object",
    "null": "not_object",
    '"text"': "not_object",
    '{"user_id":"u","user_id":"v"}': "object",
    "{}": "object",
    "  ": "blank",
}


def lines(spark, texts, day=DAY):
    return spark.createDataFrame([(day, f"f-{day}", i, t) for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("left", [[], ["  "]])
def test_backfill_clears_dates_without_lines(spark, scratch, left):
    event = ['{"user_id":"u","watch_time_sec":5,"ts":"2025-09-01T10:00:00"}']
    first = lines(spark, event)
    daily.backfill_daily_runs(spark, first.union(lines(spark, event * 4, NEXT)), DAY, NEXT, scratch)
    again = first.union(lines(spark, left, NEXT)) if left else first
    metrics = daily.backfill_daily_runs(spark, again, DAY, NEXT, scratch)
    assert [r.run_date for r in metrics.collect()] == [DAY]
    assert daily.read_clean(spark, scratch, NEXT).count() == 0
    assert {r.run_date: r.status for r in daily.read_runs(spark, scratch).collect()} == {DAY: "ok", NEXT: "gate_failed"}


def test_failed_gate_clears_stored_metrics(spark, scratch):
    day = lines(spark, ['{"user_id":"u"}'])
    assert daily.daily_run(spark, day, DAY, scratch).count() == 1
    with pytest.raises(daily.GateFailed):
        daily.daily_run(spark, day.limit(0), DAY, scratch)
    assert daily.read_metrics(spark, scratch, DAY).count() == 0


def test_delivery_without_corrupt_lines(spark, monkeypatch):
    monkeypatch.setattr(jobs, "read_view_log_lines", lambda s, d: lines(s, ["{}"]))
    assert jobs.quarantine_corrupt_lines(spark, "").count() == 0
    assert jobs.stage_raw_lines(spark, "").count() == 1
