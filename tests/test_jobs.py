import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.fixtures import DIRTY_DAY, SEVERAL_DAYS, events_df
from viewlog.operators.clean import clean_events
from viewlog.plans import daily, tables
from viewlog.sources.tables import VIEW_LOG_LINES_SCHEMA, read_view_events, read_view_log_lines

D = dt.date


def lines_for(spark, events, run_date):
    """Raw JSON lines of made-up events, one file per run date."""
    import json

    rows = []
    for i, (user, title, watch, device, country, ts) in enumerate(events):
        rec = {"user_id": user, "title_id": title, "watch_time_sec": watch, "device": device, "country": country, "ts": ts}
        rows.append((run_date, f"data/raw/watch_logs_{run_date}/logs-000-00.json", i + 1, json.dumps(rec)))
    return rows


def test_rerun_is_idempotent_and_other_dates_untouched(spark, scratch):
    rows = lines_for(spark, DIRTY_DAY, D(2025, 9, 12)) + lines_for(spark, SEVERAL_DAYS, D(2025, 9, 13))
    lines = spark.createDataFrame(rows, VIEW_LOG_LINES_SCHEMA)
    first = sorted(map(tuple, daily.daily_run(spark, lines, "2025-09-12", scratch).collect()), key=str)
    other = sorted(map(tuple, daily.daily_run(spark, lines, "2025-09-13", scratch).collect()), key=str)
    again = sorted(map(tuple, daily.daily_run(spark, lines, "2025-09-12", scratch).collect()), key=str)
    assert first == again
    assert sorted(map(tuple, daily.read_metrics(spark, scratch, "2025-09-13").collect()), key=str) == other
    assert sum(r[-1] for r in first) == len(DIRTY_DAY)
    assert daily.read_clean(spark, scratch, "2025-09-12").count() == len(DIRTY_DAY)


def test_gate_counts_every_written_row(spark, scratch):
    lines = spark.createDataFrame(lines_for(spark, DIRTY_DAY, D(2025, 9, 12)), VIEW_LOG_LINES_SCHEMA).repartition(5)
    assert daily.daily_run(spark, lines, "2025-09-12", scratch, min_rows=len(DIRTY_DAY)).count() > 0
    with pytest.raises(daily.GateFailed, match=f"{len(DIRTY_DAY)} clean rows"):
        daily.daily_run(spark, lines, "2025-09-12", scratch, min_rows=len(DIRTY_DAY) + 1)
    assert daily.read_metrics(spark, scratch, "2025-09-12").count() == 0


def test_empty_day_fails_gate_and_writes_no_metrics(spark, scratch):
    rows = lines_for(spark, DIRTY_DAY, D(2025, 9, 12))
    lines = spark.createDataFrame(rows, VIEW_LOG_LINES_SCHEMA)
    daily.daily_run(spark, lines, "2025-09-12", scratch)
    with pytest.raises(daily.GateFailed):
        daily.daily_run(spark, lines, "2025-09-14", scratch)
    assert daily.read_metrics(spark, scratch, "2025-09-14").count() == 0
    assert daily.read_metrics(spark, scratch, "2025-09-12").count() > 0


def test_backfill_restart_converges(spark, scratch):
    lines = read_view_log_lines(spark, data_dir("sf0.001")).where(
        F.col("run_date").between(F.lit(D(2025, 9, 1)), F.lit(D(2025, 9, 6)))
    )
    # A first run that stopped after part of the range...
    daily.backfill_daily_runs(spark, lines, "2025-09-01", "2025-09-03", scratch)
    # ...and a restart over the whole range, with one date that has no lines.
    later = lines.where(F.col("run_date") != F.lit(D(2025, 9, 5)))
    metrics = daily.backfill_daily_runs(spark, later, "2025-09-01", "2025-09-06", scratch)
    fresh_root = scratch + "-fresh"
    fresh = daily.backfill_daily_runs(spark, later, "2025-09-01", "2025-09-06", fresh_root)
    assert sorted(map(tuple, metrics.collect()), key=str) == sorted(map(tuple, fresh.collect()), key=str)
    runs = {r.run_date: r.status for r in daily.read_runs(spark, scratch).collect()}
    assert runs[D(2025, 9, 5)] == "gate_failed" and runs[D(2025, 9, 4)] == "ok"
    assert metrics.where(F.col("run_date") == F.lit(D(2025, 9, 5))).count() == 0


def test_upsert_metrics_store_replaces_whole_run_dates(spark, scratch):
    store = spark.createDataFrame(
        [(D(2025, 9, 1), None, "KR", "ios", 9, 9, 9), (D(2025, 8, 30), D(2025, 8, 30), "US", "web", 1, 2, 3)],
        "run_date date, event_date date, country string, device string, dau long, total_watch_sec long, events long",
    )
    tables.seed_metrics_store(store, scratch)
    events = events_df(spark, SEVERAL_DAYS)
    once = sorted(map(tuple, tables.upsert_metrics_store(spark, events, scratch).collect()), key=str)
    twice = sorted(map(tuple, tables.upsert_metrics_store(spark, events, scratch).collect()), key=str)
    assert once == twice
    assert (D(2025, 8, 30), D(2025, 8, 30), "US", "web", 1, 2, 3) in once
    assert (D(2025, 9, 1), None, "KR", "ios", 9, 9, 9) not in once


def test_user_table_merges_in_order_and_reruns_change_nothing(spark, scratch):
    clean = clean_events(read_view_events(spark, data_dir("sf0.001")))
    early = clean.where(F.col("run_date") <= F.lit(D(2025, 9, 20)))
    tables.user_first_seen_upsert(spark, early, scratch)
    stepwise = tables.user_first_seen_upsert(spark, clean, scratch)
    rerun = tables.user_first_seen_upsert(spark, clean, scratch)
    one_shot = tables.user_first_seen_upsert(spark, clean, scratch + "-one")
    assert _rows(stepwise) == _rows(one_shot) == _rows(rerun)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_catalog_table_is_queryable_and_pruned(spark, scratch):
    events = events_df(spark, SEVERAL_DAYS)
    tables.load_events_table(spark, events, "viewing_events_test", scratch)
    n = spark.sql("SELECT COUNT(*) AS n FROM viewing_events_test WHERE run_date = DATE'2025-09-01'").first().n
    assert n == 3
    plan = spark.sql("SELECT * FROM viewing_events_test WHERE run_date = DATE'2025-09-01'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_date" in plan


def test_raw_json_round_trip(spark, scratch):
    # Made-up values with non-ASCII text and control characters.
    odd = [
        ("u_1", "t_00001", 5, "ios", "KR", "2025-09-12T00:00:00"),
        ("ü\tser", "t_\u0001", None, None, "ÉS", "2025-09-12 01:00:00"),
        (None, None, -3, "web", None, None),
    ]
    events = events_df(spark, odd, D(2025, 9, 12))
    back = tables.export_raw_json(spark, events, "2025-09-12", scratch)
    got = sorted((tuple(r)[1:7] for r in back.collect()), key=str)
    assert got == sorted(odd, key=str)
    assert back.where("is_corrupt").count() == 0
