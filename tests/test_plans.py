"""Physical plans: pruned scans, no needless shuffles, no Python in the hot path."""

import inspect

import pytest

from tests.conftest import data_dir
from viewlog.operators import audience
from viewlog.plans import jobs, reports
from viewlog.sources.tables import read_view_events
from viewlog.streaming.reports import user_stats_report


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_narrow_stage(spark):
    plan = plan_text(reports.clean_events(spark, data_dir("sf0.001")))
    assert "Exchange" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_flagship_prunes_unused_columns(spark):
    plan = plan_text(reports.daily_metrics(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "title_id" not in scan
    assert "user_id" in scan and "watch_time_sec" in scan


def test_top_k_is_bounded(spark):
    assert "TakeOrderedAndProject" in plan_text(reports.top_titles(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan_text(reports.top_titles_by_country(spark, data_dir("sf0.001")))


def test_range_read_prunes_partitions(spark):
    plan = plan_text(jobs.read_clean_range(spark, data_dir("sf0.001")))
    assert "PartitionFilters: [isnotnull(run_date" in plan


REPORTS = sorted(
    n
    for n, obj in vars(reports).items()
    if inspect.isfunction(obj) and obj.__module__ == reports.__name__ and not n.startswith("_")
)


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation(spark, name):
    plan = plan_text(getattr(reports, name)(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, f"{name}: {marker}"


def test_sessions_take_two_shuffles(spark):
    assert plan_text(reports.session_lengths(spark, data_dir("sf0.001"))).count("Exchange hashpartitioning") == 2


def reading_stage(df) -> str:
    """The part of the plan that runs in the tasks that read the input."""
    return plan_text(df).rpartition("Exchange")[2]


@pytest.mark.parametrize("name", ["dau_cube", "top_titles_by_country", "title_daily_trend", "duplicate_events_report", "user_stats"])
def test_reading_tasks_hold_no_groups(spark, name):
    assert "Aggregate" not in reading_stage(getattr(reports, name)(spark, data_dir("sf0.001")))


@pytest.mark.parametrize("name", ["top_titles", "top_titles_by_country", "title_daily_trend"])
def test_title_totals_keep_no_table_of_viewers(spark, name):
    plan = plan_text(getattr(reports, name)(spark, data_dir("sf0.001")))
    grouped = [line for line in plan.splitlines() if "Aggregate(keys=" in line]
    assert grouped and not any("user_id" in line for line in grouped)


def test_user_days_are_grouped_after_dealing(spark):
    clean = reports.clean_view_events(spark, data_dir("sf0.001"))
    assert "Aggregate" not in reading_stage(audience.user_days(clean, "run_date", "country", "device"))


def test_streamed_user_statistics_hold_no_groups_while_reading(spark):
    report = user_stats_report()
    partial = report.partial(read_view_events(spark, data_dir("sf0.001")))
    assert "Aggregate" not in reading_stage(partial)
    state = spark.createDataFrame(partial.limit(5).collect(), partial.schema)
    assert "Aggregate" not in reading_stage(report.final(state))
