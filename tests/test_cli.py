from tests.conftest import data_dir
from viewlog.__main__ import _reports, main


def test_report_command_writes_parquet(spark, scratch):
    assert main(["report", "top_titles", "--data", data_dir("sf0.001"), "--out", f"{scratch}/top"]) == 0
    assert spark.read.parquet(f"{scratch}/top").count() == 10


def test_daily_run_command(spark, scratch):
    assert main(["daily-run", "--data", data_dir("sf0.001"), "--root", scratch, "--date", "2025-09-12"]) == 0
    from viewlog.plans.daily import read_metrics

    assert read_metrics(spark, scratch, "2025-09-12").count() > 0


def test_helpers_are_not_reports():
    names = _reports()
    assert "latest_run_date" not in names and "stream_table" not in names
