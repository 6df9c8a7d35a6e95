"""Ready-to-run reports over the staged events of a data folder.

Each function reads the folder's ``view_events`` (and, where named, the
metrics store), cleans it with the standard rules and returns the report.
Nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlog.operators import (
    approximate,
    audience,
    clean,
    concurrency,
    distribution,
    features,
    metrics,
    orders,
    retention,
    titles,
    users,
)
from viewlog.sources.tables import read_metrics_store, read_title_catalog, read_view_events

# As-of date of the feature and churn reports: the last run date of the logs.
REPORT_AS_OF = "2025-10-31"


def clean_view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All staged events, cleaned (one row per staged row)."""
    return clean.clean_events(read_view_events(spark, data_dir))


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: dau, watch time and events per run date, event date, country and device."""
    return metrics.daily_metrics(clean_view_events(spark, data_dir))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_view_events(spark, data_dir)


def drop_incomplete_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.drop_incomplete_events(clean_view_events(spark, data_dir))


def cast_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.cast_event_types(clean_view_events(spark, data_dir))


def restated_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.restated_daily_metrics(clean_view_events(spark, data_dir))


def peak_concurrent_viewings(spark: SparkSession, data_dir: str) -> DataFrame:
    return concurrency.peak_concurrent_viewings(clean_view_events(spark, data_dir))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.late_arrivals_report(clean_view_events(spark, data_dir))


def event_date_rollup_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.event_date_rollup_from_store(read_metrics_store(spark, data_dir))


def metrics_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    recomputed = metrics.daily_metrics(clean_view_events(spark, data_dir))
    return metrics.metrics_reconciliation(read_metrics_store(spark, data_dir), recomputed)


def daily_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.daily_viewers(clean_view_events(spark, data_dir))


def dau_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.dau_cube(clean_view_events(spark, data_dir))


def country_dau_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.country_dau_trend(clean_view_events(spark, data_dir))


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.new_vs_returning(clean_view_events(spark, data_dir))


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.weekly_active_users(clean_view_events(spark, data_dir))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.monthly_active_users(clean_view_events(spark, data_dir))


def dau_mau_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.dau_mau_ratio(clean_view_events(spark, data_dir))


def reactivated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.reactivated_users(clean_view_events(spark, data_dir))


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.churned_users(clean_view_events(spark, data_dir), REPORT_AS_OF)


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.activity_streaks(clean_view_events(spark, data_dir))


def device_watch_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.device_watch_share(clean_view_events(spark, data_dir))


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.retention(clean_view_events(spark, data_dir))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.weekly_cohort_retention(clean_view_events(spark, data_dir))


def rolling_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.rolling_retention(clean_view_events(spark, data_dir))


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.top_titles(clean_view_events(spark, data_dir))


def top_titles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.top_titles_by_country(clean_view_events(spark, data_dir))


def title_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.title_daily_trend(clean_view_events(spark, data_dir))


def title_reach_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.title_reach_by_country(clean_view_events(spark, data_dir))


def title_cowatch_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.title_cowatch_pairs(clean_view_events(spark, data_dir))


def title_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.title_similarity(clean_view_events(spark, data_dir))


def session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.session_lengths(clean_view_events(spark, data_dir))


def title_affinity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.title_affinity_by_country(clean_view_events(spark, data_dir))


def watch_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.watch_completion(clean_view_events(spark, data_dir), read_title_catalog(spark, data_dir))


def delivery_volume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.delivery_volume_drift(clean_view_events(spark, data_dir))


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_stats(clean_view_events(spark, data_dir))


def multi_device_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.multi_device_users(clean_view_events(spark, data_dir))


def multi_country_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.multi_country_users(clean_view_events(spark, data_dir))


def recommendation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.recommendation_features(clean_view_events(spark, data_dir), REPORT_AS_OF)


def features_at_viewing(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.features_at_viewing(clean_view_events(spark, data_dir), read_title_catalog(spark, data_dir))


def frequent_title_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.frequent_title_orders(clean_view_events(spark, data_dir))


def popularity_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.popularity_recommendations(clean_view_events(spark, data_dir))


def watch_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.watch_time_percentiles(clean_view_events(spark, data_dir))


def watch_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.watch_time_histogram(clean_view_events(spark, data_dir))


def hourly_viewing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.hourly_viewing_profile(clean_view_events(spark, data_dir))


def watch_time_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.watch_time_repairs(read_view_events(spark, data_dir))


def invalid_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.invalid_value_profile(read_view_events(spark, data_dir))


def duplicate_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.duplicate_events_report(read_view_events(spark, data_dir))


def approx_daily_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_daily_viewers(clean_view_events(spark, data_dir))


def approx_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_monthly_active_users(clean_view_events(spark, data_dir))


def approx_title_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_title_reach(clean_view_events(spark, data_dir))


def approx_watch_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_watch_time_quantiles(clean_view_events(spark, data_dir))


def approx_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_top_titles(clean_view_events(spark, data_dir))
