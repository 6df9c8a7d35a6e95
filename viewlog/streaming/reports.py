"""The reports maintained incrementally, as partial/final pairs.

Every ``partial`` pre-aggregates one batch (map-side) down to the keys an
exact merge needs; every ``final`` gives exactly the batch report's rows for
the partition values it is handed.  Distinct users stay exact because the
partials keep (group, user) keys, never counts of users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlog.operators import delivery, quality
from viewlog.operators.clean import active_events, clean_events
from viewlog.operators.metrics import METRIC_COLUMNS
from viewlog.operators.users import user_totals
from viewlog.streaming.incremental import IncrementalReport, user_bucket
from viewlog.sources.tables import METRICS_SCHEMA

_LONG, _DATE, _STR, _DOUBLE, _INT = T.LongType(), T.DateType(), T.StringType(), T.DoubleType(), T.IntegerType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# Daily metrics ----------------------------------------------------------


def _metrics_partial(batch: DataFrame) -> DataFrame:
    return (
        clean_events(batch)
        .groupBy("run_date", "event_date", "country", "device", "user_id")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("watch_time_sec").cast("bigint").alias("watch"))
    )


def _metrics_final(state: DataFrame) -> DataFrame:
    return state.groupBy("run_date", "event_date", "country", "device").agg(
        F.count_distinct("user_id").alias("dau"),
        F.sum("watch").cast("bigint").alias("total_watch_sec"),
        F.sum("events").cast("bigint").alias("events"),
    )


def daily_metrics_report() -> IncrementalReport:
    """Daily metrics by run date, event date, country and device."""
    return IncrementalReport(
        "daily_metrics", "run_date", _metrics_partial, _metrics_final, METRICS_SCHEMA, METRIC_COLUMNS,
        ("run_date", "event_date", "country", "device", "user_id"),
    )


# Late-bounded metrics ---------------------------------------------------


def _on_time(clean: DataFrame, allowed_lateness: int) -> F.Column:
    return F.col("event_date").isNotNull() & (
        F.datediff("run_date", "event_date") <= allowed_lateness
    )


def late_bounded_metrics_report(allowed_lateness: int = 2) -> IncrementalReport:
    """Metrics by event date, country and device, dropping events delivered too late.

    Lateness is judged from each row's own run date, so arrival order does
    not matter.  Side output ``dropped``: rows dropped per run date.
    """

    def partial(batch: DataFrame) -> DataFrame:
        c = clean_events(batch)
        return (
            c.where(_on_time(c, allowed_lateness))
            .groupBy("event_date", "country", "device", "user_id")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("watch_time_sec").cast("bigint").alias("watch"))
        )

    def dropped(batch: DataFrame) -> DataFrame:
        c = clean_events(batch)
        return (
            c.where(~F.coalesce(_on_time(c, allowed_lateness), F.lit(False)))
            .groupBy("run_date")
            .agg(F.count(F.lit(1)).alias("dropped_rows"))
        )

    def final(state: DataFrame) -> DataFrame:
        return state.groupBy("event_date", "country", "device").agg(
            F.count_distinct("user_id").alias("dau"),
            F.sum("watch").cast("bigint").alias("total_watch_sec"),
            F.sum("events").cast("bigint").alias("events"),
        )

    schema = _schema(
        ("event_date", _DATE), ("country", _STR), ("device", _STR),
        ("dau", _LONG), ("total_watch_sec", _LONG), ("events", _LONG),
    )
    return IncrementalReport(
        "late_bounded_metrics", "event_date", partial, final, schema, tuple(schema.names),
        ("event_date", "country", "device", "user_id"), outputs={"dropped": (dropped, "run_date")},
    )


# Delivery monitor -------------------------------------------------------


def _delivery_partial(batch: DataFrame) -> DataFrame:
    c = delivery.classify_lines(delivery.unique_lines(batch))
    return c.select("run_date", "source_file", "line_no", "status", "copies")


def _delivery_final(state: DataFrame) -> DataFrame:
    lines = state.groupBy("run_date", "source_file", "line_no").agg(
        F.any_value("status").alias("status"), F.sum("copies").alias("copies")
    )
    out = lines.groupBy("run_date").agg(
        F.count_distinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == "blank").alias("blank_lines"),
        F.count_if(F.col("status").isin("not_json", "not_object")).alias("corrupt_lines"),
        F.sum("copies").cast("bigint").alias("rows"),
    )
    body = F.col("lines") - F.col("blank_lines")
    return out.select(
        "run_date", "files", "lines", "blank_lines", "corrupt_lines",
        F.when(body != 0, F.col("corrupt_lines") / body).alias("corrupt_share"),
        (F.col("rows") - F.col("lines")).alias("redelivered_rows"),
    )


def delivery_monitor_report() -> IncrementalReport:
    """Per run date: files, lines, blank and corrupt lines, re-delivered rows."""
    schema = _schema(
        ("run_date", _DATE), ("files", _LONG), ("lines", _LONG), ("blank_lines", _LONG),
        ("corrupt_lines", _LONG), ("corrupt_share", _DOUBLE), ("redelivered_rows", _LONG),
    )
    return IncrementalReport(
        "delivery_monitor", "run_date", _delivery_partial, _delivery_final, schema, tuple(schema.names),
        ("run_date", "source_file", "line_no"), {"status": "max"},
    )


# Quality monitor --------------------------------------------------------


def quality_monitor_report(rules: list[quality.Rule]) -> IncrementalReport:
    """Per run date and enabled rule: the quality report, from additive counts."""
    rules = [r for r in rules if r.check_name in (quality.ROW_COUNT, quality.NULL_RATIO, quality.ACCEPTED_VALUES)]

    def partial(batch: DataFrame) -> DataFrame:
        return quality.per_run_date_counts(batch, rules)

    def final(state: DataFrame) -> DataFrame:
        sums = [F.sum(c).cast("bigint").alias(c) for c in state.columns if c != "run_date"]
        counts = state.groupBy("run_date").agg(*sums)
        return quality.report_from_counts(counts, rules)

    schema = _schema(
        ("run_date", _DATE), ("rule_id", _LONG), ("check_name", _STR), ("column_name", _STR),
        ("observed", _DOUBLE), ("threshold", _DOUBLE), ("passed", T.BooleanType()),
    )
    return IncrementalReport("quality_monitor", "run_date", partial, final, schema, tuple(schema.names), ("run_date",))


# First-seen users -------------------------------------------------------


def first_seen_users_report() -> IncrementalReport:
    """Each user's first run date, its least event date, last event date and run count."""

    def partial(batch: DataFrame) -> DataFrame:
        return (
            active_events(clean_events(batch))
            .groupBy("user_id", "run_date")
            .agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
            .withColumn("bucket", user_bucket())
        )

    def final(state: DataFrame) -> DataFrame:
        per_run = state.groupBy("bucket", "user_id", "run_date").agg(
            F.min("lo").alias("lo"), F.max("hi").alias("hi")
        )
        first = F.min(F.struct("run_date", "lo"))
        return per_run.groupBy("bucket", "user_id").agg(
            first["run_date"].alias("first_run_date"),
            first["lo"].alias("first_event_date"),
            F.max("hi").alias("last_event_date"),
            F.count(F.lit(1)).alias("active_runs"),
        )

    schema = _schema(
        ("user_id", _STR), ("first_run_date", _DATE), ("first_event_date", _DATE),
        ("last_event_date", _DATE), ("active_runs", _LONG), ("bucket", _INT),
    )
    return IncrementalReport(
        "first_seen_users", "bucket", partial, final, schema, tuple(schema.names[:-1]),
        ("bucket", "user_id", "run_date"), {"lo": "min", "hi": "max"},
    )


# Top titles per event date ---------------------------------------------


def top_titles_report(n: int = 10) -> IncrementalReport:
    """The ``n`` most-watched titles of each event date."""

    def partial(batch: DataFrame) -> DataFrame:
        c = clean_events(batch)
        return (
            c.where(F.col("title_id").isNotNull() & F.col("event_date").isNotNull())
            .groupBy("event_date", "title_id", "user_id")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("watch_time_sec").cast("bigint").alias("watch"))
        )

    def final(state: DataFrame) -> DataFrame:
        per = state.groupBy("event_date", "title_id").agg(
            F.sum("events").cast("bigint").alias("events"),
            F.count_distinct("user_id").alias("viewers"),
            F.sum("watch").cast("bigint").alias("total_watch_sec"),
        )
        rank = F.row_number().over(
            Window.partitionBy("event_date").orderBy(
                F.desc("events"), F.desc("total_watch_sec"), F.asc("title_id")
            )
        )
        return per.withColumn("title_rank", rank.cast("int")).where(F.col("title_rank") <= n)

    schema = _schema(
        ("event_date", _DATE), ("title_id", _STR), ("events", _LONG), ("viewers", _LONG),
        ("total_watch_sec", _LONG), ("title_rank", _INT),
    )
    return IncrementalReport(
        "top_titles", "event_date", partial, final, schema, tuple(schema.names), ("event_date", "title_id", "user_id")
    )


# User statistics --------------------------------------------------------


def user_stats_report() -> IncrementalReport:
    """Per-user events, watch time, distinct titles, active days and first/last date."""

    def partial(batch: DataFrame) -> DataFrame:
        return (
            active_events(clean_events(batch))
            .repartition("user_id", "event_date")  # few users watch a title twice a day: grouping first saves nothing
            .groupBy("user_id", "event_date", "title_id")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("watch_time_sec").cast("bigint").alias("watch"))
            .withColumn("bucket", user_bucket())
        )

    def final(state: DataFrame) -> DataFrame:
        out = user_totals(state, {"events": F.col("events"), "total_watch_sec": F.col("watch")})
        average = F.col("total_watch_sec") / F.col("events")
        return out.withColumns({"avg_watch_sec": average, "bucket": user_bucket()})

    schema = _schema(
        ("user_id", _STR), ("events", _LONG), ("total_watch_sec", _LONG), ("avg_watch_sec", _DOUBLE),
        ("distinct_titles", _LONG), ("active_days", _LONG), ("first_date", _DATE), ("last_date", _DATE),
        ("bucket", _INT),
    )
    return IncrementalReport(
        "user_stats", "bucket", partial, final, schema, tuple(schema.names[:-1]),
        ("bucket", "user_id", "event_date", "title_id"),
    )
