"""Expected viewers per country and day, with a band, to notice days that are out of line.

Only one count per country and day is learned from, so the work after counting does
not grow with the log.  Several simple forecasts compete: recent averages, straight
lines through the last weeks, and the same weekday of earlier weeks.  Each day takes
the one that came closest in the weeks before it, so growth, weekly rhythms and
flat audiences are each followed by what suits them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from viewlog.operators.clean import active_events

# Days before the first reported one that are learned from.
HISTORY_DAYS = 90
# Days over which the forecasts are judged, and over which the band's width is measured.
JUDGED_DAYS, BAND_DAYS = 21, 28
# Half the band, in mean absolute errors of the forecast.
BAND_ERRORS = 2.5


def _in_order() -> WindowSpec:
    return Window.partitionBy("country").orderBy("event_date")


def _before(days: int) -> WindowSpec:
    """The ``days`` days before each day."""
    return _in_order().rowsBetween(-days, -1)


def daily_counts(clean: DataFrame, first, last) -> DataFrame:
    """``dau`` of every country and calendar day up to ``last``, 0 where nobody watched.

    A country's days begin with its first viewers, :data:`HISTORY_DAYS` before ``first``
    at the earliest and on ``first`` at the latest.
    """
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    counts = active_events(clean).groupBy("country", "event_date").agg(F.count_distinct("user_id").alias("dau"))
    used = F.col("event_date").between(F.date_sub(first, HISTORY_DAYS), last)
    # The calendar bounds the map: one entry per day.
    by_day = F.map_from_entries(F.collect_list(F.when(used, F.struct("event_date", "dau")))).alias("by_day")
    start = F.least(first, F.min(F.when(used, F.col("event_date")))).alias("start")
    days = counts.groupBy("country").agg(by_day, start).select(
        "country", "by_day", F.explode(F.sequence("start", last)).alias("event_date")
    )
    return days.select("country", "event_date", F.coalesce(F.col("by_day")[F.col("event_date")], F.lit(0)).alias("dau"))


def _forecasts() -> list[Column]:
    """Forecasts of a day's ``dau`` from the days before it."""
    day, dau = F.unix_date("event_date").cast("double"), F.col("dau").cast("double")

    def line(days: int) -> Column:
        past = _before(days)
        return F.regr_intercept(dau, day).over(past) + F.regr_slope(dau, day).over(past) * day

    same_weekday = sum(F.lag("dau", 7 * week).over(_in_order()) for week in (1, 2, 3)) / 3
    growth = F.try_divide(F.avg("dau").over(_before(7)), F.avg("dau").over(_before(21)))
    week = F.avg("dau").over(_before(7))
    found = [F.avg("dau").over(_before(3)), week, line(14), line(21), same_weekday * growth]
    return [F.greatest(F.coalesce(forecast, week, F.lit(0.0)), F.lit(0.0)) for forecast in found]


def expected_viewers(clean: DataFrame, first, last) -> DataFrame:
    """Distinct viewers of each day and country beside the number expected from earlier days.

    ``outside`` marks the days whose viewers lie out of the band from ``lower`` to
    ``upper``.  On a country's first day nothing is known and nobody is expected; after a
    single day the band reaches from 0 to twice the expected number.
    """
    forecasts = _forecasts()
    names = [f"forecast_{n}" for n in range(len(forecasts))]
    tried = daily_counts(clean, first, last).select("*", *(f.alias(n) for f, n in zip(forecasts, names, strict=True)))
    judged = [
        F.struct(F.avg(F.abs(F.col(n) - F.col("dau"))).over(_before(JUDGED_DAYS)).alias("error"), F.col(n).alias("value"))
        for n in names
    ]
    chosen = tried.select("event_date", "country", "dau", F.array_min(F.array(*judged))["value"].alias("expected"))
    # The first day has no forecast worth measuring.
    error = F.when(F.row_number().over(_in_order()) > 1, F.abs(F.col("dau") - F.col("expected")))
    measured = chosen.withColumn("error", error)
    half = F.coalesce(BAND_ERRORS * F.avg("error").over(_before(BAND_DAYS)), F.col("expected"))
    return (
        measured.withColumn("half", half)
        .where(F.col("event_date") >= F.lit(first).cast("date"))
        .withColumn("lower", F.greatest(F.col("expected") - F.col("half"), F.lit(0.0)))
        .withColumn("upper", F.col("expected") + F.col("half"))
        .select(
            "event_date", "country", "dau", "expected", "lower", "upper",
            (~F.col("dau").between(F.col("lower"), F.col("upper"))).alias("outside"),
        )
    )
