"""Simultaneous viewings: how many streams ran at once, and when most did.

Viewings are intervals.  Each adds one when it starts and takes one off when it
ends; the running total of these changes is the number open.  A total over a
whole country would put its history into one task, so time is cut into blocks.
Each block is summed up on its own, and only one row per block, with what the
block adds and its highest point, meets the others to learn how many viewings
were already open when it began.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlog.operators.clean import CAST_EVENT_TYPES_SQL, cast_event_types

# Longer watch times come from faulty clients and would count as open for days.
LONGEST_VIEWING_SEC = 86_400

# Unit of the time blocks; must divide days, so that a block belongs to one day.
BLOCK = "HOUR"


def viewing_intervals(clean: DataFrame, longest_sec: int = LONGEST_VIEWING_SEC) -> DataFrame:
    """Country, start and end (exclusive) of every viewing with a time of day and a plausible length."""
    timed = cast_event_types(clean).where(
        F.col("event_ts").isNotNull() & (F.length("ts") > 10) & F.col("watch_time_sec").between(1, longest_sec)
    )
    return timed.select(
        "country",
        F.col("event_ts").alias("starts"),
        F.expr("event_ts + make_dt_interval(0, 0, 0, watch_time_sec)").alias("ends"),
    )


def peak_concurrent_viewings(clean: DataFrame, longest_sec: int = LONGEST_VIEWING_SEC) -> DataFrame:
    """Most viewings running at one moment of each day and country, and the earliest such moment.

    A viewing that crosses midnight counts on both days; where the peak was carried
    over from the day before, it is dated to midnight.
    """
    midnight = F.date_trunc("DAY", "ends").cast("timestamp_ntz")
    crosses = (midnight > F.col("starts")) & (midnight < F.col("ends"))
    moment = "struct({} AS moment, {} AS change)".format
    changes = (
        viewing_intervals(clean, longest_sec)
        .withColumn("midnight", F.when(crosses, midnight))
        .select("country", F.expr(f"inline(array({moment('starts', 1)}, {moment('ends', -1)}, {moment('midnight', 0)}))"))
        .where(F.col("moment").isNotNull())
        .groupBy("country", F.date_trunc(BLOCK, "moment").cast("timestamp_ntz").alias("block"), "moment")
        .agg(F.sum("change").alias("change"))
    )
    in_block = Window.partitionBy("country", "block")
    running = F.sum("change").over(in_block.orderBy("moment"))
    # The smallest (-open, moment) is the highest point, and of equal ones the earliest.
    blocks = (
        changes.withColumn("open", running)
        .groupBy("country", "block")
        .agg(F.sum("change").alias("change"), F.min(F.struct((-F.col("open")).alias("minus"), "moment")).alias("top"))
    )
    before = Window.partitionBy("country").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(before), F.lit(0))
    highest = F.min(F.struct((F.col("top.minus") - F.col("carried")).alias("minus"), F.col("top.moment").alias("moment")))
    return (
        blocks.withColumn("carried", carried)
        .groupBy(F.col("block").cast("date").alias("view_date"), "country")
        .agg(highest.alias("top"))
        .select(
            "view_date", "country", (-F.col("top.minus")).cast("bigint").alias("peak_viewings"),
            F.col("top.moment").alias("peak_at"),
        )
        .where(F.col("peak_viewings") > 0)
    )


# Reference SQL (DuckDB dialect) over view_events: one running total for each country.
PEAK_CONCURRENT_VIEWINGS_SQL = f"""
WITH v AS (SELECT country, event_ts AS s, event_ts + to_seconds(watch_time_sec) AS e FROM ({CAST_EVENT_TYPES_SQL}) c
           WHERE event_ts IS NOT NULL AND length(ts) > 10 AND watch_time_sec BETWEEN 1 AND {LONGEST_VIEWING_SEC}),
  m AS (SELECT country, s AS moment, 1 AS change FROM v
        UNION ALL SELECT country, e, -1 FROM v
        UNION ALL SELECT country, CAST(CAST(e AS DATE) AS TIMESTAMP), 0 FROM v WHERE CAST(e AS DATE) > CAST(s AS DATE)),
  p AS (SELECT country, moment, SUM(SUM(change)) OVER (PARTITION BY country ORDER BY moment) AS n FROM m GROUP BY 1, 2)
SELECT CAST(moment AS DATE) AS view_date, country, CAST(max(n) AS BIGINT) AS peak_viewings, arg_min(moment, (-n, moment)) AS peak_at
FROM p GROUP BY 1, 2 HAVING max(n) > 0
"""
