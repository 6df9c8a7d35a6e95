"""Cleaning of staged viewing events.

Cleaning repairs values in place and never drops a row: watch time is
clamped at 0, unlisted countries and devices take a fallback value, and the
event date is read from the client's time stamp.  It is one narrow projection
(no shuffle), so it fuses with the scan and whatever follows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlog.functions.cleaning import (
    clamp_watch_time,
    event_date,
    event_ts,
    normalize_country,
    normalize_device,
)

CLEAN_COLUMNS = (
    "run_date",
    "user_id",
    "title_id",
    "watch_time_sec",
    "device",
    "country",
    "ts",
    "event_date",
)


def clean_events(events: DataFrame) -> DataFrame:
    """Repair every event: clamp watch time, map fallbacks and derive ``event_date``.

    One output row per input row; all other columns pass through unchanged,
    and cleaning the result again changes nothing.
    """
    return events.withColumns(
        {
            "watch_time_sec": clamp_watch_time("watch_time_sec"),
            "device": normalize_device("device"),
            "country": normalize_country("country"),
            "event_date": event_date("ts"),
        }
    )


def drop_incomplete_events(clean: DataFrame, required=("user_id", "title_id", "event_date")) -> DataFrame:
    """Keep clean events that have a user, a title and a readable event date."""
    return clean.dropna(how="any", subset=list(required))


def cast_event_types(clean: DataFrame) -> DataFrame:
    """Add ``event_ts``, the local time written in ``ts`` as ``timestamp_ntz``."""
    return clean.withColumn("event_ts", event_ts("ts"))


def cast_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns to Spark SQL types; values that do not convert become null."""
    return df.withColumns({name: F.col(name).try_cast(t) for name, t in types.items()})


def ts_parse_failures(events: DataFrame) -> DataFrame:
    """Staged events whose time stamp yields no event date, all columns unchanged."""
    return events.where(event_date("ts").isNull())


def active_events(clean: DataFrame) -> DataFrame:
    """Clean events that count toward audiences: a user and an event date are known."""
    return clean.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())


# Reference SQL (DuckDB dialect) for the cleaning rules, over view_events.
CLEAN_EVENTS_SQL = """
SELECT run_date, user_id, title_id,
       CAST(CASE WHEN watch_time_sec >= 0 THEN watch_time_sec ELSE 0 END AS BIGINT) AS watch_time_sec,
       CASE WHEN device IN ('ios', 'android', 'web', 'tv') THEN device ELSE 'other' END AS device,
       CASE WHEN country IN ('KR', 'US', 'JP', 'TW', 'TH') THEN country ELSE 'UNKNOWN' END AS country,
       ts,
       CASE WHEN regexp_matches(ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]|$)')
            THEN TRY_CAST(substr(ts, 1, 10) AS DATE) END AS event_date
FROM view_events
"""

DROP_INCOMPLETE_EVENTS_SQL = f"""
SELECT * FROM ({CLEAN_EVENTS_SQL}) c
WHERE user_id IS NOT NULL AND title_id IS NOT NULL AND event_date IS NOT NULL
"""

CAST_EVENT_TYPES_SQL = f"""
SELECT c.*,
       CASE WHEN regexp_matches(ts, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?)?$')
            THEN TRY_CAST(regexp_extract(ts, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) || ' ' ||
                          coalesce(nullif(regexp_extract(ts, '^.{{10}}[T ]([0-9:.]+)', 1), ''), '00:00:00')
                          AS TIMESTAMP) END AS event_ts
FROM ({CLEAN_EVENTS_SQL}) c
"""

TS_PARSE_FAILURES_SQL = """
SELECT * FROM view_events
WHERE NOT coalesce(regexp_matches(ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]|$)')
                   AND TRY_CAST(substr(ts, 1, 10) AS DATE) IS NOT NULL, false)
"""
