"""Cleaning rules for viewing events as Spark ``Column`` expressions.

All rules are plain Catalyst expressions, so they run inside whole-stage
code generation and never leave the JVM.  None of them depends on the
session time zone or on ANSI mode: dates are read from the text as written
and every conversion uses ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country codes the service reports on; any other value becomes FALLBACK_COUNTRY.
COUNTRIES = ("KR", "US", "JP", "TW", "TH")
FALLBACK_COUNTRY = "UNKNOWN"

# Device families the players report; any other value becomes FALLBACK_DEVICE.
DEVICES = ("ios", "android", "web", "tv")
FALLBACK_DEVICE = "other"

# A time stamp gives an event date when it starts with yyyy-MM-dd followed by
# nothing, a 'T' or a space.  \z anchors at the very end (no trailing newline).
DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ]|\z)"

# A full event time: date, optional 'T'/space + HH:mm:ss, optional fraction of
# one to six digits, optional 'Z' or +HH:mm / -HH:mm offset (dropped).
EVENT_TIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)(?:Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp_watch_time(c: Column | str = "watch_time_sec") -> Column:
    """Seconds watched: negative or null values become 0, others are kept."""
    c = _col(c)
    return F.when(c >= 0, c).otherwise(F.lit(0)).cast("bigint")


def normalize_country(
    c: Column | str = "country", allowed=COUNTRIES, fallback: str = FALLBACK_COUNTRY
) -> Column:
    """Keep an exactly listed country code; anything else (null too) is the fallback."""
    c = _col(c)
    return F.when(c.isin(list(allowed)), c).otherwise(F.lit(fallback))


def normalize_device(
    c: Column | str = "device", allowed=DEVICES, fallback: str = FALLBACK_DEVICE
) -> Column:
    """Keep an exactly listed device family; anything else (null too) is the fallback."""
    c = _col(c)
    return F.when(c.isin(list(allowed)), c).otherwise(F.lit(fallback))


def event_date(ts: Column | str = "ts") -> Column:
    """Calendar date written at the start of ``ts``; null when there is none.

    Whatever follows the date (time, fraction, zone offset) is ignored, so an
    offset never moves the date.  Impossible dates such as 2025-02-30 are null.
    """
    ts = _col(ts)
    return F.when(ts.rlike(DATE_PREFIX), F.substring(ts, 1, 10).try_cast("date"))


def _local_time_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.f]`` (or the date alone) of a valid time stamp, else null.

    One match and one replacement per row: the offset and the 'T' are
    dropped by rewriting the whole text to its captured date and time.
    """
    return F.when(ts.rlike(EVENT_TIME), F.rtrim(F.regexp_replace(ts, EVENT_TIME, "$1 $2")))


def event_ts(ts: Column | str = "ts") -> Column:
    """Local event time written in ``ts`` as ``timestamp_ntz``; null when invalid.

    A date alone gives midnight; a zone offset is dropped, not applied.
    """
    return _local_time_text(_col(ts)).try_cast("timestamp_ntz")


def event_hour(ts: Column | str = "ts") -> Column:
    """Hour of day written in ``ts`` (0-23); null without a valid time of day.

    Once the text has the event-time shape, the date and clock are at fixed
    positions, so validity is checked on substrings instead of a second parse.
    """
    ts = _col(ts)
    hh, mm, ss = (F.substring(ts, i, 2).cast("int") for i in (12, 15, 18))
    ok = (
        ts.rlike(EVENT_TIME)
        & (F.length(ts) >= 19)
        & F.substring(ts, 1, 10).try_cast("date").isNotNull()
        & (hh < 24)
        & (mm < 60)
        & (ss < 60)
    )
    return F.when(ok, hh).cast("int")
