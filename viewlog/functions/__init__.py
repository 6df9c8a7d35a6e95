"""Column-level helpers: cleaning rules, time stamps and raw JSON lines."""

from viewlog.functions.cleaning import (
    COUNTRIES,
    DEVICES,
    FALLBACK_COUNTRY,
    FALLBACK_DEVICE,
    clamp_watch_time,
    event_date,
    event_hour,
    event_ts,
    normalize_country,
    normalize_device,
)

__all__ = [
    "COUNTRIES",
    "DEVICES",
    "FALLBACK_COUNTRY",
    "FALLBACK_DEVICE",
    "clamp_watch_time",
    "event_date",
    "event_hour",
    "event_ts",
    "normalize_country",
    "normalize_device",
]
