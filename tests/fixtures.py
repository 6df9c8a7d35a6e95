"""Small hand-made viewing logs with every repair branch (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from viewlog.sources.tables import VIEW_EVENTS_SCHEMA

D = dt.date

# One dirty day: duplicates, day edges, zero/negative/NULL watch time, unlisted
# and wrong-case values, a NULL user, junk time stamps and an offset.
DIRTY_DAY = [
    ("u_1", "t_00001", 100, "ios", "KR", "2025-09-12T00:00:00"),
    ("u_1", "t_00001", 100, "ios", "KR", "2025-09-12T00:00:00"),
    ("u_1", "t_00002", 200, "ios", "KR", "2025-09-12T23:59:59"),
    ("u_2", "t_00001", 0, "ios", "KR", "2025-09-12T08:00:00"),
    ("u_1", "t_00001", -5, "tv", "KR", "2025-09-12T09:00:00"),
    ("u_3", "t_00003", None, "web", "US", "2025-09-12T10:00:00"),
    ("u_3", "t_00005", 20, "web", "US", "2025-09-12T23:30:00-05:00"),
    ("u_4", "t_00003", 50, "console", "FR", "2025-09-12T11:00:00"),
    ("u_5", "t_00002", 60, None, None, "2025-09-12T12:00:00"),
    ("u_6", "t_00002", 70, "IOS", "kr", "2025-09-12T13:00:00"),
    (None, "t_00004", 80, "android", "JP", "2025-09-12T14:00:00"),
    ("u_7", "t_00004", 90, "web", "TW", "junk"),
    ("u_8", "t_00005", 10, "tv", "TH", "2025-09-13T00:00:01"),
]

DIRTY_DAY_METRICS = {
    (D(2025, 9, 12), "KR", "ios"): (2, 400, 4),
    (D(2025, 9, 12), "KR", "tv"): (1, 0, 1),
    (D(2025, 9, 12), "US", "web"): (1, 20, 2),
    (D(2025, 9, 12), "UNKNOWN", "other"): (3, 180, 3),
    (D(2025, 9, 12), "JP", "android"): (0, 80, 1),
    (None, "TW", "web"): (1, 90, 1),
    (D(2025, 9, 13), "TH", "tv"): (1, 10, 1),
}

# Several days with a gap (2025-09-03 has no events).
SEVERAL_DAYS = [
    ("u_1", "t_00001", 100, "ios", "KR", "2025-09-01T10:00:00"),
    ("u_1", "t_00002", 300, "tv", "KR", "2025-09-01T20:00:00"),
    ("u_2", "t_00001", 200, "web", "US", "2025-09-01T11:00:00"),
    ("u_1", "t_00001", 100, "ios", "KR", "2025-09-02T10:00:00"),
    ("u_3", "t_00002", 50, "ios", "KR", "2025-09-02T12:00:00"),
    ("u_2", "t_00003", 600, "web", "US", "2025-09-04T09:00:00"),
    ("u_3", "t_00002", 150, "tv", "KR", "2025-09-04T21:00:00"),
    ("u_4", "t_00003", 0, "web", "US", "2025-09-04T22:00:00"),
]


def events_df(spark, rows, run_date=None):
    """Staged events from (user, title, watch, device, country, ts) tuples.

    The run date defaults to the date written in ts, or 2025-09-12.
    """
    out = []
    for r in rows:
        rd = run_date
        if rd is None:
            try:
                rd = dt.date.fromisoformat(r[5][:10])
            except (TypeError, ValueError):
                rd = D(2025, 9, 12)
        out.append((rd,) + tuple(r))
    return spark.createDataFrame(out, VIEW_EVENTS_SCHEMA)
