"""Spark-native analytics for video viewing logs.

The package turns raw JSON Lines viewing logs into clean, typed events and
daily metrics, checks their quality, and computes audience, title, retention
and recommendation tables.  Every step is a lazy ``DataFrame -> DataFrame``
function built on Spark's own operators, so Catalyst plans, prunes and
parallelises the work; only the jobs in :mod:`viewlog.plans` and
:mod:`viewlog.streaming` write tables.

Layout:

* :mod:`viewlog.functions` -- ``Column`` helpers (cleaning rules, time stamp
  and JSON parsing).
* :mod:`viewlog.sources` -- readers and writers for the event, raw-line,
  metrics and rule tables, and the shared work folder.
* :mod:`viewlog.operators` -- the transformations and reports.
* :mod:`viewlog.plans` -- jobs and ready-to-run reports over a data folder.
* :mod:`viewlog.streaming` -- incremental versions of the daily reports.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
