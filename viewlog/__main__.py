"""Command line: run a job or a report with ``spark-submit -m viewlog`` or ``python -m viewlog``.

Examples::

    python -m viewlog daily-run --data /landing --root /warehouse/viewlog --date 2025-09-12
    python -m viewlog backfill --data /landing --root /warehouse/viewlog --start 2025-09-01 --end 2025-09-30
    python -m viewlog report daily_viewers --data /landing --out /reports/daily_viewers

``--data`` is a folder holding ``view_log_lines.parquet`` / ``view_events.parquet``;
``--root`` is where the daily pipeline keeps its clean, metrics and run tables.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def _reports() -> dict:
    from viewlog.plans import jobs, learning, reports
    from viewlog.streaming import jobs as streaming

    found = {}
    for module in (reports, jobs, learning, streaming):
        for name, fn in vars(module).items():
            if not inspect.isfunction(fn) or fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found.setdefault(name, fn)
    found["retention"] = reports.retention_report
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="viewlog", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    d = sub.add_parser("daily-run", help="parse, clean, gate and aggregate one run date")
    d.add_argument("--data", required=True)
    d.add_argument("--root", required=True)
    d.add_argument("--date", required=True)
    b = sub.add_parser("backfill", help="run every date of a range; restartable")
    b.add_argument("--data", required=True)
    b.add_argument("--root", required=True)
    b.add_argument("--start", required=True)
    b.add_argument("--end", required=True)
    r = sub.add_parser("report", help="compute a report over a data folder and store it as Parquet")
    r.add_argument("name")
    r.add_argument("--data", required=True)
    r.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"viewlog-{args.command}").getOrCreate()
    from viewlog.plans import daily
    from viewlog.sources.tables import read_view_log_lines

    if args.command == "daily-run":
        daily.daily_run(spark, read_view_log_lines(spark, args.data), args.date, args.root)
    elif args.command == "backfill":
        daily.backfill_daily_runs(spark, read_view_log_lines(spark, args.data), args.start, args.end, args.root)
        failed = daily.read_runs(spark, args.root).where("status = 'gate_failed'").count()
        print(f"run dates whose gate failed: {failed}")
    else:
        known = _reports()
        if args.name not in known:
            parser.error(f"unknown report {args.name!r}; one of: {', '.join(sorted(known))}")
        known[args.name](spark, args.data).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
