"""Erasing users from the stored clean events, with the metrics they were part of.

Layout under a root (any Hadoop file system URI)::

    <root>/clean/run_date=D/      clean events
    <root>/metrics/run_date=D/    their daily metrics
    <root>/erasures/<request>/    journal of a request, a folder per run of it

Only run dates that hold rows of a named user are written again.  Their remaining
rows are first stored in the journal; the tables are replaced from there.  A run
that stops at any step is taken up at that step by the next call with the same
users: before the journal is complete nothing was changed, and afterwards every
step can be repeated.  Until a stopped request is finished, no other job may write
the run dates it names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlog.functions.json_lines import WHITE_SPACE
from viewlog.operators.clean import CLEAN_EVENTS_SQL
from viewlog.operators.metrics import METRIC_COLUMNS, daily_metrics
from viewlog.sources.storage import is_complete, list_children, read_partitioned, replace_partition, write_partitions
from viewlog.sources.tables import CLEAN_SCHEMA, METRICS_SCHEMA

# Rows that each run date loses and keeps.
LOSSES_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("removed_events", T.LongType()),
        T.StructField("kept_events", T.LongType()),
        T.StructField("kept_users", T.LongType()),
    ]
)


def belongs_to(users: Iterable[str], col: str = "user_id") -> Column:
    """Whether a row's user is one of ``users``, however padded or capitalised; false for null."""
    name = F.lower(F.trim(F.col(col), F.lit(WHITE_SPACE)))
    return F.coalesce(name.isin([user.lower() for user in users]), F.lit(False))


def losses(clean: DataFrame, users: Iterable[str]) -> DataFrame:
    """What erasing ``users`` would take from each run date that holds rows of theirs."""
    named = belongs_to(users)
    return (
        clean.groupBy("run_date")
        .agg(
            F.count_if(named).alias("removed_events"),
            F.count_if(~named).alias("kept_events"),
            F.count_distinct(F.when(~named, F.col("user_id"))).alias("kept_users"),
        )
        .where(F.col("removed_events") > 0)
    )


def _journal(spark: SparkSession, root: str, users: list[str]) -> str:
    """Folder of the run to take up: the last one if it was stopped, else a new one."""
    request = f"{root}/erasures/{hashlib.sha256(chr(10).join(users).encode()).hexdigest()[:16]}"
    last = max((int(name) for name in list_children(spark, request)), default=-1)
    stopped = last >= 0 and not is_complete(spark, f"{request}/{last}/done")
    return f"{request}/{last if stopped else last + 1}"


def erase_users(spark: SparkSession, root: str, users: Iterable[str]) -> DataFrame:
    """Deletes all rows of ``users`` and restates the metrics of the run dates that held them.

    Returns the losses of this run by run date; a repeated request finds nothing more to delete.
    """
    root, users = root.rstrip("/"), sorted({user.lower() for user in users})
    journal = _journal(spark, root, users)
    clean = read_partitioned(spark, f"{root}/clean", CLEAN_SCHEMA)

    # Until both parts of the journal are complete, the tables are as they were.
    if not is_complete(spark, f"{journal}/losses"):
        losses(clean, users).coalesce(1).write.mode("overwrite").parquet(f"{journal}/losses")
    lost = spark.read.schema(LOSSES_SCHEMA).parquet(f"{journal}/losses")
    kept_rows = {row["run_date"]: row["kept_events"] for row in lost.collect()}
    during = F.col("run_date").isin(sorted(kept_rows))
    if not is_complete(spark, f"{journal}/kept"):
        kept = clean.where(during & ~belongs_to(users)).hint("rebalance", "run_date")
        kept.write.mode("overwrite").partitionBy("run_date").parquet(f"{journal}/kept")

    if not is_complete(spark, f"{journal}/done"):
        kept = spark.read.schema(CLEAN_SCHEMA).parquet(f"{journal}/kept")
        # The journal holds each run date in a few files already: its rows need not be dealt out again.
        write_partitions(kept, f"{root}/clean", "run_date", rebalance=False)
        write_partitions(daily_metrics(kept).select(*METRIC_COLUMNS), f"{root}/metrics", "run_date")
        for emptied in sorted(date for date, rows in kept_rows.items() if not rows):
            replace_partition(spark.createDataFrame([], CLEAN_SCHEMA), f"{root}/clean", "run_date", emptied)
            replace_partition(spark.createDataFrame([], METRICS_SCHEMA), f"{root}/metrics", "run_date", emptied)
        lost.write.mode("overwrite").parquet(f"{journal}/done")
    return spark.read.schema(LOSSES_SCHEMA).parquet(f"{journal}/done")


def erase_users_sql(users: Iterable[str]) -> str:
    """Reference SQL (DuckDB dialect) over view_events."""
    named = f"coalesce(lower(trim(user_id, ' \t\r\n\f\v')) IN ({', '.join(repr(user) for user in users)}), false)"
    return f"""
SELECT run_date, COUNT(*) FILTER (WHERE {named}) AS removed_events, COUNT(*) FILTER (WHERE NOT {named}) AS kept_events,
       COUNT(DISTINCT user_id) FILTER (WHERE NOT {named}) AS kept_users
FROM ({CLEAN_EVENTS_SQL}) c GROUP BY run_date HAVING removed_events > 0
"""
