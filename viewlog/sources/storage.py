"""Partitioned Parquet tables: replace by partition, read ranges, catalog tables.

Tables are Hive-style folders (``<root>/run_date=2025-09-12/part-*.parquet``).
A job replaces only the partitions it owns; other partitions are never
touched, so re-running a date is idempotent.  Files are written in parallel
(one file per task, optionally capped by ``maxRecordsPerFile``), never
funnelled through one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_date(value) -> dt.date:
    """Parse a run date given as text or date; rejects anything that is not a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_range(start, end) -> list[dt.date]:
    """Every date from ``start`` to ``end`` inclusive (empty when start > end)."""
    s, e = as_date(start), as_date(end)
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]


def partition_path(root: str, column: str, value) -> str:
    """Folder of one partition value."""
    return f"{root.rstrip('/')}/{column}={as_date(value).isoformat()}"


def replace_partition(df: DataFrame, root: str, column: str, value, max_records: int | None = None) -> None:
    """Replace the single partition ``column=value`` of the table at ``root`` with ``df``.

    ``df`` may or may not carry ``column``; an empty ``df`` leaves an empty
    partition, so stale rows of an earlier run never survive.
    """
    if column in df.columns:
        df = df.drop(column)
    writer = df.write.mode("overwrite")
    if max_records:
        writer = writer.option("maxRecordsPerFile", max_records)
    writer.parquet(partition_path(root, column, value))


def write_partitions(
    df: DataFrame, root: str, column: str, max_records: int | None = None, rebalance: bool = True
) -> None:
    """Replace exactly the partitions of ``column`` present in ``df`` (dynamic overwrite).

    With ``rebalance`` the rows are first regrouped by ``column`` with Spark's
    ``REBALANCE`` hint, so each partition value lands in a few files of a
    reasonable size (adaptive execution splits a very large value over several
    tasks) instead of one small file per task and value.
    """
    if rebalance:
        df = df.hint("rebalance", column)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column)
    if max_records:
        writer = writer.option("maxRecordsPerFile", max_records)
    writer.parquet(root)


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with its declared schema, columns in declared order."""
    return spark.read.schema(schema).option("basePath", root).parquet(root).select(*schema.names)


def read_range(spark: SparkSession, root: str, schema: T.StructType, column: str, start, end) -> DataFrame:
    """Rows with ``start <= column <= end``; only partitions of the range are listed and read."""
    s, e = as_date(start), as_date(end)
    return read_partitioned(spark, root, schema).where(
        F.col(column).between(F.lit(s), F.lit(e))
    )


def hadoop_fs(spark: SparkSession, path: str):
    """Hadoop file system and path objects for ``path`` (any supported URI)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def save_catalog_table(df: DataFrame, name: str, path: str, partition_by: str = "run_date") -> None:
    """Create or replace a catalog table ``name`` stored at ``path``, partitioned for pruning."""
    (
        df.hint("rebalance", partition_by)
        .write.mode("overwrite")
        .format("parquet")
        .partitionBy(partition_by)
        .option("path", path)
        .saveAsTable(name)
    )
