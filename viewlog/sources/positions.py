"""Gapless row numbers for stored rows, however large the groups that are numbered.

Spark's Parquet reader knows the place of each row in its file.  Rows of a group
that lie next to each other in a file form a range; adding up the lengths of the
ranges before it turns a row's place in the file into its number in the group.  Only
one row per range is added up, so no group meets in one task, and since the files
no longer change, a repeated task finds the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_stored_rows(
    stored: DataFrame, ranges_path: str, group: Sequence[str] = (), part: Sequence[str] = ()
) -> DataFrame:
    """``stored`` with ``position``, from 0 within each ``group``, and ``group_rows``, the group's size.

    ``stored`` is a scan of Parquet files.  In each file, the rows with the same
    ``group`` and ``part`` lie together; neither is ever null.  The ranges are numbered in
    the order of ``part``, or without it in that of the tasks that wrote them.  They are
    stored at ``ranges_path``, so that Spark knows their size when it plans the join.
    """
    keys = ["_file", *group, *part]
    placed = stored.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    task = F.regexp_extract("_file", r"^part-(\d+)", 1).cast("long")
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy(*part, task, "_file").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(*keys).agg(F.min("_row").alias("_start"), F.count("*").alias("_count"))
    ranges = ranges.select(
        *keys,
        (F.coalesce(F.sum("_count").over(earlier), F.lit(0)) - F.col("_start")).alias("_shift"),
        F.sum("_count").over(whole).alias("group_rows"),
    )
    ranges.write.parquet(ranges_path)
    ranges = stored.sparkSession.read.schema(ranges.schema).parquet(ranges_path)
    position = (F.col("_row") + F.col("_shift")).alias("position")
    return placed.join(ranges, keys).select(*stored.columns, position, "group_rows")


def write_numbered(rows: DataFrame, group: str, order: Sequence[str], folder: str) -> DataFrame:
    """Writes ``rows`` below ``folder`` and returns them with their ``position`` in ``group``.

    Positions follow ``order``, nulls first; rows equal in it follow one another in any order.
    """
    rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).write.parquet(f"{folder}/rows")
    stored = rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
    return number_stored_rows(stored, f"{folder}/ranges", [group])
