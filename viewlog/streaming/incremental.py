"""Exactly-once incremental reports on Structured Streaming.

Spark's checkpoint assigns every input file to exactly one micro-batch id and
re-runs an unfinished batch with the same input after a restart.  Each batch
turns its rows into a *partial*: a small pre-aggregate that can be merged
with any other batch's partial (counts, sums, per-user keys for exact
distinct counts).  A re-run batch replaces its own output, so nothing is
counted twice.

Partials are merged as they pile up: every second batch also takes in the one
before it, every fourth the last four, and so on.  After ``n`` batches, all
rows so far therefore stand in at most ``log2(n) + 1`` folders
(:func:`covering`), and no older folder is ever listed or read.

The report table is refreshed only for the partition values the batch touched
(run dates, event dates or user buckets): their partials are merged and
replace those result partitions.  A batch of user-keyed rows usually touches
every bucket, and then costs as much as reading the merged partials once.

Layout under the job root::

    <root>/checkpoint/                     Spark's offsets, commits and state
    <root>/partials/batch_id=N/<part>=V/   partials
    <root>/result/<part>=V/                the report, kept current
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from viewlog.sources.storage import path_exists

# Buckets that user-keyed state and results are spread over.
USER_BUCKETS = 64


def user_bucket(col: str = "user_id") -> F.Column:
    """Stable bucket of a user id, used to partition user-keyed tables."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(USER_BUCKETS)).cast("int")


@dataclass
class IncrementalReport:
    """How one report is maintained from a stream.

    ``partial`` maps a batch of input rows to mergeable rows that carry the
    partition column ``part``; ``final`` maps the partials of some partition
    values to the report rows of exactly those values (also carrying
    ``part``).  Partials of equal ``keys`` can be merged: their other columns are
    summed up, or combined as ``combine`` says (``min`` or ``max``).
    ``result_schema`` is the schema of the stored report and
    ``columns`` the columns it is read back with.  ``outputs`` are extra
    per-batch side tables, name -> (function of the batch, partition
    column), stored like partials.
    """

    name: str
    part: str
    partial: Callable[[DataFrame], DataFrame]
    final: Callable[[DataFrame], DataFrame]
    result_schema: T.StructType
    columns: tuple[str, ...]
    keys: tuple[str, ...]
    combine: dict[str, str] = field(default_factory=dict)
    outputs: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = field(default_factory=dict)


def _paths(root: str) -> dict[str, str]:
    r = root.rstrip("/")
    return {"checkpoint": f"{r}/checkpoint", "partials": f"{r}/partials", "result": f"{r}/result", "root": r}


def _write_batch(df: DataFrame, path: str, part: str, batch_id: int) -> None:
    # Regroup by the partition column first: a few files per value instead of
    # one small file per task and value (adaptive execution splits big values).
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .hint("rebalance", part)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part, "batch_id")
        .parquet(path)
    )


def covering(count: int) -> list[int]:
    """Ids of the batches whose stored partials together hold the first ``count`` batches, each once."""
    ids = []
    while count:
        ids.append(count - 1)
        count &= count - 1
    return ids


def _read_partials(spark: SparkSession, root: str, schema: T.StructType, ids: list[int]) -> DataFrame:
    base = _paths(root)["partials"]
    return spark.read.schema(schema).option("basePath", base).parquet(*(f"{base}/batch_id={i}" for i in ids))


def _store_partial(spark: SparkSession, report: IncrementalReport, root: str, batch: DataFrame, batch_id: int) -> T.StructType:
    """Write the batch's partial, merged with the earlier ones that it takes in; column ``fresh`` marks its own rows."""
    partial = report.partial(batch).withColumn("fresh", F.lit(True))
    schema = partial.schema
    start = (batch_id + 1) & batch_id
    earlier = [i for i in covering(batch_id) if i >= start]
    if earlier:
        old = _read_partials(spark, root, schema, earlier).select(*schema.names).withColumn("fresh", F.lit(False))
        combined = {"fresh": "max"} | report.combine
        partial = partial.unionByName(old).groupBy(*report.keys).agg(*(
            getattr(F, combined.get(c.name, "sum"))(c.name).cast(c.dataType).alias(c.name)
            for c in schema if c.name not in report.keys
        ))
    path = f"{_paths(root)['partials']}/batch_id={batch_id}"
    partial.hint("rebalance", report.part).write.mode("overwrite").partitionBy(report.part).parquet(path)
    return schema


def _touched_filter(values: list, part: str) -> F.Column:
    known = [v for v in values if v is not None]
    cond = F.col(part).isin(known) if known else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(part).isNull()
    return cond


def process_batch(spark: SparkSession, report: IncrementalReport, root: str, batch: DataFrame, batch_id: int) -> None:
    """Store one batch's partial and refresh the result partitions it touched."""
    p = _paths(root)
    schema = _store_partial(spark, report, root, batch, batch_id)
    for name, (fn, part) in report.outputs.items():
        _write_batch(fn(batch), f"{p['root']}/{name}", part, batch_id)
    # The touched values are run dates, event dates or buckets: a bounded set.
    latest = _read_partials(spark, root, schema, [batch_id])
    touched = [r[0] for r in latest.where("fresh").select(report.part).distinct().collect()]
    if not touched:
        return
    state = _read_partials(spark, root, schema, covering(batch_id + 1)).select(*schema.names).drop("fresh")
    merged = report.final(state.where(_touched_filter(touched, report.part)))
    (
        merged.hint("rebalance", report.part)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(report.part)
        .parquet(p["result"])
    )


def start(
    spark: SparkSession,
    source: DataFrame,
    report: IncrementalReport,
    root: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start maintaining ``report`` from the streaming DataFrame ``source``."""
    p = _paths(root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, report, root, batch, batch_id)

    writer = source.writeStream.foreachBatch(on_batch).option("checkpointLocation", p["checkpoint"])
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.queryName(f"{report.name}_{abs(hash(root)) % 10**8}").start()


def read_result(spark: SparkSession, report: IncrementalReport, root: str) -> DataFrame:
    """The report as currently stored (empty before the first batch)."""
    path = _paths(root)["result"]
    if not path_exists(spark, path):
        return spark.createDataFrame([], report.result_schema).select(*report.columns)
    reader = spark.read.schema(report.result_schema).option("basePath", path)
    return reader.parquet(path).select(*report.columns)


def read_side_output(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A side table written next to the partials (one part per batch)."""
    return spark.read.parquet(f"{_paths(root)['root']}/{name}")


def run_to_completion(spark: SparkSession, source: DataFrame, report: IncrementalReport, root: str) -> DataFrame:
    """Process everything available now, stop, and return the stored report."""
    q = start(spark, source, report, root, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return read_result(spark, report, root)
