"""Connected components of a table of links, and aggregates over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_group_values(rows: DataFrame, group: str, total: int, **values: Column) -> DataFrame:
    """``rows`` with each of ``values``, an aggregate over all rows of equal ``group``, as a column.

    ``rows`` has ``total`` rows at most.  A group that holds over a thousandth of
    them never meets in one task: there are fewer than a thousand such groups, so
    their values are sent to every task and their rows stay spread.
    """
    named = [value.alias(name) for name, value in values.items()]
    large = rows.groupBy(group).agg(F.count("*").alias("_rows"), F.struct(*named).alias("_large"))
    large = large.where(F.col("_rows") > total / 1000).drop("_rows")
    spread = F.when(F.col("_large").isNotNull(), F.pmod(F.xxhash64(*rows.columns), F.lit(1000)))
    within = Window.partitionBy(group, spread)
    return rows.join(F.broadcast(large), group, "left").select(
        *rows.columns, *(F.coalesce(F.col("_large")[name], value.over(within)).alias(name) for name, value in values.items())
    )


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (columns ``a`` and ``b``, long) can reach.

    Columns ``node`` and ``component``.  Each round hangs every node's neighbours
    under the smallest one, first the larger neighbours, then the smaller ones,
    until nothing changes; the number of rounds grows with the logarithm of the
    longest path.  Rounds are cut off by ``checkpoint``, so a lost executor costs
    no more than the last one.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = links.checkpoint(), None
    state = F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    while (now := links.agg(*state).first()) != before:
        both = links.unionAll(links.select("b", "a"))
        larger = (
            with_group_values(both, "a", 2 * now[0], least=F.min("b")).where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).where("a > b").distinct()
        )
        smaller = with_group_values(larger, "a", 2 * now[0], least=F.min("b"))
        links = (
            smaller.selectExpr("inline(array(struct(a, least as b), struct(b as a, least as b)))")
            .where("a > b").distinct().checkpoint()
        )
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
