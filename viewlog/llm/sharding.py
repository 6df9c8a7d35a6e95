"""Stable assignment of rows to the shards of a cluster, by a weighted tree of hash draws.

The cluster is a tree of regions, racks and shards with weights.  A row descends
it from the top: at each level every child draws a number from the hash of the
row's key and the child's name, scaled by the child's weight, and the largest
wins.  Each shard so gets a share of the rows in proportion to its weight, and
when weights change, rows move only from or to the subtrees whose weights did.
A region that is added takes rows from the others and moves nothing between them.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlog.sources.positions import write_numbered

#: Weight of each shard, by region, rack and shard.  Names hold no slash.
Cluster = dict[str, dict[str, dict[str, float]]]
_CHILDREN = "map<string, array<struct<name: string, weight: double>>>"


def even_cluster(shards: int, rack_shards: int = 2, region_racks: int = 2) -> Cluster:
    """A cluster of equal shards named 0, 1, ..., which fill one rack and one region after the other."""
    cluster: Cluster = {}
    for shard in range(shards):
        rack = shard // rack_shards
        cluster.setdefault(str(rack // region_racks), {}).setdefault(str(rack), {})[str(shard)] = 1.0
    return cluster


def _children(cluster: Cluster) -> Column:
    """Names and weights of the children of each node; a node without weight is in no list."""
    found: dict[str, dict[str, float]] = {}
    for region, racks in cluster.items():
        for rack, shards in racks.items():
            for shard, weight in shards.items():
                for parent, child in (("", region), (region, rack), (f"{region}/{rack}", shard)):
                    found.setdefault(parent, {}).setdefault(child, 0.0)
                    found[parent][child] += weight
    listed = {p: [{"name": c, "weight": w} for c, w in sorted(cs.items()) if w > 0] for p, cs in found.items()}
    return F.from_json(F.lit(json.dumps(listed)), _CHILDREN)


def place(key: str | Column, cluster: Cluster) -> Column:
    """Struct of ``region``, ``rack`` and ``shard`` for the rows with ``key``.

    Only the key's text, the names and the weights decide.  A null key is placed like
    an empty one; without any weight there is no shard, and the fields are null.
    """
    key = F.coalesce((F.col(key) if isinstance(key, str) else key).cast("string"), F.lit(""))
    children = _children(cluster)

    def draw(parent: Column) -> Column:
        def chance(child: Column) -> Column:
            part = (F.shiftrightunsigned(F.xxhash64(key, parent, child["name"]), 11) + F.lit(0.5)) / F.lit(2.0**53)
            return F.struct((F.ln(part) / child["weight"]).alias("draw"), child["name"].alias("name"))

        return F.array_max(F.transform(F.try_element_at(children, parent), chance))["name"]

    region = draw(F.lit(""))
    rack = draw(region)
    return F.struct(region.alias("region"), rack.alias("rack"), draw(F.concat_ws("/", region, rack)).alias("shard"))


def write_shards(rows: DataFrame, key: str, cluster: Cluster, folder: str) -> DataFrame:
    """``rows`` with ``region``, ``rack``, ``shard`` and ``slot``, stored below ``folder``.

    ``slot`` numbers the rows of a shard from 0 without gaps, in the order of ``key``.
    Repeated keys share a shard and have a slot each.  Existing columns with these
    names are replaced.
    """
    rows = rows.drop("region", "rack", "shard", "slot", "position", "group_rows")
    placed = rows.withColumn("_place", place(key, cluster)).select(*rows.columns, "_place.*")
    numbered = write_numbered(placed.where("shard is not null"), "shard", [key], folder)
    return numbered.select(*placed.columns, F.col("position").alias("slot"))
