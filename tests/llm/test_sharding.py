"""Shards get their share, and rows move no further than the change of weights."""

import math

import pytest
from pyspark.sql import functions as F

from viewlog.llm.sharding import even_cluster, place, write_shards

CLUSTER = {"eu": {"r1": {"a": 1.0, "b": 3.0}, "r2": {"c": 2.0}}, "us": {"r3": {"d": 2.0, "e": 0.0}}}


def placed(spark, **clusters):
    keys = spark.range(20_000)
    return keys.select("id", *(place("id", c).alias(name) for name, c in clusters.items())).collect()


def test_shares_follow_weights(spark):
    rows = placed(spark, p=CLUSTER)
    for shard, weight in {"a": 1, "b": 3, "c": 2, "d": 2, "e": 0}.items():
        share = weight / 8
        got = sum(r.p.shard == shard for r in rows) / len(rows)
        assert abs(got - share) <= 5 * math.sqrt(share * (1 - share) / len(rows))
    assert {(r.p.region, r.p.rack, r.p.shard) for r in rows} == {
        ("eu", "r1", "a"), ("eu", "r1", "b"), ("eu", "r2", "c"), ("us", "r3", "d"),
    }


def test_rows_move_only_from_or_to_the_changed_subtree(spark):
    heavier = {**CLUSTER, "eu": {**CLUSTER["eu"], "r2": {"c": 4.0}}}
    moved = [r for r in placed(spark, p=CLUSTER, q=heavier) if r.p != r.q]
    assert moved and all(r.q.region == "eu" for r in moved)
    # Within the region, a row that was there before moves only to the heavier rack.
    assert all(r.q.rack == "r2" for r in moved if r.p.region == "eu")


@pytest.mark.parametrize("shards", [4, 8])
def test_a_new_region_takes_rows_only_into_itself(spark, shards):
    rows = placed(spark, p=even_cluster(shards), q=even_cluster(shards + 1))
    moved = [r for r in rows if r.p.shard != r.q.shard]
    assert {r.q.shard for r in moved} == {str(shards)}
    assert abs(len(moved) / len(rows) - 1 / (shards + 1)) < 0.02


def test_slots_have_no_gaps(spark, scratch):
    # Null, empty and repeated keys, and columns with the names that are added.
    rows = [(str(i % 300), i, "x") for i in range(1_000)] + [(None, 1, None), ("", 2, "x")] + [("hot", 3, "x")] * 700
    df = spark.createDataFrame(rows, "key string, value int, shard string").repartition(7)
    got = write_shards(df, "key", CLUSTER, scratch).collect()
    assert sorted((r.key or "", r.value) for r in got) == sorted((k or "", v) for k, v, _ in rows)
    shards = {}
    for r in got:
        shards.setdefault(r.shard, []).append((r.slot, r.key or ""))
    for slots in shards.values():
        assert sorted(n for n, _ in slots) == list(range(len(slots)))
        assert [k for _, k in sorted(slots)] == sorted(k for _, k in slots)
    assert len({r.shard for r in got if r.key == "hot"}) == 1


def test_no_rows_and_no_weights(spark, scratch):
    empty = spark.createDataFrame([], "key string")
    assert write_shards(empty, "key", CLUSTER, scratch).count() == 0
    assert spark.range(1).select(place("id", {})["shard"].alias("s")).first().s is None
    assert spark.range(1).select(place(F.lit(None), CLUSTER)["shard"].alias("s")).first().s is not None
