"""Exact nearest neighbours of vectors by the Hamming distance of their sign bits.

A code is cut into segments of 16 bits, and each segment has an index of its own.
Two codes at distance d agree on some segment up to d divided by the number of
segments, so a search looks up segments at radius 0, then 1, and so on, and ends
as soon as the radii searched cover the distance of the k-th neighbour found.  If
that takes more lookups than there are codes, all codes are compared instead.

The codes are dealt to blocks, which are indexed once.  The queries are sent to every
block and searched there as they stream by; only the best of each block meet again.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_BITS = 16
#: Codes that are indexed together.
INDEX_BLOCK = 65_536
#: Looking up a code takes about as long as comparing this many that lie side by side.
LOOKUP_COST = 4
FOUND = "query_id long, neighbour_id long, distance int"


@functools.cache
def _flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    chosen = itertools.combinations(range(SEGMENT_BITS), radius)
    return np.array([sum(1 << bit for bit in bits) for bits in chosen], np.uint16)


class MultiIndex:
    """Segment indexes over codes, given as rows of 16-bit segments."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self._order = np.argsort(codes, axis=0, kind="stable")
        values = np.arange((1 << SEGMENT_BITS) + 1)
        self._starts = [np.searchsorted(codes[o, s], values) for s, o in enumerate(self._order.T)]

    def _compare_all(self, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        distance = np.bitwise_count(self.codes ^ code).sum(1, dtype=np.int32)
        near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1]) if k else np.zeros(0, np.int64)
        return near, distance[near]

    def search(self, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of all codes at most as far as the ``k``-th nearest."""
        count, segments = self.codes.shape
        k, work = min(k, count), 0
        if not k:
            return self._compare_all(code, k)
        met = np.zeros(count, bool)
        rows, distances = [], []
        at_distance = np.zeros(segments * SEGMENT_BITS + 1, np.int64)
        for radius, segment in itertools.product(range(SEGMENT_BITS + 1), range(segments)):
            values = (_flips(radius) ^ code[segment]).astype(np.int64)
            starts = self._starts[segment][values]
            sizes = self._starts[segment][values + 1] - starts
            work += LOOKUP_COST * (len(values) + sizes.sum())
            if work > count:
                break
            places = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            new = self._order[places, segment]
            new = new[~met[new]]
            met[new] = True
            rows.append(new)
            distances.append(np.bitwise_count(self.codes[new] ^ code).sum(1, dtype=np.int32))
            at_distance += np.bincount(distances[-1], minlength=len(at_distance))
            nearer = np.cumsum(at_distance)
            if nearer[segments * radius + segment] >= k:
                found, distance = np.concatenate(rows), np.concatenate(distances)
                near = distance <= np.searchsorted(nearer, k)
                return found[near], distance[near]
        return self._compare_all(code, k)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries``: query_id, rank, neighbour_id, distance.

    A bit is set where the vector is positive.  Equal distances are ranked by id,
    and rows with the query's own id are left out.  Rows without an id or a vector
    take no part; repeated ids count once, with one of their vectors.  All
    vectors must have the same length.
    """

    @F.pandas_udf("binary")
    def sign_bits(values: pd.Series) -> pd.Series:
        bits = (np.asarray(v) > 0 for v in values)
        return pd.Series([np.packbits(np.pad(b, (0, -len(b) % SEGMENT_BITS))).tobytes() for b in bits], dtype=object)

    def coded(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).dropna()
        return rows.select("id", sign_bits("vector").alias("code")).groupBy("id").agg(F.min("code").alias("code"))

    blocks = max(1, math.ceil(vectors.count() / INDEX_BLOCK))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    rows = coded(vectors).select(block, F.lit(False).alias("asks"), "id", "code").unionAll(
        coded(queries).select(every_block, F.lit(True), "id", "code")
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each block's codes come first, then the queries."""
        here, codes, ids, index = -1, [], [], None
        for batch in batches:
            for (number, asks), part in batch.groupby(["block", "asks"]):
                if number != here:
                    here, codes, ids, index = number, [], [], None
                segments = np.frombuffer(b"".join(part.code), np.uint16).reshape(len(part), -1)
                if not asks:
                    codes.append(segments)
                    ids.append(part.id.to_numpy())
                    continue
                if index is None and codes:
                    index, ids = MultiIndex(np.concatenate(codes)), np.concatenate(ids)
                if index is not None:
                    yield from (best_of(index, ids, query, code) for query, code in zip(part.id, segments, strict=True))

    def best_of(index: MultiIndex, ids: np.ndarray, query: int, code: np.ndarray) -> pd.DataFrame:
        near, distances = index.search(code, k + 1)
        near, distances = near[ids[near] != query], distances[ids[near] != query]
        best = np.lexsort((ids[near], distances))[:k]
        return pd.DataFrame({"query_id": query, "neighbour_id": ids[near[best]], "distance": distances[best]})

    best = rows.repartition(blocks, "block").sortWithinPartitions("block", "asks").mapInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "neighbour_id", "distance"
    )
