"""Neighbours equal those of measuring every distance."""

import numpy as np
import pytest

from viewlog.llm import hamming


def test_neighbours(spark, monkeypatch):
    monkeypatch.setattr(hamming, "INDEX_BLOCK", 150)
    draw = np.random.default_rng(1)
    for width in (40, 64):
        vectors = draw.normal(size=(400, width))
        vectors[100:220] = vectors[100]  # many copies, so many ties
        rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
        table = spark.createDataFrame([*rows, rows[3], (None, rows[1][1], 1), (900, None, 1)], "vec_id int, embedding array<float>, q int")
        got = {}
        for r in hamming.nearest(table, table.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((r.distance, r.neighbour_id))
        bits = vectors > 0
        for i in range(0, 400, 20):
            far = (bits != bits[i]).sum(1)
            assert got[i] == sorted((int(far[j]), j) for j in range(400) if j != i)[:5]
        assert len(got) == 20
    assert hamming.nearest(table.limit(0), table).count() == 0
    assert hamming.nearest(table, table.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [16, 64, 768])
def test_rows_as_near_as_the_kth(bits):
    """Also where looking up segments costs more than comparing all codes."""
    draw = np.random.default_rng(bits)
    codes = draw.integers(0, 1 << 16, (5_000, bits // 16)).astype(np.uint16)
    codes[1_000:1_500] = codes[0]  # copies
    index = hamming.MultiIndex(codes)
    for code in (*codes[:3], *draw.integers(0, 1 << 16, (3, bits // 16)).astype(np.uint16)):
        distance = np.bitwise_count(codes ^ code).sum(1)
        for k in (0, 1, 10, 600, 9_000):
            rows, found = index.search(code, k)
            wanted = np.flatnonzero(distance <= (np.sort(distance)[min(k, 5_000) - 1] if k else -1))
            assert sorted(rows) == wanted.tolist()
            assert (found == distance[rows]).all()


def test_many_blocks_give_the_same(spark, monkeypatch):
    draw = np.random.default_rng(9)
    rows = [(i, draw.normal(size=32).tolist()) for i in range(700)] + [(None, [0.0] * 32), (3, None)]
    vectors = spark.createDataFrame(rows, "vec_id int, embedding array<double>")
    found = {tuple(r) for r in hamming.nearest(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    monkeypatch.setattr(hamming, "INDEX_BLOCK", 90)
    assert found == {tuple(r) for r in hamming.nearest(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    assert len(found) == 14 * 10
