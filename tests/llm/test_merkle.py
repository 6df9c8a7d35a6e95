"""Blocks in van Emde Boas order give the roots and proofs of a plain Merkle tree."""

import random

import pytest

from viewlog.llm import merkle


def plain_root(leaves):
    while len(leaves) > 1:
        leaves = [merkle.digest("".join(leaves[i : i + 2])) for i in range(0, len(leaves), 2)]
    return leaves[0]


def plain_proof(leaves, at):
    proof = []
    while len(leaves) > 1:
        beside = leaves[at ^ 1] if at ^ 1 < len(leaves) else ""
        proof.append(beside and ("<" if at % 2 else ">") + beside)
        leaves, at = [merkle.digest("".join(leaves[i : i + 2])) for i in range(0, len(leaves), 2)], at // 2
    return proof


def test_addresses_keep_subtrees_together():
    assert merkle.addresses(4) == [[0], [1, 2], [3, 6, 9, 12], [4, 5, 7, 8, 10, 11, 13, 14]]
    for levels in range(1, 12):
        assert sorted(sum(merkle.addresses(levels), [])) == list(range(2**levels - 1))


def test_row_digest_frames_values(spark):
    df = spark.createDataFrame([(1, "é", None), (1, None, "é"), (12, "", ""), (1, "2", "")], "a int, b string, c string")
    got = [r[0] for r in df.select(merkle.row_digest("a", "b", "c")).collect()]
    assert got == [merkle.digest(t) for t in ("1:12:é-", "1:1-2:é", "2:120:0:", "1:11:20:")]


@pytest.mark.parametrize("block_height", [1, 2, 10])
def test_proofs_equal_a_plain_tree(spark, scratch, monkeypatch, block_height):
    monkeypatch.setattr(merkle, "BLOCK_HEIGHT", block_height)
    draw = random.Random(3)
    sizes = {None: 5, "": 1, "de": 2, "en": 33, "é": 8}
    rows = [(n, group, merkle.digest(f"{group}{n}"), 2**60 + n) for group, size in sizes.items() for n in range(size)]
    rows += [(7, "en", merkle.digest("x"), None), (7, "en", merkle.digest("x"), None), (None, "en", merkle.digest("y"), 0)]
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "key int, lang string, leaf string, root long").repartition(5)
    got = merkle.prove_rows(df, "lang", "key", "leaf", scratch)
    got = got.withColumn("folded", merkle.folded("leaf", "proof")).collect()
    assert len(got) == len(rows)

    order = lambda r: (r[0] is not None, r[0] or 0, r[2])
    groups = {g: [r[2] for r in sorted((r for r in rows if r[1] == g), key=order)] for g in sizes}
    subroots = [plain_root(groups[g]) for g in (None, "", "de", "en", "é")]
    wanted = sorted(
        (leaf, plain_root(leaves), plain_proof(leaves, at) + plain_proof(subroots, number))
        for number, leaves in enumerate(groups[g] for g in (None, "", "de", "en", "é")) for at, leaf in enumerate(leaves)
    )
    assert sorted((r.leaf, r.subroot, r.proof) for r in got) == wanted
    assert {r.root for r in got} == {plain_root(subroots)} == {r.folded for r in got}


def test_any_change_shows(spark, scratch):
    rows = spark.range(9).selectExpr("id", "'a' as g", "sha2(string(id), 256) as leaf")
    got = merkle.prove_rows(rows, "g", "id", "leaf", scratch)
    assert all(merkle.fold(r.leaf, r.proof) == r.root and merkle.fold(merkle.digest("?"), r.proof) != r.root for r in got.collect())


def test_no_rows(spark, scratch):
    rows = spark.createDataFrame([], "id long, g string, leaf string")
    assert merkle.prove_rows(rows, "g", "id", "leaf", scratch).count() == 0
