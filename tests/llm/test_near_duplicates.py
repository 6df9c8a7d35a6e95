"""Groups equal those of comparing every pair of documents."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from viewlog.llm import near_duplicates
from viewlog.llm.components import components, with_group_values


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set()


def brute_force(rows, size):
    sets = [(i, shingles(t, size)) for i, t in rows]
    lowest = {n: i for n, (i, _) in enumerate(sets)}
    changed = True
    near = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a][1] and
            100 * len(sets[a][1] & sets[b][1]) >= 80 * len(sets[a][1] | sets[b][1])]
    while changed:
        changed = False
        for a, b in near:
            if lowest[a] != lowest[b]:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
                changed = True
    return sorted((i, len(s), lowest[n]) for n, (i, s) in enumerate(sets))


def made(seed):
    draw = random.Random(seed)
    texts = [None, "", "  \n", "One", "one", "two words", "TWO\twords", "É one", "é one", "x " * 9]
    for _ in range(12):
        source = [f"w{draw.randrange(500)}" for _ in range(draw.randrange(20, 150))]
        for _ in range(draw.choice([1, 3, 25])):
            copy = list(source)
            for _ in range(draw.randrange(0, 5)):
                copy[draw.randrange(len(copy))] = f"new{draw.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts += [texts[30]] * 3 + [" ".join(f"long{i}" for i in range(30_000))] * 2
    order = list(range(100, 100 + len(texts)))
    draw.shuffle(order)
    return list(zip(order, texts, strict=True))


def test_groups(spark):
    for seed, size, block in ((1, 4, 2048), (2, 5, 8)):
        rows = made(seed)
        docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "'x' as digest", "1 as component")
        got = near_duplicates.find_groups(docs, shingle_words=size, block=block).collect()
        assert sorted(map(tuple, got)) == brute_force(rows, size)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, _, c in brute_force(rows, 5) if i == c)


def test_repeated_keys_and_empty_tables(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None), (2, None)], "doc_id long, text string")
    got = near_duplicates.find_groups(docs).collect()
    assert sorted(map(str, map(tuple, got))) == ["(1, 3, 1)", "(1, 3, 1)", "(2, 0, 2)", "(2, 0, 2)", "(None, 3, 1)"]
    assert near_duplicates.find_groups(docs.limit(0)).count() == 0
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    path = list(range(200))
    random.Random(4).shuffle(path)
    links = spark.createDataFrame([*zip(path, path[1:]), (500, 501), (501, 500), (7, 7)], "a long, b long")
    got = dict(map(tuple, components(links).collect()))
    assert got == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500}


def test_sketch_counts_differing_samples():
    draw = np.random.default_rng(1)
    own = draw.integers(0, 2**63, 128, dtype=np.uint64)
    for changed in (0, 1, 20, near_duplicates.MOST_DIFFERING):
        other = own.copy()
        other[:changed] = draw.integers(0, 2**63, changed, dtype=np.uint64)
        bits = np.bitwise_count(near_duplicates.odd_sketch(own) ^ near_duplicates.odd_sketch(other)).sum()
        assert bits <= 2 * changed and (changed != 20 or bits > 25)


def test_values_of_large_and_small_groups(spark):
    rows = [(n % 7 if n % 2 else n, n) for n in range(3_000)]
    got = with_group_values(
        spark.createDataFrame(rows, "a long, b long"), "a", len(rows), size=F.count("*"), least=F.min("b")
    ).collect()
    members = {}
    for a, b in rows:
        members.setdefault(a, []).append(b)
    assert sorted(map(tuple, got)) == sorted((a, b, len(members[a]), min(members[a])) for a, b in rows)
