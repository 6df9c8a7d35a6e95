"""Overlaps equal those of looking for every window of every item in every document."""

import random
import re

from viewlog.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        there = words(item_text)
        size = min(13, len(there))
        windows = {tuple(there[i : i + size]) for i in range(len(there) - size + 1)} if size else set()
        for i in range(len(own) - size + 1) if size else ():
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(own), len(hit), sorted(i for i in found if i is not None)


def made(seed):
    draw = random.Random(seed)
    some = lambda n, kinds=40: [draw.choice(["Tree", "sea", "é", "x1", "Ünd"]) + str(draw.randrange(kinds)) for _ in range(n)]
    items = [(i, " ".join(some(n))) for i, n in enumerate([13, 14, 20, 40, 60, 12, 9, 3, 1])]
    items += [(90, " ".join(["again"] * 15)), (91, ""), (92, None), (93, items[3][1]), (None, items[4][1]), (3, items[3][1])]
    docs = [None, "", "one", "again " * 14, "again, " * 40, "!" * 50]
    for _ in range(60):
        source = words(draw.choice(items)[1]) or ["none"]
        a = draw.randrange(len(source))
        docs.append(" - ".join(some(draw.randrange(30)) + source[a : a + draw.randrange(8, 40)] + some(draw.randrange(9))))
    docs += [" ".join(w for _, t in items for w in words(t)), " ".join(some(40_000, 10**6)) + " " + items[2][1]]
    return [(i, t, "kept") for i, t in enumerate(docs)] + [(8, docs[8], "kept")], items


def test_overlaps(spark, monkeypatch):
    for seed, limit in ((1, 100_000), (2, 0)):  # with and without broadcasting
        monkeypatch.setattr(decontamination, "BROADCAST_ROWS", limit)
        rows, items = made(seed)
        docs = spark.createDataFrame(rows, "doc_id int, text string, words string")
        benchmark = spark.createDataFrame(items, "item_id int, text string")
        got = decontamination.find_overlaps(docs, benchmark).collect()
        assert len(got) == len(rows)
        by_id = {i: t for i, t, _ in rows}
        for r in got:
            assert (r.n_words, r.n_hit, r["items"]) == brute_force(by_id[r.doc_id], items), by_id[r.doc_id][:300]
            assert r.words == "kept"


def test_contaminated_documents_go(spark):
    rows, items = made(3)
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_hit string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    counts = [(r, *brute_force(r[1], items)[:2]) for r in rows]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted((r for r, n, h in counts if not h or 20 * h < n), key=str)
    assert decontamination.drop_contaminated(docs.limit(0), benchmark).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
