"""Archives give back what was written, in one global order."""

import datetime as dt
import hashlib
import heapq
import random

from hypothesis import given
from hypothesis import strategies as st

from viewlog.llm import warc


@given(st.lists(st.lists(st.tuples(st.integers(0, 9))), max_size=9))
def test_loser_tree_merges(runs):
    runs = [sorted(r) for r in runs]
    assert list(warc.LoserTree(runs)) == list(heapq.merge(*runs))


def test_archives(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 5_000)
    draw = random.Random(1)
    big = ["é" * 500, "a" * 1_000, "WARC/1.1\r\n\r\n" * 100, "b" * 999, "", None, "c" * 300_000]
    urls = ["http://a.example/x y\r\nz", "https://b.example/?q=é", "odd", "", None, "http://[bad", "http://a.example/"]
    rows = [(i, draw.choice(urls), dt.datetime(2024, 1, 1 + i % 9), draw.choice(big), "x") for i in range(80)]
    rows += [rows[7], (None, None, None, "d" * 2_000, "x"), (None, "http://z.example", None, big[1], "x")]
    pages = spark.createDataFrame(rows, "page_id int, url string, captured timestamp, html string, digest string")
    got = warc.archive_pages(pages.repartition(5)).collect()
    assert len(got) == len(rows)
    keys = [(r.url_key, r.captured, -1 if r.page_id is None else r.page_id) for r in got]
    assert keys == sorted(keys)
    last = {}
    for i, _, _, html, _ in rows:
        if i is not None and len((html or "").encode()) >= 1_000:
            last[html] = max(i, last.get(html, -1))
    wanted = []
    for i, _, _, html, _ in rows:
        body = (html or "").encode()
        to = last.get(html) if last.get(html) != i else None
        wanted.append((i, len(body), hashlib.sha1(body).hexdigest(), "response" if to is None else "revisit", to))
    found = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_dates_are_in_utc_in_any_session(spark):
    pages = spark.sql("select 1L page_id, 'http://a.example/' url, timestamp'2024-01-01 00:00:00Z' captured, 'x' html")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        assert warc.archive_pages(pages).first().captured == "2024-01-01T00:00:00Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_references_close_archives_too(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 20_000)
    pages = spark.range(500).selectExpr("id page_id", "'http://a.example/' url", "timestamp_seconds(0) captured", "repeat('x', 2000) html")
    assert warc.write_archives(pages.coalesce(1), scratch).count() > 5
