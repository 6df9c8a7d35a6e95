"""Verdicts equal those of trying every rule on every url."""

import random

from viewlog.llm import urls

RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
    ("example.com", "/en/a/", "allow"), ("org", "", "block"), (None, "/", "block"), ("net", None, "block"),
    ("com", "/", "allow"), ("net", "/no-slash", "block"),
]
ODD = [None, "", "no scheme", "://", "x://", "HTTP://WWW.Example.COM/en/", "http://com", "http://com?/", "http://a.org",
       "http://www.example.com:80/en/", "a://b://example.com/en/", "http://notexample.com/en/", "http://example.com/en",
       "http://example.com./en/", "http://..com/en/a/b", "http://example.com/en/#/en/a/", "http://é.net/es/" + "x/" * 20_000]


def parts(url):
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min([rest.find(c) for c in "/?#" if c in rest] + [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    return host, rest[end:].split("#")[0].split("?")[0]


def expected(url):
    host, path = parts(url)
    fits = [
        (len(h), len(p), h + p, v) for h, p, v in RULES
        if h and p is not None and (not p or p.endswith("/")) and ("." + host).endswith("." + h) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_verdicts(spark):
    draw = random.Random(1)
    made = [f"http{draw.choice(['', 's'])}://" + ".".join(draw.choices(["www", "example", "com", "net", "org"], k=3))
            + "/" + "/".join(draw.choices(["en", "es", "a", ""], k=3)) for _ in range(300)]
    rows = [(i, u, "mine") for i, u in enumerate(ODD + made + made[:5])] + [(0, ODD[5], "mine")]
    pages = spark.createDataFrame(rows, "page_id int, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = urls.judge(pages, rules).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == expected(r.url), r.url
    assert urls.judge(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in urls.judge(pages, rules.limit(0), default="block").collect()} == {"block"}
