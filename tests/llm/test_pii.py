"""Anchored search finds what scanning with the full rules finds.

All names, numbers and secrets here are made up for the tests.
"""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from viewlog.llm import pii

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+".replace(r"\x20-", " -"),
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def scanned(text):
    return [(k, m.start(), m.end()) for k, r in RULES.items() for m in re.finditer(r, text) if valid(k, m[0])]


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="a.@1209+- ()é_:/", max_size=60))
def test_base_kinds_equal_full_scan(text):
    assert [s for s in pii.find(text) if s[0] in RULES] == scanned(text)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([
    "4242424242424242", "4242 4242 4242 4242", "5555-5555-5555-4444", "10.0.0.1", "256.1.1.1.7.8.9", "x.y@a.b-c.de",
    "@", " ", ".", "+1 (555) 010-9999", "+49 30 1234567", "1", "é", ",", "+",
]), max_size=12))
def test_base_kinds_in_dense_text(parts):
    text = "".join(parts)
    assert [s for s in pii.find(text) if s[0] in RULES] == scanned(text)


def test_other_kinds_and_masking():
    text = ('go https://ann:pw@host.example/x now, IBAN: DE89 3704 0044 0532 0130 00, iban DE00370400440532013000, '
            'token = "0123456789abcdef0123", tokens of praise, https://host.example/y')
    found = [(k, text[a:b]) for k, a, b in pii.find(text) if k not in RULES]
    assert found == [
        ("login", "https://ann:pw@host.example/x"), ("iban", "DE89 3704 0044 0532 0130 00"),
        ("secret", "0123456789abcdef0123"),
    ]
    assert pii.mask("mail a@b.org or 1.2.3.4!", list(pii.find("mail a@b.org or 1.2.3.4!"))) == "mail [email] or [ip]!"


def test_tables_with_odd_rows(spark):
    rows = [(1, None, "k"), (2, "", "k"), (3, "a@b.co", None), (3, "a@b.co", None), (4, "x" * 300_000 + " a@b.co", "k")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, kind string")
    got = {r.doc_id: r for r in docs.withColumn("spans", pii.spans("text")).collect()}
    assert [len(got[i].spans) for i in (1, 2, 3, 4)] == [0, 0, 1, 1]
    assert got[4].spans[0].start == 300_001
    clean = sorted(pii.redact(docs).collect(), key=lambda r: r.doc_id)
    assert [r.text for r in clean] == [None, "", "[email]", "[email]", "x" * 300_000 + " [email]"]
    assert pii.redact(docs.limit(0)).count() == 0
