"""Personal data in texts: find anchors first, then grow each to its full extent.

One Aho-Corasick pass over a text finds the few places where personal data can
be: at-signs, schemes, digit pairs and words that announce an identifier.  A
small parser for each kind then expands the anchor to both sides and validates
what it finds, so the costly rules never look at ordinary prose.

Kinds, in the order in which spans are listed:

``email``   address with a dotted domain
``ip``      four dotted numbers of at most 255
``card``    16 to 19 digits, single spaces or hyphens between them, that pass the Luhn check
``phone``   ``+``, then 8 to 15 digits among spaces, brackets, dots and hyphens
``login``   URL that carries a user name before its host
``iban``    account number with a valid checksum, announced by ``IBAN``
``secret``  value of at least 16 characters given to a token, password, secret or key

Spans of one kind never overlap; those of different kinds may.  Positions are
code points, the end exclusive.  Null and empty texts have no spans.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "login", "iban", "secret")
SPANS = "array<struct<kind:string,start:int,end:int>>"
CUES = {"iban": "iban", "token": "secret", "password": "secret", "secret": "secret", "api_key": "secret"}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
_DIGITS = frozenset("0123456789")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/?#@<>\"']+@[^\s/?#@<>\"']+[^\s<>\"']*")
_IBAN = re.compile(r"[\s:=]{0,3}([A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){11,30})")
_SECRET = re.compile(r"\s{0,3}[=:]\s{0,3}[\"']?([A-Za-z0-9_+/=.-]{16,})")


@functools.lru_cache(1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    digits = "0123456789"
    for a in digits:
        found.add_word(f"+{a}", ("phone", 2))
        for b in digits:
            found.add_word(f"{a}.{b}", ("ip", 3))
            for between in ("", " ", "-"):
                found.add_word(f"{a}{between}{b}", ("card", 2 + len(between)))
    found.add_word("@", ("email", 1))
    found.add_word("://", ("login", 3))
    for cue, kind in CUES.items():
        for form in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def _reach_back(text: str, start: int, stop: int, allowed: frozenset) -> int:
    """First position of the run of ``allowed`` characters that ends before ``start``."""
    while start > stop and text[start - 1] in allowed:
        start -= 1
    return start


def luhn(number: str) -> bool:
    """Whether the digits of ``number`` pass the check-digit rule of payment cards."""
    digits = [int(c) for c in number if c in _DIGITS]
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def iban_checksum(number: str) -> bool:
    """Whether an account number leaves remainder 1 modulo 97, as its standard asks."""
    number = number.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def _digits(text: str) -> int:
    return sum(c in _DIGITS for c in text)


def _expand(text: str, kind: str, start: int, end: int, done: int) -> tuple[int, int, bool] | None:
    """Start, end and validity of what the anchor ``text[start:end]`` belongs to; ``done`` is used up."""
    if kind == "email":
        first, domain = _reach_back(text, start, done, _LOCAL), _DOMAIN.match(text, end)
        return (first, domain.end(), True) if domain and first < start else None
    if kind == "ip":
        first = _reach_back(text, start, done, _DIGITS)
        run = _DOTTED.match(text, first)
        return run and (first, run.end(), all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in run[0].split(".")))
    if kind == "card":
        run = _DIGIT_RUN.match(text, start)
        return (start, run.end(), 16 <= _digits(run[0]) <= 19 and luhn(run[0]))
    if kind == "phone":
        run = _PHONE.match(text, start)
        return run and (start, run.end(), 8 <= _digits(run[0]) <= 15)
    if kind == "login":
        run = _LOGIN.match(text, start)
        return run and (_reach_back(text, start, done, _SCHEME), run.end(), True)
    if kind == "iban":
        run = _IBAN.match(text, end)
        return run and (run.start(1), run.end(1), iban_checksum(run[1]))
    run = _SECRET.match(text, end)
    return run and (run.start(1), run.end(1), True)


def find(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of each piece of personal data in ``text``, by kind and start."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)
    for last, (kind, length) in _anchors().iter(text):
        start = last + 1 - length
        if start >= done[kind] and (span := _expand(text, kind, start, last + 1, done[kind])):
            done[kind] = span[1]
            if span[2]:
                found[kind].append(span[:2])
    return ((kind, start, end) for kind in KINDS for start, end in found[kind])


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for start, end, kind in sorted((s, -e, k) for k, s, e in spans):
        end = -end
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def spans(text: str | Column) -> Column:
    """The spans of personal data in a text column: ``array<struct<kind, start, end>>``."""

    @F.pandas_udf(SPANS)
    def find_spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find(t or "")] for t in texts])

    return find_spans(text)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, such as ``[email]``.

    Other columns, null texts and texts without personal data stay as they are.
    """

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t if t is None else mask(t, list(find(t))))

    return docs.withColumn(text, masked(text))
