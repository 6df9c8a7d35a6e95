"""Repairs equal a search over all edits.  All turns here are made up for the tests."""

import functools
import hashlib
import itertools
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from viewlog.llm.conversations import Decoder, repair, report

FAULTS = [None, None, "truncated", "blank", "duplicate"]


#: Role initials that may follow the last one.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def searched(turns):
    """The cheapest (cost, audit) over all edits with up to two insertions at a place."""

    @functools.cache
    def best(at, last, inserted):
        found = [(0, "")] if at == len(turns) and last in ("", "a") else []
        ways = [("I", 2, new, at, inserted + 1) for new in "ua" if inserted < 2]
        if at < len(turns):
            role, fault = turns[at]
            ways.append(("D", 3, last, at + 1, 0))
            if fault not in ("blank", "duplicate"):
                extra = int(fault == "truncated")
                ways += [("K", extra, role[0], at + 1, 0), *(("R", 2 + extra, new, at + 1, 0) for new in "ua")]
        for letter, cost, new, *rest in ways:
            if letter == "D" or new in NEXT[last]:
                later = best(rest[0], new, rest[1])
                found += [(cost + later[0], letter + later[1])] if later else []
        return min(found, default=None)

    return best(0, "", 0)


TURNS = st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "tool"]), st.sampled_from(FAULTS)), max_size=7)


@settings(max_examples=300, deadline=None)
@given(TURNS)
def test_decoder_finds_the_first_of_the_cheapest(turns):
    decoder = Decoder()
    found = [e for role, fault in turns for e in decoder.read(role, "", fault)] + list(decoder.finish())
    assert (decoder.cost, "".join(e.letter for e in found)) == searched(tuple(turns))
    kept = "".join(e.role[0] for e in found if e.letter != "D")
    assert re.fullmatch("(s?(ua)+)?", kept)


def test_memory_stays_bounded():
    draw, decoder, given_out = random.Random(2), Decoder(), 0
    for read in range(20_000):
        role, fault = draw.choice(["user", "assistant", "system"]), draw.choice(FAULTS)
        given_out += sum(e.letter != "I" for e in decoder.read(role, "", fault))
        assert read - given_out < 200


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 5, "user", "And"), (1, 5, "user", "And"),
    (1, 6, "assistant", " \n"), (1, 7, "assistant", "Yes! "),
    (2, None, "user", None), (2, None, None, "Well."), (3, 4, "assistant", "Only this."), (4, 0, "user", "Long. " * 50_000),
    (4, 1, "assistant", "Ok."),
]


def test_report(spark):
    df = spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id int, turn int, role string, text string, audit string")
    got = {r.conv_id: tuple(r)[1:] for r in report(df.repartition(4)).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got[1] == (
        2, 1, 1, 1, 2, 7, "KKKKDDK",
        digest("system:Be kind.", "user:Hello?", "assistant:Hi.", "user:And", "assistant:Yes! "),
    )
    assert got[2] == (0, 1, 0, 0, 1, 6, "DD", digest())
    assert got[3] == (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Only this."))
    assert got[4] == (0, 0, 0, 0, 0, 0, "KK", digest("user:" + "Long. " * 50_000, "assistant:Ok."))


def test_repair_gives_the_edits(spark):
    df = spark.createDataFrame(ROWS[:7], "conv_id int, turn int, role string, text string")
    got = sorted(repair(df).collect(), key=lambda r: r.step)
    assert [r.edit for r in got] == list("KKKKDDK") and got[3].text == "And"
    assert [r.step for r in got] == list(range(7))
    assert repair(df.limit(0)).count() == report(df.limit(0)).count() == 0


def test_repairs_are_stable(spark):
    """A repaired conversation needs no more edits, but for turns inserted without a text."""
    draw = random.Random(5)
    rows = [(c, t, draw.choice(["user", "assistant"]), f"{c} {t}.") for c, t in itertools.product(range(50), range(6))]
    fixed = repair(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).where("edit != 'D'")
    clean = fixed.groupBy("conv_id").agg({"edit": "max", "text": "min"}).where("`min(text)` != ''").select("conv_id")
    again = report(fixed.withColumnRenamed("step", "turn").join(clean, "conv_id"))
    assert again.count() > 0 and again.where("cost > 0").count() == 0
