"""Repair of damaged conversations: the cheapest edits that make roles alternate again.

Turns that are blank or repeat an earlier one are deleted.  Others are kept, given
another role or deleted, and missing turns are inserted, so that a conversation
is an optional system turn and then pairs of a user's and an assistant's turn, or
nothing at all.

A Viterbi decoder reads the turns in order.  For each role that may come next it
keeps the cheapest edits so far as a path in a tree of back pointers that counts
its references.  Once all surviving paths share a beginning, that beginning is
final, and its edits are passed on and forgotten; only the part on which paths
still differ stays in memory.  Of equally cheap paths the one whose edits come first
in the alphabet wins, for which their whole differing parts are compared.
"""

from __future__ import annotations

import dataclasses
import hashlib
import itertools
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlog.functions.json_lines import WHITE_SPACE

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: What has come so far: nothing, the system's, the user's or the assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The states that a turn may follow, by the state it leads to.
BEFORE = {SYSTEM: (NOTHING,), USER: (NOTHING, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
INITIALS = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
ROLES = {USER: "user", ASSISTANT: "assistant"}
COMPLETE = (NOTHING, ASSISTANT)
#: No path can make up for costing more than this over another: seven is enough to continue any other's way.
MOST_BEHIND = 7

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
EDITS = "conv_id long, step long, edit string, role string, text string"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)


@dataclasses.dataclass(eq=False, slots=True)
class Edit:
    """An edit and the one before it; ``uses`` counts the later edits and surviving paths that end here."""

    letter: str
    role: str
    text: str
    before: Edit | None
    uses: int = 0


class Decoder:
    """Finds the cheapest edits of one conversation, turn by turn."""

    def __init__(self) -> None:
        self._start = Edit("", "", "", None, 1)
        self._paths: dict[int, tuple[int, Edit]] = {NOTHING: (0, self._start)}
        self._insert()

    @property
    def cost(self) -> int:
        """Cost of the cheapest complete repair so far."""
        return min(self._paths[state][0] for state in COMPLETE if state in self._paths)

    def _letters(self, end: Edit) -> str:
        letters = []
        while end is not self._start:
            letters.append(end.letter)
            end = end.before
        return "".join(reversed(letters))

    def _better(self, a: tuple[int, Edit], b: tuple[int, Edit] | None) -> bool:
        if b is None or a[0] != b[0]:
            return b is None or a[0] < b[0]
        return self._letters(a[1]) < self._letters(b[1])

    def _release(self, edit: Edit) -> None:
        edit.uses -= 1
        while not edit.uses and edit is not self._start:
            edit = edit.before
            edit.uses -= 1

    def _extend(self, path: tuple[int, Edit], cost: int, letter: str, role: str, text: str) -> tuple[int, Edit]:
        path[1].uses += 1
        return path[0] + cost, Edit(letter, role, text, path[1])

    def _offer(self, paths: dict[int, tuple[int, Edit]], state: int, path: tuple[int, Edit]) -> None:
        """Lets ``path`` replace the one that led to ``state``, if it is better."""
        path[1].uses += 1
        old = paths.get(state)
        if self._better(path, old):
            paths[state], path = path, old
        if path is not None:
            self._release(path[1])

    def _insert(self) -> None:
        """Paths that go on with one or two inserted turns."""
        for state in (USER, ASSISTANT):
            for before in BEFORE[state]:
                if before in self._paths:
                    new = self._extend(self._paths[before], INSERT_COST, INSERT, ROLES[state], "")
                    self._offer(self._paths, state, new)

    def read(self, role: str, text: str, fault: str | None) -> Iterator[Edit]:
        """Takes the next turn; yields the edits that are now certain."""
        paths: dict[int, tuple[int, Edit]] = {}
        for state, path in self._paths.items():
            self._offer(paths, state, self._extend(path, DELETE_COST, DELETE, role, text))
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            for state, earlier in BEFORE.items():
                for path in (self._paths[before] for before in earlier if before in self._paths):
                    if role[:1] == INITIALS[state]:
                        self._offer(paths, state, self._extend(path, extra, KEEP, role, text))
                    if state in ROLES:
                        self._offer(paths, state, self._extend(path, REROLE_COST + extra, REROLE, ROLES[state], text))
        for _, old in self._paths.values():
            self._release(old)
        self._paths = paths
        self._insert()
        least = min(cost for cost, _ in self._paths.values())
        for state, (cost, end) in list(self._paths.items()):
            if cost > least + MOST_BEHIND:
                del self._paths[state]
                self._release(end)
        return self._certain()

    def finish(self) -> Iterator[Edit]:
        """Yields the remaining edits of the best complete repair."""
        best = None
        for state in COMPLETE:
            if state in self._paths and self._better(self._paths[state], best):
                best = self._paths[state]
        best[1].uses += 1
        for _, end in self._paths.values():
            self._release(end)
        self._paths = {ASSISTANT: best}
        return self._certain()

    def _certain(self) -> Iterator[Edit]:
        """Edits behind the start that all surviving paths share; the last of them is the new start."""
        way = []
        if self._start.uses == 1:
            end = next(iter(self._paths.values()))[1]
            while end is not self._start:
                way.append(end)
                end = end.before
        while way and self._start.uses == 1:
            self._start = way.pop()
            self._start.before = None
            yield self._start


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) in order, with ``fault`` and ``illegal``.

    ``fault`` is the first that holds of blank, duplicate (an earlier turn has the same
    role and text) and truncated (no ``.``, ``!`` or ``?`` at the end).  ``illegal``
    tells whether the turn can't follow the one before it.  Turns are ordered by
    number, nulls first, and those with the same one by role and text.  A null role
    or text counts as a space.
    """
    turns = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).repartition("conv_id")
    content = F.trim("text", F.lit(WHITE_SPACE))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    order = ["turn", "role", "text"]
    initial = F.substring("role", 1, 1)
    follows = F.concat(F.lag(initial).over(Window.partitionBy("conv_id").orderBy(*order)), initial)
    return turns.withColumns({
        "fault": F.when(content == "", BLANK).when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~F.substring(content, -1, 1).isin(".", "!", "?"), TRUNCATED),
        "illegal": F.coalesce(~follows.isin("su", "ua", "au"), F.lit(False)),
    }).sortWithinPartitions("conv_id", *order)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[dict[str, Any]]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return itertools.groupby(rows, key=lambda row: row["conv_id"])


def _edits(turns: Iterator[dict[str, Any]], decoder: Decoder) -> Iterator[Edit]:
    for turn in turns:
        yield from decoder.read(turn["role"], turn["text"], turn["fault"])
    yield from decoder.finish()


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1_000) -> Iterator[pa.RecordBatch]:
    while part := list(itertools.islice(rows, size)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*part, strict=True), schema, strict=True)], schema=schema
        )


def _schema(columns: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (column.split() for column in columns.split(", "))])


def repair(turns: DataFrame) -> DataFrame:
    """The edits of each conversation in their order: conv_id, step (from 0), edit, role and text.

    ``edit`` is K (kept), R (given another role), D (deleted) or I (inserted, without a
    text).  Without the deleted ones, the rows are the repaired conversation.
    """

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (conversation, step, edit.letter, edit.role, edit.text)
            for conversation, turns in _conversations(batches)
            for step, edit in enumerate(_edits(turns, Decoder()))
        )
        return _batches(rows, _schema(EDITS))

    return with_faults(turns).mapInArrow(edits, EDITS)


def report(turns: DataFrame) -> DataFrame:
    """Faults and repair of each conversation, one row for each.

    ``gaps`` counts the turn numbers missing between the first and the last one;
    ``blank``, ``duplicate``, ``truncated`` and ``illegal`` count turns as in
    :func:`with_faults`.  ``cost`` and ``audit`` are those of the cheapest repair, with
    a letter for each edit, and ``repaired_sha256`` is the digest of the repaired turns
    as lines of ``role:text``.
    """

    def summary(conversation: int, turns: Iterator[dict[str, Any]]) -> tuple:
        counts = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED, "illegal"), 0)
        first = last = None
        distinct = 0

        def counted() -> Iterator[dict[str, Any]]:
            nonlocal first, last, distinct
            for turn in turns:
                if turn["fault"]:
                    counts[turn["fault"]] += 1
                counts["illegal"] += turn["illegal"]
                if turn["turn"] is not None and turn["turn"] != last:
                    first, last, distinct = turn["turn"] if first is None else first, turn["turn"], distinct + 1
                yield turn

        decoder, audit, text, joint = Decoder(), [], hashlib.sha256(), ""
        for edit in _edits(counted(), decoder):
            audit.append(edit.letter)
            if edit.letter != DELETE:
                text.update(f"{joint}{edit.role}:{edit.text}".encode())
                joint = "\n"
        gaps = 0 if first is None else last - first + 1 - distinct
        return conversation, gaps, *counts.values(), decoder.cost, "".join(audit), text.hexdigest()

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((summary(*conversation) for conversation in _conversations(batches)), _schema(REPORT))

    return with_faults(turns).mapInArrow(summaries, REPORT)
