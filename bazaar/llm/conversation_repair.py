"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or it has at most one system turn at the start and
then pairs of a user and an assistant turn. Every turn is kept, given the role
that fits, or deleted, and a missing turn can be inserted with an empty text. Of all
ways to a sound conversation the cheapest is taken. If several cost the same, the
one whose edits read first in ASCII order is taken.

The edits are found turn by turn with the Viterbi algorithm. What may follow depends
only on the last role, so after each turn there is one best way, a survivor, for each
last role. The survivors' edits form a tree of back pointers. A turn of the tree that
no survivor leads back to is cut off, and as soon as all survivors share an ancestor
its edits are final and leave the tree. Memory therefore holds only the stretch on
which the survivors still differ, however long the conversation is. Ties are settled
on that whole stretch: the survivors carry the order in which their edits read, which
each turn brings up to date.

Turns are sorted and streamed through tasks by conversation. A conversation is never
held as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; keeping a turn is free
BLANKS = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}  # the role that must follow each last role; "" is the start
# A survivor is given up if it costs more than another one and the edits that take the other one's place to its own.
DETOURS = {
    "": {"a": DELETE, "u": DELETE + INSERT},
    "s": {"": 0, "a": 0, "u": INSERT},
    "u": {"": INSERT, "a": INSERT},
    "a": {"": 0, "u": INSERT},
}
BEFORE_ALL = -(2**63)  # the place of turns without a number

Edit = tuple[str, str, str]  # what was done, role, text


class _Step:
    """One turn's edits on the way of a survivor."""

    __slots__ = ("before", "edits", "last", "turn", "after")

    def __init__(self, before: _Step | None, edits: str, last: str, turn: tuple[str, str] | None):
        self.before, self.edits, self.last, self.turn, self.after = before, edits, last, turn, []


class Repair:
    """Finds the edits of one conversation, given its turns in order."""

    def __init__(self):
        self.root = _Step(None, "", "", None)
        self.survivors: dict[str, tuple[int, int, _Step]] = {"": (0, 0, self.root)}  # cost, order, way

    def add(self, role: str, text: str, delete: bool, truncated: bool) -> Iterator[Edit]:
        """Take one more turn, and return the edits that have become final."""
        initial, kept = role[:1], TRUNCATED if truncated else 0
        best: dict[str, tuple[int, int, str, _Step]] = {}

        def offer(last: str, *way) -> None:
            if last not in best or way[:3] < best[last][:3]:
                best[last] = way

        for last, (cost, order, step) in self.survivors.items():
            offer(last, cost + DELETE, order, "D", step)
            if delete:
                continue
            wanted = NEXT[last]
            offer(wanted, cost + kept + REROLE, order, "R", step)
            if initial == wanted or (initial == "s" and last == ""):
                offer(initial, cost + kept, order, "K", step)
            elif initial == NEXT[wanted]:
                offer(initial, cost + kept + INSERT, order, "IK", step)
        before = [step for _, _, step in self.survivors.values()]
        self.survivors = {}
        # A turn's edits never begin with another turn's whole edits, so two ways compare by the first turn where they differ.
        for order, last in enumerate(sorted(best, key=lambda state: best[state][1:3])):
            cost, _, edits, step = best[last]
            if any(other in best and cost > best[other][0] + detour for other, detour in DETOURS[last].items()):
                continue
            new = _Step(step, edits, last, (role, text))
            step.after.append(new)
            self.survivors[last] = (cost, order, new)
        return self._final(before)

    def end(self) -> tuple[int, list[Edit]]:
        """The cost of the whole repair and the edits still missing."""
        ends = [(cost, order, "", step) for last, (cost, order, step) in self.survivors.items() if last in ("", "a")]
        ends += [(cost + INSERT, order, "I", step) for last, (cost, order, step) in self.survivors.items() if last == "u"]
        cost, _, edits, step = min(ends, key=lambda end: end[:3])
        way = []
        while step is not self.root:
            way.append(step)
            step = step.before
        return cost, [e for s in reversed(way) for e in _edits(s)] + [("I", ROLES["a"], "")] * len(edits)

    def _final(self, before: list[_Step]) -> Iterator[Edit]:
        for step in before:  # cut off what no survivor leads back to
            while not step.after and step is not self.root:
                step.before.after.remove(step)
                step = step.before
        while len(self.root.after) == 1:
            self.root = self.root.after[0]
            yield from _edits(self.root)
            self.root.before = None


def _edits(step: _Step) -> list[Edit]:
    role, text = step.turn
    if step.edits == "R":
        return [("R", ROLES[step.last], text)]
    if step.edits == "IK":
        return [("I", ROLES["a" if step.last == "u" else "u"], ""), ("K", role, text)]
    return [(step.edits, role, text)]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Turns dealt out by conversation and in order, each with ``repeats``: the same role and text came in an earlier turn.

    Turns without a number come first. Turns of one number are in order of role and
    text. Only turns that occur again are matched, by fingerprint.
    """
    spoken = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), *spoken)
    turns = turns.withColumn("mark", F.md5("text")).withColumn("place", F.coalesce("turn", F.lit(BEFORE_ALL)))
    said = turns.groupBy("conv_id", "role", "mark").agg(F.min("place").alias("first"), F.max("place").alias("final"))
    again = said.where(F.col("first") < F.col("final")).drop("final")
    marked = turns.join(again, ["conv_id", "role", "mark"], "left").withColumn("repeats", F.coalesce(F.col("place") > F.col("first"), F.lit(False)))
    order = ["conv_id", "place", "role", "text"]
    return marked.select("conv_id", "turn", "role", "text", "repeats", "place").repartition("conv_id").sortWithinPartitions(*order).drop("place")


class Conversation:
    """Counts the faults of one conversation's turns and repairs them."""

    def __init__(self, conv_id, kind: pa.DataType):
        self.conv_id, self.kind, self.repair = conv_id, kind, Repair()
        self.first = self.last = None
        self.numbers = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.before: tuple = (None, None, None)

    def add(self, turn: int | None, role: str, text: str, repeats: bool) -> Iterator[Edit]:
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        said = text.rstrip(BLANKS)
        blank = not said
        duplicate = not blank and (repeats or self.before == (turn, role, text))
        truncated = not blank and not duplicate and said[-1] not in ".!?"
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += truncated
        self.illegal += self.before[1] is not None and self.before[1][:1] + role[:1] not in ("su", "ua", "au")
        self.before = (turn, role, text)
        return self.repair.add(role, text, blank or duplicate, truncated)

    def gaps(self) -> int:
        return self.last - self.first + 1 - self.numbers if self.numbers else 0


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, list[Edit], int | None]]:
    """Each conversation with its edits as they become final. The last item of each has its cost."""
    talk = None
    for batch in batches:
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if talk is None or conv_id != talk.conv_id:
                if talk:
                    cost, rest = talk.repair.end()
                    yield talk, rest, cost
                talk = Conversation(conv_id, batch.schema.field(0).type)
            yield talk, list(talk.add(*turn)), None
    if talk:
        cost, rest = talk.repair.end()
        yield talk, rest, cost


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row for each conversation of ``conversations`` (conv_id, turn, role, text).

    ``gaps`` counts missing turn numbers. ``blank``, ``duplicate`` and ``truncated``
    count turns by their first fault: no text, the same role and text as before, or an
    end without ``.``, ``!`` or ``?``. ``illegal`` counts neighbours whose roles do not
    follow each other. ``audit`` spells the edits: (K)eep, (R)erole, (D)elete, (I)nsert.
    ``repaired_sha256`` is taken from the repaired ``role:text`` lines. A NULL role or
    text counts as one space.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, audit, digest, lines = [], [], hashlib.sha256(), 0
        for talk, edits, cost in _stream(batches):
            for edit, role, text in edits:
                audit.append(edit)
                if edit != "D":
                    digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                    lines += 1
            if cost is not None:
                rows.append((talk.conv_id, talk.gaps(), talk.blank, talk.duplicate, talk.truncated, talk.illegal, cost, "".join(audit), digest.hexdigest()))
                audit, digest, lines = [], hashlib.sha256(), 0
                if len(rows) == 4096:
                    yield _batch(rows, names, talk.kind)
                    rows = []
        if rows:
            yield _batch(rows, names, talk.kind)

    names = ["conv_id", *(column.split()[0] for column in REPORT.split(", "))]
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return ordered_turns(conversations).mapInArrow(report, f"conv_id {kind}, {REPORT}")


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text): every edit in order. Without the rows of edit ``D`` it is the repaired conversation."""

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, place = [], 0
        for talk, edits, cost in _stream(batches):
            for edit in edits:
                rows.append((talk.conv_id, place, *edit))
                place += 1
            place = place if cost is None else 0
            if len(rows) >= 4096:
                yield _batch(rows, names, talk.kind)
                rows = []
        if rows:
            yield _batch(rows, names, talk.kind)

    names = ["conv_id", "place", "edit", "role", "text"]
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return ordered_turns(conversations).mapInArrow(repaired, f"conv_id {kind}, place long, edit string, role string, text string")


def _batch(rows: list[tuple], names: list[str], kind: pa.DataType) -> pa.RecordBatch:
    ids, *columns = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(ids, kind), *map(pa.array, columns)], names=names)
