"""Repair of damaged conversations: which turns to keep, drop, give another role or add.

A conversation should be empty, or an optional system turn and then user and
assistant in turns.  A turn's fault is that it is blank, repeats an earlier one, or
breaks off.  The cheapest edits that give a proper conversation are found from turn
to turn; of equally cheap ones the first in the alphabet counts.  Each way so far is
the last link of a chain of edits that shares its beginning with the others, and
finds earlier links and its hash up to there in a few steps, so two long ways are
compared without spelling them out.

Conversations are cut into stretches of a bounded number of turns, whichever task
they fall to.  A stretch lists the best way between any two states, and the
stretches of a conversation are put together in order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import count, groupby, islice, pairwise

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .digests import short_digest
from .streams import map_rows

#: Turns of one conversation that are looked at together.
STRETCH = 4096
KEEP, RENAME, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, RENAME: 3, DELETE: 4, INSERT: 3}
BROKEN_OFF_COST = 3
#: States: nothing yet, after the system turn, after a user's, after an assistant's; with the states that a role's initial leads to.
STATES = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
SPACE = " \t\n\x0b\x0c\r"


class Edits:
    """A way so far: its last edit, and links to the ways 1, 2, 4, ... edits shorter."""

    __slots__ = ("edit", "hash", "length", "up")
    MODULUS = (1 << 61) - 1

    def __init__(self, before: Edits | None = None, edit: str = ""):
        self.edit, self.length, self.hash, self.up = edit, 0, 0, []
        if before:
            self.length, self.hash = before.length + 1, (before.hash * 1_000_003 + ord(edit)) % self.MODULUS
            while before:
                self.up.append(before)
                step = len(self.up) - 1
                before = before.up[step] if step < len(before.up) else None

    def first(self, length: int) -> Edits:
        """The way's first ``length`` edits."""
        found = self
        while found.length > length:
            found = found.up[(found.length - length).bit_length() - 1]
        return found

    def spelled(self) -> str:
        letters, link = [], self
        while link.up:
            letters.append(link.edit)
            link = link.up[0]
        return "".join(reversed(letters))

    def equals(self, other: Edits) -> bool:
        return self is other or (self.hash == other.hash and self.spelled() == other.spelled())

    def precedes(self, other: Edits) -> bool:
        """Whether these edits come first in the alphabet."""
        both = min(self.length, other.length)
        a, b = self.first(both), other.first(both)
        if a.equals(b):
            return self.length < other.length
        for step in reversed(range(len(a.up))):
            if step < len(a.up) and a.up[step].hash != b.up[step].hash:
                a, b = a.up[step], b.up[step]
        if a.up and a.up[0].equals(b.up[0]):
            return a.edit < b.edit
        return self.spelled() < other.spelled()  # different beginnings had the same hash


class Ways:
    """The best way from one state to each other one, over the turns added so far."""

    def __init__(self, start: int):
        self.best = {start: (0, Edits())}
        self._insert(self.best)

    @staticmethod
    def _offer(best: dict, state: int, cost: int, before: Edits, edit: str) -> bool:
        if state in best and best[state][0] < cost:
            return False
        way = Edits(before, edit)
        if state in best and best[state][0] == cost and not way.precedes(best[state][1]):
            return False
        best[state] = cost, way
        return True

    def _insert(self, best: dict) -> None:
        changed = True
        while changed:
            changed = False
            for state, (cost, way) in list(best.items()):
                for role in "ua":
                    if role in STATES[state]:
                        changed |= self._offer(best, STATES[state][role], cost + COSTS[INSERT], way, INSERT)

    def add(self, initial: str, fault: str | None) -> None:
        best: dict = {}
        extra = BROKEN_OFF_COST if fault == "truncated" else 0
        for state, (cost, way) in self.best.items():
            self._offer(best, state, cost + COSTS[DELETE], way, DELETE)
            if fault in ("blank", "duplicate"):
                continue
            if initial in STATES[state]:
                self._offer(best, STATES[state][initial], cost + extra, way, KEEP)
            for role in "ua":
                if role in STATES[state]:
                    self._offer(best, STATES[state][role], cost + extra + COSTS[RENAME], way, RENAME)
        self._insert(best)
        self.best = best


def ordered(turns: DataFrame) -> DataFrame:
    """The turns with null roles and texts empty, and ``own``, which orders those of equal place and role."""
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text).withColumn("own", short_digest(F.col("text")))


ORDER = ["conv_id", "turn", "role", "own"]


def faults(turns: DataFrame) -> DataFrame:
    """Per turn its ``fault``: blank, duplicate (same role and text as an earlier one), truncated (no final mark) or null."""
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    rows = ordered(turns).select(*ORDER, last.alias("last"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "own").orderBy("turn")) > 1
    fault = F.when(F.col("last") == "", "blank").when(earlier, "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    return rows.select(*ORDER, F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))


FAULTS = ("blank", "duplicate", "truncated")
STRETCHES = ("conv_id bigint, part int, number int, low bigint, high bigint, turns bigint, blank bigint, duplicate bigint, truncated bigint, "
             "illegal bigint, opening string, closing string, ways array<struct<start: int, finish: int, cost: bigint, edits: string>>")
AUDITS = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def illegal(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


def stretches(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Counts and best ways of every stretch, for rows (conv_id, turn, initial, fault) in order."""
    part, numbers = TaskContext.get().partitionId(), count()
    for conv_id, own in groupby(rows, lambda row: row[0]):
        opens = True
        while stretch := list(islice(own, STRETCH)):
            number = next(numbers)
            # A task's first rows, and later stretches, may go on from any state.
            ways = [(start, Ways(start)) for start in ((0,) if opens and number else range(len(STATES)))]
            for _, _, initial, fault in stretch:
                for _, way in ways:
                    way.add(initial, fault)
            opens = False
            listed = [(start, state, cost, edits.spelled()) for start, way in ways for state, (cost, edits) in way.best.items()]
            places = [turn for _, turn, _, _ in stretch if turn is not None]
            faulty = Counter(fault for *_, fault in stretch)
            yield (conv_id, part, number, min(places, default=None), max(places, default=None), len(set(places)), *[faulty[c] for c in FAULTS],
                   sum(illegal(a[2], b[2]) for a, b in pairwise(stretch)), stretch[0][2], stretch[-1][2],
                   [dict(zip(("start", "finish", "cost", "edits"), way, strict=True)) for way in listed])


def joined(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The audit of every conversation, for its stretches in order."""
    for conv_id, parts in groupby(rows, lambda row: row[0]):
        best, low, high, closing = {0: (0, "")}, None, None, None
        counts = Counter()
        for _, first, last, places, blank, duplicate, truncated, wrong, opening, ending, ways in parts:
            counts.update(places=places - (first is not None and first == high), blank=blank, duplicate=duplicate, truncated=truncated,
                          wrong=wrong + (closing is not None and illegal(closing, opening)))
            low, high, closing = first if low is None else low, high if last is None else last, ending
            offers: dict = {}
            for way in ways:
                if way["start"] in best:
                    cost, edits = best[way["start"]]
                    offers.setdefault(way["finish"], []).append((cost + way["cost"], edits + way["edits"]))
            best = {state: min(offered) for state, offered in offers.items()}
        cost, audit = min(best[state] for state in COMPLETE if state in best)
        gaps = 0 if low is None else high - low + 1 - counts["places"]
        yield conv_id, gaps, *[counts[c] for c in FAULTS], counts["wrong"], cost, audit


def audits(turns: DataFrame) -> DataFrame:
    """Per conversation its faults and the cheapest edits that repair it.

    conv_id, gaps (places missing between the first and the last turn), blank,
    duplicate, truncated (turns by their first fault), illegal (neighbours whose
    roles can't follow each other), cost, and ``audit``: one letter per edit, K(eep),
    R(ename to user or assistant), D(elete), I(nsert an empty turn), in order.

    ``turns`` has conv_id, turn, role and text; roles count by their first letter.
    Turns are taken in order of ``turn``, null first; equal ones by role, then by a
    checksum of the text.  A null role or text is an empty one.  Rows without a
    conv_id are one conversation.  A task holds one stretch, and one letter for each turn of a conversation.
    """
    rows = faults(turns).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).select("conv_id", "turn", "initial", "fault")
    parts = map_rows(rows, stretches, STRETCHES).repartition("conv_id").sortWithinPartitions("conv_id", "part", "number")
    return map_rows(parts.drop("part", "number"), joined, AUDITS)


def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns that are left or added, for rows (conv_id, role, text, audit) in order, each conversation led by its audit."""
    for conv_id, own in groupby(rows, lambda row: row[0]):
        audit, state, places = next(own)[3], 0, count()
        for edit in audit:
            _, role, text, _ = (None, "", "", None) if edit == INSERT else next(own)
            if edit != DELETE:
                if edit != KEEP:
                    role = "user" if "u" in STATES[state] else "assistant"
                state = STATES[state][role[:1]]
                yield conv_id, next(places), role, text


def repaired(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns after the edits in ``found`` (conv_id, audit): conv_id, turn (from 0, without gaps), role and text.

    A conversation's rows follow each other in one partition, in order.  They are
    read as a stream behind their edits, so no task holds a conversation's texts.
    """
    rows = ordered(turns).withColumn("audit", F.lit(None).cast("string"))
    edits = found.select("conv_id", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns[1:-1]], "audit")
    both = edits.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "own")
    return map_rows(both.select("conv_id", "role", "text", "audit"), edited, "conv_id bigint, turn bigint, role string, text string")
