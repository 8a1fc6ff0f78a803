"""Repair the structure of conversations by the cheapest edits.

A sound conversation may start with a system message and goes on in pairs of
user and assistant.  Each message can be kept, given the role that fits, or
deleted, and an empty message can be inserted wherever one is missing.

Conversations are brought together by one shuffle and sorted by turn.  Tasks
then read them as a stream: the best repair up to each place that a
conversation may have reached is carried from batch to batch, so texts are
never held together.  What led to it takes two bytes a message; those of a very
long conversation go to a scratch file of the task, which a retry writes anew.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Keeping a message that breaks off costs this much more.
BROKEN_OFF = 3
BLANKS = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

#: How far a repaired conversation has come.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
#: Where a user or assistant message leads, whichever fits.
NEXT = (USER, USER, ASSISTANT, USER)
#: Where a conversation may end.
SOUND = (NOTHING, ASSISTANT)
#: Initials of neighbouring roles that a sound conversation can have.
NEIGHBOURS = {"su", "ua", "au"}
NO_WAY = 1 << 60
#: Bytes of back pointers held in memory for a conversation.
IN_MEMORY = 16 << 20


def kept(place: int, initial: str) -> int | None:
    """Where keeping a message leads, or None if its role doesn't fit."""
    if initial == "s":
        return SYSTEM if place == NOTHING else None
    return NEXT[place] if initial == ROLES[NEXT[place]][0] else None


#: Steps met so far: for each place, the place before and the edits since.
_steps: list[tuple] = []


@cache
def step(costs: tuple, ranks: tuple, initial: str, fault: str | None) -> tuple[tuple, tuple, int, int]:
    """The best ways to each place after one more message.

    ``costs`` are counted from the least one, and ``ranks`` order the edits that
    led to each place as texts.  Ways to one place that cost the same differ in
    an edit of a message at the latest, so their order is settled for good.
    Returns the new costs and ranks, what the least cost grew by, and the
    number of the step.
    """
    best = [(NO_WAY, 0, "", NOTHING)] * 4
    for before in range(4):
        if costs[before] == NO_WAY:
            continue
        place = before
        for inserted in range(3):
            edits = [(DELETE, place, COSTS[DELETE])]
            if fault not in ("blank", "duplicate"):
                more = BROKEN_OFF if fault == "truncated" else 0
                edits.append((REROLE, NEXT[place], COSTS[REROLE] + more))
                if kept(place, initial) is not None:
                    edits.append((KEEP, kept(place, initial), COSTS[KEEP] + more))
            for edit, after, cost in edits:
                way = (costs[before] + inserted * COSTS[INSERT] + cost, ranks[before], INSERT * inserted + edit, before)
                best[after] = min(best[after], way)
            place = NEXT[place]
    least = min(cost for cost, *_ in best)
    order = sorted(range(4), key=lambda place: best[place][1:3])
    _steps.append(tuple((before, edits) for _, _, edits, before in best))
    return (tuple(cost - least if cost < NO_WAY else NO_WAY for cost, *_ in best),
            tuple(order.index(place) for place in range(4)), least, len(_steps) - 1)


def added(digest, place: int, edits: str, role: str, text: str) -> tuple:
    """``digest`` with the messages that ``edits`` write, one a line, and the place they lead to."""
    for edit in edits:
        if edit == DELETE:
            continue
        after = kept(place, role[:1]) if edit == KEEP else NEXT[place]
        line = f"{role}:{text}" if edit == KEEP else f"{ROLES[after]}:{'' if edit == INSERT else text}"
        digest.update(("" if place == NOTHING else "\n").encode() + line.encode())
        place = after
    return digest, place


class Repair:
    """The repair of one conversation, whose messages come in order."""

    def __init__(self) -> None:
        self.costs, self.ranks, self.cost = (0, NO_WAY, NO_WAY, NO_WAY), (0, 1, 2, 3), 0
        self.digests = [hashlib.sha256(), None, None, None]
        self.pointers, self.messages = SpooledTemporaryFile(IN_MEMORY), 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.role = 0, None
        self.turns, self.first, self.last = 0, None, None

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        end = text.rstrip(BLANKS)
        fault = ("blank" if not end else "duplicate" if repeated
                 else None if end.endswith(SENTENCE_ENDS) else "truncated")
        if fault:
            self.faults[fault] += 1
        if self.role is not None and self.role[:1] + role[:1] not in NEIGHBOURS:
            self.illegal += 1
        self.role = role
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.turns, self.last = self.turns + 1, turn
        initial = role[:1] if role[:1] in ("s", "u", "a") else ""
        self.costs, self.ranks, more, number = step(self.costs, self.ranks, initial, fault)
        self.cost += more
        self.messages += 1
        self.pointers.write(array("H", [number]).tobytes())
        self.digests = [
            added(self.digests[before].copy(), before, edits, role, text)[0] if cost < NO_WAY else None
            for (before, edits), cost in zip(_steps[number], self.costs)]

    def pointers_backwards(self) -> Iterator[int]:
        at = 2 * self.messages
        while at:
            size = min(at, 1 << 20)
            at -= size
            self.pointers.seek(at)
            yield from reversed(array("H", self.pointers.read(size)))

    def result(self) -> tuple:
        """Gaps, faults by kind, illegal neighbours, cost, edits, and a digest of the repaired conversation."""
        ends = []
        for before in range(4):
            place = before
            for inserted in range(3):
                if self.costs[before] < NO_WAY and place in SOUND:
                    ends.append((self.costs[before] + inserted * COSTS[INSERT], self.ranks[before], INSERT * inserted, before))
                place = NEXT[place]
        more, _, edits, place = min(ends)
        digest, _ = added(self.digests[place], place, edits, "", "")
        backwards = [edits[::-1]]
        for number in self.pointers_backwards():
            place, edits = _steps[number][place]
            backwards.append(edits[::-1])
        self.pointers.close()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost + more, "".join(backwards)[::-1], digest.hexdigest())


def streamed_repairs(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each conversation of a task, whose messages come sorted."""
    columns = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    current = repair = None
    for batch in batches:
        done = []
        rows = zip(*(batch[c].tolist() for c in ("conversation", "turn", "timed", "role", "text", "repeated")))
        for conversation, turn, timed, role, text, repeated in rows:
            if repair is None or conversation != current:
                if repair is not None:
                    done.append((current, *repair.result()))
                current, repair = conversation, Repair()
            repair.add(turn if timed else None, role, text, repeated)
        yield pd.DataFrame(done, columns=columns)
    if repair is not None:
        yield pd.DataFrame([(current, *repair.result())], columns=columns)


def in_order(messages: DataFrame) -> DataFrame:
    """The messages of each conversation in one task, by turn; those of one turn by role and text."""
    return messages.sortWithinPartitions("conversation", F.col("turn_order").asc_nulls_first(), "role", "text")


def messages_of(turns: DataFrame) -> DataFrame:
    """The needed columns of ``turns``: missing roles and texts are empty."""
    def filled(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)

    return turns.select(named("conv_id"), F.col("turn").cast("long").alias("turn_order"), filled("role"), filled("text"))


def named(conv_id: str) -> Column:
    """``conversation``: the id as text after a colon; empty without an id."""
    return F.coalesce(F.concat(F.lit(":"), F.col(conv_id).cast("string")), F.lit("")).alias("conversation")


def id_like(turns: DataFrame) -> Column:
    """The ``conv_id`` of a ``conversation``, of the type that it has in ``turns``."""
    name = F.col("conversation")
    return F.when(name != "", F.substr(name, F.lit(2))).cast(turns.schema["conv_id"].dataType).alias("conv_id")


def repair_plans(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation in ``turns`` (``conv_id, turn, role, text``).

    - ``gaps``: turn numbers missing between the first and the last;
    - ``blank``, ``duplicate``, ``truncated``: messages without text, those whose
      role and text came before, and those that don't end a sentence.  Each
      message counts once, by the first of these that holds;
    - ``illegal``: neighbours whose roles can't follow each other;
    - ``cost`` and ``audit``: the edits as letters (Keep, Rerole, Delete, Insert)
      in order, the first by alphabet among the cheapest;
    - ``repaired_sha256``: digest of the repaired messages, ``role:text`` a line.

    Messages without a turn number come first, those of one turn in order of
    role and text.  A missing role fits nowhere; a missing text is blank.
    Messages without a ``conv_id`` form one conversation.
    """
    messages = messages_of(turns).repartition("conversation")
    same = Window.partitionBy("conversation", "role", "text").orderBy(F.col("turn_order").asc_nulls_first())
    flagged = in_order(messages.withColumn("repeated", F.row_number().over(same) > 1))
    # Whole numbers that may be missing would reach pandas as floats.
    plain = flagged.select("conversation", F.coalesce("turn_order", F.lit(0)).alias("turn"),
                           F.isnotnull("turn_order").alias("timed"), "role", "text", "repeated")
    plans = plain.mapInPandas(streamed_repairs, """conversation string, gaps long, blank long, duplicate long,
        truncated long, illegal long, cost long, audit string, repaired_sha256 string""")
    return plans.select(id_like(turns), *plans.columns[1:])


def streamed_messages(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repaired messages of a task's conversations, the edits of each coming before its messages."""
    def write(edits: Iterator[str], role: str, text: str) -> None:
        """Follow the edits up to that of the next message."""
        nonlocal place, number
        for edit in edits:
            if edit != DELETE:
                place = kept(place, role[:1]) if edit == KEEP else NEXT[place]
                done.append((current, number, role if edit == KEEP else ROLES[place], "" if edit == INSERT else text))
                number += 1
            if edit != INSERT:
                return

    current, edits, place, number = None, iter(""), NOTHING, 0
    for batch in batches:
        done: list[tuple] = []
        for conversation, is_plan, role, text in zip(*(batch[c].tolist() for c in ("conversation", "is_plan", "role", "text"))):
            if is_plan:
                write(edits, "", "")  # messages inserted at the end of the conversation before
                current, edits, place, number = conversation, iter(text), NOTHING, 0
            else:
                write(edits, role, text)
        yield pd.DataFrame(done, columns=["conversation", "turn", "role", "text"])
    done = []
    write(edits, "", "")
    yield pd.DataFrame(done, columns=["conversation", "turn", "role", "text"])


def repaired_messages(turns: DataFrame, plans: DataFrame | None = None) -> DataFrame:
    """``conv_id, turn, role, text`` of the repaired conversations, turns numbered from 0.

    ``plans`` are those of :func:`repair_plans` for the same ``turns``.
    """
    plans = repair_plans(turns) if plans is None else plans
    edits = plans.select(named("conv_id"), F.lit(None).cast("long").alias("turn_order"),
                         F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(True).alias("is_plan"))
    both = edits.unionByName(messages_of(turns).withColumn("is_plan", F.lit(False))).repartition("conversation")
    ordered = both.sortWithinPartitions("conversation", F.desc("is_plan"), F.col("turn_order").asc_nulls_first(), "role", "text")
    written = ordered.select("conversation", "is_plan", "role", "text").mapInPandas(
        streamed_messages, "conversation string, turn long, role string, text string")
    return written.select(id_like(turns), "turn", "role", "text")
