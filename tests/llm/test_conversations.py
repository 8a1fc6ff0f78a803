"""Conversation repair, against all possible edits of short conversations made up for the tests."""

import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from fencepost.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
BLANKS = " \t\n\x0b\x0c\r"


def ordered(messages):
    return sorted(messages, key=lambda m: (m[0] is not None, m[0] or 0, m[1] or "", m[2] or ""))


def repaired(messages, audit):
    """The messages that ``audit`` leaves, or None if they are no sound conversation."""
    left, rest = [], list(messages)
    for edit in audit:
        after = "user" if len(left) == 0 or left[-1][0][0] in "sa" else "assistant"
        if edit == "I":
            left.append((after, ""))
            continue
        role, text = rest.pop(0)
        if edit != "D":
            left.append((role or " ", text) if edit == "K" else (after, text))
    return left if re.fullmatch("(s?(ua)+)?", "".join((role or " ")[0] for role, _ in left)) else None


def brute_force(messages):
    """Faults and the least (cost, audit) among all edits with up to two insertions in a place."""
    seen, faults, illegal = set(), [], 0
    plain = [(role or "", text or "") for _, role, text in ordered(messages)]
    for role, text in plain:
        end = text.strip(BLANKS)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(plain, plain[1:]))
    ways = []
    for edits in product(*[[i + e for i in ("", "I", "II") for e in ("D" if f in ("blank", "duplicate") else "DRK")] for f in faults]):
        for end in ("", "I", "II"):
            audit = "".join(edits) + end
            cost = sum({"K": 0, "R": 3, "D": 4, "I": 3}[e] for e in audit) + 3 * sum(
                f == "truncated" and e[-1] != "D" for f, e in zip(faults, edits))
            if (not ways or (cost, audit) < ways[0]) and repaired(plain, audit) is not None:
                ways = [(cost, audit)]
    turns = {t for t, _, _ in messages if t is not None}
    lines = "\n".join(f"{role}:{text}" for role, text in repaired(plain, ways[0][1]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            illegal, *ways[0], hashlib.sha256(lines.encode()).hexdigest())


@pytest.fixture(scope="module")
def talks():
    chance = random.Random(13)
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "Why?  \n", "It breaks", "", " \t", None, "Sûr.", "More. ", "Go on."]
    talks = {}
    for talk in range(250):
        sound = [(i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(chance.randint(1, 4))]
        talks[talk] = [(chance.choice([i, i, i, i + 2, None]), chance.choice([role, role, chance.choice(roles)]),
                        chance.choice([text, chance.choice(texts)])) for i, role, text in sound]
    talks[None] = [(1, "user", "No id."), (2, "assistant", "None.")]
    return talks


def test_repairs_equal_brute_force(spark, talks):
    rows = [(talk, *message, "x") for talk, messages in talks.items() for message in messages]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = {row[0]: tuple(row[1:]) for row in conversations.repair_plans(turns).collect()}
    assert found == {talk: brute_force(messages) for talk, messages in talks.items()}
    written = conversations.repaired_messages(turns)
    lines = {}
    for talk, _, role, text in sorted(written.collect(), key=lambda r: (r[0] is None, r[0], r[1])):
        lines.setdefault(talk, []).append(f"{role}:{text}")
    for talk, plan in found.items():
        assert hashlib.sha256("\n".join(lines.get(talk, [])).encode()).hexdigest() == plan[-1]


def test_a_giant_conversation_spans_batches_and_spills(spark, monkeypatch):
    turns = spark.range(60_000).select(
        F.lit(5).alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.when(F.col("id") == 41_001, F.lit("")).otherwise(F.concat("id", F.lit("."))).alias("text"))
    row = conversations.repair_plans(turns).first()
    assert (row.gaps, row.blank, row.duplicate, row.illegal, row.cost) == (0, 1, 0, 0, 7)
    assert row.audit == "K" * 41_001 + "DI" + "K" * (60_000 - 41_002)
    monkeypatch.setattr(conversations, "IN_MEMORY", 100)
    repair = conversations.Repair()
    for i in range(1000):
        repair.add(i, ("user", "assistant")[i % 2], f"{i}.", False)
    assert repair.result()[5:7] == (0, "K" * 1000)


def test_string_ids_and_empty_tables(spark):
    turns = spark.createDataFrame([("a b", 1, "user", "Hi."), ("", 1, "system", "Hi.")], "conv_id string, turn int, role string, text string")
    assert {r.conv_id: r.audit for r in conversations.repair_plans(turns).collect()} == {"a b": "KI", "": "D"}
    assert conversations.repair_plans(turns.limit(0)).collect() == []
    assert conversations.repaired_messages(turns.limit(0)).collect() == []
