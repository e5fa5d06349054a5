"""Conversation repair against an exhaustive search.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from cubeframe.llm.conversations import RepairTable, conversation_report, repair_table, symbol

SOUND_STEP = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
NEXT = {0: 2, 1: 2, 2: 3, 3: 2}


def cheapest(turns):
    """Try all edits: cost and alphabetically first initials."""
    @cache
    def rest(i, state, inserted):
        found = [(0, "")] if i == len(turns) and state in (0, 3) else []
        steps = []
        if i < len(turns):
            role, fault = turns[i]
            steps.append((2, "D", i + 1, state, 0))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                if role in SOUND_STEP[state]:
                    steps.append((extra, "K", i + 1, SOUND_STEP[state][role], 0))
                steps.append((1 + extra, "R", i + 1, NEXT[state], 0))
        if inserted < 3:
            steps.append((5, "I", i, NEXT[state], inserted + 1))
        for cost, name, *to in steps:
            after = rest(*to)
            if after:
                found.append((cost + after[0], name + after[1]))
        return min(found, default=None)

    return rest(0, 0, 0)


def test_repairs_are_the_cheapest_and_first():
    draw = random.Random(7)
    tables = [repair_table(), RepairTable(1), RepairTable(3)]
    for _ in range(3000):
        turns = tuple((draw.choice("suuaa?"), draw.choice([None, None, None, "blank", "truncated", "duplicate"]))
                      for _ in range(draw.randint(0, 13)))
        symbols = bytes(symbol(role, fault) for role, fault in turns)
        assert {table.repair(symbols) for table in tables} == {cheapest(turns)}, turns


def test_report_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Hello!", "x"),
        (2, 4, "assistant", "Well?", "x"), (2, 1, "user", "Hm", "x"), (2, 9, "assistant", "Well?", "x"),
        (3, None, None, None, None), (3, 0, "", "\t", None),
        (None, 5, "tool", "Done.", None), (None, 5, "tool", "Done.", None),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, copies string")
    got = {r["conv_id"]: tuple(r)[1:] for r in conversation_report(df).collect()}

    def sha(*turns):
        return hashlib.sha256("\n".join(turns).encode()).hexdigest()

    assert got[1] == (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi.", "assistant:Hello!"))
    # The truncated question goes, and so does the answer given twice.
    assert got[2] == (6, 0, 1, 1, 1, 6, "DDD", sha(""))
    assert got[3] == (0, 2, 0, 0, 1, 4, "DD", sha(""))
    assert got[None] == (0, 0, 1, 0, 1, 4, "DD", sha(""))
    assert conversation_report(df.limit(0)).collect() == []


def test_a_long_conversation_keeps_its_order(spark):
    turns = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(25_001)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    row = conversation_report(df).first()
    text = "\n".join(f"{role}:{said}" for _, _, role, said in turns[:-1])
    assert (row["cost"], row["audit"]) == (2, "K" * 25_000 + "D")
    assert row["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
