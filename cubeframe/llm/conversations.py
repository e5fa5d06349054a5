"""Find and repair structural faults of chat conversations.

A sound conversation has an optional system turn and then pairs of a user and
an assistant turn; an empty one is sound as well.  The repair is the cheapest
list of edits that gets there: keep a turn, change its role, delete it or
insert an empty turn.

How much the rest of a conversation costs depends on the role expected next,
so a sweep from the last turn to the first carries one cost for each of four
states.  Less their smallest, these costs take few values.  A table therefore
holds, for every such cost vector and every block of ``BLOCK`` turns, the
vector before the block and what the block adds; the sweep looks up whole
blocks.  The trace then opens the blocks again, from the first to the last, and
takes the alphabetically first edit among equally cheap ones at every turn.

Conversations stream through tasks in order.  A task holds one byte for each
turn of the current conversation, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeframe.session import saved

KEEP, RENAME, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5  # costs
BLOCK = 4
FAULTS = ("blank", "duplicate", "truncated")

# States: nothing yet, after system, after user, after assistant.
_AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_NEXT = (2, 2, 3, 2)  # the state after an inserted turn or one with a new role
_END = (0, 2 * INSERT, INSERT, 0)
# A turn's symbol: 0 if it has to go, else its role and whether it is truncated.
_ROLES = "sua?"
_SYMBOLS = 1 + 2 * len(_ROLES)


def symbol(initial: str, fault: str | None) -> int:
    if fault in ("blank", "duplicate"):
        return 0
    return 1 + 2 * (_ROLES.find(initial) if initial and initial in "sua" else 3) + (fault == "truncated")


def _edits(turn: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn as ``(initial, cost, next state)``, in alphabetical order."""
    yield "D", DELETE, state
    if turn:
        role, truncated = divmod(turn - 1, 2)
        if _ROLES[role] in _AFTER[state]:
            yield "K", KEEP + TRUNCATED * truncated, _AFTER[state][_ROLES[role]]
        yield "R", RENAME + TRUNCATED * truncated, _NEXT[state]


def _before(turn: int, costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs before a turn, given those after it."""
    best = [min(cost + costs[to] for _, cost, to in _edits(turn, state)) for state in range(4)]
    user, assistant = min(best[2], INSERT + best[3]), min(best[3], INSERT + best[2])
    return min(best[0], INSERT + user), min(best[1], INSERT + user), user, assistant


class RepairTable:
    """Steps between cost vectors for single turns and for blocks of turns."""

    def __init__(self, size: int = BLOCK):
        self.size = size
        self.vectors = [_END]
        known = {_END: 0}
        steps, added = [], []
        for vector in self.vectors:  # grows until no new vector turns up
            steps.append([])
            added.append([])
            for turn in range(_SYMBOLS):
                costs = _before(turn, vector)
                least = min(costs)
                normal = tuple(c - least for c in costs)
                if normal not in known:
                    known[normal] = len(self.vectors)
                    self.vectors.append(normal)
                steps[-1].append(known[normal])
                added[-1].append(least)
        self.step, self.added = np.array(steps), np.array(added)
        # A block's code has its last turn in the lowest digit, which the sweep meets first.
        self.block_step = np.arange(len(self.vectors))[:, None]
        self.block_added = np.zeros_like(self.block_step)
        for _ in range(size):
            more = self.added[self.block_step]  # vectors, codes so far, one more turn in front
            self.block_added = np.moveaxis(self.block_added[..., None] + more, 2, 1).reshape(len(self.vectors), -1)
            self.block_step = np.moveaxis(self.step[self.block_step], 2, 1).reshape(len(self.vectors), -1)
        self.trace = {(after, turn, state): self._first_edits(after, turn, state)
                      for after, turn, state in product(range(len(self.vectors)), range(_SYMBOLS), range(4))}

    def _first_edits(self, after: int, turn: int, state: int) -> tuple[str, int]:
        """The alphabetically first of the cheapest edits up to and with a turn,
        and the state after it."""
        costs = self.vectors[after]
        here = _before(turn, costs)
        edits = ""
        while True:
            fits = [(name, to) for name, cost, to in _edits(turn, state) if cost + costs[to] == here[state]]
            if fits and fits[0][0] == "D" or here[_NEXT[state]] + INSERT != here[state]:
                return edits + fits[0][0], fits[0][1]
            edits, state = edits + "I", _NEXT[state]

    def repair(self, turns: bytes) -> tuple[int, str]:
        """Cost and initials of the edits for the symbols of a conversation."""
        whole = len(turns) // self.size * self.size
        vector, cost = 0, 0
        for turn in reversed(turns[whole:]):
            vector, cost = self.step[vector, turn], cost + self.added[vector, turn]
        weights = _SYMBOLS ** np.arange(self.size - 1, -1, -1)
        codes = np.frombuffer(turns, np.uint8, whole).reshape(-1, self.size) @ weights
        ends = np.empty(len(codes), np.int64)  # the vector after each block
        for i in range(len(codes) - 1, -1, -1):
            ends[i] = vector
            vector, cost = self.block_step[vector, codes[i]], cost + self.block_added[vector, codes[i]]
        cost += self.vectors[vector][0]
        state, edits = 0, []
        for start in range(0, len(turns), self.size):
            block = turns[start:start + self.size]
            after = [int(ends[start // self.size]) if start < whole else 0]
            for turn in reversed(block[1:]):
                after.append(int(self.step[after[-1], turn]))
            for turn, vector in zip(block, reversed(after), strict=True):
                done, state = self.trace[vector, turn, state]
                edits.append(done)
        edits.append("I" * (_END[state] // INSERT))
        return int(cost), "".join(edits)


@lru_cache(maxsize=1)
def repair_table() -> RepairTable:
    return RepairTable()


def turn_faults(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """Distinct turns with ``copies`` and ``fault``, the first that applies.

    ``blank``: nothing but white space; ``duplicate``: the conversation had the
    role and text before; ``truncated``: does not end in ``.``, ``!`` or ``?``.
    Null roles and texts count as one space.  Returns ``conversation, turn,
    role, text, copies, fault``; all copies but one of a row are duplicates,
    whatever ``fault`` says.
    """
    space = F.lit(" ")
    turns = (rows.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                         F.coalesce(F.col(role), space).alias("role"), F.coalesce(F.col(text), space).alias("text"))
             .groupBy("conversation", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
             .withColumn("digest", F.sha2("text", 256)))
    # Only what a conversation says at several turns matters, mostly very little.
    when = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    again = (turns.groupBy("conversation", "role", "digest").agg(F.min(when).alias("first"), F.count(F.lit(1)).alias("n"))
             .filter("n > 1").drop("n"))
    t, a = turns.alias("t"), again.alias("a")
    marked = t.join(a, F.col("t.digest").eqNullSafe(F.col("a.digest")) & (F.col("t.role") == F.col("a.role"))
                    & F.col("t.conversation").eqNullSafe(F.col("a.conversation")), "left")
    later = F.struct(F.col("t.turn").isNotNull().alias("known"), F.col("t.turn").alias("turn")) > F.col("a.first")
    said = F.col("t.text")
    fault = (F.when(~said.rlike(r"[^\x20\x09-\x0D]"), "blank").when(later, "duplicate")
             .when(~said.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return marked.select("t.conversation", "t.turn", "t.role", "t.text", "t.copies", fault.alias("fault"))


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Conversations one after the other, their turns in order, nulls first.

    Turns of one number are ordered by role and text."""
    return rows.repartition("conversation").sortWithinPartitions("conversation", *first, "turn", "role", "text")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turn_faults``: ``gaps`` (missing turn
    numbers), turns by fault, ``illegal`` neighbours, ``cost`` and ``audit``,
    the initials of the edits: Delete, Insert, Keep, Rerole."""
    kind = turns.schema["conversation"].dataType.simpleString()
    counted = ["gaps", *FAULTS, "illegal", "cost"]
    slim = _in_order(turns.withColumn("text", F.sha2("text", 256)))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = repair_table()
        found: list[tuple] = []
        current, symbols = None, bytearray()
        counts: dict[str, int] = {}
        span: list[int] = []
        last = ""

        def close() -> None:
            cost, edits = table.repair(bytes(symbols))
            gaps = span[1] - span[0] + 1 - span[2] if span else 0
            found.append((current, gaps, *[counts[f] for f in FAULTS], counts["illegal"], cost, edits))

        def rows() -> pa.RecordBatch:
            columns = list(zip(*found, strict=True))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], key_type), *[pa.array(c, pa.int64()) for c in columns[1:-1]],
                 pa.array(columns[-1], pa.string())], ["conversation", *counted, "audit"])

        for batch in batches:
            key_type = batch.column("conversation").type
            for conversation, turn, role, copies, fault in zip(
                    *[batch.column(c).to_pylist() for c in ("conversation", "turn", "role", "copies", "fault")],
                    strict=True):
                if not symbols or conversation != current:
                    if symbols:
                        close()
                    current, symbols, span, last = conversation, bytearray(), [], ""
                    counts = dict.fromkeys((*FAULTS, "illegal"), 0)
                initial = role[:1]
                more = "blank" if fault == "blank" else "duplicate"  # what further copies are
                symbols.append(symbol(initial, fault))
                symbols.extend(bytes(copies - 1))
                if fault:
                    counts[fault] += 1
                counts[more] += copies - 1
                counts["illegal"] += (len(symbols) > copies and last + initial not in ("su", "ua", "au")) + copies - 1
                last = initial
                if turn is not None:
                    if not span:
                        span = [turn, turn, 1]
                    elif turn != span[1]:
                        span = [span[0], turn, span[2] + 1]
            if len(found) >= 10_000:
                yield rows()
                found.clear()
        if symbols:
            close()
        if found:
            yield rows()

    return (slim.select("conversation", "turn", "role", "copies", "fault")
            .mapInArrow(audit, f"conversation {kind}, {', '.join(c + ' long' for c in counted)}, audit string"))


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns, ``(conversation, place, role, text)``, with places
    from 0.  Each partition holds whole conversations in order."""
    kind = turns.schema["conversation"].dataType.simpleString()
    edits = audits.select("conversation", F.lit(0).alias("body"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                          F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).cast("long").alias("copies"))
    body = turns.select("conversation", F.lit(1).alias("body"), "turn", "role", "text", "copies")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, end, place, last, conversation = "", 0, 0, 0, "", None

        def put(role: str | None, text: str) -> tuple:
            nonlocal place, last
            role = role or ("assistant" if last == "u" else "user")
            last, place = role[:1], place + 1
            return conversation, place - 1, role, text

        for batch in batches:
            out: list[tuple] = []
            for key, head, role, text, copies in zip(
                    *[batch.column(c).to_pylist() for c in ("conversation", "body", "role", "text", "copies")], strict=True):
                if not head:
                    # Inserts after the last turn have no turn to wait for.
                    conversation, edits, at, end, place, last = key, text, 0, len(text.rstrip("I")), 0, ""
                for _ in range(copies):
                    while edits[at] == "I":
                        out.append(put(None, ""))
                        at += 1
                    if edits[at] != "D":
                        out.append(put(role if edits[at] == "K" else None, text))
                    at += 1
                if head and at == end:
                    out.extend(put(None, "") for _ in edits[at:])
            if out:
                keys, places, roles, texts = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, batch.column("conversation").type), pa.array(places, pa.int64()),
                     pa.array(roles, pa.string()), pa.array(texts, pa.string())], ["conversation", "place", "role", "text"])

    return (_in_order(edits.unionByName(body), "body").select("conversation", "body", "role", "text", "copies")
            .mapInArrow(repair, f"conversation {kind}, place long, role string, text string"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``(conversation, sha256)`` of the turns of ``repair_conversations``,
    each as ``role:text``, joined by newlines.

    Reads the partitions as they come, so no conversation is held as a whole.
    """
    kind = repaired.schema["conversation"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done: list[tuple] = []
            for conversation, place, role, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if not place:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = conversation, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            key_type = batch.column(0).type
            if done:
                yield _pairs(done, key_type)
        if state:
            yield _pairs([(current, state.hexdigest())], key_type)

    return repaired.mapInArrow(digest, f"conversation {kind}, sha256 string")


def _pairs(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    keys, digests = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(keys, key_type), pa.array(digests)], ["conversation", "sha256"])


def conversation_report(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                        text: str = "text") -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of every conversation.

    Returns ``conversation`` under its own name, the columns of
    ``audit_conversations`` and ``repaired_sha256``; a conversation of which
    nothing is left has the digest of an empty text.  Rows without a
    conversation form one.  Null turns come first and leave no gaps; turns of
    one number are ordered by role and text.  An empty table gives no rows.
    """
    turns = saved(turn_faults(rows, conversation, turn, role, text), "turns")
    audits = saved(audit_conversations(turns), "conversation-audits")
    digests = conversation_digests(repair_conversations(turns, audits)).withColumnRenamed("conversation", "repaired")
    joined = audits.join(digests, F.col("conversation").eqNullSafe(F.col("repaired")), "left")
    return joined.select(F.col("conversation").alias(conversation), *audits.columns[1:],
                         F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
