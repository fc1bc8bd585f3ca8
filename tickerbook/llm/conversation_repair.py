"""Conversation repair: the cheapest edits that turn a conversation into a well-formed one.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn, told by the first letter of their roles.  A turn's first fault counts: blank, duplicate
(role and text stood earlier), truncated (no `.`, `!` or `?` at the end).  Edits: Keep costs 0, Rerole
to user or assistant 1, Delete 2 (blank and duplicate turns must go), Insert an empty user or
assistant turn 5; a truncated turn that stays adds 5.  Among equally cheap repairs the one with the
first edit letters in the alphabet is taken.

Conversations are streamed, never gathered.  They are dealt out by conversation and sorted by turn,
last turn first; the cost of repairing what follows a turn is carried from one Arrow batch to the next
for each of four states, and every turn leaves with one byte that holds its best edit in each state.
These bytes are the way back: sorted by turn again, a second pass follows them from the first turn on.
Memory is the same for a conversation of two turns or of a billion.

Defined results: null roles and texts count as one space; null turns come first; turns with one
number go by role and text; rows with a null conv_id are one conversation.  Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerbook.llm.shared import written

SPACE = " \t\n\x0b\f\r"
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = "DIKR"
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
EXPECTED = (USER, USER, ASSISTANT, USER)
#: Cost of ending in each state: unpaired turns need an assistant's answer, a lone system turn a whole pair.
AT_END = (0, 10, 5, 0)
STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
LEGAL = ("su", "ua", "au")


def after_keep(state: int, initial: str) -> int | None:
    """The state after a kept turn, or None if its role is out of place."""
    given = STATE_OF.get(initial)
    return given if given == EXPECTED[state] or (state == EMPTY and given == SYSTEM) else None


@lru_cache(maxsize=1 << 16)
def best_edits(initial: str, fault: int, after: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """Edits of one turn, two bits for each state, and the cost from there on, where `after` is the cost behind the turn.

    Costs are counted from the cheapest state's, which keeps them small and the same cases coming back.
    """
    extra = 5 if fault == TRUNCATED else 0
    cost, edit = [], []
    for state in range(4):
        options = [(after[state] + 2, DELETE)]
        if fault not in (BLANK, DUPLICATE):
            kept = after_keep(state, initial)
            if kept is not None:
                options.append((after[kept] + extra, KEEP))
            options.append((after[EXPECTED[state]] + 1 + extra, REROLE))
        least = min(options)
        cost.append(least[0])
        edit.append(least[1])
    for _ in range(2):  # no repair inserts more than two turns in one place
        for state in range(4):
            inserted = (cost[EXPECTED[state]] + 5, INSERT)
            if inserted < (cost[state], edit[state]):
                cost[state], edit[state] = inserted
    return sum(e << 2 * s for s, e in enumerate(edit)), tuple(c - min(cost) for c in cost)


def with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text of every turn with `fault` (0: none) and `place`, which orders turns of one number."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # Dealt out by role and text as well, so that a long conversation is spread over tasks.
    place = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    bare = F.rtrim("text", F.lit(SPACE))
    fault = F.when(bare == "", BLANK).when(F.col("place") > 1, DUPLICATE).when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(0)
    return rows.withColumn("place", place).withColumn("fault", fault)


def planned(turns: DataFrame) -> DataFrame:
    """Adds `edits`, the byte of best edits, and `left`, how many turns of the conversation follow."""
    order = [F.col(c).desc() for c in ("turn", "role", "text", "place")]
    rows = with_faults(turns).repartition("conv_id").sortWithinPartitions("conv_id", *order)
    # As strings, ids and numbers with nulls pass through pandas unchanged.
    rows = rows.withColumns({"conv_id": F.col("conv_id").cast("string"), "turn": F.col("turn").cast("string")})

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, left, costs = object(), 0, AT_END
        for batch in batches:
            edits, behind = [], []
            for conv, role, fault in zip(batch["conv_id"], batch["role"], batch["fault"], strict=True):
                if conv != current:
                    current, left, costs = conv, 0, AT_END
                byte, costs = best_edits(role[:1], fault, costs)
                edits.append(byte)
                behind.append(left)
                left += 1
            yield batch.assign(edits=edits, left=behind)[["conv_id", "turn", "role", "text", "fault", "edits", "left"]]

    return rows.mapInPandas(plan, "conv_id string, turn string, role string, text string, fault int, edits int, left long")


class Walk:
    """The repair of one conversation, turn by turn from the first."""

    def __init__(self, conv_id):
        self.conv_id, self.state = conv_id, EMPTY

    def turn(self, role: str, text: str, edits: int) -> Iterator[tuple[str, str | None, str | None]]:
        """(edit, role, text) of the turns that stand where this one stood; a deleted turn has null role and text."""
        while (edit := edits >> 2 * self.state & 3) == INSERT:
            yield self.insert()
        if edit == DELETE:
            yield "D", None, None
            return
        self.state = after_keep(self.state, role[:1]) if edit == KEEP else EXPECTED[self.state]
        yield LETTERS[edit], role if edit == KEEP else ROLE_OF[self.state], text

    def insert(self) -> tuple[str, str, str]:
        self.state = EXPECTED[self.state]
        return "I", ROLE_OF[self.state], ""

    def end(self) -> Iterator[tuple[str, str, str]]:
        while self.state in (SYSTEM, USER):
            yield self.insert()


class Report(Walk):
    """Counts, costs and check value of one conversation, gathered along the walk."""

    def __init__(self, conv_id):
        super().__init__(conv_id)
        self.faults, self.cost, self.illegal, self.audit = [0] * 4, 0, 0, bytearray()
        self.digest, self.written, self.last = hashlib.sha256(), False, None
        self.first_turn = self.last_turn = None
        self.turns = 0

    def add(self, turn, role: str, text: str, fault: int, edits: int) -> None:
        self.faults[fault] += 1
        self.illegal += self.last is not None and self.last + role[:1] not in LEGAL
        self.last = role[:1]
        turn = None if turn is None else int(turn)
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        for edit in self.turn(role, text, edits):
            self.note(*edit)
            self.cost += 5 * (fault == TRUNCATED and edit[0] in "KR")

    def note(self, edit: str, role: str | None, text: str | None) -> None:
        self.audit += edit.encode()
        self.cost += {"K": 0, "R": 1, "D": 2, "I": 5}[edit]
        if role is not None:
            self.digest.update(f"{chr(10) * self.written}{role}:{text}".encode())
            self.written = True

    def row(self) -> tuple:
        for edit in self.end():
            self.note(*edit)
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return (self.conv_id, gaps, *self.faults[1:], self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest())


def _walked(turns: DataFrame) -> DataFrame:
    """Planned turns, written once, then dealt out by conversation with the first turn first."""
    return written(planned(turns), "repairs").repartition("conv_id").sortWithinPartitions("conv_id", F.col("left").desc())


def _rows(batch: pd.DataFrame) -> Iterator[tuple]:
    return zip(*(batch[c] for c in ("conv_id", "turn", "role", "text", "fault", "edits", "left")), strict=True)


def _with_ids(repaired: DataFrame, turns: DataFrame) -> DataFrame:
    """`repaired` with conv_id in the type that it has in `turns`."""
    return repaired.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired conversations of `turns` (conv_id, turn, role, text): conv_id, place (from 0), role, text, edit."""
    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        walk, place = None, 0
        for batch in batches:
            out = []
            for conv, _, role, text, _, edits, left in _rows(batch):
                if walk is None or walk.conv_id != conv:
                    walk, place = Walk(conv), 0
                for edit, new_role, new_text in [*walk.turn(role, text, edits), *(walk.end() if left == 0 else ())]:
                    if new_role is not None:
                        out.append((conv, place, new_role, new_text, edit))
                        place += 1
            yield pd.DataFrame(out, columns=["conv_id", "place", "role", "text", "edit"])

    return _with_ids(_walked(turns).mapInPandas(repair, "conv_id string, place long, role string, text string, edit string"), turns)


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row for each conversation of `turns`: its faults, the cheapest repair and the repaired text's check value.

    gaps counts turn numbers that are missing between the first and the last; illegal counts neighbours whose
    roles may not follow each other; audit holds the edits' first letters in order; repaired_sha256 is of the
    repaired turns as `role:text`, joined by line ends.
    """
    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        one = None
        for batch in batches:
            out = []
            for conv, turn, role, text, fault, edits, left in _rows(batch):
                if one is None:
                    one = Report(conv)
                one.add(turn, role, text, fault, edits)
                if left == 0:
                    out.append(one.row())
                    one = None
            yield pd.DataFrame(out, columns=["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"])

    return _with_ids(_walked(turns).mapInPandas(report, "conv_id string, gaps long, blank long, duplicate long, truncated long, "
                                                "illegal long, cost long, audit string, repaired_sha256 string"), turns)
