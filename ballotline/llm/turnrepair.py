"""Repairing the order of turns in conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by one
or more pairs of a user turn and an assistant turn.  Turns can be kept, given
another role, deleted, or inserted.  Which edits to make is a shortest path:
its nodes are a turn and the last role so far, its edges the edits.

Each path's weight is one whole number.  The high digits are the cost; each
low digit stands for one edit, the first edit highest, with zeros after the
last one.  The smaller of two such numbers is therefore the cheaper path and,
at equal cost, the one whose edits come first in the alphabet.  ``min`` decides
everything, and the edits are read back from the digits of the least number.

A conversation is read as one run of a sorted shuffle, so a task holds the
texts of one conversation at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
LETTERS = " DIKR"
DIGIT = 3  # bits of one edit
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3

START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

SCHEMA = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired array<struct<role: string, text: string>>"
)


@dataclass
class Turn:
    role: str
    text: str
    fault: str | None = None


def mark_faults(rows: list[tuple[str, str]]) -> list[Turn]:
    """Each turn with its first fault: blank, duplicate of an earlier turn, or truncated."""
    turns, seen = [], set()
    for role, text in rows:
        turn = Turn(role or "", text or "")
        written = turn.text.strip(SPACES)
        if not written:
            turn.fault = "blank"
        elif (turn.role, turn.text) in seen:
            turn.fault = "duplicate"
        elif written[-1] not in ".!?":
            turn.fault = "truncated"
        seen.add((turn.role, turn.text))
        turns.append(turn)
    return turns


def may_follow(state: int, role: int | None) -> bool:
    return role == NEXT_ROLE[state] or (state == START and role == SYSTEM)


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The least cost of a repair and its edits as letters.

    Weights are built from the last turn backwards, so adding an edit in front
    shifts the others by one digit.  Between two turns at most two insertions
    are needed: of a longer run, one pair could be left out.
    """
    digits = DIGIT * (3 * len(turns) + 3)
    unit = 1 << digits
    first = digits - DIGIT

    def before(edit: int, cost: int, rest: int | None) -> int | None:
        if rest is None:
            return None
        return (rest & -unit) + cost * unit + (edit << first) + ((rest & (unit - 1)) >> DIGIT)

    def least(*weights: int | None) -> int | None:
        return min((w for w in weights if w is not None), default=None)

    def with_insertions(plain: list[int | None]) -> list[int | None]:
        best = plain
        for _ in range(2):
            best = [least(plain[s], before(INSERT, INSERT_COST, best[NEXT_ROLE[s]])) for s in range(4)]
        return best

    weights = with_insertions([0, None, None, 0])
    for turn in reversed(turns):
        role = INITIALS.get(turn.role[:1])
        extra = TRUNCATED_COST if turn.fault == "truncated" else 0
        plain = []
        for state in range(4):
            choices = [before(DELETE, DELETE_COST, weights[state])]
            if turn.fault not in ("blank", "duplicate"):
                choices.append(before(REROLE, REROLE_COST + extra, weights[NEXT_ROLE[state]]))
                if may_follow(state, role):
                    choices.append(before(KEEP, extra, weights[role]))
            plain.append(least(*choices))
        weights = with_insertions(plain)

    answer, letters = weights[START], []
    while edit := (answer >> first) & 7:
        letters.append(LETTERS[edit])
        answer = (answer & -unit) + ((answer << DIGIT) & (unit - 1))
    return answer >> digits, "".join(letters)


def apply_edits(turns: list[Turn], audit: str) -> list[dict[str, str]]:
    """The conversation after the given edits."""
    left, state, out = iter(turns), START, []
    for letter in audit:
        turn = Turn("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        state = INITIALS[turn.role[0]] if letter == "K" else NEXT_ROLE[state]
        out.append({"role": turn.role if letter == "K" else ROLE_NAMES[state], "text": turn.text})
    return out


def repair_one(conv_id: int, rows: list[tuple]) -> dict:
    """Report and repaired turns of one conversation, given (id, turn, role, text) rows in order."""
    turns = mark_faults([row[2:] for row in rows])
    numbers = {row[1] for row in rows if row[1] is not None}
    initials = [turn.role[:1] for turn in turns]
    cost, audit = cheapest_edits(turns)
    return {
        "conv_id": conv_id,
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: sum(turn.fault == fault for turn in turns) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": apply_edits(turns, audit),
    }


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def repair(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired turns.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are
    taken in ascending order, missing numbers first, then by role and text.  A
    missing role or text counts as empty.  Repeated rows count as duplicates of
    the first.  ``gaps`` counts turn numbers missing between the first and the
    last, ``illegal`` neighbours whose roles don't follow each other.  ``audit``
    has a letter per edit: keep, rerole, delete, insert.  An empty table gives
    no rows.
    """
    schema = pa.schema([
        ("conv_id", pa.int64()),
        *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        ("audit", pa.string()),
        ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in groupby(rows_of(batches), key=itemgetter(0)):
            yield pa.RecordBatch.from_pylist([repair_one(conv_id, list(rows))], schema)

    columns = ["conv_id", "turn", "role", "text"]
    in_order = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text"
    ).repartition("conv_id").sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in columns])
    return in_order.mapInArrow(run, SCHEMA)
