"""Repair of a conversation's structure by the cheapest edits, as a lightest derivation.

A sound conversation is a system turn, if any, and then pairs of user and assistant turns. An
item says that the first turns have been edited into the beginning of one. Each edit deduces an
item from another and adds to its weight: the cost, then the edits' initials ("audit"). Appending
an edit never makes a weight smaller and keeps the order of two weights, so Knuth's agenda
applies: items are popped by weight, each is final when it is first popped, and the search ends
with the first whole conversation.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: Turns that one agenda covers; longer conversations go on from all final items.
WINDOW_TURNS = 256

#: What each state of the beginning lets follow: a role's initial and the next state.
FOLLOWERS = {
    "nothing": {"s": "system", "u": "asked"},
    "system": {"u": "asked"},
    "asked": {"a": "answered"},
    "answered": {"u": "asked"},
}
WHOLE = ("nothing", "answered")


@dataclass(frozen=True)
class Turn:
    """A turn and its first fault: ``blank``, ``duplicate`` (role and text seen earlier), ``truncated`` or none."""

    role: str
    text: str
    fault: str | None


def judged(roles: Sequence[str | None], texts: Sequence[str | None]) -> list[Turn]:
    """The turns with their faults; a null role or text is empty."""
    seen: set[tuple[str, str]] = set()
    turns = []
    for role, text in zip((r or "" for r in roles), (t or "" for t in texts), strict=True):
        said = text.rstrip(WHITE_SPACE)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in SENTENCE_ENDS else "truncated"
        seen.add((role, text))
        turns.append(Turn(role, text, fault))
    return turns


def new_role(state: str) -> str:
    """The only role that an edit can give the turn after ``state``."""
    return "assistant" if state == "asked" else "user"


def deductions(state: str, turn: Turn | None) -> Iterator[tuple[int, str, int, str]]:
    """Cost, initial, turns used up and next state of each edit: insert, or keep, rerole or delete ``turn``."""
    edited = FOLLOWERS[state][new_role(state)[0]]
    yield INSERT_COST, "I", 0, edited
    if turn is None:
        return
    yield DELETE_COST, "D", 1, state
    if turn.fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if turn.fault else 0
        yield REROLE_COST + extra, "R", 1, edited
        if turn.role[:1] in FOLLOWERS[state]:
            yield extra, "K", 1, FOLLOWERS[state][turn.role[:1]]


def lightest_repair(turns: Sequence[Turn]) -> tuple[int, str]:
    """The least cost of a repair, and its audit; of equal costs the audit that is first in ASCII order.

    Long conversations are repaired in windows. Audits of a window's last items all end with the
    edit of the same turn, so none begins another one, and their rank stands for them afterwards.
    """
    start = [(0, "", "nothing")]
    for first in range(0, max(len(turns), 1), WINDOW_TURNS):
        window = turns[first : first + WINDOW_TURNS]
        last = first + WINDOW_TURNS >= len(turns)
        agenda = [(cost, rank, "", 0, state) for rank, (cost, _, state) in enumerate(start)]
        heapq.heapify(agenda)
        final, ends = set(), []
        while agenda:
            cost, rank, audit, at, state = heapq.heappop(agenda)
            if (at, state) in final:
                continue
            final.add((at, state))
            if at == len(window):
                if last and state in WHOLE:
                    return cost, start[rank][1] + audit
                if not last:
                    ends.append((cost, rank, audit, state))
                    continue
            for more, initial, used, after in deductions(state, window[at] if at < len(window) else None):
                if (at + used, after) not in final:
                    heapq.heappush(agenda, (cost + more, rank, audit + initial, at + used, after))
        ends.sort(key=lambda end: end[1:3])
        start = [(cost, start[rank][1] + audit, state) for cost, rank, audit, state in ends]
    raise AssertionError("deleting every turn is always a repair")


def applied(turns: Sequence[Turn], audit: str) -> list[tuple[str, str]]:
    """Role and text of each turn after the edits."""
    state, left, repaired = "nothing", iter(turns), []
    for edit in audit:
        turn = None if edit == "I" else next(left)
        if edit == "D":
            continue
        role = turn.role if edit == "K" else new_role(state)
        repaired.append((role, turn.text if turn else ""))
        state = FOLLOWERS[state][role[0]]
    return repaired


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role:string,text:string>>"


def report(numbers: Sequence[int | None], roles: Sequence[str | None], texts: Sequence[str | None]) -> dict:
    turns = judged(roles, texts)
    known = {n for n in numbers if n is not None}
    faults = [t.fault for t in turns]
    cost, audit = lightest_repair(turns)
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a.role[:1] + b.role[:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False)),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in applied(turns, audit)],
    }


def repair(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Repair each conversation; one row each, with the faults found, the edits and the repaired turns.

    Turns are taken by number, nulls first, equal numbers by role and text. ``gaps`` counts missing
    numbers, ``illegal`` neighbours whose roles can't follow each other. Turns with a null key are
    one conversation. A conversation is one training example: like a text, it has to fit in a row.
    """
    columns = {"number": F.col(turn).cast("long"), "role": F.col(role), "text": F.col(text)}
    listed = F.sort_array(F.collect_list(F.struct(*(c.alias(name) for name, c in columns.items()))))
    gathered = turns.groupBy(F.col(key).alias("key")).agg(listed.alias("t")).select("key", "t.number", "t.role", "t.text")

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                report([None if pd.isna(n) else int(n) for n in numbers], roles, texts)
                for numbers, roles, texts in zip(batch["number"], batch["role"], batch["text"], strict=True)
            ]
            yield pd.DataFrame(found).assign(key=batch["key"].array)

    key_type = turns.schema[key].dataType.simpleString()
    return gathered.mapInPandas(rows, f"{REPORT}, key {key_type}").withColumnRenamed("key", key)
