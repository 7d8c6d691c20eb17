"""Repair of conversations against every possible sequence of edits. All turns here are made up for the test."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from starmart.llm import conversation_repair as cr

SOUND = re.compile(r"(s?(ua)+)?")


def plain_repair(turns: list[cr.Turn], most_inserts: int = 2) -> tuple[int, str]:
    """Try all edits, with up to ``most_inserts`` turns inserted before each turn and at the end."""
    inserted = [[(2 * n, "I" * n, "".join(r)) for r in product("ua", repeat=n)] for n in range(most_inserts + 1)]
    choices = [[c for n in inserted for c in n]]
    for turn in turns:
        edits = [(3, "D", "")]
        if turn.fault not in ("blank", "duplicate"):
            cut = int(turn.fault == "truncated")
            edits += [(cut, "K", turn.role[:1] or "?"), (2 + cut, "R", "u"), (2 + cut, "R", "a")]
        choices += [edits, choices[0]]
    found = (tuple(map("".join, zip(*((a, r) for _, a, r in way), strict=True))) + (sum(c for c, _, _ in way),) for way in product(*choices))
    return min((cost, audit) for audit, roles, cost in found if SOUND.fullmatch(roles))


@pytest.mark.parametrize("seed", range(60))
def test_cheapest_and_first_audit(seed):
    pick = random.Random(seed)
    turns = [
        cr.Turn(pick.choice(["system", "user", "assistant", "user", "assistant", " "]), "x", pick.choice([None, None, "truncated", "blank", "duplicate"]))
        for _ in range(pick.randint(0, 3))
    ]
    assert cr.lightest_repair(turns) == plain_repair(turns)


def test_windows_change_nothing(monkeypatch):
    pick = random.Random(5)
    turns = [cr.Turn(pick.choice(["system", "user", "assistant"]), "x", pick.choice([None, "truncated", "blank"])) for _ in range(60)]
    whole = cr.lightest_repair(turns)
    for size in (1, 2, 3, 7, 59, 60):
        monkeypatch.setattr(cr, "WINDOW_TURNS", size)
        assert cr.lightest_repair(turns) == whole


def test_faults():
    found = cr.judged(["user", "user", "user", None], ["Hi.", "Hi.", " \t", "cut off"])
    assert [t.fault for t in found] == [None, "duplicate", "blank", "truncated"]


def test_conversations(spark):
    long_text = "word " * 100_000 + "end."
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 5, "user", "One."), (2, 7, "user", "Two."), (2, None, "assistant", "Three."),
        (3, 0, "user", None), (3, 0, None, "x."),
        (4, 0, "user", long_text), (4, 0, "user", long_text), (4, 1, "assistant", "Yes"),
        (None, 0, "user", "Alone."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumnRenamed("turn", "cost")
    found = {r.conv_id: r for r in cr.repair(turns, turn="cost").collect()}
    assert {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (1, 0, 0, 0, 1, 4, "IKKR"),
        3: (0, 1, 0, 0, 1, 6, "DD"),
        4: (0, 0, 1, 1, 1, 4, "KDK"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    assert [tuple(t) for t in found[None].repaired] == [("user", "Alone."), ("assistant", "")]
    assert cr.repair(turns.limit(0), turn="cost").collect() == []
