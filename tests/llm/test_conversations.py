"""Conversation repair against a search through all edits."""

from __future__ import annotations

import random

import pytest

from vitrine.llm import conversations
from vitrine.llm.conversations import COSTS, CUT_OFF, Repair, number_turns, plan_repairs, repair

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def _cheapest(turns):
    """(cost, edits) of the best repair, by trying all edits with up to two insertions in a place."""
    open_ = {("", 0, "")}
    for role, fault in [*turns, (None, None)]:
        for _ in range(2):
            open_ |= {(r, cost + COSTS["I"], edits + "I") for last, cost, edits in open_ for r in FOLLOWS[last] if r != "s"}
        if role is None:
            break
        extra = CUT_OFF * (fault == "truncated")
        tried = {(last, cost + COSTS["D"], edits + "D") for last, cost, edits in open_}
        if fault not in ("blank", "duplicate"):
            for last, cost, edits in open_:
                for new in FOLLOWS[last]:
                    if new == role:
                        tried.add((new, cost + extra, edits + "K"))
                    elif new != "s":
                        tried.add((new, cost + extra + COSTS["R"], edits + "R"))
        # Two insertions and a deletion lead from any path to any other.
        bound = min(cost for _, cost, _ in tried) + 12
        open_ = {path for path in tried if path[1] <= bound}
    return min((cost, edits) for last, cost, edits in open_ if last in ("", "a"))


@pytest.mark.parametrize("block", [1, 3, 64])
def test_every_edit_tried(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    draw = random.Random(block)
    for _ in range(400):
        turns = [(draw.choice("suaua "), draw.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(draw.randint(0, 6))]
        plan = Repair()
        for turn in turns:
            plan.add(*turn)
        edits = [*plan.edits()]
        cost = sum(COSTS[e] for _, e, _ in edits) + CUT_OFF * sum(turns[at - 1][1] == "truncated" for at, e, _ in edits if at and e != "D")
        assert (cost, "".join(e for _, e, _ in edits)) == _cheapest(turns)
        roles = "".join((new or turns[at - 1][0])[0] for at, e, new in edits if e != "D")
        assert not roles or all(b in FOLLOWS[a] for a, b in zip(["", *roles], roles, strict=False)) and roles[-1] == "a"


def test_repaired_rows(spark):
    # A made-up chat: two users in a row, the answer missing, one turn repeated.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "user", "Why not?"), (1, 3, "user", "Why?"), (1, 4, "user", "Well?")]
    turns = number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [r["edit"] for r in plan_repairs(turns).orderBy("place").collect()] == ["K", "D", "K", "D", "R"]
    kept = repair(turns).where("edit != 'D'").orderBy("place").collect()
    assert [(r["role"], r["text"]) for r in kept] == [("system", "Be brief."), ("user", "Why not?"), ("assistant", "Well?")]
