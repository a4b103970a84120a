"""Repair the structure of conversations at the least cost.

A sound conversation starts with at most one system turn, then user and assistant
turns alternate and the last is the assistant's. Every turn is kept, given another
role or deleted, and turns without text may be inserted, so that the result is sound.

Each choice has one whole number as its weight. Its high digits are the cost. Its low
digits spell the edits chosen, two places for each turn, with zero where nothing is
written. The least number is therefore the cheapest repair and, among equals, the one
whose edits come first in the alphabet; finding it is a shortest path through the
states that a conversation can be in. Numbers stay short because the edits of
every :data:`BLOCK` turns give way to their rank among the few paths that are left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Edits and their costs. A cut-off turn that stays costs more.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
CUT_OFF = 5
#: Turns whose edits are spelled out in the weights at one time.
BLOCK = 64
#: Rows handed on together.
ROWS = 10_000

#: White space as this module reads it: space, and tab to carriage return.
SPACES = r"\x20\x09-\x0D"
_DIGIT = {edit: digit for digit, edit in enumerate(sorted(COSTS), 1)}  # in alphabetical order
_EDIT = ["", *sorted(COSTS)]
_PLACE, _SLOT, _RANK = 3, 6, 2
#: Conversations so far: nothing, a system turn, last a user's turn, last an assistant's.
_AFTER = {"s": 1, "u": 2, "a": 3}
#: The role that must come next, and the turns missing at the end.
_NEXT = ["u", "u", "a", "u"]
_MISSING = [0, 2, 1, 0]
_ROLES = {"u": "user", "a": "assistant"}


def number_turns(conversations: DataFrame) -> DataFrame:
    """The turns (``conv_id``, ``turn``, ``role``, ``text``) in order, with what is wrong with each.

    Adds ``at`` (from 1), ``fault`` (``blank``: no visible character; ``duplicate``: an
    earlier turn has this role and text; ``truncated``: the last visible character
    does not end a sentence; else null; the first that applies) and ``illegal`` (the
    role may not follow the one before). Turns go by number, those without one first,
    then by role and text. A null role or text counts as a space.
    """
    turns = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    steps = F.concat(F.lag(F.substring("role", 1, 1)).over(order), F.substring("role", 1, 1))
    turns = turns.withColumns({"at": F.row_number().over(order), "illegal": F.coalesce(~steps.isin("su", "ua", "au"), F.lit(False))})
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("at")) > 1
    return turns.withColumn(
        "fault",
        F.when(~F.col("text").rlike(f"[^{SPACES}]"), "blank")
        .when(seen, "duplicate")
        .when(~F.col("text").rlike(f"[.!?][{SPACES}]*\\z"), "truncated"),
    )


def _choices(state: int, role: str, fault: str | None) -> Iterator[tuple[int, int, int]]:
    """The ways to treat one turn: (state after it, cost, its two digits)."""
    yield state, COSTS["D"], _DIGIT["D"]
    if fault in ("blank", "duplicate"):
        return
    extra = CUT_OFF if fault == "truncated" else 0
    if role == "s" and state == 0:
        yield _AFTER["s"], extra, _DIGIT["K"]
    for after in _ROLES:
        edit = "K" if role == after else "R"
        missing = _NEXT[state] != after  # then a turn of the other role is put before it
        digits = missing * _DIGIT["I"] << _PLACE | _DIGIT[edit]
        yield _AFTER[after], extra + COSTS[edit] + missing * COSTS["I"], digits


class Repair:
    """The cheapest repair of one conversation, found turn by turn.

    Remembers a few bytes for each turn.
    """

    def __init__(self) -> None:
        self._roles: list[str] = []
        self._blocks: list[dict[int, tuple[int, int]]] = []
        self._paths, self._ranked, self._width = {0: 0}, [0], 0

    def add(self, role: str, fault: str | None) -> None:
        """Take the next turn: the first letter of its role, and its fault."""
        if self._width == BLOCK * _SLOT:
            self._close()
        # Cost | rank of the path into this block | edits since: make room below for this turn's.
        low, least = self._width + _RANK, {}
        for state, path in self._paths.items():
            for after, cost, digits in _choices(state, role, fault):
                weight = path + (cost << low) << _SLOT | digits
                if after not in least or weight < least[after]:
                    least[after] = weight
        self._paths, self._width = least, self._width + _SLOT
        self._roles.append(role)

    def _close(self) -> None:
        """Put the block's edits aside, and keep the cost and the rank of each path."""
        low = self._width + _RANK
        spelled = {state: path & (1 << low) - 1 for state, path in self._paths.items()}
        self._blocks.append({s: (self._ranked[p >> self._width], p & (1 << self._width) - 1) for s, p in spelled.items()})
        self._ranked = sorted(spelled, key=spelled.get)
        self._paths = {s: self._paths[s] >> low << _RANK | rank for rank, s in enumerate(self._ranked)}
        self._width = 0

    def edits(self) -> Iterator[tuple[int | None, str, str | None]]:
        """(number of the turn or null, edit, new role or null) in order, once all turns are in."""
        self._close()
        last = state = min(self._paths, key=lambda s: self._paths[s] + (_MISSING[s] * COSTS["I"] << _RANK))
        blocks = []
        for block in reversed(self._blocks):
            state, spelled = block[state]
            blocks.append(spelled)
        state = 0
        for at, role in enumerate(self._roles):
            block = len(blocks) - 1 - at // BLOCK
            turns = min(BLOCK, len(self._roles) - at // BLOCK * BLOCK)
            slot = blocks[block] >> _SLOT * (turns - 1 - at % BLOCK) & (1 << _SLOT) - 1
            if slot >> _PLACE:
                yield None, "I", _ROLES[_NEXT[state]]
                state = _AFTER[_NEXT[state]]
            edit = _EDIT[slot & (1 << _PLACE) - 1]
            yield at + 1, edit, _ROLES[_NEXT[state]] if edit == "R" else None
            if edit != "D":
                state = _AFTER[role if edit == "K" else _NEXT[state]]
        for role in ["user", "assistant"][2 - _MISSING[last] :]:
            yield None, "I", role


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Rows sorted by their first column, grouped by it without holding a group."""
    return groupby((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)), itemgetter(0))


def _streamed(rows: DataFrame, order: str, work: Callable[[object, Iterator[tuple]], Iterator[tuple]], result: str) -> DataFrame:
    """Apply ``work`` to the rows of each conversation in order, as they stream by."""
    names = [field.split()[0] for field in result.split(", ")]

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = (row for key, own in _runs(batches) for row in work(key, own))
        while part := [*islice(made, ROWS)]:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part, strict=True)], names)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", order).mapInArrow(stream, result)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest edits of numbered turns: (``conv_id``, ``place``, ``at``, ``edit``, ``new_role``).

    ``place`` numbers the edits of a conversation, and ``at`` names the turn that one
    treats (null for an inserted turn).
    """

    def plan(key: object, rows: Iterator[tuple]) -> Iterator[tuple]:
        repair = Repair()
        for _, _, role, fault in rows:
            repair.add(role, fault or None)
        for place, (at, edit, role) in enumerate(repair.edits()):
            yield key, place, at or 0, edit, role or ""

    kind = turns.schema["conv_id"].dataType.simpleString()
    planned = _streamed(
        turns.select("conv_id", "at", F.substring("role", 1, 1), F.coalesce("fault", F.lit(""))),
        "at", plan, f"conv_id {kind}, place long, at long, edit string, new_role string",
    )
    return planned.withColumns({c: F.nullif(c, F.lit(none)) for c, none in (("at", 0), ("new_role", ""))})


def repair(turns: DataFrame) -> DataFrame:
    """The turns of :func:`number_turns` with their edits: (``conv_id``, ``place``, ``edit``, ``role``, ``text``, ``fault``).

    The rows whose edit is not ``D`` are the repaired conversations, in order of ``place``.
    """
    own = turns.select(F.col("conv_id").alias("_id"), F.col("at").alias("_at"), "role", "text", "fault")
    edits = plan_repairs(turns)
    return edits.join(own, edits["conv_id"].eqNullSafe(own["_id"]) & (edits["at"] == own["_at"]), "left").select(
        "conv_id", "place", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "fault"
    )


def report_repairs(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: what is wrong with it, and its cheapest repair.

    Returns ``conv_id``, ``gaps`` (missing turn numbers), the turns that are ``blank``,
    ``duplicate`` and ``truncated``, ``illegal`` (changes of role), ``cost``, ``audit`` (the
    edits' initials) and ``repaired_sha256`` (of the repaired ``role:text`` lines).

    Null roles and texts count as a space, repeated rows as turns of their own. Turns
    without a number come first and leave no gap. Conversations without an ID are one.
    Other columns are ignored. An empty table gives no rows.
    """

    def sign(key: object, rows: Iterator[tuple]) -> Iterator[tuple]:
        digest, cost, audit, between = sha256(), 0, [], ""
        for _, _, edit, role, text, fault in rows:
            audit.append(edit)
            cost += COSTS[edit]
            if edit != "D":
                cost += CUT_OFF * (fault == "truncated")
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        yield key, cost, "".join(audit), digest.hexdigest()

    turns = number_turns(conversations)
    kind = turns.schema["conv_id"].dataType.simpleString()
    signed = _streamed(repair(turns), "place", sign, f"_id {kind}, cost long, audit string, repaired_sha256 string")

    def count(condition: str | Column, name: str) -> Column:
        return F.count_if(condition).alias(name)

    found = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(count(F.col("fault") == fault, fault) for fault in ("blank", "duplicate", "truncated")),
        count(F.col("illegal"), "illegal"),
    )
    return found.join(signed, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
