"""Repair of the structure of conversations.

A well-formed conversation has an optional system turn and then user and assistant turns in
alternation, ending with the assistant. The cheapest edits that make it so are found by a
Viterbi search over four states while the turns stream by. The surviving paths form a tree of
back pointers with reference counts; what all of them share is final and leaves at once.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

# States: nothing written yet, or the last turn written is a system, user or assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_NOTHING: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_INITIALS = {(_NOTHING, "s"): _SYSTEM, (_NOTHING, "u"): _USER, (_SYSTEM, "u"): _USER,
             (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}

_BLANKS = " \t\n\x0b\f\r"
_BATCH_ROWS = 4096


class Move(NamedTuple):
    """How one survivor goes on from an earlier one: the letters of its edits, its new state."""

    origin: int
    edits: str
    state: int


@functools.lru_cache(maxsize=1 << 16)
def advance(survivors: tuple[tuple[int, int], ...], initial: str | None,
            fault: str | None) -> tuple[int, tuple, tuple[Move, ...]]:
    """(cost of the best path, survivors, moves) after one more turn, or after the end (``initial`` None).

    ``survivors`` are (state, cost above the best), ordered by their edits as text, ASCII-least
    first. No path's edits begin with all of another's, as both end with an edit of the same turn.
    The order therefore compares whole undecided suffixes, and decides later ties at once.
    """
    found = {}
    for origin, (state, cost) in enumerate(survivors):
        # Two inserted turns lead through every state; a third would only come back.
        for edits in ("", INSERT, INSERT * 2):
            if edits:
                state, cost = _NEXT[state], cost + COSTS[INSERT]
            if initial is None:
                ways = [("", state, 0)] if state in (_NOTHING, _ASSISTANT) else []
            else:
                ways = [(DELETE, state, COSTS[DELETE])]
                if fault not in ("blank", "duplicate"):
                    extra = TRUNCATED_COST if fault == "truncated" else 0
                    ways.append((REROLE, _NEXT[state], COSTS[REROLE] + extra))
                    if (state, initial) in _INITIALS:
                        ways.append((KEEP, _INITIALS[state, initial], COSTS[KEEP] + extra))
            for edit, reached, more in ways:
                way = (cost + more, origin, edits + edit)
                found[reached] = min(found.get(reached, way), way)
    if initial is None:
        found = dict([min(found.items(), key=lambda x: x[1])])
    best = min(cost for cost, _, _ in found.values())
    # A path that another one can always undercut, by inserting turns or deleting a system turn, is lost.
    bound = min((found[s][0] + more for s, more in ((_ASSISTANT, 5), (_USER, 10)) if s in found), default=best)
    kept = sorted((origin, edits, state, cost - best) for state, (cost, origin, edits) in found.items()
                  if cost <= bound)
    return best, tuple((s, c) for _, _, s, c in kept), tuple(Move(o, e, s) for o, e, s, _ in kept)


class Branch:
    """Edits between two forks of the tree; ``users`` counts the paths and branches that end on it."""

    __slots__ = ("parent", "edits", "users")

    def __init__(self, parent: Branch | None = None):
        self.parent, self.edits, self.users = parent, [], 1
        if parent:
            parent.users += 1

    def release(self) -> None:
        self.users -= 1
        if not self.users and self.parent:
            self.parent.release()


class Search:
    """Viterbi search over the turns of one conversation.

    ``add`` takes a turn and returns the edits that became final, as (edit, role, text) in order.
    A turn is held back only while surviving paths treat it, or one before it, differently.
    """

    def __init__(self):
        self.cost = 0
        self.survivors = ((_NOTHING, 0),)
        self.paths = [Branch()]

    def add(self, role: str, text: str, fault: str | None) -> list[tuple[str, str, str]]:
        initial = role[:1] if role[:1] in "sua" else ""
        return self._advance(initial, fault, role, text)

    def end(self) -> list[tuple[str, str, str]]:
        return self._advance(None, None, "", "")

    def _advance(self, initial, fault, role, text):
        states = [state for state, _ in self.survivors]
        best, self.survivors, moves = advance(self.survivors, initial, fault)
        self.cost += best
        heirs = [0] * len(states)
        for move in moves:
            heirs[move.origin] += 1
        paths = []
        for move in moves:
            path, state = self.paths[move.origin], states[move.origin]
            if heirs[move.origin] > 1:
                path = Branch(path)
            for edit in move.edits:
                if edit in (INSERT, REROLE):
                    state = _NEXT[state]
                    path.edits.append((edit, _ROLES[state], "" if edit == INSERT else text))
                else:
                    path.edits.append((edit, role, text))
            paths.append(path)
        for path, n in zip(self.paths, heirs):
            if n != 1:
                path.release()
        self.paths = paths
        for path in paths:
            root = self._join(path)
        final, root.edits = root.edits, []
        return final

    @staticmethod
    def _join(node: Branch) -> Branch:
        """Merge branches that no longer fork on the way to the root, and return the root."""
        while node.parent:
            parent = node.parent
            if parent.users > 1:
                node = parent
                continue
            parent.edits.extend(node.edits)
            node.edits, node.parent = parent.edits, parent.parent
        return node


class Repair:
    """Final edits of one conversation, as they become known, and counts over its turns."""

    def __init__(self, turns: Iterator[tuple]):
        self.turns = turns
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.gaps = self.illegal = self.cost = 0

    def __iter__(self) -> Iterator[tuple[str, str, str]]:
        search, first, last, numbers, before = Search(), None, None, 0, None
        for _, turn, role, text, fault in self.turns:
            if role is None:
                continue
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
            if fault:
                self.faults[fault] += 1
            self.illegal += before is not None and (before, role[:1]) not in _LEGAL
            before = role[:1]
            yield from search.add(role, text, fault)
        yield from search.end()
        self.cost = search.cost
        self.gaps = last - first + 1 - numbers if numbers else 0


def _in_order(turns: DataFrame) -> DataFrame:
    """Every conversation in one partition, its turns in order and with their first fault."""
    whole = F.rtrim("text", F.lit(_BLANKS))
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    nameless = F.col("turn").isNull() & F.col("role").isNull() & F.col("text").isNull()
    turn = turns.select("conv_id", "turn", *(F.when(~nameless, F.coalesce(c, F.lit(" "))).alias(c)
                                             for c in ("role", "text")))
    return (turn.repartition("conv_id")
            .withColumn("seen", F.row_number().over(seen))
            .withColumn("fault", F.when(whole == "", "blank").when(F.col("seen") > 1, "duplicate")
                        .when(~F.right(whole, F.lit(1)).isin(".", "!", "?"), "truncated"))
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "seen")
            .select("conv_id", "turn", "role", "text", "fault"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Repair]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conv_id, turns in itertools.groupby(rows, key=lambda row: row[0]):
        yield conv_id, Repair(turns)


def _in_batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    while part := list(itertools.islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)


def repair_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text): the edits of every conversation in order, with what they leave.

    ``turns`` has conv_id, turn, role and text. The edits are K (keep the turn), R (give it the role
    user or assistant), D (delete it) and I (insert an empty turn); without the rows of D the result
    is the repaired conversation. Of the cheapest edits the ASCII-least are taken. Blank turns, and turns
    whose role and text came before, are always deleted. Turns that don't end with a full stop,
    exclamation or question mark cost extra unless deleted.

    Turns are ordered by number, those without one first, and equal numbers by role and text. A null role or
    text counts as one space. A row with only a conv_id stands for a conversation without turns. Rows
    without a conv_id form one conversation. Other columns are ignored.

    A conversation is read in order by one task, which holds back only turns whose edit is undecided.
    """
    names, types = ["conv_id", "place", "edit", "role", "text"], [pa.int64()] * 2 + [pa.string()] * 3

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches(((conv_id, place, *edit) for conv_id, repair in _conversations(batches)
                                for place, edit in enumerate(repair)), names, types)

    return _in_order(turns).mapInArrow(run, "conv_id long, place long, edit string, role string, text string")


def repair_summary(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its edits, and a digest of the result.

    ``gaps`` counts missing turn numbers between the smallest and the largest, ``blank``, ``duplicate`` and
    ``truncated`` the turns by their first fault, ``illegal`` the neighbours whose roles don't
    follow each other. ``repaired_sha256`` covers the lines role:text of the repaired conversation.
    Turns are read as by :func:`repair_turns`.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types = [pa.int64()] * 7 + [pa.string()] * 2

    def summary(conv_id: int | None, repair: Repair) -> tuple:
        audit, digest, border = [], hashlib.sha256(), ""
        for edit, role, text in repair:
            audit.append(edit)
            if edit != DELETE:
                digest.update(f"{border}{role}:{text}".encode())
                border = "\n"
        return (conv_id, repair.gaps, *repair.faults.values(), repair.illegal, repair.cost, "".join(audit),
                digest.hexdigest())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches((summary(*conversation) for conversation in _conversations(batches)), names, types)

    return _in_order(turns).mapInArrow(
        run, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
             "audit string, repaired_sha256 string")
