"""Repair conversations whose turns do not alternate, with an audit of every edit.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. A conversation is aligned to a target of each feasible length, as in the
Wagner-Fischer edit distance. All targets end alike, so one table of costs, filled from the
last turn, holds the distances to all of them. A quick repair gives a first cost; cells
that can't beat it are left out (Ukkonen's band). Of all cheapest repairs, the one whose
audit comes first in ASCII order is taken.

An audit has one letter per edit, in order: K keeps a turn, R gives it the role user or
assistant, D deletes it, I inserts an empty turn.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT = 1, 2, 5
#: Cost of leaving a truncated turn in, besides that of keeping or changing its role.
LEAVE_TRUNCATED = 5
_NEVER = 1 << 29
_SPACE = " \t\n\x0b\x0c\r"


def quick_cost(turns: str) -> int:
    """What it costs to keep every sound turn that continues the pairs and delete the rest."""
    kept, cost = 0, 0
    for turn in turns:
        if turn == "ua"[kept % 2]:
            kept += 1
        else:
            cost += DELETE
    return cost + DELETE * (kept % 2)


class Alignment:
    """Costs of aligning the turns from each place on to the last symbols of user-assistant pairs.

    Row ``i`` belongs to the turns from ``i`` on; its cell ``w`` to a target that still has
    ``len(turns) - i + shift + w`` symbols. Only every ``step``-th row is kept, others are
    filled again when the repair is traced."""

    def __init__(self, turns: str):
        self.turns, most = turns, quick_cost(turns)
        self.shift = -(most // DELETE)
        self.places = np.arange(most // DELETE + most // INSERT + 1)
        self.step = isqrt(len(turns)) + 1
        left = self.left(len(turns))
        row = np.where(left >= 0, INSERT * left, _NEVER)
        self.kept = {len(turns): row}
        #: Cheapest repair from each place on if a system turn is still to come.
        self.system = [_NEVER] * (len(turns) + 1)
        for i in range(len(turns) - 1, -1, -1):
            self.system[i] = min(_NEVER, DELETE + self.system[i + 1])
            if turns[i] in "sS":
                starts = row[self.pairs(i + 1)]
                self.system[i] = min(self.system[i], self.stay(i) + int(starts.min(initial=_NEVER)))
            row = self.row_before(i, row)
            if i % self.step == 0:
                self.kept[i] = row
        self.block: dict[int, np.ndarray] = {}

    def left(self, i: int) -> np.ndarray:
        """Symbols that the target of each cell of row ``i`` still has."""
        return len(self.turns) - i + self.shift + self.places

    def pairs(self, i: int) -> np.ndarray:
        """Cells of row ``i`` whose target is one or more whole pairs."""
        left = self.left(i)
        return (left >= 2) & (left % 2 == 0)

    def stay(self, i: int) -> int:
        return LEAVE_TRUNCATED if self.turns[i].isupper() else 0

    def keeps(self, i: int) -> np.ndarray:
        """Cells of row ``i`` whose next symbol is the role of turn ``i``."""
        role = self.turns[i].lower()
        left = self.left(i)
        return (left > 0) & (left % 2 == (role == "a")) if role in "ua" else np.zeros(len(left), bool)

    def row_before(self, i: int, row: np.ndarray) -> np.ndarray:
        """Row ``i``, given the row after it."""
        cost = np.append(row[1:], _NEVER) + DELETE
        if self.turns[i] != "d":
            stay = row + self.stay(i) + np.where(self.keeps(i), 0, REROLE)
            cost = np.minimum(cost, np.where(self.left(i) > 0, stay, _NEVER))
        cost = np.where(self.left(i) >= 0, cost, _NEVER)
        rising = INSERT * self.places
        return np.minimum(np.minimum.accumulate(cost - rising) + rising, _NEVER)

    def row(self, i: int) -> np.ndarray:
        if i in self.kept:
            return self.kept[i]
        if i not in self.block:
            end = min(i - i % self.step + self.step, len(self.turns))
            self.block = {end: self.kept[end]}
            for k in range(end - 1, i - 1, -1):
                self.block[k] = self.row_before(k, self.block[k + 1])
        return self.block[i]

    def repair(self) -> tuple[int, str]:
        """The least cost over all feasible lengths, and the first audit that has it.

        All cheapest alignments are traced at once; each letter leaves those that go on with it."""
        row = self.row(0)
        whole = (self.left(0) >= 0) & (self.left(0) % 2 == 0)
        cost = left = min(int(row[whole].min(initial=_NEVER)), self.system[0])
        at, system, i, audit = whole & (row == left), self.system[0] == left, 0, []
        while i < len(self.turns) or not at[self.left(i) == 0].any():
            if i < len(self.turns):
                after = self.row(i + 1)
                deleted = np.append(False, at[:-1]) & (after == left - DELETE)
                waits = system and self.system[i + 1] == left - DELETE
                if waits or deleted.any():
                    audit.append("D")
                    at, system, left, i = deleted, waits, left - DELETE, i + 1
                    continue
            inserted = np.append(at[1:], False) & (self.row(i) == left - INSERT)
            if inserted.any():
                audit.append("I")
                at, system, left = inserted, False, left - INSERT
                continue
            left -= self.stay(i)
            kept = at & self.keeps(i) & (after == left)
            if system and self.turns[i] in "sS":
                kept |= self.pairs(i + 1) & (after == left)
            if kept.any():
                audit.append("K")
                at = kept
            else:
                audit.append("R")
                left -= REROLE
                at = at & (self.left(i) > 0) & (after == left)
            system, i = False, i + 1
        return cost, "".join(audit)


@lru_cache(maxsize=1 << 16)
def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair.

    ``turns`` has a letter per turn: d for one that must go, else the role's initial (s, u, a,
    or x for others), upper case if the turn is truncated."""
    return Alignment(turns).repair()


def apply_audit(audit: str, turns: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The repaired (role, text) turns."""
    left = len(audit) - audit.count("D")
    source, out = iter(turns), []
    for edit in audit:
        turn = next(source) if edit != "I" else ("", "")
        if edit != "D":
            out.append(turn if edit == "K" else (("user", "assistant")[left % 2], turn[1]))
            left -= 1
    return out


def examine(turns: list[tuple[str, str]]) -> tuple[str, dict[str, int]]:
    """A conversation's turns as ``cheapest_repair`` takes them, and its faults by kind.

    Only a turn's first fault counts: blank, a repeat of an earlier turn, or truncated (not
    ending in a full stop, exclamation or question mark)."""
    seen, letters, faults = set(), [], dict(blank=0, duplicate=0, truncated=0, illegal=0)
    for role, text in turns:
        end = text.rstrip(_SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        letters.append("d" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
        if fault:
            faults[fault] += 1
    faults["illegal"] = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return "".join(letters), faults


COUNTS = ("n_turns", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_TURN = pa.struct([("role", pa.string()), ("text", pa.string())])


def _report(conversations: Iterable[tuple]) -> pa.RecordBatch:
    ids, counts, audits, repaired = zip(*conversations)
    columns = [pa.array(ids), *(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(audits, pa.string())]
    offsets = np.append(0, np.cumsum([len(r) for r in repaired])).astype(np.int32)
    roles, texts = ([turn[k] for turn in chain.from_iterable(repaired)] for k in (0, 1))
    turns = pa.StructArray.from_arrays([pa.array(roles, pa.string()), pa.array(texts, pa.string())], fields=list(_TURN))
    return pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(offsets), turns)], ["conv_id", *COUNTS, "audit", "turns"])


#: A batch of reports ends after this many characters or conversations.
REPORT_CHARS, REPORT_ROWS = 8 << 20, 10_000


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
    ready, size = [], 0
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        numbers, turns = set(), []
        for _, number, role, text in group:
            numbers.add(number)
            turns.append((role, text))
        numbers.discard(None)
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        letters, faults = examine(turns)
        cost, audit = cheapest_repair(letters)
        ready.append((conv_id, (len(turns), gaps, *faults.values(), cost), audit, apply_audit(audit, turns)))
        size += sum(len(text) for _, text in turns)
        if size > REPORT_CHARS or len(ready) >= REPORT_ROWS:
            yield _report(ready)
            ready, size = [], 0
    if ready:
        yield _report(ready)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Audit and repair every conversation of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are taken in the order of ``turn`` (null first), equal numbers by role and text.
    Null roles and texts are empty; rows without a ``conv_id`` belong to no conversation and
    are left out, as are other columns. Repeated rows are turns of their own. Returns per
    conversation its faults, ``gaps`` in the turn numbers, ``cost`` and ``audit`` of the
    repair, and the repaired ``turns``. A task holds one conversation at a time."""
    text_of = lambda name: F.coalesce(turns[name].cast("string"), F.lit("")).alias(name)
    rows = turns.where(turns["conv_id"].isNotNull()).select(turns["conv_id"], turns["turn"].cast("long").alias("turn"), text_of("role"), text_of("text"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, audit string, turns array<struct<role: string, text: string>>"
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repair, schema)
