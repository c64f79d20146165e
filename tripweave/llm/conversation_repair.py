"""Cheapest repair of broken conversations: an optional system turn, then user and assistant in turn.

Four edits repair a conversation: keep a turn, give it another role, delete it, insert an empty one.
A repair is found as a lightest derivation (Knuth, 1977).  An item says that the turns from some
point on are repaired, given what was said before; an edit derives it from an item further on.
An agenda finalises items in the order of cost, turns covered and edits.  Every edit leads to a
later place in this order, so the first derivation of an item to be taken is its best, and the
search ends when the whole conversation's item is taken.

Repairs need a few bytes for each turn, never its text.  Texts are read once more to write the
repaired conversations: the edits travel ahead of the turns, which stream past them.
"""

from __future__ import annotations

from functools import total_ordering
from heapq import heappop, heappush
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tripweave.llm.frames import ASCII_SPACES, arrow_batches, arrow_rows
from tripweave.session import cut_lineage

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
#: What was said before -> role initials that may follow, and what was said then.
FOLLOWS = [{"s": AFTER_SYSTEM, "u": AFTER_USER}, {"u": AFTER_USER}, {"a": AFTER_ASSISTANT}, {"u": AFTER_USER}]
COMPLETE = (OPENING, AFTER_ASSISTANT)
LEGAL_PAIRS = {"su", "ua", "au"}

_PLANS = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])
_TURNS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])


@total_ordering
class _Derivation:
    """One way to derive an item: its cost, how many turns it covers, and its first edit before the rest."""

    __slots__ = ("cost", "covered", "said", "edit", "rest")

    def __init__(self, cost: int, covered: int, said: int, edit: str, rest: _Derivation | None):
        self.cost, self.covered, self.said, self.edit, self.rest = cost, covered, said, edit, rest

    def __lt__(self, other: _Derivation) -> bool:
        if (self.cost, self.covered) != (other.cost, other.covered):
            return (self.cost, self.covered) < (other.cost, other.covered)
        a, b = self, other
        while a is not b and a is not None and b is not None:
            if a.edit != b.edit:
                return a.edit < b.edit
            a, b = a.rest, b.rest
        return a is None and b is not None

    def __eq__(self, other: object) -> bool:
        return self is other

    def audit(self) -> str:
        edits, at = [], self
        while at is not None:
            edits.append(at.edit)
            at = at.rest
        return "".join(edits)


def cheapest_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits of the best repair of turns given as (role initial, fault).

    Blank and duplicate turns must go; a truncated one that stays costs one more.  Of equally cheap
    repairs, the one whose edits come first in the alphabet counts.
    """
    agenda = [_Derivation(0, 0, said, "", None) for said in COMPLETE]
    done = set()
    while True:
        best = heappop(agenda)
        if (best.covered, best.said) in done:
            continue
        if best.covered == len(turns) and best.said == OPENING:
            return best.cost, best.audit()
        done.add((best.covered, best.said))
        rest = best if best.edit else None
        for said, follows in enumerate(FOLLOWS):
            spoken = {initial for initial, then in follows.items() if then == best.said}
            if spoken & {"u", "a"}:
                heappush(agenda, _Derivation(best.cost + COST[INSERT], best.covered, said, INSERT, rest))
            if best.covered == len(turns):
                continue
            initial, fault = turns[-1 - best.covered]
            if said == best.said:
                heappush(agenda, _Derivation(best.cost + COST[DELETE], best.covered + 1, said, DELETE, rest))
            if fault in ("blank", "duplicate"):
                continue
            stays = best.cost + TRUNCATED_COST * (fault == "truncated")
            if initial in spoken:
                heappush(agenda, _Derivation(stays + COST[KEEP], best.covered + 1, said, KEEP, rest))
            if spoken & {"u", "a"}:
                heappush(agenda, _Derivation(stays + COST[REROLE], best.covered + 1, said, REROLE, rest))


def _plan(conv_id: int, rows) -> tuple:
    """Faults and best repair of one conversation from its (turn, role, digest, blank, cut off) in order."""
    seen, turns, numbers = set(), [], []
    illegal = distinct = 0
    for _, turn, role, digest, blank, cut_off in rows:
        fault = "blank" if blank else "duplicate" if digest in seen else "truncated" if cut_off else ""
        seen.add(digest)
        if turn is not None and (not numbers or numbers[-1] != turn):
            numbers = [numbers[0] if numbers else turn, turn]
            distinct += 1
        illegal += bool(turns) and turns[-1][0] + role[:1] not in LEGAL_PAIRS
        turns.append((role[:1], fault))
    counts = (sum(fault == name for _, fault in turns) for name in ("blank", "duplicate", "truncated"))
    gaps = numbers[-1] - numbers[0] + 1 - distinct if numbers else 0
    return conv_id, gaps, *counts, illegal, *cheapest_repair(turns)


def _in_order(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.md5(
        F.concat(F.octet_length(role), F.lit(":"), role, text)).alias("digest"))


def repair_plans(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    Turns are ordered by ``turn``, null first, then by role and digest.  The first fault of a turn
    counts: ``blank`` (no visible character), ``duplicate`` (role and text seen before) or
    ``truncated`` (ends without a full stop, question or exclamation mark).  ``gaps`` counts missing
    turn numbers, ``illegal`` neighbours whose roles may not follow each other; ``cost`` and
    ``audit`` (initials of Keep, Rerole, Delete, Insert) describe the repair.  Null roles and texts
    count as empty.  An empty table gives an empty result.
    """
    seen = F.rtrim("text", F.lit(ASCII_SPACES))
    slim = _in_order(turns).select("conv_id", "turn", "role", "digest", (seen == "").alias("blank"),
                                   (~F.right(seen, F.lit(1)).isin(*".!?")).alias("cut_off"))

    def plans(batches):
        for conv_id, rows in groupby(arrow_rows(batches), itemgetter(0)):
            yield _plan(conv_id, rows)

    ordered = slim.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")
    return ordered.mapInArrow(lambda batches: arrow_batches(plans(batches), _PLANS), ", ".join(
        f"{f.name} {'string' if f.name == 'audit' else 'long'}" for f in _PLANS))


def _edited(audit: str, rows):
    """(role, text) of the repaired conversation; ``rows`` are the (role, text) before."""
    said = OPENING
    rows = iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = "assistant" if said == AFTER_USER else "user"
        said = FOLLOWS[said][role[:1]]
        yield role, text


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) of the repaired conversations; ``plans`` come from :func:`repair_plans`.

    The rows of a conversation lie together, in order.
    """
    rows = _in_order(turns).withColumn("is_turn", F.lit(True)).unionByName(
        plans.select("conv_id", F.col("audit").alias("text"), F.lit(False).alias("is_turn")), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "digest")

    def repaired(batches):
        for conv_id, group in groupby(arrow_rows(batches), itemgetter(0)):
            audit = next(group)[2]
            for position, (role, text) in enumerate(_edited(audit, (row[1:] for row in group))):
                yield conv_id, position, role, text

    return ordered.select("conv_id", "role", "text").mapInArrow(
        lambda batches: arrow_batches(repaired(batches), _TURNS), "conv_id long, position long, role string, text string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The plans and the repaired turns of ``turns``; plans are stored once and serve both."""
    plans = cut_lineage(repair_plans(turns))
    return plans, repaired_turns(turns, plans)
