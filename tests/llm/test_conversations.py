"""Conversation trie and repair against brute force, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from tripweave.llm.conversation_repair import cheapest_repair, repair_conversations
from tripweave.llm.conversation_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, digest string"


def made_conversations(seed: int = 1) -> dict[int, list[tuple[str | None, str | None]]]:
    draw = random.Random(seed)
    made = {i: [(draw.choice(["user", "assistant"]), draw.choice(["yes", "no", "über"])) for _ in range(draw.randint(1, 4))]
            for i in range(120)}
    made |= {i: [("user", "yes"), ("assistant", "no")] for i in range(200, 260)}
    return made | {300: [(None, None)], 301: [("", "")], 302: [("user", "long")] * 60, 303: [("user", "long")] * 61}


def brute_trie(made: dict[int, list]) -> set[tuple]:
    paths = {c: tuple((r or "", t or "") for r, t in turns) for c, turns in made.items()}
    members: dict[tuple, list[int]] = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    out = set()
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in below) for n in below)
        ends = ",".join(str(c) for c in sorted(inside) if paths[c] == node)
        out.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
                 sum(len(n) == len(node) + 1 for n in below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shards", [None, 7, 40])
def test_trie_matches_brute_force(spark, shards):
    made = made_conversations()
    rows = [(c, None if i == 0 else i, r, t, "x") for c, turns in made.items() for i, (r, t) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    made |= {900: []}
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    found = conversation_trie(spark.createDataFrame(rows, TURNS), ids, shards=shards).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == brute_trie(made)


def test_trie_of_no_conversations_is_empty(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).collect() == []


def brute_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Best of all edit strings, by recursion over what is left and what was said."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(maxsize=None)
    def best(at: int, said: str, inserts: int) -> tuple[float, str]:
        options = [(0, "")] if at == len(turns) and said in ("", "a") else []
        if at < len(turns):
            initial, fault = turns[at]
            options.append((3, "D", at + 1, said, inserts))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if initial and initial in follows[said]:
                    options.append((extra, "K", at + 1, initial, inserts))
                options += [(2 + extra, "R", at + 1, r, inserts) for r in "ua" if r in follows[said]]
        if inserts:
            options += [(2, "I", at, r, inserts - 1) for r in "ua" if r in follows[said]]
        results = [(float("inf"), "~")]
        for cost, edit, *then in options:
            rest = best(*then) if then else (0, "")
            results.append((cost + rest[0], edit + rest[1]))
        return min(results)

    return best(0, "", len(turns) + 2)


def test_cheapest_repair_matches_brute_force():
    draw = random.Random(5)
    faults = ["", "", "", "blank", "duplicate", "truncated"]
    for _ in range(1_500):
        turns = [(draw.choice(["u", "a", "u", "a", "s", "t", ""]), draw.choice(faults)) for _ in range(draw.randint(0, 7))]
        assert cheapest_repair(turns) == brute_repair(turns), turns


def test_long_conversation_is_repaired():
    turns = [("u", ""), ("a", "")] * 20_000
    assert cheapest_repair(turns) == (0, "K" * 40_000)
    assert cheapest_repair(turns[1:]) == (2, "I" + "K" * 39_999)


def test_repaired_turns_and_counts(spark):
    rows = [(1, None, "system", "Be brief.", "x"), (1, 3, "user", "Why?", "x"), (1, 4, "user", "Why?", "x"),
            (1, 5, "user", "cut off", "x"), (1, 9, "user", " \n", "x"),
            (2, 1, "assistant", "Hello.", "x"), (3, 1, None, None, "x")]
    plans, repaired = repair_conversations(spark.createDataFrame(rows, TURNS))
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found[1] == (3, 1, 1, 1, 3, 9, "KKDRD")
    assert found[2] == (0, 0, 0, 0, 0, 2, "IK")
    assert found[3] == (0, 1, 0, 0, 0, 3, "D")
    turns = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.position)):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    assert turns == {1: [("system", "Be brief."), ("user", "Why?"), ("assistant", "cut off")],
                     2: [("user", ""), ("assistant", "Hello.")]}


def test_repair_of_no_conversations_is_empty(spark):
    plans, repaired = repair_conversations(spark.createDataFrame([], TURNS))
    assert plans.collect() == [] and repaired.collect() == []
