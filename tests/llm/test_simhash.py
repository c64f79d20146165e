"""SimHash fingerprints and groups against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import xxhash

from tripweave.llm.simhash_dedup import close_fingerprints, fingerprint, simhash_duplicates

DOCS = "doc_id long, text string, id string, print int"


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [words[i:i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def texts() -> dict[int, str | None]:
    draw = random.Random(4)
    words = [f"word{i}" for i in range(300)]
    base = [draw.choice(words) for _ in range(700)]
    made: dict[int, str | None] = {}
    for i in range(10, 60):
        edited = list(base)
        edited[draw.randrange(700)] = "changed"
        made[i] = " ".join(edited)
    made |= {i: " ".join(draw.choice(words) for _ in range(50)) for i in range(60, 90)}
    return made | {1: None, 2: "", 3: " \n", 4: "one", 5: "ONE", 6: "two words", 90: made[70].replace(" ", "\n"),
                   91: "é É " * 40, 92: "x y z " * 30_000}


def test_groups_match_brute_force(spark):
    made = texts()
    prints = {i: slow_fingerprint(t) for i, t in made.items()}
    assert {i: fingerprint(t) % 2**64 for i, t in made.items()} == prints
    group = {i: i for i in made}
    for _ in made:
        for a, b in combinations(sorted(made), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    rows = [(i, t, "x", 1) for i, t in made.items()]
    found = simhash_duplicates(spark.createDataFrame(rows + rows[:3], DOCS)).collect()
    assert len(found) == len(made) + 3
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in found} == {i: (prints[i], group[i]) for i in made}
    assert all(len(r.fingerprint) == 16 for r in found)
    assert len({g for i, g in group.items() if 10 <= i < 60}) < 50


def test_every_close_pair_is_found(spark):
    draw = random.Random(8)
    near = [draw.getrandbits(64) for _ in range(40)]
    near += [n ^ sum(1 << b for b in draw.sample(range(64), k)) for n in near[:40] for k in (1, 2, 3, 4)]
    signed = sorted({n - 2**64 * (n >> 63) for n in near} | {0, -1, 7, 8})
    want = {(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= 3}
    found = close_fingerprints(spark.createDataFrame([(n,) for n in signed], "print long")).collect()
    assert {(r.a, r.b) for r in found} == want and len(found) == len(want)


def test_no_documents(spark):
    assert simhash_duplicates(spark.createDataFrame([], DOCS)).collect() == []
