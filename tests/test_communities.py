"""Communities of places: no single move may raise the quality, worked out in plain Python."""

from __future__ import annotations

import random
from collections import Counter

from tripweave.operators.communities import communities
from tripweave.plans.location_graph_jobs import trip_communities


def quality(pairs: Counter, group: dict) -> float:
    trips, inner, ends = sum(pairs.values()), Counter(), Counter()
    for (a, b), n in pairs.items():
        ends[group[a]] += n
        ends[group[b]] += n
        inner[group[a]] += n * (group[a] == group[b])
    return sum(inner[g] / trips - (ends[g] / (2 * trips)) ** 2 for g in ends)


def check(rows, pairs: Counter, start: dict) -> dict:
    found = {r.id: r.community for r in rows}
    assert set(found) == {p for pair in pairs for p in pair} and len(rows) == len(found)
    for r in rows:
        own = {pair: n for pair, n in pairs.items() if r.id in pair}
        assert r.trips == sum(own.values())
        assert r.inside_trips == sum(n for (a, b), n in own.items() if found[a] == found[b])
        assert r.community == min(p for p in found if found[p] == r.community)
    reached = quality(pairs, found)
    assert reached >= quality(pairs, {p: start.get(p, ("alone", p)) for p in found}) - 1e-9
    for place in found:
        for target in {*found.values(), "new"}:
            assert quality(pairs, found | {place: target}) <= reached + 1e-9
    return found


def test_groups_that_keep_to_themselves_are_found(spark):
    draw = random.Random(4)
    pairs = Counter((a, b) for a, b in ((draw.randrange(18), draw.randrange(18)) for _ in range(900)) if a % 3 == b % 3 or draw.random() < 0.1)
    pairs[50, 50] = 4
    df = spark.createDataFrame([(a, b, n) for (a, b), n in pairs.items()], "src int, dst int, n long")
    start = {p: p // 6 for p in range(12)}
    found = check(communities(df, spark.createDataFrame([*start.items()], "id int, group int")).collect(), pairs, start)
    assert found == {p: p % 3 for p in range(18)} | {50: 50}
    assert communities(df.limit(0), spark.createDataFrame([], "id int, group int")).collect() == []


def test_communities_of_the_trip_table(spark, tiny):
    trips = spark.read.parquet(f"{tiny}/taxi_trips.parquet").select("PULocationID", "DOLocationID").dropna().collect()
    boroughs = {r.LocationID: r.Borough for r in spark.read.parquet(f"{tiny}/taxi_zones.parquet").collect()}
    check(trip_communities(spark, tiny).collect(), Counter((a, b) for a, b in trips), boroughs)
