"""Features of earlier days, fastest routes and merged tables against plain Python, on rows made up here."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tripweave.operators.fastest import fastest_routes
from tripweave.operators.past_graphs import attach_past_features
from tripweave.plans.leg_jobs import fastest_routes_from_hub, merge_leg_batches
from tripweave.sources.tables import merged_rows

MONDAY = date(2024, 1, 1)


def plain_features(pairs: set) -> dict:
    """Place -> (PageRank after 5 rounds, degree, smallest connected place)."""
    places = {p for pair in pairs for p in pair if p is not None}
    edges = {(a, b) for a, b in pairs if a is not None and b is not None}
    out, degree, component = defaultdict(int), defaultdict(int), {p: p for p in places}
    for a, b in edges:
        out[a] += 1
        degree[a] += 1
        degree[b] += 1
    for _ in places:
        for a, b in edges:
            component[a] = component[b] = min(component[a], component[b])
    rank = dict.fromkeys(places, 1.0)
    for _ in range(5):
        rank = {p: 0.15 + 0.85 * sum(rank[a] / out[a] for a, b in edges if b == p) for p in places}
    scale = len(places) / sum(rank.values()) if places else 0
    return {p: (pytest.approx(rank[p] * scale), degree.get(p), float(component[p])) for p in places}


def test_features_come_from_earlier_days_only(spark):
    draw = random.Random(3)
    rows = [(i, MONDAY + timedelta(days=draw.choice([0, 0, 1, 3, 4, 9])), draw.choice([1, 2, 3, 4, 5, 6, None]), draw.choice([1, 2, 7, 8, None]))
            for i in range(40)] + [(40, None, 1, 2), (41, MONDAY + timedelta(days=20), 99, 1)]
    df = spark.createDataFrame(rows, "trip int, day date, src int, dst int")
    found = {r.trip: (r.pagerank, r.degree, r.component) for r in attach_past_features(df, F.col("day"), "src", "dst").collect()}
    for trip, day, src, _ in rows:
        past = plain_features({(a, b) for _, d, a, b in rows if d and day and d < day})
        assert found[trip] == past.get(src, (None, None, None))


def test_no_trips_give_no_features(spark):
    empty = spark.createDataFrame([], "day date, src int, dst int")
    assert attach_past_features(empty, F.col("day"), "src", "dst").collect() == []


def plain_times(steps: dict, start: int) -> dict:
    times, changed = {start: 0.0}, True
    while changed:
        changed = False
        for (a, b), seconds in steps.items():
            if a in times and times[a] + seconds < times.get(b, float("inf")):
                times[b], changed = times[a] + seconds, True
    return times


def check_routes(rows, steps: dict, start: int) -> None:
    found = {r.place: (r.seconds, r.via_place) for r in rows}
    assert {p: s for p, (s, _) in found.items()} == pytest.approx(plain_times(steps, start))
    for place, (seconds, via) in found.items():
        assert (via is None) == (place == start)
        assert via is None or seconds == found[via][0] + steps[via, place]
        for _ in found:
            place = found[place][1] or place
        assert place == start


def test_fastest_routes_with_ties_and_circles(spark):
    draw = random.Random(8)
    steps = {(draw.randrange(1, 40), draw.randrange(1, 40)): float(draw.choice([0, 0, 1, 2, 50])) for _ in range(90)}
    steps |= {(i, i + 1): 1.0 for i in range(100, 112)} | {(1, 100): 3.0}
    df = spark.createDataFrame([(a, b, s) for (a, b), s in steps.items()], "src long, dst long, seconds double")
    for limit in (1_000, 0):
        check_routes(fastest_routes(df, 1, broadcast_rows=limit).collect(), steps, 1)
    assert [tuple(r) for r in fastest_routes(df, 999).collect()] == [(999, 0.0, None)]


def test_fastest_routes_of_the_leg_table(spark, tiny):
    times = defaultdict(list)
    legs = spark.read.parquet(f"{tiny}/vehicle_legs.parquet")
    for r in legs.select("origin_place", "dest_place", (F.unix_micros("arrive_at") - F.unix_micros("depart_at")).alias("micros")).collect():
        if r.dest_place is not None and r.micros is not None and r.micros >= 0:
            times[r.origin_place, r.dest_place].append(r.micros)
    steps = {pair: sum(t) / len(t) / 1e6 for pair, t in times.items()}
    check_routes(fastest_routes_from_hub(spark, tiny).collect(), steps, 1007)


def test_merging_a_batch_twice_is_merging_it_once(spark):
    schema = "id int, at int, value string, gone boolean"
    stored = spark.createDataFrame([(1, 1, "a", False), (2, 1, "b", False), (2, 1, "b", False), (3, 1, "c", False), (None, 1, "n", None)], schema)
    batch = spark.createDataFrame([(2, 5, "new", None), (2, 4, "old", False), (3, 2, "c", True), (4, 2, "d", False), (5, 2, "e", True),
                                   (None, 2, "m", False)], schema)
    once = merged_rows(stored, batch, "id", "at", F.col("gone"))
    want = {(1, 1, "a", False), (2, 5, "new", None), (4, 2, "d", False), (None, 2, "m", False)}
    rows = [tuple(r) for r in once.collect()]
    assert len(rows) == len(want) and set(rows) == want
    assert sorted(map(str, merged_rows(once, batch, "id", "at", F.col("gone")).collect())) == sorted(map(str, once.collect()))
    assert merged_rows(stored, batch.limit(0), "id", "at", F.col("gone")).count() == 5


def test_leg_changes_are_named(spark, tiny, scratch):
    legs = spark.read.parquet(f"{tiny}/vehicle_legs.parquet")
    first, path = legs.agg(F.min("leg_id")).first()[0], f"{scratch}/legs"
    legs.where(F.col("leg_id") <= first + 9).write.parquet(path)
    batch = legs.where(F.col("leg_id").between(first + 5, first + 14)).withColumn(
        "status", F.when(F.col("leg_id") == first + 6, "cancelled").otherwise("done"))
    found = {r.leg_id - first: r.change for r in merge_leg_batches(spark, path, [batch, batch]).select("leg_id", "change").collect()}
    ids = {r.leg_id - first for r in legs.select("leg_id").where(F.col("leg_id") <= first + 14).collect()}
    assert found == {i: "kept" if i < 5 else "updated" if i < 10 else "added" for i in ids if i != 6}
