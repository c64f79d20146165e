"""Graph operators against brute force on small graphs built here.

The rows include the irregular cases the trip tables have: repeated trips on
one route, NULL ends, self-loops, a vertex with no out-edges and a vertex that
only ever appears next to a NULL.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.types import LongType, StructField, StructType

from tripweave.operators.graph import (ConvergenceError, build_graph, connected_components, degrees,
                                       pagerank, pagerank_until_converged)

TRIP_SCHEMA = StructType([StructField("pick", LongType()), StructField("drop", LongType())])

TRIPS = [
    (1, 2), (1, 2), (1, 2),        # one route taken three times
    (2, 3), (3, 1), (3, 4),
    (4, 4),                        # self-loop
    (5, 1),                        # 5 sends, nobody sends to 5
    (2, 6),                        # 6 receives only: no out-edges
    (7, None), (None, 8),          # 7 and 8 only appear beside a NULL end
    (None, None),
    (10, 11), (11, 10), (12, 11),  # a second component
]


def _routes(rows):
    return sorted({(a, b) for a, b in rows if a is not None and b is not None})


def _vertices(rows):
    return sorted({v for pair in rows for v in pair if v is not None})


def _brute_pagerank(rows, rounds, reset=0.15):
    verts = _vertices(rows)
    index = {v: i for i, v in enumerate(verts)}
    edges = _routes(rows)
    out = {}
    for a, _ in edges:
        out[a] = out.get(a, 0) + 1
    rank = np.ones(len(verts))
    for _ in range(rounds):
        inflow = np.zeros(len(verts))
        for a, b in edges:
            inflow[index[b]] += rank[index[a]] / out[a]
        rank = reset + (1 - reset) * inflow
    rank = rank * len(verts) / rank.sum()
    return dict(zip(verts, rank))


def _brute_components(rows):
    parent = {v: v for v in _vertices(rows)}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in _routes(rows):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent}


@pytest.fixture(scope="module")
def graph(spark):
    return build_graph(spark.createDataFrame(TRIPS, TRIP_SCHEMA), "pick", "drop")


def test_vertices_and_edges(graph):
    assert sorted(r.id for r in graph.vertices.collect()) == _vertices(TRIPS)
    got = sorted((r.src, r.dst, r.trip_count) for r in graph.edges.collect())
    counts = {}
    for a, b in TRIPS:
        if a is not None and b is not None:
            counts[(a, b)] = counts.get((a, b), 0) + 1
    assert got == sorted((a, b, c) for (a, b), c in counts.items())


def test_degrees_count_distinct_routes(graph):
    want = {}
    for a, b in _routes(TRIPS):
        want[a] = want.get(a, 0) + 1
        want[b] = want.get(b, 0) + 1
    assert {r.id: r.degree for r in degrees(graph).collect()} == want


@pytest.mark.parametrize("rounds", [1, 5, 10])
@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_pagerank_matches_power_iteration(graph, rounds, broadcast_rows):
    got = {r.id: r.pagerank for r in pagerank(graph, rounds, broadcast_rows=broadcast_rows).collect()}
    want = _brute_pagerank(TRIPS, rounds)
    assert got.keys() == want.keys()
    for v in want:
        assert got[v] == pytest.approx(want[v], rel=1e-9)
    assert sum(got.values()) == pytest.approx(len(want))


def test_pagerank_until_converged_reaches_fixed_point(graph):
    got = {r.id: r.pagerank for r in pagerank_until_converged(graph, tol=1e-9).collect()}
    want = _brute_pagerank(TRIPS, 400)
    for v in want:
        assert got[v] == pytest.approx(want[v], rel=1e-6)


def test_pagerank_until_converged_raises_at_round_limit(graph):
    with pytest.raises(ConvergenceError):
        pagerank_until_converged(graph, tol=1e-12, max_iter=2)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_components_match_union_find(graph, broadcast_rows):
    got = {r.id: r.component for r in connected_components(graph, broadcast_rows=broadcast_rows).collect()}
    assert got == _brute_components(TRIPS)


def test_components_on_a_long_chain(spark):
    # A path 0-1-...-63 written in shuffled order: label propagation would need
    # 63 rounds, the star steps need far fewer and must still give one label.
    order = np.random.default_rng(3).permutation(63)
    rows = [(int(i + 1), int(i)) if i % 2 else (int(i), int(i + 1)) for i in order]
    g = build_graph(spark.createDataFrame(rows, TRIP_SCHEMA), "pick", "drop")
    labels = {r.component for r in connected_components(g, max_rounds=40).collect()}
    assert labels == {0}


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_location_pagerank_to_tolerance_matches_many_rounds(spark, request, which):
    from oracle import duck
    from tripweave.plans import location_graph_jobs as loc
    from tripweave.plans.graph_sql import pagerank_ctes, with_graph

    tables = request.getfixturevalue(which)
    got = {r.id: r.pagerank for r in loc.converged_location_pagerank(spark, tables, tol=1e-6).collect()}
    sql = with_graph("taxi_trips", "PULocationID", "DOLocationID", pagerank_ctes(120))
    want = dict(duck(tables).execute(sql + "\nSELECT id, pagerank FROM pr").fetchall())
    assert got.keys() == want.keys()
    for v in want:
        assert got[v] == pytest.approx(want[v], rel=1e-4)
