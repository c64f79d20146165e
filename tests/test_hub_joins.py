"""Joins of edges to per-vertex tables when one place has half of all edges and nothing is broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripweave.operators import graph as gr
from tripweave.operators.rank_blocks import settled_ranks
from tripweave.session import cut_lineage

HUB = 1_000_000

SKEW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture()
def hub_edges(spark):
    before = {key: spark.conf.get(key, None) for key in SKEW}
    for key, value in SKEW.items():
        spark.conf.set(key, value)
    src = F.when(F.col("id") % 2 == 0, F.lit(HUB)).otherwise(F.col("id") % 5_000)
    yield cut_lineage(spark.range(0, 60_000, 1, 8).select(src.alias("src"), F.col("id").alias("dst")))
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _splits_hub(df) -> bool:
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_pagerank_joins_split_the_hub(hub_edges):
    out_degree = gr._per_vertex(hub_edges.groupBy("src").agg(F.count("*").alias("n")), small=False)
    joined = hub_edges.join(out_degree, "src")
    assert _splits_hub(joined)
    weighted = cut_lineage(joined.select("src", "dst", (1 / F.col("n")).alias("w")))
    ranks = gr.graph_from_routes(hub_edges).vertices.select("id", F.lit(1.0).alias("rank"))
    assert _splits_hub(gr._rank_round(ranks, weighted, 0.15, small=False))


def test_component_joins_split_the_hub(hub_edges):
    def downward(edges):
        return cut_lineage(edges.where("src != dst").select(
            F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())

    # large-star joins a place's larger neighbours, small-star its smaller ones
    hub_first = hub_edges.withColumn("src", F.when(F.col("src") == HUB, F.lit(-1)).otherwise(F.col("src")))
    assert _splits_hub(gr._large_star(downward(hub_first), small=False))
    assert _splits_hub(gr._small_star(downward(hub_edges), small=False))


def test_results_do_not_depend_on_the_join(hub_edges):
    graph = gr.graph_from_routes(hub_edges.where("dst < 3000"))
    ranks = {r["id"]: r["pagerank"] for r in gr.pagerank(graph, max_iter=3).collect()}
    assert {r["id"]: r["pagerank"] for r in gr.pagerank(graph, max_iter=3, broadcast_rows=0).collect()} == pytest.approx(ranks)
    parts = set(map(tuple, gr.connected_components(graph).collect()))
    assert set(map(tuple, gr.connected_components(graph, broadcast_rows=0).collect())) == parts


@pytest.mark.parametrize("task_edges", [500, 1_000_000])
def test_settled_ranks_do_not_depend_on_blocks(hub_edges, task_edges):
    edges = hub_edges.where("dst < 3000").union(hub_edges.where("dst < 900").select("dst", "src")).distinct()
    graph = gr.graph_from_routes(edges)
    expected = {r["id"]: r["pagerank"] for r in gr.pagerank_until_converged(graph, tol=0.2).collect()}
    n = graph.vertex_count()
    found = settled_ranks(graph.vertices, graph.edges, n, 0.2, 0.15, 1000, block_vertices=400, task_edges=task_edges)
    ranks = {r["id"]: r["rank"] for r in found.collect()}
    total = sum(ranks.values())
    assert {k: v * n / total for k, v in ranks.items()} == pytest.approx(expected)
    assert settled_ranks(graph.vertices, graph.edges, n, 0.2, 0.15, 2, block_vertices=400) is None
