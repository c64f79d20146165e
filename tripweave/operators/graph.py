"""Directed location graphs on DataFrames: vertices, edges, PageRank, degrees, components.

Trips (or vehicle legs) are collapsed once into routes, one row per ordered
pair of ends with a count.  Everything iterative then runs over routes, not
trips, so the work per round grows with the number of distinct routes, not
with the raw table.

Joins against per-vertex tables broadcast that table only when the vertex
count, measured exactly, is at most ``broadcast_rows``; above that they fall
back to shuffle joins, which adaptive execution splits when a hub vertex is
skewed.  Iterations persist each round and write a reliable checkpoint every
few rounds, so plans stay short and a lost executor costs at most a few
rounds of recomputation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tripweave.operators.rank_blocks import settled_ranks
from tripweave.operators.summaries import count_by
from tripweave.session import cut_lineage

DEFAULT_BROADCAST_ROWS = 2_000_000
RESET_PROBABILITY = 0.15


class ConvergenceError(RuntimeError):
    """An iterative algorithm reached its round limit before converging."""


@dataclass
class Graph:
    """A directed graph: ``vertices(id, type)`` and ``edges(src, dst, trip_count)``."""

    vertices: DataFrame
    edges: DataFrame
    _vertex_count: int | None = field(default=None, repr=False)

    def vertex_count(self) -> int:
        if self._vertex_count is None:
            self._vertex_count = self.vertices.count()
        return self._vertex_count

    @property
    def id_type(self):
        return self.vertices.schema["id"].dataType


def routes(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """``(src, dst, trip_count)`` per ordered pair of ends, NULL ends included."""
    return count_by(df, [src_col, dst_col], "trip_count", rename={src_col: "src", dst_col: "dst"})


def graph_from_routes(route_counts: DataFrame, vertex_type: str = "location") -> Graph:
    """Vertices are the non-NULL ends of any route; edges the routes with both ends set."""
    edges = route_counts.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    vertices = (route_counts.select(F.explode(F.array("src", "dst")).alias("id"))
                .where(F.col("id").isNotNull()).distinct()
                .withColumn("type", F.lit(vertex_type)))
    return Graph(vertices=vertices, edges=edges)


def build_graph(df: DataFrame, src_col: str, dst_col: str, vertex_type: str = "location",
                materialize: bool = False) -> Graph:
    """Build the graph of ``df`` from one scan.

    With ``materialize`` the collapsed routes are written to the checkpoint
    folder first, so algorithms that read the graph many times never rescan
    the raw table.
    """
    route_counts = routes(df, src_col, dst_col)
    if materialize:
        route_counts = cut_lineage(route_counts)
    return graph_from_routes(route_counts, vertex_type)


def _per_vertex(df: DataFrame, small: bool) -> DataFrame:
    """A table with a row per vertex, ready to join to edges: broadcast if small, else stored.

    A stored table is shuffled anew for the join, and adaptive execution splits the partition of a
    hub vertex only where both sides of a join are shuffled for it.
    """
    return F.broadcast(df) if small else cut_lineage(df)


def degrees(graph: Graph) -> DataFrame:
    """Distinct edges out plus distinct edges in per vertex; a self-loop counts twice."""
    return (graph.edges.select(F.explode(F.array("src", "dst")).alias("id"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("degree")))


def _rank_round(ranks: DataFrame, weighted: DataFrame, reset: float, small: bool) -> DataFrame:
    """One round as a single aggregation: each vertex's inflow plus its own previous rank.

    Contributions along edges and each vertex's previous rank are stacked and
    summed per vertex in one shuffle (with a map-side partial sum, so a hub
    with many in-edges is combined before it moves).
    """
    sources = _per_vertex(ranks.select(F.col("id").alias("src"), F.col("rank")), small)
    sent = weighted.join(sources, "src").select(
        F.col("dst").alias("id"), (F.col("rank") * F.col("w")).alias("inflow"),
        F.lit(None).cast("double").alias("previous"))
    kept = ranks.select("id", F.lit(0.0).alias("inflow"), F.col("rank").alias("previous"))
    return (sent.unionByName(kept).groupBy("id")
            .agg(F.sum("inflow").alias("inflow"), F.max("previous").alias("previous"))
            .select("id", "previous",
                    (F.lit(reset) + F.lit(1.0 - reset) * F.col("inflow")).alias("rank")))


def _pagerank_iterate(graph: Graph, max_iter: int, tol: float | None, reset: float,
                      checkpoint_interval: int, broadcast_rows: int) -> DataFrame:
    """Run rounds until ``max_iter`` (fixed mode) or until the relative change is below ``tol``."""
    spark = graph.edges.sparkSession
    n = graph.vertex_count()
    if n == 0:
        schema = StructType([StructField("id", graph.id_type), StructField("pagerank", DoubleType())])
        return spark.createDataFrame([], schema)
    small = n <= broadcast_rows
    pairs = graph.edges.select("src", "dst")
    out_degree = pairs.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    weighted = (pairs.join(_per_vertex(out_degree, small), "src")
                .select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("w")))
    weighted = weighted.persist(StorageLevel.MEMORY_AND_DISK) if small else cut_lineage(weighted)
    ranks = cut_lineage(graph.vertices.select("id", F.lit(1.0).alias("rank")))
    cached: DataFrame | None = None
    rounds = 0
    try:
        while True:
            rounds += 1
            nxt = _rank_round(ranks, weighted, reset, small)
            if rounds % checkpoint_interval == 0:
                nxt, fresh = cut_lineage(nxt), None
            else:
                nxt = nxt.persist(StorageLevel.MEMORY_AND_DISK)
                fresh = nxt
            if tol is None:
                nxt.count()
                converged = False
            else:
                change = nxt.agg(F.max(F.abs(F.col("rank") - F.col("previous")) / F.col("rank"))).first()[0]
                converged = change is None or change < tol
            if cached is not None:
                cached.unpersist()
            cached = fresh
            ranks = nxt.select("id", "rank")
            if converged:
                break
            if rounds >= max_iter:
                if tol is not None:
                    raise ConvergenceError(f"PageRank did not reach tolerance {tol} in {max_iter} rounds")
                break
        final = cut_lineage(ranks)
    finally:
        if cached is not None:
            cached.unpersist()
        weighted.unpersist()
    total = final.agg(F.sum("rank")).first()[0]
    return final.select("id", (F.col("rank") * F.lit(float(n) / total)).alias("pagerank"))


def pagerank(graph: Graph, max_iter: int = 5, reset: float = RESET_PROBABILITY,
             checkpoint_interval: int = 4,
             broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Unweighted PageRank for a fixed number of rounds, scaled so ranks sum to N.

    Every vertex starts at 1.0; each round sets
    ``r(v) = reset + (1 - reset) * sum(r(u) / outdeg(u))`` over edges ``u -> v``;
    at the end all ranks are multiplied by ``N / sum(r)``.  A vertex without
    out-edges passes nothing on; trip counts play no part.
    """
    if max_iter < 0:
        raise ValueError("max_iter must be >= 0")
    if max_iter == 0:
        return graph.vertices.select("id", F.lit(1.0).alias("pagerank"))
    return _pagerank_iterate(graph, max_iter, None, reset, checkpoint_interval, broadcast_rows)


def pagerank_until_converged(graph: Graph, tol: float = 1e-5, reset: float = RESET_PROBABILITY,
                             max_iter: int = 1000, checkpoint_interval: int = 4,
                             broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """PageRank iterated until no vertex's rank moves by more than ``tol`` (relative) in a round.

    The iteration contracts by ``1 - reset`` per round, so the error left when
    it stops is a small multiple of ``tol``.  Reaching ``max_iter`` first raises
    :class:`ConvergenceError`.
    """
    n = graph.vertex_count()
    if n > broadcast_rows:
        found = settled_ranks(graph.vertices, graph.edges.select("src", "dst"), n, tol, reset, max_iter)
        if found is None:
            raise ConvergenceError(f"PageRank did not reach tolerance {tol} in {max_iter} rounds")
        ranks = cut_lineage(found)
        total = ranks.agg(F.sum("rank")).first()[0]
        return ranks.select("id", (F.col("rank") * F.lit(float(n) / total)).alias("pagerank"))
    return _pagerank_iterate(graph, max_iter, tol, reset, checkpoint_interval, broadcast_rows)


def _large_star(edges: DataFrame, small: bool) -> DataFrame:
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).union(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v")))
    smallest = (both.groupBy("u").agg(F.min("v").alias("m"))
                .select("u", F.least(F.col("u"), F.col("m")).alias("m")))
    return (both.where(F.col("v") > F.col("u")).join(_per_vertex(smallest, small), "u")
            .select(F.col("v").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame, small: bool) -> DataFrame:
    smallest = _per_vertex(edges.groupBy("src").agg(F.min("dst").alias("m")), small)
    moved = (edges.join(smallest, "src").where(F.col("dst") != F.col("m"))
             .select(F.col("dst").alias("src"), F.col("m").alias("dst")))
    own = smallest.select("src", F.col("m").alias("dst"))
    return moved.union(own).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    per_src = edges.groupBy("src").agg(F.min("dst").alias("lo"), F.max("dst").alias("hi"))
    if per_src.where(F.col("lo") != F.col("hi")).limit(1).count() > 0:
        return False
    centres_with_parent = edges.join(per_src.select(F.col("src").alias("dst")), "dst", "left_semi")
    return centres_with_parent.limit(1).count() == 0


def connected_components(graph: Graph, max_rounds: int = 500,
                         broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Label each vertex with the smallest vertex id of its weakly connected component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014)
    on the undirected edge set until every component is a star around its
    smallest vertex, which takes O(log^2 n) rounds even on long chains.
    Isolated vertices label themselves.  Raises :class:`ConvergenceError` if
    ``max_rounds`` pass without convergence rather than return partial labels.
    """
    n = graph.vertex_count()
    small = n <= broadcast_rows
    edges = cut_lineage(
        graph.edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct())
    rounds = 0
    while not _is_star_forest(edges):
        rounds += 1
        if rounds > max_rounds:
            raise ConvergenceError(f"components did not converge in {max_rounds} rounds")
        edges = _large_star(edges, small)
        edges = cut_lineage(_small_star(edges if small else cut_lineage(edges), small))
    labels = edges.select(F.col("src").alias("id"), F.col("dst").alias("component")).union(
        edges.select(F.col("dst").alias("id"), F.col("dst").alias("component"))).distinct()
    vertices = graph.vertices.select("id")
    return (vertices.join(F.broadcast(labels) if small else labels, "id", "left")
            .select("id", F.coalesce(F.col("component"), F.col("id")).alias("component")))


def vertex_features(graph: Graph, how: str = "left", rounds: int = 5, keep_type: bool = False,
                    broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``(id, [type,] pagerank, degree, component)`` per vertex.

    ``how='left'`` keeps every vertex (an isolated one has a NULL degree);
    ``how='inner'`` keeps vertices that have all three features.
    """
    ranks = pagerank(graph, max_iter=rounds, broadcast_rows=broadcast_rows)
    deg = degrees(graph)
    comps = cut_lineage(connected_components(graph, broadcast_rows=broadcast_rows))
    base = graph.vertices.select("id", "type") if keep_type else graph.vertices.select("id")
    return base.join(ranks, "id", how).join(deg, "id", how).join(comps, "id", how)
