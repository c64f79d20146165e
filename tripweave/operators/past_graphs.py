"""Graph features as they stood before each row's day, so that models never learn from the future.

A graph made of all earlier rows changes only on days that bring a new route.
Such a day starts a new *state* of the graph, which all later days share until
the next one.  The states are built side by side as one graph whose vertices
are (state, place) pairs: every algorithm runs once for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.operators.enrich import attach_features
from tripweave.operators.graph import Graph, graph_from_routes, vertex_features
from tripweave.session import cut_lineage


def _at(state: Column, place: Column) -> Column:
    """Vertex of a place in a state of the graph; NULL if either is."""
    return F.when(state.isNotNull() & place.isNotNull(), F.struct(state.alias("state"), place.alias("place")))


def _states(rows: DataFrame, day: Column, src: str, dst: str) -> tuple[Graph, Column]:
    """The graph of all states, and the array of their days."""
    first = cut_lineage(rows.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.min(day).alias("first"))
                        .where("first is not null"))
    # at most one for each calendar day
    days = [r["first"] for r in first.select("first").distinct().orderBy("first").collect()]
    states = F.array(*map(F.lit, days)).cast("array<date>")
    lasting = first.withColumn("state", F.explode(F.filter(states, lambda d: d >= F.col("first"))))
    return graph_from_routes(cut_lineage(lasting.select(
        _at(F.col("state"), F.col("src")).alias("src"), _at(F.col("state"), F.col("dst")).alias("dst")))), states


def attach_past_features(rows: DataFrame, day: Column, src: str, dst: str, rounds: int = 5) -> DataFrame:
    """Append PageRank, degree and component (as double) of ``src`` in the graph of all earlier days.

    ``day`` is a date column of ``rows``.  The features are NULL where ``src`` or the day is NULL, or
    where no row of an earlier day has the place at either end.  Place ids must be numeric.
    """
    graph, states = _states(rows, day, src, dst)
    found = cut_lineage(vertex_features(graph, how="left", rounds=rounds))
    # PageRank is scaled over all states together; scale it to the number of places of each
    scale = found.groupBy("id.state").agg((F.count(F.lit(1)) / F.sum("pagerank")).alias("scale"))
    features = found.join(F.broadcast(scale), F.col("id.state") == F.col("state")).select(
        "id", (F.col("pagerank") * F.col("scale")).alias("pagerank"), "degree", F.col("component.place").alias("component"))
    state = F.array_max(F.filter(states, lambda d: d < day))
    placed = rows.withColumn("__place", _at(state, F.col(src)))
    return attach_features(placed, features, "__place", graph.vertex_count()).drop("__place")
