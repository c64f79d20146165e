"""Jobs over the vehicle-leg table and its place graph.

Vehicle legs chain places (large sparse ids) into one big graph with a few
shared hubs, one of them on about one leg in seven, plus small private
groups.  The graph grows with the table, so every operator here is written
for a graph that does not fit one machine: routes are collapsed before
iterating and per-place tables are broadcast only under a checked size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.operators.enrich import attach_features
from tripweave.operators.fastest import fastest_routes, mean_step_seconds
from tripweave.operators.graph import (Graph, build_graph, connected_components, degrees, pagerank,
                                       pagerank_until_converged, vertex_features)
from tripweave.operators.summaries import mean_by
from tripweave.operators.tours import vehicle_tours
from tripweave.plans.graph_sql import (components_ctes, degree_ctes, pagerank_ctes, with_graph)
from tripweave.session import cut_lineage
from tripweave.sources.tables import merge_table, read_stored, read_table

_T, _S, _D = "vehicle_legs", "origin_place", "dest_place"

LEG_COLUMNS = ("leg_id, vehicle_id, origin_place, dest_place, origin_zone, dest_zone, depart_at, "
               "arrive_at, recorded_at, distance_km, fare, passengers, status")


def legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vehicle-leg table read with its declared schema."""
    return read_table(spark, tables_dir, "vehicle_legs")


def leg_graph(df: DataFrame, materialize: bool = True) -> Graph:
    """Place graph of the legs: every leg counts, whatever its status."""
    return build_graph(df, "origin_place", "dest_place", vertex_type="location", materialize=materialize)


def leg_graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place that starts or ends a leg."""
    return leg_graph(legs(spark, tables_dir), materialize=False).vertices


LEG_GRAPH_VERTICES_SQL = with_graph(_T, _S, _D) + "\nSELECT id, 'location' AS type FROM v"


def leg_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed place-to-place edges with the number of legs on each."""
    return leg_graph(legs(spark, tables_dir), materialize=False).edges


LEG_GRAPH_EDGES_SQL = """
SELECT origin_place AS src, dest_place AS dst, COUNT(*) AS trip_count
FROM vehicle_legs
WHERE origin_place IS NOT NULL AND dest_place IS NOT NULL
GROUP BY origin_place, dest_place
"""


def leg_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every place after 5 rounds."""
    return pagerank(leg_graph(legs(spark, tables_dir)), max_iter=5)


LEG_PAGERANK_SQL = with_graph(_T, _S, _D, pagerank_ctes(5)) + "\nSELECT id, pagerank FROM pr"


def approx_leg_pagerank(spark: SparkSession, tables_dir: str, tol: float = 1e-4) -> DataFrame:
    """PageRank of every place run until the ranks stop moving (relative change below ``tol``)."""
    return pagerank_until_converged(leg_graph(legs(spark, tables_dir)), tol=tol)


def leg_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place's weakly connected component, labelled by its smallest place id."""
    return connected_components(leg_graph(legs(spark, tables_dir)))


LEG_CONNECTED_COMPONENTS_SQL = (with_graph(_T, _S, _D, components_ctes(), recursive=True)
                                + "\nSELECT id, component FROM cc")


def leg_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct edges into and out of each place."""
    return degrees(leg_graph(legs(spark, tables_dir), materialize=False))


LEG_DEGREES_SQL = with_graph(_T, _S, _D, degree_ctes()) + "\nSELECT id, degree FROM deg"


def leg_vertex_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place: PageRank (5 rounds), degree (NULL without edges) and component."""
    return vertex_features(leg_graph(legs(spark, tables_dir)), how="left", rounds=5)


LEG_VERTEX_FEATURES_SQL = (with_graph(_T, _S, _D, pagerank_ctes(5), degree_ctes(), components_ctes(),
                                      recursive=True) + """
SELECT v.id, pr.pagerank, deg.degree, cc.component
FROM v LEFT JOIN pr ON v.id = pr.id LEFT JOIN deg ON v.id = deg.id LEFT JOIN cc ON v.id = cc.id""")


def leg_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leg with its origin place's PageRank, degree and component (as double)."""
    df = legs(spark, tables_dir)
    graph = leg_graph(df)
    features = cut_lineage(vertex_features(graph, how="left", rounds=5))
    return attach_features(df, features, "origin_place", graph.vertex_count())


LEG_ENRICHED_SQL = (with_graph(_T, _S, _D, pagerank_ctes(5), degree_ctes(), components_ctes(),
                               recursive=True) + f"""
SELECT {', '.join('l.' + c.strip() for c in LEG_COLUMNS.split(','))},
       pr.pagerank, deg.degree, CAST(cc.component AS DOUBLE) AS component
FROM vehicle_legs l LEFT JOIN pr ON l.origin_place = pr.id LEFT JOIN deg ON l.origin_place = deg.id
LEFT JOIN cc ON l.origin_place = cc.id""")


def approx_distinct_places(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct places at either end of any leg (HyperLogLog++ sketch)."""
    ends = legs(spark, tables_dir).select(F.explode(F.array("origin_place", "dest_place")).alias("place"))
    return ends.agg(F.approx_count_distinct("place", rsd).cast("double").alias("distinct_places"))


def leg_avg_distance_by_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean leg distance per passenger count; NULL counts form a group."""
    return mean_by(legs(spark, tables_dir), ["passengers"], "distance_km", "avg_distance_km")


LEG_AVG_DISTANCE_BY_PASSENGERS_SQL = """
SELECT passengers, AVG(distance_km) AS avg_distance_km FROM vehicle_legs GROUP BY passengers
"""


def leg_tours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken tours of every vehicle, and where it had moved from without a recorded leg."""
    return vehicle_tours(legs(spark, tables_dir))


LEG_TOURS_SQL = """
WITH l AS (SELECT *, LAG(dest_place) OVER (PARTITION BY vehicle_id ORDER BY depart_at, leg_id) AS before FROM vehicle_legs),
t AS (SELECT *, SUM(CASE WHEN before = origin_place THEN 0 ELSE 1 END)
                OVER (PARTITION BY vehicle_id ORDER BY depart_at, leg_id) AS tour FROM l)
SELECT arg_min(leg_id, (depart_at, leg_id)) AS first_leg_id, vehicle_id, COUNT(*) AS n_legs,
       arg_min(origin_place, (depart_at, leg_id)) AS start_place, MIN(depart_at) AS started_at,
       arg_max_null(dest_place, (depart_at, leg_id)) AS end_place, arg_max_null(arrive_at, (depart_at, leg_id)) AS ended_at,
       SUM(distance_km) AS distance_km, SUM(fare) AS fare, arg_min_null(before, (depart_at, leg_id)) AS moved_from
FROM t GROUP BY vehicle_id, tour
"""


HUB_PLACE = 1007


def fastest_routes_from_hub(spark: SparkSession, tables_dir: str, hub: int = HUB_PLACE) -> DataFrame:
    """Fastest time from the hub to every place that recorded legs lead to, and the place before it on the way.

    A step takes the mean time of all its legs; vehicles may be changed anywhere without waiting.
    """
    steps = mean_step_seconds(legs(spark, tables_dir), "origin_place", "dest_place", "depart_at", "arrive_at")
    return fastest_routes(steps, hub)


def merge_leg_batches(spark: SparkSession, path: str, batches: list[DataFrame]) -> DataFrame:
    """Merge batches of changed legs into the leg table stored at ``path`` and return its rows with ``change``.

    Cancelled legs are removed.  ``change`` tells legs in no batch (kept) from those that were stored
    before the first batch (updated) and those that were not (added).
    """
    versions = [merge_table(spark, path, batch, "leg_id", "recorded_at", F.col("status") == "cancelled") for batch in batches]
    if not versions:
        return read_stored(spark, path).withColumn("change", F.lit("kept"))
    sent = batches[0].select("leg_id")
    for batch in batches[1:]:
        sent = sent.union(batch.select("leg_id"))
    sent = sent.distinct().withColumn("__sent", F.lit(True))
    known = read_stored(spark, versions[0]).select("leg_id").distinct().withColumn("__known", F.lit(True))
    change = F.when(F.col("__sent").isNull(), "kept").when(F.col("__known"), "updated").otherwise("added")
    return (read_stored(spark, path).join(sent, "leg_id", "left").join(known, "leg_id", "left")
            .withColumn("change", change).drop("__sent", "__known"))
