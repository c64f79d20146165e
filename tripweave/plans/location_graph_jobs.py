"""Jobs over the location graph of the trip table.

Vertices are the locations seen at either end of a trip; edges the distinct
ordered (pickup, drop-off) pairs with both ends known.  PageRank, degree and
component per location are then joined back onto trips as model features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.functions.roles import require_role
from tripweave.operators.communities import communities
from tripweave.operators.enrich import attach_features
from tripweave.operators.graph import (DEFAULT_BROADCAST_ROWS, Graph, build_graph,
                                       connected_components, degrees, pagerank,
                                       pagerank_until_converged, vertex_features)
from tripweave.operators.past_graphs import attach_past_features
from tripweave.operators.prepare import feature_array, int_label, model_columns
from tripweave.plans.graph_sql import (components_ctes, degree_ctes, pagerank_ctes, with_graph)
from tripweave.plans.trip_jobs import TRIP_COLUMNS, trips, zones
from tripweave.session import cut_lineage

_T, _S, _D = "taxi_trips", "PULocationID", "DOLocationID"


def trip_graph(df: DataFrame, materialize: bool = True) -> Graph:
    """The location graph of a trip table, with pickup and drop-off bound by role."""
    pick, drop = require_role(df, "pickup_location_id"), require_role(df, "dropoff_location_id")
    return build_graph(df, pick, drop, vertex_type="location", materialize=materialize)


def location_graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every location seen at either end of a trip, with type 'location'."""
    return trip_graph(trips(spark, tables_dir), materialize=False).vertices


LOCATION_GRAPH_VERTICES_SQL = with_graph(_T, _S, _D) + "\nSELECT id, 'location' AS type FROM v"


def location_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed route edges with the number of trips on each."""
    return trip_graph(trips(spark, tables_dir), materialize=False).edges


LOCATION_GRAPH_EDGES_SQL = """
SELECT PULocationID AS src, DOLocationID AS dst, COUNT(*) AS trip_count
FROM taxi_trips
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY PULocationID, DOLocationID
"""


def location_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every location after 5 rounds."""
    return pagerank(trip_graph(trips(spark, tables_dir)), max_iter=5)


PAGERANK_SQL = with_graph(_T, _S, _D, pagerank_ctes(5)) + "\nSELECT id, pagerank FROM pr"


def converged_location_pagerank(spark: SparkSession, tables_dir: str, tol: float = 1e-4) -> DataFrame:
    """PageRank of every location run until no rank moves by more than ``tol`` (relative) in a round.

    The fixed-round jobs stop after 5 or 10 rounds whatever the graph; this
    one stops when the ranks have settled, checkpointing every few rounds so
    the plan stays short however many rounds that takes.
    """
    return pagerank_until_converged(trip_graph(trips(spark, tables_dir)), tol=tol)


def location_pagerank_10_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every location after 10 rounds."""
    return pagerank(trip_graph(trips(spark, tables_dir)), max_iter=10)


PAGERANK_10_ROUNDS_SQL = with_graph(_T, _S, _D, pagerank_ctes(10)) + "\nSELECT id, pagerank FROM pr"


def location_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's weakly connected component, labelled by its smallest id."""
    return connected_components(trip_graph(trips(spark, tables_dir)))


CONNECTED_COMPONENTS_SQL = (with_graph(_T, _S, _D, components_ctes(), recursive=True)
                            + "\nSELECT id, component FROM cc")


def location_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct routes into and out of each location."""
    return degrees(trip_graph(trips(spark, tables_dir), materialize=False))


DEGREES_SQL = with_graph(_T, _S, _D, degree_ctes()) + "\nSELECT id, degree FROM deg"


def vertex_features_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every location with PageRank (5 rounds), degree (NULL if isolated) and component."""
    return vertex_features(trip_graph(trips(spark, tables_dir)), how="left", rounds=5)


VERTEX_FEATURES_LEFT_SQL = (with_graph(_T, _S, _D, pagerank_ctes(5), degree_ctes(), components_ctes(),
                                       recursive=True) + """
SELECT v.id, pr.pagerank, deg.degree, cc.component
FROM v LEFT JOIN pr ON v.id = pr.id LEFT JOIN deg ON v.id = deg.id LEFT JOIN cc ON v.id = cc.id""")


def vertex_features_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations with all three features: type, PageRank (10 rounds), degree, component."""
    return vertex_features(trip_graph(trips(spark, tables_dir)), how="inner", rounds=10,
                           keep_type=True)


VERTEX_FEATURES_INNER_SQL = (with_graph(_T, _S, _D, pagerank_ctes(10), degree_ctes(), components_ctes(),
                                        recursive=True) + """
SELECT v.id, 'location' AS type, pr.pagerank, deg.degree, cc.component
FROM v JOIN pr ON v.id = pr.id JOIN deg ON v.id = deg.id JOIN cc ON v.id = cc.id""")


def _trip_features(df: DataFrame, rounds: int = 5) -> tuple[DataFrame, int]:
    graph = trip_graph(df)
    features = cut_lineage(vertex_features(graph, how="left", rounds=rounds))
    return features, graph.vertex_count()


def graph_enriched_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with its pickup location's PageRank, degree and component (as double)."""
    df = trips(spark, tables_dir)
    features, n = _trip_features(df)
    return attach_features(df, features, require_role(df, "pickup_location_id"), n)


_FEATURES_CTE = ("feat AS (SELECT v.id, pr.pagerank, deg.degree, CAST(cc.component AS DOUBLE) AS component "
                 "FROM v LEFT JOIN pr ON v.id = pr.id LEFT JOIN deg ON v.id = deg.id "
                 "LEFT JOIN cc ON v.id = cc.id)")

GRAPH_ENRICHED_TRIPS_SQL = (with_graph(_T, _S, _D, pagerank_ctes(5), degree_ctes(), components_ctes(),
                                       _FEATURES_CTE, recursive=True) + f"""
SELECT {', '.join('t.' + c.strip() for c in TRIP_COLUMNS.split(','))}, f.pagerank, f.degree, f.component
FROM taxi_trips t LEFT JOIN feat f ON t.PULocationID = f.id""")


def both_end_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with graph features of both its pickup (pu_*) and drop-off (do_*) location."""
    df = trips(spark, tables_dir)
    features, n = _trip_features(df)
    pick, drop = require_role(df, "pickup_location_id"), require_role(df, "dropoff_location_id")
    out = attach_features(df, features, pick, n, prefix="pu_")
    return attach_features(out, features, drop, n, prefix="do_")


BOTH_END_FEATURES_SQL = (with_graph(_T, _S, _D, pagerank_ctes(5), degree_ctes(), components_ctes(),
                                    _FEATURES_CTE, recursive=True) + f"""
SELECT {', '.join('t.' + c.strip() for c in TRIP_COLUMNS.split(','))},
       p.pagerank AS pu_pagerank, p.degree AS pu_degree, p.component AS pu_component,
       d.pagerank AS do_pagerank, d.degree AS do_degree, d.component AS do_component
FROM taxi_trips t LEFT JOIN feat p ON t.PULocationID = p.id LEFT JOIN feat d ON t.DOLocationID = d.id""")


def dropoff_vertex_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training set that describes both ends: complete trips with a nine-value ``features`` array."""
    enriched = both_end_features(spark, tables_dir)
    *measures, payment = model_columns(enriched)
    inputs = [*measures, *(f"{end}_{name}" for end in ("pu", "do") for name in ("pagerank", "degree", "component"))]
    return enriched.withColumn(payment, int_label(payment)).dropna(subset=[*inputs, payment]).withColumn("features", feature_array(inputs))


DROPOFF_VERTEX_FEATURES_SQL = f"""
SELECT * REPLACE (CAST(payment_type AS INTEGER) AS payment_type),
       [trip_distance, CAST(passenger_count AS DOUBLE), fare_amount, pu_pagerank, CAST(pu_degree AS DOUBLE), pu_component,
        do_pagerank, CAST(do_degree AS DOUBLE), do_component] AS features
FROM ({BOTH_END_FEATURES_SQL})
WHERE trip_distance IS NOT NULL AND NOT isnan(trip_distance) AND passenger_count IS NOT NULL
  AND fare_amount IS NOT NULL AND NOT isnan(fare_amount) AND payment_type IS NOT NULL
  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL"""


def graph_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The graph training set: complete enriched trips with a six-value ``features`` array."""
    enriched = graph_enriched_trips(spark, tables_dir)
    distance, passengers, fare, payment = model_columns(enriched)
    labelled = enriched.withColumn(payment, int_label(payment))
    needed = [distance, passengers, fare, payment, "pagerank", "degree", "component"]
    complete = labelled.dropna(subset=needed)
    return complete.withColumn("features", feature_array(needed[:3] + needed[4:]))


GRAPH_FEATURES_SQL = (with_graph(_T, _S, _D, pagerank_ctes(5), degree_ctes(), components_ctes(),
                                 _FEATURES_CTE, recursive=True) + f"""
SELECT {', '.join(('CAST(t.payment_type AS INTEGER) AS payment_type' if c.strip() == 'payment_type'
                   else 't.' + c.strip()) for c in TRIP_COLUMNS.split(','))},
       f.pagerank, f.degree, f.component,
       [CAST(t.trip_distance AS DOUBLE), CAST(t.passenger_count AS DOUBLE), CAST(t.fare_amount AS DOUBLE),
        f.pagerank, CAST(f.degree AS DOUBLE), f.component] AS features
FROM taxi_trips t JOIN feat f ON t.PULocationID = f.id
WHERE t.trip_distance IS NOT NULL AND NOT isnan(t.trip_distance) AND t.passenger_count IS NOT NULL
  AND t.fare_amount IS NOT NULL AND NOT isnan(t.fare_amount) AND t.payment_type IS NOT NULL
  AND f.pagerank IS NOT NULL AND f.degree IS NOT NULL AND f.component IS NOT NULL""")


def _zone_side(spark: SparkSession, tables_dir: str, prefix: str) -> tuple[DataFrame, int]:
    z = zones(spark, tables_dir)
    side = z.select(F.col("LocationID").alias(f"{prefix}zone_id"), F.col("Zone").alias(f"{prefix}zone"),
                    F.col("Borough").alias(f"{prefix}borough"))
    return side, z.count()


def route_counts_with_zone_names(spark: SparkSession, tables_dir: str,
                                 broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Trips per directed route, labelled with both ends' zone names and boroughs."""
    edges = trip_graph(trips(spark, tables_dir), materialize=False).edges
    out = edges
    for prefix, key in (("src_", "src"), ("dst_", "dst")):
        side, rows = _zone_side(spark, tables_dir, prefix)
        if rows <= broadcast_rows:
            side = F.broadcast(side)
        out = out.join(side, out[key] == side[f"{prefix}zone_id"], "left").drop(f"{prefix}zone_id")
    return out.select("src", "dst", "trip_count", "src_zone", "src_borough", "dst_zone", "dst_borough")


ROUTE_COUNTS_WITH_ZONE_NAMES_SQL = """
SELECT r.src, r.dst, r.trip_count, a.Zone AS src_zone, a.Borough AS src_borough,
       b.Zone AS dst_zone, b.Borough AS dst_borough
FROM (SELECT PULocationID AS src, DOLocationID AS dst, COUNT(*) AS trip_count FROM taxi_trips
      WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2) r
LEFT JOIN taxi_zones a ON r.src = a.LocationID
LEFT JOIN taxi_zones b ON r.dst = b.LocationID
"""


def borough_flows(spark: SparkSession, tables_dir: str,
                  broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Trips and mean fare per ordered (pickup borough, drop-off borough) pair.

    Trips are first reduced to one row per location pair (count, fare sum and
    fare count), so the zone lookup joins a table bounded by the number of
    location pairs rather than by the number of trips.  A trip whose zone is
    NULL or absent from the zone table falls under a NULL borough; the mean
    fare skips NULL fares and is NULL when a pair has none.
    """
    df = trips(spark, tables_dir)
    pick, drop = require_role(df, "pickup_location_id"), require_role(df, "dropoff_location_id")
    fare = require_role(df, "fare_amount")
    pairs = (df.groupBy(F.col(pick).alias("src"), F.col(drop).alias("dst"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(fare).cast("double")).alias("fare_sum"),
                  F.count(fare).alias("fare_n")))
    out = pairs
    for prefix, key in (("src_", "src"), ("dst_", "dst")):
        side, rows = _zone_side(spark, tables_dir, prefix)
        if rows <= broadcast_rows:
            side = F.broadcast(side)
        out = out.join(side, out[key] == side[f"{prefix}zone_id"], "left")
    return (out.groupBy(F.col("src_borough").alias("pickup_borough"),
                        F.col("dst_borough").alias("dropoff_borough"))
            .agg(F.sum("n").alias("trip_count"),
                 F.when(F.sum("fare_n") > 0, F.sum("fare_sum") / F.sum("fare_n")).alias("mean_fare")))


BOROUGH_FLOWS_SQL = """
SELECT a.Borough AS pickup_borough, b.Borough AS dropoff_borough, COUNT(*) AS trip_count,
       AVG(t.fare_amount) AS mean_fare
FROM taxi_trips t
LEFT JOIN taxi_zones a ON t.PULocationID = a.LocationID
LEFT JOIN taxi_zones b ON t.DOLocationID = b.LocationID
GROUP BY 1, 2
"""


def zone_vertex_features(spark: SparkSession, tables_dir: str,
                         broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every location vertex with its zone name and borough, PageRank, degree and component."""
    features = vertex_features(trip_graph(trips(spark, tables_dir)), how="left", rounds=5)
    side, rows = _zone_side(spark, tables_dir, "")
    if rows <= broadcast_rows:
        side = F.broadcast(side)
    out = features.join(side, features["id"] == side["zone_id"], "left")
    return out.select("id", F.col("zone").alias("Zone"), F.col("borough").alias("Borough"),
                      "pagerank", "degree", "component")


ZONE_VERTEX_FEATURES_SQL = (with_graph(_T, _S, _D, pagerank_ctes(5), degree_ctes(), components_ctes(),
                                       recursive=True) + """
SELECT v.id, z.Zone, z.Borough, pr.pagerank, deg.degree, cc.component
FROM v LEFT JOIN pr ON v.id = pr.id LEFT JOIN deg ON v.id = deg.id LEFT JOIN cc ON v.id = cc.id
LEFT JOIN taxi_zones z ON v.id = z.LocationID""")


def point_in_time_graph_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with its pickup location's PageRank, degree and component in the graph of all earlier days."""
    df = trips(spark, tables_dir)
    pick, drop, when = (require_role(df, r) for r in ("pickup_location_id", "dropoff_location_id", "pickup_time"))
    return attach_past_features(df, F.to_date(when), pick, drop)


def trip_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations grouped so that trips mostly stay inside a group, starting from the boroughs."""
    pairs = trip_graph(trips(spark, tables_dir)).edges.select("src", "dst", F.col("trip_count").alias("n"))
    boroughs = zones(spark, tables_dir).select(F.col("LocationID").alias("id"), F.col("Borough").alias("group"))
    return communities(pairs, boroughs)
