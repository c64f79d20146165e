"""Streaming versions of the trip, leg and scored-run jobs.

Each job reads its table as a file stream, runs until it has caught up with
every file present, and returns the stored result.  Called again with the
same ``out_dir`` it resumes from its checkpoint: rows already processed are
neither lost nor counted again.  ``source_path`` points a job at a folder
that files keep arriving in; ``max_files_per_trigger`` bounds the size of a
micro-batch.

No watermark is set anywhere: the results are defined over every row that
arrives, however late, so aggregates keep one state row per key (passenger
count, route, edge, run) and deduplication keeps every key it has seen.
Keyed state is spread over the shuffle partitions; the session built by
``tripweave.session.build_session`` keeps it in RocksDB, off the JVM heap.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.functions.columns import clipped_log_loss
from tripweave.functions.roles import require_role
from tripweave.operators import models as ml
from tripweave.operators.enrich import attach_features
from tripweave.operators.graph import graph_from_routes, pagerank, vertex_features
from tripweave.operators.prepare import binary_label, model_columns
from tripweave.operators.summaries import count_by, mean_by
from tripweave.plans import location_graph_jobs as loc
from tripweave.plans import trip_jobs as tj
from tripweave.sources.tables import path_exists, store_once, update_where
from tripweave.streaming.runner import (BATCH, append_to_files, latest_per_key,
                                        run_until_caught_up, run_update_log, stream_paths,
                                        stream_source, write_batch)


def _trips(spark: SparkSession, tables_dir: str, max_files: int | None, source: str | None) -> DataFrame:
    return stream_source(spark, tables_dir, "taxi_trips", max_files, source)


def _legs(spark: SparkSession, tables_dir: str, max_files: int | None, source: str | None) -> DataFrame:
    return stream_source(spark, tables_dir, "vehicle_legs", max_files, source)


# --- running aggregates ------------------------------------------------------------------------

def streaming_avg_distance_by_passengers(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                         max_files_per_trigger: int | None = None,
                                         source_path: str | None = None) -> DataFrame:
    """Mean trip distance per passenger count over every trip that has arrived."""
    paths = stream_paths(spark, "avg_distance_by_passengers", out_dir)
    trips = _trips(spark, tables_dir, max_files_per_trigger, source_path)
    passengers = require_role(trips, "passenger_count")
    distance = require_role(trips, "trip_distance")
    run_update_log(mean_by(trips, [passengers], distance, "avg_trip_distance"), paths)
    return latest_per_key(spark, paths, [passengers], ["avg_trip_distance"])


def streaming_route_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None,
                           source_path: str | None = None) -> DataFrame:
    """Trips per directed (pickup, drop-off) route with both ends known, over every arrived trip."""
    paths = stream_paths(spark, "route_counts", out_dir)
    trips = _trips(spark, tables_dir, max_files_per_trigger, source_path)
    pick, drop = require_role(trips, "pickup_location_id"), require_role(trips, "dropoff_location_id")
    known = trips.where(F.col(pick).isNotNull() & F.col(drop).isNotNull())
    run_update_log(count_by(known, [pick, drop], "trip_count", rename={pick: "src", drop: "dst"}), paths)
    return latest_per_key(spark, paths, ["src", "dst"], ["trip_count"])


def streaming_leg_edges(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None,
                        source_path: str | None = None) -> DataFrame:
    """Legs per directed (origin, destination) place edge, late rows included."""
    paths = stream_paths(spark, "leg_edges", out_dir)
    legs = _legs(spark, tables_dir, max_files_per_trigger, source_path)
    known = legs.where(F.col("origin_place").isNotNull() & F.col("dest_place").isNotNull())
    counts = count_by(known, ["origin_place", "dest_place"], "trip_count",
                      rename={"origin_place": "src", "dest_place": "dst"})
    run_update_log(counts, paths)
    return latest_per_key(spark, paths, ["src", "dst"], ["trip_count"])


def streaming_leg_degrees(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None,
                          source_path: str | None = None) -> DataFrame:
    """Distinct edges in plus out per place; a repeated edge is deduplicated before it is counted."""
    paths = stream_paths(spark, "leg_degrees", out_dir)
    legs = _legs(spark, tables_dir, max_files_per_trigger, source_path)
    edges = (legs.where(F.col("origin_place").isNotNull() & F.col("dest_place").isNotNull())
             .select(F.col("origin_place").alias("src"), F.col("dest_place").alias("dst"))
             .dropDuplicates(["src", "dst"]))
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    run_update_log(ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree")), paths)
    return latest_per_key(spark, paths, ["id"], ["degree"])


def streaming_run_log_loss(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None,
                           source_path: str | None = None) -> DataFrame:
    """Usable rows and mean clipped log loss per run; a (run_name, row_key) pair counts once."""
    paths = stream_paths(spark, "run_log_loss", out_dir)
    scores = stream_source(spark, tables_dir, "trip_scores", max_files_per_trigger, source_path)
    usable = (scores.where(F.col("label").isNotNull() & F.col("score").isNotNull() & ~F.isnan("score"))
              .dropDuplicates(["run_name", "row_key"])
              .withColumn("y", (F.col("label") == 1).cast("double")))
    per_run = usable.groupBy("run_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg(clipped_log_loss(F.col("y"), F.col("score"))).alias("log_loss"))
    run_update_log(per_run, paths)
    return latest_per_key(spark, paths, ["run_name"], ["n", "log_loss"])


# --- appended rows -----------------------------------------------------------------------------

def streaming_distinct_locations(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None,
                                 source_path: str | None = None) -> DataFrame:
    """Each location seen at either end of an arrived trip, appended once when first seen."""
    paths = stream_paths(spark, "distinct_locations", out_dir)
    trips = _trips(spark, tables_dir, max_files_per_trigger, source_path)
    pick, drop = require_role(trips, "pickup_location_id"), require_role(trips, "dropoff_location_id")
    ids = (trips.select(F.explode(F.array(pick, drop)).alias("id")).where(F.col("id").isNotNull())
           .dropDuplicates(["id"]).withColumn("type", F.lit("location")))
    return append_to_files(ids, paths)


# Every arrived trip once per occurrence, columns as stored.
ARRIVED_TRIPS_SQL = f"SELECT {tj.TRIP_COLUMNS} FROM taxi_trips"


def streaming_trip_table_append(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None,
                                source_path: str | None = None) -> DataFrame:
    """Every arriving trip appended once to a stored table; a restart writes no batch twice."""
    paths = stream_paths(spark, "trip_table_append", out_dir)
    return append_to_files(_trips(spark, tables_dir, max_files_per_trigger, source_path), paths)


def streaming_zero_passenger_fix(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None,
                                 source_path: str | None = None) -> DataFrame:
    """Arriving trips stored with zero passenger counts set to one (NULL stays NULL)."""
    paths = stream_paths(spark, "zero_passenger_fix", out_dir)
    trips = _trips(spark, tables_dir, max_files_per_trigger, source_path)
    passengers = require_role(trips, "passenger_count")
    return append_to_files(update_where(trips, f"`{passengers}` = 0", {passengers: "1"}), paths)


def _fit_card_forest(trips: DataFrame) -> PipelineModel:
    distance, passengers, fare, payment = model_columns(trips)
    inputs = [distance, passengers, fare]
    rows = trips.select(*inputs, payment).dropna().withColumn("label", binary_label(payment, 1))
    return ml.fit_pipeline(rows, inputs, ml.random_forest("label"))


def streaming_score_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          model_path: str | None = None, max_files_per_trigger: int | None = None,
                          source_path: str | None = None) -> DataFrame:
    """Complete arriving trips scored by a saved baseline forest of card payment.

    Without ``model_path`` the first run fits the forest on the stored trips and
    saves it next to the output; a restart finds it there, so one output table
    holds the scores of one model.
    """
    paths = stream_paths(spark, "score_trips", out_dir)
    if model_path is None:
        model_path = paths.sink.rsplit("/", 1)[0] + "/model"
        store_once(spark, model_path, lambda path: _fit_card_forest(tj.trips(spark, tables_dir)).save(path))
    model = PipelineModel.load(model_path)
    trips = _trips(spark, tables_dir, max_files_per_trigger, source_path)
    distance, passengers, fare, payment = model_columns(trips)
    inputs = [distance, passengers, fare]
    complete = trips.select(*inputs, payment).dropna(subset=inputs + [payment])
    return append_to_files(ml.binary_scores(model.transform(complete), inputs + [payment]), paths)


def streaming_enrich_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None,
                           source_path: str | None = None) -> DataFrame:
    """Arriving trips with their pickup's graph features, computed once beforehand from the stored trips.

    The feature table (one row per location) is saved next to the output by the
    first run and reused by every later one.  It is a static side joined to every
    micro-batch, broadcast under the same checked size limit as
    in batch enrichment.
    """
    paths = stream_paths(spark, "enrich_trips", out_dir)
    features_path = paths.sink.rsplit("/", 1)[0] + "/features"
    store_once(spark, features_path, lambda path: vertex_features(
        loc.trip_graph(tj.trips(spark, tables_dir)), how="left", rounds=5).write.parquet(path))
    features = spark.read.parquet(features_path)
    trips = _trips(spark, tables_dir, max_files_per_trigger, source_path)
    pick = require_role(trips, "pickup_location_id")
    return append_to_files(attach_features(trips, features, pick, features.count()), paths)


# --- recomputed per batch ----------------------------------------------------------------------

def streaming_location_pagerank(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None, rounds: int = 5,
                                source_path: str | None = None) -> DataFrame:
    """PageRank over all trips seen so far, recomputed after every micro-batch.

    Each batch's routes are logged under its batch id; the graph is then the
    distinct routes of every logged batch up to this one, and its ranks are
    written next to them.  A replayed batch rewrites both, so a restart gives
    the same ranks.
    """
    paths = stream_paths(spark, "location_pagerank", out_dir)
    ranks_dir = paths.sink.rsplit("/", 1)[0] + "/ranks"
    trips = _trips(spark, tables_dir, max_files_per_trigger, source_path)
    pick, drop = require_role(trips, "pickup_location_id"), require_role(trips, "dropoff_location_id")
    routes = trips.select(F.col(pick).alias("src"), F.col(drop).alias("dst"))

    def log_routes_and_rank(batch: DataFrame, batch_id: int) -> None:
        write_batch(count_by(batch, ["src", "dst"], "trip_count"), paths.sink, batch_id)
        seen = spark.read.parquet(paths.sink).where(F.col(BATCH) <= batch_id)
        graph = graph_from_routes(seen.groupBy("src", "dst").agg(F.sum("trip_count").alias("trip_count")))
        write_batch(pagerank(graph, max_iter=rounds), ranks_dir, batch_id)

    writer = (routes.writeStream.outputMode("append").foreachBatch(log_routes_and_rank)
              .option("checkpointLocation", paths.checkpoint))
    run_until_caught_up(writer)
    if not path_exists(spark, ranks_dir):  # no trip has arrived yet
        return spark.createDataFrame([], f"id {dict(routes.dtypes)['src']}, pagerank double")
    latest = spark.read.parquet(ranks_dir).agg(F.max(BATCH)).first()[0]
    return spark.read.parquet(ranks_dir).where(F.col(BATCH) == latest).select("id", "pagerank")
