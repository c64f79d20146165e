"""Chains of rows: legs of one vehicle that follow each other without a break.

A vehicle may have any number of legs, so its legs are not sorted in one task.
Legs are sorted across the cluster; only the shards' last legs are compared
with the first ones of the next shard (see :mod:`tripweave.operators.ordered`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweave.operators.ordered import in_shards, running_total

ORDER = ["vehicle_id", "depart_at", "leg_id"]


def _with_leg_before(sharded: DataFrame) -> DataFrame:
    """Add ``before``: the vehicle and destination of the leg before this one; NULL for the very first leg."""
    last = F.struct("vehicle_id", "dest_place")
    ends = sharded.groupBy("shard").agg(F.max_by(last, F.struct(*ORDER)).alias("end"))
    # one row for each partition
    carried = ends.select("shard", F.lag("end").over(Window.orderBy("shard")).alias("carried"))
    return sharded.join(F.broadcast(carried), "shard").withColumn(
        "before", F.coalesce(F.lag(last).over(Window.partitionBy("shard").orderBy(*ORDER)), "carried")).drop("carried")


def vehicle_tours(legs: DataFrame) -> DataFrame:
    """One row per tour: legs of a vehicle, each starting where the one before it ended.

    Legs are ordered by ``depart_at``, then ``leg_id``.  A NULL destination ends the tour.  Columns:
    first_leg_id, vehicle_id, n_legs, start_place, started_at, end_place, ended_at, distance_km and
    fare (sums without NULLs) and ``moved_from``, where the vehicle's leg before the tour had ended.
    Ids of legs must be unique.
    """
    columns = [*ORDER, "origin_place", "dest_place", "arrive_at", "distance_km", "fare"]
    known = _with_leg_before(in_shards(legs.select(*columns), ORDER))
    of_vehicle = F.when(F.col("before.vehicle_id") == F.col("vehicle_id"), F.col("before.dest_place"))
    marked = known.withColumn("moved_from", of_vehicle).drop("before").withColumn(
        "starts", F.when(F.col("moved_from") == F.col("origin_place"), 0).otherwise(1))
    numbered = running_total(marked, "starts", ORDER, "tour")
    first, last = (F.struct("depart_at", "leg_id", *more) for more in (["origin_place", "moved_from"], ["dest_place", "arrive_at"]))
    tours = numbered.groupBy("vehicle_id", "tour").agg(
        F.min(first).alias("first"), F.max(last).alias("last"), F.count(F.lit(1)).alias("n_legs"),
        F.sum("distance_km").alias("distance_km"), F.sum("fare").alias("fare"))
    return tours.select(
        F.col("first.leg_id").alias("first_leg_id"), "vehicle_id", "n_legs", F.col("first.origin_place").alias("start_place"),
        F.col("first.depart_at").alias("started_at"), F.col("last.dest_place").alias("end_place"),
        F.col("last.arrive_at").alias("ended_at"), "distance_km", "fare", F.col("first.moved_from").alias("moved_from"))
