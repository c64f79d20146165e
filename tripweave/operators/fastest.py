"""Fastest ways through a graph of timed steps, from one place to all that can be reached.

Every round extends the routes that became faster in the round before by one
step and keeps the fastest for each place, so a round reads only steps that
can still improve something.  There are as many rounds as the longest of the
fastest routes has steps, not as many as there are places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from tripweave.operators.graph import DEFAULT_BROADCAST_ROWS
from tripweave.session import cut_lineage


def mean_step_seconds(legs: DataFrame, src: str, dst: str, started: str, ended: str) -> DataFrame:
    """``(src, dst, seconds)``: mean duration per ordered pair of places.

    Rows without a place or a time, and rows that end before they start, are left out.
    """
    micros = F.unix_micros(ended) - F.unix_micros(started)
    return (legs.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (micros >= 0))
            .groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
            .agg((F.avg(micros) / 1e6).alias("seconds")))


def fastest_routes(steps: DataFrame, start: int | str, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``(place, seconds, via_place)`` for ``start`` and every place that a chain of steps reaches from it.

    ``steps`` are ``(src, dst, seconds)`` with no negative time.  ``via_place`` is the place before
    on a fastest route, NULL for ``start``; going back along it always ends at ``start``.
    """
    place = steps.schema["src"].dataType
    steps = cut_lineage(steps.where("src != dst").select("src", "dst", F.col("seconds").alias("step")))
    schema = StructType([StructField("place", place), StructField("seconds", DoubleType()),
                         StructField("improved", BooleanType()), StructField("via_place", place)])
    reached, improved = steps.sparkSession.createDataFrame([(start, 0.0, True, None)], schema), 1
    while improved:
        front = reached.where("improved").select(F.col("place").alias("src"), "seconds")
        front = F.broadcast(front) if improved <= broadcast_rows else front
        offers = steps.join(front, "src").select(
            F.col("dst").alias("place"), (F.col("seconds") + F.col("step")).alias("seconds"),
            F.lit(True).alias("improved"), F.col("src").alias("via_place"))
        known = reached.withColumn("improved", F.lit(False))
        # among equal times the known route stays, so no place is ever reached through itself
        fastest = F.min(F.struct("seconds", "improved", "via_place")).alias("fastest")
        reached = cut_lineage(known.unionByName(offers).groupBy("place").agg(fastest).select("place", "fastest.*"))
        improved = reached.where("improved").count()
    return reached.drop("improved")
