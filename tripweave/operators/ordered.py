"""Values that depend on row order, for groups too large for one task.

A window over a whole group sorts the group in one task.  Here rows are sorted
across the cluster instead: ranges of the order become shards, windows run
inside a shard, and what one shard needs to know of the shards before it
travels in a table with at most one row for each shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripweave.session import cut_lineage


def in_shards(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """``df`` stored in ranges of ``order``, numbered in that order by the added column ``shard``."""
    return cut_lineage(df.repartitionByRange(*order).withColumn("shard", F.spark_partition_id()))


def running_total(sharded: DataFrame, value: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to this one, in the order of the shards."""
    per_shard = sharded.groupBy("shard").agg(F.sum(value).alias("__own"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each partition, so the unpartitioned window and the broadcast stay small
    offsets = per_shard.select("shard", F.coalesce(F.sum("__own").over(before), F.lit(0)).alias("__before"))
    inside = Window.partitionBy("shard").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (sharded.withColumn(name, F.sum(value).over(inside)).join(F.broadcast(offsets), "shard")
            .withColumn(name, F.col(name) + F.col("__before")).drop("__before"))


def dense_numbers(df: DataFrame, column: str, name: str = "number") -> DataFrame:
    """``(column, name)``: the distinct non-NULL values of ``column``, numbered from 0 in their order.

    The numbers depend on the values alone, not on files, partitions or runs.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct().withColumn("__one", F.lit(1).cast("long"))
    numbered = running_total(in_shards(values, [column]), "__one", [column], name)
    return numbered.select(column, (F.col(name) - 1).alias(name))
