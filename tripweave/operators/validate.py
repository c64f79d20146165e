"""Checking raw rows before they are stored: copies folded, faults named, bad rows kept apart."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def checked_rows(rows: DataFrame, faults: Mapping[str, Column]) -> DataFrame:
    """One row per distinct row, with ``copies`` and ``reasons``, the names of the faults it has.

    NULL equals NULL, NaN equals NaN and -0.0 equals 0.0.  ``reasons`` is an empty array for a row
    without fault and keeps the order of ``faults``.  A condition that is NULL is no fault.  Copies
    are counted inside each task first, so a row sent very often costs one row in the shuffle.
    """
    named = F.array_compact(F.array(*(F.when(condition, F.lit(name)) for name, condition in faults.items())))
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")).withColumn("reasons", named)


def store_checked(checked: DataFrame, path: str) -> tuple[str, str]:
    """Write the rows of :func:`checked_rows` to two tables below ``path`` in one pass; return their folders.

    Rows without a fault go to the first table, the others to the second.
    """
    kind = F.when(F.size("reasons") == 0, ACCEPTED).otherwise(QUARANTINED)
    checked.withColumn("outcome", kind).write.partitionBy("outcome").parquet(path)
    return f"{path}/outcome={ACCEPTED}", f"{path}/outcome={QUARANTINED}"


def read_checked(spark: SparkSession, path: str, schema) -> DataFrame:
    """Both tables written by :func:`store_checked`, as one."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
