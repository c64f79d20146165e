"""Grouped summaries.

Both are hash aggregates with a map-side partial step, so a hot key (one
passenger count, one busy route) is combined inside each input task before
the shuffle and never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mean_by(df: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """Mean of ``value`` per group of ``keys``; NULL keys form a group, NULL values are skipped."""
    return df.groupBy(*keys).agg(F.avg(F.col(value).cast("double")).alias(alias))


def count_by(df: DataFrame, keys: Sequence[str], alias: str = "trip_count",
             rename: dict[str, str] | None = None) -> DataFrame:
    """Number of rows per group of ``keys``, optionally renaming the key columns."""
    rename = rename or {}
    cols = [F.col(k).alias(rename.get(k, k)) for k in keys]
    out_keys = [rename.get(k, k) for k in keys]
    return df.select(*cols).groupBy(*out_keys).agg(F.count(F.lit(1)).alias(alias))
