"""Joining per-vertex graph features back onto trips (or legs).

The feature table has one row per vertex.  It is broadcast when the exact
vertex count is at most ``broadcast_rows``, so the trip side is never
shuffled and a hot pickup zone costs nothing extra; beyond that the join is a
shuffle join that adaptive execution splits on skewed keys.  Every trip is
kept (left join); a NULL or unseen key gets NULL features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.operators.graph import DEFAULT_BROADCAST_ROWS

FEATURE_COLUMNS = ("pagerank", "degree", "component")


def attach_features(rows: DataFrame, features: DataFrame, key_col: str, feature_rows: int,
                    prefix: str = "", columns: Sequence[str] = FEATURE_COLUMNS,
                    component_as_double: bool = True, how: str = "left",
                    broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Append ``columns`` of the ``features`` row whose ``id`` equals ``rows[key_col]``."""
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    key = f"__{prefix}feature_id"
    picked = [F.col("id").alias(key)]
    for name in columns:
        value = F.col(name)
        if name == "component" and component_as_double:
            value = value.cast("double")
        picked.append(value.alias(prefix + name))
    side = features.select(*picked)
    if feature_rows <= broadcast_rows:
        side = F.broadcast(side)
    joined = rows.join(side, rows[key_col] == side[key], how)
    return joined.drop(key)
