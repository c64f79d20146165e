"""Trip files of different makers as one table.

Every file names its columns in its own way.  Each is bound by its own names,
so one file's spelling never decides how another is read, and the results are
stacked under the canonical names.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.functions.roles import ROLE_CANDIDATES, bind_roles, choose_column
from tripweave.sources.schemas import TRIP_SCHEMA
from tripweave.sources.tables import table_schema

ROLES = ("trip_distance", "passenger_count", "fare_amount", "payment_type", "pickup_location_id", "dropoff_location_id")


def with_canonical_names(trips: DataFrame) -> DataFrame:
    """The declared trip columns in their declared order: roles under their own names, others as declared.

    A role takes the first of its candidate names that ``trips`` has, in any letter case; further
    candidates and unknown columns are not handed on.  Declared columns that are absent are NULL.
    Raises :class:`~tripweave.functions.roles.MissingRoleError` if a role has no column.
    """
    bound = bind_roles(trips, ROLES, required=ROLES)
    columns = []
    for field in TRIP_SCHEMA:
        role = next((r for r in ROLES if field.name in ROLE_CANDIDATES[r]), None)
        own = bound[role] if role else choose_column(trips.columns, [field.name])
        value = F.col(f"`{own}`") if own else F.lit(None)
        columns.append(value.cast(field.dataType).alias(role or field.name))
    return trips.select(*columns)


def read_trip_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """All trips of the given Parquet files in one table with canonical names, repeated rows kept.

    A path may also be a folder whose files share one spelling.  Only the files' footers are read
    to bind their columns.
    """
    if not paths:
        raise ValueError("no trip files given")
    files = [with_canonical_names(spark.read.schema(table_schema(spark, path, "taxi_trips")).parquet(path)) for path in paths]
    return reduce(DataFrame.unionByName, files)
