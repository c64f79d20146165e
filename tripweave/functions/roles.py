"""Binding columns to roles.

Trip files spell their columns differently across sources and years.  A role
is bound to the first candidate present, compared without case; candidate
order decides, not column order, and the table's own spelling is returned.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Candidate column names per role, in priority order.
ROLE_CANDIDATES: dict[str, tuple[str, ...]] = {
    "trip_distance": ("trip_distance", "tripdistance", "trip_distance_miles"),
    "passenger_count": ("passenger_count", "passengercount"),
    "fare_amount": ("fare_amount", "fare"),
    "payment_type": ("payment_type", "paymenttype", "payment"),
    "pickup_location_id": ("pickup_location_id", "PULocationID", "pickup_locationid", "pickup"),
    "dropoff_location_id": ("dropoff_location_id", "DOLocationID", "dropoff_locationid", "dropoff"),
    "pickup_time": ("pickup_time", "tpep_pickup_datetime", "pickup_datetime"),
}


class MissingRoleError(ValueError):
    """A required role has none of its candidate columns in the table."""


def choose_column(columns: Sequence[str], candidates: Iterable[str]) -> str | None:
    """First candidate present in ``columns`` (case-insensitive), in the table's spelling."""
    by_lower: dict[str, str] = {}
    for name in columns:
        by_lower.setdefault(name.lower(), name)
    for candidate in candidates:
        if candidate and candidate.lower() in by_lower:
            return by_lower[candidate.lower()]
    return None


def bind_roles(df: DataFrame, roles: Iterable[str] | None = None,
               required: Iterable[str] = ()) -> dict[str, str]:
    """Map each role to the column of ``df`` that plays it.

    Roles without a candidate are left out, unless ``required`` names them, in
    which case a :class:`MissingRoleError` lists the candidates tried.
    """
    wanted = list(roles) if roles is not None else list(ROLE_CANDIDATES)
    bound: dict[str, str] = {}
    for role in dict.fromkeys(list(wanted) + list(required)):
        found = choose_column(df.columns, ROLE_CANDIDATES[role])
        if found is not None:
            bound[role] = found
        elif role in required:
            raise MissingRoleError(
                f"no column for role '{role}': tried {list(ROLE_CANDIDATES[role])} "
                f"in {df.columns}")
    return bound


def require_role(df: DataFrame, role: str) -> str:
    """The column bound to ``role``; raises naming the candidates if there is none."""
    return bind_roles(df, [role], required=[role])[role]


def conform(df: DataFrame, roles: Iterable[str] | None = None,
            required: Iterable[str] = ()) -> DataFrame:
    """Rename bound role columns to their role names, keeping every column in place."""
    bound = bind_roles(df, roles, required)
    renames = {column: role for role, column in bound.items()}
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in df.columns])
