"""Running plain-SQL statements of results in DuckDB and comparing them with Spark output."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("taxi_trips", "taxi_zones", "vehicle_legs", "trip_scores")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        scale = max(1.0, abs(value))
        return round(value / scale, digits) * scale if scale > 1e6 else round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "toArray"):
        return tuple(_norm(float(v), digits) for v in value.toArray())
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return value


def rows_of_spark(df, digits: int = 6) -> Counter:
    """Rows of ``df``; timestamps are compared as microseconds since the epoch (any year)."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampNTZType, TimestampType

    cols = [F.unix_micros(F.col(f"`{f.name}`").cast("timestamp")).alias(f.name)
            if isinstance(f.dataType, (TimestampType, TimestampNTZType)) else F.col(f"`{f.name}`")
            for f in df.schema.fields]
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.select(*cols).collect())


def rows_of_sql(con, sql: str, digits: int = 6) -> Counter:
    """Rows of ``sql``; timestamps become microseconds since the epoch, as in :func:`rows_of_spark`."""
    described = con.execute(f"DESCRIBE ({sql})").fetchall()
    picks = [f'epoch_us("{name}") AS "{name}"' if "TIMESTAMP" in str(kind).upper() else f'"{name}"'
             for name, kind, *_ in described]
    wrapped = f"SELECT {', '.join(picks)} FROM ({sql})"
    return Counter(tuple(_norm(v, digits) for v in row) for row in con.execute(wrapped).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in spark ({sum((a - b).values())}): {only_a}\nonly in sql ({sum((b - a).values())}): {only_b}"
