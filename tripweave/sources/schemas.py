"""Declared schemas of the tables the jobs read.

Reading with a declared schema gives every file the same column types and lets
Spark prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRIP_SCHEMA = _schema(
    ("VendorID", IntegerType()),
    ("tpep_pickup_datetime", TimestampType()),
    ("tpep_dropoff_datetime", TimestampType()),
    ("passenger_count", LongType()),
    ("trip_distance", DoubleType()),
    ("RatecodeID", LongType()),
    ("store_and_fwd_flag", StringType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("payment_type", LongType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("Airport_fee", DoubleType()),
)

ZONE_SCHEMA = _schema(
    ("LocationID", IntegerType()),
    ("Borough", StringType()),
    ("Zone", StringType()),
    ("service_zone", StringType()),
)

LEG_SCHEMA = _schema(
    ("leg_id", LongType()),
    ("vehicle_id", LongType()),
    ("origin_place", LongType()),
    ("dest_place", LongType()),
    ("origin_zone", IntegerType()),
    ("dest_zone", IntegerType()),
    ("depart_at", TimestampType()),
    ("arrive_at", TimestampType()),
    ("recorded_at", TimestampType()),
    ("distance_km", DoubleType()),
    ("fare", DoubleType()),
    ("passengers", IntegerType()),
    ("status", StringType()),
)

SCORE_SCHEMA = _schema(
    ("run_name", StringType()),
    ("model", StringType()),
    ("feature_set", StringType()),
    ("row_key", LongType()),
    ("label", IntegerType()),
    ("score", DoubleType()),
    ("scored_at", TimestampType()),
)

SCHEMAS = {
    "taxi_trips": TRIP_SCHEMA,
    "taxi_zones": ZONE_SCHEMA,
    "vehicle_legs": LEG_SCHEMA,
    "trip_scores": SCORE_SCHEMA,
}
