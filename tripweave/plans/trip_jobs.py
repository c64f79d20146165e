"""Jobs over the trip table: loading, summaries, projections, cleaning, the stored-table update.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``taxi_trips.parquet`` (and ``taxi_zones.parquet`` where named), and returns
a DataFrame.  The ``*_SQL`` constants state the same results in plain SQL
over tables registered under their own names; the test suite runs them in
DuckDB and compares.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripweave.functions.roles import bind_roles, choose_column, conform, require_role
from tripweave.operators.prepare import (baseline_training_set, drop_incomplete,
                                         drop_incomplete_subset, feature_array, int_label,
                                         model_columns, sample_rows, split_rows)
from tripweave.operators.summaries import count_by, mean_by
from tripweave.operators.validate import checked_rows, read_checked, store_checked
from tripweave.session import work_path
from tripweave.sources.tables import read_stored, read_table, update_table, update_where, write_table

TRIP_COLUMNS = ("VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, "
                "trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, "
                "payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
                "improvement_surcharge, total_amount, congestion_surcharge, Airport_fee")

# The correction the stored-table update applies: zero passengers become one.
ZERO_PASSENGERS = "passenger_count = 0"
ONE_PASSENGER = {"passenger_count": "1"}

SAMPLE_ROWS = 5000
SAMPLE_SEED = 7
SPLIT_SEED = 17
TEST_FRACTION = 0.2


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip table read with its declared schema."""
    return read_table(spark, tables_dir, "taxi_trips")


# --- load -------------------------------------------------------------------------------

def trip_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip, with role columns bound by candidate order and renamed to their roles."""
    roles = ("trip_distance", "passenger_count", "fare_amount", "payment_type",
             "pickup_location_id", "dropoff_location_id")
    return conform(trips(spark, tables_dir), roles, required=roles)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` trips, unordered, for a first look."""
    return trips(spark, tables_dir).limit(n)


# --- summaries ---------------------------------------------------------------------------

def avg_distance_by_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trip distance per passenger count; NULL counts form a group."""
    df = trips(spark, tables_dir)
    bound = bind_roles(df, ["trip_distance", "passenger_count"],
                       required=["trip_distance", "passenger_count"])
    return (mean_by(df, [bound["passenger_count"]], bound["trip_distance"], "avg_trip_distance")
            .withColumnRenamed(bound["passenger_count"], "passenger_count"))


AVG_DISTANCE_BY_PASSENGERS_SQL = """
SELECT passenger_count, AVG(trip_distance) AS avg_trip_distance
FROM taxi_trips
GROUP BY passenger_count
"""


def corrected_avg_distance_by_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trip distance per passenger count after zero passengers are corrected to one."""
    corrected = update_where(trips(spark, tables_dir), ZERO_PASSENGERS, ONE_PASSENGER)
    return mean_by(corrected, ["passenger_count"], "trip_distance", "avg_trip_distance")


CORRECTED_AVG_DISTANCE_BY_PASSENGERS_SQL = """
SELECT CASE WHEN passenger_count = 0 THEN 1 ELSE passenger_count END AS passenger_count,
       AVG(trip_distance) AS avg_trip_distance
FROM taxi_trips
GROUP BY 1
"""


def count_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per ordered (pickup, drop-off) pair, NULL ends included."""
    df = trips(spark, tables_dir)
    pick, drop = require_role(df, "pickup_location_id"), require_role(df, "dropoff_location_id")
    return count_by(df, [pick, drop], "trip_count", rename={pick: "src", drop: "dst"})


COUNT_BY_ROUTE_SQL = """
SELECT PULocationID AS src, DOLocationID AS dst, COUNT(*) AS trip_count
FROM taxi_trips
GROUP BY PULocationID, DOLocationID
"""


def hourly_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per ordered (pickup, drop-off) pair and pickup hour, NULL ends and times included.

    The batch form of the per-window route counts kept by the streaming job:
    one partial-then-final aggregation on (src, dst, hour), so a hot route
    is combined inside each map task before the shuffle.
    """
    df = trips(spark, tables_dir)
    pick, drop = require_role(df, "pickup_location_id"), require_role(df, "dropoff_location_id")
    when = require_role(df, "pickup_time")
    return (df.select(F.col(pick).alias("src"), F.col(drop).alias("dst"),
                      F.date_trunc("hour", F.col(when)).alias("hour"))
            .groupBy("src", "dst", "hour").agg(F.count(F.lit(1)).alias("trip_count")))


HOURLY_ROUTE_COUNTS_SQL = """
SELECT PULocationID AS src, DOLocationID AS dst,
       CAST(date_trunc('hour', tpep_pickup_datetime) AS TIMESTAMP) AS hour, COUNT(*) AS trip_count
FROM taxi_trips
GROUP BY 1, 2, 3
"""


# --- projections and predicates ------------------------------------------------------------

def project_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, dst, weight)`` per trip; the weight is the fare, or 1 without a fare column."""
    df = trips(spark, tables_dir)
    pick, drop = require_role(df, "pickup_location_id"), require_role(df, "dropoff_location_id")
    fare = choose_column(df.columns, ("fare_amount", "fare"))
    weight = F.col(fare).cast("double") if fare else F.lit(1.0)
    return df.select(F.col(pick).alias("src"), F.col(drop).alias("dst"), weight.alias("weight"))


PROJECT_ENDPOINTS_SQL = """
SELECT PULocationID AS src, DOLocationID AS dst, fare_amount AS weight FROM taxi_trips
"""


def zero_passenger_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips the stored-table update corrects: passenger count exactly 0."""
    return trips(spark, tables_dir).where(F.expr(ZERO_PASSENGERS))


ZERO_PASSENGER_TRIPS_SQL = f"SELECT {TRIP_COLUMNS} FROM taxi_trips WHERE passenger_count = 0"


def union_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup and drop-off ids stacked in one column: two rows per trip, NULLs kept."""
    df = trips(spark, tables_dir)
    pick, drop = require_role(df, "pickup_location_id"), require_role(df, "dropoff_location_id")
    return df.select(F.explode(F.array(pick, drop)).alias("id"))


UNION_ENDPOINTS_SQL = """
SELECT PULocationID AS id FROM taxi_trips
UNION ALL
SELECT DOLocationID AS id FROM taxi_trips
"""


def distinct_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct location ids at either end, NULL included once."""
    return union_endpoints(spark, tables_dir).distinct()


DISTINCT_LOCATIONS_SQL = """
SELECT DISTINCT id FROM (
  SELECT PULocationID AS id FROM taxi_trips
  UNION ALL
  SELECT DOLocationID AS id FROM taxi_trips)
"""


_COMPLETE_WHERE = """trip_distance IS NOT NULL AND NOT isnan(trip_distance)
  AND passenger_count IS NOT NULL
  AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
  AND payment_type IS NOT NULL"""


def drop_incomplete_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four model columns of trips that have all four."""
    return drop_incomplete(trips(spark, tables_dir))


DROP_INCOMPLETE_SQL = f"""
SELECT trip_distance, passenger_count, fare_amount, payment_type
FROM taxi_trips
WHERE {_COMPLETE_WHERE}
"""


def drop_incomplete_subset_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that have all four model columns, with every column kept."""
    return drop_incomplete_subset(trips(spark, tables_dir))


DROP_INCOMPLETE_SUBSET_SQL = f"SELECT {TRIP_COLUMNS} FROM taxi_trips WHERE {_COMPLETE_WHERE}"


# --- training sets ---------------------------------------------------------------------------

def baseline_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete trips with an int label and ``features = [distance, passengers, fare]``."""
    return baseline_training_set(trips(spark, tables_dir))


BASELINE_FEATURES_SQL = f"""
SELECT trip_distance, passenger_count, fare_amount,
       CAST(payment_type AS INTEGER) AS payment_type,
       [CAST(trip_distance AS DOUBLE), CAST(passenger_count AS DOUBLE),
        CAST(fare_amount AS DOUBLE)] AS features
FROM taxi_trips
WHERE {_COMPLETE_WHERE}
  AND payment_type BETWEEN -2147483648 AND 2147483647
"""


def training_sample(spark: SparkSession, tables_dir: str, n: int = SAMPLE_ROWS,
                    seed: int = SAMPLE_SEED) -> DataFrame:
    """At most ``n`` complete trips for one-machine training, the same rows on every run."""
    df = trips(spark, tables_dir)
    distance, passengers, fare, payment = model_columns(df)
    complete = df.select(distance, passengers, fare, payment).dropna()
    chosen = sample_rows(complete, n, seed)
    return (chosen.select(feature_array([distance, passengers, fare]).alias("features"),
                          int_label(payment).alias("payment_type"))
            .where(F.col("payment_type").isNotNull()))


def train_test_split(spark: SparkSession, tables_dir: str, test_fraction: float = TEST_FRACTION,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Complete trips labelled 'train' or 'test' by a seeded hash of their own values."""
    complete = drop_incomplete_subset(trips(spark, tables_dir))
    return split_rows(complete, test_fraction, seed)


# --- the stored table -----------------------------------------------------------------------

def store_and_correct(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` with ``df``, reread it, correct zero passengers, reread."""
    write_table(df, path, fmt=fmt, mode="overwrite")
    stored = read_stored(spark, path, fmt)
    passengers = require_role(stored, "passenger_count")
    update_table(spark, path, f"`{passengers}` = 0", {passengers: "1"}, fmt=fmt)
    return read_stored(spark, path, fmt)


def stored_trip_table_update(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store all trips as a table, correct zero passengers to one in place, return the stored rows."""
    target = path or work_path(spark, "stored_trips")
    return store_and_correct(spark, trips(spark, tables_dir), target)


STORED_TRIP_TABLE_UPDATE_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       CASE WHEN passenger_count = 0 THEN 1 ELSE passenger_count END AS passenger_count,
       trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, Airport_fee
FROM taxi_trips
"""


def stored_trip_table_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """What each version of the stored trip table holds, read from both versions after the correction.

    Version 0 is the table as written, version 1 the one with zero passengers corrected to one.
    """
    target, df = path or work_path(spark, "stored_trips"), trips(spark, tables_dir)
    passengers = F.col(require_role(df, "passenger_count"))
    write_table(df, target)
    before = update_table(spark, target, passengers == 0, {require_role(df, "passenger_count"): "1"})

    def version(number: int, operation: str, location: str) -> DataFrame:
        return read_stored(spark, location).agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(passengers == 0).alias("zero_passengers")).select(
            F.lit(number).alias("version"), F.lit(operation).alias("operation"), "n_rows", "zero_passengers")

    versions = version(0, "write", before).unionByName(version(1, "update", target))  # two rows
    corrected = F.lag("zero_passengers").over(Window.orderBy("version"))
    return versions.select("version", "operation", "n_rows", F.coalesce(corrected, "n_rows").alias("n_changed"), "zero_passengers")


STORED_TRIP_TABLE_HISTORY_SQL = """
SELECT 0 AS version, 'write' AS operation, COUNT(*) AS n_rows, COUNT(*) AS n_changed,
       COUNT(*) FILTER (passenger_count = 0) AS zero_passengers FROM taxi_trips
UNION ALL SELECT 1, 'update', COUNT(*), COUNT(*) FILTER (passenger_count = 0), 0 FROM taxi_trips
"""


# --- checked trips ---------------------------------------------------------------------------

MONTH = (datetime(2024, 1, 1, tzinfo=timezone.utc), datetime(2024, 2, 1, tzinfo=timezone.utc))


def trip_faults(df: DataFrame, month: tuple[datetime, datetime] = MONTH) -> dict[str, Column]:
    """What makes a trip invalid, by name: picked up outside the month, ended before it started, or no location."""
    start, end = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    pickup, dropoff = (F.col(require_role(df, role)) for role in ("pickup_location_id", "dropoff_location_id"))
    return {"outside_month": (start < F.lit(month[0])) | (start >= F.lit(month[1])),
            "ends_before_start": end < start,
            "no_location": pickup.isNull() | dropoff.isNull()}


def validated_trip_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store each valid trip once and the rest apart with reasons; return the rows of both tables.

    Trips that were sent repeatedly are one row with their number of ``copies``.
    """
    df = trips(spark, tables_dir)
    checked = checked_rows(df, trip_faults(df))
    target = path or work_path(spark, "checked_trips")
    store_checked(checked, target)
    return read_checked(spark, target, checked.schema)


VALIDATED_TRIP_TABLE_SQL = f"""
SELECT {TRIP_COLUMNS}, COUNT(*) AS copies, list_filter([
         CASE WHEN tpep_pickup_datetime < TIMESTAMPTZ '2024-01-01 00:00:00+00'
                OR tpep_pickup_datetime >= TIMESTAMPTZ '2024-02-01 00:00:00+00' THEN 'outside_month' END,
         CASE WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'ends_before_start' END,
         CASE WHEN PULocationID IS NULL OR DOLocationID IS NULL THEN 'no_location' END], lambda x: x IS NOT NULL) AS reasons
FROM taxi_trips GROUP BY {TRIP_COLUMNS}
"""


# --- zones -----------------------------------------------------------------------------------

def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_zones")
