"""Trip files that name their columns differently, written here, load as one table."""

from __future__ import annotations

import pytest

from tripweave.functions.roles import MissingRoleError
from tripweave.sources.trip_files import read_trip_files

TRIP = {"VendorID": 1, "trip_distance": 2.5, "passenger_count": 1, "fare_amount": 9.0, "payment_type": 2, "PULocationID": 4, "DOLocationID": 7}
TYPES = {"VendorID": "int", "trip_distance": "double", "passenger_count": "long", "fare_amount": "double", "payment_type": "long",
         "PULocationID": "int", "DOLocationID": "int", "fare": "double", "tip_amount": "double"}


def write_trip(spark, path, renamed=None, extra=None, without=()):
    trip = {k: v for k, v in TRIP.items() if k not in without} | (extra or {})
    schema = ", ".join(f"`{(renamed or {}).get(k, k)}` {TYPES[k]}" for k in reversed(trip))
    spark.createDataFrame([tuple(reversed(trip.values()))], schema).write.parquet(path)
    return path


def test_every_file_is_bound_by_its_own_names(spark, scratch):
    short = {"trip_distance": "TripDistance", "passenger_count": "PASSENGERCOUNT", "fare_amount": "fare", "payment_type": "payment",
             "PULocationID": "pickup", "DOLocationID": "dropoff"}
    loaded = read_trip_files(spark, [write_trip(spark, f"{scratch}/own"), write_trip(spark, f"{scratch}/short", short),
                                     write_trip(spark, f"{scratch}/two_fares", extra={"fare": 99.0, "tip_amount": 1.0}),
                                     write_trip(spark, f"{scratch}/lower", {c: c.lower() for c in TRIP})])
    assert loaded.columns[:5] == ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance"]
    assert "fare" not in loaded.columns and len(loaded.columns) == 19
    rows = loaded.select("VendorID", "trip_distance", "passenger_count", "fare_amount", "payment_type", "pickup_location_id",
                         "dropoff_location_id").collect()
    assert [tuple(r) for r in rows] == [tuple(TRIP.values())] * 4
    assert sorted(r[0] or 0 for r in loaded.select("tip_amount").collect()) == [0, 0, 0, 1.0]


def test_a_file_without_a_role_names_the_candidates(spark, scratch):
    path = write_trip(spark, f"{scratch}/bad", without=["PULocationID"])
    with pytest.raises(MissingRoleError, match="pickup_locationid"):
        read_trip_files(spark, [write_trip(spark, f"{scratch}/good"), path])
    with pytest.raises(ValueError):
        read_trip_files(spark, [])
