"""Trip files under other column names, the stored table's update, and the layout of training rows."""

from __future__ import annotations

import pytest

from tripweave.functions.roles import MissingRoleError
from tripweave.operators.models import spread
from tripweave.plans import trip_jobs
from tripweave.sources import tables


@pytest.fixture()
def trips(spark, tiny):
    return spark.read.parquet(f"{tiny}/taxi_trips.parquet")


def test_other_spellings_keep_their_values(spark, trips, scratch):
    trips.withColumnsRenamed({"PULocationID": "Pickup", "fare_amount": "fare"}).write.parquet(f"{scratch}/taxi_trips.parquet")
    loaded = trip_jobs.trip_ingest(spark, scratch)
    expected = trips.withColumnsRenamed({"PULocationID": "pickup_location_id", "DOLocationID": "dropoff_location_id"})
    assert sorted(loaded.columns) == sorted(expected.columns)
    assert loaded.select(expected.columns).exceptAll(expected).isEmpty()
    assert loaded.count() == expected.count()


def test_first_candidate_wins_whatever_the_column_order(spark, trips, scratch):
    trips.selectExpr("*", "PULocationID + 1000 as pickup_location_id").write.parquet(f"{scratch}/taxi_trips.parquet")
    ends = trip_jobs.project_endpoints(spark, scratch)
    least = ends.selectExpr(f"min(`{ends.columns[0]}`)").first()[0]
    assert least > 1000


def test_missing_role_names_what_was_tried(spark, trips, scratch):
    trips.drop("payment_type").write.parquet(f"{scratch}/taxi_trips.parquet")
    with pytest.raises(MissingRoleError, match="paymenttype"):
        trip_jobs.trip_ingest(spark, scratch)


def test_preview_shows_five_whole_trips(spark, tiny, trips):
    shown = trip_jobs.preview_rows(spark, tiny)
    assert shown.columns == trips.columns and shown.count() == 5


def test_failed_update_leaves_the_table(spark, scratch):
    path = f"{scratch}/t"
    spark.sql("select 0 as n union all select 2").write.parquet(path)
    with pytest.raises(Exception):
        tables.update_table(spark, path, "n = 0", {"n": "raise_error('broken on purpose')"})
    assert sorted(r.n for r in spark.read.parquet(path).collect()) == [0, 2]


def test_update_keeps_the_version_before(spark, scratch):
    path = f"{scratch}/t"
    spark.sql("select 0 as n union all select 2 union all select null").write.parquet(path)
    before = tables.update_table(spark, path, "n = 0", {"n": "1"})
    assert {r.n for r in spark.read.parquet(path).collect()} == {1, 2, None}
    assert {r.n for r in spark.read.parquet(before).collect()} == {0, 2, None}


def test_training_layout_ignores_how_rows_arrive(spark):
    rows = spark.range(500).selectExpr("id % 37 as a", "id as b")
    layouts = [spread(rows.repartition(n), 4).selectExpr("spark_partition_id() as p", "*").collect() for n in (1, 7)]
    assert layouts[0] == layouts[1]
