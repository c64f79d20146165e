"""Streams that stop, see more files, and go on: results equal those of one run over everything."""

from __future__ import annotations

import pytest

from tripweave.plans import location_graph_jobs, trip_jobs
from tripweave.streaming import jobs


@pytest.fixture()
def arriving(spark, tiny, scratch):
    """The trips in two halves; the second is added by calling the returned function."""
    trips = spark.read.parquet(f"{tiny}/taxi_trips.parquet")
    late = "xxhash64(tpep_pickup_datetime, PULocationID, fare_amount) % 2 = 0"
    folder = f"{scratch}/arriving"
    trips.where(f"not ({late})").coalesce(1).write.parquet(folder)
    return folder, lambda: trips.where(late).coalesce(1).write.mode("append").parquet(folder)


def same_rows(left, right):
    return left.exceptAll(right.select(left.columns)).isEmpty() and left.count() == right.count()


def test_route_counts_resume(spark, tiny, arriving, scratch):
    folder, add = arriving
    jobs.streaming_route_counts(spark, tiny, f"{scratch}/out", source_path=folder)
    add()
    result = jobs.streaming_route_counts(spark, tiny, f"{scratch}/out", source_path=folder)
    assert same_rows(result, location_graph_jobs.location_graph_edges(spark, tiny))


def test_append_resumes_without_loss_or_repeats(spark, tiny, arriving, scratch):
    folder, add = arriving
    jobs.streaming_trip_table_append(spark, tiny, f"{scratch}/out", source_path=folder)
    add()
    result = jobs.streaming_trip_table_append(spark, tiny, f"{scratch}/out", source_path=folder)
    assert result.count() == trip_jobs.trips(spark, tiny).count()


@pytest.mark.parametrize("job", [jobs.streaming_score_trips, jobs.streaming_enrich_trips])
def test_model_and_features_outlive_a_restart(spark, tiny, arriving, scratch, job):
    """After the first run the stored trips change; the second run must not notice."""
    folder, add = arriving
    stored = f"{scratch}/stored"
    spark.read.parquet(f"{tiny}/taxi_trips.parquet").write.parquet(f"{stored}/taxi_trips.parquet")
    job(spark, stored, f"{scratch}/out", source_path=folder)
    spark.read.parquet(f"{tiny}/taxi_trips.parquet").limit(300).write.mode("overwrite").parquet(f"{stored}/taxi_trips.parquet")
    add()
    resumed = job(spark, stored, f"{scratch}/out", source_path=folder)
    at_once = job(spark, tiny, f"{scratch}/other")
    assert same_rows(resumed, at_once)


def test_empty_source_gives_an_empty_table(spark, scratch):
    spark.sparkContext._jvm.java.io.File(f"{scratch}/none").mkdirs()
    for job in (jobs.streaming_route_counts, jobs.streaming_trip_table_append):
        assert job(spark, scratch, f"{scratch}/{job.__name__}", source_path=f"{scratch}/none").isEmpty()
