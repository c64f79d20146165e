"""Saved graph features: reloading, unseen locations, text ids, and numbering across partitions."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from tripweave.operators.ordered import dense_numbers
from tripweave.plans.new_trip_jobs import ARRIVED_FROM, fit_graph_model, score_trips, stored_and_new

TRIPS = ("tpep_pickup_datetime timestamp, PULocationID int, DOLocationID int, trip_distance double, "
         "passenger_count long, fare_amount double, payment_type long")


def made_trips(count: int = 400):
    draw = random.Random(3)
    start = ARRIVED_FROM - timedelta(days=5)
    rows = []
    for i in range(count):
        fare = draw.uniform(3, 60)
        rows.append((start + timedelta(minutes=20 * i), draw.randint(1, 9), draw.randint(1, 9), fare / 3, 1, fare, 1 + (fare > 30)))
    late = ARRIVED_FROM + timedelta(hours=1)
    return rows + [(late, 77, 1, 2.0, 1, 9.0, 1), (late, None, 1, 2.0, 1, 9.0, 1), (late, 3, None, float("nan"), 1, 9.0, 1),
                   (start, 50, None, 2.0, 1, 9.0, 1), (start, 3, 4, 2.0, None, 9.0, 1)]


def test_reloaded_graph_model_gives_the_same_scores(spark, scratch):
    stored, new = stored_and_new(spark.createDataFrame(made_trips(), TRIPS))
    model = fit_graph_model(stored, num_trees=5)
    before = sorted(map(repr, score_trips(model, new).collect()))
    model.write().save(f"{scratch}/model")
    after = score_trips(PipelineModel.load(f"{scratch}/model"), new)
    assert sorted(map(repr, after.collect())) == before and len(before) == new.count()
    assert after.columns == [*new.columns, "pagerank", "degree", "component", "probability", "prediction"]
    odd = {r["PULocationID"]: r for r in after.where("PULocationID is null or PULocationID = 77 or isnan(trip_distance)").collect()}
    assert odd[77]["pagerank"] is None and odd[77]["prediction"] is None and odd[None]["probability"] is None
    assert odd[3]["pagerank"] is not None and odd[3]["probability"] is None
    right = after.where("prediction is not null").agg(F.avg((F.col("prediction") == F.col("payment_type")).cast("int"))).first()[0]
    assert right > 0.9


def test_numbers_follow_the_order_of_the_values(spark):
    values = [f"P{i}" for i in range(3_000)] + ["é", "", "P1"]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "name string").repartition(13)
    found = {r["name"]: r["number"] for r in dense_numbers(df, "name").collect()}
    assert found == {v: i for i, v in enumerate(sorted(set(values)))}
    assert dense_numbers(df.limit(0), "name").collect() == []


def test_no_new_trips(spark):
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    stored, new = stored_and_new(spark.createDataFrame([(start, 1, 2, 1.0, 1, 5.0, 1), (start, 2, 1, 9.0, 1, 50.0, 2)], TRIPS))
    assert score_trips(fit_graph_model(stored, num_trees=2), new).collect() == []
