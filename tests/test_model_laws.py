"""Samples, splits, updates and models, checked by round trips, brute force and held-out accuracy.

All rows are built here: small synthetic trips whose payment type follows
the fare, plus rows with NULL and NaN measures.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tripweave.functions.columns import row_hash
from tripweave.operators import models as ml
from tripweave.operators.neural import NeuralClassifier, initial_weights, loss_and_gradient
from tripweave.operators.prepare import baseline_training_set, sample_rows, split_rows
from tripweave.plans.trip_jobs import store_and_correct
from tripweave.sources.tables import update_where

SCHEMA = StructType([StructField("trip_distance", DoubleType()), StructField("passenger_count", LongType()),
                     StructField("fare_amount", DoubleType()), StructField("payment_type", LongType())])


def _trips(n=600, seed=5):
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        distance = float(rng.uniform(0.2, 20))
        fare = 3.0 + 2.5 * distance + float(rng.normal(0, 1))
        label = 1 if fare > 25 else 2
        rows.append((round(distance, 2), int(rng.integers(0, 5)), round(fare, 2), label))
    rows += [(None, 1, 10.0, 1), (float("nan"), 1, 10.0, 1), (1.0, None, 5.0, 2),
             (1.0, 1, None, 2), (1.0, 1, 5.0, None), (1.0, 0, 5.0, 2), (1.0, 0, 5.0, 2)]
    return rows


@pytest.fixture(scope="module")
def trips(spark):
    return spark.createDataFrame(_trips(), SCHEMA)


def test_split_is_a_partition_of_the_rows(trips):
    split = split_rows(trips, 0.25, seed=3)
    train = split.where("split = 'train'").drop("split")
    test = split.where("split = 'test'").drop("split")
    assert train.count() + test.count() == trips.count()
    # repr keeps NaN rows comparable (NaN != NaN as a float).
    assert sorted(repr(tuple(r)) for r in train.union(test).collect()) == sorted(repr(tuple(r)) for r in trips.collect())
    share = test.count() / trips.count()
    assert 0.15 < share < 0.35


def test_split_does_not_depend_on_partitioning(trips):
    a = sorted(repr(tuple(r)) for r in split_rows(trips, 0.25, seed=3).collect())
    b = sorted(repr(tuple(r)) for r in split_rows(trips.repartition(7), 0.25, seed=3).collect())
    assert a == b


def test_sample_is_bounded_subset_and_repeatable(trips):
    first = [tuple(r) for r in sample_rows(trips, 50, seed=9).collect()]
    again = [tuple(r) for r in sample_rows(trips.repartition(5), 50, seed=9).collect()]
    assert len(first) == 50
    assert sorted(first, key=repr) == sorted(again, key=repr)
    every = {repr(tuple(r)) for r in trips.collect()}
    assert all(repr(r) in every for r in first)
    assert len(sample_rows(trips, 10_000).collect()) == trips.count()


def test_sample_holds_the_lowest_hashes_of_all_rows(spark):
    rows = spark.range(5_000).select((F.col("id") % 1_000).alias("k"))  # every row five times
    hashes = sorted(r[0] for r in rows.select(row_hash(["k"], 7)).collect())
    for n in (0, 1, 12, 4_000):
        assert sorted(r[0] for r in sample_rows(rows, n).select(row_hash(["k"], 7)).collect()) == hashes[:n]


def test_update_where_leaves_unmatched_and_null_rows(trips):
    updated = update_where(trips, "passenger_count = 0", {"passenger_count": "1"})
    assert updated.schema == trips.schema
    assert updated.count() == trips.count()
    before = [r.passenger_count for r in trips.collect()]
    after = [r.passenger_count for r in updated.collect()]
    assert after == [1 if p == 0 else p for p in before]


def test_store_and_correct_round_trip(spark, trips, scratch):
    stored = store_and_correct(spark, trips, f"{scratch}/trips")
    assert stored.where("passenger_count = 0").count() == 0
    assert stored.count() == trips.count()
    want = update_where(trips, "passenger_count = 0", {"passenger_count": "1"})
    assert sorted(repr(tuple(r)) for r in stored.collect()) == sorted(repr(tuple(r)) for r in want.collect())


def test_training_set_drops_incomplete_rows(trips):
    rows = baseline_training_set(trips).collect()
    assert len(rows) == 600 + 2
    assert all(len(r.features) == 3 and not any(math.isnan(x) for x in r.features) for r in rows)


def _numpy_loss(x, y, w1, b1, w2, b2, eps=1e-15):
    hidden = np.maximum(x @ w1.T + b1, 0.0)
    p = 1.0 / (1.0 + np.exp(-(hidden @ w2 + b2)))
    p = np.clip(p, eps, 1 - eps)
    return float(np.mean(-(y * np.log(p) + (1 - y) * np.log(1 - p))))


@pytest.mark.parametrize("partitions", [1, 7])
def test_network_gradient_matches_finite_differences(spark, partitions):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(40, 3))
    y = (x[:, 0] - x[:, 2] > 0).astype(float)
    df = spark.createDataFrame([(*map(float, row), int(t)) for row, t in zip(x, y)], ["a", "b", "c", "y"])
    df = df.unionByName(df.limit(1).withColumn("b", F.lit(None).cast("double"))).repartition(partitions)
    weights = initial_weights(3, hidden=4, seed=1)
    n, loss, grad = loss_and_gradient(df, ["a", "b", "c"], "y", weights)
    assert n == 40
    flat = weights.flat()
    w = type(weights).from_flat
    assert loss == pytest.approx(_numpy_loss(x, y, *_parts(w(flat, 3, 4))), rel=1e-9)
    step = 1e-6
    for i in range(len(flat)):
        up, down = flat.copy(), flat.copy()
        up[i] += step
        down[i] -= step
        numeric = (_numpy_loss(x, y, *_parts(w(up, 3, 4))) - _numpy_loss(x, y, *_parts(w(down, 3, 4)))) / (2 * step)
        assert grad[i] == pytest.approx(numeric, abs=1e-6)


def _parts(weights):
    return weights.w1, weights.b1, weights.w2, weights.b2


def _held_out_accuracy(model, test, label):
    scored = model.transform(test)
    if "probability" in scored.columns:
        scored = ml.binary_scores(scored, [label])
    return scored.select(F.avg(((F.col("score") > 0.5).cast("int") == F.col(label)).cast("double"))).first()[0]


@pytest.fixture(scope="module")
def binary_sets(trips):
    data = (baseline_training_set(trips).withColumn("y", (F.col("payment_type") == 1).cast("int")))
    split = split_rows(data.drop("features"), 0.3, seed=4)
    return split.where("split = 'train'"), split.where("split = 'test'")


@pytest.mark.parametrize("make", [
    lambda: ml.logistic_regression("y"),
    lambda: ml.random_forest("y", num_trees=10),
    lambda: ml.boosted_trees("y", rounds=10, max_depth=3),
])
def test_mllib_models_learn_the_fare_rule(binary_sets, make):
    train, test = binary_sets
    inputs = ["trip_distance", "passenger_count", "fare_amount"]
    model = ml.fit_pipeline(train, inputs, make())
    assert _held_out_accuracy(model, test, "y") > 0.9


def test_network_learns_the_fare_rule(binary_sets):
    train, test = binary_sets
    inputs = ["trip_distance", "passenger_count", "fare_amount"]
    model = NeuralClassifier(inputCols=inputs, labelCol="y", steps=150, learningRate=0.05).fit(train)
    assert _held_out_accuracy(model, test, "y") > 0.85
