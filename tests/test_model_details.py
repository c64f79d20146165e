"""Coefficients, learning curves, given network weights and the parameter sweep, on small made-up trips."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tripweave.operators import models as ml
from tripweave.operators import neural as nn
from tripweave.operators.neural import NetworkWeights, score_column

MEASURES = ["trip_distance", "passenger_count", "fare_amount"]


def made_rows(classes: int, count: int = 300):
    draw = random.Random(classes)
    rows = []
    for _ in range(count):
        x = [draw.gauss(0, 1) for _ in range(3)]
        rows.append((*x, min(classes - 1, max(0, round(x[0] + draw.gauss(0, 1) + (classes - 1) / 2)))))
    return rows


@pytest.mark.parametrize("classes", [2, 3])
def test_coefficients_are_the_most_likely_ones(spark, classes):
    rows = made_rows(classes)
    names = ["a", "b", "c"]
    model = ml.fit_pipeline(spark.createDataFrame(rows, "a double, b double, c double, y int"), names, ml.logistic_regression("y"))
    table = {(r["class"], r["term"]): r["coefficient"] for r in ml.coefficients(model.stages[-1], names, spark).collect()}
    assert {k for k, _ in table} == ({1} if classes == 2 else {0, 1, 2})
    x = np.column_stack([np.array(rows)[:, :3], np.ones(len(rows))])
    y = np.array(rows)[:, 3].astype(int)
    weights = np.array([[table.get((k, t), 0.0) for t in (*names, "intercept")] for k in range(classes)])
    odds = np.exp(x @ weights.T)
    # where the likelihood is greatest, its gradient is zero
    gradient = (odds / odds.sum(axis=1, keepdims=True) - np.eye(classes)[y]).T @ x / len(rows)
    assert np.abs(gradient).max() < 1e-3
    if classes > 2:
        assert np.abs(weights[:, :3].sum(axis=0)).max() < 1e-6


def test_boosting_curve_is_the_loss_after_each_tree(spark):
    df = spark.createDataFrame(made_rows(2), "a double, b double, c double, y int")
    model = ml.fit_pipeline(df, ["a", "b", "c"], ml.boosted_trees("y", rounds=4, max_depth=2))
    assembled, boosted = model.stages[0].transform(df), model.stages[-1]
    found = {r["step"]: r["loss"] for r in ml.boosting_curve(boosted, assembled, "features", "y").collect()}
    rows = [(r["features"], r["y"]) for r in assembled.collect()]
    margins = [0.0] * len(rows)
    for step, (tree, weight) in enumerate(zip(boosted.trees, boosted.treeWeights), start=1):
        margins = [m + weight * tree.predict(features) for m, (features, _) in zip(margins, rows)]
        p = [1 / (1 + math.exp(-2 * m)) for m in margins]
        assert found[step] == pytest.approx(-sum(math.log(q if y else 1 - q) for q, (_, y) in zip(p, rows)) / len(rows))
    assert len(found) == 4


def test_given_weights_score_rows(spark):
    net = NetworkWeights(w1=np.array([[1.0, -2.0], [0.5, 0.0]]), b1=np.array([0.5, -1.0]), w2=np.array([2.0, -3.0]), b2=0.25)
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 4.0), (4.0, 1.0)], "a double, b double")
    logits = [2 * 1.5 + 0.25, 0.25, 2 * 2.5 - 3 * 1.0 + 0.25]
    assert [r[0] for r in df.select(score_column(["a", "b"], net)).collect()] == pytest.approx([1 / (1 + math.exp(-z)) for z in logits])


def test_network_passes_over_equal_rows_once(spark, monkeypatch):
    rows = made_rows(2, 40)
    df = spark.createDataFrame(rows * 5 + rows[:10], "a double, b double, c double, y int")
    names, passes = ["a", "b", "c"], []

    def counted(data, *args):
        passes.append(data.count())
        return single(data, *args)

    single = nn.loss_and_gradient
    monkeypatch.setattr(nn, "loss_and_gradient", counted)
    _, losses = nn.train_network(df, names, "y", steps=1, track_loss=True)
    assert passes == [40]
    n, loss, gradient = single(df, names, "y", nn.initial_weights(3))
    n_alike, loss_alike, gradient_alike = single(ml.alike_rows(df), names, "y", nn.initial_weights(3), "__n")
    assert (n, loss) == (n_alike, pytest.approx(loss_alike)) and np.allclose(gradient, gradient_alike)
