"""Exchanged inputs: every value is kept, and only inputs that a model uses matter to it."""

from __future__ import annotations

import random

import numpy as np

from tripweave.operators.importance import exchange_importance, with_partners
from tripweave.operators.neural import NeuralClassifierModel, NetworkWeights
from tripweave.plans.model_jobs import default_models, feature_importance


def test_every_row_is_drawn_once(spark):
    rows = [(i % 7, i) for i in range(300)] + [(1, 1)] * 50
    paired = with_partners(spark.createDataFrame(rows, "a int, b int"), ["a", "b"]).collect()
    assert sorted((r.a, r.b) for r in paired) == sorted(tuple(r.partner) for r in paired) == sorted(rows)
    assert sum((r.a, r.b) == tuple(r.partner) for r in paired) < 40


def test_only_used_inputs_matter(spark):
    """A hand-set network that scores by ``x`` alone."""
    draw = random.Random(5)
    rows = [(int(x > 0.5), x, draw.random(), 3.0) for x in (draw.random() for _ in range(400))]
    test = spark.createDataFrame(rows, "label int, x double, y double, same double")
    weights = NetworkWeights(w1=np.array([[1.0, 0.0, 0.0]]), b1=np.zeros(1), w2=np.ones(1), b2=0.0)
    model = NeuralClassifierModel(inputCols=["x", "y", "same"], weights=weights.flat().tolist(), hidden=1)
    groups = {"x": ["x"], "y": ["y"], "same": ["same"], "both": ["x", "same"]}
    found = {r.feature: r for r in exchange_importance({"net": model}, test, "label", ["x", "y", "same"], groups).collect()}
    assert all(r.auc == 1.0 and r.n_test == 400 and r.auc_drop == r.auc - r.shuffled_auc for r in found.values())
    assert found["y"].auc_drop == found["same"].auc_drop == 0.0
    assert 0.4 < found["x"].auc_drop < 0.6 and found["both"].auc_drop == found["x"].auc_drop


def test_every_model_and_feature_is_reported(spark, tiny):
    found = feature_importance(spark, tiny, default_models(forest_trees=3, boosting_rounds=2)).collect()
    assert len({(r.model, r.feature) for r in found}) == len(found) == 3 * 7
    assert len({r.n_test for r in found}) == 1 and len({(r.model, r.auc) for r in found}) == 3
