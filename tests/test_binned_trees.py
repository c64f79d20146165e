"""Tree models fitted on counts of alike rows: the same trees as from the rows themselves, at any number of rows."""

from __future__ import annotations

import math
import random
import sys

import numpy as np
import pytest
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import functions as F

from tripweave.operators import models as ml
from tripweave.operators.binned import CountedRows, _with_draws, bin_edges, with_predictions

NAMES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(3)
    made = [(a, b, 7, int(a + b + draw.gauss(0, 2) > 8)) for a, b in ((round(draw.uniform(0, 10), 1), draw.randint(0, 4)) for _ in range(900))]
    return spark.createDataFrame(made, "a double, b int, c int, y int").cache()


def test_edges_lie_between_values_and_share_rows_out(spark, rows):
    a, b, c = bin_edges(rows, NAMES, 8)
    assert b == [0.5, 1.5, 2.5, 3.5] and len(a) == 7 and a == sorted(a) and len(c) == 1
    values = [r.a for r in rows.collect()]
    sizes = np.histogram(values, [-math.inf, *a, math.inf])[0]
    assert sizes.min() > 80 and sizes.max() < 145
    ends = spark.createDataFrame([(x,) for x in (-math.inf, 1.0, 2.0, math.inf)], "a double")
    assert bin_edges(ends, ["a"], 8) == [[-sys.float_info.max, 1.5, sys.float_info.max]]


def test_more_alike_rows_do_not_enlarge_the_training_table(spark, rows):
    once = CountedRows.of(rows, NAMES, "y").counts
    often = CountedRows.of(rows.crossJoin(spark.range(6)), NAMES, "y").counts
    assert once.count() == often.count() < rows.count()
    assert once.agg(F.sum("__n")).first()[0] * 6 == often.agg(F.sum("__n")).first()[0] == 5400


def test_boosting_on_counts_gives_the_scores_of_boosting_on_rows(rows):
    estimator = ml.boosted_trees("y", rounds=3, max_depth=3)
    counted = ml.fit_pipeline(rows, NAMES, estimator)
    binned = counted.stages[0].transform(rows)
    single = estimator.fit(binned)
    found, want = ([r[0] for r in m.transform(binned).orderBy("a", "b", "y").select(ml.positive_score()).collect()]
                   for m in (counted.stages[-1], single))
    assert found == pytest.approx(want, abs=1e-9)


class Counting(Transformer):
    """Passes on what ``model`` gives, and notes how many rows it was asked about."""

    def __init__(self, model):
        super().__init__()
        self.model, self.asked = model, 0

    def _transform(self, dataset):
        self.asked += dataset.count()
        return self.model.transform(dataset)


def test_alike_rows_are_scored_once_and_all_are_kept(spark, rows):
    model = ml.fit_pipeline(rows, NAMES, ml.boosted_trees("y", rounds=2, max_depth=3))
    often = rows.crossJoin(spark.range(6)).drop("id")
    trees = Counting(model.stages[-1])
    for limit in (10**6, 0):  # combinations sent to every task, and shuffled
        trees.asked = 0
        found = with_predictions(PipelineModel([model.stages[0], trees]), often, limit)
        assert trees.asked < rows.count()
        columns = [*NAMES, "y", "probability", "prediction"]
        assert sorted(found.select(*columns).collect()) == sorted(model.transform(often).select(*columns).collect())


def test_rows_without_a_value_are_scored_where_the_model_keeps_them(spark, rows):
    bins, trees = ml.fit_pipeline(rows, NAMES, ml.random_forest("y", num_trees=3)).stages
    model = PipelineModel([bins.copy({bins.handleInvalid: "keep"}), trees])
    gaps = spark.createDataFrame([(None, 1, 7), (None, 1, 7), (2.0, None, 7), (math.nan, 2, None), (3.0, 1, 7)], "a double, b int, c int")
    found, want = (df.select("b", "c", "prediction").orderBy("b", "c", "prediction").collect()
                   for df in (with_predictions(model, gaps), model.transform(gaps)))
    assert found == want and len(found) == 5


def test_alike_rows_are_drawn_as_often_as_single_ones(spark):
    counts = spark.range(400).select(F.lit(30.0).alias("__n"))
    drawn = np.array([r[0] for r in _with_draws(counts, 20, 1.0, 5).select("__draws").collect()])
    # drawing with replacement: the variance of a sum of 30 single draws is 30, not 30 * 30
    assert drawn.mean() == pytest.approx(30, abs=0.5) and drawn.var() == pytest.approx(30, rel=0.15)


def test_forest_is_saved_with_all_its_trees(rows, scratch):
    forest = ml.fit_pipeline(rows, NAMES, ml.random_forest("y", num_trees=5))
    forest.write().save(f"{scratch}/forest")
    again = PipelineModel.load(f"{scratch}/forest")
    assert again.stages[-1].getNumTrees == 5 and len({t.toDebugString.partition("\n")[2] for t in again.stages[-1].trees}) > 1
    scores = [[r[0] for r in m.transform(rows).orderBy(*NAMES, "y").select(ml.positive_score()).collect()] for m in (forest, again)]
    assert scores[0] == scores[1]
