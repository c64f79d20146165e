"""Classifier presets on MLlib, their coefficients, and per-round training loss.

The presets carry the settings of the workflow: a default logistic
regression, a 50-tree random forest (depth 5, 32 bins, Gini, bootstrap) and
50 rounds of logistic gradient boosting (depth 6, step 0.3).  All of them
train distributed on the executors; only fitted parameters reach the driver.
Seeds are always passed, since PySpark's default seed changes between
processes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier, LogisticRegression,
                                       LogisticRegressionModel, RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tripweave.functions.columns import clipped_log_loss
from tripweave.operators.binned import TREE_MODELS, CountedRows

SEED = 42
FEATURES = "features"


def assembler(inputs: Sequence[str], output: str = FEATURES) -> VectorAssembler:
    """Numeric columns to one vector column, in order; a NULL or NaN input is an error."""
    return VectorAssembler(inputCols=list(inputs), outputCol=output, handleInvalid="error")


def logistic_regression(label_col: str, features_col: str = FEATURES) -> LogisticRegression:
    """Default logistic regression: intercept, no penalty, standardised, 100 rounds, tol 1e-6."""
    return LogisticRegression(featuresCol=features_col, labelCol=label_col, maxIter=100, regParam=0.0,
                              elasticNetParam=0.0, tol=1e-6, fitIntercept=True, standardization=True,
                              family="auto")


def random_forest(label_col: str, features_col: str = FEATURES, num_trees: int = 50,
                  max_depth: int = 5, max_bins: int = 32, seed: int = SEED) -> RandomForestClassifier:
    """Random forest with Gini impurity and bootstrap samples."""
    return RandomForestClassifier(featuresCol=features_col, labelCol=label_col, numTrees=num_trees,
                                  maxDepth=max_depth, maxBins=max_bins, impurity="gini",
                                  bootstrap=True, featureSubsetStrategy="auto", seed=seed)


def boosted_trees(label_col: str, features_col: str = FEATURES, rounds: int = 50, max_depth: int = 6,
                  step: float = 0.3, seed: int = SEED) -> GBTClassifier:
    """Gradient-boosted trees for logistic loss on 0/1 labels, all rows each round."""
    return GBTClassifier(featuresCol=features_col, labelCol=label_col, maxIter=rounds,
                         maxDepth=max_depth, stepSize=step, lossType="logistic",
                         subsamplingRate=1.0, featureSubsetStrategy="all", seed=seed,
                         checkpointInterval=10)


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal a training set out by its rows' content, in a fixed order.

    Tree models sample rows by partition and position.  Dealt out like this, the
    same rows give the same trees whatever the file layout and number of cores.
    ``partitions`` defaults to ``spark.sql.shuffle.partitions``.
    """
    count = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(count, *df.columns).sortWithinPartitions(*df.columns)


def alike_rows(df: DataFrame, count: str = "__n") -> DataFrame:
    """The different rows of ``df``, each with the number of times it occurs in the column ``count``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).cast("double").alias(count))


def fit_pipeline(df: DataFrame, inputs: Sequence[str], estimator, partitions: int | None = None) -> PipelineModel:
    """Fit assembler plus ``estimator`` on ``df``, cached for the fit and released after.

    Tree models are fitted on counts of alike rows instead (see :mod:`tripweave.operators.binned`).
    """
    if isinstance(estimator, TREE_MODELS):
        return CountedRows.of(df, inputs, estimator.getLabelCol(), estimator.getMaxBins()).fit(estimator)
    columns = [*inputs, estimator.getLabelCol()]
    data = spread(df.select(*dict.fromkeys(columns)), partitions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=[assembler(inputs, estimator.getFeaturesCol()), estimator]).fit(data)
    finally:
        data.unpersist()


@dataclass(frozen=True)
class PipelineFit:
    """``estimator`` on the ``inputs`` columns; ``fit`` runs :func:`fit_pipeline`."""

    inputs: Sequence[str]
    estimator: object

    def fit(self, df: DataFrame) -> PipelineModel:
        return fit_pipeline(df, self.inputs, self.estimator)


def class_probabilities(scored: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``probability`` as an array indexed by class and an int ``prediction``."""
    return scored.select(*keep, vector_to_array("probability").alias("probability"),
                         F.col("prediction").cast("int").alias("prediction"))


def positive_score(prob_col: str = "probability") -> Column:
    """Probability of class 1 from a probability vector."""
    return vector_to_array(prob_col)[1]


def binary_scores(scored: DataFrame, keep: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """``keep`` columns plus ``score`` (probability of 1) and ``prediction`` (score above threshold)."""
    return (scored.select(*keep, positive_score().alias("score"))
            .withColumn("prediction", (F.col("score") > F.lit(threshold)).cast("int")))


def coefficients(model: LogisticRegressionModel, terms: Sequence[str], spark=None) -> DataFrame:
    """``(class, term, coefficient)`` for every class row of the model, plus its 'intercept' term.

    A binomial model has one row of coefficients, which belongs to class 1;
    a multinomial model has one per class.
    """
    matrix = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    binomial = matrix.shape[0] == 1
    rows = []
    for k in range(matrix.shape[0]):
        cls = 1 if binomial else k
        for j, term in enumerate(terms):
            rows.append((cls, term, float(matrix[k, j])))
        rows.append((cls, "intercept", float(intercepts[k])))
    schema = StructType([StructField("class", IntegerType()), StructField("term", StringType()),
                         StructField("coefficient", DoubleType())])
    session = spark or _session()
    return session.createDataFrame(rows, schema)


def _session():
    from pyspark.sql import SparkSession
    return SparkSession.getActiveSession()


def boosting_curve(model: GBTClassificationModel, df: DataFrame, features_col: str, label_col: str,
                   eps: float = 1e-15) -> DataFrame:
    """``(step, loss)``: mean clipped log loss of the first ``step`` trees, for every step.

    The margin after ``k`` trees is the weighted sum of their predictions and
    the probability of 1 is ``1 / (1 + exp(-2 * margin))``, as the boosted
    model scores.  Rows with the same features and label are scored once.
    Each keeps a running margin, and one aggregation averages the losses of all
    steps in one pass over ``df``.
    """
    alike = df.groupBy(features_col, F.col(label_col).cast("double").alias("__y")).agg(F.count(F.lit(1)).alias("__n"))
    scored = alike.withColumn("__margin0", F.lit(0.0))
    for k, (tree, weight) in enumerate(zip(model.trees, model.treeWeights), start=1):
        tree = tree.copy().setFeaturesCol(features_col).setPredictionCol("__tree")
        scored = tree.transform(scored).withColumn(
            f"__margin{k}", F.col(f"__margin{k - 1}") + F.lit(float(weight)) * F.col("__tree")).drop("__tree", "rawPrediction")
    steps = range(1, len(model.trees) + 1)
    losses = scored.agg(*((F.sum(F.col("__n") * clipped_log_loss(
        F.col("__y"), F.lit(1.0) / (F.lit(1.0) + F.exp(-2.0 * F.col(f"__margin{k}"))), eps)) / F.sum("__n")).alias(str(k)) for k in steps))
    per_step = F.explode(F.array(*(F.struct(F.lit(k).alias("step"), F.col(str(k)).alias("loss")) for k in steps)))
    return losses.select(per_step.alias("s")).select("s.step", "s.loss")
