"""Jobs that train and score classifiers of payment type, with and without graph features.

Two training sets feed every model.  The baseline set holds complete trips
(distance, passengers, fare and payment type all present) with the three
measures as features.  The graph set adds the pickup location's PageRank,
degree and component from the whole trip graph and drops rows lacking any
of them.  Multi-class jobs predict payment type as a class index; binary
jobs predict card payment (payment type 1).
"""

from __future__ import annotations

import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tripweave.functions.roles import require_role
from tripweave.operators import compare as cmp
from tripweave.operators import evaluate as ev
from tripweave.operators import models as ml
from tripweave.operators import neural as nn
from tripweave.operators.binned import with_predictions
from tripweave.operators.enrich import attach_features
from tripweave.operators.graph import build_graph, vertex_features
from tripweave.operators.importance import exchange_importance
from tripweave.operators.prepare import (GRAPH_FEATURES, binary_label, int_label, model_columns,
                                         split_rows)
from tripweave.plans import location_graph_jobs as loc
from tripweave.plans import trip_jobs as tj
from tripweave.session import cut_lineage, work_path

CARD = 1
TEST_FRACTION = 0.2
SPLIT_SEED = 17


# --- training sets -----------------------------------------------------------------------------

def baseline_set(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str], str]:
    """Complete trips: the three measures and payment type as an int class index."""
    df = tj.trips(spark, tables_dir)
    distance, passengers, fare, payment = model_columns(df)
    rows = (df.select(distance, passengers, fare, payment)
            .dropna(subset=[distance, passengers, fare, payment])
            .withColumn(payment, int_label(payment))
            .where(F.col(payment).isNotNull()))
    return rows, [distance, passengers, fare], payment


def graph_set(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str], str]:
    """Complete trips with their pickup's 5-round PageRank, degree and component; incomplete rows dropped."""
    enriched = loc.graph_enriched_trips(spark, tables_dir)
    distance, passengers, fare, payment = model_columns(enriched)
    inputs = [distance, passengers, fare, *GRAPH_FEATURES]
    rows = (enriched.select(*inputs, payment)
            .dropna(subset=inputs + [payment])
            .withColumn(payment, int_label(payment))
            .where(F.col(payment).isNotNull()))
    return rows, inputs, payment


def with_card_label(rows: DataFrame, payment: str, label: str = "label") -> DataFrame:
    """Add the 0/1 label of card payment."""
    return rows.withColumn(label, binary_label(payment, CARD))


# --- logistic regression -----------------------------------------------------------------------

def _logistic_coefficients(rows: DataFrame, inputs: list[str], payment: str) -> DataFrame:
    model = ml.fit_pipeline(rows, inputs, ml.logistic_regression(payment))
    return ml.coefficients(model.stages[-1], inputs, rows.sparkSession)


def baseline_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients per class and term of the default logistic regression on the baseline set."""
    return _logistic_coefficients(*baseline_set(spark, tables_dir))


def logistic_regression_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients per class and term of the default logistic regression on the graph set."""
    return _logistic_coefficients(*graph_set(spark, tables_dir))


def model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The baseline logistic regression's coefficient per class and feature, without intercepts."""
    return (baseline_logistic_regression(spark, tables_dir).where(F.col("term") != "intercept")
            .withColumnRenamed("term", "feature"))


# --- random forest -----------------------------------------------------------------------------

def _forest_predictions(rows: DataFrame, inputs: list[str], payment: str) -> DataFrame:
    model = ml.fit_pipeline(rows, inputs, ml.random_forest(payment))
    return ml.class_probabilities(with_predictions(model, rows), inputs + [payment])


def random_forest_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-set class probabilities and predictions of a 50-tree forest on the baseline set."""
    return _forest_predictions(*baseline_set(spark, tables_dir))


def random_forest_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-set class probabilities and predictions of a 50-tree forest on the graph set."""
    return _forest_predictions(*graph_set(spark, tables_dir))


# --- boosted trees -----------------------------------------------------------------------------

def _boosted_scores(rows: DataFrame, inputs: list[str], payment: str) -> DataFrame:
    labelled = with_card_label(rows, payment).drop(payment)
    model = ml.fit_pipeline(labelled, inputs, ml.boosted_trees("label"))
    return ml.binary_scores(with_predictions(model, labelled), inputs + ["label"])


def boosted_trees_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-set scores of 50 rounds of logistic boosting on the baseline set."""
    return _boosted_scores(*baseline_set(spark, tables_dir))


def boosted_trees_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-set scores of 50 rounds of logistic boosting on the graph set."""
    return _boosted_scores(*graph_set(spark, tables_dir))


# --- the network -------------------------------------------------------------------------------

def _network_scores(rows: DataFrame, inputs: list[str], payment: str) -> DataFrame:
    labelled = with_card_label(rows, payment).drop(payment)
    model = nn.NeuralClassifier(inputCols=inputs, labelCol="label").fit(labelled)
    return model.transform(labelled).select(*inputs, "label", "score")


def neural_classifier_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-set scores of the 16-unit network after 3 full-batch Adam steps, baseline set."""
    return _network_scores(*baseline_set(spark, tables_dir))


def neural_classifier_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-set scores of the 16-unit network after 3 full-batch Adam steps, graph set."""
    return _network_scores(*graph_set(spark, tables_dir))


def score_rows_network(spark: SparkSession, tables_dir: str,
                       weights: nn.NetworkWeights | None = None) -> DataFrame:
    """Every complete trip scored by the given network weights (default: the seeded initial ones)."""
    rows, inputs, _ = baseline_set(spark, tables_dir)
    net = weights or nn.initial_weights(len(inputs))
    return rows.select(*inputs, nn.score_column(inputs, net).alias("score"))


# --- learning curves ---------------------------------------------------------------------------

def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean training log loss after each boosting round (1-50) and network step (1-3), per feature set."""
    parts = []
    for set_name, (rows, inputs, payment) in (("baseline", baseline_set(spark, tables_dir)),
                                              ("graph", graph_set(spark, tables_dir))):
        labelled = cut_lineage(with_card_label(rows, payment).drop(payment))
        model = ml.fit_pipeline(labelled, inputs, ml.boosted_trees("label"))
        assembled = model.stages[0].transform(labelled)
        curve = ml.boosting_curve(model.stages[-1], assembled, "features", "label")
        parts.append(cut_lineage(curve.select(F.lit("boosted_trees").alias("model"),
                                              F.lit(set_name).alias("feature_set"), "step", "loss")))
        _, losses = nn.train_network(labelled, inputs, "label", track_loss=True)
        parts.append(spark.createDataFrame(
            [("neural_network", set_name, step, loss) for step, loss in enumerate(losses, start=1)],
            "model string, feature_set string, step int, loss double"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("model", "feature_set", F.col("step").cast("int"), "loss")


# --- saved models ------------------------------------------------------------------------------

def score_with_saved_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Fit a 50-tree forest of card payment, save it, load it back and score every complete trip."""
    df = tj.trips(spark, tables_dir)
    distance, passengers, fare, payment = model_columns(df)
    inputs = [distance, passengers, fare]
    rows = (df.select(*inputs, payment).dropna(subset=inputs + [payment])
            .withColumn("label", binary_label(payment, CARD)))
    fitted = ml.fit_pipeline(rows, inputs, ml.random_forest("label"))
    target = path or work_path(spark, "models/forest_baseline")
    fitted.write().overwrite().save(target)
    reloaded = PipelineModel.load(target)
    return ml.binary_scores(with_predictions(reloaded, rows), inputs + [payment, "label"])


# --- the comparison ----------------------------------------------------------------------------

def comparison_splits(spark: SparkSession, tables_dir: str, test_fraction: float = TEST_FRACTION,
                      seed: int = SPLIT_SEED, rounds: int = 5):
    """Shared training and held-out rows with card label and pickup graph features from training rows.

    Complete trips with a known pickup are split by a seeded hash of all their
    columns, so the split does not depend on partitioning and repeated rows
    stay together.  The graph is built from training trips only; held-out rows
    whose pickup is unseen (or lacks a feature) are dropped, for both sets.
    """
    df = tj.trips(spark, tables_dir)
    distance, passengers, fare, payment = model_columns(df)
    pick, drop = require_role(df, "pickup_location_id"), require_role(df, "dropoff_location_id")
    complete = df.dropna(subset=[distance, passengers, fare, payment, pick])
    split = split_rows(complete, test_fraction, seed, columns=df.columns)
    train_trips = split.where(F.col("split") == "train")
    graph = build_graph(train_trips, pick, drop, materialize=True)
    features = cut_lineage(vertex_features(graph, how="left", rounds=rounds))
    enriched = attach_features(split, features, pick, graph.vertex_count())
    inputs = [distance, passengers, fare, *GRAPH_FEATURES]
    prepared = cut_lineage(enriched.select(*inputs, binary_label(payment, CARD).alias("label"), "split")
                           .dropna(subset=inputs))
    train = prepared.where(F.col("split") == "train").drop("split")
    test = prepared.where(F.col("split") == "test").drop("split")
    return train, test, {"baseline": [distance, passengers, fare], "graph": inputs}


def default_models(forest_trees: int = 50, boosting_rounds: int = 50) -> list[cmp.ModelSpec]:
    """Forest, boosted trees and the network with the workflow's settings."""
    return [
        cmp.mllib_spec("random_forest", lambda label: ml.random_forest(label, num_trees=forest_trees),
                       {"numTrees": str(forest_trees), "maxDepth": "5", "maxBins": "32",
                        "impurity": "gini", "seed": str(ml.SEED)}),
        cmp.mllib_spec("boosted_trees", lambda label: ml.boosted_trees(label, rounds=boosting_rounds),
                       {"maxIter": str(boosting_rounds), "maxDepth": "6", "stepSize": "0.3",
                        "lossType": "logistic", "seed": str(ml.SEED)}),
        cmp.network_spec(),
    ]


def compare_feature_sets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Six runs (three model families x baseline/graph) with held-out AUC, accuracy and log loss."""
    base = out_dir or work_path(spark, "experiments")
    train, test, sets = comparison_splits(spark, tables_dir)
    return cmp.compare_feature_sets(train, test, "label", sets, default_models(),
                                    model_dir=f"{base}/models", results_path=f"{base}/runs")


def compared_model_curves(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Confusion counts and rates of every compared run at each of its held-out scores.

    The comparison stores the scores; the confusion counts at 0.5 are stored next to them.
    """
    runs = compare_feature_sets(spark, tables_dir, out_dir).select("run_name", "model", "feature_set", "model_path")
    path = runs.first()["model_path"]
    # one row for each of the six runs
    scores = ev.usable_scores(cmp.held_out_scores(spark, path), key_cols=None).join(F.broadcast(runs), "run_name")
    by_run = ["model", "feature_set"]
    ev.confusion_matrix(scores, by_run).write.parquet(f"{path.rpartition('/')[0]}/confusion_counts")
    return ev.roc_counts(scores, by_run)


def feature_importance(spark: SparkSession, tables_dir: str, models: list[cmp.ModelSpec] | None = None) -> DataFrame:
    """How far each compared model's held-out AUC falls without each feature, and without all graph features."""
    train, test, sets = comparison_splits(spark, tables_dir)
    inputs = sets["graph"]
    fitted = {spec.name: spec.make(inputs, "label").fit(train) for spec in models or default_models()}
    return exchange_importance(fitted, test, "label", inputs, {c: [c] for c in inputs} | {"graph": list(GRAPH_FEATURES)})


# --- the whole workflow ------------------------------------------------------------------------

STEP_SCHEMA = StructType([StructField("step", StringType()), StructField("rows", LongType()),
                          StructField("seconds", DoubleType())])


def workflow_entry_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the workflow in order and report each step's output rows and wall time.

    Steps: load the trips, average distance per passenger count, store the
    trips and correct zero passengers in the stored table, the baseline
    logistic regression, the location graph with its vertex features, trips
    enriched with pickup features, and the feature-set comparison.
    """
    base = out_dir or work_path(spark, "workflow")
    log = []

    def step(name: str, make):
        start = time.time()
        out = make()
        rows = out.count()
        log.append((name, rows, round(time.time() - start, 3)))
        return out

    step("load", lambda: tj.trips(spark, tables_dir))
    step("avg_distance_by_passengers", lambda: tj.avg_distance_by_passengers(spark, tables_dir))
    step("stored_trip_table_update",
         lambda: tj.store_and_correct(spark, tj.trips(spark, tables_dir), f"{base}/trips"))
    step("baseline_logistic_regression", lambda: baseline_logistic_regression(spark, tables_dir))
    step("vertex_features", lambda: loc.vertex_features_left(spark, tables_dir))
    step("graph_enriched_trips", lambda: loc.graph_enriched_trips(spark, tables_dir))
    step("compare_feature_sets", lambda: compare_feature_sets(spark, tables_dir, f"{base}/experiments"))
    return spark.createDataFrame(log, STEP_SCHEMA)
