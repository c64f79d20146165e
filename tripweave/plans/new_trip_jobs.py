"""Jobs that judge newly arrived trips with what was learnt from the stored ones.

A cut in pickup time divides the trip table: trips before it are the stored
ones that models and graph features come from, the others have just arrived.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.functions.roles import require_role
from tripweave.operators import models as ml
from tripweave.operators.binned import with_predictions
from tripweave.operators.location_features import LocationFeatures
from tripweave.operators.prepare import GRAPH_FEATURES, int_label, model_columns
from tripweave.plans.trip_jobs import trips
from tripweave.session import work_path

ARRIVED_FROM = datetime(2024, 1, 25, tzinfo=timezone.utc)


def stored_and_new(df: DataFrame, cut: datetime = ARRIVED_FROM) -> tuple[DataFrame, DataFrame]:
    """The trips picked up before ``cut``, and the others."""
    pickup_time = F.col(require_role(df, "pickup_time"))
    return df.where(pickup_time < F.lit(cut)), df.where(pickup_time >= F.lit(cut))


def fit_graph_model(stored: DataFrame, num_trees: int = 50) -> PipelineModel:
    """A forest of payment type on the measures and the pickup's graph features, and these features with it.

    Trips that lack a feature or the label shape the graph but are not trained on.  The result takes
    raw trips: it attaches the stored features itself.
    """
    *measures, payment = model_columns(stored)
    pickup, dropoff = require_role(stored, "pickup_location_id"), require_role(stored, "dropoff_location_id")
    locations = LocationFeatures(srcCol=pickup, dstCol=dropoff).fit(stored)
    inputs = [*measures, *GRAPH_FEATURES]
    rows = locations.transform(stored).withColumn(payment, int_label(payment)).dropna(subset=[*inputs, payment])
    fitted = ml.fit_pipeline(rows, inputs, ml.random_forest(payment, num_trees=num_trees))
    assembler, forest = fitted.stages
    return PipelineModel([locations, assembler.copy({assembler.handleInvalid: "keep"}), forest])


def score_trips(model: PipelineModel, new: DataFrame) -> DataFrame:
    """Every trip with the features the model attaches, its class probabilities and the likeliest class.

    Probabilities and class are NULL for a trip that lacks a feature.
    """
    inputs = [*model_columns(new)[:3], *GRAPH_FEATURES]
    scored = ml.class_probabilities(with_predictions(model, new), [*new.columns, *GRAPH_FEATURES])
    complete = F.lit(True)
    for name in inputs:
        complete = complete & F.col(name).isNotNull() & ~F.isnan(F.col(name).cast("double"))
    return scored.withColumns({name: F.when(complete, F.col(name)) for name in ("probability", "prediction")})


def score_new_trips_with_saved_graph_model(spark: SparkSession, tables_dir: str, path: str | None = None,
                                           cut: datetime = ARRIVED_FROM) -> DataFrame:
    """Learn graph features and a forest from the stored trips, save both, and score the new trips with the reloaded ones."""
    stored, new = stored_and_new(trips(spark, tables_dir), cut)
    target = path or work_path(spark, "models/graph_forest")
    fit_graph_model(stored).write().overwrite().save(target)
    return score_trips(PipelineModel.load(target), new)
