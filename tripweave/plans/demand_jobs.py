"""Forecasting demand: hourly pickups of every zone from its own earlier counts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripweave.functions.roles import require_role
from tripweave.operators.models import assembler
from tripweave.plans.trip_jobs import trips, zones
from tripweave.session import cut_lineage

HOUR = 3_600
LAGS = (1, 24, 168)
MONTH = (datetime(2024, 1, 1, tzinfo=timezone.utc), datetime(2024, 2, 1, tzinfo=timezone.utc))
FORECAST_FROM = datetime(2024, 1, 25, tzinfo=timezone.utc)


def _seconds(moment: datetime) -> int:
    return int(moment.timestamp())


def hourly_pickups(df: DataFrame, zone_ids: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """``(zone, hour, pickups)`` for every zone of ``zone_ids`` (zone) and every hour from ``start`` to ``end``.

    Hours without a pickup have 0.  Hours are those of UTC, whatever the session's time zone.
    """
    hour_of = F.floor(F.unix_timestamp(F.col(require_role(df, "pickup_time"))) / HOUR) * HOUR
    first, after = _seconds(start), _seconds(end)
    seen = (df.select(F.col(require_role(df, "pickup_location_id")).alias("zone"), hour_of.alias("at"))
            .where((F.col("at") >= first) & (F.col("at") < after)).groupBy("zone", "at").agg(F.count(F.lit(1)).alias("n")))
    hours = F.explode(F.sequence(*(F.lit(n).cast("long") for n in (first, after - HOUR, HOUR))))
    grid = zone_ids.select("zone", hours.alias("at"))
    return grid.join(seen, ["zone", "at"], "left").select(
        "zone", F.timestamp_seconds("at").alias("hour"), F.coalesce("n", F.lit(0)).alias("pickups"))


def with_earlier_counts(series: DataFrame, lags: tuple[int, ...] = LAGS) -> tuple[DataFrame, list[str]]:
    """Add each zone's counts of ``lags`` hours before.  A zone has one row an hour, so its window is short."""
    by_hour = Window.partitionBy("zone").orderBy("hour")
    return series.withColumns({f"pickups_{lag}h": F.lag("pickups", lag).over(by_hour) for lag in lags}), [f"pickups_{lag}h" for lag in lags]


def _between(start: datetime, end: datetime) -> Column:
    return (F.col("hour") >= F.lit(start)) & (F.col("hour") < F.lit(end))


def fit_demand(series: DataFrame, inputs: list[str]) -> LinearRegressionModel:
    """Least squares with intercept and no penalty, over all zones together."""
    estimator = LinearRegression(featuresCol="features", labelCol="pickups", predictionCol="forecast", solver="normal", regParam=0.0)
    return estimator.fit(assembler(inputs).transform(series))


def zone_demand_forecast(spark: SparkSession, tables_dir: str, forecast_from: datetime = FORECAST_FROM,
                         month: tuple[datetime, datetime] = MONTH) -> DataFrame:
    """Actual and forecast pickups per zone and hour for the last week of the month.

    The fit uses the hours before ``forecast_from`` that have a full week behind them.
    """
    start, end = month
    ids = zones(spark, tables_dir).select(F.col("LocationID").alias("zone"))
    series, inputs = with_earlier_counts(hourly_pickups(trips(spark, tables_dir), ids, start, end))
    known = cut_lineage(series.dropna(subset=inputs))
    model = fit_demand(known.where(_between(start, forecast_from)), inputs)
    ahead = known.where(_between(forecast_from, end))
    return model.transform(assembler(inputs).transform(ahead)).select(
        F.col("zone").alias("LocationID"), "hour", "pickups", "forecast")
