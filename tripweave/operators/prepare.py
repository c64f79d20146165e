"""Preparing trips for models: completeness, labels, feature arrays, samples, splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.functions.columns import hash_unit, row_hash
from tripweave.functions.roles import bind_roles

MEASURE_ROLES = ("trip_distance", "passenger_count", "fare_amount")
MODEL_ROLES = MEASURE_ROLES + ("payment_type",)
GRAPH_FEATURES = ("pagerank", "degree", "component")


def model_columns(df: DataFrame) -> list[str]:
    """Columns bound to distance, passengers, fare and payment type, in that order."""
    bound = bind_roles(df, MODEL_ROLES, required=MODEL_ROLES)
    return [bound[r] for r in MODEL_ROLES]


def drop_incomplete(df: DataFrame) -> DataFrame:
    """The four model columns of rows that have all of them (NULL and NaN count as missing)."""
    cols = model_columns(df)
    return df.select(*cols).dropna(subset=cols)


def drop_incomplete_subset(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with every column of ``subset`` present (default: the model columns); all columns kept."""
    cols = list(subset) if subset is not None else model_columns(df)
    return df.dropna(subset=cols)


def int_label(column: str) -> Column:
    """The label as an integer class index; a value that does not fit becomes NULL."""
    return F.col(column).try_cast("int")


def binary_label(column: str, positive: int = 1) -> Column:
    """1 where ``column`` equals ``positive``, else 0 (NULL stays NULL)."""
    return (F.col(column) == F.lit(positive)).cast("int")


def feature_array(columns: Sequence[str]) -> Column:
    """The named columns as one ``array<double>``, in order, unscaled."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def baseline_training_set(df: DataFrame, label_alias: str | None = None) -> DataFrame:
    """Complete trips with the three measures, an int label and a ``features`` array."""
    distance, passengers, fare, payment = model_columns(df)
    label = label_alias or payment
    return (df.select(distance, passengers, fare, payment)
            .dropna(subset=[distance, passengers, fare, payment])
            .select(distance, passengers, fare, int_label(payment).alias(label))
            .where(F.col(label).isNotNull())
            .withColumn("features", feature_array([distance, passengers, fare])))


def sample_rows(df: DataFrame, n: int, seed: int = 7) -> DataFrame:
    """At most ``n`` rows chosen by a seeded hash of their values.

    The choice depends only on row values and the seed, so the same files give
    the same rows on any partitioning.  Only rows with hashes low enough to be
    chosen are sorted: about twice ``n``, however many rows or files there are.
    """
    chosen_by = row_hash(df.columns, seed)
    share = 2 * n / max(df.count(), 1)
    low = df
    while share < 1:
        low = df.where(chosen_by <= F.lit(int(share * 2**64) - 2**63))
        if low.count() >= n:
            break
        low, share = df, 4 * share
    order = [chosen_by] + [F.col(c).asc_nulls_first() for c in df.columns
                                            if _orderable(df, c)]
    return low.orderBy(*order).limit(n)


def _orderable(df: DataFrame, column: str) -> bool:
    dtype = dict(df.dtypes)[column]
    return not (dtype.startswith("map") or dtype.startswith("struct<") and "map<" in dtype)


def split_rows(df: DataFrame, test_fraction: float = 0.2, seed: int = 17,
               columns: Sequence[str] | None = None, split_col: str = "split") -> DataFrame:
    """Label each row 'train' or 'test' from a seeded hash of its own values."""
    if not 0.0 <= test_fraction <= 1.0:
        raise ValueError("test_fraction must lie in [0, 1]")
    cols = list(columns) if columns is not None else list(df.columns)
    unit = hash_unit(cols, seed)
    return df.withColumn(split_col, F.when(unit < F.lit(test_fraction), F.lit("test"))
                         .otherwise(F.lit("train")))
