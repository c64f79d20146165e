"""Comparing two scorings of the same rows: is the second one's AUC really higher?

A row's placement is the share of the other class that it is ranked right
against.  The difference of a row's placements in both scorings says what the
second gains on this row.  The mean of these differences is the gain in AUC, and
their variance within each class gives its standard error (DeLong et al., 1988).
Placements come from running counts over sorted scores, so pairs of rows are
never listed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.operators.evaluate import in_score_order, ranked_scores
from tripweave.operators.graph import DEFAULT_BROADCAST_ROWS
from tripweave.session import cut_lineage


def _placements(cells: DataFrame, group_cols: Sequence[str], score_col: str) -> DataFrame:
    """For each distinct score, how often a positive and a negative row with it are ranked right.

    The numbers are doubled, so that ties give whole numbers and equal rows stay exactly equal.
    """
    positive_wins = 2 * F.col("neg_below") + F.col("neg")
    negative_wins = 2 * (F.col("P") - F.col("pos_below")) - F.col("pos")
    counts = cells.groupBy(*group_cols, F.col(score_col).alias("score")).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    ranked = ranked_scores(in_score_order(counts, group_cols), group_cols)
    return ranked.select(*group_cols, F.col("score").alias(score_col), positive_wins.alias(f"{score_col}_pos"),
                         negative_wins.alias(f"{score_col}_neg"))


def paired_auc_gain(pairs: DataFrame, group_cols: Sequence[str], first: str = "first_score", second: str = "second_score",
                    label: str = "y", broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per group: ``n_pos``, ``n_neg``, ``auc_gain`` of ``second`` over ``first``, ``std_error`` and ``z``.

    ``pairs`` holds one row per judged row, with both scores and a 0/1 ``label``, none of them NULL or
    NaN.  Ties count one half.  The gain is NULL if a class is absent, the error if a class has fewer
    than two rows, and ``z`` also if the error is 0.
    """
    groups = list(group_cols)
    cells = cut_lineage(pairs.groupBy(*groups, first, second).agg(
        F.sum(label).cast("long").alias("pos"), (F.count(F.lit(1)) - F.sum(label)).cast("long").alias("neg")))
    gains = cells
    for score in (first, second):
        gains = gains.join(_placements(cells, groups, score), [*groups, score])
    gains = cut_lineage(gains.select(*groups, "pos", "neg", *(
        (F.col(f"{second}_{c}") - F.col(f"{first}_{c}")).cast("double").alias(f"{c}_gain") for c in ("pos", "neg"))))

    def weighted(column: str, value: Column) -> Column:
        return F.sum(F.col(column) * value)

    totals = cut_lineage(gains.groupBy(*groups).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), *(
            F.when(F.sum(c) > 0, weighted(c, F.col(f"{c}_gain")) / F.sum(c)).alias(f"{c}_mean") for c in ("pos", "neg"))))
    side = F.broadcast(totals) if totals.count() <= broadcast_rows else totals

    def mean_variance(column: str, other: str) -> Column:
        """Variance of a class's mean gain, each gain being a share of the other class."""
        spread = weighted(column, F.pow(F.col(f"{column}_gain") - F.col(f"{column}_mean"), 2))
        n = F.max(f"n_{column}")
        return F.when(n > 1, spread / (n - 1) / F.pow(2.0 * F.max(f"n_{other}"), 2) / n)

    found = gains.join(side, groups).groupBy(*groups).agg(
        F.max("n_pos").alias("n_pos"), F.max("n_neg").alias("n_neg"),
        F.when((F.max("n_pos") > 0) & (F.max("n_neg") > 0), F.max("pos_mean") / (2 * F.max("n_neg"))).alias("auc_gain"),
        F.sqrt(mean_variance("pos", "neg") + mean_variance("neg", "pos")).alias("std_error"))
    return found.withColumn("z", F.when(F.col("std_error") > 0, F.col("auc_gain") / F.col("std_error")))
