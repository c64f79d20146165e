"""Which inputs fitted models rely on: how far their AUC falls when an input's values are exchanged among rows.

Every held-out row is given one other row, drawn without repetition.  To
exchange an input, each row takes its partner's value; columns that belong
together are taken from the same partner.  All exchanges are scored in one pass
for each model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.operators import evaluate as ev
from tripweave.operators.binned import with_predictions
from tripweave.operators.models import positive_score
from tripweave.operators.ordered import in_shards, running_total
from tripweave.session import cut_lineage

SEED = 29


def _numbered(rows: DataFrame, key: Column) -> DataFrame:
    """Add ``__row``: 1 to the number of rows, in the order of ``key``."""
    keyed = rows.withColumns({"__key": key, "__one": F.lit(1).cast("long")})
    return running_total(in_shards(keyed, ["__key"]), "__one", ["__key"], "__row").drop("__key", "__one", "shard")


def with_partners(rows: DataFrame, columns: Sequence[str], seed: int = SEED) -> DataFrame:
    """Add ``partner``: the ``columns`` of another row drawn at random, each row being drawn exactly once."""
    placed = cut_lineage(_numbered(rows, F.xxhash64(*rows.columns, F.lit(seed))))
    drawn = _numbered(placed.select(F.struct(*columns).alias("partner"), F.col("__row").alias("__from")), F.xxhash64("__from", F.lit(seed)))
    return placed.join(drawn.drop("__from"), "__row").drop("__row")


def exchange_importance(models: Mapping[str, object], test: DataFrame, label: str, inputs: Sequence[str],
                        groups: Mapping[str, Sequence[str]], seed: int = SEED) -> DataFrame:
    """``(model, feature, n_test, auc, shuffled_auc, auc_drop)`` per fitted model and group of columns.

    ``auc`` is the model's own on the 0/1-labelled rows of ``test``, ``shuffled_auc`` the one after
    the group's columns are exchanged together.  An input with one value everywhere drops by 0.
    """
    paired = cut_lineage(with_partners(test.select(label, *inputs), inputs, seed))

    def version(name: str, exchanged: Sequence[str]) -> Column:
        return F.struct(F.lit(name).alias("feature"), *(F.col(f"partner.{c}" if c in exchanged else c).alias(c) for c in inputs))

    versions = F.array(version("", ()), *(version(name, columns) for name, columns in groups.items()))
    rows = paired.select(label, F.explode(versions).alias("version")).select(F.col(label).alias("label"), "version.*")

    def scored(name: str, model) -> DataFrame:
        out = with_predictions(model, rows.withColumnRenamed("label", label))
        score = positive_score() if "probability" in out.columns else F.col("score")
        return out.select(F.lit(name).alias("model"), "feature", F.col(label).alias("label"), score.alias("score"))

    scores = reduce(DataFrame.unionByName, (scored(*item) for item in models.items()))
    # one row for each model and group of columns
    found = cut_lineage(ev.auc(ev.usable_scores(scores, key_cols=None), ["model", "feature"]))
    own = found.where("feature = ''").select("model", "auc")
    return (found.where("feature <> ''").withColumnRenamed("auc", "shuffled_auc").join(F.broadcast(own), "model")
            .select("model", "feature", F.lit(paired.count()).cast("long").alias("n_test"), "auc", "shuffled_auc",
                    (F.col("auc") - F.col("shuffled_auc")).alias("auc_drop")))
