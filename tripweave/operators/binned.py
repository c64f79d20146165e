"""Tree models trained on counts of alike rows, so that a fit costs as much for a long table as for a short one.

A tree tells rows apart only by the bins that their inputs fall into.  Rows are
therefore counted once for each combination of bins and label, and MLlib grows
its trees on the combinations, weighted by their counts: the same sums over
all rows, without a pass over the table for every level of every tree.  For the
same reason trees are asked once for each combination when rows are scored.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, StorageLevel, TaskContext, inheritable_thread_target
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.operators.ordered import in_shards, running_total
from tripweave.session import cut_lineage

ROWS_PER_TASK = 50_000
BROADCAST_COMBINATIONS = 1_000_000
PARALLEL_TREES = 8
TREE_MODELS = (GBTClassifier, RandomForestClassifier)


class BinnedFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Numeric columns to one vector column that holds the number of each value's bin, in order."""

    inputCols = Param(Params._dummy(), "inputCols", "input columns, in order", typeConverter=TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "output vector column", typeConverter=TypeConverters.toString)
    edges = Param(Params._dummy(), "edges", "for each input, where its second and later bins begin")
    handleInvalid = Param(Params._dummy(), "handleInvalid", "'error', or 'keep' for rows with a NULL or NaN input",
                          typeConverter=TypeConverters.toString)

    def __init__(self, inputCols: Sequence[str] | None = None, edges: Sequence[Sequence[float]] | None = None,
                 outputCol: str = "features"):
        super().__init__()
        self._setDefault(handleInvalid="error")
        self._set(outputCol=outputCol)
        if inputCols is not None:
            self._set(inputCols=list(inputCols), edges=[list(e) for e in edges])

    def bin_columns(self) -> list[str]:
        return [f"__bin_{i}" for i in range(len(self.getOrDefault(self.inputCols)))]

    def with_bins(self, df: DataFrame) -> DataFrame:
        """``df`` with a column of bin numbers for each input."""
        splits = [[-math.inf, *edges, math.inf] for edges in self.getOrDefault(self.edges)]
        return Bucketizer(inputCols=self.getOrDefault(self.inputCols), outputCols=self.bin_columns(), splitsArray=splits,
                          handleInvalid=self.getOrDefault(self.handleInvalid)).transform(df)

    def assembled(self, binned: DataFrame) -> DataFrame:
        """``binned`` with its bin columns as one vector, too."""
        return VectorAssembler(inputCols=self.bin_columns(), outputCol=self.getOrDefault(self.outputCol),
                               handleInvalid=self.getOrDefault(self.handleInvalid)).transform(binned)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.assembled(self.with_bins(dataset)).drop(*self.bin_columns())


def bin_edges(rows: DataFrame, inputs: Sequence[str], bins: int) -> list[list[float]]:
    """For each input, where its second and later bins begin: halfway between neighbouring values.

    An input with at most ``bins`` values has a bin for each.  Others are cut into bins of about
    equally many rows; a value on more rows than that counts as one full bin.
    """
    pairs = F.explode(F.array(*(F.struct(F.lit(i).alias("input"), F.col(c).cast("double").alias("value")) for i, c in enumerate(inputs))))
    counts = cut_lineage(rows.select(pairs.alias("p")).groupBy("p.input", "p.value").agg(F.count(F.lit(1)).alias("n")))
    # one row for each input
    sizes = F.broadcast(counts.groupBy("input").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("values")))
    share = counts.join(sizes, "input").withColumn("share", F.least(F.lit(1.0), F.col("n") * bins / F.col("rows")))
    order = ["input", "value"]
    placed = running_total(in_shards(share, order), "share", order, "upto")
    span = F.broadcast(placed.groupBy("input").agg(F.min(F.col("upto") - F.col("share")).alias("low"), F.max("upto").alias("high")))
    part = F.floor((F.col("upto") - F.col("share") / 2 - F.col("low")) * bins / (F.col("high") - F.col("low"))).cast("double")
    found = (placed.join(span, "input").groupBy("input", F.when(F.col("values") <= bins, F.col("value")).otherwise(part).alias("bin"))
             .agg(F.min("value").alias("low"), F.max("value").alias("high")).orderBy("input", "low").collect())
    edges: list[list[float]] = []
    for i in range(len(inputs)):
        own = [r for r in found if r["input"] == i and r["low"] is not None]
        between = [min(max(a["high"] / 2 + b["low"] / 2, math.nextafter(a["high"], math.inf)), sys.float_info.max)
                   for a, b in zip(own, own[1:])]
        edges.append([e for e in between if math.isfinite(e)] or [0.0])
    return edges


@dataclass
class CountedRows:
    """Training rows counted by bins and label; fits any number of tree models with the same inputs."""

    features: BinnedFeatures
    counts: DataFrame
    label: str

    @classmethod
    def of(cls, rows: DataFrame, inputs: Sequence[str], label: str, bins: int = 32) -> "CountedRows":
        features = BinnedFeatures(inputs, bin_edges(rows, inputs, bins))
        keys = [*features.bin_columns(), label]
        counts = cut_lineage(features.with_bins(rows.select(*dict.fromkeys([*inputs, label]))).groupBy(*keys)
                             .agg(F.count(F.lit(1)).cast("double").alias("__n")))
        # dealt out by content, so that the same rows give the same trees whatever the files and cores
        tasks = max(1, math.ceil(counts.count() / ROWS_PER_TASK))
        return cls(features, counts.repartition(tasks, *keys).sortWithinPartitions(*keys), label)

    def fit(self, estimator: GBTClassifier | RandomForestClassifier) -> PipelineModel:
        """The binning and the model that ``estimator`` learns from all rows."""
        features = self.features.copy({self.features.outputCol: estimator.getFeaturesCol()})
        if isinstance(estimator, RandomForestClassifier) and estimator.getBootstrap():
            return PipelineModel([features, self._forest(features, estimator)])
        rows = features.assembled(self.counts).drop(*features.bin_columns()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return PipelineModel([features, estimator.copy({estimator.weightCol: "__n"}).fit(rows)])
        finally:
            rows.unpersist()

    def _forest(self, features: BinnedFeatures, estimator: RandomForestClassifier) -> RandomForestClassificationModel:
        """Every tree has a bootstrap sample of all rows: alike rows are drawn together, as often as they would be singly."""
        trees, subset = estimator.getNumTrees(), estimator.getFeatureSubsetStrategy()
        drawn = features.assembled(_with_draws(self.counts, trees, estimator.getSubsamplingRate(), estimator.getSeed()))
        # a column for each tree, so that its fit reads no other tree's sample
        rows = drawn.select(features.getOrDefault(features.outputCol), self.label,
                            *(F.col("__draws")[i].alias(f"__drawn_{i}") for i in range(trees))).persist(StorageLevel.MEMORY_AND_DISK)

        def grow(i: int) -> RandomForestClassificationModel:
            single = estimator.copy({
                estimator.numTrees: 1, estimator.bootstrap: False, estimator.subsamplingRate: 1.0, estimator.weightCol: f"__drawn_{i}",
                estimator.featureSubsetStrategy: "sqrt" if subset == "auto" and trees > 1 else subset, estimator.seed: estimator.getSeed() + i})
            return single.fit(rows.select(single.getFeaturesCol(), self.label, f"__drawn_{i}"))

        try:
            with ThreadPoolExecutor(PARALLEL_TREES) as pool:
                grown = list(pool.map(inheritable_thread_target(rows.sparkSession)(grow), range(trees)))
        finally:
            rows.unpersist()
        return _joined(grown, estimator)


def with_predictions(model: Transformer, rows: DataFrame, broadcast_rows: int = BROADCAST_COMBINATIONS) -> DataFrame:
    """``rows`` with the ``probability`` and ``prediction`` of a fitted tree model; rows in the same bins are scored once.

    Other models transform the rows themselves.
    """
    stages = getattr(model, "stages", [])
    place = next((i for i, stage in enumerate(stages) if isinstance(stage, BinnedFeatures)), None)
    if place is None:
        return model.transform(rows)
    features, keys = stages[place], stages[place].bin_columns()
    binned = features.with_bins(PipelineModel(stages[:place]).transform(rows))
    alike = cut_lineage(binned.select(*keys).distinct())
    n = alike.count()
    dealt = alike.repartition(max(1, math.ceil(n / ROWS_PER_TASK)))
    scored = cut_lineage(PipelineModel(stages[place + 1:]).transform(features.assembled(dealt)).select(*keys, "probability", "prediction"))
    # rows without a value have no bin, and are alike in that
    binned, scored = (df.withColumns({k: F.coalesce(k, F.lit(-1.0)) for k in keys}) for df in (binned, scored))
    return binned.join(F.broadcast(scored) if n <= broadcast_rows else scored, keys).drop(*keys)


def _with_draws(counts: DataFrame, trees: int, rate: float, seed: int) -> DataFrame:
    """Add ``__draws``: for each tree, how many of the ``__n`` rows its sample with replacement holds."""
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            n = batch.column("__n").to_numpy()
            drawn = random.poisson(rate * n[:, None], (len(n), trees)).astype(float)
            starts = pa.array(np.arange(len(n) + 1) * trees, pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(starts, pa.array(drawn.ravel()))],
                                             [*batch.schema.names, "__draws"])

    columns = ", ".join(f"`{name}` {kind}" for name, kind in counts.dtypes)
    return counts.mapInArrow(draw, f"{columns}, __draws array<double>")


def _joined(forests: Sequence[RandomForestClassificationModel], estimator: RandomForestClassifier) -> RandomForestClassificationModel:
    """One forest of the trees of all ``forests``."""
    models = SparkContext._active_spark_context._jvm.org.apache.spark.ml.classification
    trees = JavaWrapper._new_java_array([tree._java_obj for forest in forests for tree in forest.trees], models.DecisionTreeClassificationModel)
    first = forests[0]
    return estimator._copyValues(RandomForestClassificationModel(
        models.RandomForestClassificationModel(first.uid, trees, first.numFeatures, first.numClasses)))
