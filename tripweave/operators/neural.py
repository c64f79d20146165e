"""A one-hidden-layer ReLU network for binary labels, trained full-batch on Spark.

``score = sigmoid(w2 . relu(W1 x + b1) + b2)`` with unscaled inputs.  Each
training step is one Adam step on the mean binary cross-entropy over every
training row.  The gradient of that mean is a sum over rows, so a step is a
single Spark aggregation: each task sums the terms of its rows over whole
Arrow batches, and only the parameter-sized result (129 numbers for six
inputs) reaches the driver, where the Adam update runs.  Scoring is a column
expression.

The gradient with respect to the logit is ``sigmoid(z) - y``, so unscaled
fares that saturate the sigmoid still give finite gradients; the reported
loss clips scores 1e-15 from 0 and 1.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.functions.columns import LOG_LOSS_EPS, clipped_log_loss, network_logit, sigmoid
from tripweave.operators.models import alike_rows, spread

HIDDEN = 16
STEPS = 3
LEARNING_RATE = 0.01
BETAS = (0.9, 0.999)
ADAM_EPS = 1e-8
SEED = 42


@dataclass
class NetworkWeights:
    """``w1`` (hidden x inputs), ``b1`` (hidden), ``w2`` (hidden), ``b2`` (scalar)."""

    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float

    @property
    def size(self) -> int:
        return self.w1.size + self.b1.size + self.w2.size + 1

    def flat(self) -> np.ndarray:
        return np.concatenate([self.w1.ravel(), self.b1, self.w2, [self.b2]])

    @classmethod
    def from_flat(cls, flat: Sequence[float], inputs: int, hidden: int) -> "NetworkWeights":
        flat = np.asarray(flat, dtype=float)
        n1 = hidden * inputs
        return cls(w1=flat[:n1].reshape(hidden, inputs), b1=flat[n1:n1 + hidden],
                   w2=flat[n1 + hidden:n1 + 2 * hidden], b2=float(flat[n1 + 2 * hidden]))


def initial_weights(inputs: int, hidden: int = HIDDEN, seed: int = SEED) -> NetworkWeights:
    """Uniform within ``1/sqrt(fan_in)`` of zero for each layer, from a seeded generator."""
    rng = np.random.default_rng(seed)
    k1, k2 = 1.0 / math.sqrt(inputs), 1.0 / math.sqrt(hidden)
    return NetworkWeights(w1=rng.uniform(-k1, k1, (hidden, inputs)), b1=rng.uniform(-k1, k1, hidden),
                          w2=rng.uniform(-k2, k2, hidden), b2=float(rng.uniform(-k2, k2)))


def _inputs(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).cast("double") for c in columns]


def score_column(columns: Sequence[str], weights: NetworkWeights) -> Column:
    """The network's probability of label 1 for the named input columns."""
    return sigmoid(network_logit(_inputs(columns), weights.w1.tolist(), weights.b1.tolist(),
                                 weights.w2.tolist(), weights.b2))


def loss_and_gradient(df: DataFrame, columns: Sequence[str], label_col: str, weights: NetworkWeights,
                      count_col: str | None = None) -> tuple[int, float, np.ndarray]:
    """Row count, mean clipped log loss and mean gradient (flattened like the weights), in one pass.

    The gradient is that of the exact cross-entropy; the reported loss clips
    scores 1e-15 from 0 and 1.  Rows with a NULL input or label are left out.
    With ``count_col`` a row stands for as many equal rows as that column says.
    """
    w1, b1, w2, b2, size = weights.w1, weights.b1, weights.w2, weights.b2, weights.size

    def task_sums(batches):
        total = np.zeros(size + 2)
        for batch in batches:
            *inputs, y, n = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            x = np.column_stack(inputs)
            hidden = np.maximum(np.einsum("ni,ji->nj", x, w1) + b1, 0.0)
            with np.errstate(over="ignore"):
                p = 1.0 / (1.0 + np.exp(-(np.einsum("nj,j->n", hidden, w2) + b2)))
            error = (p - y) * n
            back = np.where(hidden > 0, error[:, None] * w2, 0.0)
            q = np.clip(p, LOG_LOSS_EPS, 1.0 - LOG_LOSS_EPS)
            loss = -(y * np.log(q) + (1.0 - y) * np.log(1.0 - q))
            total += np.concatenate([np.einsum("nj,ni->ji", back, x).ravel(), back.sum(axis=0),
                                     np.einsum("nj,n->j", hidden, error), [error.sum(), (loss * n).sum(), n.sum()]])
        yield pa.RecordBatch.from_pydict({"position": np.arange(len(total)), "total": total})

    count = F.col(count_col).cast("double") if count_col else F.lit(1.0)
    rows = df.select(*_inputs(columns), F.col(label_col).cast("double"), count).toDF(
        *(f"c{i}" for i in range(len(columns) + 2))).dropna()
    sums = rows.mapInArrow(task_sums, "position long, total double").groupBy("position").agg(F.sum("total").alias("total"))
    *grad, loss, n = (r["total"] for r in sums.orderBy("position").collect())
    if n == 0:
        raise ValueError("cannot train the network on an empty table")
    return int(n), loss / n, np.array(grad) / n


def mean_clipped_loss(df: DataFrame, columns: Sequence[str], label_col: str,
                      weights: NetworkWeights, eps: float = 1e-15, count_col: str | None = None) -> float:
    """Mean log loss of the network's scores, clipped ``eps`` from 0 and 1; ``count_col`` as in :func:`loss_and_gradient`."""
    loss = clipped_log_loss(F.col(label_col).cast("double"), score_column(columns, weights), eps)
    count = F.when(loss.isNotNull(), F.col(count_col) if count_col else F.lit(1.0))
    return float(df.agg(F.sum(loss * count) / F.sum(count)).first()[0])


def train_network(df: DataFrame, columns: Sequence[str], label_col: str, hidden: int = HIDDEN,
                  steps: int = STEPS, learning_rate: float = LEARNING_RATE, seed: int = SEED,
                  track_loss: bool = False) -> tuple[NetworkWeights, list[float]]:
    """Run ``steps`` full-batch Adam steps from seeded initial weights.

    Returns the trained weights and, with ``track_loss``, the mean clipped log
    loss after each step (one extra pass at the end for the last step).
    """
    weights = initial_weights(len(columns), hidden, seed)
    theta = weights.flat()
    m = np.zeros_like(theta)
    v = np.zeros_like(theta)
    beta1, beta2 = BETAS
    losses: list[float] = []
    data = spread(alike_rows(df.select(*columns, label_col))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for t in range(1, steps + 1):
            _, loss, grad = loss_and_gradient(data, columns, label_col, weights, "__n")
            if track_loss and t > 1:
                losses.append(loss)
            m = beta1 * m + (1 - beta1) * grad
            v = beta2 * v + (1 - beta2) * grad * grad
            m_hat = m / (1 - beta1 ** t)
            v_hat = v / (1 - beta2 ** t)
            theta = theta - learning_rate * m_hat / (np.sqrt(v_hat) + ADAM_EPS)
            weights = NetworkWeights.from_flat(theta, len(columns), hidden)
        if track_loss and steps > 0:
            losses.append(mean_clipped_loss(data, columns, label_col, weights, count_col="__n"))
    finally:
        data.unpersist()
    return weights, losses


class _NetworkParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "input columns, in order",
                      typeConverter=TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "0/1 label column", typeConverter=TypeConverters.toString)
    scoreCol = Param(Params._dummy(), "scoreCol", "output probability of label 1",
                     typeConverter=TypeConverters.toString)
    hidden = Param(Params._dummy(), "hidden", "hidden units", typeConverter=TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(labelCol="label", scoreCol="score", hidden=HIDDEN)


class NeuralClassifier(Estimator, _NetworkParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator for the network; ``fit`` runs :func:`train_network`."""

    steps = Param(Params._dummy(), "steps", "full-batch Adam steps", typeConverter=TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "Adam step size",
                         typeConverter=TypeConverters.toFloat)
    seed = Param(Params._dummy(), "seed", "seed of the initial weights", typeConverter=TypeConverters.toInt)

    def __init__(self, inputCols: Sequence[str] | None = None, labelCol: str = "label",
                 scoreCol: str = "score", hidden: int = HIDDEN, steps: int = STEPS,
                 learningRate: float = LEARNING_RATE, seed: int = SEED):
        super().__init__()
        self._setDefault(steps=STEPS, learningRate=LEARNING_RATE, seed=SEED)
        self._set(labelCol=labelCol, scoreCol=scoreCol, hidden=hidden, steps=steps,
                  learningRate=learningRate, seed=seed)
        if inputCols is not None:
            self._set(inputCols=list(inputCols))

    def _fit(self, dataset: DataFrame) -> "NeuralClassifierModel":
        columns = self.getOrDefault(self.inputCols)
        weights, _ = train_network(dataset, columns, self.getOrDefault(self.labelCol),
                                   hidden=self.getOrDefault(self.hidden),
                                   steps=self.getOrDefault(self.steps),
                                   learning_rate=self.getOrDefault(self.learningRate),
                                   seed=self.getOrDefault(self.seed))
        return NeuralClassifierModel(inputCols=columns, weights=weights.flat().tolist(),
                                     scoreCol=self.getOrDefault(self.scoreCol),
                                     hidden=self.getOrDefault(self.hidden))


class NeuralClassifierModel(Model, _NetworkParams, DefaultParamsReadable, DefaultParamsWritable):
    """The trained network; ``transform`` adds the score as a column expression."""

    weights = Param(Params._dummy(), "weights", "flattened w1, b1, w2, b2",
                    typeConverter=TypeConverters.toListFloat)

    def __init__(self, inputCols: Sequence[str] | None = None, weights: Sequence[float] | None = None,
                 scoreCol: str = "score", hidden: int = HIDDEN):
        super().__init__()
        self._set(scoreCol=scoreCol, hidden=hidden)
        if inputCols is not None:
            self._set(inputCols=list(inputCols))
        if weights is not None:
            self._set(weights=[float(w) for w in weights])

    def network(self) -> NetworkWeights:
        columns = self.getOrDefault(self.inputCols)
        return NetworkWeights.from_flat(self.getOrDefault(self.weights), len(columns),
                                        self.getOrDefault(self.hidden))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = self.getOrDefault(self.inputCols)
        return dataset.withColumn(self.getOrDefault(self.scoreCol), score_column(columns, self.network()))
