"""Column expressions shared by operators.  All run inside the JVM (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_LOSS_EPS = 1e-15


def clipped_log_loss(y: Column, p: Column, eps: float = LOG_LOSS_EPS) -> Column:
    """Binary cross-entropy of one row: ``-(y ln p + (1 - y) ln(1 - p))``, p clipped to [eps, 1-eps]."""
    q = F.least(F.greatest(p.cast("double"), F.lit(eps)), F.lit(1.0 - eps))
    return -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """A 64-bit hash of a row's values and a seed; equal rows hash equally on any partitioning."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in columns])


def hash_unit(columns: Sequence[str], seed: int, resolution: int = 1_000_000) -> Column:
    """A value in [0, 1) derived from :func:`row_hash`, uniform for distinct rows."""
    return F.pmod(row_hash(columns, seed), F.lit(resolution)).cast("double") / resolution


def sigmoid(z: Column) -> Column:
    """``1 / (1 + exp(-z))``; saturates to exactly 0 or 1 for large ``|z|`` without NaN."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def network_logit(inputs: Sequence[Column], w1: Sequence[Sequence[float]], b1: Sequence[float],
                  w2: Sequence[float], b2: float) -> Column:
    """Logit of a one-hidden-layer ReLU network as a column expression.

    ``z = b2 + sum_j w2[j] * max(0, b1[j] + sum_i w1[j][i] * x[i])``.
    """
    z = F.lit(float(b2))
    for j, row in enumerate(w1):
        pre = F.lit(float(b1[j]))
        for i, weight in enumerate(row):
            pre = pre + F.lit(float(weight)) * inputs[i]
        z = z + F.lit(float(w2[j])) * F.greatest(pre, F.lit(0.0))
    return z


def network_score(inputs: Sequence[Column], w1: Sequence[Sequence[float]], b1: Sequence[float],
                  w2: Sequence[float], b2: float) -> Column:
    """Probability of label 1 from the network in :func:`network_logit`."""
    return sigmoid(network_logit(inputs, w1, b1, w2, b2))
