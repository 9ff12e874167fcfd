"""Score recalibration per model: isotonic (monotone least squares) and Platt scaling.

Both fits run on a per-model histogram of (score, label) counts that Spark aggregates
map-side; the number of rows a fit sees is the number of distinct scores of a model, not
its row count. The isotonic fit is pooled in two levels, as parallel PAVA does: first
within score ranges, then across the ranges' blocks, which gives the same unique solution.
The per-model numeric work is a small NumPy helper inside ``applyInPandas``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.functions.scalars import is_valid_double

RANGES = 64


def pava(x: np.ndarray, y: np.ndarray, w: np.ndarray, x_hi: np.ndarray | None = None):
    """Pool adjacent violators on points (or blocks ``[x, x_hi]``) sorted by ``x``.

    Returns blocks as lists (lo, hi, weight, mean).
    """
    lo, hi, wt, mean = [], [], [], []
    x_hi = x if x_hi is None else x_hi
    for xi, xh, yi, wi in zip(x, x_hi, y, w):
        lo.append(xi)
        hi.append(xh)
        wt.append(wi)
        mean.append(yi)
        while len(mean) > 1 and mean[-2] > mean[-1]:
            tw = wt[-2] + wt[-1]
            m = (mean[-2] * wt[-2] + mean[-1] * wt[-1]) / tw
            hi[-2], wt[-2], mean[-2] = hi[-1], tw, m
            lo.pop(), hi.pop(), wt.pop(), mean.pop()
    return lo, hi, wt, mean


BLOCK_SCHEMA = "model_version string, lo double, hi double, w double, mean double"


def _pool_blocks(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("lo")
    lo, hi, wt, mean = pava(pdf["lo"].to_numpy(), pdf["mean"].to_numpy(), pdf["w"].to_numpy(), pdf["hi"].to_numpy())
    return pd.DataFrame({"model_version": pdf["model_version"].iloc[0], "lo": lo, "hi": hi, "w": wt, "mean": mean})


def score_histogram(log: DataFrame, model: str, score: str, label: str) -> DataFrame:
    """Per model (as written) and distinct valid score in [0, 1]: rows and mean label."""
    s, y = F.col(score), F.col(label)
    ok = y.isNotNull() & is_valid_double(s) & (s >= 0) & (s <= 1)
    return (log.where(ok).groupBy(F.col(model).alias("model_version"), s.cast("double").alias("score"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(y.cast("double")).alias("rate"),
                 F.sum(y.cast("double")).alias("pos")))


def isotonic_fit(log: DataFrame, model: str, score: str, label: str) -> DataFrame:
    """Non-decreasing least-squares fit of the label on the score, per model.

    One row per model and distinct score: ``n`` rows at that score and ``fitted``.
    """
    hist = score_histogram(log, model, score, label)
    points = hist.select("model_version", F.col("score").alias("lo"), F.col("score").alias("hi"),
                         F.col("n").cast("double").alias("w"), F.col("rate").alias("mean"),
                         F.least(F.floor(F.col("score") * RANGES), F.lit(RANGES - 1)).alias("_range"))
    local = points.groupBy("model_version", "_range").applyInPandas(
        lambda pdf: _pool_blocks(pdf.drop(columns=["_range"])), BLOCK_SCHEMA)
    blocks = local.groupBy("model_version").applyInPandas(_pool_blocks, BLOCK_SCHEMA)
    # Each distinct score lies in exactly one final block [lo, hi]: a range join on the
    # model key, whose block count is at most the model's distinct scores.
    joined = hist.alias("h").join(
        blocks.alias("b"),
        (F.col("h.model_version").eqNullSafe(F.col("b.model_version")))
        & (F.col("h.score") >= F.col("b.lo")) & (F.col("h.score") <= F.col("b.hi")))
    return joined.select(F.col("h.model_version").alias("model_version"), F.col("h.score").alias("score"),
                         F.col("h.n").cast("long").alias("n"),
                         F.least(F.greatest(F.col("b.mean"), F.lit(0.0)), F.lit(1.0)).alias("fitted"))


PLATT_SCHEMA = "model_version string, n long, a double, b double, log_loss_before double, log_loss_after double"


def _platt(pdf: pd.DataFrame) -> pd.DataFrame:
    """Newton-Raphson for ``q = sigmoid(a x + b)`` on weighted (x, positives, rows) points."""
    model = pdf["model_version"].iloc[0]
    x = pdf["x"].to_numpy(float)
    n = pdf["n"].to_numpy(float)
    pos = pdf["pos"].to_numpy(float)
    neg = n - pos
    total = n.sum()
    s = pdf["s"].to_numpy(float)
    before = float(-(pos * np.log(s) + neg * np.log(1 - s)).sum() / total)
    a = b = None
    after = None
    has_pos, has_neg = pos > 0, neg > 0
    exists = (has_pos.any() and has_neg.any()
              and x[has_pos].min() < x[has_neg].max() and x[has_neg].min() < x[has_pos].max())
    if exists:
        X = np.column_stack([x, np.ones_like(x)])

        def loss(t):
            return (pos * np.logaddexp(0, -(X @ t)) + neg * np.logaddexp(0, X @ t)).sum()

        # The flat start keeps the curvature away from zero, also where scores are sure and wrong.
        theta = np.array([0.0, np.log(pos.sum() / neg.sum())])
        for _ in range(100):
            q = np.exp(-np.logaddexp(0, -(X @ theta)))
            grad = X.T @ (pos - n * q)
            hess = (X * (n * q * (1 - q))[:, None]).T @ X
            step = np.linalg.solve(hess, grad)
            while loss(theta + step) > loss(theta) * (1 + 1e-12) and np.max(np.abs(step)) > 1e-12:
                step = step / 2
            theta = theta + step
            if np.max(np.abs(step)) < 1e-12:
                break
        a, b = float(theta[0]), float(theta[1])
        z = a * x + b
        # log(1 + exp(-z)) and log(1 + exp(z)) in a stable form.
        after = float((pos * np.logaddexp(0, -z) + neg * np.logaddexp(0, z)).sum() / total)
    return pd.DataFrame([{"model_version": model, "n": int(total), "a": a, "b": b,
                          "log_loss_before": before, "log_loss_after": after}])


def platt_fit(log: DataFrame, model: str, score: str, label: str) -> DataFrame:
    """Two-parameter logistic recalibration per model, with log loss before and after.

    ``a`` and ``b`` are NULL when the maximum-likelihood fit does not exist (one class, or
    classes separated by the score).
    """
    hist = score_histogram(log, model, score, label)
    s = F.least(F.greatest(F.col("score"), F.lit(1e-6)), F.lit(1 - 1e-6))
    pts = hist.select("model_version", s.alias("s"), F.log(s / (F.lit(1.0) - s)).alias("x"),
                      F.col("n").cast("double").alias("n"), F.col("pos"))
    pts = pts.groupBy("model_version", "s", "x").agg(F.sum("n").alias("n"), F.sum("pos").alias("pos"))
    return pts.groupBy("model_version").applyInPandas(_platt, PLATT_SCHEMA)
