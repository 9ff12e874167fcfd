"""Fault injection and reference scores.

Every random draw is keyed on a row key (see :func:`vigilo.functions.scalars.keyed_uniform`),
so results do not depend on partitioning and repeats of a row get the same draw. All
operators here are narrow projections: no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilo.functions.scalars import is_valid_double, keyed_uniform, seeded_salt, utc_day, utc_instant


def draw(key: str | Column, name: str, seed: int | None) -> Column:
    """Uniform draw ``u(name)`` for a row, from the hash of ``name:seed:key``."""
    return keyed_uniform(key, seeded_salt(name, seed))


def assign_model_version(df: DataFrame, ts: str, at, old: str, new: str, out: str = "expected_model") -> DataFrame:
    """Model that should have scored each row: ``new`` from ``at`` (inclusive), else ``old``."""
    t = F.col(ts)
    at_col = at if isinstance(at, Column) else F.lit(at)
    return df.withColumn(out, F.when(t.isNull(), F.lit(None).cast("string"))
                         .when(t >= at_col, F.lit(new)).otherwise(F.lit(old)))


def logistic_score(terms: dict[str, tuple[float, float]], intercept: float) -> Column:
    """``sigmoid(intercept + sum coef * (col - centre))``."""
    logit: Column = F.lit(intercept)
    for c, (coef, centre) in terms.items():
        logit = logit + F.lit(coef) * (F.col(c) - F.lit(centre))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))


def inject_mean_shift(df: DataFrame, column: str, where: Column, delta: float, cap: float | None = None) -> DataFrame:
    """Add ``delta`` to valid values on matching rows, capped; invalid values stay."""
    x = F.col(column)
    shifted = x + F.lit(delta)
    if cap is not None:
        shifted = F.least(shifted, F.lit(cap))
    hit = F.coalesce(where, F.lit(False)) & is_valid_double(x)
    return df.withColumn(column, F.when(hit, shifted).otherwise(x))


def inject_score_bias(df: DataFrame, key: str, score: str, pred: str, where: Column, bias: float, sd: float,
                      seed: int | None, threshold: float = 0.5, places: int = 4) -> DataFrame:
    """Add a logit bias on matching rows and keyed noise on all; recompute the prediction."""
    s = F.col(score)
    ok = is_valid_double(s) & (s >= 0) & (s <= 1)
    c = F.least(F.greatest(s, F.lit(1e-6)), F.lit(1 - 1e-6))
    z = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - draw(key, "bias_a", seed))) * \
        F.cos(F.lit(2 * math.pi) * draw(key, "bias_b", seed))
    logit = F.log(c / (F.lit(1.0) - c)) + F.when(F.coalesce(where, F.lit(False)), F.lit(bias)).otherwise(0.0) + F.lit(sd) * z
    new = F.round(F.lit(1.0) / (F.lit(1.0) + F.exp(-logit)), places)
    return (df.withColumn("_new_score", F.when(ok, new))
            .withColumn(pred, F.when(ok, (F.col("_new_score") >= threshold).cast("int")).otherwise(F.col(pred)))
            .withColumn(score, F.when(ok, F.col("_new_score")).otherwise(s))
            .drop("_new_score"))


def inject_label_noise(df: DataFrame, key: str, label: str, rate: float, seed: int | None) -> DataFrame:
    """Flip non-NULL binary labels where ``u('noise') < rate``."""
    y = F.col(label)
    flip = y.isNotNull() & (draw(key, "noise", seed) < rate)
    return df.withColumn(label, F.when(flip, F.lit(1) - y).otherwise(y))


def inject_nulls(df: DataFrame, key: str, column: str, where: Column, rate: float, seed: int | None) -> DataFrame:
    """Blank values on matching rows where ``u('null') < rate``."""
    hit = F.coalesce(where, F.lit(False)) & (draw(key, "null", seed) < rate)
    dtype = df.schema[column].dataType
    return df.withColumn(column, F.when(hit, F.lit(None).cast(dtype)).otherwise(F.col(column)))


def inject_outliers(df: DataFrame, key: str, column: str, where: Column, rate: float, value: float,
                    seed: int | None) -> DataFrame:
    """Overwrite values on matching rows where ``u('outlier') < rate`` with a bad constant."""
    hit = F.coalesce(where, F.lit(False)) & (draw(key, "outlier", seed) < rate)
    dtype = df.schema[column].dataType
    return df.withColumn(column, F.when(hit, F.lit(value).cast(dtype)).otherwise(F.col(column)))


def on_utc_day(ts: str, day: str) -> Column:
    """Rows whose timestamp falls on a UTC calendar day (``'YYYY-MM-DD'``)."""
    return utc_day(ts) == utc_instant(f"{day} 00:00:00")


def at_or_after(ts: str, instant: str) -> Column:
    """Rows at or after a UTC instant (``'YYYY-MM-DD hh:mm:ss'``)."""
    return F.col(ts) >= utc_instant(instant)
