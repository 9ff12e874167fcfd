"""Checks on a metric's time series: change point, CUSUM alarm, anomaly band.

The series has one value per window (tens to thousands of rows), so it is ordered by a
single window specification; every statistic is a prefix sum or a bounded frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ordered(ts: str) -> Window:
    # One value per time window: the whole series is small and fits one task.
    return Window.orderBy(ts)


def change_point(series: DataFrame, ts: str, value: str) -> DataFrame:
    """The split with the least total within-segment sum of squares (ties: earliest).

    With prefix sums S1, S2 of x and x^2, a segment's sum of squares is
    ``S2 - S1^2 / n``. One row; NULLs with fewer than two points.
    """
    w = _ordered(ts)
    cum = w.rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.partitionBy()
    x = F.col(value).cast("double")
    s = (series.select(ts, x.alias("_x"))
         .withColumn("_i", F.row_number().over(w))
         .withColumn("_n", F.count(F.lit(1)).over(tot))
         .withColumn("_s1", F.sum("_x").over(cum)).withColumn("_s2", F.sum(F.col("_x") * F.col("_x")).over(cum))
         .withColumn("_t1", F.sum("_x").over(tot)).withColumn("_t2", F.sum(F.col("_x") * F.col("_x")).over(tot))
         .withColumn("_next", F.lead(ts).over(w)))
    left_n, right_n = F.col("_i"), F.col("_n") - F.col("_i")
    r1, r2 = F.col("_t1") - F.col("_s1"), F.col("_t2") - F.col("_s2")
    cost = (F.col("_s2") - F.col("_s1") ** 2 / left_n) + (r2 - r1 ** 2 / right_n)
    cand = s.where(F.col("_i") < F.col("_n")).select(
        F.col("_next").alias("change_window_start"), (F.col("_s1") / left_n).alias("mean_before"),
        (r1 / right_n).alias("mean_after"), F.greatest(cost, F.lit(0.0)).alias("cost"), "_i")
    best = cand.agg(F.min_by(F.struct("change_window_start", "mean_before", "mean_after", "cost"),
                             F.struct("cost", "_i")).alias("_b"))
    return best.select("_b.change_window_start", "_b.mean_before", "_b.mean_after", "_b.cost")


def cusum_drop(series: DataFrame, ts: str, value: str, target: float, slack: float, limit: float) -> DataFrame:
    """One-sided CUSUM for a drop: ``S_t = max(0, S_(t-1) + target - a_t - slack)``.

    The recursion has the closed form ``S_t = C_t - min(0, min_(j<=t) C_j)`` with ``C`` the
    prefix sum of the increments, so it is two running aggregates.
    """
    w = _ordered(ts)
    cum = w.rowsBetween(Window.unboundedPreceding, 0)
    d = F.lit(target) - F.col(value) - F.lit(slack)
    s = series.withColumn("_c", F.sum(d).over(cum))
    s = s.withColumn("_m", F.least(F.lit(0.0), F.min("_c").over(cum)))
    cusum = F.col("_c") - F.col("_m")
    return s.select(ts, F.col(value).alias("accuracy"), cusum.alias("cusum"), (cusum > F.lit(limit)).alias("alarm"))


def anomaly_band(series: DataFrame, ts: str, value: str, history: int = 7, min_history: int = 3,
                 width: float = 3.0) -> DataFrame:
    """Flag values outside mean +/- width * sd of the preceding ``history`` points."""
    w = _ordered(ts).rowsBetween(-history, -1)
    n = F.count(value).over(w)
    mean = F.avg(value).over(w)
    sd = F.stddev_samp(value).over(w)
    enough = n >= min_history
    s = series.select(ts, F.col(value).alias("accuracy"), F.when(enough, mean).alias("band_mean"),
                      F.when(enough, sd).alias("band_sd"))
    lower = F.col("band_mean") - F.lit(width) * F.col("band_sd")
    upper = F.col("band_mean") + F.lit(width) * F.col("band_sd")
    return s.select(ts, "accuracy", "band_mean", "band_sd", lower.alias("lower"), upper.alias("upper"),
                    F.when(F.col("band_mean").isNotNull(),
                           (F.col("accuracy") < lower) | (F.col("accuracy") > upper)).alias("anomaly"))
