"""Quick summaries of a log before monitoring: per model, per day, and one health row.

Each is one aggregate with map-side partial aggregation; no summary reads the table twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.functions.scalars import utc_day, valid_double


def model_version_summary(log: DataFrame, model: str, pred: str, label: str, feature: str) -> DataFrame:
    """Per model id as written: rows, predicted and actual rates, accuracy (a NULL side
    counts as wrong), mean feature; rates to 3 places, the mean to 1, sorted by model."""
    correct = F.when(F.col(pred) == F.col(label), 1).otherwise(0)
    return (log.groupBy(model).agg(
        F.count(F.lit(1)).alias("rows"),
        F.round(F.avg(F.col(pred).cast("double")), 3).alias("pred_rate"),
        F.round(F.avg(F.col(label).cast("double")), 3).alias("actual_rate"),
        F.round(F.avg(correct.cast("double")), 3).alias("accuracy"),
        F.round(F.avg(valid_double(feature)), 1).alias(f"avg_{feature}"),
    ).orderBy(model))


def table_health_summary(log: DataFrame, ts: str, null_col: str, negative_col: str) -> DataFrame:
    """One row: rows, missing values of one column, negatives of another, time range."""
    x = F.col(null_col)
    return log.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(x.isNull() | F.isnan(x)).alias(f"{null_col}_nulls"),
        F.count_if(F.col(negative_col) < 0).alias(f"neg_{negative_col}"),
        F.count_if(F.col(ts).isNull()).alias("null_ts"),
        F.min(ts).alias("min_ts"), F.max(ts).alias("max_ts"),
    )


def daily_drift_summary(log: DataFrame, ts: str, model: str, pred: str, label: str, feature: str) -> DataFrame:
    """Per UTC day (NULL day for NULL times) and model: rows, mean feature, rates."""
    return (log.groupBy(utc_day(ts).alias("day"), F.col(model)).agg(
        F.count(F.lit(1)).alias("n"),
        F.round(F.avg(valid_double(feature)), 1).alias(f"avg_{feature}"),
        F.round(F.avg(F.col(pred).cast("double")), 3).alias("pred_rate"),
        F.round(F.avg(F.col(label).cast("double")), 3).alias("actual_rate"),
    ).orderBy(F.col("day").asc_nulls_last(), F.col(model)))


def daily_quality_summary(log: DataFrame, ts: str, null_col: str, negative_col: str) -> DataFrame:
    """Per UTC day: rows, NULLs of one column, negatives of another."""
    return (log.groupBy(utc_day(ts).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(null_col).isNull()).alias(f"{null_col}_nulls"),
        F.count_if(F.col(negative_col) < 0).alias(f"bad_{negative_col}"),
    ).orderBy(F.col("day").asc_nulls_last()))
