"""Time-series checks on the pooled, unsliced daily accuracy of the inference log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.operators import series as S
from vigilo.plans.monitoring import unsliced_monitor


def daily_accuracy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One accuracy value per daily window with labelled rows, all models pooled."""
    m = unsliced_monitor(spark, data_dir, columns=[])
    return (m.table_rows.where(F.col("all_models") & (F.col("labelled") > 0))
            .select("window_start", "accuracy_score"))


def accuracy_change_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.change_point(daily_accuracy_series(spark, data_dir), "window_start", "accuracy_score")


def cusum_accuracy_alarm(spark: SparkSession, data_dir: str, target: float = 0.94, slack: float = 0.02,
                         limit: float = 0.2) -> DataFrame:
    return S.cusum_drop(daily_accuracy_series(spark, data_dir), "window_start", "accuracy_score", target, slack, limit)


def accuracy_anomaly_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.anomaly_band(daily_accuracy_series(spark, data_dir), "window_start", "accuracy_score")
