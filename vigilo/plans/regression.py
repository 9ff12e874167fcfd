"""Monitoring of the carry-distance regression model, whose log names its columns differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.operators import quality as Q
from vigilo.operators.groups import null_safe_join
from vigilo.plans.inference import InferenceMonitor
from vigilo.plans.namespaces import use_monitor_namespace
from vigilo.sources.tables import read_table, save_windows
from vigilo.spec import DISTANCE_LOG


def _errors(m: InferenceMonitor) -> DataFrame:
    return Q.mean_errors(Q.error_cells(m.log, m.g, m.spec.prediction_col, m.spec.label_col), m.g)


def regression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute and squared error of the predicted distance per daily window, model and venue."""
    m = InferenceMonitor(read_table(spark, data_dir, DISTANCE_LOG.table), DISTANCE_LOG)
    return _errors(m).select(*m.keys, "count", "labelled", "mean_absolute_error", "mean_squared_error")


def regression_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, error and drift of the distance log per daily window, model and venue.

    Saves a profile and a drift table under the log's name, in the schema of the play monitor, and returns both side by side.
    """
    use_monitor_namespace(spark, data_dir)
    m = InferenceMonitor(read_table(spark, data_dir, DISTANCE_LOG.table), DISTANCE_LOG)
    rows, nothing = [*m.keys, "column_name"], F.lit(None).cast("double")
    table = null_safe_join(m.table_rows.select(*rows, "count"), _errors(m).select(*m.keys, "mean_absolute_error"), m.keys)
    profile = table.select(*rows, "count", nothing.alias("percent_null"), nothing.alias("avg"), "mean_absolute_error").unionByName(
        m.column_stats.select(*rows, "count", "percent_null", "avg", nothing.alias("mean_absolute_error")))
    saved = save_windows(profile, f"{DISTANCE_LOG.table}_profile_metrics")
    drift = save_windows(m.consecutive_distances.select(*rows, "js_distance", "chi_sq_pvalue"), f"{DISTANCE_LOG.table}_drift_metrics")
    return null_safe_join(saved, drift.select(*rows, "js_distance"), rows, "left")
