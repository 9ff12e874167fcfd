"""What a scheduled alert would have said on each past day, and what late rows made of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilo.functions.scalars import safe_div, window_bounds
from vigilo.operators.groups import null_safe_join
from vigilo.plans.monitoring import play_log
from vigilo.plans.reports import ACCURACY_THRESHOLD, compare
from vigilo.sources.tables import materialize
from vigilo.spec import PLAY_LOG, MonitorSpec


def worst_accuracy(cells: DataFrame, keys: list[str]) -> DataFrame:
    """The least accuracy of any model, and of all together, for each value of the keys."""
    sums = [F.sum(c).alias(c) for c in ("labelled", "correct")]
    models = cells.groupBy(*keys, "model").agg(*sums).drop("model").unionByName(cells.groupBy(*keys).agg(*sums))
    return models.groupBy(*keys).agg(F.min(safe_div(F.col("correct"), F.col("labelled"))).alias("value"))


def replay_accuracy_alert(log: DataFrame, spec: MonitorSpec, ingested: str, threshold: float = ACCURACY_THRESHOLD) -> DataFrame:
    """One row per day on which rows came in: the alert as of that day's end, and with all rows known.

    The log is read once, into counts for each pair of arrival day and window. A run needs only the window
    that is newest at its time, so it meets the counts of one window, not of all.
    """
    right = F.col(spec.prediction_col) == F.col(spec.label_col)
    run_at, window = window_bounds(ingested, "1 day")[1], window_bounds(spec.timestamp_col, spec.granularities[0])[0]
    cells = materialize(log.groupBy(run_at.alias("arrived"), window.alias("window_start"), F.col(spec.model_col).alias("model")).agg(
        F.count(right).alias("labelled"), F.count_if(right).alias("correct")))
    newest = cells.where("arrived IS NOT NULL").groupBy(F.col("arrived").alias("run_at")).agg(F.max("window_start").alias("window_start"))
    # One row per day: small enough for a running maximum over all of them.
    runs = newest.withColumn("window_start", F.max("window_start").over(Window.orderBy("run_at")))
    timed = cells.where("window_start IS NOT NULL")
    seen = worst_accuracy(runs.join(timed, "window_start").where("arrived <= run_at"), ["run_at"])
    final = worst_accuracy(timed, ["window_start"]).withColumnRenamed("value", "final_value")
    out = null_safe_join(runs.join(seen, "run_at", "left"), final, ["window_start"], "left")
    verdicts = {n: compare(F.col(v), "<", F.lit(threshold)) for n, v in (("triggered", "value"), ("final_triggered", "final_value"))}
    return out.withColumns(verdicts).select("run_at", "window_start", "value", "triggered", "final_value", "final_triggered",
                                            (F.col("triggered") != F.col("final_triggered")).alias("overturned"))


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the accuracy alert over the play log's arrival days."""
    return replay_accuracy_alert(play_log(spark, data_dir), PLAY_LOG, "ingested_at")
