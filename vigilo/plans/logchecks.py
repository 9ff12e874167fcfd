"""Checks, summaries and planted faults on the inference log.

The summaries are the quick looks a team runs before trusting a monitor; the hygiene jobs
find repeated, late and mislabelled rows; the injectors plant known faults so that a
monitor can be shown to catch them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.operators import hygiene as H
from vigilo.operators import summaries as S
from vigilo.operators import synth as G
from vigilo.plans.monitoring import play_log
from vigilo.sources.tables import materialize, quote, read_table, source_id, table_location
from vigilo.spec import PLAY_LOG

SEED = 7
FAULT_START = "2026-03-16 00:00:00"
FAULT_DAY = "2026-03-20"


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_versions")


def inference_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model id as written: rows, rates, accuracy and mean launch speed."""
    return S.model_version_summary(play_log(spark, data_dir), "model_version", "predicted_caught",
                                   "actual_caught", "launch_speed")


def table_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.table_health_summary(play_log(spark, data_dir), "event_timestamp", "hang_time", "launch_angle")


def inference_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` rows of the log, in no set order (the scan stops early)."""
    return play_log(spark, data_dir).limit(n)


def daily_drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_drift_summary(play_log(spark, data_dir), "event_timestamp", "model_version",
                                 "predicted_caught", "actual_caught", "launch_speed")


def daily_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    out = S.daily_quality_summary(play_log(spark, data_dir), "event_timestamp", "hang_time", "launch_angle")
    return out.withColumnRenamed("bad_launch_angle", "bad_launch_angle")


def inference_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row verdict; good rows go to a clean table, bad rows to a quarantine table."""
    checked = materialize(H.validate_rows(play_log(spark, data_dir), registry(spark, data_dir)))
    write_validated(checked, source_id(data_dir), "play_inference_clean", "play_inference_quarantine")
    return checked.select("play_id", "ingested_at", "valid", "reason")


def write_validated(checked: DataFrame, batch: str, clean: str, quarantine: str) -> None:
    """Add a batch's valid rows to one table and the others, with their reason, to another.

    Both tables are partitioned by batch. A rerun of a batch replaces its own partition and
    leaves those of all other batches alone, whatever days their rows are from.
    """
    good = checked.where("valid").drop("valid", "reason")
    bad = checked.where("NOT valid").drop("valid")
    for frame, name in ((good, clean), (bad, quarantine)):
        (frame.withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(table_location(checked.sparkSession, name)))


def duplicate_plays_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.duplicate_report(play_log(spark, data_dir), "play_id", "ingested_at", "caught_probability")


def latest_play_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into its table of current plays, keyed by play id; the newest write wins."""
    return upsert_latest(play_log(spark, data_dir), f"play_inference_latest_{source_id(data_dir)}", "play_id", "ingested_at")


def upsert_latest(batch: DataFrame, name: str, key: str, ts: str) -> DataFrame:
    """Merge ``batch`` into the table ``name`` so it keeps one newest row per key.

    The merged rows are written to a fresh folder, and one statement then points the table at
    it. A stop at any time leaves the table as it was or as it should be. Older versions never
    replace newer ones, and a rerun of the same batch gives the same table.
    """
    spark = batch.sparkSession
    exists = spark.catalog.tableExists(name)
    merged = H.latest_versions(spark.table(name).unionByName(batch) if exists else batch, key, ts)
    path = f"{table_location(spark, name)}/v_{uuid.uuid4().hex}"
    merged.write.mode("error").parquet(path)
    if exists:
        location = path.replace("'", "\\'")
        spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.late_rows_report(play_log(spark, data_dir), "ingested_at", "event_timestamp")


def model_version_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.model_version_check(play_log(spark, data_dir), registry(spark, data_dir), "model_version", "event_timestamp")


# ---- planted faults ----------------------------------------------------------------------

def inject_mean_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    log = play_log(spark, data_dir)
    return G.inject_mean_shift(log, "launch_speed", G.at_or_after("event_timestamp", FAULT_START), 5.0, 121.0)


def inject_score_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    log = play_log(spark, data_dir)
    return G.inject_score_bias(log, "play_id", "caught_probability", "predicted_caught",
                               G.at_or_after("event_timestamp", FAULT_START), 1.0, 0.1, SEED)


def inject_label_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.inject_label_noise(play_log(spark, data_dir), "play_id", "actual_caught", 0.05, SEED)


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    log = play_log(spark, data_dir)
    return G.inject_nulls(log, "play_id", "hang_time", G.on_utc_day("event_timestamp", FAULT_DAY), 0.3, SEED)


def inject_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    log = play_log(spark, data_dir)
    return G.inject_outliers(log, "play_id", "launch_angle", G.on_utc_day("event_timestamp", FAULT_DAY), 0.1, -15.0, SEED)


def assign_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected model per row from the registry's rollout time of the new model."""
    log = play_log(spark, data_dir)
    # The change point is an uncorrelated scalar subquery, evaluated once.
    at = registry(spark, data_dir).where(F.col("model_version") == "fly_v2").agg(F.max("rollout_at")).scalar()
    out = G.assign_model_version(log, "event_timestamp", at, "fly_v1", "fly_v2")
    mismatch = F.when(F.col("expected_model").isNotNull(), F.col("expected_model") != F.col("model_version"))
    return out.select("play_id", "ingested_at", "event_timestamp", "model_version", "expected_model",
                      mismatch.alias("mismatch"))


def shadow_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each play with a fixed logistic formula as a reference model."""
    from vigilo.functions.scalars import is_valid_double

    log = play_log(spark, data_dir)
    ok = is_valid_double("hang_time") & is_valid_double("fielder_start_distance")
    score = F.round(G.logistic_score({"hang_time": (1.4, 2.8), "fielder_start_distance": (-0.09, 26.0)}, 0.5), 4)
    out = log.withColumn("shadow_score", F.when(ok, score))
    out = out.withColumn("shadow_prediction", F.when(ok, (F.col("shadow_score") >= 0.5).cast("int")))
    agrees = F.when(F.col("shadow_prediction").isNotNull() & F.col("predicted_caught").isNotNull(),
                    F.col("shadow_prediction") == F.col("predicted_caught"))
    return out.select("play_id", "ingested_at", "shadow_score", "shadow_prediction", agrees.alias("agrees"))


def planted_fault_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant blank hang times and a speed shift; check the daily profile flags both."""
    from vigilo.functions.scalars import utc_instant
    from vigilo.operators.groups import Grouping
    from vigilo.operators.profile import cell_stats, group_stats, long_column_stats

    log = play_log(spark, data_dir)
    log = G.inject_nulls(log, "play_id", "hang_time", G.on_utc_day("event_timestamp", FAULT_DAY), 0.3, SEED)
    log = G.inject_mean_shift(log, "launch_speed", G.at_or_after("event_timestamp", FAULT_START), 5.0, 121.0)
    g = Grouping("event_timestamp", None, (), "1 day")
    cols = ["hang_time", "launch_speed"]
    wide = group_stats(cell_stats(log, g, cols, cols), g, cols, cols)
    stats = long_column_stats(wide, ["window_start"], cols, cols)
    checks = [("nulls", "hang_time", "percent_null", FAULT_DAY, "2026-03-19", 10.0),
              ("shift", "launch_speed", "avg", "2026-03-16", "2026-03-15", 2.5)]
    stats = stats.cache()
    rows = []
    for fault, column, metric, day, prev, limit in checks:
        def at_day(d: str):
            hit = (F.col("column_name") == column) & (F.col("window_start") == utc_instant(f"{d} 00:00:00"))
            return stats.where(hit).agg(F.max(metric)).scalar()

        value = at_day(day) - at_day(prev)
        rows.append(spark.range(1).select(
            F.lit(fault).alias("fault"), utc_instant(f"{day} 00:00:00").alias("window_start"),
            value.alias("metric"), F.when(value.isNotNull(), value >= limit).alias("detected")))
    return rows[0].unionByName(rows[1])
