"""What lies behind a change: other traffic, another model, or later corrections of the inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilo.functions.scalars import safe_div, utc_day, valid_double
from vigilo.operators import bins as B
from vigilo.operators import drift as D
from vigilo.plans.monitoring import DAY, play_log
from vigilo.sources.tables import materialize, read_table
from vigilo.spec import PLAY_LOG

FEATURES = ["launch_speed", "launch_angle", "hang_time", "hit_distance"]


def accuracy_change_attribution(spark: SparkSession, data_dir: str, old: str = "fly_v1", new: str = "fly_v2") -> DataFrame:
    """Split the accuracy gap between two models into changed traffic and changed accuracy per slice.

    For each slicing column, all effects together sum to the gap. A slice that only one model
    has takes that model's accuracy on both sides.
    """
    p, y, model = F.col(PLAY_LOG.prediction_col), F.col(PLAY_LOG.label_col), F.col(PLAY_LOG.model_col)
    counts = {"n_old": model == old, "n_new": model == new, "ok_old": (model == old) & (p == y), "ok_new": (model == new) & (p == y)}
    cells = (play_log(spark, data_dir).where(p.isNotNull() & y.isNotNull() & model.isin(old, new))
             .groupBy(*PLAY_LOG.slices).agg(*[F.count_if(c).alias(n) for n, c in counts.items()]))
    slices = [F.struct(F.lit(s).alias("slice_key"), F.col(s).cast("string").alias("slice_value")) for s in PLAY_LOG.slices]
    per_slice = (cells.select(F.inline(F.array(*slices)), *counts).groupBy("slice_key", "slice_value")
                 .agg(*[F.sum(n).alias(n) for n in counts]))
    all_slices = Window.partitionBy("slice_key")  # one row per slice: small, whatever the log's size
    total = {n: F.sum(n).over(all_slices) for n in counts}
    shares = per_slice.select(
        "slice_key", "slice_value", *[safe_div(F.col(f"n_{m}"), total[f"n_{m}"]).alias(f"share_{m}") for m in ("old", "new")],
        *[safe_div(F.col(f"ok_{m}"), F.col(f"n_{m}")).alias(f"accuracy_{m}") for m in ("old", "new")],
        ((safe_div(total["ok_old"], total["n_old"]) + safe_div(total["ok_new"], total["n_new"])) / 2).alias("_middle"))
    a_old, a_new = F.coalesce("accuracy_old", "accuracy_new"), F.coalesce("accuracy_new", "accuracy_old")
    return shares.where(F.col("_middle").isNotNull()).select(
        "slice_key", "slice_value", "share_old", "share_new", "accuracy_old", "accuracy_new",
        ((F.col("share_new") - F.col("share_old")) * ((a_old + a_new) / 2 - F.col("_middle"))).alias("mix_effect"),
        ((a_new - a_old) * (F.col("share_old") + F.col("share_new")) / 2).alias("model_effect"))


def feature_revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily window and feature: drift from later corrections beside drift from new plays.

    A play's first logged row gives its window and original features, its latest revision the
    current ones. Both distances use the decile bins of the whole log.
    """
    log = play_log(spark, data_dir)
    first = log.groupBy("play_id").agg(F.min_by(F.struct("event_timestamp", *FEATURES), "ingested_at").alias("first"))
    latest = read_table(spark, data_dir, "feature_revisions").groupBy("play_id").agg(
        F.max_by(F.struct(*FEATURES), F.struct("feature_version", "revision_id")).alias("latest"))
    revised = F.col("latest").isNotNull()
    entries = []
    for c in FEATURES:
        original = valid_double(F.col(f"first.{c}").cast("double"))
        current = F.when(revised, valid_double(F.col(f"latest.{c}").cast("double"))).otherwise(original)
        name = F.lit(c).alias("column_name")
        entries += [F.struct(name, original.alias("value"), F.lit(1).alias("original"), F.lit(0).alias("current"), revised.cast("int").alias("revised")),
                    F.struct(name, current.alias("value"), F.lit(0).alias("original"), F.lit(1).alias("current"), F.lit(0).alias("revised"))]
    values = materialize(
        first.join(latest, "play_id", "left").where(F.col("first.event_timestamp").isNotNull())
        .select(utc_day(F.col("first.event_timestamp")).alias("window_start"), F.inline(F.array(*entries)))
        .groupBy("window_start", "column_name", "value").agg(*[F.sum(c).alias(c) for c in ("original", "current", "revised")]))
    keys = ["window_start", "column_name"]

    def mean(side: str):
        return safe_div(F.sum(F.col("value") * F.col(side)), F.sum(F.when(F.col("value").isNotNull(), F.col(side))))

    windows = values.groupBy(*keys).agg(F.sum("original").alias("plays"), F.sum("revised").alias("revised_plays"),
                                        (mean("current") - mean("original")).alias("revision_avg_change"))
    edges = B.decile_edges(materialize(B.value_counts(log, FEATURES)))
    binned = materialize(B.numeric_bin_column(values.where(F.col("value").isNotNull()), edges, "bin")
                         .groupBy(*keys, "bin").agg(F.sum("original").alias("original"), F.sum("current").alias("current")))
    none = F.lit(0).cast("long")
    now = binned.select(*keys, "bin", F.col("original").alias("cur"), none.alias("cmp"))
    before = binned.select(D.next_window_start(F.col("window_start"), DAY).alias("window_start"), "column_name", "bin",
                           none.alias("cur"), F.col("original").alias("cmp"))
    by_new_plays = now.unionByName(before).groupBy(*keys, "bin").agg(F.sum("cur").alias("cur"), F.sum("cmp").alias("cmp"))
    by_revision = binned.select(*keys, "bin", F.col("current").alias("cur"), F.col("original").alias("cmp"))

    def distance(paired: DataFrame, name: str) -> DataFrame:
        return D.distribution_distances(paired, ["window_start"]).select(*keys, F.col("js_distance").alias(name))

    return (windows.join(distance(by_revision, "revision_js_distance"), keys, "left")
            .join(distance(by_new_plays, "new_play_js_distance"), keys, "left")
            .select(*keys, "plays", "revised_plays", "revision_js_distance", "new_play_js_distance", "revision_avg_change"))
