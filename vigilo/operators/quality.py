"""Model quality for classifiers: accuracy, confusion counts, precision/recall/F1, ROC AUC,
log loss and Brier score, calibration and threshold sweeps.

All metrics are built from counts that Spark aggregates map-side; rank-based metrics (AUC)
work on per-group score histograms, never on raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.functions.scalars import is_valid_double, safe_div
from vigilo.operators.groups import Grouping, rollup, with_cell_keys
from vigilo.operators.ranges import running_totals, value_cuts


def confusion_cells(df: DataFrame, g: Grouping, prediction_col: str, label_col: str) -> DataFrame:
    keyed = with_cell_keys(df, g).where(F.col(prediction_col).isNotNull() & F.col(label_col).isNotNull())
    return (keyed.groupBy(*g.cell_cols(), F.col(label_col).cast("int").alias("label"),
                          F.col(prediction_col).cast("int").alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def confusion_matrix(cells: DataFrame, g: Grouping) -> DataFrame:
    """Rows per group, label and prediction with n > 0."""
    out = rollup(cells, g, [F.sum("n").alias("n")], extra=["label", "prediction"])
    return out.withColumn("n", F.col("n").cast("long"))


def precision_recall_f1(confusion: DataFrame, keys: list[str], classes: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Per group and class: precision, recall, F1, plus macro means over non-NULL values."""
    aggs: list[Column] = []
    for c in classes:
        aggs += [
            F.sum(F.when((F.col("label") == c) & (F.col("prediction") == c), F.col("n")).otherwise(0)).alias(f"_tp{c}"),
            F.sum(F.when(F.col("prediction") == c, F.col("n")).otherwise(0)).alias(f"_pp{c}"),
            F.sum(F.when(F.col("label") == c, F.col("n")).otherwise(0)).alias(f"_ap{c}"),
        ]
    per_group = confusion.groupBy(*keys).agg(*aggs)
    entries = []
    for c in classes:
        prec = safe_div(F.col(f"_tp{c}"), F.col(f"_pp{c}"))
        rec = safe_div(F.col(f"_tp{c}"), F.col(f"_ap{c}"))
        f1 = safe_div(F.lit(2.0) * prec * rec, prec + rec)
        entries.append(F.struct(F.lit(c).alias("class"), prec.alias("precision"), rec.alias("recall"), f1.alias("f1")))
    long = per_group.select(*keys, F.inline(F.array(*entries)))
    w = Window.partitionBy(*keys)
    return long.select(
        *keys, F.col("class").cast("int").alias("class"), "precision", "recall", "f1",
        F.avg("precision").over(w).alias("macro_precision"),
        F.avg("recall").over(w).alias("macro_recall"),
        F.avg("f1").over(w).alias("macro_f1"),
    )


def macro_scores(confusion: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group with the macro means only (for the profile table)."""
    prf = precision_recall_f1(confusion, keys)
    return prf.groupBy(*keys).agg(F.first("macro_precision").alias("macro_precision"),
                                  F.first("macro_recall").alias("macro_recall"),
                                  F.first("macro_f1").alias("macro_f1"))


def score_label_cells(df: DataFrame, g: Grouping, score_col: str, label_col: str) -> DataFrame:
    """Per cell and valid score: positive (label 1) and negative (other label) row counts.

    Rows without a label or a valid score form a NULL score with both counts 0, so their groups stay.
    """
    usable = F.col(label_col).isNotNull() & is_valid_double(score_col)
    pos = F.col(label_col) == 1
    score = F.when(usable, F.col(score_col).cast("double"))
    return (with_cell_keys(df, g).groupBy(*g.cell_cols(), score.alias("score"))
            .agg(F.count_if(usable & pos).alias("pos"), F.count_if(usable & ~pos).alias("neg")))


def roc_auc(cells: DataFrame, g: Grouping) -> DataFrame:
    """Area under the ROC curve per group, ties counted as one half (Mann-Whitney form).

    Each distinct score wins against the negatives below it; these are counted range by range,
    so no task holds all scores of a group.
    """
    per_score = rollup(cells, g, [F.sum("pos").alias("pos"), F.sum("neg").alias("neg")], extra=["score"])
    keys = [c for c in per_score.columns if c not in ("score", "pos", "neg")]
    scores = per_score.withColumnRenamed("score", "value").withColumn("column_name", F.lit("score"))
    cuts = value_cuts(cells.select(F.lit("score").alias("column_name"), F.col("score").alias("value")))
    scored = (running_totals(scores, [*keys, "column_name"], ["pos", "neg"], cuts)
              .withColumn("_win", F.col("pos") * (F.col("neg_below") + F.lit(0.5) * F.col("neg"))))
    agg = scored.groupBy(*keys).agg(F.sum("pos").cast("long").alias("positives"),
                                    F.sum("neg").cast("long").alias("negatives"),
                                    F.sum("_win").alias("_wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*keys, "positives", "negatives", auc.alias("auc"))


def loss_cells(df: DataFrame, g: Grouping, score_col: str, label_col: str) -> DataFrame:
    """Per cell: n, summed log loss (score clipped to [1e-15, 1 - 1e-15]) and Brier terms."""
    s, y = F.col(score_col).cast("double"), F.col(label_col).cast("double")
    ok = y.isNotNull() & is_valid_double(s) & (s >= 0) & (s <= 1)
    p = F.least(F.greatest(s, F.lit(1e-15)), F.lit(1 - 1e-15))
    ll = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return with_cell_keys(df, g).groupBy(*g.cell_cols()).agg(
        F.count_if(ok).alias("n"), F.sum(F.when(ok, ll)).alias("_ll"), F.sum(F.when(ok, (s - y) * (s - y))).alias("_br"))


def log_loss_brier(cells: DataFrame, g: Grouping) -> DataFrame:
    agg = rollup(cells, g, [F.sum("n").alias("n"), F.sum("_ll").alias("_ll"), F.sum("_br").alias("_br")])
    keys = [c for c in agg.columns if c not in ("n", "_ll", "_br")]
    return agg.select(*keys, F.col("n").cast("long").alias("n"),
                      safe_div(F.col("_ll"), F.col("n")).alias("log_loss"),
                      safe_div(F.col("_br"), F.col("n")).alias("brier"))


def error_cells(df: DataFrame, g: Grouping, prediction_col: str, label_col: str) -> DataFrame:
    """Per cell: rows, rows whose prediction and label are both valid, and their summed errors."""
    p, y = F.col(prediction_col).cast("double"), F.col(label_col).cast("double")
    e = F.when(is_valid_double(p) & is_valid_double(y), p - y)
    return with_cell_keys(df, g).groupBy(*g.cell_cols()).agg(
        F.count(F.lit(1)).alias("count"), F.count(e).alias("labelled"), F.sum(F.abs(e)).alias("_ae"), F.sum(e * e).alias("_se"))


def mean_errors(cells: DataFrame, g: Grouping) -> DataFrame:
    """Mean absolute and mean squared error per group; NULL where no row counts."""
    agg = rollup(cells, g, [F.sum(c).alias(c) for c in ("count", "labelled", "_ae", "_se")])
    return agg.select("*", safe_div(F.col("_ae"), F.col("labelled")).alias("mean_absolute_error"),
                      safe_div(F.col("_se"), F.col("labelled")).alias("mean_squared_error")).drop("_ae", "_se")


def reliability(df: DataFrame, g: Grouping, score_col: str, label_col: str, bins: int = 10) -> DataFrame:
    """Reliability table: per group and score bin, mean score against observed rate, plus ECE."""
    s = F.col(score_col).cast("double")
    ok = F.col(label_col).isNotNull() & is_valid_double(s) & (s >= 0) & (s <= 1)
    b = F.least(F.floor(s * bins).cast("int"), F.lit(bins - 1))
    cells = (with_cell_keys(df, g).where(ok).withColumn("bin", b)
             .groupBy(*g.cell_cols(), "bin")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(s).alias("_s"), F.sum(F.col(label_col).cast("double")).alias("_y")))
    per_bin = rollup(cells, g, [F.sum("n").alias("n"), F.sum("_s").alias("_s"), F.sum("_y").alias("_y")], extra=["bin"])
    keys = [c for c in per_bin.columns if c not in ("bin", "n", "_s", "_y")]
    w = Window.partitionBy(*keys)
    out = (per_bin.withColumn("mean_score", F.col("_s") / F.col("n"))
           .withColumn("observed_rate", F.col("_y") / F.col("n")))
    gap = F.col("n") / F.sum("n").over(w) * F.abs(F.col("mean_score") - F.col("observed_rate"))
    return out.select(*keys, F.col("bin").cast("int").alias("bin"), F.col("n").cast("long").alias("n"),
                      "mean_score", "observed_rate", F.sum(gap).over(w).alias("ece"))


def sweep_thresholds(steps: int = 19, step: float = 0.05) -> list[float]:
    """Decision thresholds 0.05, 0.10, ..., 0.95."""
    return [round(step * k, 10) for k in range(1, steps + 1)]


def threshold_sweep(df: DataFrame, g: Grouping, score_col: str, label_col: str,
                    thresholds: list[float] | None = None) -> DataFrame:
    """Precision, recall and positive rate at each threshold, from one wide count pass."""
    ts = thresholds or sweep_thresholds()
    s, y = F.col(score_col).cast("double"), F.col(label_col)
    ok = y.isNotNull() & is_valid_double(s)
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows"), F.count_if(y == 1).alias("_ap")]
    for i, t in enumerate(ts):
        aggs += [F.count_if(s >= F.lit(t)).alias(f"_pp{i}"), F.count_if((s >= F.lit(t)) & (y == 1)).alias(f"_tp{i}")]
    cells = with_cell_keys(df, g).where(ok).groupBy(*g.cell_cols()).agg(*aggs)
    measures = [c for c in cells.columns if c not in g.cell_cols()]
    merged = rollup(cells, g, [F.sum(c).alias(c) for c in measures])
    keys = [c for c in merged.columns if not c.startswith("_")]
    entries = [F.struct(F.lit(t).cast("double").alias("threshold"),
                        safe_div(F.col(f"_tp{i}"), F.col(f"_pp{i}")).alias("precision"),
                        safe_div(F.col(f"_tp{i}"), F.col("_ap")).alias("recall"),
                        safe_div(F.col(f"_pp{i}"), F.col("_rows")).alias("positive_rate")) for i, t in enumerate(ts)]
    return merged.select(*keys, F.inline(F.array(*entries)))
