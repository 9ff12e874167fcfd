"""Monitoring jobs over the fly-ball catch classifier's inference log.

Each job reads the named tables from a data folder and returns a DataFrame. The monitor
settings are those of the daily inference monitor: daily UTC windows, one group per model
id as written plus a pooled group, and slices by fielder position and by venue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilo.operators import drift as D
from vigilo.operators import profile as P
from vigilo.operators import quality as Q
from vigilo.operators.groups import Grouping, null_safe_join, rollup
from vigilo.plans.inference import PAIR_KEYS, InferenceMonitor
from vigilo.plans.namespaces import use_monitor_namespace
from vigilo.sources.tables import materialize, note_origin, read_table, save_windows
from vigilo.spec import PLAY_BASELINE, PLAY_LOG

DAY = "1 day"
GROUP = ["window_start", "model_version", "all_models", "slice_key", "slice_value"]
UNSLICED = ["window_start", "model_version", "all_models"]


def play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PLAY_LOG.table)


def play_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PLAY_BASELINE)


def play_monitor(spark: SparkSession, data_dir: str, with_baseline: bool = False, slices=None,
                 columns: list[str] | None = None) -> InferenceMonitor:
    spec = PLAY_LOG if slices is None else PLAY_LOG.with_(slices=tuple(slices))
    base = play_baseline(spark, data_dir) if with_baseline else None
    return InferenceMonitor(play_log(spark, data_dir), spec, baseline=base, columns=columns)


def discrete_columns(spark: SparkSession, data_dir: str) -> list[str]:
    return PLAY_LOG.discrete_columns(play_log(spark, data_dir).schema)


def continuous_columns(spark: SparkSession, data_dir: str) -> list[str]:
    return PLAY_LOG.continuous_columns(play_log(spark, data_dir).schema)


def unsliced_monitor(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> InferenceMonitor:
    return play_monitor(spark, data_dir, slices=(), columns=columns)


# ---- profile ---------------------------------------------------------------------------

def profile_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every daily group: the ':table' rows of the profile."""
    m = play_monitor(spark, data_dir, columns=[])
    return m.table_rows.select(
        "window_start", D.next_window_start(F.col("window_start"), DAY).alias("window_end"),
        F.lit(DAY).alias("granularity"), "model_version", "all_models", "slice_key", "slice_value",
        "column_name", "count")


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid-value count and percent null of every column per daily group."""
    m = play_monitor(spark, data_dir)
    return m.column_stats.select(*GROUP, "column_name", "count", "percent_null")


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum and maximum of each numeric column per daily group."""
    m = play_monitor(spark, data_dir)
    return (m.column_stats.where(F.col("column_name").isin(m.numeric))
            .select(*GROUP, "column_name", "avg", "min", "max"))


def profile_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p05, p25, p50, p75 and p95 of each numeric column per daily group."""
    m = play_monitor(spark, data_dir)
    return m.percentiles.select(*GROUP, "column_name", "p05", "p25", "p50", "p75", "p95")


def approx_percentiles_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles from mergeable KLL sketches: bounded memory per group at any scale."""
    m = play_monitor(spark, data_dir)
    sketches = P.sketch_cells(m.log, m.g, m.numeric)
    return P.group_approx_percentiles(sketches, m.g).select(*GROUP, "column_name", "p05", "p25", "p50", "p75", "p95")


def profile_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct valid values of every column per daily group."""
    m = play_monitor(spark, data_dir)
    values = P.distinct_cells(m.log, m.g, m.columns)
    counts = P.group_distinct_counts(values, m.g, m.columns)
    # Columns without any valid value in a group still get a row with 0.
    base = m.groups.select(*GROUP).withColumn("column_name", F.explode(F.array(*[F.lit(c) for c in m.columns])))
    out = null_safe_join(base, counts, [*GROUP, "column_name"], "left")
    return out.select(*GROUP, "column_name", F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counts from mergeable HLL sketches, rolled up from cells to groups."""
    m = play_monitor(spark, data_dir)
    sketches = P.hll_cells(m.log, m.g, m.columns)
    counts = P.group_approx_distinct(sketches, m.g)
    return counts.select(*GROUP, "column_name", F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"))


def profile_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent values of each discrete column per unsliced daily group."""
    m = unsliced_monitor(spark, data_dir)
    top = P.frequent_items(m.text_hist.drop("num"), m.g, k=5)
    return top.select(*UNSLICED, "column_name", "rank", "value", "n")


def profile_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin counts per daily group and column: the inputs of the drift distances."""
    m = play_monitor(spark, data_dir)
    return m.distribution.select(*GROUP, "column_name", "bin", "n")


def approx_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile edges from approximate percentiles: one bounded-memory pass per source."""
    from vigilo.operators.bins import approx_decile_edges

    log, base = play_log(spark, data_dir), play_baseline(spark, data_dir)
    cols = PLAY_LOG.continuous_columns(log.schema)
    return (approx_decile_edges(base, cols).select(F.lit("BASELINE").alias("source"), "column_name", "edge_index", "edge")
            .unionByName(approx_decile_edges(log, cols).select(F.lit("INPUT").alias("source"), "column_name",
                                                               "edge_index", "edge")))


def profile_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline table profile per slice, no windows or models, tagged BASELINE."""
    m = play_monitor(spark, data_dir, with_baseline=True)
    return baseline_profile_rows(m)


def baseline_profile_rows(m: InferenceMonitor) -> DataFrame:
    table = m.baseline_groups.select(
        "slice_key", "slice_value", F.lit(P.TABLE_ROW).alias("column_name"), F.col("rows").alias("count"))
    nulls = ["percent_null", "avg", "min", "max", "p05", "p25", "p50", "p75", "p95"]
    table = table.select("*", *[F.lit(None).cast("double").alias(c) for c in nulls])
    cols = m.baseline_stats.select("slice_key", "slice_value", "column_name", "count", *nulls)
    return table.unionByName(cols).select(
        F.lit(None).cast("timestamp").alias("window_start"), F.lit("BASELINE").alias("log_type"),
        "slice_key", "slice_value", "column_name", F.col("count").cast("long").alias("count"), *nulls)


def with_every_key(m: InferenceMonitor, df: DataFrame) -> DataFrame:
    """``df`` with all group keys of a metric table: a snapshot has no window, and without a model id all models are one group."""
    unused = {"window_start": F.lit(None).cast("timestamp"), "model_version": F.lit(None).cast("string"), "all_models": F.lit(True)}
    if m.spec.model_col not in (None, "model_version"):
        df = df.withColumnRenamed(m.spec.model_col, "model_version")
    df = df.withColumns({k: v for k, v in unused.items() if k not in df.columns})
    timed = m.spec.timestamp_col is not None
    end = D.next_window_start(F.col("window_start"), m.granularity) if timed else F.lit(None).cast("timestamp")
    return df.withColumns({"window_end": end, "granularity": F.lit(m.granularity if timed else None).cast("string")})


def profile_metrics_frame(m: InferenceMonitor) -> DataFrame:
    """The profile table: ':table' rows with quality where there are labels, column rows, baseline rows."""
    stat_cols = ["percent_null", "avg", "min", "max", "p05", "p25", "p50", "p75", "p95"]
    qual_cols = ["accuracy_score", "macro_precision", "macro_recall", "macro_f1"]
    table = m.table_rows
    if m.quality:
        table = null_safe_join(table, Q.macro_scores(m.confusion, m.keys), m.keys, "left")
    else:
        table = table.withColumns({c: F.lit(None) for c in qual_cols})
    table = table.select(*m.keys, "column_name", F.col("count").cast("long").alias("count"),
                         *[F.lit(None).cast("double").alias(c) for c in stat_cols],
                         *[F.col(c).cast("double") for c in qual_cols])
    cols = m.full_column_stats.select(*m.keys, "column_name", F.col("count").cast("long").alias("count"),
                                      *stat_cols, *[F.lit(None).cast("double").alias(c) for c in qual_cols])
    inp = with_every_key(m, table.unionByName(cols)).select(
        "window_start", "window_end", "granularity", F.lit("INPUT").alias("log_type"),
        "model_version", "all_models", "slice_key", "slice_value", "column_name", "count", *stat_cols, *qual_cols)
    if m.baseline is None:
        return inp
    base = baseline_profile_rows(m).select(
        "window_start", F.lit(None).cast("timestamp").alias("window_end"), F.lit(None).cast("string").alias("granularity"),
        "log_type", F.lit(None).cast("string").alias("model_version"), F.lit(None).cast("boolean").alias("all_models"),
        "slice_key", "slice_value", "column_name", "count", *stat_cols,
        *[F.lit(None).cast("double").alias(c) for c in qual_cols])
    return inp.unionByName(base)


def profile_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the profile table, save it as ``play_inference_profile_metrics``, read it back."""
    use_monitor_namespace(spark, data_dir)
    m = play_monitor(spark, data_dir, with_baseline=True)
    name = f"{PLAY_LOG.table}_profile_metrics"
    saved = save_windows(profile_metrics_frame(m), name, PLAY_LOG.monitor_id)
    note_origin(spark, [name], data_dir)
    return saved


def time_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily profile without model grouping, sliced by a boolean expression."""
    spec = PLAY_LOG.with_(model_col=None, prediction_col=None, label_col=None, slices=("fielder_position = 'CF'",))
    m = InferenceMonitor(play_log(spark, data_dir), spec)
    keys = ["window_start", "slice_key", "slice_value"]
    table = m.table_rows.select(*keys, "column_name", "count", F.lit(None).cast("double").alias("percent_null"),
                                F.lit(None).cast("double").alias("avg"))
    cols = (m.column_stats.where(F.col("column_name").isin(m.numeric))
            .select(*keys, "column_name", "count", "percent_null", "avg"))
    return table.unionByName(cols)


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline table as one snapshot: no windows or models, sliced by fielder position."""
    base = play_baseline(spark, data_dir)
    spec = PLAY_LOG.with_(timestamp_col=None, model_col=None, prediction_col=None, label_col=None,
                          slices=("fielder_position",))
    m = InferenceMonitor(base, spec)
    keys = ["slice_key", "slice_value"]
    values = P.distinct_cells(base, m.g, m.columns)
    distinct = P.group_distinct_counts(values, m.g, m.columns)
    stats = null_safe_join(m.column_stats, distinct, [*keys, "column_name"], "left")
    nulls = [F.lit(None).cast("double").alias(c) for c in ("percent_null",)]
    table = m.table_rows.select(*keys, "column_name", "count", *nulls, F.lit(None).cast("long").alias("distinct_count"),
                                F.lit(None).cast("double").alias("avg"), F.lit(None).cast("double").alias("min"),
                                F.lit(None).cast("double").alias("max"))
    cols = stats.select(*keys, "column_name", "count", "percent_null",
                        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"), "avg", "min", "max")
    return table.unionByName(cols)


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and accuracy for daily and weekly windows, per model and venue slice."""
    log = play_log(spark, data_dir)
    parts = []
    for gran in ("1 day", "1 week"):
        spec = PLAY_LOG.with_(slices=("venue",), granularities=(gran,))
        m = InferenceMonitor(log, spec, granularity=gran)
        from vigilo.functions.scalars import window_bounds
        parts.append(m.table_rows.select(
            F.lit(gran).alias("granularity"), "window_start", window_bounds(F.col("window_start"), gran)[1].alias("window_end"),
            *PAIR_KEYS, "count", "labelled", "accuracy_score"))
    return parts[0].unionByName(parts[1])


def time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timed row once per granularity with its tumbling window."""
    from vigilo.functions.scalars import window_bounds

    log = play_log(spark, data_dir).where(F.col("event_timestamp").isNotNull())
    grans = ["1 hour", "1 day", "1 week"]
    entries = []
    for gran in grans:
        s, e = window_bounds("event_timestamp", gran)
        entries.append(F.struct(F.lit(gran).alias("granularity"), s.alias("window_start"), e.alias("window_end")))
    return log.select("play_id", "ingested_at", "event_timestamp", F.inline(F.array(*entries)))


# ---- quality ---------------------------------------------------------------------------

def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct predictions per daily group (rows with a NULL side skipped)."""
    m = play_monitor(spark, data_dir, columns=[])
    return m.table_rows.select(*GROUP, "labelled", "accuracy_score")


def model_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    m = play_monitor(spark, data_dir)
    return m.confusion.select(*GROUP, "label", "prediction", "n")


def model_precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    m = play_monitor(spark, data_dir)
    return m.prf.select(*GROUP, "class", "precision", "recall", "f1", "macro_precision", "macro_recall", "macro_f1")


def model_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    m = unsliced_monitor(spark, data_dir)
    cells = materialize(Q.score_label_cells(m.log, m.g, PLAY_LOG.score_col, PLAY_LOG.label_col))
    return Q.roc_auc(cells, m.g).select(*UNSLICED, "positives", "negatives", "auc")


def model_log_loss_brier(spark: SparkSession, data_dir: str) -> DataFrame:
    m = unsliced_monitor(spark, data_dir)
    cells = Q.loss_cells(m.log, m.g, PLAY_LOG.score_col, PLAY_LOG.label_col)
    return Q.log_loss_brier(cells, m.g).select(*UNSLICED, "n", "log_loss", "brier")


def _all_windows_grouping() -> Grouping:
    return Grouping(None, PLAY_LOG.model_col, (), DAY, pooled=True)


def calibration_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    out = Q.reliability(play_log(spark, data_dir), _all_windows_grouping(), PLAY_LOG.score_col, PLAY_LOG.label_col)
    return out.select("model_version", "all_models", "bin", "n", "mean_score", "observed_rate", "ece")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    out = Q.threshold_sweep(play_log(spark, data_dir), _all_windows_grouping(), PLAY_LOG.score_col, PLAY_LOG.label_col)
    return out.select("model_version", "all_models", "threshold", "precision", "recall", "positive_rate")


# ---- drift -----------------------------------------------------------------------------

def pair_consecutive_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    m = play_monitor(spark, data_dir)
    return m.pairs.select("window_start", "previous_window_start", *PAIR_KEYS,
                          F.col("n_current").cast("long"), F.col("n_previous").cast("long"))


def pair_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    m = play_monitor(spark, data_dir, with_baseline=True)
    return m.baseline_pairs.select("window_start", *PAIR_KEYS, F.col("n_current").cast("long"),
                                   F.col("n_baseline").cast("long"))


def _consecutive_distance(m: InferenceMonitor, columns: list[str], fields: list[str]) -> DataFrame:
    rows = m._all_columns_per_pair(m.pairs).where(F.col("column_name").isin(columns))
    out = null_safe_join(rows, m.consecutive_distances, [*GROUP, "column_name"], "left")
    return out.select(*GROUP, "column_name", *fields)


def drift_js_discrete(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    m = play_monitor(spark, data_dir, columns=columns or discrete_columns(spark, data_dir))
    return _consecutive_distance(m, m.discrete, ["js_distance"])


def drift_js_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    m = play_monitor(spark, data_dir, columns=continuous_columns(spark, data_dir))
    return _consecutive_distance(m, m.continuous, ["js_distance"])


def drift_chi_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    m = play_monitor(spark, data_dir, columns=discrete_columns(spark, data_dir))
    out = _consecutive_distance(m, m.discrete, ["chi_sq_statistic", "chi_sq_dof", "chi_sq_pvalue"])
    return out.select(*GROUP, "column_name", F.col("chi_sq_statistic").alias("statistic"),
                      F.col("chi_sq_dof").cast("int").alias("dof"), F.col("chi_sq_pvalue").alias("pvalue"))


def drift_stat_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    m = play_monitor(spark, data_dir)
    rows = m._all_columns_per_pair(m.pairs)
    out = null_safe_join(rows, m.consecutive_stat_changes, [*GROUP, "column_name"], "left")
    return out.select(*GROUP, "column_name", "n_current", "n_compared", "avg_change", "percent_null_change",
                      "p05_change", "p25_change", "p50_change", "p75_change", "p95_change")


def drift_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    m = play_monitor(spark, data_dir)
    return m.drift_rows(D.CONSECUTIVE)


def drift_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    m = play_monitor(spark, data_dir, with_baseline=True)
    return m.drift_rows(D.BASELINE)


def drift_metrics_frame(m: InferenceMonitor) -> DataFrame:
    """The drift table: every window against the one before it and, with a baseline, against that."""
    rows = m.drift_rows(D.CONSECUTIVE)
    if m.baseline is not None:
        rows = rows.unionByName(m.drift_rows(D.BASELINE))
    keys = ["window_start", "window_end", "granularity", "model_version", "all_models", "slice_key", "slice_value"]
    return with_every_key(m, rows).select(*keys, *[c for c in rows.columns if c not in m.keys])


def drift_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the drift table, save it as ``play_inference_drift_metrics``, read it back."""
    use_monitor_namespace(spark, data_dir)
    m = play_monitor(spark, data_dir, with_baseline=True)
    name = f"{PLAY_LOG.table}_drift_metrics"
    saved = save_windows(drift_metrics_frame(m), name, PLAY_LOG.monitor_id)
    note_origin(spark, [name], data_dir)
    return saved


def _of_every_pair(m: InferenceMonitor, measured: DataFrame, name: str) -> DataFrame:
    """One row per consecutive pair and continuous column, with 0 values where none was measured."""
    rows = m._all_columns_per_pair(m.pairs).where(F.col("column_name").isin(m.continuous))
    out = null_safe_join(rows, measured, ["window_start", *m.pair_keys, "column_name"], "left")
    return out.select("window_start", *m.pair_keys, "column_name", name,
                      *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_current", "n_compared")])


def drift_ks_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample KS statistic of continuous columns between consecutive unsliced windows."""
    m = play_monitor(spark, data_dir, slices=(), columns=continuous_columns(spark, data_dir))
    ks = D.ks_statistic(m.consecutive_gaps, ["window_start", *m.pair_keys])
    return _of_every_pair(m, ks, "ks_statistic").drop("slice_key", "slice_value")


def drift_wasserstein_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earth mover's distance of continuous columns between consecutive windows: drift in their own units."""
    m = play_monitor(spark, data_dir, columns=continuous_columns(spark, data_dir))
    distance = D.wasserstein_distance(m.consecutive_gaps, ["window_start", *m.pair_keys])
    return _of_every_pair(m, distance, "wasserstein_distance")


def drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of continuous columns against the whole baseline."""
    log, base = play_log(spark, data_dir), play_baseline(spark, data_dir)
    m = InferenceMonitor(log, PLAY_LOG.with_(slices=()), baseline=base, columns=PLAY_LOG.continuous_columns(log.schema))
    dist = m.distribution_vs_baseline.where(F.col("column_name").isin(m.continuous))
    paired = D.pair_bins_baseline(dist, m.baseline_distribution, m.baseline_pairs, m.pair_keys)
    dd = D.distribution_distances(paired, ["window_start", *m.pair_keys])
    rows = m.baseline_pairs.select("window_start", *m.pair_keys).withColumn(
        "column_name", F.explode(F.array(*[F.lit(c) for c in m.continuous])))
    out = null_safe_join(rows, dd, ["window_start", *m.pair_keys, "column_name"], "left")
    return out.select("window_start", "model_version", "all_models", "column_name", "psi")


def score_drift_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue: JS distance of the prediction between each window and the baseline."""
    m = InferenceMonitor(play_log(spark, data_dir), PLAY_LOG.with_(slices=("venue",)),
                         baseline=play_baseline(spark, data_dir), columns=[PLAY_LOG.prediction_col])
    rows = m.drift_rows(D.BASELINE)
    return (rows.where((F.col("column_name") == PLAY_LOG.prediction_col) & F.col("all_models")
                       & (F.col("slice_key") == "venue"))
            .select("window_start", F.col("slice_value").alias("venue"), "js_distance", "n_current", "n_compared"))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unsliced daily group: labelled share and how late rows were logged."""
    from vigilo.operators.groups import with_cell_keys

    m = unsliced_monitor(spark, data_dir)
    lag = (F.unix_micros("ingested_at") - F.unix_micros("event_timestamp")).cast("double")
    cells = with_cell_keys(m.log, m.g).groupBy(*m.g.cell_cols()).agg(
        F.count(F.lit(1)).alias("rows"), F.count("actual_caught").alias("labelled"),
        F.count_if(lag >= F.lit(24 * 3600 * 1e6)).alias("late_rows"), F.max(lag).alias("_lag"))
    out = rollup(cells, m.g, [F.sum("rows").alias("rows"), F.sum("labelled").alias("labelled"),
                              F.sum("late_rows").alias("late_rows"), F.max("_lag").alias("_lag")])
    return out.select(*UNSLICED, F.col("rows").cast("long"), F.col("labelled").cast("long"),
                      (F.col("labelled") / F.col("rows")).alias("label_share"), F.col("late_rows").cast("long"),
                      (F.col("_lag") / F.lit(3600 * 1e6)).alias("max_ingest_lag_hours"))


def estimated_accuracy_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy expected from calibrated scores, beside measured accuracy."""
    from vigilo.functions.scalars import is_valid_double
    from vigilo.operators.groups import with_cell_keys

    m = unsliced_monitor(spark, data_dir)
    s, p, y = F.col("caught_probability"), F.col("predicted_caught"), F.col("actual_caught")
    scored = is_valid_double(s) & (s >= 0) & (s <= 1) & p.isNotNull()
    conf = F.when(p == 1, s).otherwise(F.lit(1.0) - s)
    both = p.isNotNull() & y.isNotNull()
    cells = with_cell_keys(m.log, m.g).groupBy(*m.g.cell_cols()).agg(
        F.count_if(scored).alias("n_scored"), F.sum(F.when(scored, conf)).alias("_est"),
        F.count_if(both).alias("n_labelled"), F.count_if(both & (p == y)).alias("_correct"))
    out = rollup(cells, m.g, [F.sum(c).alias(c) for c in ("n_scored", "_est", "n_labelled", "_correct")])
    from vigilo.functions.scalars import safe_div
    return out.select(*UNSLICED, F.col("n_scored").cast("long"), safe_div(F.col("_est"), F.col("n_scored")).alias("estimated_accuracy"),
                      F.col("n_labelled").cast("long"), safe_div(F.col("_correct"), F.col("n_labelled")).alias("measured_accuracy"))


def rollout_overlap_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-to-head model figures in windows scored by more than one model."""
    from vigilo.functions.scalars import safe_div, utc_day

    log = play_log(spark, data_dir).where(F.col("event_timestamp").isNotNull())
    p, y, s = F.col("predicted_caught"), F.col("actual_caught"), F.col("caught_probability")
    both = p.isNotNull() & y.isNotNull()
    score_ok = s.isNotNull() & ~F.isnan(s)
    per = log.groupBy(utc_day("event_timestamp").alias("window_start"), "model_version").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.avg(p.cast("double")).alias("pred_rate"),
        F.avg(y.cast("double")).alias("actual_rate"), F.count_if(both).alias("_lab"),
        F.count_if(both & (p == y)).alias("_ok"), F.avg(F.when(score_ok, s)).alias("avg_score"))
    # Models per window: a window over the small per-window, per-model frame.
    n_models = F.count(F.lit(1)).over(Window.partitionBy("window_start"))
    return (per.withColumn("_models", n_models).where(F.col("_models") >= 2)
            .select("window_start", "model_version", "rows", "pred_rate", "actual_rate",
                    safe_div(F.col("_ok"), F.col("_lab")).alias("accuracy"), "avg_score"))


def isotonic_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    from vigilo.operators.calibration import isotonic_fit

    return isotonic_fit(play_log(spark, data_dir), "model_version", "caught_probability", "actual_caught")


def platt_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    from vigilo.operators.calibration import platt_fit

    return platt_fit(play_log(spark, data_dir), "model_version", "caught_probability", "actual_caught")
