"""The inference monitor: every profile, quality and drift frame of one monitored table.

:class:`InferenceMonitor` builds each frame lazily from a small number of source scans:

* one wide aggregate per cell (rows, valid counts, sums, extremes, quality counts);
* one order of each window's values (percentiles and bins of numbers), another for KS and earth mover's distance;
* one count of kept values per slice (distributions of discrete columns);
* one value histogram per slice (frequent items);
* one whole-table pass each for bin edges and kept categories.

Everything after those scans is sized by groups x columns x bins, not by rows.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.operators import bins as B
from vigilo.operators import drift as D
from vigilo.operators import profile as P
from vigilo.operators import quality as Q
from vigilo.operators.groups import Grouping, key_names, null_safe_join, rollup_slices
from vigilo.operators.order_statistics import consecutive_gaps
from vigilo.sources.tables import materialize
from vigilo.spec import REGRESSION, MonitorSpec

PAIR_KEYS = ["model_version", "all_models", "slice_key", "slice_value"]


def chosen_edges(df: DataFrame, columns: list[str]) -> DataFrame:
    return materialize(B.decile_edges(materialize(B.value_counts(df, columns))))


def chosen_values(df: DataFrame, columns: list[str]) -> DataFrame:
    return materialize(B.top_values(B.text_value_counts(df, columns)))


class InferenceMonitor:
    """Profile, quality and drift of a log under a :class:`MonitorSpec`.

    ``baseline`` is an optional reference table with the same columns, pooled over models.
    ``input_edges`` / ``baseline_edges`` may be passed in to reuse stored bin edges.
    """

    def __init__(self, log: DataFrame, spec: MonitorSpec, baseline: DataFrame | None = None,
                 granularity: str | None = None, input_edges: DataFrame | None = None,
                 baseline_edges: DataFrame | None = None, edge_source: DataFrame | None = None,
                 input_kept: DataFrame | None = None, baseline_kept: DataFrame | None = None,
                 columns: list[str] | None = None):
        self.log = log
        self.spec = spec
        self.baseline = baseline
        self.granularity = granularity or spec.granularities[0]
        self.g = Grouping(spec.timestamp_col, spec.model_col, tuple(spec.slices), self.granularity,
                          pooled=spec.pooled, model_name=spec.model_col or "model_version")
        # Profiled columns: all by default, or a subset (only those are read and aggregated).
        chosen = list(log.columns) if columns is None else [c for c in log.columns if c in set(columns)]
        self.columns = chosen
        self.numeric = [c for c in spec.numeric_columns(log.schema) if c in chosen]
        self.continuous = [c for c in spec.continuous_columns(log.schema) if c in chosen]
        self.discrete = [c for c in spec.discrete_columns(log.schema) if c in chosen]
        self.keys = key_names(self.g)
        self.pair_keys = [k for k in self.keys if k != "window_start"]
        self._input_edges = input_edges
        self._baseline_edges = baseline_edges
        self._edge_source = edge_source if edge_source is not None else log
        self._input_kept = input_kept
        self._baseline_kept = baseline_kept
        self.quality = bool(spec.prediction_col and spec.label_col) and spec.problem_type != REGRESSION

    # ---- groups and column statistics -------------------------------------------------
    @cached_property
    def wide(self) -> DataFrame:
        cells = P.cell_stats(self.log, self.g, self.columns, self.numeric,
                             self.spec.prediction_col, self.spec.label_col)
        return materialize(P.group_stats(cells, self.g, self.columns, self.numeric, quality=self.quality))

    @cached_property
    def groups(self) -> DataFrame:
        """Group keys with their row counts (``rows``)."""
        return self.wide.select(*self.keys, F.col("_rows").cast("long").alias("rows"))

    @cached_property
    def table_rows(self) -> DataFrame:
        return P.table_rows(self.wide, self.keys, quality=self.quality)

    @cached_property
    def column_stats(self) -> DataFrame:
        return P.long_column_stats(self.wide, self.keys, self.columns, self.numeric)

    def per_group_columns(self, columns: list[str], groups: DataFrame | None = None) -> DataFrame:
        """Every group crossed with a fixed column list (a generator, not a join)."""
        g = self.groups if groups is None else groups
        return g.select(*self.keys).withColumn("column_name", F.explode(F.array(*[F.lit(c) for c in columns])))

    @cached_property
    def percentiles(self) -> DataFrame:
        """Percentiles of every group and numeric column; NULL where a column has no valid value."""
        # Where bins are counted too, or their edges are known, both come from the same order.
        both = "ordered" in vars(self) or self._input_edges is not None
        pct = (self.ordered if both else P.group_percentiles(self.log, self.g, self.numeric)).select(*self.keys, "column_name", *P.PERCENTILE_NAMES)
        return null_safe_join(self.per_group_columns(self.numeric), pct, [*self.keys, "column_name"], "left")

    @cached_property
    def ordered(self) -> DataFrame:
        """Percentiles with the bin counts on the input's edges and, with a baseline, on the baseline's."""
        edges = (self.input_edges, self.baseline_edges) if self.baseline is not None else (self.input_edges,)
        return materialize(P.group_percentiles(self.log, self.g, self.numeric, edges))

    @cached_property
    def full_column_stats(self) -> DataFrame:
        """count, percent_null, avg, min, max and p05..p95 per group and column."""
        return materialize(null_safe_join(self.column_stats, self.percentiles, [*self.keys, "column_name"], "left"))

    # ---- quality ------------------------------------------------------------------------
    @cached_property
    def confusion(self) -> DataFrame:
        cells = Q.confusion_cells(self.log, self.g, self.spec.prediction_col, self.spec.label_col)
        return materialize(Q.confusion_matrix(cells, self.g))

    @cached_property
    def prf(self) -> DataFrame:
        return Q.precision_recall_f1(self.confusion, self.keys)

    # ---- bins ---------------------------------------------------------------------------
    @cached_property
    def input_edges(self) -> DataFrame:
        if self._input_edges is not None:
            return self._input_edges
        return chosen_edges(self._edge_source, self.continuous)

    @cached_property
    def baseline_edges(self) -> DataFrame:
        if self._baseline_edges is not None:
            return self._baseline_edges
        return chosen_edges(self.baseline, self.continuous)

    @cached_property
    def input_kept(self) -> DataFrame:
        if self._input_kept is not None:
            return self._input_kept
        return chosen_values(self._edge_source, self.discrete)

    @cached_property
    def baseline_kept(self) -> DataFrame:
        if self._baseline_kept is not None:
            return self._baseline_kept
        return chosen_values(self.baseline, self.discrete)

    @cached_property
    def text_hist(self) -> DataFrame:
        return materialize(P.text_histogram(self.log, self.g, self.discrete))

    @cached_property
    def _kept_cells(self) -> DataFrame:
        """Rows counted once by the kept values of the input and, with a baseline, of
        the baseline too: ``bin0`` and ``bin1`` per (slice, discrete column, bin pair)."""
        kept = [self.input_kept] if self.baseline is None else [self.input_kept, self.baseline_kept]
        return materialize(P.kept_counts(self.log, self.g, self.discrete, kept))

    def _rollup_bins(self, number: int) -> DataFrame:
        parts = [P.counts_of_bins(self.ordered, self.keys, self.continuous, number)] if self.continuous else []
        if self.discrete or not parts:
            cells = self._kept_cells.withColumn("bin", F.col(f"bin{number}"))
            parts.append(rollup_slices(cells, self.g, [F.sum("n").alias("n")], extra=["column_name", "bin"]))
        return materialize(reduce(DataFrame.unionByName, parts))

    @cached_property
    def distribution(self) -> DataFrame:
        """Bin counts per group and column on the input's own edges and kept values."""
        return self._rollup_bins(0)

    @cached_property
    def distribution_vs_baseline(self) -> DataFrame:
        """Bin counts per group and column on the baseline's edges and kept values."""
        return self._rollup_bins(1)

    # ---- consecutive drift ---------------------------------------------------------------
    @cached_property
    def pairs(self) -> DataFrame:
        return materialize(D.consecutive_pairs(self.groups, self.pair_keys, self.granularity))

    @cached_property
    def consecutive_distances(self) -> DataFrame:
        paired = D.pair_bins_consecutive(self.distribution, self.pairs, self.pair_keys, self.granularity)
        return D.distribution_distances(paired, ["window_start", *self.pair_keys])

    @cached_property
    def consecutive_gaps(self) -> DataFrame:
        """How far the values of each window lie apart from those of the window before, as distribution functions."""
        return consecutive_gaps(self.log, self.g, self.continuous)

    def _all_columns_per_pair(self, pairs: DataFrame) -> DataFrame:
        return pairs.select("window_start", *self.pair_keys).withColumn(
            "column_name", F.explode(F.array(*[F.lit(c) for c in self.columns])))

    @cached_property
    def consecutive_stat_changes(self) -> DataFrame:
        stats = self.full_column_stats
        prev = stats.withColumn("window_start", D.next_window_start(F.col("window_start"), self.granularity))
        return D.stat_changes(stats, prev, ["window_start", *self.pair_keys])

    def drift_rows(self, kind: str) -> DataFrame:
        """Every column of every pair with all measures, tagged ``kind``."""
        # Distances first: the order of values that counts their bins gives the percentiles too.
        if kind == D.CONSECUTIVE:
            pairs, dist, changes = self.pairs, self.consecutive_distances, self.consecutive_stat_changes
        else:
            pairs, dist, changes = self.baseline_pairs, self.baseline_distances, self.baseline_stat_changes
        k = ["window_start", *self.pair_keys]
        base = self._all_columns_per_pair(pairs)
        out = null_safe_join(base, changes, [*k, "column_name"], "left")
        out = null_safe_join(out, dist, [*k, "column_name"], "left")
        js_ok = F.col("column_name").isin(self.continuous + self.discrete)
        chi_ok = F.col("column_name").isin(self.discrete)
        return out.select(
            *k, "column_name", F.lit(kind).alias("drift_type"),
            F.when(js_ok, F.coalesce("js_distance", F.lit(None))).alias("js_distance"),
            F.when(chi_ok, F.col("chi_sq_statistic")).alias("chi_sq_statistic"),
            F.when(chi_ok, F.col("chi_sq_dof")).cast("int").alias("chi_sq_dof"),
            F.when(chi_ok, F.col("chi_sq_pvalue")).alias("chi_sq_pvalue"),
            "n_current", "n_compared", "avg_change", "percent_null_change", "p50_change",
        )

    # ---- baseline drift ------------------------------------------------------------------
    @cached_property
    def baseline_grouping(self) -> Grouping:
        return Grouping(None, None, tuple(self.spec.slices), self.granularity, pooled=False)

    @cached_property
    def baseline_wide(self) -> DataFrame:
        cells = P.cell_stats(self.baseline, self.baseline_grouping, self.columns, self.numeric)
        return materialize(P.group_stats(cells, self.baseline_grouping, self.columns, self.numeric))

    @cached_property
    def baseline_groups(self) -> DataFrame:
        return self.baseline_wide.select("slice_key", "slice_value", F.col("_rows").cast("long").alias("rows"))

    @cached_property
    def baseline_stats(self) -> DataFrame:
        g = self.baseline_grouping
        stats = P.long_column_stats(self.baseline_wide, ["slice_key", "slice_value"], self.columns, self.numeric)
        both = "baseline_ordered" in vars(self) or self._baseline_edges is not None
        pct = self.baseline_ordered if both else P.group_percentiles(self.baseline, g, self.numeric)
        pct = pct.select("slice_key", "slice_value", "column_name", *P.PERCENTILE_NAMES)
        return materialize(null_safe_join(stats, pct, ["slice_key", "slice_value", "column_name"], "left"))

    @cached_property
    def baseline_ordered(self) -> DataFrame:
        return materialize(P.group_percentiles(self.baseline, self.baseline_grouping, self.numeric, (self.baseline_edges,)))

    @cached_property
    def baseline_pairs(self) -> DataFrame:
        cur = self.groups.select("window_start", *self.pair_keys, F.col("rows").alias("n_current"))
        base = self.baseline_groups.select("slice_key", "slice_value", F.col("rows").alias("n_baseline"))
        return null_safe_join(cur, base, ["slice_key", "slice_value"])

    @cached_property
    def baseline_distribution(self) -> DataFrame:
        g, keys = self.baseline_grouping, ["slice_key", "slice_value"]
        parts = [P.counts_of_bins(self.baseline_ordered, keys, self.continuous, 0)] if self.continuous else []
        if self.discrete or not parts:
            cells = P.kept_counts(self.baseline, g, self.discrete, [self.baseline_kept]).withColumnRenamed("bin0", "bin")
            parts.append(rollup_slices(cells, g, [F.sum("n").alias("n")], extra=["column_name", "bin"]))
        return materialize(reduce(DataFrame.unionByName, parts))

    @cached_property
    def baseline_distances(self) -> DataFrame:
        paired = D.pair_bins_baseline(self.distribution_vs_baseline, self.baseline_distribution,
                                      self.baseline_pairs, self.pair_keys)
        return D.distribution_distances(paired, ["window_start", *self.pair_keys])

    @cached_property
    def baseline_stat_changes(self) -> DataFrame:
        return D.stat_changes(self.full_column_stats, self.baseline_stats, ["window_start", *self.pair_keys],
                              cmp_keys=["slice_key", "slice_value"])
