"""Drift between a group and its comparison: the previous window or a fixed baseline.

Pairing works on aggregated frames only (groups, bins, column statistics):

* consecutive: a group pairs with the group of equal model and slice keys (NULL equal to
  NULL) whose window ends where its own starts. Each bin count is emitted twice, once as
  "current" for its own window and once as "previous" for the next window, then summed,
  so a bin present on one side only counts 0 on the other (an inner join or ``lag`` on
  bins would lose it).
* baseline: a group pairs with the baseline's slice of equal ``slice_key`` and
  ``slice_value``; the baseline is pooled over models.

Distances: Jensen-Shannon (base 2), Pearson chi-squared homogeneity test, population
stability index and the two-sample Kolmogorov-Smirnov statistic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.functions.scalars import window_bounds
from vigilo.functions.stats import chi_squared_pvalue, js_distance_from_sums, js_term
from vigilo.operators.groups import null_safe_join
from vigilo.operators.ranges import running_totals

CONSECUTIVE = "CONSECUTIVE"
BASELINE = "BASELINE"


def next_window_start(ws: Column, granularity: str) -> Column:
    """Start of the window after the one starting at ``ws`` (its end)."""
    return window_bounds(ws, granularity)[1]


def consecutive_pairs(groups: DataFrame, keys: list[str], granularity: str) -> DataFrame:
    """Pairs of groups in adjacent windows with equal keys.

    ``groups`` holds ``window_start``, ``keys`` and ``rows``. Output: ``window_start``,
    ``previous_window_start``, keys, ``n_current``, ``n_previous``.
    """
    prev = groups.select(next_window_start(F.col("window_start"), granularity).alias("window_start"),
                         F.col("window_start").alias("previous_window_start"), *keys,
                         F.col("rows").alias("n_previous"))
    cur = groups.select("window_start", *keys, F.col("rows").alias("n_current"))
    return null_safe_join(cur, prev, ["window_start", *keys])


def pair_bins_consecutive(binned: DataFrame, pairs: DataFrame, keys: list[str], granularity: str) -> DataFrame:
    """Per pair, column and bin: current and previous counts over the union of bins."""
    cur = binned.select("window_start", *keys, "column_name", "bin",
                        F.col("n").alias("cur"), F.lit(0).cast("long").alias("cmp"))
    prev = binned.select(next_window_start(F.col("window_start"), granularity).alias("window_start"), *keys,
                         "column_name", "bin", F.lit(0).cast("long").alias("cur"), F.col("n").alias("cmp"))
    summed = (cur.unionByName(prev).groupBy("window_start", *keys, "column_name", "bin")
              .agg(F.sum("cur").alias("cur"), F.sum("cmp").alias("cmp")))
    keep = pairs.select("window_start", *keys).distinct()
    return _semi(summed, keep, ["window_start", *keys])


def _semi(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    marked = right.select(*keys, F.lit(True).alias("_paired"))
    return null_safe_join(left, marked, keys).drop("_paired")


def pair_bins_baseline(binned: DataFrame, base_binned: DataFrame, pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Per baseline pair, column and bin: current counts and the baseline slice's counts."""
    cur = binned.select("window_start", *keys, "column_name", "bin",
                        F.col("n").alias("cur"), F.lit(0).cast("long").alias("cmp"))
    base = null_safe_join(pairs.select("window_start", *keys), base_binned.select(
        "slice_key", "slice_value", "column_name", "bin", F.col("n").alias("cmp")), ["slice_key", "slice_value"])
    base = base.select("window_start", *keys, "column_name", "bin", F.lit(0).cast("long").alias("cur"), "cmp")
    summed = (cur.unionByName(base).groupBy("window_start", *keys, "column_name", "bin")
              .agg(F.sum("cur").alias("cur"), F.sum("cmp").alias("cmp")))
    return _semi(summed, pairs.select("window_start", *keys), ["window_start", *keys])


def distribution_distances(paired: DataFrame, keys: list[str]) -> DataFrame:
    """Per pair and column: JS distance, chi-squared statistic, dof and p-value, PSI.

    NULL when either side has no binned value.
    """
    part = Window.partitionBy(*keys, "column_name")
    t = (paired.where((F.col("cur") + F.col("cmp")) > 0)
         .withColumn("_C", F.sum("cur").over(part)).withColumn("_P", F.sum("cmp").over(part)))
    p = F.try_divide(F.col("cur").cast("double"), F.col("_C"))
    q = F.try_divide(F.col("cmp").cast("double"), F.col("_P"))
    m = (p + q) / 2
    tot = (F.col("cur") + F.col("cmp")).cast("double")
    grand = (F.col("_C") + F.col("_P")).cast("double")
    e_cur = F.col("_C") * tot / grand
    e_cmp = F.col("_P") * tot / grand
    chi_term = (F.try_divide((F.col("cur") - e_cur) ** 2, e_cur)
                + F.try_divide((F.col("cmp") - e_cmp) ** 2, e_cmp))
    a = F.greatest(p, F.lit(1e-4))
    e = F.greatest(q, F.lit(1e-4))
    agg = t.groupBy(*keys, "column_name").agg(
        F.first("_C").alias("_C"), F.first("_P").alias("_P"),
        F.sum(F.lit(0.5) * js_term(p, m) + F.lit(0.5) * js_term(q, m)).alias("_js"),
        F.sum(chi_term).alias("_chi"), F.count(F.lit(1)).alias("_k"),
        F.sum((a - e) * F.log(a / e)).alias("_psi"))
    ok = (F.col("_C") > 0) & (F.col("_P") > 0)
    stat = F.when(ok, F.when(F.col("_k") > 1, F.col("_chi")).otherwise(F.lit(0.0)))
    dof = F.when(ok, (F.col("_k") - 1).cast("int"))
    return agg.select(
        *keys, "column_name",
        F.when(ok, js_distance_from_sums(F.col("_js"))).alias("js_distance"),
        stat.alias("chi_sq_statistic"), dof.alias("chi_sq_dof"),
        F.when(ok, chi_squared_pvalue(stat, dof)).alias("chi_sq_pvalue"),
        F.when(ok, F.col("_psi")).alias("psi"),
    )


def _gaps(paired_values: DataFrame, keys: list[str], cuts: DataFrame | None) -> DataFrame:
    """Both sides' totals, the ``gap`` between their distribution functions at each value, and the ``area`` from there to the next value."""
    if "gap" in paired_values.columns:
        return paired_values
    ranked = running_totals(paired_values, [*keys, "column_name"], ["cur", "cmp"], cuts)
    share = {c: F.try_divide((F.col(f"{c}_below") + F.col(c)).cast("double"), F.col(f"{c}_total")) for c in ("cur", "cmp")}
    way = F.coalesce(F.col("next_value") - F.col("value"), F.lit(0.0))
    return ranked.withColumn("gap", F.abs(share["cur"] - share["cmp"])).withColumn("area", F.col("gap") * way)


def ks_statistic(paired_values: DataFrame, keys: list[str], cuts: DataFrame | None = None) -> DataFrame:
    """Two-sample KS statistic per pair and column from per-value counts of both sides.

    ``paired_values`` has keys, ``column_name``, ``value``, ``cur`` and ``cmp`` counts. The
    empirical distribution functions are running totals over a pair's distinct values, split
    at ``cuts`` (see :func:`vigilo.operators.ranges.value_cuts`). For consecutive windows of a log,
    pass what :func:`vigilo.operators.order_statistics.consecutive_gaps` finds instead.
    """
    agg = _gaps(paired_values, keys, cuts).groupBy(*keys, "column_name").agg(
        F.max("gap").alias("_ks"), F.first("cur_total").alias("_C"), F.first("cmp_total").alias("_P"))
    ok = (F.col("_C") > 0) & (F.col("_P") > 0)
    return agg.select(*keys, "column_name", F.when(ok, F.col("_ks")).alias("ks_statistic"),
                      F.col("_C").cast("long").alias("n_current"), F.col("_P").cast("long").alias("n_compared"))


def wasserstein_distance(paired_values: DataFrame, keys: list[str], cuts: DataFrame | None = None) -> DataFrame:
    """Earth mover's distance per pair and column: the area between both distribution functions.

    Takes what :func:`ks_statistic` takes. Between two neighbouring values both functions are
    flat, so each value adds their gap times the way to the next value.
    """
    agg = _gaps(paired_values, keys, cuts).groupBy(*keys, "column_name").agg(
        F.sum("area").alias("_area"), F.first("cur_total").alias("n_current"), F.first("cmp_total").alias("n_compared"))
    ok = (F.col("n_current") > 0) & (F.col("n_compared") > 0)
    return agg.select(*keys, "column_name", F.when(ok, F.col("_area")).alias("wasserstein_distance"), "n_current", "n_compared")


def stat_changes(cur: DataFrame, cmp: DataFrame, join_keys: list[str], cmp_keys: list[str] | None = None) -> DataFrame:
    """Current minus compared for count, percent_null, avg and percentiles.

    Both frames hold ``column_name``, ``count``, ``percent_null``, ``avg`` and ``p05..p95``.
    """
    stats = ["percent_null", "avg", "p05", "p25", "p50", "p75", "p95"]
    c = cur.select(*join_keys, "column_name", F.col("count").alias("n_current"), *[F.col(s).alias(f"_c_{s}") for s in stats])
    ck = cmp_keys or join_keys
    o = cmp.select(*ck, "column_name", F.col("count").alias("n_compared"), *[F.col(s).alias(f"_o_{s}") for s in stats])
    j = null_safe_join(c, o, [*ck, "column_name"])
    return j.select(*join_keys, "column_name", F.col("n_current").cast("long").alias("n_current"),
                    F.col("n_compared").cast("long").alias("n_compared"),
                    *[(F.col(f"_c_{s}") - F.col(f"_o_{s}")).alias(f"{s}_change") for s in stats])
