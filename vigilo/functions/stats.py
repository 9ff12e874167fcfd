"""Statistical expressions evaluated on aggregated rows (never on raw data).

Rules, from published statistics:

* Jensen-Shannon distance (Lin 1991; Endres and Schindelin 2003) in base 2:
  ``sqrt(max(0, 1/2 sum p log2(p/m) + 1/2 sum q log2(q/m)))`` with ``m = (p + q) / 2``,
  zero terms adding 0. The range is 0 to 1.
* Pearson's (1900) chi-squared homogeneity test on a 2 x k table, no continuity
  correction, ``dof = k - 1`` and ``p = Q(dof / 2, statistic / 2)``, the regularised upper
  incomplete gamma function, evaluated in the JVM by Apache Commons Math.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def js_term(share: Column, mid: Column) -> Column:
    """One side's contribution ``p * log2(p / m)``; 0 when ``p`` is 0."""
    return F.when(share > 0, share * F.log2(F.try_divide(share, mid))).otherwise(F.lit(0.0))


def js_distance_from_sums(divergence_sum: Column) -> Column:
    """Distance from the summed half-divergences, floored at 0 before the root."""
    return F.sqrt(F.greatest(F.lit(0.0), divergence_sum))


def gamma_q(a: Column, x: Column) -> Column:
    """Regularised upper incomplete gamma ``Q(a, x)`` (JVM call on aggregated rows)."""
    return F.reflect(
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        a.cast("double"),
        x.cast("double"),
    ).cast("double")


def chi_squared_pvalue(statistic: Column, dof: Column) -> Column:
    """p-value of a chi-squared statistic; 1 when ``dof`` is 0 or the statistic is 0."""
    return (
        F.when(statistic.isNull() | dof.isNull(), F.lit(None).cast("double"))
        .when((dof <= 0) | (statistic <= 0), F.lit(1.0))
        .otherwise(gamma_q(dof / F.lit(2.0), statistic / F.lit(2.0)))
    )
