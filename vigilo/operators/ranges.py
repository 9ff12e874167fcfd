"""Running totals over sorted values, where no task sorts a whole group.

Percentiles, decile edges, ROC curves and distribution distances all ask how many rows of a
group lie below a value. One sort per group would put a group's distinct values into a single
task. Here each column is cut into value ranges that hold about equally many values:

1. Quantile sketches give the cuts, so that a column has one cut for every
   ``VALUES_PER_RANGE`` values, up to 255. The cuts are stored before use: every later step sees the same.
2. Each group's counts are totalled per range: at most 256 rows per group and column.
3. Each range is sorted by itself, and the totals of the lower ranges are added.

The results are exact; the sketch decides only where the work is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.sources.tables import materialize

VALUES_PER_RANGE = 1_000_000
MAX_RANGES = 256
#: A value finds its range in two steps: first its block of cuts, then its place in the block.
BLOCK = 16


def value_cuts(values: DataFrame, values_per_range: int = VALUES_PER_RANGE) -> DataFrame:
    """Sorted cuts per column of a frame with ``column_name`` and ``value``: at most 255 doubles each."""
    shares = F.array(*[F.lit(k / MAX_RANGES) for k in range(1, MAX_RANGES)])
    per_column = values.groupBy("column_name").agg(
        F.percentile_approx("value", shares, 10 * MAX_RANGES).alias("all"), F.count("value").alias("n"))
    # With fewer values than 256 full ranges hold, only every step-th cut is needed.
    step = F.greatest(F.lit(1), F.floor(F.lit(MAX_RANGES * values_per_range) / F.greatest("n", F.lit(1))))
    cuts = F.filter("all", lambda _, i: (i + 1) % step == 0)
    heads = F.filter("cuts", lambda _, i: (i + 1) % BLOCK == 0)
    return materialize(per_column.select("column_name", cuts.alias("cuts")).withColumn("heads", heads))


def _range_of(value: str) -> Column:
    """How many cuts lie below a value; 0 for NULL and for columns without cuts."""
    block = F.coalesce(F.size(F.filter("heads", lambda c: c < F.col(value))), F.lit(0)) * BLOCK
    inside = F.size(F.filter(F.slice("cuts", block + 1, BLOCK), lambda c: c < F.col(value)))
    return F.when(F.col("cuts").isNull() | F.col(value).isNull(), 0).otherwise(block + inside)


def running_totals(values: DataFrame, keys: list[str], counts: list[str], cuts: DataFrame | None = None) -> DataFrame:
    """Add to each value how much of its group lies below it, and how much the group holds.

    ``values`` has one row per group, ``column_name`` and ``value``; ``keys`` name the group (with
    ``column_name``) and may be NULL. Each of ``counts`` gets ``<count>_below``, its sum over
    smaller values (NULL is the smallest), and ``<count>_total``. ``next_value`` is the group's
    next larger value, NULL for its largest. ``cuts`` are the :func:`value_cuts` of these values
    or of finer counts of them; they are computed here if not given.
    """
    cuts = value_cuts(values) if cuts is None else cuts
    others = [c for c in values.columns if c not in keys]
    # As one struct, keys that are NULL are equal, and one shuffle serves both sorting and joining.
    ranged = (values.join(F.broadcast(cuts), "column_name", "left")
              .select(F.struct(*keys).alias("_group"), _range_of("value").alias("_range"), *others))
    place = ["_group", "_range"]
    sums = ranged.groupBy(*place).agg(F.min("value").alias("_least"), *[F.sum(c).alias(c) for c in counts])
    group = Window.partitionBy("_group")
    lower = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*place, F.lead("_least").over(group.orderBy("_range")).alias("_next_least"),
                          *[F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"_{c}_lower") for c in counts],
                          *[F.sum(c).over(group).alias(f"{c}_total") for c in counts])
    one_range = Window.partitionBy(*place).orderBy("value")
    smaller = one_range.rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.select("*", F.lead("value").over(one_range).alias("_next_inside"),
                           *[F.coalesce(F.sum(c).over(smaller), F.lit(0)).alias(f"_{c}_inside") for c in counts])
    return inside.join(offsets, place).select(
        *[F.col("_group")[k].alias(k) for k in keys], *others, F.coalesce("_next_inside", "_next_least").alias("next_value"),
        *[(F.col(f"_{c}_lower") + F.col(f"_{c}_inside")).alias(f"{c}_below") for c in counts],
        *[f"{c}_total" for c in counts])
