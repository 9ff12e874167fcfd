"""Time windows, model groups and slices.

A *group* is one time window x one model id (or all models pooled) x one slice (or no
slice). Slices are independent, not crossed: each slicing expression makes its own set of
groups, and ``slice_key`` is the expression text while ``slice_value`` is its value as text,
with a NULL value forming its own slice.

Work is done in two stages so that a scan never multiplies rows by the number of groups:

1. ``cells``: one pass over the source aggregates at the finest grain (window x model x every
   slice value). Only additive or mergeable aggregates are used here, so Spark combines them
   map-side and the shuffle carries at most one row per cell and task.
2. ``rollup``: grouping sets over the (small) cell frame produce every model/slice group
   from the cells, again with additive merges.

Counts of single values would hardly shrink in such cells, as each holds few rows. They are
taken per slice instead (``by_slice``): one cell per window, model and value of one slicing
expression, so that equal values meet early, and ``rollup_slices`` makes the groups from them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilo.functions.scalars import window_bounds

WINDOW_START = "window_start"
GRANULARITY = "granularity"
MODEL_KEY = "_model"
SLICE, SLICE_VALUE = "_slice", "_slice_value"
ROWS_SIDE_BY_SIDE = 1_000_000
GROUP_COLS = ["window_start", "model_version", "all_models", "slice_key", "slice_value"]


@dataclass(frozen=True)
class Grouping:
    """How rows are grouped.

    ``model_col`` None means no model grouping: every row of a window is one group.
    ``timestamp_col`` None means a snapshot with no windows.
    ``model_name`` is the output name of the model column.
    """

    timestamp_col: str | None
    model_col: str | None
    slices: tuple[str, ...] = ()
    granularity: str = "1 day"
    pooled: bool = True
    model_name: str = "model_version"

    def slice_cols(self) -> list[str]:
        return [f"_slice_{i}" for i in range(len(self.slices))]

    def cell_cols(self) -> list[str]:
        cols = []
        if self.timestamp_col is not None:
            cols.append(WINDOW_START)
        if self.model_col is not None:
            cols.append(MODEL_KEY)
        return cols + self.slice_cols()

    def slice_cell_cols(self) -> list[str]:
        """Keys of the cells that :func:`by_slice` makes."""
        return [c for c in self.cell_cols() if c not in self.slice_cols()] + [SLICE, SLICE_VALUE]


def with_cell_keys(df: DataFrame, g: Grouping) -> DataFrame:
    """Add the window, model key and one text column per slicing expression."""
    out = df
    if g.timestamp_col is not None:
        start, _ = window_bounds(g.timestamp_col, g.granularity)
        out = out.where(F.col(g.timestamp_col).isNotNull()).withColumn(WINDOW_START, start)
    extra = {}
    if g.model_col is not None:
        extra[MODEL_KEY] = F.col(g.model_col).cast("string")
    for name, expr in zip(g.slice_cols(), g.slices):
        extra[name] = F.expr(expr).cast("string")
    return out.withColumns(extra) if extra else out


def by_slice(keyed: DataFrame, g: Grouping) -> DataFrame:
    """Each row of :func:`with_cell_keys` once per slicing expression, with the expression's number and value; once if there is none."""
    values = [F.col(c) for c in g.slice_cols()] or [F.lit(None).cast("string")]
    pairs = [F.struct(F.lit(i).alias(SLICE), v.alias(SLICE_VALUE)) for i, v in enumerate(values)]
    return keyed.select(*[c for c in keyed.columns if c not in g.slice_cols()], F.inline(F.array(*pairs)))


def model_keys(g: Grouping) -> list[list[Column]]:
    """Model keys of the groups that a cell belongs to: its own model and, if pooled, all models."""
    if g.model_col is None:
        return [[]]
    own = [F.col(MODEL_KEY).alias(g.model_name), F.lit(False).alias("all_models")]
    return [own, [F.lit(None).cast("string").alias(g.model_name), F.lit(True).alias("all_models")]][: 1 + g.pooled]


def groups_of_cell(g: Grouping) -> Column:
    """Array with the keys, except the window, of every group that a cell of :func:`with_cell_keys` belongs to."""
    none = F.lit(None).cast("string")
    slices = [(none, none), *((F.lit(text), F.col(c)) for c, text in zip(g.slice_cols(), g.slices))]
    return F.array(*[F.struct(*m, key.alias("slice_key"), value.alias("slice_value")) for m in model_keys(g) for key, value in slices])


def side_by_side(rows: DataFrame, keys: list[str], most: int = ROWS_SIDE_BY_SIDE) -> DataFrame:
    """Bring rows with equal keys into one task, so that counting their values shrinks them before they move again.

    Where keys have more than ``most`` rows, all rows are dealt out to several tasks each.
    """
    largest = rows.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if largest <= most:
        return rows.repartition(*keys)
    dealt = rows.withColumn("_part", F.monotonically_increasing_id() % (largest // most + 1))
    return dealt.repartition(*keys, "_part").drop("_part")


def rollup_slices(cells: DataFrame, g: Grouping, aggs: list[Column], extra: list[str]) -> DataFrame:
    """Like :func:`rollup`, from cells per slice. Every row is in one cell of the first slicing expression, so these make the unsliced groups."""
    none, models = F.lit(None).cast("string"), model_keys(g)
    expression = none
    for i, text in enumerate(g.slices):
        expression = F.when(F.col(SLICE) == i, F.lit(text)).otherwise(expression)
    whole = [F.struct(*m, none.alias("slice_key"), none.alias("slice_value")) for m in models]
    sliced = [F.struct(*m, expression.alias("slice_key"), F.col(SLICE_VALUE).alias("slice_value")) for m in models]
    groups = F.when(F.col(SLICE) == 0, F.array(*whole, *sliced)).otherwise(F.array(*sliced)) if g.slices else F.array(*whole)
    kept = [c for c in cells.columns if c not in (MODEL_KEY, SLICE, SLICE_VALUE)]
    return cells.select(*kept, F.inline(groups)).groupBy(*key_names(g), *extra).agg(*aggs)


def grouping_sets(g: Grouping, extra: list[str] | None = None) -> list[list[str]]:
    """Every model x slice combination, each with the window and any extra keys."""
    extra = extra or []
    base = [WINDOW_START] if g.timestamp_col is not None else []
    models: list[list[str]] = [[]]
    if g.model_col is not None:
        models = [[MODEL_KEY], []] if g.pooled else [[MODEL_KEY]]
    slices: list[list[str]] = [[]] + [[c] for c in g.slice_cols()]
    return [base + m + s + extra for m in models for s in slices]


def rollup(cells: DataFrame, g: Grouping, aggs: list[Column], extra: list[str] | None = None) -> DataFrame:
    """Roll cell-level aggregates up to every group.

    ``aggs`` must be merges of cell aggregates (sums, mins, maxes, sketch unions, or
    frequency-weighted aggregates over histograms). Output: key columns
    (``window_start``, model, ``all_models``, ``slice_key``, ``slice_value``), then
    ``extra`` keys, then the aggregates.
    """
    extra = extra or []
    sets = grouping_sets(g, extra)
    cols = g.cell_cols() + extra
    if not sets or sets == [[]]:
        agg = cells.groupBy(*cols).agg(*aggs) if cols else cells.agg(*aggs)
        return agg.select(*group_key_columns_plain(g), *extra, *[a for a in agg.columns if a not in cols])
    keyed = cells.groupingSets(sets, *cols).agg(
        *aggs, *[F.grouping(c).alias(f"_g{i}") for i, c in enumerate(cols)]
    )
    agg_names = [c for c in keyed.columns if c not in cols and not c.startswith("_g")]
    # Re-derive keys from the grouping flags carried as columns.
    key_cols = _keys_from_flags(g, cols)
    return keyed.select(*key_cols, *extra, *agg_names)


def _keys_from_flags(g: Grouping, cols: list[str]) -> list[Column]:
    flag = {c: F.col(f"_g{i}") for i, c in enumerate(cols)}
    keys: list[Column] = []
    if g.timestamp_col is not None:
        keys.append(F.col(WINDOW_START))
    if g.model_col is not None:
        pooled = flag[MODEL_KEY] == 1
        keys.append(F.when(~pooled, F.col(MODEL_KEY)).alias(g.model_name))
        keys.append(pooled.alias("all_models"))
    slice_key: Column = F.lit(None).cast("string")
    slice_value: Column = F.lit(None).cast("string")
    for name, expr in reversed(list(zip(g.slice_cols(), g.slices))):
        active = flag[name] == 0
        slice_key = F.when(active, F.lit(expr)).otherwise(slice_key)
        slice_value = F.when(active, F.col(name)).otherwise(slice_value)
    keys.append(slice_key.alias("slice_key"))
    keys.append(slice_value.alias("slice_value"))
    return keys


def group_key_columns_plain(g: Grouping) -> list[Column]:
    """Key columns when there is a single grouping set (no models, no slices)."""
    keys: list[Column] = []
    if g.timestamp_col is not None:
        keys.append(F.col(WINDOW_START))
    if g.model_col is not None:
        keys.append(F.col(MODEL_KEY).alias(g.model_name))
        keys.append(F.lit(False).alias("all_models"))
    keys.append(F.lit(None).cast("string").alias("slice_key"))
    keys.append(F.lit(None).cast("string").alias("slice_value"))
    return keys


def key_names(g: Grouping) -> list[str]:
    names = []
    if g.timestamp_col is not None:
        names.append(WINDOW_START)
    if g.model_col is not None:
        names += [g.model_name, "all_models"]
    return names + ["slice_key", "slice_value"]


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL (model and slice keys may be NULL)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])
