"""Column profiles per group: row counts, null shares, moments, percentiles, distinct counts.

One scan of the source produces cell-level aggregates (see :mod:`vigilo.operators.groups`);
grouping sets roll them up. Percentiles take a second scan, which puts each window's values in order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilo.functions.scalars import NUMERIC_TYPES, safe_div, valid_value
from vigilo.operators.bins import bin_codes, by_column
from vigilo.operators.groups import MODEL_KEY, SLICE, SLICE_VALUE, WINDOW_START, Grouping, by_slice, groups_of_cell, key_names, rollup, rollup_slices, side_by_side, with_cell_keys
from vigilo.operators.order_statistics import counted_keys, joined, order_statistics

PERCENTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
PERCENTILE_NAMES = ("p05", "p25", "p50", "p75", "p95")
TABLE_ROW = ":table"
#: From this share of distinct values on, a column's values count as hardly repeated.
MOSTLY_SINGLE = 0.75


def _dtype(df: DataFrame, c: str) -> T.DataType:
    return df.schema[c].dataType


def _is_numeric(df: DataFrame, c: str) -> bool:
    return isinstance(_dtype(df, c), NUMERIC_TYPES)


def cell_stats(df: DataFrame, g: Grouping, columns: list[str], numeric: list[str],
               prediction_col: str | None = None, label_col: str | None = None) -> DataFrame:
    """Additive aggregates per cell: rows, valid counts, sums, extremes and quality counts."""
    keyed = with_cell_keys(df, g)
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        v = valid_value(c, _dtype(df, c))
        aggs.append(F.count(v).alias(f"_n{i}"))
        if c in numeric:
            dv = v.cast("double")
            aggs += [F.sum(dv).alias(f"_s{i}"), F.min(dv).alias(f"_lo{i}"), F.max(dv).alias(f"_hi{i}")]
    if prediction_col and label_col:
        p, y = F.col(prediction_col), F.col(label_col)
        both = p.isNotNull() & y.isNotNull()
        aggs += [F.count_if(both).alias("_labelled"), F.count_if(both & (p == y)).alias("_correct")]
    return keyed.groupBy(*g.cell_cols()).agg(*aggs)


def group_stats(cells: DataFrame, g: Grouping, columns: list[str], numeric: list[str],
                quality: bool = False) -> DataFrame:
    """Roll cell aggregates up to groups (still wide: one row per group)."""
    aggs: list[Column] = [F.sum("_rows").alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.sum(f"_n{i}").alias(f"_n{i}"))
        if c in numeric:
            aggs += [F.sum(f"_s{i}").alias(f"_s{i}"), F.min(f"_lo{i}").alias(f"_lo{i}"),
                     F.max(f"_hi{i}").alias(f"_hi{i}")]
    if quality:
        aggs += [F.sum("_labelled").alias("_labelled"), F.sum("_correct").alias("_correct")]
    return rollup(cells, g, aggs)


def long_column_stats(wide: DataFrame, keys: list[str], columns: list[str], numeric: list[str]) -> DataFrame:
    """One row per group and column: count, percent_null, avg, min, max."""
    if not columns:
        return wide.select(*keys, F.col("_rows").cast("long").alias("rows"), F.lit("").alias("column_name"),
                           F.lit(0).cast("long").alias("count"), *[F.lit(0.0).alias(c) for c in
                                                                   ("percent_null", "avg", "min", "max")]).limit(0)
    entries = []
    for i, c in enumerate(columns):
        n = F.col(f"_n{i}")
        if c in numeric:
            avg = safe_div(F.col(f"_s{i}"), n)
            lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        else:
            avg = lo = hi = F.lit(None).cast("double")
        entries.append(F.struct(
            F.lit(c).alias("column_name"), n.cast("long").alias("count"),
            (F.lit(100.0) * (F.col("_rows") - n) / F.col("_rows")).alias("percent_null"),
            avg.alias("avg"), lo.alias("min"), hi.alias("max"),
        ))
    return wide.select(*keys, F.col("_rows").cast("long").alias("rows"), F.inline(F.array(*entries)))


def table_rows(wide: DataFrame, keys: list[str], quality: bool = False) -> DataFrame:
    """The ':table' row of each group, with accuracy when quality counts are present."""
    cols = [*keys, F.lit(TABLE_ROW).alias("column_name"), F.col("_rows").cast("long").alias("count")]
    if quality:
        cols += [F.col("_labelled").cast("long").alias("labelled"),
                 safe_div(F.col("_correct"), F.col("_labelled")).alias("accuracy_score")]
    return wide.select(*cols)


def numeric_histogram(df: DataFrame, g: Grouping, columns: list[str]) -> DataFrame:
    """Per slice (see :func:`by_slice`), column and valid numeric value: how many rows hold it.

    Columns: keys of the slice's cell, ``column_name``, ``value`` (double), ``n``.
    """
    keyed = with_cell_keys(df, g)
    if not columns:
        return by_slice(keyed, g).select(*g.slice_cell_cols(), F.lit("").alias("column_name"), F.lit(0.0).alias("value"),
                            F.lit(0).cast("long").alias("n")).limit(0)
    cells = g.slice_cell_cols()
    values = keyed.select(*g.cell_cols(), *[valid_value(c, _dtype(df, c)).cast("double").alias(f"_v{i}") for i, c in enumerate(columns)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_v{i}").alias("value")) for i, c in enumerate(columns)]
    return (side_by_side(by_slice(values, g), cells).select(*cells, F.inline(F.array(*entries)))
            .where(F.col("value").isNotNull())
            .groupBy(*cells, "column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def text_histogram(df: DataFrame, g: Grouping, columns: list[str]) -> DataFrame:
    """Per slice (see :func:`by_slice`), column and valid value as text: how many rows hold it.

    Columns: keys of the slice's cell, ``column_name``, ``value`` (string), ``num`` (the value as a double
    for numeric columns, for ordering), ``n``. Doubles lose NaN and infinities first.
    """
    keyed = with_cell_keys(df, g)
    if not columns:
        return by_slice(keyed, g).select(*g.slice_cell_cols(), F.lit("").alias("column_name"), F.lit("").alias("value"),
                            F.lit(0.0).alias("num"), F.lit(0).cast("long").alias("n")).limit(0)
    entries = []
    for c in columns:
        v = valid_value(c, _dtype(df, c))
        num = v.cast("double") if _is_numeric(df, c) else F.lit(None).cast("double")
        entries.append(F.struct(F.lit(c).alias("column_name"), v.cast("string").alias("value"), num.alias("num")))
    values = keyed.select(*g.cell_cols(), F.inline(F.array(*entries))).where(F.col("value").isNotNull())
    return by_slice(values, g).groupBy(*g.slice_cell_cols(), "column_name", "value", "num").agg(F.count(F.lit(1)).alias("n"))


def bin_counts(df: DataFrame, g: Grouping, continuous: list[str], discrete: list[str], bins: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per slice (see :func:`by_slice`) and column: how many valid values lie in each bin.

    ``bins`` names the bin columns, each with the edges and kept values it uses; rows are counted by all of them together.
    """
    columns, keyed = continuous + discrete, with_cell_keys(df, g)
    cells, model = g.slice_cell_cols(), [MODEL_KEY] if g.model_col is not None else []
    edges, kept = ([by_column(pair[i], name) for pair in bins.values()] for i, name in enumerate(("edge", "value")))
    window = F.unix_micros(WINDOW_START) if g.timestamp_col is not None else F.lit(0).cast("long")
    # Text is slow to hand over: a column that is also a slice goes once, and whole numbers become text only in the tasks.
    sent = {c: name for name, c in zip(g.slice_cols(), g.slices) if c in discrete and isinstance(_dtype(df, c), T.StringType)}
    valid = []
    for k, c in enumerate(columns):
        if c not in sent:
            sent[c], value = f"_v{k}", valid_value(c, _dtype(df, c))
            whole = c in discrete and isinstance(_dtype(df, c), (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
            valid.append((value if whole else value.cast("double" if c in continuous else "string")).alias(sent[c]))
    names = ["_window", *model, SLICE, SLICE_VALUE, "column_name", *bins]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in joined(batches):
            coded = {c: table[c].combine_chunks().dictionary_encode("encode") for c in ["_window", *model, *g.slice_cols()]}
            one = pa.array([None] * table.num_rows, pa.string()).dictionary_encode("encode")
            for c in columns:
                held = np.flatnonzero(table[sent[c]].is_valid().to_numpy())
                value = table[sent[c]].take(pa.array(held))
                if c in discrete:
                    value = value.cast(pa.string())
                binned = [bin_codes(value, e.get(c, []) if c in continuous else None, t.get(c, [])) for e, t in zip(edges, kept, strict=True)]
                for i, part in enumerate([coded[s] for s in g.slice_cols()] or [one]):
                    parts = [coded["_window"], *[coded[m] for m in model], part]
                    codes = [(p.indices.to_numpy()[held], p.dictionary) for p in parts] + [(code, pa.array(bin_names)) for code, bin_names in binned]
                    together = np.zeros(len(held), np.int64)
                    for code, named in codes:
                        together = together * len(named) + code
                    distinct, (n,) = counted_keys(together, math.prod(len(named) for _, named in codes), [None])
                    keys = []
                    for _, named in reversed(codes):
                        distinct, code = np.divmod(distinct, max(1, len(named)))
                        keys.insert(0, named.take(pa.array(code)))
                    place = len(parts) - 1
                    fixed = [pa.array(np.full(len(n), i, np.int32)), keys[place], pa.array([c] * len(n), pa.string())]
                    yield pa.RecordBatch.from_arrays([*keys[:place], *fixed, *keys[place + 1 :], pa.array(n)], [*names, "n"])

    types = {"_window": "long", SLICE: "int"}
    counts = keyed.select(window.alias("_window"), *model, *g.slice_cols(), *valid).mapInArrow(count, ", ".join(f"{c} {types.get(c, 'string')}" for c in names) + ", n long")
    return (counts.groupBy(*names).agg(F.sum("n").alias("n")).withColumn(WINDOW_START, F.timestamp_micros("_window"))
            .select(*cells, "column_name", *bins, "n"))


def kept_counts(df: DataFrame, g: Grouping, columns: list[str], kept: list[DataFrame]) -> DataFrame:
    """:func:`bin_counts` of discrete columns alone: ``bin0, bin1, ...`` by each of ``kept``."""
    no_edges = df.sparkSession.createDataFrame([], "column_name string, edge double")
    return bin_counts(df, g, [], columns, {f"bin{i}": (no_edges, k) for i, k in enumerate(kept)})


def group_percentiles(df: DataFrame, g: Grouping, columns: list[str], edges: tuple[DataFrame, ...] = ()) -> DataFrame:
    """Exact linearly interpolated percentiles per group and column, see :mod:`vigilo.operators.order_statistics`.

    For very large inputs where a bounded error is acceptable, :func:`group_approx_percentiles` uses
    mergeable sketches instead. With ``edges`` the values are counted by bin on the way, see :func:`counts_of_bins`.
    """
    found = order_statistics(df, g, columns, PERCENTILES, edges=tuple(by_column(e, "edge") for e in edges))
    return found.withColumnsRenamed({f"q{i}": name for i, name in enumerate(PERCENTILE_NAMES)})


def counts_of_bins(percentiles: DataFrame, keys: list[str], columns: list[str], number: int) -> DataFrame:
    """Per group, column and bin that holds a value: the counts that :func:`group_percentiles` took with its ``number``-th edges."""
    counts = percentiles.where(F.col("column_name").isin(columns)).select(*keys, "column_name", F.posexplode(f"bins{number}").alias("bin", "n"))
    return counts.where("n > 0").withColumn("bin", F.col("bin").cast("string"))


def sketch_cells(df: DataFrame, g: Grouping, columns: list[str]) -> DataFrame:
    """Per cell and column: a KLL quantile sketch of the valid values (mergeable)."""
    keyed = with_cell_keys(df, g)
    entries = [F.struct(F.lit(c).alias("column_name"),
                        valid_value(c, _dtype(df, c)).cast("double").alias("value")) for c in columns]
    return (keyed.select(*g.cell_cols(), F.inline(F.array(*entries)))
            .groupBy(*g.cell_cols(), "column_name")
            .agg(F.expr("kll_sketch_agg_double(value, 800)").alias("sketch")))


def group_approx_percentiles(sketches: DataFrame, g: Grouping) -> DataFrame:
    """Approximate percentiles per group from merged KLL sketches (bounded memory)."""
    agg = rollup(sketches, g, [F.expr("kll_merge_agg_double(sketch)").alias("_k")], extra=["column_name"])
    out = [c for c in agg.columns if c != "_k"]
    n = F.expr("kll_sketch_get_n_double(_k)")
    qs = [F.when(n > 0, F.expr(f"kll_sketch_get_quantile_double(_k, {p})")).alias(name)
          for p, name in zip(PERCENTILES, PERCENTILE_NAMES)]
    return agg.select(*out, *qs)


def distinct_cells(df: DataFrame, g: Grouping, columns: list[str]) -> DataFrame:
    """Per cell, column and valid value (text form) at least one row; used for exact distinct counts.

    Repeats of a value in a cell are dropped, except in columns whose values hardly repeat: there it would
    only move all rows once more.
    """
    if not columns:
        return with_cell_keys(df, g).select(*g.cell_cols(), F.lit("").alias("column_name"), F.lit("").alias("value")).limit(0)
    seen = df.agg(F.count(F.lit(1)), *[F.approx_count_distinct(_distinct_text(df, c)) for c in columns]).first()
    single = [c for c, n in zip(columns, seen[1:]) if n > MOSTLY_SINGLE * seen[0]]
    keyed = with_cell_keys(df, g)

    def values(chosen: list[str]) -> DataFrame:
        entries = [F.struct(F.lit(c).alias("column_name"), _distinct_text(df, c).alias("value")) for c in chosen]
        return keyed.select(*g.cell_cols(), F.inline(F.array(*entries))).where(F.col("value").isNotNull())

    repeated = [c for c in columns if c not in single]
    parts = ([values(repeated).distinct()] if repeated else []) + ([values(single)] if single else [])
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _distinct_text(df: DataFrame, c: str) -> Column:
    dt = _dtype(df, c)
    v = valid_value(c, dt)
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        # Normalise -0.0 to 0.0 so that equal numbers compare equal as text.
        v = F.when(v == 0, F.lit(0.0)).otherwise(v)
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(v.cast("timestamp")).cast("string")
    return v.cast("string")


def group_distinct_counts(values: DataFrame, g: Grouping, columns: list[str]) -> DataFrame:
    """Exact distinct valid values per group and column; a group without any has no row.

    All places of a value in a window meet in one task, which finds the groups that hold it. So values
    move once, not once for every group, and only counts move after that.
    """
    value = [c for c in values.columns if c not in g.cell_cols() or c == WINDOW_START]
    held = values.repartition(*value).select(*value, F.inline(groups_of_cell(g))).distinct()
    return held.groupBy(*key_names(g), "column_name").agg(F.count(F.lit(1)).alias("distinct_count"))


def hll_cells(df: DataFrame, g: Grouping, columns: list[str]) -> DataFrame:
    """Per cell and column: an HLL sketch of the valid values (mergeable)."""
    keyed = with_cell_keys(df, g)
    entries = [F.struct(F.lit(c).alias("column_name"), _distinct_text(df, c).alias("value")) for c in columns]
    return (keyed.select(*g.cell_cols(), F.inline(F.array(*entries)))
            .groupBy(*g.cell_cols(), "column_name")
            .agg(F.expr("hll_sketch_agg(value, 14)").alias("sketch")))


def group_approx_distinct(sketches: DataFrame, g: Grouping) -> DataFrame:
    agg = rollup(sketches, g, [F.expr("hll_union_agg(sketch, true)").alias("_h")], extra=["column_name"])
    out = [c for c in agg.columns if c != "_h"]
    return agg.select(*out, F.expr("hll_sketch_estimate(_h)").cast("long").alias("distinct_count"))


def frequent_items(text_hist: DataFrame, g: Grouping, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values per group and column; ties by smaller value."""
    from pyspark.sql import Window as W

    counts = rollup_slices(text_hist, g, [F.sum("n").alias("n")], extra=["column_name", "value"])
    keys = [c for c in counts.columns if c not in ("value", "n")]
    w = W.partitionBy(*keys).orderBy(F.col("n").desc(), F.col("value").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(*keys, F.col("rank").cast("int").alias("rank"), "value", F.col("n").cast("long").alias("n")))
