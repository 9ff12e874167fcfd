"""Bins for distribution drift.

Continuous columns are cut at their nine deciles: edge k (k = 1..9) is the smallest value
whose cumulative share of the valid values reaches k/10; equal edges are kept once. A
value's bin is the number of edges strictly below it. Discrete columns keep their 100 most
frequent values (ties by smaller value) and pool the rest as ``'__other__'``.

Edges and kept values are small, bounded tables (at most 9 edges or 100 values per column),
so every row finds its bins as it is read, and only bins are counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilo.functions.scalars import valid_value
from vigilo.operators.ranges import running_totals

OTHER_BIN = "__other__"
N_DECILES = 9
TOP_VALUES = 100


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Whole-table counts of each valid value: ``column_name``, ``value`` (double), ``n``."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, value double, n long")
    # Counted by the column's number, which is faster to group by than its name.
    entries = [F.struct(F.lit(i).alias("_column"), valid_value(c, df.schema[c].dataType).cast("double").alias("value")) for i, c in enumerate(columns)]
    counts = df.select(F.inline(F.array(*entries))).where(F.col("value").isNotNull()).groupBy("_column", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.array(*map(F.lit, columns))[F.col("_column")].alias("column_name"), "value", "n")


def decile_edges(counts: DataFrame) -> DataFrame:
    """Exact decile edges from value counts: ``column_name``, ``edge_index``, ``edge``.

    A value is edge k when its cumulative count is the first to reach k/10 of the total;
    the check uses whole deciles, so it is exact. Values are sorted range by range.
    """
    ranked = running_totals(counts, ["column_name"], ["n"])
    # Deciles first reached at this value: k in (10 * below / total, 10 * (below + n) / total].
    lo = F.floor(F.lit(10) * F.col("n_below") / F.col("n_total")).cast("int") + 1
    hi = F.least(F.floor(F.lit(10) * (F.col("n_below") + F.col("n")) / F.col("n_total")).cast("int"), F.lit(N_DECILES))
    return edges_indexed(ranked.where(hi >= lo).select("column_name", "value"))


def edges_indexed(edge_values: DataFrame) -> DataFrame:
    """Number distinct edges per column from 1 in ascending order."""
    distinct = edge_values.select("column_name", F.col("value").alias("edge")).distinct()
    w = Window.partitionBy("column_name").orderBy("edge")
    return distinct.select("column_name", F.row_number().over(w).cast("int").alias("edge_index"), "edge")


def approx_decile_edges(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Decile edges from ``percentile_approx`` (bounded memory, one pass, no sort)."""
    deciles = "array(" + ", ".join(str(k / 10) for k in range(1, N_DECILES + 1)) + ")"
    entries = [F.struct(F.lit(c).alias("column_name"),
                        valid_value(c, df.schema[c].dataType).cast("double").alias("value")) for c in columns]
    per_col = (df.select(F.inline(F.array(*entries))).where(F.col("value").isNotNull())
               .groupBy("column_name")
               .agg(F.expr(f"percentile_approx(value, {deciles}, {accuracy})").alias("_e")))
    return edges_indexed(per_col.select("column_name", F.explode("_e").alias("value")))


def edge_arrays(edges: DataFrame) -> DataFrame:
    """One row per column with its sorted edges as an array (at most nine doubles)."""
    return edges.groupBy("column_name").agg(F.sort_array(F.collect_list("edge")).alias("edges"))


def numeric_bin_column(hist: DataFrame, edges: DataFrame, out: str) -> DataFrame:
    """Add the decile bin of ``value`` as text column ``out`` (edges broadcast per column)."""
    arr = F.broadcast(edge_arrays(edges).withColumnRenamed("edges", "_edges"))
    joined = hist.join(arr, "column_name", "left")
    b = F.when(F.col("_edges").isNull(), F.lit(0)).otherwise(
        F.size(F.filter(F.col("_edges"), lambda e: e < F.col("value"))))
    return joined.withColumn(out, b.cast("string")).drop("_edges")


def bin_codes(values: pa.ChunkedArray, edges: list[float] | None, kept: list[str]) -> tuple[np.ndarray, list[str]]:
    """The number of each value's bin and the bins' names: decile bins if there are ``edges``, else kept values and ``__other__``."""
    if edges is not None:
        return np.searchsorted(np.sort(edges), values.to_numpy()), [str(k) for k in range(len(edges) + 1)]
    found = pc.index_in(values, pa.array(kept, pa.string())).to_numpy()
    return np.where(np.isnan(found), len(kept), found).astype(np.int64), [*kept, OTHER_BIN]


def by_column(bounded: DataFrame, value: str) -> dict[str, list]:
    """The stored edges or kept values of each column."""
    found: dict[str, list] = {}
    for r in bounded.select("column_name", value).collect():
        found.setdefault(r[0], []).append(r[1])
    return found


def top_values(text_counts: DataFrame, k: int = TOP_VALUES) -> DataFrame:
    """The ``k`` most frequent values per column (ties by smaller value)."""
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("num").asc_nulls_last(),
                                                  F.col("value").asc())
    return (text_counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            .select("column_name", "value"))


def text_value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Whole-table counts of each valid value as text, with a numeric sort key."""
    from vigilo.operators.profile import _is_numeric

    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, value string, num double, n long")
    entries = []
    for c in columns:
        v = valid_value(c, df.schema[c].dataType)
        num = v.cast("double") if _is_numeric(df, c) else F.lit(None).cast("double")
        entries.append(F.struct(F.lit(c).alias("column_name"), v.cast("string").alias("value"), num.alias("num")))
    return (df.select(F.inline(F.array(*entries))).where(F.col("value").isNotNull())
            .groupBy("column_name", "value", "num").agg(F.count(F.lit(1)).alias("n")))
