"""Counts of single values per window, model and slice: the same as plain counting, without a second move of every row."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vigilo.operators import profile as P
from vigilo.operators.groups import Grouping, rollup_slices, side_by_side, with_cell_keys

SLICES = ("place", "size > 1")


@pytest.fixture(scope="module")
def log(spark):
    """Made-up rows with missing models, slices and values, and repeats."""
    rows = [(f"k{i}" if i % 50 else None, 86400 * (i % 2), (None, "a", "b")[i % 3], (None, "x", "y", "z")[i % 4], i % 3 if i % 7 else None, float(i % 5) if i % 11 else float("nan"))
            for i in range(600)]
    df = spark.createDataFrame(rows * 2, "key string, s long, model string, place string, size int, speed double")
    return df.select("*", F.timestamp_seconds("s").alias("time")).drop("s")


def groups(row, g):
    """Every group that a row belongs to."""
    size = None if row["size"] is None else str(row["size"] > 1).lower()
    for model in ([(row.model, False), (None, True)][: 1 + g.pooled] if g.model_col else [()]):
        for s in [(None, None), ("place", row.place), ("size > 1", size)][: 1 + len(g.slices)]:
            yield (*([row.time] if g.timestamp_col else []), *model, *s)


@pytest.mark.parametrize("g", [Grouping("time", "model", SLICES), Grouping("time", "model", SLICES, pooled=False), Grouping("time", "model"), Grouping(None, None, SLICES), Grouping(None, None)])
def test_counts_per_group_equal_plain_counting(log, g):
    want, distinct = Counter(), defaultdict(set)
    for row in log.collect():
        for group in groups(row, g):
            if row.speed == row.speed:
                want[(*group, "speed", row.speed)] += 1
            for c in ("key", "size"):
                if row[c] is not None:
                    distinct[(*group, c)].add(row[c])
    got = rollup_slices(P.numeric_histogram(log, g, ["speed"]), g, [F.sum("n").alias("n")], ["column_name", "value"]).collect()
    assert {tuple(r)[:-1]: r.n for r in got} == want and len(got) == len(want)
    counted = P.group_distinct_counts(P.distinct_cells(log, g, ["key", "size"]), g, ["key", "size"]).collect()
    assert {tuple(r)[:-1]: r.distinct_count for r in counted} == {k: len(v) for k, v in distinct.items()} and len(counted) == len(distinct)


@pytest.fixture
def separate_tasks(spark):
    """Small tasks stay apart; joined, they would hide where rows went."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_rows_of_a_large_cell_are_dealt_out(log, separate_tasks):
    rows = with_cell_keys(log, Grouping("time", None)).select("window_start", "key")
    together = side_by_side(rows, ["window_start"])
    spread = side_by_side(rows, ["window_start"], most=50)
    tasks = lambda df: Counter(r.window_start for r in df.select("window_start", F.spark_partition_id().alias("task")).distinct().collect())
    assert set(tasks(together).values()) == {1}
    assert min(tasks(spread).values()) > 1
    assert sorted(map(str, spread.collect())) == sorted(map(str, rows.collect()))


def test_distinct_values_move_once(log, spark):
    g = Grouping("time", "model", SLICES)
    values = spark.createDataFrame([], "window_start timestamp, _model string, _slice_0 string, _slice_1 string, column_name string, value string")
    plan = P.group_distinct_counts(values, g, ["key"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2, plan
