"""Percentiles and bin counts of groups equal plain counting, however the values are packed and split."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigilo.operators import drift as D
from vigilo.operators import profile as P
from vigilo.operators.groups import Grouping
from vigilo.operators.order_statistics import consecutive_gaps, order_statistics, packed_values

COLUMNS = ["speed", "size"]


@pytest.fixture(scope="module")
def log(spark):
    """Made-up rows with missing models, places and values, and many repeats of one value."""
    rows = [(86400 * (i % 2), (None, "a", "b")[i % 3], (None, "x", "y")[i % 5 % 3], i % 3 if i % 7 else None, float(i * 37 % 101) if i % 11 else float("nan"))
            for i in range(700)] + [(0, "a", "x", 1, -2.5)] * 90
    df = spark.createDataFrame(rows, "s long, model string, place string, size int, speed double")
    return df.select("*", F.timestamp_seconds("s").alias("time")).drop("s")


def groups(row, g):
    for model in [(row.model, False), (None, True)] if g.model_col else [()]:
        for s in [(None, None), ("place", row.place)]:
            yield (*([row.time] if g.timestamp_col else []), *model, *s)


@pytest.mark.parametrize("most", [10**6, 60])
@pytest.mark.parametrize("g", [Grouping("time", "model", ("place",)), Grouping(None, None, ("place",))])
def test_order_statistics_equal_sorting_each_group(log, g, most):
    values = defaultdict(list)
    for row in log.collect():
        for group in groups(row, g):
            for c in COLUMNS:
                if row[c] is not None and row[c] == row[c]:
                    values[(*group, c)].append(row[c])
    got = {tuple(r)[:-3]: tuple(r)[-3:] for r in order_statistics(log, g, COLUMNS, (0.05, 0.5, 1.0), most).collect()}
    assert got.keys() == values.keys()
    assert all(got[k] == pytest.approx(np.quantile(v, (0.05, 0.5, 1.0))) for k, v in values.items())


@pytest.mark.parametrize("most", [10**6, 60])
@pytest.mark.parametrize("g", [Grouping("time", "model", ("place",)), Grouping(None, None, ("place",))])
def test_one_order_gives_the_bins_too(log, g, most):
    """Bins on two sets of edges, one of which has none for a column."""
    edges = ({"speed": [50.0, 0.0], "size": [1.0]}, {"speed": [37.0]})
    want = defaultdict(lambda: [[0, 0, 0], [0, 0]])
    for row in log.where("speed IS NOT NULL AND NOT isnan(speed)").collect():
        for group in groups(row, g):
            want[group][0][(row.speed > 0) + (row.speed > 50)] += 1
            want[group][1][row.speed > 37] += 1
    found = order_statistics(log, g, COLUMNS, (0.5,), most, edges).cache()
    assert {tuple(r)[:-4]: [r.bins0, r.bins1] for r in found.where("column_name = 'speed'").collect()} == want
    assert all(len(r.bins0) == 2 and r.bins1 == [sum(r.bins0)] for r in found.where("column_name = 'size'").collect())


@pytest.mark.parametrize("most", [10**6, 60])
def test_gaps_equal_both_distribution_functions(log, most):
    g = Grouping("time", "model", ("place",))
    values = defaultdict(list)
    for row in log.collect():
        for time, *group in groups(row, g):
            for c in COLUMNS:
                if row[c] is not None and row[c] == row[c]:
                    values[(*group, c)].append((time.day, row[c]))
    gaps = consecutive_gaps(log, g, COLUMNS, most).where("window_start = timestamp_seconds(86400)").cache()
    keys = ["model_version", "all_models", "slice_key", "slice_value"]
    ks, area = ({tuple(r)[:5]: tuple(r)[5:] for r in measure(gaps, keys).collect()} for measure in (D.ks_statistic, D.wasserstein_distance))
    assert ks.keys() == area.keys() == values.keys()
    for k, v in values.items():
        cur, old = (np.array([x for day, x in v if day == d]) for d in (2, 1))
        at = np.unique([x for _, x in v])
        gap = np.array([abs((cur <= x).mean() - (old <= x).mean()) for x in at]) if len(cur) and len(old) else None
        assert ks[k][1:] == area[k][1:] == (len(cur), len(old))
        assert (ks[k][0], area[k][0]) == ((None, None) if gap is None else pytest.approx((gap.max(), (gap[:-1] * np.diff(at)).sum())))


def test_values_take_few_bytes_beside_their_own(log):
    g = Grouping(None, "model", ("place",))
    values = log.select(F.lit(0).cast("long").alias("_window"), F.col("model").alias("_model"), F.col("place").alias("_slice_0"), F.col("size").cast("double").alias("_v0"))
    row = packed_values(values.coalesce(1), g, 1, [[]]).first()
    assert len(row["codes"]) == 2 * len(row["values"]) // 8


def test_values_move_packed_and_once(log):
    g = Grouping(None, "model", ("place",))
    values = log.select(F.lit(0).cast("long").alias("_window"), F.col("model").alias("_model"), F.col("place").alias("_slice_0"), F.col("size").cast("double").alias("_v0"))
    rows = packed_values(values.coalesce(1), g, 1, [[]]).collect()
    assert len(rows) == 1 and len(rows[0]["values"]) == 8 * log.where("size IS NOT NULL").count()


def test_bins_are_counted_per_slice(log, spark):
    g = Grouping("time", "model", ("place",))
    edges = spark.createDataFrame([("speed", 0.0), ("speed", 50.0)], "column_name string, edge double")
    kept = spark.createDataFrame([("size", "1")], "column_name string, value string")
    want = Counter()
    for r in log.collect():
        if r.speed == r.speed:
            want[r.time, r.model, 0, r.place, "speed", str((r.speed > 0) + (r.speed > 50))] += 1
        if r["size"] is not None:
            want[r.time, r.model, 0, r.place, "size", "1" if r["size"] == 1 else "__other__"] += 1
    assert {tuple(r)[:-1]: r.n for r in P.bin_counts(log, g, ["speed"], ["size"], {"bin": (edges, kept)}).collect()} == want


def test_text_is_handed_over_once(log, spark):
    """A text column that is also a slice is sent as the slice alone, and whole numbers aren't sent as text."""
    g = Grouping("time", "model", ("place",))
    kept = spark.createDataFrame([("size", "1"), ("place", "x")], "column_name string, value string")
    counts = P.bin_counts(log, g, [], ["size", "place"], {"bin": (spark.createDataFrame([], "column_name string, edge double"), kept)})
    plan = counts._jdf.queryExecution().analyzed().toString()
    sent = next(line for line in plan[plan.index("MapInArrow") :].splitlines() if "Project" in line)
    assert "cast(size" not in sent and sent.count("_slice_0") == 1 and sent.count("_v") == 1
    want = Counter((r.time, r.model, 0, r.place, "place", "x" if r.place == "x" else "__other__") for r in log.collect() if r.place is not None)
    assert {tuple(r)[:-1]: r.n for r in counts.where("column_name = 'place'").collect()} == want
