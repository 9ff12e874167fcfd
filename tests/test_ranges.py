"""Running totals must not depend on how the values are split into ranges."""

from __future__ import annotations

import random
from bisect import bisect_right

import pytest

from vigilo.operators import drift as D
from vigilo.operators.ranges import running_totals, value_cuts

KEYS = ["group", "column_name"]


def sample(spark):
    """Two groups (one of them NULL) and two columns; one column has few values, and one value is missing."""
    rng = random.Random(4)
    rows = {}
    for group in ("a", None):
        for _ in range(700):
            rows[group, "wide", rng.choice([-1, 1]) * 10 ** rng.uniform(-3, 6)] = (rng.randint(0, 4), rng.randint(0, 4))
        for value in (0.0, 1.0, None):
            rows[group, "narrow", value] = (rng.randint(1, 4), rng.randint(1, 4))
    rows["only here", "narrow", 1.0] = (3, 0)
    flat = [(*k, *n) for k, n in rows.items()]
    return flat, spark.createDataFrame(flat, "`group` string, column_name string, value double, cur long, cmp long")


@pytest.mark.parametrize("values_per_range, ranges", [(10 ** 6, 1), (100, 13), (1, 200)])
def test_running_totals_equal_brute_force(spark, values_per_range, ranges):
    rows, df = sample(spark)
    cuts = value_cuts(df, values_per_range)
    assert max(len(r.cuts) + 1 for r in cuts.collect()) >= ranges
    got = {(r.group, r.column_name, r.value): r for r in running_totals(df, KEYS, ["cur", "cmp"], cuts).collect()}
    assert len(got) == len(rows)

    def place(value):
        return float("-inf") if value is None else value

    for group, column, value, *_ in rows:
        mine = [r for r in rows if r[:2] == (group, column)]
        r = got[group, column, value]
        assert r.cur_below == sum(n for *_, v, n, _ in mine if place(v) < place(value))
        assert (r.cur_total, r.cmp_total) == (sum(m[3] for m in mine), sum(m[4] for m in mine))
        assert r.next_value == min((m[2] for m in mine if place(m[2]) > place(value)), default=None)


def test_distances_do_not_depend_on_the_ranges(spark):
    rows, df = sample(spark)
    df = df.where("column_name = 'wide'")
    cuts = value_cuts(df, 10)
    for distance in (D.ks_statistic, D.wasserstein_distance):
        whole, split = ({r.group: r[2] for r in distance(df, ["group"], c).collect()} for c in (None, cuts))
        assert split == pytest.approx(whole)
    for group in ("a", None):
        sides = [sorted(v for g, c, v, *n in rows if (g, c) == (group, "wide") for _ in range(n[i])) for i in (0, 1)]
        ks = max(abs(bisect_right(sides[0], v) / len(sides[0]) - bisect_right(sides[1], v) / len(sides[1])) for s in sides for v in s)
        assert {r.group: r.ks_statistic for r in D.ks_statistic(df, ["group"], cuts).collect()}[group] == pytest.approx(ks)


def test_empty_values(spark):
    _, df = sample(spark)
    assert running_totals(df.limit(0), KEYS, ["cur"]).count() == 0
