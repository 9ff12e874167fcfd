"""Hand-checkable drift and quality values, and properties of the distances."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vigilo.operators import drift as D
from vigilo.operators import quality as Q

KEYS = ["window_start", "model_version", "all_models", "slice_key", "slice_value"]


def paired_frame(spark, cmp_counts, cur_counts):
    rows = []
    for i in range(max(len(cmp_counts), len(cur_counts))):
        c = cur_counts[i] if i < len(cur_counts) else 0
        p = cmp_counts[i] if i < len(cmp_counts) else 0
        rows.append((None, "m", False, None, None, "x", str(i), c, p))
    schema = ("window_start timestamp, model_version string, all_models boolean, slice_key string, "
              "slice_value string, column_name string, bin string, cur long, cmp long")
    return spark.createDataFrame(rows, schema)


CASES = [
    ([60, 40], [60, 40], 0.0, 0.0, 1, 1.0),
    ([2, 2], [1, 3], 0.220896, 0.533333, 1, 0.465209),
    ([40, 60], [20, 80], 0.186686, 9.523810, 1, 0.00202823),
    ([38, 62], [17, 83], 0.201680, 11.059561, 1, 0.00088231),
    ([50, 30, 20], [30, 30, 40], 0.206731, 11.666667, 2, 0.00292830),
    ([10, 0], [0, 10], 1.0, 20.0, 1, 7.74422e-6),
]


@pytest.mark.parametrize("cmp,cur,js,chi,dof,p", CASES)
def test_hand_checked_distances(spark, cmp, cur, js, chi, dof, p):
    r = D.distribution_distances(paired_frame(spark, cmp, cur), KEYS).collect()[0]
    assert r["js_distance"] == pytest.approx(js, abs=1e-6)
    assert r["chi_sq_statistic"] == pytest.approx(chi, abs=1e-6)
    assert r["chi_sq_dof"] == dof
    assert r["chi_sq_pvalue"] == pytest.approx(p, rel=1e-5, abs=1e-12)


def test_one_sided_empty_is_null(spark):
    r = D.distribution_distances(paired_frame(spark, [0, 0], [3, 1]), KEYS).collect()
    assert r[0]["js_distance"] is None and r[0]["chi_sq_pvalue"] is None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(0, 50), min_size=1, max_size=6), st.lists(st.integers(0, 50), min_size=1, max_size=6))
def test_js_symmetric_and_bounded(spark, a, b):
    if sum(a) == 0 or sum(b) == 0:
        return
    x = D.distribution_distances(paired_frame(spark, a, b), KEYS).collect()[0]["js_distance"]
    y = D.distribution_distances(paired_frame(spark, b, a), KEYS).collect()[0]["js_distance"]
    assert 0.0 <= x <= 1.0 + 1e-12
    assert math.isclose(x, y, abs_tol=1e-12)


def test_hand_checked_quality(spark):
    # 4 true positives, 2 false positives, 1 false negative, 3 true negatives.
    rows = [(1, 1, 4), (0, 1, 2), (1, 0, 1), (0, 0, 3)]
    conf = spark.createDataFrame([(None, "m", False, None, None, y, p, n) for y, p, n in rows],
                                 "window_start timestamp, model_version string, all_models boolean, slice_key string, "
                                 "slice_value string, label int, prediction int, n long")
    out = {r["class"]: r for r in Q.precision_recall_f1(conf, KEYS).collect()}
    assert out[1]["precision"] == pytest.approx(2 / 3)
    assert out[1]["recall"] == pytest.approx(4 / 5)
    assert out[1]["f1"] == pytest.approx(8 / 11)
    assert out[0]["precision"] == pytest.approx(3 / 4)
    assert out[0]["recall"] == pytest.approx(3 / 5)
    assert out[0]["f1"] == pytest.approx(2 / 3)
    assert out[0]["macro_f1"] == pytest.approx((8 / 11 + 2 / 3) / 2)


def test_ks_equal_samples_is_zero(spark):
    rows = [(None, "m", False, "x", float(v), 2, 2) for v in (1.0, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "window_start timestamp, model_version string, all_models boolean, "
                                     "column_name string, value double, cur long, cmp long")
    r = D.ks_statistic(df, ["window_start", "model_version", "all_models"]).collect()[0]
    assert r["ks_statistic"] == 0.0
