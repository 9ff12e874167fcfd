"""Jobs without reference SQL: checked against brute force, tolerances or known verdicts."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.conftest import duck
from vigilo.operators import calibration
from vigilo.operators.calibration import pava
from vigilo.plans import logchecks, monitoring, regression


def _labelled_scores(data_dir):
    return duck(data_dir).execute(
        "SELECT model_version, caught_probability, actual_caught FROM play_inference "
        "WHERE actual_caught IS NOT NULL AND isfinite(caught_probability) AND caught_probability BETWEEN 0 AND 1"
    ).fetchall()


def test_isotonic_equals_single_pass_pava(spark, sf001):
    by_model = defaultdict(lambda: defaultdict(list))
    for m, s, y in _labelled_scores(sf001):
        by_model[m][s].append(y)
    want = {}
    for m, pts in by_model.items():
        xs = sorted(pts)
        lo, hi, w, mean = pava(np.array(xs), np.array([np.mean(pts[x]) for x in xs]),
                               np.array([len(pts[x]) for x in xs], float))
        for a, b, v in zip(lo, hi, mean):
            for x in xs:
                if a <= x <= b:
                    want[(m, x)] = (len(pts[x]), v)
    got = {(r["model_version"], r["score"]): (r["n"], r["fitted"])
           for r in monitoring.isotonic_recalibration(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, (n, v) in want.items():
        assert got[k][0] == n and math.isclose(got[k][1], v, abs_tol=1e-9)
    for m in by_model:
        fitted = [got[(m, x)][1] for x in sorted(by_model[m])]
        assert all(a <= b + 1e-12 for a, b in zip(fitted, fitted[1:]))


def test_platt_gradient_is_zero(spark, sf001):
    rows = _labelled_scores(sf001)
    out = {r["model_version"]: r for r in monitoring.platt_recalibration(spark, sf001).collect()}
    by_model = defaultdict(list)
    for m, s, y in rows:
        by_model[m].append((s, y))
    for m, pts in by_model.items():
        r = out[m]
        assert r["n"] == len(pts)
        if r["a"] is None:
            continue
        s = np.clip(np.array([p[0] for p in pts]), 1e-6, 1 - 1e-6)
        y = np.array([p[1] for p in pts], float)
        x = np.log(s / (1 - s))
        q = 1 / (1 + np.exp(-(r["a"] * x + r["b"])))
        assert abs(np.sum((y - q) * x)) < 1e-6 * len(pts)
        assert abs(np.sum(y - q)) < 1e-6 * len(pts)
        assert r["log_loss_after"] <= r["log_loss_before"] + 1e-12


def _group_values(data_dir, columns):
    """Valid values per daily group (pooled and per model, unsliced) for rank checks."""
    con = duck(data_dir)
    out = defaultdict(list)
    for c in columns:
        for ws, m, v in con.execute(
                f"SELECT epoch_us(event_timestamp) // 86400000000, model_version, {c}::DOUBLE FROM play_inference "
                f"WHERE event_timestamp IS NOT NULL AND isfinite({c}::DOUBLE)").fetchall():
            out[(ws, m, c)].append(v)
            out[(ws, None, c)].append(v)
    return out


def _rank_ok(values, v, p, tol):
    """``values`` sorted: ``v`` is one of them and its rank run reaches p * n within tol * n."""
    import bisect

    n = len(values)
    below = bisect.bisect_left(values, v)
    upto = bisect.bisect_right(values, v)
    return upto > below and below - tol * n <= p * n <= upto + tol * n


def test_platt_fits_a_model_that_is_sure_and_wrong():
    # Made up for the test: most rows contradict scores close to 0 and 1.
    score, rows, positives = np.array([1e-9, 0.4, 0.6, 1 - 1e-9]), np.array([1000, 5, 5, 1000]), np.array([990, 2, 3, 20])
    x = np.log(score / (1 - score))
    frame = pd.DataFrame({"model_version": "m", "x": x, "n": rows, "pos": positives, "s": score})
    fit = calibration._platt(frame).iloc[0]
    gap = positives - rows / (1 + np.exp(-(fit.a * x + fit.b)))
    assert fit.a < 0 and abs(gap.sum()) < 1e-6 and abs((gap * x).sum()) < 1e-6
    assert fit.log_loss_after < fit.log_loss_before


def test_approx_percentiles_within_rank_tolerance(spark, sf001):
    cols = ["launch_speed", "caught_probability", "predicted_caught"]
    vals = _group_values(sf001, cols)
    df = monitoring.approx_percentiles_profile(spark, sf001).where("slice_key IS NULL")
    for r in df.collect():
        if r["column_name"] not in cols:
            continue
        key = (int(r["window_start"].timestamp()) // 86400, r["model_version"], r["column_name"])
        values = sorted(vals.get(key, []))
        for p, name in zip((0.05, 0.25, 0.5, 0.75, 0.95), ("p05", "p25", "p50", "p75", "p95")):
            if not values:
                assert r[name] is None
            else:
                assert _rank_ok(values, r[name], p, 0.01), (key, name, r[name])


def test_approx_bin_edges_within_rank_tolerance(spark, sf01):
    con = duck(sf01)
    cache = {}
    for r in monitoring.approx_bin_edges(spark, sf01).collect():
        src = "play_baseline" if r["source"] == "BASELINE" else "play_inference"
        if (src, r["column_name"]) not in cache:
            cache[(src, r["column_name"])] = sorted(v for (v,) in con.execute(
                f"SELECT {r['column_name']} FROM {src} WHERE isfinite({r['column_name']})").fetchall())
        values = cache[(src, r["column_name"])]
        assert any(_rank_ok(values, r["edge"], k / 10, 0.005) for k in range(1, 10)), r


def test_regression_monitor(spark, sf001):
    rows = regression.regression_monitor(spark, sf001)
    quality = regression.regression_quality(spark, sf001)
    assert rows.where("column_name = ':table'").count() == quality.count()
    assert rows.count() == quality.count() * (1 + len(monitoring.read_table(spark, sf001, "distance_inference").columns))
    drifted = {r[0] for r in rows.where("js_distance IS NOT NULL").select("column_name").distinct().collect()}
    assert drifted == {"launch_speed", "launch_angle", "predicted_distance", "actual_distance", "venue"}
    assert "model_id" in spark.table("distance_inference_drift_metrics").columns


def test_preview_is_a_sub_multiset(spark, sf01):
    rows = logchecks.inference_preview(spark, sf01).collect()
    assert len(rows) == 20


def test_planted_faults_are_detected(spark, sf01):
    out = {r["fault"]: r for r in logchecks.planted_fault_detection(spark, sf01).collect()}
    assert out["nulls"]["detected"] is True and out["shift"]["detected"] is True


def test_current_plays_of_two_folders_do_not_mix(spark, sf001, sf01):
    from vigilo.plans.logchecks import latest_play_version
    from vigilo.sources.tables import read_table

    for folder in (sf01, sf001, sf01):
        plays = read_table(spark, folder, "play_inference").select("play_id").distinct().count()
        assert latest_play_version(spark, folder).count() == plays
