"""Cleaning, regressions and networks: documented fixtures, planted signals and laws."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetcast.functions import network
from fleetcast.operators import prepare, regress
from fleetcast.plans import models as model_jobs
from fleetcast.plans import profile as profile_jobs
from fleetcast.plans import tiles as tile_jobs
from tests.conftest import data_root


def _series(spark, groups):
    rows = []
    base = dt.datetime(2025, 3, 3)
    for key, counts in groups.items():
        for i, n in enumerate(counts):
            ts = base + dt.timedelta(minutes=10 * i)
            rows.append((key, ts, ts.hour + ts.minute / 60.0, n))
    return spark.createDataFrame(rows, "tile int, ts timestamp_ntz, hour_of_day double, n bigint")


FENCE_CASES = {
    1: ([1, 2, 3, 4, 5, 9], (2, 5), (-2.5, 9.5), []),
    2: ([1, 2, 3, 4, 5, 10], (2, 5), (-2.5, 9.5), [10]),
    3: ([1, 2, 3, 4, 7], (2, 4), (-1, 7), []),
    4: ([1, 2, 3, 4, 8], (2, 4), (-1, 7), [8]),
    5: ([1, 1, 1, 1, 5], (1, 1), (1, 1), [5]),
}


def test_tukey_fixtures(spark):
    series = _series(spark, {k: v[0] for k, v in FENCE_CASES.items()})
    fences = {r.tile: r for r in prepare.tukey_fences(series).collect()}
    kept = prepare.drop_outliers(series, prepare.tukey_fences(series))
    for k, (counts, hinges, f, dropped) in FENCE_CASES.items():
        assert (fences[k].lower_hinge, fences[k].upper_hinge) == hinges
        assert (fences[k].lower_fence, fences[k].upper_fence) == f
        left = sorted(r.n for r in kept.where(F.col("tile") == k).collect())
        expect = sorted(counts)
        for d in dropped:
            expect.remove(d)
        assert left == expect


def test_scaling_after_outliers(spark):
    series = _series(spark, {2: [1, 2, 3, 4, 5, 10], 5: [1, 1, 1, 1, 5]})
    frame = prepare.training_frame(series, "tile", min_snapshots=1)
    ys = {k: sorted(r.y for r in frame.where(F.col("tile") == k).collect()) for k in (2, 5)}
    assert ys[2] == [0.0, 0.25, 0.5, 0.75, 1.0]
    assert ys[5] == [0.0, 0.0, 0.0, 0.0]


def test_support_gate(spark):
    series = _series(spark, {1: [3] * 999, 2: [3] * 1000})
    frame = prepare.training_frame(series, "tile", min_snapshots=1000)
    assert {r.tile for r in frame.select("tile").distinct().collect()} == {2}


def test_approx_fences_rank_law(spark):
    folder = os.path.join(data_root(), "sf0.1")
    from fleetcast.operators import regions
    from fleetcast.sources.tables import read_table

    series = regions.tile_snapshot_counts(read_table(spark, folder, "sightings"))
    e = 0.01
    approx = {r.tile: r for r in prepare.approx_tukey_fences(series, relative_error=e).collect()}
    exact = {r.tile: r for r in prepare.tukey_fences(series).collect()}
    values = {}
    for r in series.select("tile", "n").collect():
        values.setdefault(r.tile, []).append(r.n)
    assert set(approx) == set(exact)
    for tile, vals in values.items():
        vals.sort()
        m = len(vals)
        a = approx[tile]
        assert a.m == m
        if m < 1 / e:
            assert (a.lower_hinge, a.upper_hinge) == (exact[tile].lower_hinge, exact[tile].upper_hinge)
            continue
        d = math.floor((m + 3) / 2) / 2
        tol = math.ceil(e * m)
        for hinge, ranks in ((a.lower_hinge, (math.floor(d), math.ceil(d))),
                             (a.upper_hinge, (m + 1 - math.ceil(d), m + 1 - math.floor(d)))):
            ok_ranks = [i + 1 for i, v in enumerate(vals) if v == hinge]
            assert ok_ranks, (tile, hinge)
            assert any(abs(r - q) <= tol for r in ok_ranks for q in ranks), (tile, hinge)
        assert a.lower_fence == pytest.approx(a.lower_hinge - 1.5 * (a.upper_hinge - a.lower_hinge))


def _planted_profile(spark, fn):
    rows = [(m, w, int(fn(m, w))) for m in range(0, 1440, 7) for w in range(7)]
    return spark.createDataFrame(rows, "minute_of_day int, weekday int, n bigint")


def test_split_is_disjoint_complete_and_stable(spark):
    prof = _planted_profile(spark, lambda m, w: 1)
    a = regress.profile_split(prof).collect()
    b = regress.profile_split(prof.repartition(7).orderBy(F.rand(3))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    sides = [r.side for r in a]
    assert set(sides) == {"train", "test"} and len(a) == prof.count()
    assert 0.7 < sides.count("train") / len(sides) < 0.9


def test_tree_finds_planted_weekday_set(spark):
    prof = _planted_profile(spark, lambda m, w: 50 if w in (0, 3, 6) else 10)
    split = regress.profile_split(prof)
    preds = regress.fit_profile_tree(split, max_depth=1).collect()
    assert preds and all(r.prediction == r.label for r in preds)


def test_tree_sweep_laws(spark):
    folder = os.path.join(data_root(), "sf0.01")
    rows = profile_jobs.profile_tree_sweep(spark, folder).collect()
    assert sorted(r.max_depth for r in rows) == [5, 6, 7]
    for r in rows:
        assert r.num_nodes % 2 == 1 and r.num_nodes <= 2 ** (r.max_depth + 1) - 1
        assert r.max_bins == 32 and r.mse is not None and r.mse >= 0


def test_tree_predictions_are_leaf_means(spark):
    folder = os.path.join(data_root(), "sf0.01")
    split = profile_jobs.profile_split(spark, folder)
    train = [r.n for r in split.where(F.col("side") == "train").collect()]
    preds = regress.fit_profile_tree(split).collect()
    assert all(min(train) <= r.prediction <= max(train) for r in preds)


def test_linear_recovers_planted_weights(spark):
    rows = [(m, w, m // 2 + 2 * w) for m in range(0, 1440, 14) for w in range(7)]
    prof = spark.createDataFrame(rows, "minute_of_day int, weekday int, n bigint")
    fit = regress.fit_profile_linear(regress.profile_split(prof)).first()
    assert fit.weight_minute == pytest.approx(0.5) and fit.weight_weekday == pytest.approx(2.0)
    assert fit.mse == pytest.approx(0.0, abs=1e-12)


def test_linear_sweep_moves_little_with_tiny_step(spark):
    folder = os.path.join(data_root(), "sf0.01")
    split = profile_jobs.profile_split(spark, folder)
    rows = regress.linear_sweep(split, params=((50, 1e-11), (2, 1e-11), (0, 1e-3))).collect()
    by = {(r.iterations, r.step_size): r for r in rows}
    assert abs(by[(50, 1e-11)].weight_minute) < 1e-3
    assert by[(0, 1e-3)].weight_minute == 0.0 and by[(0, 1e-3)].iterations_run == 0
    assert by[(2, 1e-11)].iterations_run <= 2


def test_linear_sweep_begins_at_the_given_weights(spark):
    folder = os.path.join(data_root(), "sf0.01")
    split = profile_jobs.profile_split(spark, folder)
    rows = regress.linear_sweep(split, params=((0, 1e-3), (1, 1e-15)), start=(0.25, -2.0)).collect()
    assert (rows[0]["weight_minute"], rows[0]["weight_weekday"]) == (0.25, -2.0)
    assert abs(rows[1]["weight_minute"] - 0.25) < 1e-6 and rows[1]["weight_minute"] != 0.25


def test_holdout_mse_linear_row_matches_fit(spark):
    folder = os.path.join(data_root(), "sf0.01")
    mse = {r.model: r for r in profile_jobs.holdout_mse(spark, folder).collect()}
    fit = profile_jobs.fit_profile_linear(spark, folder).first()
    assert mse["linear"].mse == pytest.approx(fit.mse) and mse["linear"].n == fit.n_test
    assert mse["tree"].n == fit.n_test


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    x = np.linspace(0, 1, 30)
    c = rng.integers(1, 4, size=30).astype(float)
    y = 0.5 + 0.4 * np.sin(2 * np.pi * x)
    sy, syy = c * y, c * y * y
    w = rng.standard_normal(network.n_weights())
    err, grad = network.error_and_gradient(w, x, c, sy, syy)
    assert err == pytest.approx(0.5 * np.sum(c * (y - network.forward(w, x)) ** 2))
    h = 1e-6
    for k in rng.choice(len(w), size=25, replace=False):
        wp, wm = w.copy(), w.copy()
        wp[k] += h
        wm[k] -= h
        fd = (network.error_and_gradient(wp, x, c, sy, syy)[0] - network.error_and_gradient(wm, x, c, sy, syy)[0]) / (2 * h)
        assert grad[k] == pytest.approx(fd, rel=1e-4, abs=1e-7)


def test_fit_tile_curves_laws(spark):
    folder = os.path.join(data_root(), "sf0.01")
    frame = tile_jobs.tile_training_frame(spark, folder, min_snapshots=300)
    fits = model_jobs.fit_tile_curves(spark, folder, min_snapshots=300).collect()
    assert fits
    rows = {}
    for r in frame.collect():
        rows.setdefault(r.tile, []).append((r.x, r.y))
    for f in fits:
        assert len(f.weights) == 251 and f.steps >= 0
        xy = np.array(rows[f.tile])
        err = 0.5 * np.sum((xy[:, 1] - network.forward(np.array(f.weights), xy[:, 0])) ** 2)
        assert f.error == pytest.approx(err, rel=1e-9, abs=1e-12)
        if f.converged:
            _, grad = network.error_and_gradient(np.array(f.weights), xy[:, 0], np.ones(len(xy)), xy[:, 1], xy[:, 1] ** 2)
            assert np.all(np.abs(grad) < 0.05)


def test_train_all_tiles_rmse_equals_stored_weights_error(spark):
    folder = os.path.join(data_root(), "sf0.01")
    summary = model_jobs.train_all_tiles(spark, folder, min_snapshots=300).collect()
    frame = tile_jobs.tile_training_frame(spark, folder, min_snapshots=300)
    fits = {r.tile: r for r in model_jobs.fit_tile_curves(spark, folder, min_snapshots=300).collect()}
    counts = {r.tile: r["count"] for r in frame.groupBy("tile").count().collect()}
    assert {r.tile for r in summary} == set(counts)
    for r in summary:
        assert r.model_key == f"grid{r.tile}" and r.n_kept == counts[r.tile]
        assert r.train_rmse == pytest.approx(math.sqrt(2 * fits[r.tile].error / counts[r.tile]), rel=1e-9)


def test_train_named_regions_follow_box_support(spark):
    folder = os.path.join(data_root(), "sf0.01")
    summary = {r.region: r for r in model_jobs.train_named_regions(spark, folder, min_snapshots=300).collect()}
    frame = tile_jobs.region_training_frame(spark, folder, min_snapshots=300)
    kept = {r.region: r["count"] for r in frame.groupBy("region").count().collect()}
    series = tile_jobs.region_availability_series(spark, folder)
    support = {r.region: r["count"] for r in series.groupBy("region").count().collect()}
    assert summary and set(summary) == set(kept) == {k for k, v in support.items() if v >= 300}
    assert "inverted" not in summary and "no_east_edge" not in summary and "offshore" not in summary
    for region, r in summary.items():
        assert r.tile is None and r.n_kept == kept[region] and r.n_snapshots == support[region]
        assert 0 <= r.train_rmse < 1
