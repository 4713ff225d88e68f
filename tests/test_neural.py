"""The distributed trainer: analytic gradients against finite differences, and held-out accuracy."""

from __future__ import annotations

import numpy as np

from envpanel.operators import models, neural

FEATURES = [f"x{i}" for i in range(11)]


def test_mlp_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    fam = neural.MLP(11, np.array([5, 3]), np.array([0.1, 0.01]), np.array([1, 2]))
    theta = fam.init() + 0.01 * rng.standard_normal((2, fam.n_params)) * fam.param_mask
    x, y = rng.standard_normal((7, 11)), rng.standard_normal(7)
    w = np.ones((2, 7))
    loss, grad = fam.rows_loss_grad(theta, x, y, w)
    f, g = fam.objective(loss, grad, theta, w.sum(axis=1))
    eps = 1e-6
    for k in range(2):
        for j in rng.choice(np.flatnonzero(fam.param_mask[k]), size=15, replace=False):
            t2 = theta.copy()
            t2[k, j] += eps
            l2, g2 = fam.rows_loss_grad(t2, x, y, w)
            f2, _ = fam.objective(l2, g2, t2, w.sum(axis=1))
            assert abs((f2[k] - f[k]) / eps - g[k, j]) < 1e-4


def table(spark, n, seed):
    rng = np.random.default_rng(seed)
    x = rng.uniform(size=(n, 11))
    y = np.sin(6 * x[:, 0]) + x[:, 1] * x[:, 2]
    rows = [(*map(float, x[i]), float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, ", ".join(f"{f} double" for f in FEATURES) + ", y double")


def test_network_beats_the_mean_on_held_out_rows(spark):
    train = models.standardize(table(spark, 400, 1), FEATURES).cache()
    fam = neural.MLP(11, np.array([10]), np.array([1e-3]), np.array([0]))
    theta, iters = neural.train(train, FEATURES, "y", fam, 300)
    assert 1 <= iters[0] <= 300
    test = table(spark, 200, 2)
    stats = models.mean_and_deviation(table(spark, 400, 1), FEATURES)
    scored = neural.predict(models.standardize(test, FEATURES, stats).withColumnRenamed("y", "label"), FEATURES, fam, theta, ["label"])
    assert models.regression_metrics(scored, "label", "prediction")["r2"] > 0.5


def test_fourier_svr_fits_within_epsilon_tube(spark):
    train = models.standardize(table(spark, 300, 3), FEATURES).cache()
    fam = neural.FourierSVR(11, gamma=1 / 11, epsilon=0.1, c=10.0, n_components=100)
    theta, _ = neural.train(train, FEATURES, "y", fam, 200)
    scored = neural.predict(train.withColumnRenamed("y", "label"), FEATURES, fam, theta, ["label"])
    assert models.regression_metrics(scored, "label", "prediction")["r2"] > 0.3


def test_few_rows_are_passed_over_in_one_task_and_many_in_several(spark, monkeypatch):
    rows = table(spark, 300, 4).repartition(6)
    blocks = neural.packed(rows, FEATURES, "y", None)
    assert blocks.getNumPartitions() == 1
    found = np.concatenate([np.frombuffer(b).reshape(-1, 12) for b in blocks.collect()])
    assert sorted(map(tuple, found)) == sorted(map(tuple, rows.collect()))
    monkeypatch.setattr(neural, "ROWS_A_TASK", 100)
    assert neural.packed(rows, FEATURES, "y", None).getNumPartitions() == 3
