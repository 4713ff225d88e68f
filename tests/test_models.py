"""Models against NumPy brute force on seeded tables, metrics by hand, split properties, model reloads."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from envpanel.constants import MEASURES
from envpanel.operators import models


@pytest.fixture(scope="module")
def regression(spark):
    rng = np.random.default_rng(11)
    x = rng.uniform(size=(2000, 11))
    linear = 3 + 2 * x[:, 0] - x[:, 4]
    nonlinear = np.sin(6 * x[:, 0]) + x[:, 1] * x[:, 2]
    rows = [(f"C{i % 50}", "S", 2000 + i // 50, *map(float, x[i]), float(linear[i]), float(nonlinear[i])) for i in range(2000)]
    schema = "County_Name string, State_Name string, year int, " + ", ".join(f"{m} double" for m in MEASURES) + ", linear double, nonlinear double"
    return spark.createDataFrame(rows, schema).cache(), x, linear, nonlinear


def test_metrics_by_hand(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 4.0)], "y double, p double")
    m = models.regression_metrics(df, "y", "p")
    assert math.isclose(m["r2"], -0.5) and math.isclose(m["explained_variance"], 1.0)
    const = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "y double, p double")
    assert models.regression_metrics(const, "y", "p") == {"r2": 0.0, "explained_variance": 0.0}


def test_least_squares_matches_numpy(regression):
    df, x, linear, _ = regression
    fit = models.fit_linear(df, MEASURES, "linear")
    design = np.column_stack([np.ones(len(x)), x])
    expected = np.linalg.lstsq(design, linear, rcond=None)[0]
    assert np.allclose([fit.intercept, *fit.coefficients], expected, atol=1e-8)
    assert np.allclose(fit.coefficients[[0, 4]], [2, -1], atol=1e-8)


def test_collinear_features_get_minimum_norm(spark):
    rng = np.random.default_rng(3)
    a = rng.uniform(size=200)
    rows = [(float(v), float(v), float(2 * v + 1)) for v in a]
    df = spark.createDataFrame(rows, "f1 double, f2 double, y double")
    fit = models.fit_linear(df, ["f1", "f2"], "y")
    assert np.allclose(fit.coefficients, [1.0, 1.0], atol=1e-8) and math.isclose(fit.intercept, 1.0, abs_tol=1e-8)


def test_pca_matches_numpy(spark, regression):
    df, x, _, _ = regression
    x = x.copy()
    x[:, 1] = x[:, 0] * 3 + x[:, 1] * 0.1
    rows = [tuple(map(float, r)) for r in x]
    sdf = spark.createDataFrame(rows, ", ".join(f"{m} double" for m in MEASURES))
    table = models.pca_table(spark, sdf).orderBy("component").collect()
    cov = np.cov(x, rowvar=False, bias=True)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    assert len(table) == 8
    for i, row in enumerate(table):
        v = vectors[:, order[i]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        got = np.array([row[f"loading_{m}"] for m in MEASURES])
        assert np.allclose(got, v, atol=1e-6)
        assert math.isclose(row.explained_variance_ratio, values[order[i]] / values.sum(), rel_tol=1e-6)


def test_standardize_gives_zero_mean_unit_variance(spark, regression):
    df = regression[0].select("County_Name", "State_Name", "year", *MEASURES)
    out = models.standardize(df).toPandas()
    assert np.allclose(out[MEASURES].mean(), 0, atol=1e-9)
    assert np.allclose(out[MEASURES].var(ddof=0), 1, atol=1e-9)


def test_split_is_stable_and_near_share(spark, regression):
    df = regression[0]
    a = models.split(df, ["County_Name", "State_Name", "year"]).select("County_Name", "year", "part")
    b = models.split(df.repartition(7).orderBy("year"), ["County_Name", "State_Name", "year"]).select("County_Name", "year", "part")
    rows_a, rows_b = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert rows_a == rows_b
    share = sum(1 for r in rows_a if r[2] == "test") / len(rows_a)
    assert abs(share - 0.3) < 0.05


def test_forest_beats_mean_and_reloads(spark, regression):
    df = regression[0]
    train, test = df.limit(1500), df.subtract(df.limit(1500))
    settings = models.ForestSettings(trees=30, max_depth=8)
    model = models.fit_forest(train, label="nonlinear", settings=settings)
    scored = models.score(model, test)
    assert models.regression_metrics(scored, "nonlinear", "prediction")["r2"] > 0.5
    path = tempfile.mkdtemp(prefix="envpanel-model-") + "/forest"
    model.write().overwrite().save(path)
    again = models.score(PipelineModel.load(path), test)
    a = sorted(r.prediction for r in scored.collect())
    b = sorted(r.prediction for r in again.collect())
    assert np.allclose(a, b)


def test_forest_prediction_is_null_when_a_feature_is_null(spark, regression):
    df = regression[0]
    model = models.fit_forest(df.limit(300), label="linear", settings=models.ForestSettings(trees=5, max_depth=4))
    probe = df.limit(2).withColumn("NO", df["NO"] * None)
    assert all(r.prediction is None for r in models.score(model, probe).collect())
