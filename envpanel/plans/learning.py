"""Neural and kernel jobs, and a comparison of all regressors, over the complete count training rows.

Training rows are written once per job and read back (cached), so the many
passes of the optimizers never recompute the panel chain. The
train/test split comes from a seeded hash of the row keys: the same rows land in
the same part whatever the partitioning.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.constants import COUNT_LABEL, KEYS, MEASURES
from envpanel.operators import models, neural
from envpanel.plans import modeling
from envpanel.plans.modeling import SPLIT_SEED, TEST_SHARE, complete_training_rows
from envpanel.session import job_path
from envpanel.sources.tables import write_table

ROW_KEYS = [*KEYS, "year"]
SVR_MAX_ITER = 20_000  # far beyond what the tolerance needs


def _rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Complete training rows with their part, written once and cached for the optimizer's passes."""
    rows = complete_training_rows(spark, data_dir).withColumn(COUNT_LABEL, F.col(COUNT_LABEL).cast("double"))
    rows = models.split(rows, ROW_KEYS, TEST_SHARE, SPLIT_SEED)
    return write_table(rows, job_path(spark, data_dir, "learning", name)).cache()


def _standardized_parts(spark: SparkSession, data_dir: str, name: str):
    rows = _rows(spark, data_dir, name)
    train = rows.where(F.col("part") == "train")
    stats = models.mean_and_deviation(train, MEASURES)
    return models.standardize(train, MEASURES, stats).cache(), models.standardize(rows.where(F.col("part") == "test"), MEASURES, stats), stats


def save_network(spark: SparkSession, path: str, family: neural.MLP, theta: np.ndarray, stats: dict) -> None:
    """Weights, architecture and feature scaling of a fitted network as one small JSON row."""
    doc = {
        "features": MEASURES, "widths": family.widths.tolist(), "alphas": family.alphas.tolist(),
        "seeds": family.seeds.tolist(), "theta": theta.tolist(), "stats": {k: list(v) for k, v in stats.items()},
    }
    spark.createDataFrame([(json.dumps(doc),)], "network string").coalesce(1).write.mode("overwrite").json(path)


def load_network(spark: SparkSession, path: str) -> tuple[neural.MLP, np.ndarray, dict]:
    doc = json.loads(spark.read.json(path).first().network)
    family = neural.MLP(len(doc["features"]), np.array(doc["widths"]), np.array(doc["alphas"]), np.array(doc["seeds"]))
    return family, np.array(doc["theta"]), {k: tuple(v) for k, v in doc["stats"].items()}


def mlp_regression(spark: SparkSession, data_dir: str, hidden: int = 5, alpha: float = 0.01,
                   max_iter: int = 5000, seed: int = 1) -> DataFrame:
    """A two-layer (5, 5) ReLU network on standardized features, fitted on the train part; test predictions."""
    train, test, stats = _standardized_parts(spark, data_dir, "mlp_rows")
    family = neural.MLP(len(MEASURES), np.array([hidden]), np.array([alpha]), np.array([seed]))
    theta, _ = neural.train(train, MEASURES, COUNT_LABEL, family, max_iter)
    path = job_path(spark, data_dir, "models", "mlp")
    save_network(spark, path, family, theta, stats)
    family, theta, _ = load_network(spark, path)
    scored = neural.predict(test.select(*ROW_KEYS, COUNT_LABEL, *MEASURES), MEASURES, family, theta, [*ROW_KEYS, COUNT_LABEL])
    scored = write_table(scored, job_path(spark, data_dir, "learning", "mlp_predictions"))
    r2 = models.regression_metrics(scored, COUNT_LABEL, "prediction")["r2"]
    return scored.select(*KEYS, "year", F.col(COUNT_LABEL).cast("bigint").alias(COUNT_LABEL), "prediction",
                         F.lit(r2).alias("test_r2"))


def kernel_svr_regression(spark: SparkSession, data_dir: str, epsilon: float = 1.0, c: float = 1.0,
                          components: int = 200, max_iter: int = SVR_MAX_ITER) -> DataFrame:
    """RBF support-vector regression (epsilon 1.0, gamma 1/(features x variance)) fitted and scored on the train part.

    The kernel is approximated by random Fourier features, so the fit is a distributed linear
    problem; it approximates, not reproduces, an exact kernel solver.
    """
    train, _, _ = _standardized_parts(spark, data_dir, "svr_rows")
    gamma = 1.0 / len(MEASURES)
    family = neural.FourierSVR(len(MEASURES), gamma, epsilon, c, components)
    theta, _ = neural.train(train, MEASURES, COUNT_LABEL, family, max_iter)
    scored = neural.predict(train.select(*ROW_KEYS, COUNT_LABEL, *MEASURES), MEASURES, family, theta, [*ROW_KEYS, COUNT_LABEL])
    scored = write_table(scored, job_path(spark, data_dir, "learning", "svr_predictions"))
    r2 = models.regression_metrics(scored, COUNT_LABEL, "prediction")["r2"]
    return scored.select(*KEYS, "year", F.col(COUNT_LABEL).cast("bigint").alias(COUNT_LABEL), "prediction",
                         F.lit(r2).alias("train_r2"))


def fit_linear(spark: SparkSession, data_dir: str, train: DataFrame, rows: DataFrame) -> DataFrame:
    return rows.withColumn("prediction", models.fit_linear(train, MEASURES, COUNT_LABEL).predict())


def fit_forest(spark: SparkSession, data_dir: str, train: DataFrame, rows: DataFrame) -> DataFrame:
    return modeling.fit_forest(spark, data_dir, train).transform(rows)


def fit_family(family, max_iter: int):
    """A regressor trained on standardized features, with the means and deviations of the train part."""
    def fit(spark: SparkSession, data_dir: str, train: DataFrame, rows: DataFrame) -> DataFrame:
        stats = models.mean_and_deviation(train, MEASURES)
        theta, _ = neural.train(models.standardize(train, MEASURES, stats).cache(), MEASURES, COUNT_LABEL, family, max_iter)
        return neural.predict(models.standardize(rows, MEASURES, stats).select("part", COUNT_LABEL, *MEASURES), MEASURES, family, theta, ["part", COUNT_LABEL])

    return fit


def fit_mean(spark: SparkSession, data_dir: str, train: DataFrame, rows: DataFrame) -> DataFrame:
    return rows.withColumn("prediction", F.lit(train.agg(F.avg(COUNT_LABEL)).first()[0]))


# Each takes the session, the input folder, the train part and all rows, and returns all rows with a prediction.
REGRESSORS = {
    "linear": fit_linear,
    "forest": fit_forest,
    "neural": fit_family(neural.MLP(len(MEASURES), np.array([5]), np.array([0.01]), np.array([1])), 5000),
    "kernel": fit_family(neural.FourierSVR(len(MEASURES), 1.0 / len(MEASURES), 1.0, 1.0, 200), SVR_MAX_ITER),
    "mean": fit_mean,
}


def compare_models(spark: SparkSession, data_dir: str, rows: DataFrame, regressors: dict) -> DataFrame:
    """Fit every regressor on the train part of ``rows`` alone, side by side, and score it on each part.

    Returns model, part, rows, r2 and explained_variance; nothing without train rows.
    """
    train = rows.where(F.col("part") == "train")
    result = "model string, part string, rows long, r2 double, explained_variance double"
    if train.isEmpty():
        return spark.createDataFrame([], result)

    def measure(model: str) -> list[tuple]:
        scored = regressors[model](spark, data_dir, train, rows)
        return [(model, *r) for r in scored.groupBy("part").agg(F.count("*"), *models.fit_measures(COUNT_LABEL, "prediction")).collect()]

    with ThreadPoolExecutor(len(regressors)) as pool:
        return spark.createDataFrame([r for found in pool.map(inheritable_thread_target(spark)(measure), regressors) for r in found], result)


def compare_disaster_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well five regressors of disaster counts predict the rows they were fitted on and those they weren't."""
    return compare_models(spark, data_dir, _rows(spark, data_dir, "compared_rows"), REGRESSORS)
