"""Regression on the annual panel: splits, scaling, moments, least squares, PCA, metrics, forests.

Every pass over the rows is a Spark aggregation or an MLlib stage. What comes
back to the driver is bounded by the number of features, never by the rows:
means and deviations (11 + 11 numbers), a covariance matrix (11 x 11), or a
fitted model. Eigenvectors and least-squares solutions of those small matrices
are then NumPy calls on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.constants import COUNT_LABEL, MEASURES
from envpanel.operators import forest


def split(df: DataFrame, keys: list[str], test: float = 0.3, seed: int = 614, column: str = "part") -> DataFrame:
    """Shuffled train/test assignment from a seeded hash of the row keys.

    The same seed and keys give the same part whatever the row order or partitioning, unlike a
    random split, and no shuffle is needed.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.lit(seed)), F.lit(1_000_000))
    return df.withColumn(column, F.when(bucket < F.lit(int(round(test * 1_000_000))), "test").otherwise("train"))


def mean_and_deviation(df: DataFrame, features: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each feature: one aggregation."""
    row = df.agg(
        *[F.avg(f).alias(f"m_{i}") for i, f in enumerate(features)],
        # A sum over several partitions can leave a constant column a tiny deviation.
        *[F.when(F.min(f) == F.max(f), 0.0).otherwise(F.stddev_pop(f)).alias(f"s_{i}") for i, f in enumerate(features)],
    ).first()
    return {f: (row[f"m_{i}"], row[f"s_{i}"]) for i, f in enumerate(features)}


def standardize(df: DataFrame, features: list[str] | None = None, stats: dict | None = None) -> DataFrame:
    """Each feature as ``(x - mean) / sd`` with the population deviation; a constant feature becomes 0.

    ``stats`` from :func:`mean_and_deviation` lets a test part use the train part's statistics.
    """
    features = MEASURES if features is None else features
    stats = mean_and_deviation(df, features) if stats is None else stats
    out = []
    for c in df.columns:
        if c in features:
            mean, sd = stats[c]
            if mean is None or sd is None or sd == 0:
                out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
            else:
                out.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


@dataclass
class Moments:
    """Row count, means and population covariance of some columns."""

    columns: list[str]
    n: int
    mean: np.ndarray
    cov: np.ndarray


def moments(df: DataFrame, columns: list[str]) -> Moments:
    """Means and population covariances of ``columns`` in one aggregation (``covar_pop`` per pair)."""
    k = len(columns)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(columns):
        aggs += [F.avg(c).alias(f"m_{i}"), (F.min(c) < F.max(c)).alias(f"varies_{i}")]
        aggs += [F.covar_pop(c, columns[j]).alias(f"c_{i}_{j}") for j in range(i, k)]
    row = df.agg(*aggs).first()
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            # Rounding can leave a constant column a tiny covariance.
            cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"] or 0.0 if row[f"varies_{i}"] and row[f"varies_{j}"] else 0.0
    mean = np.array([np.nan if row[f"m_{i}"] is None else row[f"m_{i}"] for i in range(k)])
    return Moments(columns, int(row["n"]), mean, cov)


def principal_components(m: Moments, k: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The top ``k`` eigenvectors (as rows) of the covariance and their shares of the total variance.

    Each component's sign makes its largest-magnitude loading positive.
    """
    values, vectors = np.linalg.eigh(m.cov)
    order = np.argsort(values)[::-1]
    values, vectors = np.clip(values[order], 0.0, None), vectors[:, order]
    total = values.sum()
    keep = min(k, len(m.columns), m.n)
    comps = vectors[:, :keep].T.copy()
    for row in comps:
        if row[np.argmax(np.abs(row))] < 0:
            row *= -1
    ratios = values[:keep] / total if total > 0 else np.zeros(keep)
    return comps, ratios


def pca_table(spark: SparkSession, df: DataFrame, features: list[str] | None = None, k: int = 8) -> DataFrame:
    """Components of the centred features, their explained-variance ratios and named loadings."""
    features = MEASURES if features is None else features
    comps, ratios = principal_components(moments(df, features), k)
    rows = [(i + 1, float(ratios[i]), *[float(x) for x in comps[i]]) for i in range(len(ratios))]
    schema = "component int, explained_variance_ratio double, " + ", ".join(f"loading_{f} double" for f in features)
    return spark.createDataFrame(rows, schema)


@dataclass
class LinearFit:
    """Least-squares coefficients with an intercept."""

    features: list[str]
    intercept: float
    coefficients: np.ndarray

    def predict(self) -> Column:
        expr = F.lit(self.intercept)
        for f, b in zip(self.features, self.coefficients):
            expr = expr + F.col(f) * F.lit(float(b))
        return expr


def fit_linear(df: DataFrame, features: list[str], label: str) -> LinearFit:
    """Least squares with an intercept from the centred normal equations.

    Solved on the correlations, so that a feature's scale doesn't decide whether it counts.
    Collinear features get the solution with the smallest norm.
    """
    m = moments(df, [*features, label])
    k = len(features)
    scale = np.sqrt(np.diag(m.cov)[:k])
    scale[scale == 0] = 1.0
    values, vectors = np.linalg.eigh(m.cov[:k, :k] / np.outer(scale, scale))
    full = values > 1e-11 * max(values.max(), 1.0)
    beta = vectors[:, full] @ (vectors[:, full].T @ (m.cov[:k, k] / scale) / values[full]) / scale
    free = vectors[:, ~full] / scale[:, None]  # directions along which predictions don't change
    beta = beta - free @ np.linalg.lstsq(free, beta, rcond=None)[0] if free.size else beta
    intercept = float(m.mean[k] - m.mean[:k] @ beta)
    return LinearFit(features, intercept, beta)


def fit_measures(label: str, prediction: str) -> tuple[Column, Column]:
    """Aggregates ``r2`` and ``explained_variance`` (population variances), both 0 for a constant label."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    both = y.isNotNull() & p.isNotNull()
    y, error = F.when(both, y), F.when(both, y - p)
    spread = F.when(F.min(y) < F.max(y), F.var_pop(y))
    measures = {"r2": F.avg(error * error), "explained_variance": F.var_pop(error)}
    # To twelve places, so that a fit that explains nothing gets 0.
    return tuple(F.coalesce(F.round(1 - left / spread, 12), F.lit(0.0)).alias(name) for name, left in measures.items())


def regression_metrics(df: DataFrame, label: str, prediction: str) -> dict[str, float]:
    """R-squared and explained variance over the rows that have both values: one aggregation."""
    return df.agg(*fit_measures(label, prediction)).first().asDict()


def r2_column(df: DataFrame, label: str, prediction: str) -> float:
    return regression_metrics(df, label, prediction)["r2"]


@dataclass(frozen=True)
class ForestSettings:
    """Forest of the disaster-count model: 800 trees, depth at most 20, 3 features per split,
    at least 10 rows to split and 2 per leaf, no bootstrap."""

    trees: int = 800
    max_depth: int = 20
    features_per_split: str = "3"
    min_split: int = 10
    min_leaf: int = 2
    bootstrap: bool = False
    seed: int = 614
    max_bins: int = 32
    max_memory_mb: int = 1024


def forest_pipeline(features: list[str] | None = None, label: str = COUNT_LABEL, settings: ForestSettings | None = None) -> Pipeline:
    """Mean imputation (fitted on the training rows), assembly by feature name, then the forest."""
    features = MEASURES if features is None else features
    s = ForestSettings() if settings is None else settings
    imputed = [f"__imputed_{f}" for f in features]
    return Pipeline(stages=[
        Imputer(inputCols=features, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="__features", handleInvalid="keep"),
        RandomForestRegressor(
            featuresCol="__features", labelCol=label, predictionCol="prediction",
            numTrees=s.trees, maxDepth=s.max_depth, featureSubsetStrategy=s.features_per_split,
            minInstancesPerNode=s.min_leaf, bootstrap=s.bootstrap, seed=s.seed, maxBins=s.max_bins,
            maxMemoryInMB=s.max_memory_mb, cacheNodeIds=True,
        ),
    ])


def fit_forest(df: DataFrame, features: list[str] | None = None, label: str = COUNT_LABEL,
               settings: ForestSettings | None = None) -> PipelineModel:
    """The forest as the tree learner fits it, without a minimum of rows to split; see :func:`grow_forest`."""
    features = MEASURES if features is None else features
    train = df.withColumn(label, F.col(label).cast("double"))
    return forest_pipeline(features, label, settings).fit(train)


def grow_forest(df: DataFrame, path: str, features: list[str] | None = None, label: str = COUNT_LABEL,
                settings: ForestSettings | None = None, at_once: int = 8) -> PipelineModel:
    """A forest with all of ``settings``, kept in the new folder ``path``; each task grows about ``at_once`` trees.

    The learner of :func:`fit_forest` adds up counts for every node of every tree over the cluster, which
    for deep trees is far more data than the rows themselves; see :mod:`envpanel.operators.forest`.
    """
    s = settings or ForestSettings()
    prepare = Pipeline(stages=forest_pipeline(features, label, s).getStages()[:-1]).fit(df)
    return PipelineModel([*prepare.stages, forest.grow(prepare.transform(df), label, path, s, trees_a_task=at_once)])


def score(model: PipelineModel | None, df: DataFrame, features: list[str] | None = None, output: str = "prediction") -> DataFrame:
    """``df`` with the model's prediction appended (NULL where a feature is NULL, or without a model); helper columns dropped."""
    features = MEASURES if features is None else features
    if model is None:
        return df.drop(output).withColumn(output, F.lit(None).cast("double"))
    any_null = F.lit(False)
    for f in features:
        any_null = any_null | F.col(f).isNull()
    scored = model.transform(df)
    keep = [c for c in df.columns if c != output]
    return scored.select(*keep, F.when(~any_null, F.col("prediction")).alias(output))
