"""Modeling jobs over the count training table: split, scaling, PCA, least squares, metrics, the forest.

The forest is fitted once per input folder and saved below the shared folder;
scoring jobs load the saved model once and score whole tables with it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.constants import COUNT_LABEL, KEYS, MEASURES
from envpanel.functions.parsing import round_half_even
from envpanel.operators import forecast as fc
from envpanel.operators import models
from envpanel.operators import panel
from envpanel.operators import series
from envpanel.operators.importance import feature_importance
from envpanel.plans import forecasting, inputs
from envpanel.plans.training import annual_labels, county_year_disaster_counts, join_labels
from envpanel.session import beside, is_complete, job_path, mark_complete
from envpanel.sources.tables import read_table, write_csv, write_table

SPLIT_SEED = 614
TEST_SHARE = 0.3
ROWS_PER_TASK = 5_000


def complete_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows whose eleven features are all present."""
    return panel.complete_rows(county_year_disaster_counts(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 70/30 train/test assignment of the complete training rows (seed 614)."""
    rows = complete_training_rows(spark, data_dir)
    return models.split(rows, [*KEYS, "year"], TEST_SHARE, SPLIT_SEED).select(*KEYS, "year", "part")


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven features of the complete rows scaled to zero mean and unit population variance."""
    rows = complete_training_rows(spark, data_dir).select(*KEYS, "year", *MEASURES)
    # Written first: the statistics and the result both read the rows.
    return models.standardize(write_table(rows, job_path(spark, data_dir, "models", "complete_rows")))


def feature_pca(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Eight principal components of the centred features and the share of variance each explains."""
    return models.pca_table(spark, complete_training_rows(spark, data_dir), MEASURES, k)


def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients with intercept of disaster counts on the features, and the fit's R-squared.

    The rows are persisted for the two passes (moments, then the fit's R-squared) and released after.
    """
    rows = complete_training_rows(spark, data_dir).withColumn(COUNT_LABEL, F.col(COUNT_LABEL).cast("double")).persist()
    try:
        fit = models.fit_linear(rows, MEASURES, COUNT_LABEL)
        r2 = models.r2_column(rows.withColumn("prediction", fit.predict()), COUNT_LABEL, "prediction")
    finally:
        rows.unpersist()
    terms = [("intercept", float(fit.intercept))] + [(f, float(b)) for f, b in zip(MEASURES, fit.coefficients)]
    return spark.createDataFrame([(t, c, r2) for t, c in terms], "term string, coefficient double, train_r2 double")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-squared and explained variance of the least-squares predictions on the complete rows."""
    rows = complete_training_rows(spark, data_dir).withColumn(COUNT_LABEL, F.col(COUNT_LABEL).cast("double")).persist()
    try:
        fit = models.fit_linear(rows, MEASURES, COUNT_LABEL)
        m = models.regression_metrics(rows.withColumn("prediction", fit.predict()), COUNT_LABEL, "prediction")
    finally:
        rows.unpersist()
    return spark.createDataFrame([("r2", m["r2"]), ("explained_variance", m["explained_variance"])], "metric string, value double")


def forest_path(spark: SparkSession, data_dir: str) -> str:
    return job_path(spark, data_dir, "models", "disaster_forest")


# Forests loaded in this process, by application and saved path: a run loads its model once.
_LOADED: dict[tuple[str, str], PipelineModel | None] = {}


def forest_training_rows(spark: SparkSession, data_dir: str, monthly: DataFrame | None = None) -> DataFrame:
    """Count training rows that a forest can be fitted on, as written; see :func:`imputable_rows`.

    ``monthly`` is the long monthly panel, for a caller that has it.
    """
    if monthly is None:
        rows = county_year_disaster_counts(spark, data_dir)
    else:
        rows = join_labels(panel.annual_feature_table(panel.annual_panel(panel.monthly_wide_panel(monthly))), annual_labels(spark, data_dir), [COUNT_LABEL])
    return imputable_rows(rows, job_path(spark, data_dir, "models", "forest_training_rows"))


def imputable_rows(training: DataFrame, path: str) -> DataFrame:
    """Training rows, written to ``path``; features with no value anywhere leave their rows out (nothing to impute from).

    The rows are written first, so that the means and the many passes of the tree learner never
    recompute the chain from the raw tables.
    """
    rows = write_table(training, path)
    means = panel.feature_means(rows)
    empty = [f for f, v in means.items() if v is None]
    return panel.complete_rows(rows, empty) if empty else rows


def fit_forest(spark: SparkSession, data_dir: str, rows: DataFrame) -> PipelineModel | None:
    """The forest fitted on ``rows``; None without rows. The passes of the tree learner cost more than a few thousand rows, which are one task."""
    count = rows.count()
    if not count:
        return None
    return models.grow_forest(rows.repartition(-(-count // ROWS_PER_TASK)), job_path(spark, data_dir, "models", f"fitting-{uuid.uuid4().hex}"))


def save_forest(spark: SparkSession, data_dir: str, model: PipelineModel) -> None:
    path = forest_path(spark, data_dir)
    model.write().overwrite().save(path)
    mark_complete(spark, path)


def fit_and_save_forest(spark: SparkSession, data_dir: str, rows: DataFrame) -> PipelineModel | None:
    """Fit the forest on the training rows and save it, replacing an earlier model; without rows nothing is saved."""
    model, path = fit_forest(spark, data_dir, rows), forest_path(spark, data_dir)
    if model is not None:
        save_forest(spark, data_dir, model)
        model = PipelineModel.load(path)
    _LOADED[(spark.sparkContext.applicationId, path)] = model
    return model


def load_forest(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> PipelineModel | None:
    """The saved forest of this input folder; fitted and saved first when there is none. None if there are no rows to fit it on.

    ``rows`` are the training rows, for a caller that has them.
    """
    key = (spark.sparkContext.applicationId, forest_path(spark, data_dir))
    if key not in _LOADED:
        if not is_complete(spark, key[1]):
            return fit_and_save_forest(spark, data_dir, forest_training_rows(spark, data_dir) if rows is None else rows)
        _LOADED[key] = PipelineModel.load(key[1])
    return _LOADED[key]


@contextmanager
def open_forest(spark: SparkSession, data_dir: str, monthly: DataFrame | None = None) -> Iterator[PipelineModel | None]:
    """The forest of :func:`load_forest` for a block that scores with it. One that must be fitted first is saved while the block runs."""
    key = (spark.sparkContext.applicationId, forest_path(spark, data_dir))
    if key in _LOADED or is_complete(spark, key[1]):
        yield load_forest(spark, data_dir)
        return
    model = fit_forest(spark, data_dir, forest_training_rows(spark, data_dir, monthly))
    if model is None:
        yield None
    else:
        with beside(spark, lambda: save_forest(spark, data_dir, model)):
            yield model
    _LOADED[key] = model


def train_disaster_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the disaster-count forest on all training rows, save it, and predict those rows with the reloaded model."""
    rows = forest_training_rows(spark, data_dir)
    model = fit_and_save_forest(spark, data_dir, rows)
    scored = model.transform(rows) if model else models.score(None, rows)
    return scored.select(*KEYS, "year", COUNT_LABEL, F.col("prediction").cast("double"))


def projected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The projected annual features with the model's feature names (bound by name, not position)."""
    raw = read_table(spark, data_dir, "projected_features")
    return raw.select(
        F.col("county_name").alias(KEYS[0]), F.col("state_name").alias(KEYS[1]), "year",
        *[F.col(m.lower()).alias(m) for m in MEASURES],
    )


def score_projected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected rows with all features present, scored and rounded to whole counts; written without a header."""
    rows = panel.complete_rows(projected_features(spark, data_dir))
    with open_forest(spark, data_dir) as model:
        scored = models.score(model, rows, output=COUNT_LABEL)
    scored = scored.withColumn(COUNT_LABEL, round_half_even(COUNT_LABEL, 0))
    return write_csv(scored, job_path(spark, data_dir, "scores", "projected"), header=False)


def history_to_predicted_disasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly history through forecasts and annual future features to predicted disasters per county and year."""
    # Written first: both the forecasts and the forest's training rows come from it.
    monthly = write_table(panel.monthly_long_panel(inputs.panel_rows(spark, data_dir)), job_path(spark, data_dir, "scores", "monthly"))

    def future_features() -> DataFrame:
        forecasts = forecasting.forecasts(spark, data_dir, monthly)
        return write_table(forecasting.annual_future_features(forecasts), job_path(spark, data_dir, "scores", "future_features"))

    with beside(spark, future_features) as future, open_forest(spark, data_dir, monthly) as model:
        scored = models.score(model, future.result(), output=COUNT_LABEL)
    return scored.withColumn(COUNT_LABEL, round_half_even(COUNT_LABEL, 0))


def explain_disaster_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which measures the saved forest relies on: how much worse it predicts when one measure's values change places.

    No rows if there was nothing to fit the forest on.
    """
    rows = forest_training_rows(spark, data_dir)
    model = load_forest(spark, data_dir, rows)
    if model is None:
        return spark.createDataFrame([], "feature string, r2 double, shuffled_r2 double, importance double, rank int")
    path = job_path(spark, data_dir, "models", "exchanged_places")
    return feature_importance(model, rows, [*KEYS, "year"], MEASURES, COUNT_LABEL, path)


def backtest_disaster_predictions(spark: SparkSession, data_dir: str, last_known: int = 2015, years: int = 3) -> DataFrame:
    """Disasters that the whole chain predicts for the years after ``last_known`` from earlier data alone, beside what happened.

    Readings, weather and events after ``last_known`` reach neither the forest nor the forecasts of its
    features. ``baseline`` is the county's mean count over the known years; a model that isn't
    closer to ``actual`` gains nothing. ``predicted`` is NULL where a feature has no forecast.
    """
    def path(name: str) -> str:
        return job_path(spark, data_dir, "backtest", name)

    def future_features() -> DataFrame:
        history = series.since(monthly).select(*series.SERIES_COLUMNS)
        forecasts = fc.predictions(fc.forecast(history, fc.ForecastPlan(min_points=series.MIN_POINTS)))
        # Written first: scoring reads the rows twice, and would forecast every series again.
        return write_table(forecasting.annual_future_features(forecasts, last_known + 1, last_known + years), path("future_features"))

    with beside(spark, lambda: write_table(annual_labels(spark, data_dir), path("labels"))) as written:
        rows = inputs.panel_rows(spark, data_dir)
        monthly = write_table(panel.monthly_long_panel(rows.where(F.year("year_month") <= last_known)), path("monthly"))
    labels = written.result()
    known = labels.where(F.col("year") <= last_known)
    with beside(spark, future_features) as future:
        features = panel.annual_feature_table(panel.annual_panel(panel.monthly_wide_panel(monthly)))
        model = fit_forest(spark, data_dir, imputable_rows(join_labels(features, known, [COUNT_LABEL]), path("training_rows")))
    predicted = models.score(model, future.result(), output="predicted").select(*KEYS, "year", "predicted")

    county = [F.col("CZ_Name").alias(KEYS[0]), F.col("State").alias(KEYS[1])]
    baseline = known.groupBy(*county).agg(F.avg(COUNT_LABEL).alias("baseline"))
    actual = labels.where(F.col("year").between(last_known + 1, last_known + years)).select(*county, "year", F.col(COUNT_LABEL).alias("actual"))
    found = actual.join(predicted, [*KEYS, "year"], "left").join(baseline, KEYS, "left")
    return write_table(found.select(*KEYS, "year", "actual", "predicted", "baseline"), path("predictions"))
