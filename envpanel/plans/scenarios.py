"""What-if jobs: validate a table of pollutant-cut requests, ramp the cuts, predict again, render JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from envpanel.constants import COUNT_LABEL, MEASURES, POLLUTANT_MEASURES
from envpanel.operators import models, panel
from envpanel.operators import scenarios as sc
from envpanel.plans.modeling import open_forest, projected_features
from envpanel.session import beside, job_path
from envpanel.sources.tables import read_table, write_table


def validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.validate(read_table(spark, data_dir, "scenarios"), projected_features(spark, data_dir))


def scenario_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rejected request with the first reason it fails."""
    return sc.rejects(validated(spark, data_dir))


def scenario_value_at_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The projected value of each accepted request's measure in its target year."""
    return sc.accepted(validated(spark, data_dir)).select("scenario_id", "target_value")


def ramped(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.ramp(sc.accepted(validated(spark, data_dir)), projected_features(spark, data_dir))


def scenario_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted cut as a straight-line reduction over the county's projected years, both forms."""
    return ramped(spark, data_dir).select("scenario_id", "year", "original", "stepped", "to_target")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut features of every accepted scenario and county year, scored by the saved forest (unrounded)."""
    cut = sc.apply_cut(ramped(spark, data_dir))
    with open_forest(spark, data_dir) as model:
        return models.score(model, cut, output=COUNT_LABEL)


def what_if_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the whole scenarios table; write predictions, rejects with reasons and one JSON document
    per accepted scenario. The model is loaded once for the whole table."""
    def checked() -> DataFrame:
        v = write_table(validated(spark, data_dir), job_path(spark, data_dir, "what_if", "validated"))
        write_table(sc.rejects(v), job_path(spark, data_dir, "what_if", "rejects"))
        return v

    with beside(spark, checked) as v, open_forest(spark, data_dir) as model:
        cut = sc.apply_cut(sc.ramp(sc.accepted(v.result()), projected_features(spark, data_dir)))
        scored = write_table(models.score(model, cut, output=COUNT_LABEL), job_path(spark, data_dir, "what_if", "predictions"))
        write_table(sc.json_documents(scored, [*MEASURES, COUNT_LABEL]), job_path(spark, data_dir, "what_if", "documents"))
    return scored


def scenario_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document per evaluated scenario, indexed by year as the endpoint replies."""
    return sc.json_documents(predictions(spark, data_dir), [*MEASURES, COUNT_LABEL])


def disasters_avoided_by_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted disasters per year with and without each accepted cut, when it reaches its target in the target year.

    The projected rows are scored once as they are, and once for each scenario with its cut.
    """
    with open_forest(spark, data_dir) as model:
        baseline = models.score(model, projected_features(spark, data_dir), output="baseline_disasters")
        cut = sc.apply_cut(sc.ramp(sc.accepted(validated(spark, data_dir)), baseline), "to_target", ("to_target", "baseline_disasters"))
        both = models.score(model, cut, output="cut_disasters").withColumn("avoided", F.col("baseline_disasters") - F.col("cut_disasters"))
    total = sc.exact_sum(F.col("avoided")).over(Window.partitionBy("scenario_id")).cast("double")
    return both.select("scenario_id", "year", F.col("to_target").alias("cut_value"), "baseline_disasters", "cut_disasters", "avoided", total.alias("total_avoided"))


def rank_pollutant_cuts(spark: SparkSession, data_dir: str, percent: float = 50.0, target_year: int = 2025) -> DataFrame:
    """For every county, its pollutants ranked by the predicted disasters that halving each one would avoid."""
    versions = panel.complete_rows(sc.cut_each(projected_features(spark, data_dir), POLLUTANT_MEASURES, percent, target_year))
    with open_forest(spark, data_dir) as model:
        return sc.rank_cuts(models.score(model, versions), POLLUTANT_MEASURES, "prediction")


# ---- SQL checks of the jobs above ----

_PROJECTED_LONG = "\nUNION ALL\n".join(
    f"SELECT county_name, state_name, year, '{m}' AS measure, {m.lower()} AS value FROM projected_features" for m in MEASURES
)

SCENARIO_VALIDATION_SQL = f"""
WITH pl AS ({_PROJECTED_LONG})
SELECT s.*,
  CASE WHEN s.county IS NULL OR s.state IS NULL OR s.target_year IS NULL OR s.measure IS NULL OR s.percent IS NULL THEN 'missing_field'
       WHEN s.measure NOT IN ({', '.join(f"'{m}'" for m in MEASURES)}) THEN 'unknown_measure'
       WHEN NOT EXISTS (SELECT 1 FROM projected_features p WHERE p.county_name = s.county AND p.state_name = s.state) THEN 'unknown_county'
       WHEN s.target_year = 2020 THEN 'base_year'
       WHEN NOT EXISTS (SELECT 1 FROM projected_features p WHERE p.county_name = s.county AND p.state_name = s.state AND p.year = s.target_year) THEN 'unknown_year'
       WHEN (SELECT value FROM pl WHERE pl.county_name = s.county AND pl.state_name = s.state AND pl.year = s.target_year AND pl.measure = s.measure) IS NULL THEN 'missing_value'
  END AS reason,
  (SELECT value FROM pl WHERE pl.county_name = s.county AND pl.state_name = s.state AND pl.year = s.target_year AND pl.measure = s.measure) AS target_value
FROM scenarios s
"""

SCENARIO_REJECTS_SQL = f"SELECT scenario_id, reason FROM ({SCENARIO_VALIDATION_SQL}) v WHERE reason IS NOT NULL"

SCENARIO_VALUE_AT_TARGET_SQL = f"SELECT scenario_id, target_value FROM ({SCENARIO_VALIDATION_SQL}) v WHERE reason IS NULL"

SCENARIO_RAMP_SQL = f"""
WITH v AS (SELECT * FROM ({SCENARIO_VALIDATION_SQL}) x WHERE reason IS NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY county_name, state_name ORDER BY year) AS i FROM projected_features),
r AS (
  SELECT v.scenario_id, p.year, p.i, v.target_year AS y,
    v.target_value * v.percent / 100.0 / (v.target_year - 2020) AS k,
    CASE v.measure {' '.join(f"WHEN '{m}' THEN p.{m.lower()}" for m in MEASURES)} END AS original
  FROM v JOIN p ON p.county_name = v.county AND p.state_name = v.state
)
SELECT scenario_id, year, original, original - k * (i + 1) AS stepped,
  CASE WHEN original IS NOT NULL THEN greatest(original - k * (least(year, y) - 2020), 0.0) END AS to_target
FROM r
"""
