"""What-if scenarios: cut one pollutant of a county's projected features and predict again.

A scenario names a county and state (exact text), a target year, a model
measure (exact name) and a percent. Its county rows are that county's
projected years in year order, numbered ``i = 1, 2, ...``. With ``V`` the
measure's value in the target year ``Y`` and ``k = V * p / 100 / (Y - base)``:

* ``stepped`` (the project's ramp) is ``v - k * (i + 1)``: the base year already
  loses ``2k`` and later values can go negative;
* ``to_target`` is ``max(v - k * (min(year, Y) - base), 0)``.

Whole tables of scenarios are evaluated at once: each step is a join on the
county key, with the projected side broadcast only after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envpanel.constants import BASE_YEAR, KEYS, MEASURES

# Reasons a scenario is rejected, in the order they are checked.
REASONS = ["missing_field", "unknown_measure", "unknown_county", "base_year", "unknown_year", "missing_value"]


def projected_rows(projected: DataFrame) -> DataFrame:
    """Projected wide rows (``County_Name``, ``State_Name``, ``year``, features) numbered by year within each county."""
    w = Window.partitionBy(*KEYS).orderBy("year")
    return projected.withColumn("i", F.row_number().over(w))


def projected_long(projected: DataFrame) -> DataFrame:
    """One row per county, year and measure, NULL values kept."""
    return projected.unpivot([*KEYS, "year"], MEASURES, "measure", "value")


def validate(scenarios: DataFrame, projected: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Scenarios with ``reason`` (the first failed check, NULL when accepted) and ``target_value``."""
    counties = projected.select(
        F.col(KEYS[0]).alias("county"), F.col(KEYS[1]).alias("state")
    ).distinct().withColumn("__known", F.lit(True))
    targets = projected_long(projected).select(
        F.col(KEYS[0]).alias("county"), F.col(KEYS[1]).alias("state"),
        F.col("year").alias("target_year"), "measure",
        F.lit(True).alias("__has_year"), F.col("value").alias("target_value"),
    )
    s = scenarios.join(counties, ["county", "state"], "left").join(targets, ["county", "state", "target_year", "measure"], "left")
    missing = F.lit(False)
    for c in ("county", "state", "target_year", "measure", "percent"):
        missing = missing | F.col(c).isNull()
    reason = (
        F.when(missing, "missing_field")
        .when(~F.col("measure").isin(MEASURES), "unknown_measure")
        .when(F.col("__known").isNull(), "unknown_county")
        .when(F.col("target_year") == base_year, "base_year")
        .when(F.col("__has_year").isNull(), "unknown_year")
        .when(F.col("target_value").isNull(), "missing_value")
    )
    return s.select(*scenarios.columns, reason.alias("reason"), "target_value")


def rejects(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select("scenario_id", "reason")


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull()).drop("reason")


def _measure_value(measure: Column) -> Column:
    out = None
    for m in MEASURES:
        out = (F.when if out is None else out.when)(measure == m, F.col(m))
    return out


def ramp(accepted_scenarios: DataFrame, projected: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Each accepted scenario joined to its county rows, with ``original``, ``stepped``, ``to_target``.

    Keeps the county row's features so that callers can replace the scenario measure.
    """
    rows = projected_rows(projected).withColumnRenamed(KEYS[0], "county").withColumnRenamed(KEYS[1], "state")
    j = accepted_scenarios.join(rows, ["county", "state"], "inner")
    v = _measure_value(F.col("measure"))
    y = F.col("target_year")
    k = F.col("target_value") * F.col("percent") / F.lit(100.0) / (y - F.lit(base_year))
    stepped = v - k * (F.col("i") + F.lit(1))
    to_target = F.greatest(v - k * (F.least(F.col("year"), y) - F.lit(base_year)), F.lit(0.0))
    return j.select(
        "*", v.alias("original"), stepped.alias("stepped"),
        F.when(v.isNotNull(), to_target).alias("to_target"),
    )


def apply_cut(ramped: DataFrame, cut: str = "stepped", keep: tuple[str, ...] = ()) -> DataFrame:
    """The county rows' features with the scenario measure replaced by its ``cut`` value, and the columns ``keep``."""
    return ramped.select(
        "scenario_id", "year", *keep,
        *[F.when(F.col("measure") == m, F.col(cut)).otherwise(F.col(m)).alias(m) for m in MEASURES],
    )


def cut_each(projected: DataFrame, measures: list[str], percent: float, target_year: int, base_year: int = BASE_YEAR) -> DataFrame:
    """Every projected row as it is (``cut`` NULL) and once for each of ``measures`` cut alone, to its target in ``target_year``.

    A measure without a value in the county's target year isn't cut.
    """
    at_target = projected.where(F.col("year") == target_year).select(*KEYS, *[F.col(m).alias(f"__{m}") for m in measures])
    share = (F.least(F.col("year"), F.lit(target_year)) - base_year) * (percent / 100 / (target_year - base_year))

    def version(cut: str | None) -> Column:
        value = lambda m: F.greatest(F.col(m) - F.col(f"__{m}") * share, F.lit(0.0)) if m == cut else F.col(m)
        return F.struct(F.lit(cut).cast("string").alias("cut"), *[value(m).alias(m) for m in MEASURES])

    versions = F.array(version(None), *[F.when(F.col(f"__{m}").isNotNull(), version(m)) for m in measures])
    return projected.join(at_target, KEYS, "left").select(*KEYS, "year", F.explode(versions).alias("v")).where("v is not null").select(*KEYS, "year", "v.*")


def exact_sum(value: Column) -> Column:
    """A sum that doesn't depend on the order of its terms, to twelve places."""
    return F.sum(value.cast("decimal(32,12)"))


def rank_cuts(scored: DataFrame, measures: list[str], prediction: str) -> DataFrame:
    """Per county, the cuts of :func:`cut_each` ranked by the predicted disasters that each avoids over all years."""
    same_row = Window.partitionBy(*KEYS, "year")
    base = F.max(F.when(F.col("cut").isNull(), F.col(prediction))).over(same_row)
    totals = scored.withColumn("base", base).where("cut is not null and base is not null").groupBy(*KEYS, F.col("cut").alias("measure")).agg(
        F.count("*").alias("years"), exact_sum(F.col("base")).cast("double").alias("baseline_disasters"),
        exact_sum(F.col("base") - F.col(prediction)).cast("double").alias("avoided"),
    )
    order = F.array_position(F.array(*map(F.lit, measures)), F.col("measure"))
    rank = F.row_number().over(Window.partitionBy(*KEYS).orderBy(F.desc("avoided"), order))
    return totals.select(*KEYS, "measure", "years", "baseline_disasters", "avoided", rank.alias("rank"))


def json_documents(predictions: DataFrame, value_columns: list[str]) -> DataFrame:
    """One JSON object per scenario: keys are years as text, ascending; values are objects of the
    given columns, NULL written as null. Each group holds one scenario's projected years."""
    entry = F.struct(
        F.col("year").cast("string").alias("key"),
        F.struct(*[F.col(c) for c in value_columns]).alias("value"),
    )
    docs = predictions.groupBy("scenario_id").agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    return docs.select(
        "scenario_id",
        F.to_json(F.map_from_entries("entries"), {"ignoreNullFields": "false"}).alias("document"),
    )
