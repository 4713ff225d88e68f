"""Long-term trends of annual values that outliers don't sway: median slopes and rank tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def robust_trends(annual: DataFrame, series: list[str], least_z: float = 1.96) -> DataFrame:
    """Per series with two years or more: years, slope (the median over all pairs of years), score, z and trend.

    ``annual`` has the series' keys, year and value, one row for each year. The score counts pairs of years that
    rise minus those that fall; z sets it against what chance would give, ties allowed for. A
    series has no more values than the calendar has years, so its pairs stay inside one row.
    """
    values = annual.where("value is not null").groupBy(*series).agg(F.array_sort(F.collect_list(F.struct("year", "value"))).alias("v")).where(F.size("v") > 1)
    later = lambda x, i: F.transform(F.filter("v", lambda y: y["year"] > x["year"]), lambda y: (y["value"] - x["value"]) / (y["year"] - x["year"]))
    slopes = values.select(
        *series, F.size("v").cast("bigint").alias("years"), F.array_sort(F.flatten(F.transform("v", later))).alias("s"),
        # Each of t equal values adds a t-th of what the set of them takes off the variance.
        F.aggregate(F.transform("v", lambda x: F.size(F.filter("v", lambda y: y["value"] == x["value"])).cast("bigint")), F.lit(0).cast("bigint"), lambda sum_, t: sum_ + (t - 1) * (2 * t + 5)).alias("tied"),
    )
    middle = lambda up: F.element_at("s", F.floor((F.size("s") + up) / 2).cast("int"))
    n, score = F.col("years"), F.col("score")
    scored = slopes.select(
        *series, "years", ((middle(1) + middle(2)) / 2).alias("slope"),
        F.aggregate("s", F.lit(0).cast("bigint"), lambda sum_, x: sum_ + F.signum(x).cast("bigint")).alias("score"),
        ((n * (n - 1) * (2 * n + 5) - F.col("tied")) / 18).alias("variance"),
    )
    z = F.when(score == 0, F.lit(0.0)).otherwise((score - F.signum(score.cast("double"))) / F.sqrt("variance"))
    trend = F.when(F.col("z") > least_z, "rising").when(F.col("z") < -least_z, "falling").otherwise("none")
    return scored.withColumn("z", z).select(*series, "years", "slope", "score", "z", trend.alias("trend"))
