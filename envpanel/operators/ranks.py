"""Ranks with shared ties, and correlations built on them, without sorting a whole column in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envpanel.sources.tables import write_table


def shared_ranks(values: DataFrame, series: list[str], value: str, path: str, ranges: int = 64) -> DataFrame:
    """Each distinct value of each series with its ``rank``; equal values share the mean of their ranks.

    ``values`` holds the series' keys, the value and ``n``, how often it occurs (rows may repeat).
    The distinct values are cut into ``ranges`` ranges, written to ``path``; each range counts by
    itself, and what lies in the ranges before is added.
    """
    counts = values.groupBy(*series, value).agg(F.sum("n").alias("n"))
    cut = write_table(counts.repartitionByRange(ranges, *series, value).withColumn("range", F.spark_partition_id()), path)
    before = Window.partitionBy(*series).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    lower = cut.groupBy(*series, "range").agg(F.sum("n").alias("m")).select(*series, "range", F.coalesce(F.sum("m").over(before), F.lit(0)).alias("lower"))
    upto = Window.partitionBy(*series, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = cut.withColumn("upto", F.sum("n").over(upto)).join(lower, [*series, "range"])
    return ranked.select(*series, value, (F.col("lower") + F.col("upto") - (F.col("n") - 1) / 2).alias("rank"))


def _bounded(correlation: Column, known: Column) -> Column:
    return F.when(known, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)))


def correlations(rows: DataFrame, features: list[str], labels: list[str], path: str) -> DataFrame:
    """Pearson and rank correlation of every feature with every label: feature, label, rows, correlation, rank_correlation.

    A pair counts the rows where both are present, and values are ranked within these rows. Both
    figures are NULL with fewer than two rows or where a column is constant over them.
    """
    long = rows.select(*features, *labels).unpivot(labels, features, "feature", "x").where("x is not null").unpivot(["feature", "x"], labels, "label", "y").where("y is not null")
    pairs = write_table(long.groupBy("feature", "label", "x", "y").agg(F.count("*").alias("n")), f"{path}/pairs")
    of_pair = ["feature", "label"]
    either = pairs.select(*of_pair, F.lit("x").alias("side"), F.col("x").alias("value"), "n").union(pairs.select(*of_pair, F.lit("y"), "y", "n"))
    ranks = shared_ranks(either, [*of_pair, "side"], "value", f"{path}/ranks")
    rank_of = {s: ranks.where(F.col("side") == s).select(*of_pair, F.col("value").alias(s), F.col("rank").alias(f"rank_{s}")) for s in "xy"}
    sizes = pairs.groupBy(*of_pair).agg(
        F.sum("n").alias("rows"), (F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("mean_x"), (F.sum(F.col("n") * F.col("y")) / F.sum("n")).alias("mean_y"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"),
    )
    # Centred on known means, so that large values don't cancel out.
    ranked = pairs.join(rank_of["x"], [*of_pair, "x"]).join(rank_of["y"], [*of_pair, "y"]).join(F.broadcast(sizes), of_pair)
    n, middle = F.col("n"), (F.col("rows") + 1) / 2
    sides = {"correlation": (F.col("x") - F.col("mean_x"), F.col("y") - F.col("mean_y")), "rank_correlation": (F.col("rank_x") - middle, F.col("rank_y") - middle)}
    found = ranked.groupBy(*of_pair, "rows").agg(*[
        _bounded(F.sum(n * a * b) / F.sqrt(F.sum(n * a * a)) / F.sqrt(F.sum(n * b * b)), F.first("varies")).alias(name) for name, (a, b) in sides.items()
    ])
    grid = rows.sparkSession.createDataFrame([(f, label) for f in features for label in labels], "feature string, label string")
    return grid.join(found, of_pair, "left").select(*of_pair, F.coalesce("rows", F.lit(0)).alias("rows"), *sides)
