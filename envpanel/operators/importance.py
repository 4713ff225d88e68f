"""How much a fitted model relies on each feature: its loss of fit when that feature's values change places."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envpanel.operators.ranks import shared_ranks
from envpanel.operators.scenarios import exact_sum


def exchange_each(rows: DataFrame, keys: list[str], features: list[str], path: str, repeats: int = 5, seed: int = 614) -> DataFrame:
    """Every row as it is (``shuffled`` NULL), and ``repeats`` times for each feature with another row's value of it alone.

    In each repeat the rows stand in an order of their own, drawn from a hash of their keys, which must
    be unique. Each row gets the value of the one before it and the first that of the last, so every
    value is used once. Places are counted range by range, with intermediate rows in ``path``.
    """
    n = rows.count()
    turns = rows.withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    turns = turns.withColumn("draw", F.md5(F.to_json(F.struct(F.lit(seed).alias("seed"), "turn", *keys))))
    ranked = shared_ranks(turns.select("turn", "draw", F.lit(1).alias("n")), ["turn"], "draw", path)
    placed = turns.join(ranked.select("turn", "draw", F.col("rank").cast("long").alias("place")), ["turn", "draw"])
    givers = placed.select("turn", (F.col("place") % n + 1).alias("place"), *[F.col(f).alias(f"__{f}") for f in features])

    def version(shuffled: str) -> Column:
        values = [F.col(f"__{f}" if f == shuffled else f).alias(f) for f in features]
        return F.struct(F.lit(shuffled).alias("shuffled"), *values)

    others = [c for c in rows.columns if c not in features]
    changed = placed.join(givers, ["turn", "place"]).select(*others, F.explode(F.array(*map(version, features))).alias("v")).select(*others, "v.*")
    return rows.select(*others, F.lit(None).cast("string").alias("shuffled"), *features).unionByName(changed)


def feature_importance(model: PipelineModel, rows: DataFrame, keys: list[str], features: list[str], label: str, path: str) -> DataFrame:
    """Per feature the model's R-squared on ``rows``, the mean one with its values exchanged, their difference and its rank.

    All versions of the rows are scored in one pass and only sums leave it. These are exact, so that a
    feature with one value everywhere gets 0. With a constant label every R-squared is 0.
    """
    y = F.col(label).cast("double")
    spread = rows.agg(F.when(F.min(y) < F.max(y), F.var_pop(y))).first()[0]
    error = y - F.col("prediction")
    scored = model.transform(exchange_each(rows, keys, features, path))
    losses = scored.groupBy("shuffled").agg((exact_sum(error * error).cast("double") / F.count("*")).alias("loss"))
    fit = losses.select("shuffled", (1 - F.col("loss") / spread if spread else F.lit(0.0)).alias("fit"))
    whole = F.max(F.when(F.col("shuffled").isNull(), F.col("fit"))).over(Window.partitionBy())  # of a row for each feature and one more
    both = fit.withColumn("r2", whole).where("shuffled is not null")
    order = F.array_position(F.array(*map(F.lit, features)), F.col("feature"))
    return both.select(
        F.col("shuffled").alias("feature"), "r2", F.col("fit").alias("shuffled_r2"), F.round(F.col("r2") - F.col("fit"), 12).alias("importance"),
    ).withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), order)))
