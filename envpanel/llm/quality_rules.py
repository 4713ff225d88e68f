"""Keep documents that read like trusted ones, by counts and hashed n-grams, with DataFrame functions only.

Words and word pairs are hashed into buckets. A document's score is the mean log ratio of its
buckets' shares in trusted texts and in the whole corpus. Trusted texts are weighted so that each
language and source has its share of the corpus; else the score would measure that share. What score
is enough follows, for each language, from trusted texts that the ratios weren't made from.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.llm import corpus

NO_SYMBOL = "[^#*$%&|<>]+"
WINDOW = 5
BUCKETS = 10_000
FOLDS = 4


def with_words(docs: DataFrame) -> DataFrame:
    """Add the words of the text and, for all that compares them, their hashes."""
    docs = docs.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    return docs.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))


def hashed_grams() -> Column:
    """Bucket of every word and of every two words in a row."""
    bucket = lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")
    pairs = F.transform(F.slice("hashes", 2, F.greatest(F.size("hashes") - 1, F.lit(0))), lambda h, i: bucket(F.xxhash64(F.get("hashes", i), h)))
    return F.concat(F.transform("hashes", bucket), pairs)


def with_counts(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to a :func:`with_words` frame.

    n_dup_lines: lines with a word that equal an earlier line. n_repeat_words: words inside 5-word
    windows that the text has twice or more, the first occurrence included.
    """
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(corpus.WORD))
    windows = F.transform(F.slice("hashes", 1, F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))), lambda h, i: F.xxhash64(h, *(F.get("hashes", i + k) for k in range(1, WINDOW))))
    docs = docs.withColumns({
        "n_words": F.size("words").cast("long"), "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace("text", NO_SYMBOL, "")).cast("long"), "lines": lines, "windows": windows,
    })
    # Equal windows stand side by side once sorted; most texts have none and aren't sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    docs = docs.withColumn("sorted", F.when(repeats, F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))))
    twin = lambda x, i: (x["hash"] == F.get("sorted", i - 1)["hash"]) | (x["hash"] == F.get("sorted", i + 1)["hash"])
    docs = docs.withColumn("places", F.sort_array(F.transform(F.filter("sorted", lambda x, i: F.coalesce(twin(x, i), F.lit(False))), lambda x: x["at"])))
    covered = F.aggregate("places", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda done, at: F.struct(
        (done["n"] + at + WINDOW - F.greatest(done["end"], at)).alias("n"), (at + WINDOW).alias("end")))["n"]
    return docs.withColumns({
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    }).drop("lines", "windows", "sorted", "places")


def texts_of(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``trusted``. Of the other texts hardly any is sent over the network.

    The ids are never broadcast, as they grow with the corpus.
    """
    ids = trusted.select("doc_id").distinct()
    return corpus.possibly_in(docs, ids).join(ids.hint("merge"), "doc_id").select(docs.columns)  # a semi-join would be moved before the filter


def weigh(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """All trusted texts with fold and weight (whole thousandths), written once.

    By weight, each language and source has the share of these texts that it has of ``docs``. Texts of
    one language and source weigh the same, so the weights are fitted on the numbers of such texts.
    """
    known = corpus.written(texts_of(docs, trusted), "trusted")
    cells = corpus.written(known.groupBy("lang", "source").agg(F.count("*").alias("n")), "cells").withColumn("weight", F.lit(1.0))
    for c in ("source", "lang"):
        cells = cells.join(docs.groupBy(c).agg(F.count("*").alias(f"{c}_size")), c)
    cells = corpus.written(cells, "cell-sizes")
    for c in ("source", "lang") * 3:  # fitting one share disturbs the other a little less each time
        sums = cells.groupBy(c).agg(F.sum(F.col("n") * F.col("weight")).alias("sum"))
        cells = corpus.written(cells.join(sums, c).withColumn("weight", F.col("weight") * F.col(f"{c}_size") / F.col("sum")).drop("sum"), "weights")
    n, total = cells.agg(F.sum("n"), F.sum(F.col("n") * F.col("weight"))).first()
    weight = F.round(F.col("weight") * (1000 * (n or 0) / (total or 1.0))).cast("long")
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).cast("int")
    return known.join(cells.select("lang", "source", weight.alias("weight")), ["lang", "source"]).withColumn("fold", fold)


def log_ratios(docs: DataFrame, chosen: DataFrame) -> np.ndarray:
    """For each bucket, the log ratio of its share in trusted texts and in all texts, one added to each count.

    ``chosen`` is the result of :func:`weigh`. Row k is made without the trusted texts of fold k, the
    last row with all. Without any, all ratios are 0.
    """
    # The outer explode, as the other makes Spark work out the buckets twice.
    buckets = lambda texts, *more: with_words(texts).select(*more, F.explode_outer(hashed_grams()).alias("bucket")).filter("bucket is not null")
    counts, folds = np.ones(BUCKETS), np.zeros((FOLDS, BUCKETS))
    for r in buckets(docs).groupBy("bucket").agg(F.count("*").alias("n")).collect():
        counts[r["bucket"]] += r["n"]
    for r in buckets(chosen, "fold", "weight").groupBy("fold", "bucket").agg(F.sum("weight").alias("weight")).collect():
        folds[r["fold"], r["bucket"]] = r["weight"] / 1000
    targets = np.vstack([folds.sum(axis=0) - folds, folds.sum(axis=0)]) + 1
    ratios = np.log(targets / targets.sum(axis=1, keepdims=True)) - np.log(counts / counts.sum())
    return ratios if folds.any() else np.zeros_like(ratios)


def mean_ratio(ratios: np.ndarray, row: Column | int = 0) -> Column:
    """The mean of the ratios of a text's grams, from the given row."""
    # One constant array of all buckets, so that scoring needs no join.
    flat = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios.ravel())), ",").cast("array<double>")
    return F.aggregate("grams", F.lit(0.0), lambda done, g: done + F.get(flat, g + row * BUCKETS)) / F.greatest(F.size("grams"), F.lit(1))


def least_scores(chosen: DataFrame, ratios: np.ndarray, lost: float, least_texts: int = 10) -> DataFrame:
    """lang and least: the score that all but a share ``lost`` of a language's trusted texts reach when held out.

    As few texts don't show their lower end, it is never above three standard deviations below their
    mean. Languages with under ``least_texts`` such texts have none.
    """
    held_out = with_words(chosen).filter(F.size("words") >= 10).withColumn("grams", hashed_grams())
    scores = held_out.select("lang", mean_ratio(ratios[:FOLDS], F.col("fold")).alias("score"))
    least = F.least(F.percentile_approx("score", lost, 10_000), F.avg("score") - 3 * F.stddev("score"))
    return corpus.written(scores.groupBy("lang").agg(least.alias("least"), F.count("*").alias("n")).filter(F.col("n") >= least_texts).select("lang", "least"), "least-scores")


def judge(docs: DataFrame, trusted: DataFrame, lost: float = 0.005, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Counts, score and verdict of every text, one row per row of ``docs``; ``trusted`` has the doc_id of trusted texts.

    base_failed: fewer than 10 words, or over a fifth of them in repeated windows. kept: not
    base_failed, and a score that is enough by :func:`least_scores`; in a language with too few trusted
    texts to tell, any score is. A null or empty text has no words and fails.
    """
    group = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    docs = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"), group(lang_col).alias("lang"), group(source_col).alias("source"))
    chosen = weigh(docs, trusted)
    ratios = log_ratios(docs, chosen)
    least = least_scores(chosen, ratios, lost)
    scored = with_counts(with_words(docs)).withColumn("grams", hashed_grams())
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    scored = scored.select("doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), mean_ratio(ratios[FOLDS:]).alias("score"))
    enough = F.coalesce(F.col("score") >= F.col("least"), F.lit(True))
    return scored.join(F.broadcast(least), "lang", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & enough).alias("kept"), "score")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents against those labelled as good and not toxic."""
    labels = corpus.table(spark, data_dir, "labels")
    return judge(corpus.table(spark, data_dir, "documents"), labels.filter("quality = 1 and toxic = 0"))
