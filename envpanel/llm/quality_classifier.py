"""Reject bad documents by their own words and by how bad their site is.

A document's evidence is the sum of the log odds of the marks it has: words, and coarse measures
of its shape. Where kinds of bad documents are labelled, such as toxic ones, the kind with the most
evidence counts. Sites pass on what their documents have in common: a host's share of bad documents is
drawn toward the corpus's, a path's toward its host's, the more so the fewer documents there are.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from envpanel.llm import corpus

EDGES = re.compile(r"^\W+|\W+$")


def marks(text: str) -> set[str]:
    """The distinct words of a text, as they are and bare of case and edge symbols, and tenths of its shape."""
    words = text.split()
    distinct = set(words)
    found = distinct | {"=" + EDGES.sub("", w).lower() for w in distinct}
    if words:
        found |= {
            f"distinct words {10 * len(distinct) // min(len(words), 200)}",
            f"capitals {10 * sum(w.isupper() for w in words) // len(words)}",
            f"symbols at the end {10 * sum(not w[-1].isalnum() and w[-1] not in '.,' for w in words) // len(words)}",
        }
    return found


def learn(docs: DataFrame, labels: DataFrame, most_labels: int = 8_000, least_texts: int = 5, least_z: float = 5.0, least_odds: float = 20.0, least_kind_odds: float = 50.0) -> list[tuple[dict[str, float], float]]:
    """For bad texts, then for each kind of them: log odds of the marks, and the log odds of any text being such.

    ``docs`` has doc_id, text and path. ``labels`` has doc_id, bad, and a column for each kind of bad
    texts that is learned by itself too (all boolean): among all bad texts, the marks of one kind in a
    rare language wouldn't stand out. About ``most_labels`` labels are used, spread evenly over the
    paths. A mark counts if ``least_texts`` texts have it, its shares in such and other texts lie
    ``least_z`` standard errors apart, and such texts have it ``least_odds`` times as often (for a
    kind, ``least_kind_odds`` times). Marks of good texts don't count: one insult isn't made up for
    by many decent words.
    """
    kinds = ["bad", *(c for c in labels.columns if c not in ("doc_id", "bad"))]
    labelled = docs.select("doc_id", "path").join(labels.filter("bad is not null"), "doc_id").dropDuplicates(["doc_id"])
    chosen = corpus.even_sample(corpus.written(labelled, "labels"), "path", most_labels).select("doc_id", F.struct(*(F.col(k).cast("int").alias(k) for k in kinds)).alias("kinds"))
    texts = docs.join(F.broadcast(chosen), "doc_id").select("kinds", "text")
    of_text = corpus.map_texts(texts, lambda kinds, texts: {"kinds": kinds, "marks": [list(marks(t)) for t in texts]}, f"kinds struct<{', '.join(f'{k}: int' for k in kinds)}>, marks array<string>")
    of_text = corpus.written(of_text, "marks")
    counts = [x for k in kinds for x in (F.coalesce(F.sum(f"kinds.{k}"), F.lit(0)).alias(k), F.coalesce(F.sum(1 - F.col(f"kinds.{k}")), F.lit(0)).alias(f"not_{k}"))]
    totals = of_text.agg(*counts).first()
    counted = corpus.written(of_text.select("kinds", F.explode("marks").alias("mark")).groupBy("mark").agg(*counts).filter(F.col("bad") + F.col("not_bad") >= least_texts), "mark-counts")
    learned = []
    for k in kinds:
        such, others = totals[k], totals[f"not_{k}"]
        if not such or not others:
            learned.append(({}, -5.0))
            continue
        n = F.col(k) + F.col(f"not_{k}")
        share = (n + 1) / (such + others + 2)
        apart = F.abs(F.col(k) / such - F.col(f"not_{k}") / others) / F.sqrt(share * (1 - share) * (1 / such + 1 / others))
        telling = counted.filter((n >= least_texts) & (apart >= least_z)).collect()  # no more than the chosen texts have
        odds = {r["mark"]: (r[k] + 0.5) / (such + 1) * (others + 1) / (r[f"not_{k}"] + 0.5) for r in telling}
        learned.append(({m: math.log(x) for m, x in odds.items() if x >= (least_odds if k == "bad" else least_kind_odds)}, math.log(such / others)))
    return learned


def prior_strength(sites: DataFrame, *above: str, least: float = 10.0, most: float = 1e6) -> float:
    """How many documents of a site weigh as much as what is known of the level above it.

    ``sites`` has n, bad and the columns ``above``, which name each site's parent. Shares of bad documents
    that lie further apart than chance has them, site by site, make the prior weak; shares no further
    apart make it strong (``most``). The estimate equates the moments of a beta-binomial distribution.
    """
    parents = sites.groupBy(*above).agg(
        F.sum("n").alias("total"), (F.sum("bad") / F.sum("n")).alias("share"), (F.count("*") - 1).alias("free"),
        F.sum(F.col("n") * F.col("n")).alias("squares"), F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("spread"),
    )
    chance = F.col("share") * (1 - F.col("share"))
    beyond, room = parents.agg(
        F.sum(F.col("spread") - F.col("total") * F.col("share") * F.col("share") - chance * F.col("free")),
        F.sum(chance * (F.col("total") - F.col("squares") / F.col("total") - F.col("free"))),
    ).first()
    alike = beyond / room if room and room > 0 else 0.0
    return min(max(1 / alike - 1, least), most) if alike > 0 else most


def classify(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """Judge each row of ``docs`` (doc_id, text, and the columns ``host`` and ``path``).

    ``labels`` is that of :func:`learn`. Returns doc_id, host, path, evidence (log odds of being bad by the text alone), site_share (the
    path's share of bad documents after shrinking, see :func:`prior_strength`), p_bad and kept (p_bad below one half). A text without words,
    an empty or null one, is bad. Null hosts and paths are sites of their own. Without labels of
    both kinds only such texts are rejected.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col(host).cast("string").alias("host"), F.col(path).cast("string").alias("path"))
    shared = spark.sparkContext.broadcast(learn(docs.select("doc_id", "text", "path"), labels))

    def rows_of(rows: list[dict], texts: list[str]) -> dict[str, list]:
        evidence = [max(prior + sum(weights[m] for m in found & weights.keys()) for weights, prior in shared.value) if (found := marks(t)) else 20.0 for t in texts]
        return {"doc_id": [r["doc_id"] for r in rows], "host": [r["host"] for r in rows], "path": [r["path"] for r in rows], "evidence": [min(max(x, -20.0), 20.0) for x in evidence]}

    scored = corpus.map_texts(docs.select(F.struct("doc_id", "host", "path").alias("row"), "text"), rows_of, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, host string, path string, evidence double")
    scored = corpus.written(scored, "evidence")
    odds_to_p = lambda c: 1 / (1 + F.exp(-c))
    paths = scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(odds_to_p(F.col("evidence"))).alias("bad"))
    paths = corpus.written(paths.toDF("site_host", "site_path", "n", "bad"), "paths")
    of_hosts = Window.partitionBy("site_host")
    n, bad = paths.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0.0))).first()
    overall = (bad + 0.5) / (n + 1)
    for_hosts = prior_strength(paths.groupBy("site_host").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")))
    for_paths = prior_strength(paths, "site_host")
    of_host = (F.sum("bad").over(of_hosts) + for_hosts * overall) / (F.sum("n").over(of_hosts) + for_hosts)
    sites = paths.select("site_host", "site_path", ((F.col("bad") + for_paths * of_host) / (F.col("n") + for_paths)).alias("site_share"))
    log_odds = F.col("evidence") + F.log(F.col("site_share") / (1 - F.col("site_share"))) - math.log(overall / (1 - overall))
    joined = scored.join(sites, F.col("host").eqNullSafe(F.col("site_host")) & F.col("path").eqNullSafe(F.col("site_path")))
    return joined.select("doc_id", "host", "path", "evidence", "site_share", odds_to_p(log_odds).alias("p_bad")).withColumn("kept", F.col("p_bad") < 0.5)


def bad_labels(labels: DataFrame) -> DataFrame:
    """doc_id, bad (of low quality, or toxic) and, as a kind to be learned by itself, toxic."""
    return labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"), (F.col("toxic") == 1).alias("toxic"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents, taking a source as the host and its languages as paths."""
    return classify(corpus.table(spark, data_dir, "documents"), bad_labels(corpus.table(spark, data_dir, "labels")))
