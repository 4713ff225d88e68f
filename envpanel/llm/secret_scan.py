"""Find secrets in texts, scanning each distinct text once per version of the rules.

A ledger table holds the findings of every text that was ever scanned, under the text's SHA-256
and the rules' version. A run scans only the texts that the ledger lacks, adds them, and joins the
findings back to every row that has the text.
"""

from __future__ import annotations

import hashlib
import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.llm import corpus
from envpanel.session import job_path, path_exists


class Rule(NamedTuple):
    kind: str
    pattern: str
    group: int = 0  # the part whose length counts
    least: int = 1  # shorter matches are dropped after matching


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    # Published token formats: PEM private keys, JSON web tokens, and keys with a vendor's prefix.
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("prefixed", r"\b(ghp_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35})"),
)


def version(rules: tuple[Rule, ...]) -> str:
    return hashlib.sha256(json.dumps(rules).encode()).hexdigest()[:16]


def spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches as an array of (start, order, kind, end), in code points, end exclusive.

    Splitting at the matches gives the texts between them; a match starts where the pieces and
    matches before it end.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    sized = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    pieces = F.transform(F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), found.alias("hit"), sized.alias("sized")), lambda x: F.struct(
        F.length(x["before"]).alias("before"), F.length(x["hit"]).alias("hit"), F.length(x["sized"]).alias("sized")))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    placed = F.aggregate(
        F.filter(pieces, lambda x: x["hit"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, x: F.struct(
            (done["at"] + x["before"] + x["hit"]).alias("at"),
            F.when(x["sized"] >= rule.least, F.concat(done["spans"], F.array(F.struct(
                (done["at"] + x["before"]).alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), (done["at"] + x["before"] + x["hit"]).alias("end"),
            )))).otherwise(done["spans"]).alias("spans"),
        ),
    )["spans"]
    return F.when(text.rlike(rule.pattern), placed).otherwise(none)


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, blob (the text's SHA-256) and secrets, the spans found in each text by start and then by the rules' order.

    ``ledger`` is the path of the ledger table, made on first use; later runs over changed or new
    rows scan only texts that it lacks. Each rule's matches are leftmost and don't overlap. A text
    without secrets, an empty or a null one has an empty array.
    """
    spark, now = docs.sparkSession, version(rules)
    docs = corpus.id_and_text(docs, id_col, text_col).withColumn("blob", F.sha2("text", 256))
    unseen = docs.select("blob", "text")
    known = "blob string, secrets array<struct<start:int,order:int,kind:string,end:int>>, rules string"
    if path_exists(spark, ledger):
        unseen = unseen.join(spark.read.schema(known).parquet(ledger).filter(F.col("rules") == now), "blob", "left_anti")
    (
        unseen.dropDuplicates(["blob"])
        .select("blob", F.array_sort(F.concat(*(spans(F.col("text"), r, i) for i, r in enumerate(rules)))).alias("secrets"), F.lit(now).alias("rules"))
        .write.mode("append").parquet(ledger)
    )
    # Most texts have no secret; only the others take part in the join. A text scanned by two runs at once is there twice.
    findings = spark.read.schema(known).parquet(ledger).filter((F.col("rules") == now) & (F.size("secrets") > 0)).dropDuplicates(["blob"])
    return docs.select("doc_id", "blob").join(findings, "blob", "left").select("doc_id", "blob", F.coalesce("secrets", F.array().cast(findings.schema["secrets"].dataType)).alias("secrets"))


def redact(docs: DataFrame, secrets: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every span that :func:`find_secrets` returned for its doc_id and text replaced by ``mark``; overlapping spans give one mark.

    Rows that share a doc_id but not a text each lose their own secrets.
    """
    found = secrets.filter(F.size("secrets") > 0).dropDuplicates(["doc_id", "blob"]).select(F.col("doc_id").alias("__id"), F.col("blob").alias("__blob"), F.col("secrets").alias("__secrets"))
    text = F.col(text_col)
    done = F.aggregate("__secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), lambda done, x: F.struct(
        F.greatest(done["at"], x["end"]).alias("at"),
        F.when(x["start"] >= done["at"], F.concat(done["text"], F.substring(text, done["at"] + 1, x["start"] - done["at"]), F.lit(mark))).otherwise(done["text"]).alias("text"),
    ))
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["__id"]) & (F.sha2(text, 256) == found["__blob"]), "left").withColumn("__done", done)
    rest = F.substring(text, F.col("__done.at") + 1, F.length(text))
    return joined.withColumn(text_col, F.when(F.col("__done").isNull(), text).otherwise(F.concat(F.col("__done.text"), rest))).select(*docs.columns)


def of_kinds(secrets: Column, kinds: list[str]) -> Column:
    return F.filter(secrets, lambda x: x["kind"].isin(kinds))


def listed(secrets: Column) -> Column:
    """``kind:start:end`` of the spans, joined by commas."""
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def folder_ledger(spark: SparkSession, data_dir: str) -> str:
    """The ledger that all scans of the documents in ``data_dir`` share, so that a later one scans only what is new."""
    return job_path(spark, data_dir, "llm", "secret-ledger")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: how many of each common kind, and where they stand."""
    found = find_secrets(corpus.table(spark, data_dir, "documents"), folder_ledger(spark, data_dir))
    common = ["assign", "access", "hex"]
    return found.select(
        "doc_id", *(F.size(of_kinds(F.col("secrets"), [k])).cast("long").alias(f"n_{k}") for k in common),
        F.sha2(listed(of_kinds(F.col("secrets"), common)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )
