"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage reads what the one before it wrote. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.llm import corpus, decontaminate, near_duplicates, piece_encoding, quality_classifier, secret_scan


def drop_bad(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labels, doesn't reject."""
    judged = quality_classifier.classify(docs, quality_classifier.bad_labels(corpus.table(spark, sf_dir, "labels")))
    return docs.join(judged.filter(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest doc_id."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.filter(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontaminate.find_passages(docs, corpus.table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret; n_chars, if there is one, follows the new text."""
    found = secret_scan.find_secrets(docs, secret_scan.folder_ledger(spark, sf_dir))
    clean = secret_scan.redact(docs, found)
    return clean.select(*[F.length("text").cast(clean.schema[c].dataType).alias(c) if c == "n_chars" else c for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and token_ids of every document that is left."""
    return piece_encoding.encode_texts(docs)


STAGES = [
    ("quality classifier", drop_bad),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, writing each stage's result to the shared folder."""
    docs = corpus.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = corpus.written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
