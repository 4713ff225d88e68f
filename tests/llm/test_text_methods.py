"""How the text operators work inside: compact sequences, cut archives, shared ledgers, priors and samples.

All texts, secrets and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import io
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from envpanel.llm import language_model, quality_classifier, quality_rules, secret_scan, warc

RNG = np.random.default_rng(3)


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], list(range(300)), [0, 2**40], "random", "gaps"])
def test_single_values_and_successors_of_a_compact_sequence(values):
    if isinstance(values, str):
        values = np.sort(RNG.integers(0, 10**9 if values == "gaps" else 5000, 3000))
    values = np.array(values, np.int64)
    packed = language_model.EliasFano.of(values)
    assert packed.at(np.arange(len(values))).tolist() == values.tolist()
    first = RNG.integers(0, len(values) + 1, 500)
    last = np.minimum(first + RNG.integers(0, 90, 500), len(values))
    wanted = RNG.integers(-1, (values[-1] if len(values) else 0) + 2, 500)
    assert packed.successor(first, last, wanted).tolist() == [a + int(np.searchsorted(values[a:b], v)) for a, b, v in zip(first, last, wanted, strict=True)]


def test_a_pair_outside_the_trie_is_an_error():
    trie = language_model.Trie(np.array([0, 0, 2]), np.array([1, 2, 0]), 3, np.array([-1.0, -2.0, -3.0]))
    assert trie.log10(np.array([2, 0, 0]), np.array([0, 2, 1])).tolist() == [-3.0, -2.0, -1.0]
    for pair in ((1, 0), (0, 0), (2, 1)):
        with pytest.raises(KeyError):
            trie.log10(np.array([pair[0]]), np.array([pair[1]]))


def test_an_archive_cut_anywhere_in_its_last_record_is_an_error():
    def member(i: int) -> bytes:
        packer, text = zlib.compressobj(wbits=31), f"page {i}".encode()
        return packer.compress(warc.record(i, "u", text, hashlib.sha256(text).hexdigest(), None, "2020-01-01T00:00:00Z")) + packer.flush()

    one, two = member(1), member(2)
    assert len(list(warc.members(io.BytesIO(one + two)))) == 2
    for cut in range(1, len(two)):
        with pytest.raises(EOFError):
            list(warc.members(io.BytesIO(one + two[:cut])))


def test_an_archive_without_its_last_record_is_an_error(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "a"), (2, "u", "b")], "page_id long, url string, html string")
    archives = warc.write_archives(warc.mark_revisits(pages), scratch)
    assert warc.read_archives(archives).count() == 2
    with pytest.raises(Exception, match="records instead of"):
        warc.read_archives(archives.withColumn("records", F.col("records") + 1)).collect()


def test_rows_that_share_a_key_lose_their_own_secrets(spark, scratch):
    docs = spark.createDataFrame([(1, "secret=abcdefgh and more"), (1, "well, a secret=12345678"), (1, "no such thing"), (None, "token=abcdefgh")], "doc_id long, text string")
    clean = secret_scan.redact(docs, secret_scan.find_secrets(docs, f"{scratch}/ledger"))
    assert sorted(r.text for r in clean.collect()) == ["[SECRET]", "[SECRET] and more", "no such thing", "well, a [SECRET]"]


def test_a_second_scan_of_a_folder_finds_its_texts_in_the_ledger(spark, scratch):
    spark.createDataFrame([(1, "secret=abcdefgh"), (2, "x"), (3, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    first = sorted(secret_scan.document_secrets(spark, scratch).collect())
    ledger = secret_scan.folder_ledger(spark, scratch)
    assert spark.read.parquet(ledger).count() == 3
    assert sorted(secret_scan.document_secrets(spark, scratch).collect()) == first
    assert spark.read.parquet(ledger).count() == 3


@pytest.mark.parametrize("strength", [20.0, 300.0])
def test_a_prior_is_as_strong_as_the_sites_are_alike(spark, strength):
    rows = []
    for parent, share in (("a", 0.1), ("b", 0.4)):
        for _ in range(1500):
            n = int(RNG.integers(20, 400))
            rows.append((parent, n, float(RNG.binomial(n, RNG.beta(share * strength, (1 - share) * strength)))))
    sites = spark.createDataFrame(rows, "parent string, n long, bad double")
    assert quality_classifier.prior_strength(sites, "parent") == pytest.approx(strength, rel=0.25)
    assert quality_classifier.prior_strength(sites.withColumn("bad", F.col("n") * 0.25)) == 1e6
    assert quality_classifier.prior_strength(sites.limit(0)) == 1e6


def test_every_trusted_text_counts_by_its_language_and_source(spark):
    # Made up for the test: a third of the trusted texts come from a source that has half of all texts.
    docs = spark.range(24_000).selectExpr("id doc_id", "'some words of a text' text", "'en' lang", "if(id % 2 = 0, 'a', 'b') source")
    chosen = quality_rules.weigh(docs, docs.filter("source = 'b' or id % 4 = 0"))
    got = {r.source: (r.n, r.weight) for r in chosen.groupBy("source").agg(F.count("*").alias("n"), F.sum("weight").alias("weight")).collect()}
    assert {s: n for s, (n, _) in got.items()} == {"a": 6_000, "b": 12_000} and got["a"][1] == got["b"][1] == 9_000_000


def test_texts_that_are_not_trusted_are_left_out_before_the_shuffle(spark):
    docs = spark.range(300).selectExpr("id as doc_id", "concat('text ', id) as text")
    found = quality_rules.texts_of(docs, spark.range(0, 300, 7).selectExpr("id as doc_id").union(spark.range(8).selectExpr("id * 1000 as doc_id")))
    assert {r.doc_id for r in found.collect()} == set(range(0, 300, 7)) and found.count() == 43
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("SortMergeJoin") < plan.index("getbit")
