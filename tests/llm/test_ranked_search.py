"""Ranked search against a plain scoring of every pair. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from envpanel.llm import ranked_search
from tests.llm.sql import sql_rows

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
RNG = random.Random(11)
WORDS = ["the", "of", "storm", "Été", "x1", "日本語", "rare", *("w%d" % i for i in range(60))]


def text(n: int) -> str:
    return " ".join(RNG.choice(WORDS[: RNG.randint(1, len(WORDS))]) for _ in range(n))


TEXTS = [None, "", " ,.; ", "THE the-The", "storm" * 3, "x1,X1.x1", *(text(RNG.randint(1, 80)) for _ in range(120)), text(20_000), *["storm of the rare"] * 40]
ITEMS = [(0, "The storm, the STORM of rare x1"), (1, None), (2, ""), (3, "nowhere seen"), (4, "été 日本語 w1 w2 w3"), (5, "of"), (6, "w9 w8"), (6, "w8"), (None, "the")]


def terms(value: str | None) -> list[str]:
    return TERMS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))


def expected(texts: list, most: int) -> set:
    held = {i: Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    lengths = {i: sum(c.values()) for i, c in held.items()}
    total, df = sum(lengths.values()), Counter(t for c in held.values() for t in c)
    asked: dict[int, list[str]] = {}
    for item, value in ITEMS:
        if item is not None:
            asked.setdefault(item, []).extend(terms(value))
    found = set()
    for item, wanted in asked.items():
        scores = []
        for doc, counts in held.items():
            m = 75 + 25 * lengths[doc] * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in wanted)
            scores += [(-score, doc)] if score else []
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)}
    return found


@pytest.mark.parametrize("most_postings", [2_000_000, 6])
def test_ranks_equal_those_of_scoring_all_pairs(spark, most_postings):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(TEXTS)] + [(None, "the storm", "x", 1)], "doc_id long, text string, terms string, rank int").repartition(5)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    ranked = ranked_search.rank_documents(docs, items, most=7, most_postings=most_postings)
    assert {tuple(r) for r in ranked.collect()} == expected(TEXTS, 7)


def test_empty_tables_give_no_ranks(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert ranked_search.rank_documents(docs, items).count() == 0
    assert ranked_search.rank_documents(items.select(items.item_id.alias("doc_id"), "text"), docs.select(docs.doc_id.alias("item_id"), "text")).count() == 0


def test_the_job_equals_its_sql(spark, odd):
    assert {tuple(r) for r in ranked_search.ranked_documents(spark, odd).collect()} == sql_rows(odd, ranked_search.RANKED_DOCUMENTS_SQL)
