"""Near-duplicate blocks and benchmark passages against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from envpanel.llm import decontaminate, near_duplicates

RNG = random.Random(31)
VOCABULARY = ["".join(RNG.choice("abdeilnorst") for _ in range(RNG.randint(2, 7))) for _ in range(300)]


def prose(n: int) -> list[str]:
    return [RNG.choice(VOCABULARY) for _ in range(n)]


def test_sets_are_not_copied_for_every_block_of_a_large_group(spark):
    apart = set(range(0, 6000, 600))  # ten classes that aren't joined with the other 5,990
    rows = [(i, 0, i if i in apart else 1) for i in range(6000)] + [(7000 + i, 7000, 7000) for i in range(50)] + [(8000, 8000, 8000), (8001, 8000, 8001)]
    blocks = near_duplicates.blocks_between_parts(spark.createDataFrame(rows, "doc_id long, component long, joined long")).collect()
    copies = Counter(r.doc_id for r in blocks)
    assert {i for i in copies if copies[i] > 1} <= apart and len(copies) == 6000
    assert sum(copies.values()) < 2 * 6000
    of = {i: {(r.first, r.second) for r in blocks if r.doc_id == i} for i in apart}
    every = {(r.doc_id, (r.first, r.second)) for r in blocks}
    met = {(a, i) for i, block in every for a in apart if block in of[a]}
    assert met >= {(a, i) for a in apart for i in range(6000)}


def test_thousands_of_near_copies_become_one_group(spark):
    base = prose(80)
    rows = []
    for i in range(3000):
        words = list(base)
        words[RNG.randrange(80)] = f"changed{i}"
        rows.append((i, " ".join(words)))
    rows += [(5000 + i, " ".join(base[:40] + prose(40))) for i in range(20)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), size=3, threshold=0.85)
    assert {r.doc_id for r in found.filter("kept").collect()} == {0, *range(5000, 5020)}


def brute_force(docs: list, items: list) -> set:
    def words(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (text or "").lower())

    found = set()
    for item, value in items:
        wanted = words(value)
        size = min(5, len(wanted))
        if not wanted:
            continue
        own = Counter(tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1))
        for doc, text in docs:
            held = words(text)
            held = [tuple(held[i : i + size]) for i in range(len(held) - size + 1)]
            for start in range(max(1, len(held) - own.total() + 1)):
                window = Counter(held[start : start + own.total()])
                if window and (window & own).total() >= 0.8 * (window | own).total():
                    found.add((doc, item))
                    break
    return found


def test_passages_equal_brute_force(spark):
    items = [(i, " ".join(prose(30))) for i in range(40)]  # all as long as each other
    items += [(50, "Solitary"), (51, "two words"), (52, "three plain words"), (53, "now four plain words"), (54, "and five plain words here"), (55, None), (56, " ,. "), (57, "一整句話沒有空格"), (58, items[0][1]), (54, "and five plain words here")]
    docs = [(0, None), (1, ""), (2, "SOLITARY, two: words"), (3, "three plain words and five plain words here"), (4, "now four plain"), (5, "前文 一整句話沒有空格。後文"), (6, "two  three words")]
    for i in range(60):
        passage = items[i % 40][1].split()
        for _ in range(i % 4):
            passage[RNG.choice([0, -1, len(passage) // 2])] = "other"
        docs.append((10 + i, " ".join(prose(RNG.randint(0, 60)) + passage + prose(RNG.randint(0, 60)))))
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n int").repartition(3)
    for most in (10**6, 0):
        got = decontaminate.find_passages(frame, spark.createDataFrame(items, "item_id long, text string"), most_broadcast=most).collect()
        assert {(r.doc_id, r.item_id) for r in got} == brute_force(docs, items) and len(got) == len({(r.doc_id, r.item_id) for r in got})


def test_passages_of_empty_tables(spark):
    none, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert decontaminate.find_passages(none, items).count() == 0
    assert decontaminate.find_passages(items.selectExpr("item_id as doc_id", "text"), none.selectExpr("doc_id as item_id", "text")).count() == 0
