"""The filter audit and its tries against plain loops. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from envpanel.llm import filter_audit, text_trie
from tests.llm.sql import sql_rows

RNG = random.Random(12)
HEADER = "Licensed to everyone under the same long header, word for word. " * 30
TEXTS = [
    None, "", "", " ", "a", "ab", "abc", "ab", "b", "é", "è", "A|B", *["the same text"] * 60, *(HEADER + str(RNG.randint(0, 40)) for _ in range(80)),
    *(" ".join(RNG.choice("abcdefgh") * RNG.randint(1, 3) for _ in range(RNG.randint(150, 260))) for _ in range(30)), " ".join(f"W{i}" for i in range(300)), " ".join(f"w{i}" for i in range(300)),
]


def copies(rows: list[tuple]) -> set:
    least: dict[str, int] = {}
    for doc, text in rows:
        if doc is not None:
            least[text or ""] = min(doc, least.get(text or "", doc))
    return {(doc, doc is not None and doc > least[text or ""]) for doc, text in rows}


def test_tries_tell_copies_whatever_their_ranges(spark):
    rows = list(enumerate(TEXTS))
    RNG.shuffle(rows)
    rows += [(3, " "), (None, "ab"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").fillna("", "text").repartition(6)
    for range_bytes, trie_bytes in ((1 << 26, 1 << 26), (4000, 1 << 26), (4000, 2000), (1 << 26, 1)):
        marked = text_trie.mark_copies(docs, len, "n_bytes", range_bytes, trie_bytes).collect()
        assert {(r.doc_id, r.copy) for r in marked} == copies(rows)
        assert Counter((r.doc_id, r.n_bytes) for r in marked) == Counter((doc, len((text or "").encode())) for doc, text in rows)


def test_every_order_counts_what_applying_it_gives(spark):
    parts = [None, "", "p", "q"]
    rows = [(i, t, parts[i % 4], 1) for i, t in enumerate(TEXTS)]
    labels = [(i, RNG.choice([0, 1, None]), RNG.choice([0, 1, None])) for i in range(0, len(TEXTS), 2)] + [(0, 1, 1), (10**6, 1, 1)]
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string, source string, mask int").repartition(4), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    good, toxic = ({r[0] for r in labels if r[k] == 1} for k in (1, 2))
    copied = dict(copies(list(enumerate(TEXTS))))

    def fails(i: int) -> str:
        text = TEXTS[i] or ""
        words = text.split()
        checks = {"A": len(words) < 200, "B": 2 * len(set(words)) < len(words), "C": sum("A" <= c <= "Z" for c in text) > len(text) / 50, "D": any(c in text for c in "#$%&*|"), "E": copied[i]}
        return "".join(k for k, bad in checks.items() if bad)

    failed, want = [fails(i) for i in range(len(TEXTS))], {}
    for part in ("", "p", "q"):
        own, removed_by = [i for i, r in enumerate(rows) if (r[2] or "") == part], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in failed[i]]
                redundant = sum(name in failed[i] for i in own) - len(gone)
                left = [i for i in left if name not in failed[i]]
                removed_by[name] += len(gone)
                want[part, order, step] = [len(left), len(gone), redundant, sum(failed[i] == name for i in own), len(good & {*gone}), len(toxic & {*gone})]
        for (p, order, step), counts in want.items():
            if p == part:
                counts.append(removed_by[order[step - 1]])
    got = {(r[0], r[1], r[2]): list(r[3:]) for r in filter_audit.audit_filters(docs, marks).collect()}
    assert got == want
    assert filter_audit.audit_filters(docs.limit(0), marks).count() == 0


def test_the_job_equals_its_sql(spark, odd):
    assert {tuple(r) for r in filter_audit.document_filter_audit(spark, odd).collect()} == sql_rows(odd, filter_audit.FILTER_AUDIT_SQL)
