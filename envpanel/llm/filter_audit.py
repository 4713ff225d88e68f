"""How text filters overlap: what each removes, alone and after the others, in every order of applying them.

Each document becomes a mask of the filters that it fails. Copies of other documents are told by
radix tries. The masks are counted for each part of the corpus, and these few counts give the
result for every order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.llm import corpus
from envpanel.llm.text_trie import mark_copies

NOT_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)
SYMBOLS = b"#$%&*|"

# What fails a filter, given the text as UTF-8 and its words. A copy of a document with a smaller id fails a further filter.
FILTERS: dict[str, Callable[[bytes, list[bytes]], bool]] = {
    "A": lambda text, words: len(words) < 200,
    "B": lambda text, words: 100 * len(set(words)) < 50 * len(words),
    "C": lambda text, words: 100 * len(text.translate(None, NOT_CAPITALS)) > 2 * len(text.decode()),
    "D": lambda text, words: len(text.translate(None, SYMBOLS)) < len(text),
}
COPIES = "E"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

FILTER_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
fails AS (
    SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic, [
        len(words) < 200,
        100 * len(list_distinct(words)) < 50 * len(words),
        100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text),
        regexp_matches(text, '[#$%&*|]'),
        doc_id > min(doc_id) OVER (PARTITION BY text)] AS failed
    FROM texts LEFT JOIN labels USING (doc_id)),
masks AS (SELECT part, failed, count(*) AS docs, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic FROM fails GROUP BY ALL),
letters AS (SELECT unnest([1, 2, 3, 4, 5]) AS f),
orders AS (
    SELECT [a.f, b.f, c.f, d.f, e.f] AS filters FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5),
steps AS (SELECT filters, unnest([1, 2, 3, 4, 5]) AS step FROM orders),
applied AS (
    SELECT part, filters, step, filters[step] AS f, docs, good, toxic, failed[filters[step]] AS fails,
        len(list_filter(filters[:step - 1], lambda x: failed[x])) > 0 AS gone, len(list_filter(failed, lambda x: x)) = 1 AS once
    FROM masks, steps),
summed AS (
    SELECT part, filters, step, f,
        coalesce(sum(docs) FILTER (NOT gone AND NOT fails), 0)::BIGINT AS kept, coalesce(sum(docs) FILTER (NOT gone AND fails), 0)::BIGINT AS removed,
        coalesce(sum(docs) FILTER (gone AND fails), 0)::BIGINT AS redundant, coalesce(sum(docs) FILTER (fails AND once), 0)::BIGINT AS unique_fails,
        coalesce(sum(good) FILTER (NOT gone AND fails), 0)::BIGINT AS good_lost, coalesce(sum(toxic) FILTER (NOT gone AND fails), 0)::BIGINT AS toxic_lost
    FROM applied GROUP BY ALL)
SELECT part, array_to_string(list_transform(filters, lambda x: 'ABCDE'[x]), '') AS filter_order, step::INT AS step,
    kept, removed, redundant, unique_fails, good_lost, toxic_lost, (sum(removed) OVER (PARTITION BY part, f))::BIGINT AS shapley
FROM summed
"""


def failed(filters: dict[str, Callable[[bytes, list[bytes]], bool]]) -> Callable[[bytes], int]:
    """A function that gives the mask of the filters a text fails, the first filter as the lowest bit."""
    def mask(text: bytes) -> int:
        words = text.split()  # at blanks, tabs, line and page breaks
        return sum(fails(text, words) << i for i, fails in enumerate(filters.values()))

    return mask


def outcomes(names: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """For all orders of the filters and each step: the order, the step's filter, and which masks are kept, removed, redundant and failing this filter only."""
    masks, orders, filters, rows = np.arange(1 << len(names)), [], [], []
    for order in permutations(range(len(names))):
        gone = np.zeros(len(masks), bool)
        for f in order:
            fails = masks >> f & 1 == 1
            orders.append("".join(names[i] for i in order))
            filters.append(f)
            rows.append([~gone & ~fails, ~gone & fails, gone & fails, masks == 1 << f])
            gone = gone | fails
    return orders, np.array(filters), np.array(rows, np.int64)


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Callable[[bytes, list[bytes]], bool]] = FILTERS, copies: str = COPIES, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """What every filter does at each place in each order, for each part of the corpus.

    Returns part, filter_order, step (from 1) and counts of documents: kept after the step, removed
    by it, redundant (failing its filter, but gone before), unique_fails (failing its filter alone),
    good_lost and toxic_lost (removed, with the label quality or toxic 1), and shapley (removed by
    the filter, summed over all orders). Filters have names of one letter; ``copies`` names the one
    that fails texts equal to that of a smaller doc_id anywhere in the corpus.

    A null text is empty, a null part is the empty one. A document labelled repeatedly is good or
    toxic if one label says so. An empty corpus gives no rows.
    """
    texts = corpus.id_and_text(docs.withColumn("__part", F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit(""))), id_col, text_col, ["__part"])
    judged = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    masks = mark_copies(texts, failed(filters), "mask").withColumn("mask", F.col("mask") + F.col("copy").cast("int") * (1 << len(filters)))
    one = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    counted = masks.join(judged, "doc_id", "left").groupBy(F.col("__part").alias("part"), "mask").agg(F.count("*").alias("docs"), one("good"), one("toxic"))
    orders, own, chosen = outcomes("".join(filters) + copies)
    steps = len(filters) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, rows in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                n = np.zeros((3, 1 << steps), np.int64)
                for row in rows:
                    n[:, row["mask"]] = row["docs"], row["good"], row["toxic"]
                kept, removed, redundant, unique = (chosen @ n[0]).T
                good, toxic = chosen[:, 1] @ n[1], chosen[:, 1] @ n[2]
                each = np.array([removed[own == f].sum() for f in range(steps)])
                columns = [kept, removed, redundant, unique, good, toxic, each[own]]
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(own)), pa.array(orders), pa.array(np.arange(len(own), dtype=np.int32) % steps + 1), *map(pa.array, columns)], ["part", "filter_order", "step", *COUNTS])

    parts = counted.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("masks"))  # no more than there are masks
    return parts.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five filters interact on all documents, by source."""
    return audit_filters(corpus.table(spark, data_dir, "documents"), corpus.table(spark, data_dir, "labels"))
