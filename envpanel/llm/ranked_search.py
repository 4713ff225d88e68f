"""Rank documents for a set of queries by reversed search: the documents stream through an index of the queries.

The queries' terms make the inverted index, which is small and goes to every executor. A first pass
reduces each text to its length and how often it holds the queries' terms, and yields the corpus
statistics. A second pass scores these counts against the index and keeps, in every task, a heap of
the best documents for each query; the heaps are merged at the end. No documents are ever compared
or sorted as a whole.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from heapq import heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from envpanel.llm import corpus

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Bytes of UTF-8: digits, letters and all bytes of other characters stay, A to Z as a to z; the rest ends a term.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY ALL),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus GROUP BY term),
asked AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // terms))))::BIGINT AS score
    FROM asked JOIN counts USING (term) JOIN lengths USING (doc_id) JOIN weights USING (term), corpus GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""


def query_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """item_id, term and n, how often each query has each of its terms; rows of one id are one query."""
    terms = F.regexp_extract_all(corpus.lower_ascii(F.col(f"`{text_col}`")), F.lit(TERM), F.lit(0))
    return items.select(F.col(f"`{id_col}`").alias("item_id"), F.explode(terms).alias("term")).filter("item_id is not null").groupBy("item_id", "term").agg(F.count("*").alias("n"))


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, n (terms in the text), and of the terms in ``numbers`` those that it holds, with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def rows_of(ids: list, texts: list[str]) -> dict[str, list]:
        known, out = shared.value, {"doc_id": ids, "n": [], "terms": [], "counts": []}
        for text in texts:
            terms = text.encode().translate(TERM_BYTES).split()
            held = Counter(filter(known.__contains__, terms))
            out["n"].append(len(terms))
            out["terms"].append([known[t] for t in held])
            out["counts"].append(list(held.values()))
        return out

    return corpus.map_texts(docs, rows_of, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, terms array<int>, counts array<long>")


class Index:
    """Which queries hold each numbered term and how often, the term's weight, and the corpus's size."""

    def __init__(self, postings: list[tuple[int, int, int]], weights: dict[int, int], docs: int, terms: int):
        """``postings``: term, query and count, sorted by term."""
        term, query, count = (np.array(x, np.int64) for x in zip(*postings, strict=True))
        self.queries, self.counts = query, count
        self.starts = np.searchsorted(term, np.arange(len(weights) + 1))
        self.weights = np.array([weights[i] for i in range(len(weights))], np.int64)
        self.docs, self.terms, self.size = docs, terms, int(query.max()) + 1

    def scores(self, n: int, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The score of one document for every query."""
        length = 75 + 25 * n * self.docs // self.terms
        each = self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * length))
        sizes = self.starts[terms + 1] - self.starts[terms]
        at = np.repeat(self.starts[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        total = np.zeros(self.size, np.int64)
        np.add.at(total, self.queries[at], np.repeat(each, sizes) * self.counts[at])
        return total


def best_of_each_task(counted: DataFrame, index: Index, most: int) -> DataFrame:
    """The ``most`` best documents for each query among those that one task sees: query, doc_id and score."""
    shared, key = counted.sparkSession.sparkContext.broadcast(index), counted.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, kind = shared.value, None
        heaps: list[list[tuple]] = [[] for _ in range(index.size)]
        least = np.ones(index.size, np.int64)  # scores below these can't enter their heap
        for batch in batches:
            kind, flat = batch.schema.field(0).type, [np.asarray(c.flatten()) for c in batch.columns[2:]]
            bounds = np.r_[0, np.cumsum(np.asarray(batch.column(2).value_lengths()))]
            for i, (doc, n) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                part = slice(bounds[i], bounds[i + 1])
                total = index.scores(n, flat[0][part].astype(np.int64), flat[1][part])
                for q in np.flatnonzero(total >= least).tolist():
                    heap, entry = heaps[q], (int(total[q]), -doc)
                    if len(heap) < most:
                        heappush(heap, entry)
                    elif entry > heap[0]:
                        heapreplace(heap, entry)
                    if len(heap) == most:
                        least[q] = heap[0][0]
        if kind:
            rows = [(q, -doc, score) for q, heap in enumerate(heaps) for score, doc in heap]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int32(), kind, pa.int64()))], ["query", "doc_id", "score"])

    return counted.mapInArrow(run, f"query int, doc_id {key}, score long")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 20, most_postings: int = 2_000_000, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``most`` highest-scoring documents for each item: item_id, rank (from 1), doc_id and score.

    Terms are runs of digits, letters and all characters beyond ASCII; A to Z count as a to z. A
    term weighs more the fewer documents hold it, and repeats count less and less, the sooner the
    shorter the text. Equal scores rank by ascending doc_id. Only scores above 0 are listed, so an
    item whose terms occur nowhere, or an empty or null one, has no rows. Rows that share an item_id
    are one item. Documents have integer keys; each row is a document, and one without a key is
    left out, statistics included.

    Items whose index would have over ``most_postings`` entries are taken in several blocks, each
    against all documents.
    """
    spark = docs.sparkSession
    docs = corpus.id_and_text(docs, id_col, text_col).filter("doc_id is not null")
    asked = corpus.written(query_terms(items, item_col, item_text_col), "query-terms")
    blocks = max(1, math.ceil(asked.count() / most_postings))
    found = spark.createDataFrame([], f"item_id {asked.schema['item_id'].dataType.simpleString()}, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")
    for block in range(blocks):
        postings = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow().to_pydict()
        if not postings["term"]:
            continue
        numbers = {term: i for i, term in enumerate(sorted(set(postings["term"])))}
        queries = {item: i for i, item in enumerate(sorted(set(postings["item_id"])))}
        counted = corpus.written(count_terms(docs, {term.encode(): i for term, i in numbers.items()}), "term-counts")
        size, terms = counted.filter("n > 0").agg(F.count("*"), F.sum("n")).first()
        holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas().itertuples(index=False))
        if not holding:
            continue
        weights = {i: math.floor(1000 * math.log((2 * size + 2) / (2 * holding.get(i, 0) + 1))) for i in numbers.values()}
        index = Index(sorted((numbers[t], queries[item], n) for t, item, n in zip(postings["term"], postings["item_id"], postings["n"], strict=True)), weights, size, terms)
        names = spark.createDataFrame([(i, item) for item, i in queries.items()], f"query int, item_id {asked.schema['item_id'].dataType.simpleString()}")
        best = best_of_each_task(counted.filter(F.size("terms") > 0), index, most)
        found = found.unionByName(best.join(F.broadcast(names), "query").drop("query"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that each benchmark item finds first in the whole corpus."""
    return rank_documents(corpus.table(spark, data_dir, "documents"), corpus.table(spark, data_dir, "benchmark"))
