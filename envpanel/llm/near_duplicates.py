"""Find near-duplicate documents: MinHash bands, Bayesian pruning, exact confirmation.

Texts with equal shingle sets become one class first. Classes that share a band of their MinHash
signature are candidates; connected candidates form a group. Each class is compared with one other
first, the smallest that it shares a band with, which joins most of what belongs together, however
large the group. Only where a group is still apart are its parts compared with each other, in
blocks of bounded size, and members of one part never among themselves. To compare a pair, its
signatures are held against each other batch by batch; it is dropped once it is improbable that it
is similar enough, and the rest is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import ceil, comb, log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.llm import corpus, words
from envpanel.llm.components import components
from envpanel.session import ensure_package_on_workers

ROWS, BATCH = 7, 28
BLOCK = 256  # classes in each half of a block
PART_BYTES = 2 << 20


def bands_for(threshold: float, miss: float) -> int:
    """Fewest bands, in whole batches, of which a pair at ``threshold`` shares none with a probability of ``miss`` at most."""
    least = log(miss) / log1p(-(threshold**ROWS)) if threshold < 1 else 1
    return ceil(least * ROWS / BATCH) * BATCH // ROWS


@cache
def hash_functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and shifts of ``n`` hash functions, the same in every process."""
    rng = np.random.default_rng(5)
    return rng.integers(1, 2**31, (n, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1), rng.integers(0, 2**32, (n, 1), dtype=np.uint32)


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about PART_BYTES of text, the second column: hashing takes many times a batch's size."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(batch):
            before = ends[first - 1] if first else 0
            end = max(first + 1, int(np.searchsorted(ends, before + PART_BYTES, "right")))
            yield batch.slice(first, end - first)
            first = end


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct hashed shingles of each text, sorted."""
    shingles, bounds = words.windows(*words.word_hashes(texts), size)
    for i in range(len(texts)):
        yield np.unique(shingles[bounds[i] : bounds[i + 1]])


def signature(shingles: np.ndarray, bands: int) -> np.ndarray:
    """The MinHash signature of a set that isn't empty."""
    factors, shifts = hash_functions(bands * ROWS)
    low = np.full(bands * ROWS, 2**32 - 1, np.uint32)
    for at in range(0, len(shingles), 4096):
        part = (shingles[at : at + 4096] >> np.uint64(32)).astype(np.uint32)
        np.minimum(low, (part * factors + shifts).min(axis=1), out=low)
    return low


def least_matches(threshold: float, miss: float) -> list[int]:
    """Fewest matches among the first 28, 56, ... signature rows with which a pair goes on.

    With fewer, the posterior probability of a similarity of ``threshold`` or more, under an even
    prior, is below ``miss``.
    """
    def similar(matches: int, n: int) -> float:
        return sum(comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(matches + 1))

    return [next(m for m in range(n + 1) if similar(m, n) >= miss) for n in range(BATCH, bands_for(threshold, miss) * ROWS + 1, BATCH)]


def describe(docs: DataFrame, size: int, n_bands: int) -> DataFrame:
    """n_shingles, set_id (equal for equal sets) and the ``n_bands`` band hashes of each text; the last two are null without shingles."""
    ensure_package_on_workers(docs.sparkSession)
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sizes, ids, bands = [], [], []
            for shingles in shingle_sets(batch.column(1), size):
                sizes.append(len(shingles))
                if not len(shingles):
                    ids.append(None)
                    bands.append(None)
                    continue
                ids.append(np.array([shingles.sum(), words.mix(shingles).sum()]).tobytes())
                rolled = np.arange(n_bands, dtype=np.uint64)
                for row in signature(shingles, n_bands).reshape(n_bands, ROWS).T:
                    rolled = words.mix(rolled * np.uint64(31) + row)
                bands.append(rolled.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "bands"])

    return docs.mapInArrow(run, f"doc_id {key}, n_shingles long, set_id binary, bands array<bigint>")


def similar_links(pairs: np.ndarray, block: pa.Table, labels: list, threshold: float, least: list[int]) -> pa.Table:
    """Links a, b that join those classes of ``block`` that similar ``pairs`` of rows connect; equal ``labels`` are joined already."""
    ids, sets = block["doc_id"].to_pylist(), [np.frombuffer(s, np.uint64) for s in block["shingles"].to_pylist()]
    signatures = np.frombuffer(b"".join(block["signature"].to_pylist()), np.uint32).reshape(len(ids), -1)
    first: dict = {}
    root = [first.setdefault(label, i) for i, label in enumerate(labels)]

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    found, matches = [], 0
    for k, enough in enumerate(least):
        rows = signatures[:, k * BATCH : (k + 1) * BATCH]
        matches = matches + np.concatenate([(rows[p[:, 0]] == rows[p[:, 1]]).sum(axis=1) for p in np.array_split(pairs, len(pairs) // 20_000 + 1)])
        pairs, matches = pairs[matches >= enough], matches[matches >= enough]
    for i, j in pairs[np.argsort(-matches, kind="stable")].tolist():
        if top(i) != top(j):
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if round(100 * threshold) * (len(sets[i]) + len(sets[j]) - both) <= 100 * both:
                root[top(i)] = top(j)
                found.append((ids[i], ids[j]))
    return pa.table({"a": pa.array([x[0] for x in found], block["doc_id"].type), "b": pa.array([x[1] for x in found], block["doc_id"].type)})


def with_sets(docs: DataFrame, size: int, n_bands: int) -> DataFrame:
    """doc_id, shingles and signature of each text, packed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sets = list(shingle_sets(batch.column(1), size))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([signature(s, n_bands).tobytes() for s in sets], pa.binary())], ["doc_id", "shingles", "signature"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, shingles binary, signature binary")


def links_to_least(members: DataFrame, pairs: DataFrame, threshold: float, miss: float) -> DataFrame:
    """Those of ``pairs`` (doc_id and the smaller least, one for each doc_id) that are similar, as a, b.

    All that share a least are dealt into blocks of about BLOCK, and each gets the least one's set too.
    """
    bounds, key = least_matches(threshold, miss), members.schema["doc_id"].dataType.simpleString()
    blocks = pairs.groupBy("least").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = members.join(pairs.join(blocks, "least"), "doc_id").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    lead = members.join(blocks, members["doc_id"] == blocks["least"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = ["doc_id", "shingles", "signature", "least", "block"]

    def link(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")  # the least comes first, unless its block has no other
        rest = np.arange(1, len(block))
        return similar_links(np.stack([np.zeros_like(rest), rest], axis=1), block, list(range(len(block))), threshold, bounds)

    return own.select(columns).union(lead.select(columns)).groupBy("least", "block").applyInArrow(link, f"a {key}, b {key}")


def blocks_between_parts(groups: DataFrame) -> DataFrame:
    """The blocks, first and second, in which each class of ``groups`` meets the other parts of its group.

    ``groups`` has doc_id, component (the group) and joined (the part). A group's largest part meets
    only the others. Both sides are dealt into shares of about BLOCK classes, and each two shares are
    a block, unless both belong to the largest part. Groups that are one part, or two classes (which
    have been compared), have none.
    """
    parts = groups.groupBy("component", "joined").agg(F.count("*").alias("n"))
    largest = parts.groupBy("component").agg(F.max(F.struct("n", "joined")).alias("top"), F.sum("n").alias("all"), F.count("*").alias("parts"))
    apart = largest.filter("parts > 1 and all > 2").select(
        "component", F.col("top.joined").alias("main"), F.ceil((F.col("all") - F.col("top.n")) / BLOCK).cast("int").alias("others"), F.ceil(F.col("top.n") / BLOCK).cast("int").alias("mains"),
    )
    is_main, place = F.col("joined") == F.col("main"), F.xxhash64("doc_id")
    share = F.when(is_main, F.col("others") + F.pmod(place, "mains")).otherwise(F.pmod(place, "others")).cast("int")
    meets = F.when(is_main, F.sequence(F.lit(0), F.col("others") - 1)).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("others") + F.col("mains") - 1), F.col("share")))
    return (
        groups.join(apart, "component").withColumn("share", share).withColumn("other", F.explode(meets))
        .select("doc_id", "component", "joined", F.least("share", "other").alias("first"), F.greatest("share", "other").alias("second"))
    )


def links_between_parts(members: DataFrame, groups: DataFrame, threshold: float, miss: float) -> DataFrame:
    """Links a, b that join what is similar in different parts of a group; see :func:`blocks_between_parts`."""
    bounds, key = least_matches(threshold, miss), members.schema["doc_id"].dataType.simpleString()

    def link(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        labels = np.unique(block["joined"].to_numpy(), return_inverse=True)[1]
        pairs = np.stack(np.triu_indices(len(block), 1), axis=1)
        return similar_links(pairs[labels[pairs[:, 0]] != labels[pairs[:, 1]]], block, labels.tolist(), threshold, bounds)

    return members.join(blocks_between_parts(groups), "doc_id").groupBy("component", "first", "second").applyInArrow(link, f"a {key}, b {key}")


def with_roots(components_of: DataFrame) -> DataFrame:
    """doc_id and component, the smallest nodes of their components included."""
    return components_of.select(F.col("node").alias("doc_id"), "component").union(components_of.select("component", "component").distinct())


def near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8, miss: float = 1e-4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over such links) and
    kept (true for that document alone). ``miss`` is the probability with which the bands, and
    again pruning, may lose a pair. A text with fewer words is one shingle; an empty or null one has none and is linked with
    nothing. Integer keys; rows that repeat a doc_id repeat its result.
    """
    docs = corpus.id_and_text(docs, id_col, text_col)
    described = corpus.written(describe(docs, size, bands_for(threshold, miss)), "shingles")
    classes = described.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    buckets = described.join(classes, ["set_id", "doc_id"]).select("doc_id", F.explode("bands").alias("bucket")).distinct()
    firsts = buckets.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    candidates = corpus.written(buckets.join(firsts, "bucket").filter("first != doc_id").select("first", "doc_id").distinct(), "candidates")
    groups = corpus.written(with_roots(components(candidates)), "groups")
    members = corpus.written(with_sets(corpus.possibly_in(docs, groups).join(groups.select("doc_id"), "doc_id"), size, bands_for(threshold, miss)), "sets")
    links = corpus.written(links_to_least(members, candidates.groupBy("doc_id").agg(F.min("first").alias("least")), threshold, miss), "links")
    parts = groups.join(with_roots(components(links)).withColumnRenamed("component", "joined"), "doc_id", "left").withColumn("joined", F.coalesce("joined", "doc_id"))
    linked = components(links.union(links_between_parts(members, parts, threshold, miss)))
    joined = classes.join(linked, classes["doc_id"] == linked["node"], "left").select("set_id", F.coalesce("component", "doc_id").alias("component_id"), "copies", "node")
    return (
        described.join(joined.filter("copies > 1 or node is not null"), "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on lower-cased 3-word shingles, at a similarity of 0.85 or more."""
    return near_duplicates(corpus.table(spark, data_dir, "documents"), size=3, threshold=0.85)
