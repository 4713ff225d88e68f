"""Which texts are copies of others: radix tries over ranges of texts.

Texts are dealt out by ranges whose bounds are prefixes, each as long as it takes to tell it from
its neighbour. Within a range, whole texts go into a compressed trie whose terminals hold the
smallest id; a walk over the trie then tells the copies.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envpanel.session import ensure_package_on_workers

RANGE_BYTES = 64 << 20
TRIE_BYTES = 64 << 20
ROW_BYTES = 200  # what a row takes besides its text
SAMPLED = 32  # texts looked at for each bound, about


def shared_length(a: bytes, b: bytes) -> int:
    """How many first bytes are equal."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """A compressed trie. A node is [label, children by first byte, rows that end here or None]."""

    def __init__(self) -> None:
        self.root: list = [b"", {}, None]
        self.size = 0

    def insert(self, text: bytes, row: tuple) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, None]
                self.size += len(text) - at
            elif not text.startswith(child[0], at):
                same = shared_length(child[0], text[at : at + len(child[0])])
                lower = [child[0][same:], child[1], child[2]]
                child[:] = [child[0][:same], {lower[0][0]: lower}, None]
            node, at = child, at + len(child[0])
        if node[2] is None:
            node[2] = []
        node[2].append(row)
        self.size += 64

    def terminals(self) -> Iterator[list[tuple]]:
        """The rows of each text."""
        left = [self.root]
        while left:
            node = left.pop()
            left.extend(node[1].values())
            if node[2]:
                yield node[2]


def range_bounds(docs: DataFrame, ranges: int, share: float) -> list[bytes]:
    """Up to ``ranges`` - 1 prefixes that cut the distinct texts of ``docs`` (doc_id, text) into about even ranges.

    They come from a ``share`` of the texts, sorted in one task. Where they lie affects how even the
    work is, never a result.
    """
    if ranges < 2:
        return []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, total, found = b"", 0, []
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()).to_pylist():
                found.append((text[: shared_length(before, text) + 1], total))
                before, total = text, total + len(text) + ROW_BYTES
        bounds: list[bytes] = []
        for prefix, size in found:
            if size * ranges >= total * (len(bounds) + 1):
                bounds.append(prefix)
        yield pa.RecordBatch.from_pydict({"bound": pa.array(bounds, pa.binary())})

    place = F.pmod(F.xxhash64("text"), F.lit(2**31)) / 2**31
    sample = docs.filter(place < share).select("text").distinct()
    return [r.bound for r in sample.coalesce(1).sortWithinPartitions("text").mapInArrow(cut, "bound binary").collect()]


def mark_copies(docs: DataFrame, describe: Callable[[bytes], int], described: str, range_bytes: int = RANGE_BYTES, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Whether each row of ``docs`` has the text of a row with a smaller doc_id, beside what ``describe`` says of the text.

    ``docs`` has doc_id and text first, then columns that stay. ``describe(text: bytes) -> int``
    gives the column ``described``. The text itself isn't returned. Rows without a doc_id are
    neither copies nor originals; rows that share both doc_id and text aren't copies of each other.

    Copies within one Arrow batch are told before the shuffle, so of a text that a third of all
    rows have, each batch sends on one. A task takes its range in order and clears its trie
    whenever that has grown to ``trie_bytes``; no two equal texts lie on both sides of a clearing.
    """
    ensure_package_on_workers(docs.sparkSession)
    rows, total = docs.agg(F.count("*"), F.sum(F.octet_length("text") + ROW_BYTES)).first()
    ranges = -(-(total or 0) // range_bytes)
    bounds = docs.sparkSession.sparkContext.broadcast(range_bounds(docs, ranges, SAMPLED * ranges / max(rows, 1)))
    ranges = len(bounds.value) + 1
    stay = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields[2:]]
    key = docs.schema["doc_id"].dataType.simpleString()

    def first_look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()).to_pylist()
            trie, copy = Trie(), [False] * len(ids)
            for i, (doc, text) in enumerate(zip(ids, texts, strict=True)):
                if doc is not None:
                    trie.insert(text, (doc, i))
            for rows in trie.terminals():
                least = min(rows)[0]
                for doc, i in rows:
                    copy[i] = doc > least
            told = [c or doc is None for c, doc in zip(copy, ids, strict=True)]
            # Rows that are told already only pass through, to any range.
            part = [i % ranges if done else bisect_right(bounds.value, text) for i, (done, text) in enumerate(zip(told, texts, strict=True))]
            sent = pa.array([None if done else text for done, text in zip(told, texts, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sent, *batch.columns[2:], pa.array([describe(t) for t in texts], pa.int32()), pa.array(copy), pa.array(part, pa.int32())], [*batch.schema.names, described, "copy", "part"])

    def second_look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held, at, before = Trie(), [], 0, None

        def without_text(batch: pa.RecordBatch, first: int, end: int) -> pa.RecordBatch:
            names = [n for n in batch.schema.names if n not in ("text", "part")]
            return batch.select(names).take(pa.array(range(first, end), pa.int32()))  # a slice would keep the texts in memory

        def told() -> Iterator[pa.RecordBatch]:
            copies = {i for rows in trie.terminals() for least in [min(rows)[0]] for doc, i in rows if doc > least}
            first = 0
            for batch in held:
                copy = [c or first + i in copies for i, c in enumerate(batch.column("copy").to_pylist())]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(copy, pa.bool_())], batch.schema.names)
                first += len(batch)

        for batch in batches:
            first = 0
            for i, (doc, text) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)):
                if text is not None and text != before:
                    if trie.size > trie_bytes:
                        held.append(without_text(batch, first, i))
                        yield from told()
                        trie, held, at, first = Trie(), [], 0, i
                    before = text
                if text is not None:
                    trie.insert(text, (doc, at))
                at += 1
            held.append(without_text(batch, first, len(batch)))
        yield from told()

    columns = ", ".join([f"doc_id {key}", "text binary", *stay, f"{described} int", "copy boolean", "part int"])
    looked = docs.mapInArrow(first_look, columns)
    return looked.repartitionById(ranges, "part").sortWithinPartitions("text").mapInArrow(second_look, ", ".join([f"doc_id {key}", *stay, f"{described} int", "copy boolean"]))
