"""Score texts with a word-pair language model whose counts cover the whole training corpus.

No machine ever holds the model. Texts are cut into blocks of about two million words. A block
lists its distinct words and word pairs and how often its training texts have them; the lists are
dealt out by hash, summed over all blocks, and each block gets the corpus counts of its own words
and pairs back. From these it builds the part of the n-gram trie that its texts need, in
memory-mapped Elias-Fano levels, and scores them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.llm import corpus, words
from envpanel.session import ensure_package_on_workers

BLOCK_WORDS = 1 << 21
SHARD_WORDS = 1 << 22
END = np.uint64(0x5E17E17E17E17E17)  # stands for the end of a text, and for the start of the next
LOOKUPS = 1 << 18  # at once
STEP = 1 / 4096  # between two quantised log10 probabilities


def pack(values: np.ndarray) -> bytes:
    return len(values.tobytes()).to_bytes(8, "little") + pa.compress(values.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), kind)


BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
ONES = BITS.sum(axis=1, dtype=np.uint8)  # in each byte
PLACES = np.argsort(1 - BITS.astype(np.int8), axis=1, kind="stable")  # of a byte's first one, second one and so on


class EliasFano(NamedTuple):
    """A rising sequence: whole low bytes of each value, and a bitmap with a one for each value after as many zeros as its high part grows.

    ``ranks`` tells how many ones come before each eight bytes of the bitmap, so that single values are read without the others.
    """

    low: np.ndarray
    high: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        width, top = 0, int(values[-1]) if len(values) else 0
        while top >> (8 * width) > 8 * len(values):
            width += 1
        bits = np.zeros(-(-((top >> (8 * width)) + len(values) + 1) // 64) * 64, bool)
        bits[(values >> (8 * width)) + np.arange(len(values))] = True
        low = np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width])
        ones = bits.reshape(-1, 64).sum(axis=1)
        return cls(mapped(low), mapped(np.packbits(bits)), mapped(np.cumsum(ones) - ones))

    def at(self, places: np.ndarray) -> np.ndarray:
        """The values at these places."""
        group = np.searchsorted(self.ranks, places, "right") - 1
        left = places - self.ranks[group]
        octets = self.high.reshape(-1, 8)[group]
        upto = np.cumsum(ONES[octets], axis=1, dtype=np.uint8)
        which = (upto <= left[:, None].astype(np.uint8)).sum(axis=1)
        row = np.arange(len(places))
        octet = octets[row, which]
        bit = 64 * group + 8 * which + PLACES[octet, left - (upto[row, which] - ONES[octet])]
        low = np.zeros((len(places), 8), np.uint8)
        low[:, : self.low.shape[1]] = self.low[places]
        return ((bit - places) << (8 * self.low.shape[1])) + low.view("<i8").ravel()

    def successor(self, first: np.ndarray, last: np.ndarray, values: np.ndarray) -> np.ndarray:
        """For each of ``values``, the first place from ``first`` on and before ``last`` that holds no smaller one; ``last`` if there is none."""
        first, last = first.copy(), last.copy()
        active = np.flatnonzero(first < last)
        while len(active):
            middle = (first[active] + last[active]) // 2
            smaller = self.at(middle) < values[active]
            first[active[smaller]] = middle[smaller] + 1
            last[active[~smaller]] = middle[~smaller]
            active = active[first[active] < last[active]]
        return first


def mapped(array: np.ndarray) -> np.ndarray:
    """``array`` in a file of its own that is gone once it is let go, mapped into memory."""
    if not array.size:
        return array
    with tempfile.TemporaryFile() as f:
        array.tofile(f)
        f.flush()
        return np.memmap(f, array.dtype, "r", shape=array.shape)


class Trie:
    """Words after contexts, with quantised log10 probabilities.

    ``pointers[v]`` is where the successors of context v start. Successors are stored relative to
    their context, each context starting above the one before, so that one rising sequence holds all.
    """

    def __init__(self, contexts: np.ndarray, successors: np.ndarray, n_words: int, log10: np.ndarray):
        self.n_words = n_words
        pointers = np.searchsorted(contexts, np.arange(n_words + 1))
        self.pointers, self.successors = EliasFano.of(pointers), EliasFano.of(contexts * n_words + successors)
        self.codes = mapped(np.minimum(np.rint(-log10 / STEP), 65535).astype(np.uint16))

    def log10(self, contexts: np.ndarray, words_: np.ndarray) -> np.ndarray:
        """Log10 probability of each word after its context, found between the context's two pointers as the first successor that isn't smaller."""
        pairs, places = np.unique(contexts * self.n_words + words_, return_inverse=True)
        found = []
        for i in range(0, len(pairs), LOOKUPS):
            wanted = pairs[i : i + LOOKUPS]
            context = wanted // self.n_words
            last = self.pointers.at(context + 1)
            at = self.successors.successor(self.pointers.at(context), last, wanted)
            if np.any(at == last) or np.any(self.successors.at(at) != wanted):
                raise KeyError("a word pair that the trie doesn't hold")
            found.append(self.codes[at] * -STEP)
        return np.concatenate(found)[places] if found else np.zeros(0)


def encode_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of the texts of doc_id, text and learn: the distinct words' hashes, frequent ones first, and the texts as places in that list."""
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = words.word_hashes(batch.column(1))
            stream = np.insert(hashes, bounds[1:], END)
            ends = bounds + np.arange(len(bounds))
            first = 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_WORDS, "right")) - 1)
                found, places, counts = np.unique(stream[ends[first] : ends[last]], return_inverse=True, return_counts=True)
                order = np.argsort(-counts, kind="stable")
                rank = np.empty(len(order), np.int32)
                rank[order] = np.arange(len(order))
                sizes = np.diff(ends[first : last + 1])
                learn = batch.column(2).slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().hex]), *(pa.array([x.to_pylist()], pa.list_(x.type)) for x in (batch.column(0).slice(first, last - first), learn)),
                     pa.array([sizes]), pa.array([int(sizes[learn.to_numpy(zero_copy_only=False)].sum())]), pa.array([int(sizes.sum())]), pa.array([found[order].tobytes()]), pa.array([pack(rank[places])])],
                    ["block", "doc_ids", "learn", "sizes", "n_learn", "n_words", "words", "tokens"])
                first = last

    return docs.mapInArrow(run, f"block string, doc_ids array<{key}>, learn array<boolean>, sizes array<bigint>, n_learn long, n_words long, words binary, tokens binary")


class Block(NamedTuple):
    """A block's tokens with what precedes each, its word hashes, its pairs, and how often its training texts have them."""

    before: np.ndarray
    tokens: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray
    pairs: np.ndarray  # context's place * number of words + word's place, rising
    pair_counts: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Block:
        hashes, tokens = np.frombuffer(row["words"], np.uint64), unpack(row["tokens"], np.int32).astype(np.int64)
        learn = np.repeat(np.array(row["learn"], bool), row["sizes"])
        before = np.r_[np.flatnonzero(hashes == END), tokens[:-1]]
        flagged = np.sort((before * len(hashes) + tokens) * 2 + learn)
        starts = np.flatnonzero(np.r_[True, flagged[1:] >> 1 != flagged[:-1] >> 1])
        return cls(before, tokens, hashes, np.bincount(tokens[learn], minlength=len(hashes)), flagged[starts] >> 1, np.add.reduceat(flagged & 1, starts))

    def keys(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Corpus-wide keys and training counts of the words, then of the pairs."""
        contexts, successors = np.divmod(self.pairs, len(self.words))
        pair_keys = words.mix(words.mix(self.words[contexts]) + self.words[successors])
        return [(self.words, self.word_counts), (pair_keys, self.pair_counts)]


def dealt(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings the keys of each shard together, and where each shard starts in it."""
    shard = ((keys & np.uint64(0xFFFFFFFF)) % np.uint64(shards)).astype(np.uint32)
    order = np.argsort(shard, kind="stable")
    return order, np.searchsorted(shard[order], np.arange(shards + 1))


def corpus_counts(blocks: DataFrame, shards: int) -> DataFrame:
    """For each block, level (0: words, 1: pairs) and shard, the corpus counts of the block's keys in order; on the rows without a block, how many words the shard knows and how many of them occur once."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for level, (keys, counts) in enumerate(Block.of(row).keys()):
                    order, starts = dealt(keys, shards)
                    width = 8 - 2 * level  # six bytes and the shard tell pairs apart
                    packed = keys[order].astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width]
                    some = [i for i in range(shards) if starts[i] < starts[i + 1]]
                    yield pa.RecordBatch.from_pydict({
                        "level": [level] * len(some), "shard": some, "block": [row["block"]] * len(some),
                        "keys": [packed[starts[i] : starts[i + 1]].tobytes() for i in some],
                        "counts": [pack(counts[order[starts[i] : starts[i + 1]]].astype(np.uint32)) for i in some],
                    })

    def answer(asked: pa.Table) -> pa.Table:
        level = asked["level"][0].as_py()
        width, counts = 8 - 2 * level, [unpack(x, np.uint32) for x in asked["counts"].to_pylist()]
        keys = np.zeros((sum(map(len, counts)), 8), np.uint8)
        keys[:, :width] = np.frombuffer(b"".join(asked["keys"].to_pylist()), np.uint8).reshape(-1, width)
        _, places = np.unique(keys.view(">u8").ravel().astype(np.uint64), return_inverse=True)
        totals = np.bincount(places, np.concatenate(counts)).astype(np.int64)
        ends = np.cumsum([len(x) for x in counts])
        rows = [{"block": b, "level": level, "shard": asked["shard"][0].as_py(), "counts": pack(totals[places[e - len(c) : e]].astype(np.uint64))} for b, c, e in zip(asked["block"].to_pylist(), counts, ends, strict=True)]
        if not level:
            rows.append({"block": None, "level": 0, "shard": rows[0]["shard"], "known": int((totals > 0).sum()), "once": int((totals == 1).sum())})
        return pa.Table.from_pylist(rows, pa.schema([("block", pa.string()), ("level", pa.int64()), ("shard", pa.int64()), ("counts", pa.binary()), ("known", pa.int64()), ("once", pa.int64())]))

    asked = blocks.mapInArrow(ask, "level long, shard long, block string, keys binary, counts binary")
    return asked.repartition(2 * shards, "level", "shard").groupBy("level", "shard").applyInArrow(answer, "block string, level long, shard long, counts binary, known long, once long")


def score_texts(docs: DataFrame, learn: Column, prior: float = 300.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the texts for which ``learn`` is true.

    Words are runs of non-blanks, with A to Z lower-cased; each text ends with an end token. A word
    after a context has the probability (pair's count + prior * p(word)) / (context's count +
    prior), where p(word) is its share of the training tokens; words that training lacks share the
    probability that Good and Turing give to new words.

    Returns doc_id, learned, n_tokens, n_known (tokens that training has), train_tokens, base_score
    (log10 under single words with 0.5 added to each count) and score. A null text is an empty one,
    with its end token alone. A null ``learn`` counts as false.
    """
    spark = docs.sparkSession
    ensure_package_on_workers(spark)
    docs = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    blocks = corpus.written(encode_blocks(docs), "blocks")
    total, n_words, n_blocks = blocks.agg(F.coalesce(F.sum("n_learn"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0)), F.count("*")).first()
    counts = corpus.written(corpus_counts(blocks, -(-n_words // SHARD_WORDS) or 1), "counts")
    known, once = counts.filter("block is null").agg(F.coalesce(F.sum("known"), F.lit(0)), F.coalesce(F.sum("once"), F.lit(0))).first()
    new = (once + 1) / (total + 2)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        part = Block.of(row)
        found = []
        for level, (keys, _) in enumerate(part.keys()):
            mine = sorted((x["shard"], x["counts"]) for x in answers.to_pylist() if x["level"] == level)
            order, _ = dealt(keys, -(-n_words // SHARD_WORDS) or 1)
            found.append(np.zeros(len(keys)))
            found[-1][order] = np.concatenate([unpack(x, np.uint64) for _, x in mine])
        word, pair = found
        alone = np.where(word > 0, (1 - new) * word / max(total, 1), new)
        contexts, successors = np.divmod(part.pairs, len(word))
        trie = Trie(contexts, successors, len(word), np.log10((pair + prior * alone[successors]) / (word[contexts] + prior)))
        starts = np.r_[0, np.cumsum(row["sizes"])[:-1]]
        base = np.log10((word + 0.5) / (total + 0.5 * (known + 1)))
        sums = [np.add.reduceat(x, starts) for x in ((word > 0)[part.tokens].astype(np.int64), base[part.tokens], trie.log10(part.before, part.tokens))]
        return pa.table({"doc_id": pa.array(row["doc_ids"], block["doc_ids"].type.value_type), "learned": row["learn"], "n_tokens": row["sizes"], "n_known": sums[0], "train_tokens": [total] * len(starts), "base_score": sums[1], "score": sums[2]})

    by_block = [x.repartition(max(1, n_blocks), "block").groupBy("block") for x in (blocks, counts.filter("block is not null"))]
    return by_block[0].cogroup(by_block[1]).applyInArrow(score, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model learned from four fifths of them; the others, chosen by their key's checksum, are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = score_texts(corpus.table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
