"""Tell a text's language by character models with interpolated Kneser-Ney smoothing.

One model per language is learned from a bounded sample of labelled texts. The models are merged
into sorted arrays of hashed n-grams with one log probability per language, so that a text is
looked up once for all of them. The language with the lowest cross-entropy per character wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from envpanel.llm import corpus, words
from envpanel.session import ensure_package_on_workers

ORDER = 4
PART = 1 << 21  # characters looked up at once


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a blank."""
    return np.array([ord(c.lower()) if c.isalpha() and len(c.lower()) == 1 else 32 for c in map(chr, range(0x110000))], np.uint64)


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all texts, blanks for everything else, ORDER - 1 blanks before each text; and where each text starts."""
    joined = "".join(" " * (ORDER - 1) + t for t in texts)
    starts = np.r_[0, np.cumsum([len(t) + ORDER - 1 for t in texts])].astype(np.int64)
    return _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)], starts


def grams(chars: np.ndarray) -> list[np.ndarray]:
    """For k from 0 to ORDER, the hash of the k characters that start at each place."""
    out = [np.zeros(len(chars), np.uint64)]
    for k in range(1, ORDER + 1):
        shifted = np.r_[chars[k - 1 :], np.zeros(k - 1, np.uint64)]
        out.append(words.mix(out[-1] + shifted * np.uint64(2 * k + 1)))
    return out


def learn(texts: list[str]) -> list[dict[str, np.ndarray]]:
    """For each order from 1 on: n-grams with their contexts, suffixes and log10 probabilities, and the contexts' log10 back-off weights."""
    hashed = grams(characters(texts)[0])
    hashed = [h[: len(h) - ORDER + 1] for h in hashed]
    counted = {}
    keys, at, counts = np.unique(hashed[ORDER], return_index=True, return_counts=True)
    for k in range(ORDER, 0, -1):
        counted[k] = keys, at, counts
        if k > 1:  # a lower order counts what it follows, not how often
            ends = np.minimum(at + 1, len(hashed[0]) - 1)
            keys, first, counts = np.unique(hashed[k - 1][ends], return_index=True, return_counts=True)
            at = ends[first]
    out = []
    lower_keys, lower = np.zeros(1, np.uint64), np.array([1 / (len(counted[1][0]) + 1)])
    for k in range(1, ORDER + 1):
        keys, at, counts = counted[k]
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        contexts, place = np.unique(hashed[k - 1][at], return_inverse=True)
        total, kinds = np.bincount(place, counts), np.bincount(place)
        weight = discount * kinds / total
        suffix = hashed[k - 1][np.minimum(at + 1, len(hashed[0]) - 1)] if k > 1 else np.zeros(len(at), np.uint64)
        p = (counts - discount) / total[place] + weight[place] * lower[np.searchsorted(lower_keys, suffix)]
        out.append({"keys": keys, "context": hashed[k - 1][at], "suffix": suffix, "log10": np.log10(p), "contexts": contexts, "weights": np.log10(weight)})
        lower_keys, lower = keys, p
    return out


class Level(NamedTuple):
    keys: np.ndarray
    log10: np.ndarray  # a row per n-gram, a column per language
    contexts: np.ndarray
    weights: np.ndarray


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted key in the sorted keys, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class Models:
    def __init__(self, learned: list[list[dict[str, np.ndarray]]]):
        self.levels: list[Level] = []
        for k in range(ORDER):
            own = [m[k] for m in learned]
            keys, first = np.unique(np.concatenate([m["keys"] for m in own]), return_index=True)
            context, suffix = (np.concatenate([m[n] for m in own])[first] for n in ("context", "suffix"))
            contexts = np.unique(np.concatenate([m["contexts"] for m in own]))
            weights, log10 = np.zeros((len(contexts), len(own)), np.float32), np.zeros((len(keys), len(own)), np.float32)
            for i, m in enumerate(own):
                weights[np.searchsorted(contexts, m["contexts"]), i] = m["weights"]
            log10 += weights[np.searchsorted(contexts, context)] + (self.levels[-1].log10[np.searchsorted(self.levels[-1].keys, suffix)] if k else np.float32(-np.log10(len(keys) + 1)))
            for i, m in enumerate(own):
                log10[np.searchsorted(keys, m["keys"]), i] = m["log10"]
            self.levels.append(Level(keys, log10, contexts, weights))

    def log10(self, hashed: list[np.ndarray], at: np.ndarray, k: int = ORDER) -> np.ndarray:
        """Log10 probability, by language, of the last of the k characters from each place, given those before."""
        level = self.levels[k - 1]
        place, known = find(level.keys, hashed[k][at])
        out = level.log10[place]
        if not known.all():
            rest = at[~known]
            place, seen = find(level.contexts, hashed[k - 1][rest])
            lower = self.log10(hashed, rest + 1, k - 1) if k > 1 else np.float32(-np.log10(len(level.keys) + 1))
            out[~known] = level.weights[place] * seen[:, None] + lower
        return out

    def cross_entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log10 units per character of each text and language, and how many characters counted: letters, and the blank after a word."""
        sums, counts = [], []
        first = 0
        while first < len(texts):
            last, size = first + 1, len(texts[first])
            while last < len(texts) and size + len(texts[last]) <= PART:
                size, last = size + len(texts[last]), last + 1
            chars, starts = characters(texts[first:last])
            hashed = grams(chars)
            at = np.arange(len(chars) - ORDER + 1)
            at = at[(chars[at + ORDER - 1] != 32) | (chars[at + ORDER - 2] != 32)]
            text = np.searchsorted(starts, at + ORDER - 1, "right") - 1
            n = np.bincount(text, minlength=last - first)
            scores, ends = np.zeros((len(n), self.levels[0].log10.shape[1])), np.r_[0, np.cumsum(n)]
            if len(at):
                scores[n > 0] = np.add.reduceat(self.log10(hashed, at).astype(np.float64), ends[:-1][n > 0])
            sums.append(-scores / np.maximum(n, 1)[:, None])
            counts.append(n)
            first = last
        return np.concatenate(sums), np.concatenate(counts)


def train(labelled: DataFrame, per_language: int = 1500) -> tuple[list[str], list, list[float]]:
    """Languages, models and cross-entropy limits from text and lang, at most ``per_language`` distinct texts of each language.

    The texts are those with the smallest hashes, so the choice doesn't hang on row order; most
    others are left out before anything is shuffled. Every tenth is kept from the model and sets
    the limit above which a text isn't taken for the language.
    """
    ensure_package_on_workers(labelled.sparkSession)
    labelled = labelled.filter("lang is not null and text is not null").select("lang", "text")
    shares = labelled.select("lang", F.xxhash64("text")).distinct().groupBy("lang").agg((2**20 * F.least(F.lit(1.0), 2 * per_language / F.count("*"))).cast("long").alias("most"))
    thinned = labelled.join(F.broadcast(shares), "lang").filter(F.pmod(F.xxhash64("text"), F.lit(2**20)) <= F.col("most")).select("lang", "text").distinct()
    order = Window.partitionBy("lang").orderBy(F.pmod(F.xxhash64("text"), F.lit(2**20)), "text")
    sample = thinned.filter(F.col("text").rlike(r"\p{L}")).withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_language)
    names = ["keys", "context", "suffix", "log10", "contexts", "weights"]

    def fit(group: pa.Table) -> pa.Table:
        texts, n = group["text"].to_pylist(), group["n"].to_pylist()
        model = learn([t for t, i in zip(texts, n, strict=True) if i % 10 or len(texts) < 10])
        tested = Models([model]).cross_entropy([t for t, i in zip(texts, n, strict=True) if i % 10 == 0 or len(texts) < 10])[0]
        limit = float(tested.mean() + 4 * tested.std() + 0.1)
        return pa.table({"lang": [group["lang"][0].as_py()] * ORDER, "k": list(range(ORDER)), "cut": [limit] * ORDER, **{x: pa.array([m[x].tobytes() for m in model], pa.binary()) for x in names}})

    rows = sample.groupBy("lang").applyInArrow(fit, "lang string, k long, cut double, " + ", ".join(f"{x} binary" for x in names)).collect()
    rows.sort(key=lambda r: (r["lang"], r["k"]))
    kinds = {"log10": np.float64, "weights": np.float64}
    models = [{x: np.frombuffer(r[x], kinds.get(x, np.uint64)) for x in names} for r in rows]
    return [r["lang"] for r in rows[::ORDER]], [models[i : i + ORDER] for i in range(0, len(models), ORDER)], [r["cut"] for r in rows[::ORDER]]


def identify(docs: DataFrame, labelled: DataFrame, per_language: int = 1500, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of each text of ``docs``, learned from the text and lang of ``labelled``.

    Returns doc_id, lang_pred, score (the share of the best language if 50 characters were seen, or
    fewer in a shorter text), cross_entropy and accepted (whether the text is as close to the model
    as that language's own texts are). A null text or one without a letter is ``und`` with score 0,
    as is every text if nothing is labelled. Equal languages go by name.
    """
    spark = docs.sparkSession
    languages, learned, limits = train(labelled, per_language)
    shared = spark.sparkContext.broadcast((languages, Models(learned) if languages else None, np.array(limits)))
    docs = corpus.id_and_text(docs, id_col, text_col)

    def rows_of(ids: list, texts: list[str]) -> dict[str, list]:
        languages, models, limits = shared.value
        if not languages or not texts:
            return {"doc_id": ids, "lang_pred": ["und"] * len(ids), "score": [0.0] * len(ids), "cross_entropy": pa.nulls(len(ids), pa.float64()), "accepted": [False] * len(ids)}
        entropy, n = models.cross_entropy(texts)
        best = entropy.argmin(axis=1)
        least = entropy[np.arange(len(best)), best]
        share = 1 / (10 ** (-(entropy - least[:, None]) * np.minimum(n, 50)[:, None])).sum(axis=1)
        some = n > 0
        return {
            "doc_id": ids, "lang_pred": np.where(some, np.array(languages, object)[best], "und").tolist(), "score": np.where(some, share, 0.0),
            "cross_entropy": pa.array(least, mask=~some), "accepted": some & (least <= limits[best]),
        }

    return corpus.map_texts(docs, rows_of, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, cross_entropy double, accepted boolean")


def part_of(key: str, parts: int) -> Column:
    """A row's part by its key's checksum, the same in every run."""
    return F.crc32(F.col(key).cast("string")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = corpus.table(spark, data_dir, "documents")
    found = identify(docs, docs.filter(part_of("doc_id", 4) != 2))
    return found.select("doc_id", (part_of("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")
