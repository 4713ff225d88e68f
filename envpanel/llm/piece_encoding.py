"""Encode texts into SentencePiece ids and decode them again, from a table of last tokens.

The byte-pair encoding of a prefix ends in one certain token, whatever follows. For each prefix of
a segment the table holds that token: of the pieces that an automaton finds to end there, it is
the one that may stand after the last token of the prefix before it. Walking back from the end
through the table gives the ids.
"""

from __future__ import annotations

import hashlib
from array import array
from functools import cache

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from envpanel.llm import corpus, pieces


class Encoder:
    """Encodes and decodes with one model; holds the automaton and the pair tests made so far."""

    def __init__(self, model: bytes):
        self.pieces = pieces.load(model)
        ranks = self.pieces.ranks
        self.automaton = ahocorasick.Automaton()
        for piece in ranks:
            if pieces.merge(piece, ranks)[1][0] == len(piece):  # a piece that merging can reach
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.compatible: dict[tuple[str, str], bool] = {}
        self.packed = pieces.Memo(lambda segment: array("I", self.encode_segment(segment)).tobytes())

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging the two tokens' text gives just these two tokens."""
        found = self.compatible.get((left, right))
        if found is None:
            if len(self.compatible) >= 1_000_000:
                self.compatible.clear()
            ends = pieces.merge(left + right, self.pieces.ranks)[1]
            found = self.compatible[left, right] = ends[0] == len(left) and ends[len(left)] == len(left) + len(right)
        return found

    def encode_segment(self, segment: str) -> list[int]:
        last = list(segment)  # last[i]: the last token of the prefix that ends with character i
        for i, piece in self.automaton.iter(segment):
            start = i - len(piece)
            if len(piece) > 1 and (start < 0 or self.may_follow(last[start], piece)):
                last[i] = piece
        out, i = [], len(segment) - 1
        while i >= 0:
            token = last[i]
            known = self.pieces.ids.get(token)
            out += [known] if known is not None else [self.pieces.byte_ids[b] for b in reversed(token.encode())]
            i -= len(token)
        return out[::-1]

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers, with begin and end ids."""
        ends = array("I", [self.pieces.begin]).tobytes(), array("I", [self.pieces.end]).tobytes()
        return b"".join([ends[0], *map(self.packed.__getitem__, pieces.segments(text)), ends[1]])

    def decode(self, ids: bytes) -> str:
        """The text of the ids, without the blank that encoding put in front."""
        text = b"".join(map(self.pieces.texts.__getitem__, memoryview(ids).cast("I"))).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


@cache
def _encoder(model: bytes) -> Encoder:
    return Encoder(model)


def _run(docs: DataFrame, model: str | None, id_col: str, text_col: str, columns: dict[str, str], make) -> DataFrame:
    with open(pieces.model_path(model), "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = corpus.id_and_text(docs, id_col, text_col)
    schema = ", ".join(f"{k} {v}" for k, v in {"doc_id": docs.schema[0].dataType.simpleString(), **columns}.items())
    return corpus.map_texts(docs, lambda ids, texts: {"doc_id": ids, **make(_encoder(shared.value), texts)}, schema)


def encode_texts(docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and token_ids (array of int) of each text; a null text is encoded as an empty one."""

    def make(encoder: Encoder, texts: list[str]) -> dict:
        return {"token_ids": [memoryview(encoder.encode(t)).cast("I").tolist() for t in texts]}

    return _run(docs, model, id_col, text_col, {"token_ids": "array<int>"}, make)


def encoding_digests(docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text, decode the ids, and return n_tokens and the SHA-256 of both results.

    One row per row of ``docs``; a null text is encoded as an empty one, to the begin and end ids.
    """

    def make(encoder: Encoder, texts: list[str]) -> dict:
        ids = [encoder.encode(t) for t in texts]
        return {
            "n_tokens": [len(x) // 4 for x in ids],
            "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
            "decoded_sha256": [hashlib.sha256(encoder.decode(x).encode()).hexdigest() for x in ids],
        }

    return _run(docs, model, id_col, text_col, {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}, make)


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document and return digests that show whether a tokenised corpus is complete."""
    return encoding_digests(corpus.table(spark, data_dir, "documents"))
