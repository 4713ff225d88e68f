"""Count the tokens of every text by byte-pair merging, without making any token ids.

The number of tokens is the number of initial symbols minus the merges made, plus the extra bytes
of characters that the vocabulary lacks.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from envpanel.llm import corpus, pieces


@cache
def _counter(model: bytes) -> pieces.Memo:
    ranks = pieces.load(model).ranks

    def count(segment: str) -> int:
        merges, ends = pieces.merge(segment, ranks)
        fallback = sum(len(c.encode()) - 1 for i, c in enumerate(segment) if c not in ranks and ends[i] == i + 1)
        return len(segment) - merges + fallback

    return pieces.Memo(count)


def count_tokens(docs: DataFrame, model: str | None = None, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of each text under the SentencePiece byte-pair model at the path ``model``.

    Returns doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens), one row per row
    of ``docs``. Begin and end tokens aren't counted. A null text counts as empty: no bytes, no tokens.
    """
    with open(pieces.model_path(model), "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def rows_of(ids: list, texts: list[str]) -> dict[str, list]:
        counts = _counter(shared.value)
        n = [sum(map(counts.__getitem__, pieces.segments(t))) for t in texts]
        return {"doc_id": ids, "n_bytes": [len(t.encode()) for t in texts], "n_tokens": n, "over_limit": [x > limit for x in n]}

    docs = corpus.id_and_text(docs, id_col, text_col)
    return corpus.map_texts(docs, rows_of, f"doc_id {docs.schema[0].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, for sizing training runs and finding texts too long for a context."""
    return count_tokens(corpus.table(spark, data_dir, "documents"))
