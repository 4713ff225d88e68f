"""The vocabulary of a SentencePiece byte-pair model, cut down to what merging needs.

Covers models that keep the text as it is (no normalisation), put one blank before it and fall
back to bytes for unknown characters; :func:`load` refuses others.
"""

from __future__ import annotations

import os
import re
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import sentencepiece

BLANK = "▁"
# No piece goes on after a blank that follows a letter, nor over a line break, so the merges in
# one of these segments never depend on its neighbours.
SEGMENT = re.compile(f"{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n+")
PROBE = " a  b\n\x00é \U0001f600 "


class Pieces(NamedTuple):
    ranks: dict[str, float]  # text of a piece -> merge priority, lowest first
    ids: dict[str, int]
    byte_ids: list[int]
    texts: list[bytes]  # what each id decodes to
    begin: int
    end: int


def model_path(path: str | None = None) -> str:
    """``path``, or the 32k byte-pair model in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load(model: bytes) -> Pieces:
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    ranks, ids, byte_ids, texts = {}, {}, [0] * 256, []
    for i in range(sp.get_piece_size()):
        piece = sp.id_to_piece(i)
        if sp.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]))
        elif sp.is_control(i) or sp.is_unknown(i):
            texts.append(b"")
        else:
            ranks[piece], ids[piece] = -sp.get_score(i), i
            texts.append(piece.replace(BLANK, " ").encode())
    if not any(byte_ids) or sp.decode(sp.encode(PROBE)) != PROBE:
        raise ValueError("the model must keep texts as they are and fall back to bytes")
    if any(BLANK in p.lstrip(BLANK) or "\n" in p for p in ranks):
        raise ValueError("the model has pieces that span words")
    return Pieces(ranks, ids, byte_ids, texts, sp.bos_id(), sp.eos_id())


def segments(text: str) -> list[str]:
    """The text with blanks marked and one put in front, cut where no merge can cross."""
    return SEGMENT.findall(BLANK + text.replace(" ", BLANK)) if text else []


def merge(symbols: str, ranks: dict[str, float]) -> tuple[int, list[int]]:
    """Merge the characters of ``symbols`` pair by pair, lowest rank first, leftmost among equals.

    A heap holds the adjacent pairs that form a piece. The symbols are a linked list: ``ends[i]``
    is where the symbol that starts at i ends, and so where the next one starts; ``starts[j]`` is
    where the symbol that ends at j starts. Returns the number of merges and ``ends``, which is 0
    where no symbol starts any more.
    """
    n = len(symbols)
    ends, starts, merges = list(range(1, n + 1)), list(range(-1, n)), 0
    heap = [(ranks[p], i, i + 1, i + 2) for i in range(n - 1) if (p := symbols[i : i + 2]) in ranks]
    heapify(heap)
    while heap:
        _, i, middle, end = heappop(heap)
        if ends[i] != middle or ends[middle] != end:
            continue  # one of the two has been merged since
        ends[i], ends[middle], starts[end] = end, 0, i
        merges += 1
        if i and (p := symbols[(left := starts[i]) : end]) in ranks:
            heappush(heap, (ranks[p], left, i, end))
        if end < n and (p := symbols[i : (right := ends[end])]) in ranks:
            heappush(heap, (ranks[p], i, end, right))
    return merges, ends


class Memo(dict):
    """Results of ``function`` by argument, forgotten all at once when ``most`` are held."""

    def __init__(self, function, most: int = 400_000):
        self.function, self.most = function, most

    def __missing__(self, key):
        value = self.function(key)
        if len(self) >= self.most:
            self.clear()
        if len(key) < 64:
            self[key] = value
        return value
