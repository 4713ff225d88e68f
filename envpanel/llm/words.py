"""Words of a whole Arrow batch of texts as 64-bit hashes, found in one vectorised pass.

A word is a run of bytes other than blank, tab and the line and page breaks; A to Z count as a to
z. Its hash is the difference of two prefix sums, each byte weighted by a power of an odd number,
divided by the power at the word's start and then mixed.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PART = 1 << 22  # bytes taken at once


@cache
def _powers(base: int) -> np.ndarray:
    steps = np.full(PART + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit permutation in which every bit of ``h`` changes about half of the result's bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _part(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word in ``data`` and its hash."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACE[data]
    starts = np.flatnonzero(space[:-2] & ~space[1:-1])
    ends = np.flatnonzero(~space[1:-1] & space[2:]) + 1
    if len(data) > PART:  # one word longer than a part
        powers, inverse = (np.cumprod(np.r_[np.uint64(1), np.full(len(data), b, np.uint64)], dtype=np.uint64) for b in (_BASE, pow(_BASE, -1, 2**64)))
    else:
        powers, inverse = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[_LOWER[data]] * powers[: len(data)], dtype=np.uint64, out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and where each text's words start (one more than texts).

    Null texts have no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    hashes, bounds = [np.zeros(0, np.uint64)], np.zeros(len(offsets), np.int64)
    first = n = 0
    while first < len(offsets) - 1:  # whole texts of PART bytes together, or one longer text
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PART, "right")) - 1)
        # Texts are joined by nothing, so a blank is put between them.
        at = offsets[first : last + 1] - offsets[first]
        part = np.full(at[-1] + last - first, 32, np.uint8)
        keep = np.ones(len(part), bool)
        keep[at[1:] + np.arange(last - first)] = False
        part[keep] = data[offsets[first] : offsets[last]]
        starts, found = _part(part)
        bounds[first + 1 : last + 1] = n + np.searchsorted(starts, at[1:] + np.arange(last - first))
        hashes.append(found)
        n += len(found)
        first = last
    return np.concatenate(hashes), bounds


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` words in a row, and their bounds by text; a shorter text is one window of all its words."""
    counts = np.diff(bounds)
    sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.r_[0, np.cumsum(sizes)]
    at = np.repeat(bounds[:-1] - out[:-1], sizes) + np.arange(out[-1])
    last = np.repeat(bounds[1:], sizes)
    rolled = np.full(len(at), size, np.uint64)
    for k in range(size):
        inside = at + k < last
        rolled = np.where(inside, mix(rolled * np.uint64(_BASE) + hashes[np.minimum(at + k, len(hashes) - 1)]), rolled) if len(at) else rolled
    return rolled, out
