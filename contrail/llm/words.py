"""Words and word shingles of many texts at once, as numpy arrays over Arrow buffers.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count as
a-z.  Texts are cut at bytes, which is safe: in UTF-8 every byte of a non-ASCII
character is 128 or more.  Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE = 5
SLICE_BYTES = 2 << 20

_FOLD = np.zeros(256, np.uint8)
_FOLD[48:58] = np.arange(48, 58)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of a run of texts: ``counts`` per text, the rest per word."""

    counts: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    folded: np.ndarray

    def spelled(self, first: int, last: int) -> bytes:
        """Words ``first`` to ``last`` (exclusive), joined by spaces."""
        return b" ".join(
            self.folded[a:b].tobytes() for a, b in zip(self.starts[first:last], self.ends[first:last], strict=True)
        )


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that any of them can serve as a uniform draw."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def ladder(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out)

    return ladder(_BASE), ladder(_BASE_INVERSE)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes of text each; a longer text is a range of its own."""
    sizes = np.diff(_offsets(texts))
    first, total = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if total and total + n > limit:
            yield first, i
            first, total = i, 0
        total += n
    if first < len(texts):
        yield first, len(texts)


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind, len(texts) + 1, texts.offset * np.dtype(kind).itemsize).astype(np.int64)


def words(texts: pa.Array) -> Words:
    """Split non-null texts into words."""
    at = _offsets(texts)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    at = at - at[0]
    folded = _FOLD[raw]
    inside = np.zeros(len(raw) + 1, bool)
    inside[:-1] = folded != 0
    change = inside.copy()
    change[1:] ^= inside[:-1]
    edges = np.flatnonzero(change)
    starts, ends = edges[::2], edges[1::2]
    # words that run on across the border of two texts are cut there
    borders = at[1:-1]
    borders = np.unique(borders[(borders > 0) & (borders < len(raw))])
    borders = borders[inside[borders] & inside[borders - 1]]
    if len(borders):
        starts, ends = np.sort(np.concatenate([starts, borders])), np.sort(np.concatenate([ends, borders]))
    counts = np.diff(np.searchsorted(starts, at))
    power, inverse = _powers(1 << max(16, int(len(raw)).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(folded * power[: len(raw)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    return Words(counts, hashes, starts, ends, folded)


def shingles(found: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and how many each text has.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    counts, h = found.counts, found.hashes
    last = np.cumsum(counts)
    first = last - counts
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    total = int(n.sum())
    begin = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(total)
    room = np.repeat(last, n)
    out = np.zeros(total, np.uint64)
    for k in range(size):
        pos = begin + k
        ok = pos < room
        step = np.zeros(total, np.uint64)
        step[ok] = h[pos[ok]]
        out = (out + step) * np.uint64(_BASE)
    return mixed(out), n
