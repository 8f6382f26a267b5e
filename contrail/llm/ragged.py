"""Lists of different lengths in flat numpy arrays, and texts cut into dictionary-coded pieces."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of each list, one list after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(int(ends[-1]) if len(ends) else 0)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 of all texts in a row, and where each begins and the last ends."""
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]], at - at[0]


class PieceCache:
    """Token ids of text pieces that recur, kept for all batches of a task.

    ``encode`` turns a list of new pieces into lists of ids.  The cache is
    emptied when it holds more than ``limit`` pieces, which costs time, not results.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = 400_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.int32)
        self.ends = np.zeros(1 << 18, np.int64)

    def tokens(self, raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces that begin at ``starts``, and how many each piece has."""
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        offsets = np.append(starts, len(raw)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(raw))
        coded = pc.dictionary_encode(pieces)
        spelled = coded.dictionary.to_pylist()
        if len(self.known) + len(spelled) > self.limit:
            self._clear()
        new = [x for x in spelled if x not in self.known]
        if new:
            n = len(self.known)
            lists = self.encode(new)
            counts = np.fromiter(map(len, lists), np.int64, len(lists))
            end = int(self.ends[n])
            total = end + int(counts.sum())
            if total > len(self.ids):
                self.ids = np.resize(self.ids, 2 * total)
            if n + len(new) >= len(self.ends):
                self.ends = np.resize(self.ends, 2 * (n + len(new)))
            self.ids[end:total] = np.fromiter((i for x in lists for i in x), np.int32, total - end)
            self.ends[n + 1 : n + 1 + len(new)] = end + np.cumsum(counts)
            self.known.update(zip(new, range(n, n + len(new)), strict=True))
        at = np.fromiter((self.known[x] for x in spelled), np.int64, len(spelled))[coded.indices.to_numpy()]
        counts = self.ends[at + 1] - self.ends[at]
        return self.ids[spread(self.ends[at], counts)], counts
