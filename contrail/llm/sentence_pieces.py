"""SentencePiece encoding and decoding of texts of any length.

A text is cut before each space and line break.  No piece of the vocabulary
reaches across such a cut, so it is a boundary with a single state, and each
distinct stretch between cuts is encoded once.

A stretch without any cut can itself be of any length.  It is split into chunks
at fixed positions, where the state is the piece that lies across the split.  A
sequence of pieces is the model's own encoding exactly if that holds for every
two neighbours, so that a path scores 0 if all its neighbours fit and minus
infinity if not.  Each chunk yields the matrix of best scores from its entry
states to its exit states.  The matrices are combined in the (max, +) algebra,
where with these two scores a row is a set of bits, and once the states at
the splits are known each chunk is traced back by itself.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.ragged import PieceCache, spread, text_bytes
from contrail.llm.store import table
from contrail.llm.words import slices

LONG_STRETCH = 2_000
CHUNK = 500
_SLICE_BYTES = 8 << 20

State = tuple[str, int]  # a piece and the position where it ends


class Transfer(NamedTuple):
    """A chunk's matrix: for each state that the chunk reaches, the entry states it can be reached from, as bits."""

    entries: list[State]
    reached: dict[State, int]
    end: int


class Model:
    """A model file with what encoding in parts needs."""

    def __init__(self, path: str):
        import sentencepiece

        self.processor = p = sentencepiece.SentencePieceProcessor(model_file=path)
        self.spelling = []
        self.known: dict[str, int] = {}
        for i in range(p.get_piece_size()):
            piece = p.id_to_piece(i)
            if p.is_byte(i):
                self.spelling.append(bytes([int(piece[3:5], 16)]))
            elif p.is_control(i) or p.is_unknown(i) or p.is_unused(i):
                self.spelling.append(b"")
            else:
                self.spelling.append(piece.replace("▁", " ").encode())
                self.known[piece.replace("▁", " ")] = i
        if any(" " in x.lstrip(" ") or "\n" in x for x in self.known):
            raise ValueError(f"{path}: pieces reach across spaces or line breaks")
        self.longest = max(map(len, self.known))
        self.bytes = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.lead = len(p.encode("\n"))
        self.fits = lru_cache(maxsize=1 << 18)(self._fits)
        self.cache = PieceCache(self._lists)

    def _plain(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts as they are; the model would put a space before them, which the line break takes."""
        return [x[self.lead :] for x in self.processor.encode(["\n" + t for t in texts], num_threads=1)]

    def _ids(self, piece: str) -> list[int]:
        return [self.known[piece]] if piece in self.known else [self.bytes[b] for b in piece.encode()]

    def _fits(self, a: str, b: str) -> bool:
        return self._plain([a + b])[0] == self._ids(a) + self._ids(b)

    def _lists(self, new: list[str]) -> list[list[int]]:
        out = self._plain([x if len(x) <= LONG_STRETCH else "" for x in new])
        for i, x in enumerate(new):
            if len(x) > LONG_STRETCH:
                out[i] = self.scanned(x)
        return out

    def _pieces(self, text: str, at: int) -> Iterator[str]:
        yield text[at]
        for k in range(2, min(self.longest, len(text) - at) + 1):
            if text[at : at + k] in self.known:
                yield text[at : at + k]

    def transfer(self, text: str, begin: int, end: int) -> Transfer:
        """The matrix of the chunk from ``begin`` to ``end``."""
        entries = [("", 0)] if not begin else [
            (x, s + len(x)) for s in range(max(0, begin - self.longest), begin) for x in self._pieces(text, s) if s + len(x) >= begin
        ]
        reached: dict[State, int] = {}
        by_end: dict[int, dict[str, int]] = defaultdict(dict)
        for i, (x, at) in enumerate(entries):
            by_end[at][x] = by_end[at].get(x, 0) | 1 << i
        for at in range(begin, end + self.longest):
            for a, bits in by_end.pop(at, {}).items():
                reached[a, at] = bits
                if at < end:
                    for b in self._pieces(text, at):
                        if not a or self.fits(a, b):
                            row = by_end[at + len(b)]
                            row[b] = row.get(b, 0) | bits
        return Transfer(entries, reached, end)

    def scanned(self, text: str, chunk: int = CHUNK) -> list[int]:
        """Ids of a stretch without spaces inside, by chunks."""
        parts = [self.transfer(text, b, min(b + chunk, len(text))) for b in range(0, len(text), chunk)]
        alive = [{("", 0)}]
        for t in parts:
            mask = sum(1 << i for i, x in enumerate(t.entries) if x in alive[-1])
            alive.append({x for x, bits in t.reached.items() if x[1] >= t.end and bits & mask})
        state = next(x for x in alive[-1] if x[1] == len(text))
        found: list[str] = []
        for t, before in zip(reversed(parts), reversed(alive[:-1]), strict=True):
            bits = t.reached[state]
            entry = next(i for i, x in enumerate(t.entries) if bits >> i & 1 and x in before)
            while state != t.entries[entry]:
                found.append(state[0])
                at = state[1] - len(state[0])
                state = next(
                    (a, at) for a in self._ending(text, at) if t.reached.get((a, at), 0) >> entry & 1 and (not a or self.fits(a, found[-1]))
                )
        return [i for x in reversed(found) for i in self._ids(x)]

    def _ending(self, text: str, at: int) -> Iterator[str]:
        if not at:
            yield ""
        for k in range(1, min(self.longest, at) + 1):
            yield text[at - k : at]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and how many each has, as the library gives them."""
        raw, at = text_bytes(texts)
        filled = np.diff(at) > 0
        # the model puts a space before every text that isn't empty
        spaced = np.insert(raw, at[:-1][filled], 32)
        at = at + np.append(0, np.cumsum(filled))
        blank = spaced == 32
        cut = spaced == 10
        cut[1:] |= blank[1:] & ~blank[:-1]
        cut[at[:-1][filled]] = True
        starts = np.flatnonzero(cut)
        ids, counts = self.cache.tokens(spaced, starts)
        total = np.append(0, np.cumsum(counts))
        return ids, np.diff(total[np.searchsorted(starts, at)])

    @property
    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not hasattr(self, "_table"):
            sizes = np.array([len(x) for x in self.spelling])
            self._table = np.frombuffer(b"".join(self.spelling), np.uint8), np.cumsum(sizes) - sizes, sizes
        return self._table

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts of lists of ids."""
        flat, starts, sizes = self.table
        raw = flat[spread(starts[ids], sizes[ids])]
        total = np.append(0, np.cumsum(sizes[ids]))
        at = total[np.append(0, np.cumsum(counts))]
        filled = np.diff(at) > 0
        keep = np.ones(len(raw), bool)
        keep[at[:-1][filled]] = False  # the space that encoding put there
        at = at - np.append(0, np.cumsum(filled))
        return pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(raw[keep]))


@lru_cache(maxsize=1)
def _model(path: str) -> Model:
    """The model with its cache, kept for all tasks of a Python worker."""
    return Model(path)


def _encoded(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(path)
        for batch in batches:
            texts = batch.column("text")
            for a, b in slices(texts, _SLICE_BYTES):
                ids, counts = model.encode(texts.slice(a, b - a))
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(a, b - a), lists], names=["id", "ids"])

    return run


def _decoded(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(path)
        for batch in batches:
            for a in range(0, len(batch), 1000):
                part = batch.slice(a, 1000)
                lists = part.column("ids")
                texts = model.decode(lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([part.column("id"), lists, texts.cast(pa.string())], names=["id", "ids", "text"])

    return run


def encoded(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids)`` for every row; NULL and empty texts have no ids."""
    given = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return given.mapInArrow(_encoded(model), f"id {given.dtypes[0][1]}, ids array<int>").withColumnRenamed("id", id_col)


def decoded(tokens: DataFrame, model: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``(id_col, ids_col, text)`` for every row; NULL lists give empty texts."""
    given = tokens.select(F.col(id_col).alias("id"), F.coalesce(F.col(ids_col), F.array().cast("array<int>")).alias("ids"))
    found = given.mapInArrow(_decoded(model), f"id {given.dtypes[0][1]}, ids array<int>, text string")
    return found.select(F.col("id").alias(id_col), F.col("ids").alias(ids_col), "text")


def model_file(folder: str | None = None) -> str:
    return f"{folder or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def document_pieces(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Ids of every document, and the text that they decode to."""
    model = model_file(tokenizers)
    found = decoded(encoded(table(spark, tables, "documents"), model), model)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "text")
