"""Search for benchmark passages in documents with shift tables over words.

The search strings are all runs of 13 words of the benchmark items; an item of
fewer words is one string.  Strings of one length are searched together: the
last two words of the current position are looked up in a table that says how
far the next possible match is away, which for most positions is the greatest
jump.  Where the jump is zero, the strings that end with these two words are
compared word by word.

The benchmark is a query set: it is read in blocks of bounded size, and each
block is held against all documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.store import table
from contrail.llm.words import mixed, slices, words

WINDOW = 13
BLOCK_CHARS = 16_000_000


class Strings(NamedTuple):
    """Search strings of one length: jumps by word pair, and the strings by their last pair."""

    length: int
    jumps: dict[int, int]
    endings: dict[int, dict[bytes, list[int]]]


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """A key for each word and its successor; the last word stands alone."""
    after = np.append(hashes[1:], np.uint64(0))
    return mixed(hashes * np.uint64(3) + after)


def search_strings(texts: list[str]) -> list[Strings]:
    """Tables for the windows of ``texts``; strings carry the numbers of their texts."""
    found = words(pa.array(texts, pa.large_string()))
    by_length: dict[int, Strings] = {}
    at = 0
    pairs = _pairs(found.hashes).tolist()
    alone = found.hashes.tolist()
    for item, n in enumerate(found.counts.tolist()):
        if n:
            size = min(n, WINDOW)
            block = min(2, size)
            keys = pairs if block == 2 else alone
            group = by_length.setdefault(size, Strings(size, {}, defaultdict(dict)))
            for i in range(at, at + n - block + 1):
                jump = max(0, size - block - (i - at))
                group.jumps[keys[i]] = min(jump, group.jumps.get(keys[i], size))
            for i in range(at, at + n - size + 1):
                group.endings[keys[i + size - block]].setdefault(found.spelled(i, i + size), []).append(item)
        at += n
    return list(by_length.values())


def _search(ids: list[str | None], strings: list[Strings]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for a, b in slices(texts):
                part = batch.slice(a, b - a)
                found = words(texts.slice(a, b - a))
                pairs, alone = _pairs(found.hashes).tolist(), found.hashes.tolist() if any(s.length == 1 for s in strings) else []
                hit = np.zeros(len(found.hashes) + 1, np.int32)
                items: list[list[str]] = []
                last = 0
                for n, before in zip(found.counts.tolist(), part.column("items").to_pylist(), strict=True):
                    first, last, seen = last, last + n, set(before)
                    for length, jumps, endings in strings:
                        block = min(2, length)
                        keys, far = (pairs, length - 1) if block == 2 else (alone, 1)
                        i, end = first + length - block, last - block
                        while i <= end:
                            jump = jumps.get(keys[i], far)
                            if jump:
                                i += jump
                                continue
                            start = i + block - length
                            if of := endings[keys[i]].get(found.spelled(start, i + block)):
                                hit[start] += 1
                                hit[i + block] -= 1
                                seen.update(ids[x] for x in of if ids[x] is not None)
                            i += 1
                    items.append(sorted(seen))
                covered = np.flatnonzero(np.cumsum(hit[:-1]) > 0)
                owner = np.searchsorted(np.cumsum(found.counts), covered, side="right")
                covered = covered - (np.cumsum(found.counts) - found.counts)[owner]
                at = np.searchsorted(owner, np.arange(b - a + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"), part.column("text"), pa.array(found.counts, pa.int64()),
                        _united(part.column("hits"), pa.ListArray.from_arrays(pa.array(at), pa.array(covered, pa.int32()))),
                        pa.array(items, pa.list_(pa.string())),
                    ],
                    names=["id", "text", "n_words", "hits", "items"],
                )

    return run


def _united(before: pa.Array, now: pa.ListArray) -> pa.Array:
    """Word positions found by earlier blocks of the benchmark, and those of this one."""
    if not len(before.flatten()):
        return now
    both = [sorted({*x, *y}) for x, y in zip(before.to_pylist(), now.to_pylist(), strict=True)]
    return pa.array(both, pa.list_(pa.int32()))


def _blocks(items: Iterable, limit: int) -> Iterator[list]:
    block, size = [], 0
    for row in items:
        block.append(row)
        size += len(row["text"]) + 50
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """One row for each row of ``docs`` with what it shares with ``benchmark(item_id, text)``.

    ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` (sorted ids
    found), ``n_items``, ``items_sha256`` (of the comma-joined ids), and
    ``contaminated``: at least one word in twenty is hit.  NULL and empty texts have no words and
    are clean; items without words or without a text match nothing.
    """
    found = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"),
    )
    schema = found.schema
    given = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    for block in [*_blocks(given.toLocalIterator(), block_chars)] or [[]]:
        strings = search_strings([r["text"] for r in block])
        found = found.mapInArrow(_search([r["item_id"] for r in block], strings), schema)
    n_hit = F.size("hits").cast("long")
    return found.select(
        F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"), "items",
    )


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return contamination(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
