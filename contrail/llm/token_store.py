"""Token ids of a collection in grammar-compressed shards.

Texts are encoded in ascending id order, each followed by an end id.  A shard is
a run of whole or partial documents of up to 2**20 ids.  Within it, pairs of ids
that occur often are replaced by new symbols, again and again, until no pair is
frequent; a pair never reaches across the end of a document.  A shard row holds

    block, part      position of the shard in the collection's order
    first            ids of the same block before the shard
    begun            ids that earlier shards hold of the first document
    documents, sizes document ids, and how many ids of each the shard holds
    symbols          how many symbols stand for these ids
    rules            pairs of symbols (int32); the k-th makes symbol 2**16 + k
    lengths          how many ids each rule expands to (int32)
    sequence         the symbols left (int32)

A document's symbols are found by adding up ``symbols``, and a position within
it by adding up the lengths, so both can be read without expanding the rest.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.llm.ordered import block_of, borders
from contrail.llm.ragged import PieceCache, spread, text_bytes
from contrail.llm.store import table
from contrail.llm.words import slices
from contrail.session import scratch_path

END_ID = 2
SHARD_IDS = 1 << 20
FREQUENT = 32
_FIRST_RULE = 1 << 16
_MOST_SYMBOLS = 1 << 20
_SHARD = (
    "block int, part int, first long, begun long, documents array<long>, sizes array<int>, symbols array<int>, "
    "rules binary, lengths binary, sequence binary"
)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# 1: ASCII letters and digits, 2: ASCII punctuation but the apostrophe, which can begin a word ending
_KIND = np.zeros(256, np.uint8)
_KIND[[*range(33, 39), *range(40, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 2
_KIND[[*range(48, 58), *range(97, 123)]] = 1

_LATIN = re.compile("[a-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+").fullmatch


def compress(ids: np.ndarray, last: np.ndarray, frequent: int = FREQUENT) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(rules, lengths, sequence, last)`` for up to 2**20 ids below 2**16; ``last`` marks ends of documents."""
    if len(ids) and ids.max() >= _FIRST_RULE:
        raise ValueError(f"token ids must be below {_FIRST_RULE}, where the symbols of rules begin")
    sequence, rules, known = ids.astype(np.int64), [], _FIRST_RULE
    # a round replaces all frequent pairs, so the next can only be among those with one of its symbols
    new = 0
    size = np.ones(_MOST_SYMBOLS, np.int32)
    while len(sequence) > 1 and known < _MOST_SYMBOLS:
        recent = sequence >= new
        at = np.flatnonzero(~last[:-1] & (recent[:-1] | recent[1:]))
        packed = np.sort((sequence[at] << 40) | (sequence[at + 1] << 20) | at)
        pairs = packed >> 20
        begins = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])) if len(pairs) else at
        counts = np.diff(np.append(begins, len(pairs)))
        often = np.flatnonzero(counts >= frequent)[: _MOST_SYMBOLS - known]
        if not len(often):
            break
        made = np.zeros(len(sequence), np.int64)
        where = packed[spread(begins[often], counts[often])] & (_MOST_SYMBOLS - 1)
        made[where] = np.repeat(known + np.arange(len(often)), counts[often])
        # of overlapping pairs every other one is taken, from the left
        hit = made > 0
        first = np.flatnonzero(hit & ~np.append(False, hit[:-1]))
        ends = np.flatnonzero(hit & ~np.append(hit[1:], False)) + 1
        every = (ends - first + 1) // 2
        taken = 2 * spread(first, every) - np.repeat(first, every)
        chosen = pairs[begins[often]]
        left, right = chosen >> 20, chosen & (_MOST_SYMBOLS - 1)
        size[known : known + len(often)] = size[left] + size[right]
        rules.append(np.stack([left, right], 1))
        new = known
        known += len(often)
        keep = np.ones(len(sequence), bool)
        keep[taken + 1] = False
        sequence[taken] = made[taken]
        last = last.copy()
        last[taken] = last[taken + 1]
        sequence, last = sequence[keep], last[keep]
    made = np.concatenate(rules) if rules else np.zeros((0, 2), np.int64)
    return made.astype(np.int32), size[_FIRST_RULE:known].copy(), sequence.astype(np.int32), last


def expand(rules: np.ndarray, sequence: np.ndarray) -> np.ndarray:
    """The ids that ``sequence`` stands for: whole shards, or the symbols of one document."""
    while len(big := np.flatnonzero(sequence >= _FIRST_RULE)):
        counts = np.ones(len(sequence), np.int64)
        counts[big] = 2
        at = (np.cumsum(counts) - counts)[big]
        pair = rules[sequence[big] - _FIRST_RULE]
        sequence = np.repeat(sequence, counts)
        sequence[at], sequence[at + 1] = pair[:, 0], pair[:, 1]
    return sequence


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceCache:
    """The tokenizer with its cache, kept for all tasks of a Python worker."""
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model
    by_byte = ByteLevel(add_prefix_space=False, use_regex=False)
    spelling = {c: by_byte.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}

    def lists(new: list[str]) -> list[list[int]]:
        # a piece of Latin letters is one word, which the model can take as it is
        out = [[t.id for t in model.tokenize(x.lower().translate(spelling))] if _LATIN(x) else [] for x in new]
        rest = [i for i, x in enumerate(out) if not x]
        for i, x in zip(rest, tokenizer.encode_batch_fast([new[i] for i in rest], add_special_tokens=False), strict=True):
            out[i] = x.ids
        return out

    return PieceCache(lists)


def encode(texts: pa.Array, cache: PieceCache) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, and how many each has.

    For tokenizers that lower-case, drop white space and join no letters with
    other characters: pieces are cut at white space and between ASCII letters
    or digits and punctuation, where such a tokenizer cuts as well.
    """
    raw, at = text_bytes(texts)
    special = np.flatnonzero((raw[:-1] == 60) & (raw[1:] == 124)) if len(raw) > 1 else []
    low = _LOWER[raw]
    if len(special):  # the strings of special tokens are told by case
        own = np.zeros(len(at), bool)
        own[np.searchsorted(at, special, side="right") - 1] = True
        own = np.repeat(own[:-1], np.diff(at))
        low = np.where(own, raw, low)
    filled = ~_SPACE[low]
    kind = _KIND[low]
    cut = np.zeros(len(low) + 1, bool)
    cut[at] = True
    cut = cut[:-1]
    cut[1:] |= ~filled[:-1] | (kind[1:] + kind[:-1] == 3) & (kind[1:] * kind[:-1] == 2)
    if len(special):
        cut[1:] &= ~own[1:] | ~filled[:-1] | np.isin(np.arange(1, len(low)), at)
    starts = np.flatnonzero(_first_filled(cut, filled))
    inside = np.cumsum(filled) - filled
    ids, counts = cache.tokens(low[filled], inside[starts])
    total = np.append(0, np.cumsum(counts))
    return ids, np.diff(total[np.searchsorted(starts, at)])


def _first_filled(cut: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Where a piece begins: a filled byte that follows a cut, or blanks after one."""
    begin = cut & filled
    begin[1:] |= filled[1:] & ~filled[:-1]
    return begin


def _shards(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _encoder(path)
        block, part, first, begun, next_begun = None, 0, 0, 0, 0
        held: list[tuple[int | None, np.ndarray]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            nonlocal held, size, part, first, begun, next_begun
            sizes = np.array([len(x) for _, x in held], np.int32)
            last = np.zeros(size, bool)
            last[np.cumsum(sizes) - 1] = True
            rules, lengths, sequence, ends = compress(np.concatenate([x for _, x in held]), last)
            symbols = np.diff(np.append(-1, np.flatnonzero(ends))).astype(np.int32)
            row = [block, part, first, begun, [i for i, _ in held], sizes, symbols, rules.tobytes(), lengths.tobytes(), sequence.tobytes()]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary()]
            names = [x.split()[0] for x in _SHARD.split(", ")]
            out = pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=names)
            held, part, first, size, begun, next_begun = [], part + 1, first + size, 0, next_begun, 0
            return out

        for batch in batches:
            for a, b in slices(batch.column("text"), 6 << 20):
                ids, counts = encode(batch.column("text").slice(a, b - a), cache)
                at = 0
                for key, own, n in zip(batch.column("id")[a:b].to_pylist(), batch.column("block")[a:b].to_pylist(), counts.tolist(), strict=True):
                    if own != block:
                        if held:
                            yield flush()
                        block, part, first = own, 0, 0
                    rest = np.append(ids[at : at + n], end_id)
                    at += n
                    if size and size + len(rest) > SHARD_IDS:
                        yield flush()
                    for begin in range(0, len(rest), SHARD_IDS):
                        if begin:
                            next_begun = begin
                            yield flush()
                        held.append((key, rest[begin : begin + SHARD_IDS]))
                        size += len(held[-1][1])
        if held:
            yield flush()

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> None:
    """Encode ``docs`` with the tokenizer file and write the shards as a table at ``path``.

    NULL counts as an empty text, which has the end id only.
    """
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    firsts = borders(given.select("id"), "id")
    placed = given.withColumn("block", block_of(F.col("id"), firsts))
    placed.repartition("block").sortWithinPartitions("block", "id").mapInArrow(_shards(tokenizer, end_id), _SHARD).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            rules = np.frombuffer(row["rules"], np.int32).reshape(-1, 2)
            ids = expand(rules, np.frombuffer(row["sequence"], np.int32)).astype("<u4")
            ends = np.cumsum(row["sizes"])
            starts = ends - row["sizes"]
            offset = np.where(starts == 0, row["begun"], 0)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([row["block"]] * len(ends), pa.int32()), "doc_id": pa.array(row["documents"], pa.int64()),
                "start": pa.array(row["first"] + starts - offset, pa.int64()), "offset": pa.array(offset, pa.int64()),
                "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
            })


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, offset, ids)`` from written shards: ids as little-endian unsigned 32-bit integers.

    ``start`` counts the ids of all documents before this one.  A document of
    more than 2**20 ids comes in several rows, of which ``offset`` gives the order.
    """
    shards = spark.read.parquet(path)
    blocks = shards.groupBy("block").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    # one row for each block, of which there is a fixed number at most
    before = F.coalesce(F.sum("n").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bases = blocks.select("block", before.alias("base"))
    rows = shards.mapInArrow(_read, "block int, doc_id long, start long, offset long, ids binary")
    return rows.join(F.broadcast(bases), "block").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "offset", "ids")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Checksums of documents from those of their parts."""
    for batch in batches:
        sums = []
        for parts in batch.column("parts").to_pylist():
            total = parts[0]["crc"]
            for p in parts[1:]:
                blank = bytes(4 * p["n"])
                total = zlib.crc32(blank, total) ^ zlib.crc32(blank) ^ p["crc"]
            sums.append(total)
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` for every document of written shards."""
    n = (F.octet_length("ids") / 4).cast("long")
    parts = read_tokens(spark, path).select("doc_id", "start", F.struct("offset", n.alias("n"), F.crc32("ids").alias("crc")).alias("part"))
    whole = parts.groupBy("start").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list("part")).alias("parts"))
    total = F.aggregate("parts", F.lit(0).cast("long"), lambda a, p: a + p["n"])
    return whole.select("doc_id", "start", total.alias("n_tokens"), "parts").mapInArrow(
        _joined, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def document_tokens(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents, read them back and report their place and checksum."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    path = scratch_path(spark, "tokens")
    write_tokens(table(spark, tables, "documents"), path, f"{folder}/word_bpe_49k.json")
    return token_digests(spark, path)
