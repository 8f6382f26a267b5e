"""Document fingerprints from the words that tell documents apart.

Words that hardly any or very many documents hold say little about a single one.
The lexicon is the band of words between, by inverse document frequency.  A
fingerprint hashes a document's distinct lexicon words, in order, once for each
of several random subsets of the lexicon.  Small edits leave most subsets as
they were; the subsets come in four sizes, so that short and long documents both
have some that an edit spares.

Equal texts have equal fingerprints.  The likeness of two fingerprints is the
share of equal hashes among the subsets that either document has words of.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.llm.ordered import block_of, borders
from contrail.llm.ragged import spread, text_bytes
from contrail.llm.store import table
from contrail.llm.words import mixed, slices, words

RAREST, COMMONEST = 0.001, 0.2
SUBSETS = 64
PORTION = 1 << 20  # words that a task counts before it sends them on
_SHARES = (3, 5, 7, 9)  # the subsets hold 2**-3 to 2**-9 of the lexicon
_STEP = 0x9E3779B97F4A7C15


def _distinct(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words of each text in sorted order, and the number of the text."""
    found = words(texts)
    owner = np.repeat(np.arange(len(found.counts)), found.counts)
    order = np.lexsort((found.hashes, owner))
    w, o = found.hashes[order], owner[order]
    new = np.append(True, (w[1:] != w[:-1]) | (o[1:] != o[:-1])) if len(w) else np.zeros(0, bool)
    return w[new], o[new]


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each word, in portions of bounded size that may repeat a word."""
    terms, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    portion = lambda: pa.RecordBatch.from_pydict({"term": terms.view(np.int64), "n": counts})
    for batch in batches:
        texts = batch.column("text")
        for a, b in slices(texts, 4 << 20):
            own, times = np.unique(_distinct(texts.slice(a, b - a))[0], return_counts=True)
            terms, at = np.unique(np.concatenate([terms, own]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, times]), len(terms)).astype(np.int64)
            if len(terms) >= PORTION:
                yield portion()
                terms, counts = terms[:0], counts[:0]
    yield portion()


def _positions(terms: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted ``terms``; their number for others."""
    at = np.searchsorted(terms, found)
    at[at < len(terms)] = np.where(terms[at[at < len(terms)]] == found[at < len(terms)], at[at < len(terms)], len(terms))
    return at


def lexicon(docs: DataFrame, text_col: str = "text", rarest: float = RAREST, commonest: float = COMMONEST) -> np.ndarray:
    """Hashes of the words that a share of ``rarest`` to ``commonest`` of all documents hold, sorted.

    There are at most (distinct words of a mean document) / ``rarest`` of them,
    however many documents there are, so they fit on every machine.
    """
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    n = docs.count()
    counts = texts.mapInArrow(_holders, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    band = counts.where((F.col("n") >= ceil(rarest * n)) & (F.col("n") <= max(1, commonest * n))).select("term").toPandas()["term"]
    return np.sort(band.to_numpy(np.int64).view(np.uint64))


def _memberships(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subsets that each word belongs to, as lists: starts, lengths and numbers."""
    each = SUBSETS // len(_SHARES)
    belongs = np.column_stack([
        mixed(terms + np.uint64((s + 1) * _STEP % 2**64)) >> np.uint64(64 - _SHARES[s // each]) == 0 for s in range(SUBSETS)
    ]) if len(terms) else np.zeros((0, SUBSETS), bool)
    counts = belongs.sum(axis=1)
    return np.cumsum(counts) - counts, counts, np.nonzero(belongs)[1]


def hashes(texts: pa.Array, terms: np.ndarray, members: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """A row of ``SUBSETS`` 16-bit hashes for each text; 0 where a subset has no word of it.

    A text without any lexicon word gets the hash of all its bytes instead.
    """
    found, owner = _distinct(texts)
    at = _positions(terms, found)
    known = at < len(terms)
    at, found, owner = at[known], found[known], owner[known]
    starts, counts, subsets = members
    own = counts[at]
    where = np.repeat(owner, own) * SUBSETS + subsets[spread(starts[at], own)]
    # words come sorted and distinct, so that their sum names the set
    sums = np.zeros(len(texts) * SUBSETS, np.uint64)
    np.add.at(sums, where, np.repeat(mixed(found * np.uint64(3)), own))
    out = ((mixed(sums) >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
    out[sums == 0] = 0
    out = out.reshape(-1, SUBSETS)
    if len(bare := np.flatnonzero(~out.any(axis=1))):
        raw, ends = text_bytes(texts)
        for i in bare.tolist():
            text = raw[ends[i] : ends[i + 1]]
            seed = np.uint64(int((text.astype(np.uint64) * mixed(np.arange(1, len(text) + 1, dtype=np.uint64))).sum()) + len(text) & (2**64 - 1))
            out[i] = (mixed(seed + np.arange(SUBSETS, dtype=np.uint64) * np.uint64(_STEP)) >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal hashes among the subsets that either of two fingerprints has."""
    either = ((a != 0) | (b != 0)).sum(axis=1)
    return ((a == b) & (a != 0)).sum(axis=1) / np.maximum(either, 1)


def _spelled(x: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in x.astype(">u2")], pa.string())


def _compared(terms):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = _memberships(terms.value)
        for batch in batches:
            for a, b in slices(batch.column("text")):
                part = batch.slice(a, b - a)
                own, edited, following = (hashes(part.column(c), terms.value, members) for c in ("text", "edited", "following"))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("id", "n_chars", "edited_sha256")), _spelled(own), _spelled(edited), pa.array(likeness(own, edited)), pa.array(likeness(own, following))],
                    names=["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )

    return run


def with_following(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, following)``: each text beside that of the next id; the last is followed by the first.

    The table is cut into blocks in the order of ids.  The first document of a
    block is also sent to the block before, where it ends the order, so that no
    block needs another one.
    """
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    firsts = borders(given.select("id"), "id")
    block = block_of(F.col("id"), firsts)
    ends = F.col("id").isin(firsts) if len(firsts) < 100 else F.get(F.lit(firsts).cast("array<bigint>"), block) == F.col("id")
    before = F.when(block == 0, max(len(firsts) - 1, 0)).otherwise(block - 1)
    own, guest = F.struct(block.alias("block"), F.lit(0).alias("guest")), F.struct(before.cast("int").alias("block"), F.lit(1).alias("guest"))
    dealt = given.select("id", "text", F.inline(F.when(ends, F.array(own, guest)).otherwise(F.array(own))))
    order = Window.partitionBy("block").orderBy("guest", "id")
    return dealt.select("id", "text", "guest", F.coalesce(F.lead("text").over(order), "text").alias("following")).where("guest = 0").drop("guest")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited form, whose second half the next text's beginning replaces.

    ``(id_col, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next)``.  NULL counts as an empty text.
    """
    terms = docs.sparkSession.sparkContext.broadcast(lexicon(docs, text_col))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), n - half), F.col("following").substr(F.lit(1), half))
    rows = with_following(docs, id_col, text_col).withColumn("edited", edited)
    rows = rows.select("id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "text", "edited", "following")
    found = rows.mapInArrow(
        _compared(terms),
        "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
    return found.withColumnRenamed("id", id_col)


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and its edited form."""
    return fingerprints(table(spark, tables, "documents"))
