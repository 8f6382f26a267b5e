"""Ranked search for the best documents by the weights of shared terms.

The index is a table of segments, each with the postings of a few thousand documents.
For a set of queries, every segment gets the impact of each posting, the greatest
impact of each term, and, for pairs of terms that queries often hold together, the
documents with both and the greatest impact the two have together there.

A query skips terms whose bounds together cannot lift a document over the lowest
score among the best so far; only documents with one of its other terms are scored.  Two common
terms seldom both reach their maximum in one document, so bounds of pairs let a
query skip more than those of single terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.llm.ragged import spread
from contrail.llm.store import stored, table
from contrail.llm.words import slices, words

BEST = 50
TERMS_PER_BLOCK = 200_000
COMMON_TERMS = 16
PAIRS = 512

SEGMENT = "ids array<long>, lengths array<long>, terms array<long>, sizes array<int>, docs array<int>, counts array<int>"
WEIGHTED = (
    "ids array<long>, terms array<int>, sizes array<int>, docs array<int>, impacts array<long>, "
    "pairs array<int>, pair_sizes array<int>, pair_docs array<int>, pair_tops array<long>"
)


def _row(schema: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """One row of arrays."""
    kinds = [(name, pa.int64() if "long" in kind else pa.int32()) for name, kind in (c.split() for c in schema.split(", "))]
    arrays = [(c if isinstance(c, pa.Array) else pa.array(c)).cast(kind) for c, (_, kind) in zip(columns, kinds, strict=True)]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a) for a in arrays]
    return pa.RecordBatch.from_arrays(lists, names=[name for name, _ in kinds])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch.column("text")):
            found = words(batch.column("text").slice(a, b - a))
            order = np.argsort(found.hashes, kind="stable")
            term, doc = found.hashes[order].view(np.int64), np.repeat(np.arange(b - a), found.counts)[order]
            new = np.flatnonzero(np.append(len(term) > 0, (term[1:] != term[:-1]) | (doc[1:] != doc[:-1]))[: len(term)])
            lists = np.flatnonzero(np.append(len(new) > 0, term[new[1:]] != term[new[:-1]])[: len(new)])
            yield _row(
                SEGMENT, batch.column("id").slice(a, b - a), found.counts, term[new[lists]], np.diff(np.append(lists, len(new))),
                doc[new], np.diff(np.append(new, len(term))),
            )


def index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A written table of segments over all rows of ``docs``; NULL texts have no terms.

    Terms are runs of letters, digits and non-ASCII characters, A-Z as a-z, known by 64-bit hashes.
    """
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return stored(given.mapInArrow(_index, SEGMENT), "segments", large_rows=True)


class Queries(NamedTuple):
    """Terms (ascending hashes), each query as numbers of its terms, and pairs of terms with a list of their own."""

    terms: np.ndarray
    queries: list[np.ndarray]
    pairs: np.ndarray


def _held(terms: np.ndarray):
    """How many documents hold each of ``terms``, by number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            given, sizes = batch.column("terms").flatten().to_numpy(), batch.column("sizes").flatten().to_numpy()
            at = np.minimum(np.searchsorted(terms, given), len(terms) - 1)
            own = terms[at] == given
            total += np.bincount(at[own], sizes[own], len(terms)).astype(np.int64)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["term", "n"])

    return run


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for i in range(len(batch)):
            yield [c.slice(i, 1).flatten() for c in batch.columns]


def _weighted(asked: Queries, weights: np.ndarray, n_docs: int, n_terms: int):
    """Segments with only the terms that are asked for, their impacts, and the lists of pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, *columns in _arrays(batches):
            lengths, given, sizes, docs, counts = (c.to_numpy() for c in columns)
            norm = 50 + 50 * lengths * n_docs // max(n_terms, 1)
            at = np.minimum(np.searchsorted(asked.terms, given), len(asked.terms) - 1)
            own = np.flatnonzero(asked.terms[at] == given)
            number, size = at[own], sizes[own].astype(np.int64)
            posting = spread((np.cumsum(sizes) - sizes)[own], size)
            doc, count = docs[posting], counts[posting].astype(np.int64)
            impact = np.repeat(weights[number], size) * (1_000_000_000 * count // (1000 * count + 20 * norm[doc]))
            start = np.full(len(asked.terms), -1)
            start[number] = np.cumsum(size) - size
            length = np.zeros(len(asked.terms), np.int64)
            length[number] = size
            pairs, pair_docs, tops = [], [], []
            for k in np.flatnonzero((start[asked.pairs] >= 0).all(axis=1)):
                (a, b), (n, m) = start[asked.pairs[k]], length[asked.pairs[k]]
                both, i, j = np.intersect1d(doc[a : a + n], doc[b : b + m], assume_unique=True, return_indices=True)
                pairs.append(k)
                pair_docs.append(both)
                tops.append((impact[a + i] + impact[b + j]).max(initial=0))
            yield _row(
                WEIGHTED, ids, number, size, doc, impact, np.array(pairs, np.int32), np.array([len(x) for x in pair_docs], np.int32),
                np.concatenate([np.zeros(0, np.int32), *pair_docs]), np.array(tops, np.int64),
            )

    return run


def _disjoint(asked: Queries) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, pairs with a list of their own that share no term, and its other terms."""
    known = {(a, b): k for k, (a, b) in enumerate(asked.pairs.tolist())}
    parts = []
    for query in asked.queries:
        own = set(query.tolist())
        free, pairs = own & set(asked.pairs.ravel().tolist()), []
        for k in sorted(known[x] for x in combinations(sorted(free), 2) if x in known):
            if free.issuperset(asked.pairs[k].tolist()):
                pairs.append(k)
                free.difference_update(asked.pairs[k].tolist())
        alone = own.difference(asked.pairs[pairs].ravel().tolist() if pairs else ())
        parts.append((np.array(pairs, np.int64), np.array(sorted(alone), np.int64)))
    return parts


class Segment:
    """Postings of one segment, with the greatest impacts of terms and pairs."""

    def __init__(self, asked: Queries, columns: list[pa.Array]):
        self.ids = columns[0]
        terms, sizes, self.docs, self.impacts, pairs, pair_sizes, self.pair_docs, pair_tops = (c.to_numpy() for c in columns[1:])
        self.start, self.end = (np.zeros(len(asked.terms), np.int64) for _ in range(2))
        self.end[terms] = np.cumsum(sizes)
        self.start[terms] = self.end[terms] - sizes
        self.top = np.zeros(len(asked.terms), np.int64)
        if len(terms):
            self.top[terms] = np.maximum.reduceat(self.impacts, self.start[terms])
        self.pairs = asked.pairs
        self.pair_end = np.zeros(len(asked.pairs), np.int64)
        self.pair_end[pairs] = np.cumsum(pair_sizes)
        self.pair_start = self.pair_end.copy()
        self.pair_start[pairs] -= pair_sizes
        self.joint = np.zeros(len(asked.pairs), np.int64)
        self.joint[pairs] = pair_tops
        self.apart = self.top[asked.pairs].max(axis=1, initial=0)

    def best(self, pairs: np.ndarray, alone: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``least`` for the terms of ``pairs`` and those ``alone``, and their scores."""
        bounds = np.concatenate([np.maximum(self.joint[pairs], self.apart[pairs]), self.top[alone]])
        order = np.argsort(bounds)
        below = np.cumsum(bounds[order])
        skipped = int(np.searchsorted(below, least))
        score = np.zeros(len(self.ids), np.int64)
        for unit in order[skipped:]:
            for t in self.pairs[pairs[unit]] if unit < len(pairs) else (alone[unit - len(pairs)],):
                own = slice(self.start[t], self.end[t])
                score[self.docs[own]] += self.impacts[own]
        found = np.flatnonzero(score)
        for i in range(skipped - 1, -1, -1):
            found = found[score[found] + below[i] >= least]
            if not len(found):
                break
            unit = order[i]
            if unit >= len(pairs):
                self._add(alone[unit - len(pairs)], found, score)
                continue
            k = pairs[unit]
            # only documents that hold both terms can reach their joint maximum
            both = self.pair_docs[self.pair_start[k] : self.pair_end[k]]
            can = np.where(_place(both, found)[1], self.joint[k], self.apart[k]) + (below[i] - bounds[unit])
            found = found[score[found] + can >= least]
            for t in self.pairs[k]:
                self._add(t, found, score)
        found = found[score[found] >= least]
        return found, score[found]

    def _add(self, term: int, found: np.ndarray, score: np.ndarray) -> None:
        own = slice(self.start[term], self.end[term])
        at, there = _place(self.docs[own], found)
        score[found[there]] += self.impacts[own][at[there]]


def _place(among: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``found`` is or would be in the ascending list ``among``, and whether it is there."""
    at = np.searchsorted(among, found)
    there = np.zeros(len(found), bool)
    inside = at < len(among)
    there[inside] = among[at[inside]] == found[inside]
    return at, there


def _search(asked: Queries, least: np.ndarray, best: int):
    """The best documents of all segments of a task for each query, as ``(query, id, score)``."""
    parts = _disjoint(asked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bar = least.tolist()
        kept: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in parts]
        for columns in _arrays(batches):
            segment = Segment(asked, columns)
            ids = segment.ids.fill_null(np.iinfo(np.int64).max).to_numpy()
            for q, (pairs, alone) in enumerate(parts):
                found, score = segment.best(pairs, alone, bar[q])
                if len(found):
                    i, s = np.append(kept[q][0], ids[found]), np.append(kept[q][1], score)
                    order = np.lexsort((i, -s))[:best]
                    kept[q] = i[order], s[order]
                    if len(order) == best:
                        bar[q] = max(bar[q], int(s[order[-1]]))
        query = np.repeat(np.arange(len(kept)), [len(i) for i, _ in kept])
        ids, scores = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*kept, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(ids), pa.array(scores)], names=["query", "id", "score"])

    return run


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = words(batch.column("text"))
        owner = np.repeat(np.arange(len(batch)), found.counts)
        yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(owner)), pa.array(found.hashes.view(np.int64))], names=["item", "term"])


def _blocks(items: DataFrame) -> Iterator[tuple[list, list[list[int]]]]:
    """Query ids and their terms, at most about ``TERMS_PER_BLOCK`` terms at a time."""
    names, queries, size = [], [], 0
    for row in items.toLocalIterator():
        names.append(row["item"])
        queries.append(row["terms"])
        size += len(row["terms"])
        if size >= TERMS_PER_BLOCK:
            yield names, queries
            names, queries, size = [], [], 0
    if names:
        yield names, queries


def _shared_pairs(queries: list[np.ndarray], held: np.ndarray) -> np.ndarray:
    """Pairs of common terms that most queries hold."""
    counts: Counter = Counter()
    for query in queries:
        common = query[np.argsort(-held[query], kind="stable")[:COMMON_TERMS]]
        counts.update(combinations(sorted(common.tolist()), 2))
    return np.array([pair for pair, _ in counts.most_common(PAIRS)], np.int64).reshape(-1, 2)


def ranked(segments: DataFrame, queries: DataFrame, best: int = BEST, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(item_col, rank, doc_id, score)``: the ``best`` documents of an index for each query, equal scores by ascending id.

    Queries with the same id are one query with the terms of all its texts.  Queries without known terms have no
    rows.  Rows of the indexed table that repeat an id are ranked each for itself; a NULL id comes last.
    """
    spark = segments.sparkSession
    given = queries.select(F.col(item_col).alias("item"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = given.schema["item"].dataType.simpleString()
    items = stored(given.mapInArrow(_terms, f"item {kind}, term long").groupBy("item").agg(F.sort_array(F.collect_set("term")).alias("terms")), "queries")
    n_docs, n_terms = segments.select(
        F.sum(F.size(F.filter("lengths", lambda n: n > 0))), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))
    ).first()
    results = spark.createDataFrame([], f"item {kind}, id long, score long")
    for names, lists in _blocks(items):
        terms = np.unique(np.concatenate([np.array(x, np.int64) for x in lists]))
        numbers = [np.searchsorted(terms, np.array(x, np.int64)) for x in lists]
        held = np.zeros(len(terms), np.int64)
        for term, n in segments.select("terms", "sizes").mapInArrow(_held(terms), "term long, n long").groupBy("term").agg(F.sum("n")).collect():
            held[term] = n
        weights = np.array([floor(1000 * log((2 * (n_docs or 0) + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        asked = Queries(terms, numbers, _shared_pairs(numbers, held))
        own = stored(segments.mapInArrow(_weighted(asked, weights, n_docs or 0, n_terms or 0), WEIGHTED), "weighted_segments", large_rows=True)
        # what the segments of one file hold gives every task a score to beat
        least, shape = np.ones(len(names), np.int64), "query int, id long, score long"
        files = own.inputFiles()[:1]
        first = (spark.read.schema(own.schema).parquet(*files) if files else own).mapInArrow(_search(asked, least, best), shape).toArrow()
        query, score = first.column("query").to_numpy(), first.column("score").to_numpy()
        full = np.bincount(query, minlength=len(names)) == best
        lowest = np.full(len(names), np.iinfo(np.int64).max)
        np.minimum.at(lowest, query, score)
        least[full] = lowest[full]
        found = own.mapInArrow(_search(asked, least, best), shape)
        named = spark.createDataFrame(list(enumerate(names)), f"query int, item {kind}")
        results = results.unionByName(found.join(F.broadcast(named), "query").select("item", "id", "score"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    top = results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    no_id = F.col("id") == np.iinfo(np.int64).max
    return top.select(F.col("item").alias(item_col), "rank", F.when(~no_id, F.col("id")).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return ranked(index(table(spark, tables, "documents")), table(spark, tables, "benchmark"))
