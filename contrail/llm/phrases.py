"""Phrases whose words keep company: runs of up to five words, scored against their parts.

Texts are cut into pieces at punctuation and line ends, and pieces into words at
spaces and tabs.  Words that are frequent enough get numbers, and the texts are
stored as rows of numbers with a 0 wherever a phrase cannot go on.  Longer phrases
are then counted length by length, and only where all their parts are frequent.

Candidates are matched by a double-array trie that is sent to all tasks: the state at
every position of the text moves on by one word at a time, all positions at once, and
the accepting states are counted.  Pairs and triples are counted where they occur, as
joining all frequent words or pairs would mostly give phrases that never do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.llm.ragged import text_bytes
from contrail.llm.store import stored, table
from contrail.llm.words import mixed, slices

LONGEST = 5
MIN_COUNT = 100
TOP = 2_000
WORDS_PER_BLOCK = 1_000_000
PHRASES_PER_TRIE = 600_000
MARKS = 1 << 24
WORDS_AT_ONCE = 500_000
ROWS_PER_BATCH = 1 << 16

_BREAKS = np.zeros(256, bool)
_BREAKS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_LETTERS = ~_BREAKS
_LETTERS[[ord(" "), ord("\t")]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Cut(NamedTuple):
    """Words of many texts: the distinct ones by language, and for each occurrence which it is and whether it begins a piece; ``ends`` counts the words up to the end of each text."""

    langs: pa.Array
    words: pa.Array
    which: np.ndarray
    first: np.ndarray
    ends: np.ndarray


def cut(texts: pa.Array, langs: pa.Array) -> Cut:
    raw, at = text_bytes(texts)
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = _LETTERS[raw]
    borders = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(raw))]
    begins = inside[1:-1] & ~inside[:-2]
    begins[borders] |= inside[borders + 1]
    starts = np.flatnonzero(begins)
    letters = np.append(0, np.cumsum(inside[1:-1]))
    offsets = np.append(letters[starts], letters[-1]).astype(np.int32)
    spelled = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_LOWER[raw[inside[1:-1]]]))
    coded, lang = spelled.dictionary_encode(), langs.dictionary_encode()
    text_of = np.searchsorted(at[1:], starts, side="right")
    several = max(1, len(lang.dictionary))
    keys = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) * several + lang.indices.to_numpy(zero_copy_only=False)[text_of]
    distinct, which = np.unique(keys, return_inverse=True)
    piece = np.append(0, np.cumsum(_BREAKS[raw]))[starts]
    first = np.ones(len(starts), bool)
    first[1:] = (piece[1:] != piece[:-1]) | (text_of[1:] != text_of[:-1])
    return Cut(lang.dictionary.take(pa.array(distinct % several)), coded.dictionary.take(pa.array(distinct // several)), which, first, np.searchsorted(starts, at[1:]))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each word, and under a NULL word those of all words."""
    for batch in batches:
        for a, b in slices(batch.column("text")):
            found = cut(batch.column("text").slice(a, b - a), batch.column("lang").slice(a, b - a))
            n = pa.array(np.bincount(found.which, minlength=len(found.words)))
            yield pa.RecordBatch.from_arrays([found.langs, found.words, n], names=["lang", "word", "n"])
            every = pa.table({"lang": found.langs, "n": n}).group_by("lang").aggregate([("n", "sum")])
            langs, sums = every.column("lang").combine_chunks(), every.column("n_sum").combine_chunks()
            yield pa.RecordBatch.from_arrays([langs, pa.nulls(len(langs), pa.string()), sums], names=["lang", "word", "n"])


def _numbered(keys: pa.Array, numbers: pa.Array, last: bool):
    """Each text as a row of word numbers, with a 0 before each piece.

    Words outside ``keys`` keep the number of an earlier run, or 0.  The last run drops zeros that follow another.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                part = batch.slice(a, b - a)
                found = cut(part.column("text"), part.column("lang"))
                at = pc.index_in(pc.binary_join_element_wise(found.words, found.langs, "\t"), value_set=keys)
                own = pc.fill_null(numbers.take(at), 0).to_numpy(zero_copy_only=False)[found.which]
                row = np.zeros(len(own) + int(found.first.sum()), np.int32)
                at = np.arange(len(own)) + np.cumsum(found.first)
                row[at] = own
                ends = np.append(0, at + 1)[found.ends]
                before = part.column("row").flatten().to_numpy()
                if len(before):
                    row = np.where(row > 0, row, before)
                if last:
                    keep = row > 0
                    keep[1:] |= keep[:-1]
                    keep[np.append(0, ends[:-1])[np.diff(ends, prepend=0) > 0]] = True
                    row, ends = row[keep], np.append(0, np.cumsum(keep))[ends]
                rows = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(row))
                kept = [] if last else [part.column("lang"), part.column("text")]
                yield pa.RecordBatch.from_arrays([*kept, rows], names=["lang", "text", "row"][-1 - len(kept) :])

    return run


RADIX = 1 << 10
DIGITS = 3


class Trie(NamedTuple):
    """A double-array trie over the digits of word numbers.

    State ``s`` moves on digit ``d`` to ``t = base[s] + d`` if ``owner[t] == s``;
    ``phrase[t]`` is the phrase that ends there, or -1.
    """

    base: np.ndarray
    owner: np.ndarray
    phrase: np.ndarray


def trie(phrases: np.ndarray) -> Trie:
    """A trie for the rows of ``phrases``, which are word numbers from 1, with zeros after shorter phrases."""
    size = np.count_nonzero(phrases, axis=1) * DIGITS
    node, parents, steps, nodes = np.zeros(len(phrases), np.int64), [], [], 1
    for depth in range(DIGITS * phrases.shape[1]):
        on = np.flatnonzero(size > depth)
        digit = phrases[on, depth // DIGITS] >> 10 * (DIGITS - 1 - depth % DIGITS) & (RADIX - 1)
        edges, which = np.unique(node[on] * RADIX + digit, return_inverse=True)
        node[on] = nodes + which
        parents.append(edges // RADIX)
        steps.append(edges % RADIX)
        nodes += len(edges)
    parent, step = np.concatenate(parents), np.concatenate(steps)
    base, slot = np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
    # nodes with most children first; each round settles those whose places at a drawn base are free
    children = np.bincount(parent, minlength=nodes)
    order = np.lexsort((parent, -children[parent]))
    draw, used, left = np.random.default_rng(1), np.zeros(1, bool), order
    used[0] = True
    while len(left):
        used = np.append(used, np.zeros(2 * len(left) + 2 * RADIX, bool))
        drawn = draw.integers(1, len(used) - RADIX, nodes)
        places = drawn[parent[left]] + step[left]
        won = np.zeros(len(left), bool)
        won[np.unique(places, return_index=True)[1]] = True
        lost = np.zeros(nodes, bool)
        lost[parent[left[~won | used[places]]]] = True
        settled = ~lost[parent[left]]
        base[parent[left[settled]]] = drawn[parent[left[settled]]]
        slot[left[settled] + 1] = places[settled]
        used[places[settled]] = True
        left = left[~settled]
    out = Trie(np.zeros(len(used), np.int32), np.full(len(used), -1, np.int32), np.full(len(used), -1, np.int32))
    out.base[slot] = base
    out.owner[slot[1:]] = slot[parent]
    out.phrase[slot[node]] = np.arange(len(phrases))
    return out


def matches(t: Trie, row: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, where phrases of the trie begin in ``row``, and which they are."""
    at, state = np.flatnonzero(row), None
    row = np.append(row, np.zeros(longest, row.dtype))
    state = np.zeros(len(at), np.int64)
    for n in range(longest):
        for shift in range(DIGITS - 1, -1, -1):
            word = row[at + n]
            after = t.base[state] + (word >> 10 * shift & (RADIX - 1))
            ok = (t.owner[after] == state) & (word > 0)
            at, state = at[ok], after[ok]
        ends = t.phrase[state] >= 0
        yield at[ends], t.phrase[state[ends]]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Stored texts, many at a time."""
    parts, size = [], 0
    for batch in batches:
        parts.append(batch.column("row").flatten().to_numpy())
        size += len(parts[-1])
        if size >= WORDS_AT_ONCE:
            yield np.concatenate(parts)
            parts, size = [], 0
    if size:
        yield np.concatenate(parts)


def _counted(phrases: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Phrases, given as rows padded with zeros, as lists."""
    at = np.append(0, np.cumsum(np.count_nonzero(phrases, axis=1))).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(at), pa.array(phrases[phrases > 0].astype(np.int32)))
    return pa.RecordBatch.from_arrays([lists, pa.array(counts.astype(np.int64))], names=["phrase", "n"])


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of pairs of numbers, each pair as one number: there are many, and these are quicker to shuffle than lists."""
    for row in _rows(batches):
        at = np.flatnonzero((row[:-1] > 0) & (row[1:] > 0))
        pairs, n = np.unique(row[at].astype(np.int64) << 32 | row[at + 1], return_counts=True)
        yield from pa.table({"pair": pairs, "n": n}).to_batches(ROWS_PER_BATCH)


def _mark(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Where pairs of word numbers are marked; a few share their place."""
    return (mixed((first.astype(np.int64) << 32 | second).view(np.uint64)) & np.uint64(MARKS - 1)).astype(np.int64)


def _marked(pairs: DataFrame) -> np.ndarray:
    """Marks of all ``pairs``, in a table of fixed size."""
    marks = np.zeros(MARKS, bool)
    for own in _blocks(pairs, 2):
        marks[_mark(own[:, 0], own[:, 1])] = True
    return marks


def _triples(pairs: np.ndarray, marks: np.ndarray):
    """Triples that begin with one of ``pairs`` and end with a marked one."""
    known = trie(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            *_, (at, pair) = matches(known, row, 2)
            row = np.append(row, 0)
            follows = row[at + 2] > 0
            at, pair = at[follows], pair[follows].astype(np.int64)
            ends = marks[_mark(row[at + 1], row[at + 2])]
            keys, n = np.unique(pair[ends] << 32 | row[at[ends] + 2], return_counts=True)
            yield _counted(np.column_stack([pairs[keys >> 32], keys & 0xFFFFFFFF]), n)

    return run


def _longer(phrases: np.ndarray):
    """Occurrences of ``phrases`` in all texts of a task."""
    known = trie(phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(phrases), np.int64)
        for row in _rows(batches):
            for _, found in matches(known, row, phrases.shape[1]):
                n += np.bincount(found, minlength=len(phrases))
        seen = n > 0
        yield _counted(phrases[seen], n[seen])

    return run


def _blocks(phrases: DataFrame, width: int) -> Iterator[np.ndarray]:
    """The phrases as arrays of bounded size."""
    parts = -(-phrases.count() // PHRASES_PER_TRIE)
    for i in range(parts):
        own = phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(parts)) == i).select(*(F.coalesce(F.get("phrase", F.lit(k)), F.lit(0)) for k in range(width)))
        columns = own.toArrow().columns
        yield np.column_stack([c.to_numpy() for c in columns]).reshape(-1, width).astype(np.int64)


def _frequent_pairs(rows: DataFrame, min_count: int) -> DataFrame:
    """Pairs of words that are frequent enough, with their counts; written."""
    counts = rows.mapInArrow(_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    numbers = F.shiftright("pair", 32), F.col("pair").bitwiseAND(0xFFFFFFFF)
    return stored(counts.select(F.array(*numbers).cast("array<int>").alias("phrase"), "n"), "pairs")


def _frequent(rows: DataFrame, steps: Iterator[Callable], min_count: int) -> DataFrame:
    """Phrases that the steps find in ``rows`` often enough, with their counts; written.

    No two steps find the same phrase.  Each is done before the next is made, so that there is one trie at a time.
    """
    found = rows.sparkSession.createDataFrame([], "phrase array<int>, n long")
    for step in steps:
        counts = rows.mapInArrow(step, "phrase array<int>, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
        found = found.unionByName(stored(counts.where(F.col("n") >= min_count), "phrases"))
    return found


def _joined(phrases: DataFrame, words: int) -> DataFrame:
    """Phrases of one word more whose first and last ``words`` words are both given."""
    a = phrases.select(F.col("phrase").alias("a"), F.slice("phrase", 2, words - 1).alias("shared"))
    b = phrases.select(F.element_at("phrase", -1).alias("last"), F.slice("phrase", 1, words - 1).alias("shared"))
    return a.join(b, "shared").select(F.concat("a", F.array("last")).alias("phrase"))


def _in_numbers(docs: DataFrame, frequent: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The frequent words with numbers from 1, and the texts as rows of these numbers."""
    spark = docs.sparkSession
    blocks = max(1, -(-frequent.count() // WORDS_PER_BLOCK))
    words = spark.createDataFrame([], "lang string, word string, n long, number int")
    rows, before = docs.withColumn("row", F.array().cast("array<int>")), 0
    for i in range(blocks):
        own = frequent.where(F.pmod(F.xxhash64("lang", "word"), F.lit(blocks)) == i).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
        numbers = pa.array(np.arange(before + 1, before + len(own) + 1, dtype=np.int32))
        before += len(own)
        if len(own):
            words = words.unionByName(stored(spark.createDataFrame(own.append_column("number", numbers)), "numbered_words"))
        keys = pc.binary_join_element_wise(own.column("word"), own.column("lang"), "\t").combine_chunks()
        last = i == blocks - 1
        rows = stored(rows.mapInArrow(_numbered(keys, numbers, last), "row array<int>" if last else "lang string, text string, row array<int>"), "rows")
    return words, rows


def _spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases(phrase, ...)`` with their language and their words joined by spaces."""
    each = phrases.select("phrase", F.posexplode("phrase").alias("at", "number")).join(words, "number")
    texts = each.groupBy("phrase").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    return phrases.join(texts.select("phrase", "lang", F.array_join("words.word", " ").alias("text")), "phrase")


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, top: int = TOP
) -> DataFrame:
    """The best phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase of 2 to 5 words that occurs ``a >= min_count`` times is cut in two where that gives the lowest score
    ``1000 * a * n / (l * r)``; its parts occur ``l`` and ``r`` times, and the language has ``n`` words.  Phrases are
    left out if a longer one around them is as frequent.  NULL languages count as ``und``; NULL texts, and tables
    without frequent words, have no phrases.  Repeated rows count as often as they occur.
    """
    given = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = given.mapInArrow(_word_counts, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts = stored(counts.where(F.col("word").isNull() | (F.col("n") >= min_count)), "words")
    totals = counts.where("word is null").select("lang", F.col("n").alias("total"))
    words, rows = _in_numbers(given, counts.where("word is not null"))

    pairs = _frequent_pairs(rows, min_count)
    marks = _marked(pairs)
    triples = _frequent(rows, (_triples(block, marks) for block in _blocks(pairs, 2)), min_count)
    found, last = pairs.unionByName(triples), triples
    for size in range(4, LONGEST + 1):
        candidates = stored(_joined(last, size - 1), "candidates")
        last = _frequent(rows, (_longer(block) for block in _blocks(candidates, size)), min_count)
        found = found.unionByName(last)

    known = found.unionByName(words.select(F.array("number").alias("phrase"), "n"))
    cuts = found.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.slice("phrase", F.lit(1), F.col("k"))).withColumn("right", F.slice("phrase", F.col("k") + 1, F.size("phrase")))
    cuts = cuts.join(known.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left")
    cuts = cuts.join(known.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right")
    # a phrase around another is at most as frequent, so one of a single word more decides
    around = found.where(F.size("phrase") > 2).select(
        F.explode(F.array(F.slice("phrase", F.lit(1), F.size("phrase") - 1), F.slice("phrase", F.lit(2), F.size("phrase")))).alias("phrase"), F.col("n").alias("a")
    )
    open_ = _spelled(found.select("phrase", F.col("n").alias("a")).join(around, ["phrase", "a"], "left_anti").select("phrase"), words)
    scored = cuts.join(open_, "phrase").join(F.broadcast(totals), "lang").withColumn("score", F.expr(
        "(1000 * cast(a as decimal(18, 0)) * cast(total as decimal(18, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"
    ))
    best = scored.groupBy("lang", "text", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "text")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The best phrases of each language of the documents."""
    return collocations(table(spark, tables, "documents"))
