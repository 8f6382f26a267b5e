"""Near-duplicate documents by weighted MinHash signatures made of random darts.

A document is a bag of word shingles; an element that occurs three times has
weight three.  Every element owns a random, reproducible scatter of darts over
(weight, rank, coordinate).  A document is hit by the darts that land below its
elements' weights, and its signature keeps the lowest-ranked hit of each
coordinate.  Two documents agree in a coordinate with a probability equal to
their weighted Jaccard similarity.  Darts are thrown in slabs of rising rank,
only until each coordinate is hit, so that a long document costs little more
than one pass over its elements.

Signatures are cut into bands.  Documents that share a band are compared by
their whole bags, and those at or above the threshold are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.components import components
from contrail.llm.store import stored, table
from contrail.llm.words import mixed, shingles, slices, words

BANDS, ROWS = 24, 5
THRESHOLD = 0.8
_FIRST_RANK = 1 / 32
_STEP = np.uint64(0xA0761D6478BD642F)


def _poisson(rate: float) -> np.ndarray:
    """Cumulative probabilities of 0, 1, 2, ... darts, until the rest is below 2**-53."""
    terms, p, n = [], np.exp(-rate), 0
    while n <= rate or p > 2.0**-54:
        terms.append(p)
        n += 1
        p *= rate / n
    return np.cumsum(terms)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int, size: int) -> np.ndarray:
    """``n`` x ``size`` signatures of weighted sets; ``owner`` names each element's set.

    Sets without positive weight get a row of zeros.
    """
    cells = np.ceil(weights).astype(np.int64)
    of = np.repeat(np.arange(len(elements)), cells)
    level = np.arange(len(of)) - np.repeat(np.cumsum(cells) - cells, cells)
    seed = mixed(elements[of] + level.astype(np.uint64) * _STEP)
    room, owner = weights[of] - level, owner[of]
    partial = bool((room < 1).any())
    signature = np.zeros((n, size), np.uint64)
    open_ = np.ones((n, size), bool)
    width, slab = _FIRST_RANK, 0
    while len(seed):
        known = _poisson(width)
        slab += 1
        thrown = mixed(seed + np.uint64(slab * 0xE7037ED1A0B428DB % 2**64))
        u = (thrown >> np.uint64(11)).astype(np.float64) * 2.0**-53
        some = np.flatnonzero(u >= known[0])
        count = np.searchsorted(known, u[some], side="right")
        cell = np.repeat(some, count)
        index = np.arange(len(cell)) - np.repeat(np.cumsum(count) - count, count)
        dart = mixed(thrown[cell] ^ ((index + 1).astype(np.uint64) * _STEP))
        if partial:
            low = (mixed(dart + _STEP) >> np.uint64(11)).astype(np.float64) * 2.0**-53 < room[cell]
            cell, dart = cell[low], dart[low]
        coordinate = ((dart >> np.uint64(40)) * np.uint64(size) >> np.uint64(24)).astype(np.int64)
        where = owner[cell] * size + coordinate
        best = np.full(n * size, np.iinfo(np.uint64).max, np.uint64)
        # the high half ranks the darts of this slab, the low half tells them apart
        np.minimum.at(best, where, dart * np.uint64(0x9FB21C651E98DF25))
        best = best.reshape(n, size)
        fresh = open_ & (best != np.iinfo(np.uint64).max)
        signature[fresh] = best[fresh]
        open_ &= ~fresh
        left = open_.any(axis=1)[owner]
        seed, room, owner = seed[left], room[left], owner[left]
        width *= 1 if slab == 1 else 2
    return signature


def _bags(s: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct elements, their counts and owners, from shingles in text order."""
    owner = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((s, owner))
    s, owner = s[order], owner[order]
    new = np.ones(len(s), bool)
    new[1:] = (s[1:] != s[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return s[at], np.diff(np.append(at, len(s))), owner[at]


def _sketches(bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for a, b in slices(texts):
                s, n = shingles(words(texts.slice(a, b - a)))
                elements, weights, owner = _bags(s, n)
                signature = dart_signatures(elements, weights.astype(np.float64), owner, b - a, bands * rows)
                keys = np.zeros((b - a, bands), np.uint64)
                for r in range(rows):
                    keys = mixed(keys * np.uint64(31) + signature[:, r::rows] + np.uint64(r + 1))
                keys = mixed(keys + np.arange(bands, dtype=np.uint64) * _STEP)
                filled = n > 0
                at = np.append(0, np.cumsum(filled * bands)).astype(np.int32)
                # one 32-bit element for each occurrence: the k-th of a shingle equals only another k-th
                times = np.arange(len(s)) - np.repeat(np.cumsum(weights) - weights, weights)
                bag = mixed(np.repeat(elements, weights) + times.astype(np.uint64) * _STEP).astype(np.uint32).view(np.int32)
                ends = np.append(0, np.cumsum(n)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(a, b - a),
                        batch.column("copy").slice(a, b - a),
                        pa.ListArray.from_arrays(pa.array(at), pa.array(keys[filled].ravel().view(np.int64))),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(bag)),
                    ],
                    names=["id", "copy", "bands", "bag"],
                )

    return run


def sketches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``id``, ``copy`` (equal for equal texts), ``bands`` and ``bag`` of every document."""
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return given.select("id", F.md5("text").alias("copy"), "text").mapInArrow(
        _sketches(bands, rows), "id long, copy string, bands array<long>, bag array<int>"
    )


def similar(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs(a, b)`` whose bags have a weighted Jaccard similarity of ``threshold`` or more."""
    left = bags.select(F.col("id").alias("a"), F.col("bag").alias("bag_a"))
    right = bags.select(F.col("id").alias("b"), F.col("bag").alias("bag_b"))
    common = F.size(F.array_intersect("bag_a", "bag_b"))
    # sizes bound the similarity, which spares comparing texts of very different length
    near = F.least(F.size("bag_a"), F.size("bag_b")) >= threshold * F.greatest(F.size("bag_a"), F.size("bag_b"))
    return (
        pairs.join(left, "a").join(right, "b").where(near)
        .withColumn("common", common)
        .where(F.col("common") >= threshold * (F.size("bag_a") + F.size("bag_b") - F.col("common")))
        .select("a", "b")
    )


def _links(members: DataFrame, sketched: DataFrame, threshold: float) -> DataFrame:
    """Links that join all similar documents which share a band.

    Documents that share a long passage can crowd a band without being similar.
    After the first round, those still apart are therefore grouped anew, by their rarest elements.

    ``members(band, id)`` may hold bands of any size.  A band first compares its
    likely origin with all others, then four times as many documents in each
    round; those compared are done.
    Documents already joined by links need no comparison, so a band of close
    copies ends after a round or two and never emits all its pairs.
    """
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(sizes, "band").select("band", "id", "n"), "bands")
    # a document that shares many crowded bands is the likely origin of its copies
    crowd = members.groupBy("id").agg(F.sum("n").alias("crowd"))
    bags = stored(sketched.join(crowd, "id", "left_semi").select("id", "bag"), "bags")
    unknown = F.lit(None).cast("int")
    members = members.join(crowd, "id").select(
        "band", "id", "crowd", F.col("id").alias("component"), F.lit(True).alias("leads"), unknown.alias("size"), unknown.alias("left")
    )
    rounds = []
    while True:
        # one pick for each class of ids; four times the classes in each round settle a band of n in log n rounds
        classes = F.pmod(F.xxhash64("id"), F.lit(4 ** len(rounds)))
        picks = members.where("leads").groupBy("band", classes.alias("class")).agg(F.max(F.struct("crowd", "id", "component", "size", "left")).alias("pick"))
        apart = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        picks = picks.join(apart, "band", "left_semi").groupBy("band").agg(F.collect_list("pick").alias("picks"))
        open_ = stored(members.join(picks, "band"), "open")
        pairs = open_.select("id", F.explode(F.filter("picks", lambda p: _may_match(p, threshold))).alias("pick"))
        pairs = pairs.select(F.least("id", "pick.id").alias("a"), F.greatest("id", "pick.id").alias("b")).distinct()
        rounds.append(stored(similar(pairs, bags, threshold), "links"))
        if open_.isEmpty():
            return reduce(DataFrame.unionByName, rounds)
        if len(rounds) == 1:
            members = _relabelled(_by_rare_elements(open_, bags, threshold), open_, rounds[-1])
            continue
        done = F.exists("picks", lambda p: p["id"] == F.col("id"))
        members = _relabelled(open_.where(~done).drop("picks"), open_, rounds[-1])


def _may_match(pick: Column, threshold: float) -> Column:
    """Whether a document of a group must be compared with one of its picks.

    Joined documents need not be.  Two similar documents also have enough elements
    ``left``, from the group's element on, in the group of their first shared
    element.  They meet there, so groups in which too few are left can skip them.
    """
    needed = threshold / (1 + threshold) * (F.col("size") + pick["size"]) - 1e-6
    enough = F.least(F.col("left"), pick["left"]) >= needed
    return (F.col("component") != pick["component"]) & F.coalesce(enough, F.lit(True))


def _by_rare_elements(open_: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """The open documents in groups by shared elements, such that similar ones always meet.

    With all elements in one order, two bags as similar as ``threshold`` share
    one of their first ``n - threshold * n + 1``, and the smaller bag has it among
    its first ``n - 2 * threshold / (1 + threshold) * n + 1``.  Only documents with
    an element that early lead comparisons in its group.  The rarest elements
    come first, so that a passage of many documents brings none together.
    """
    docs = open_.select("id", "crowd", "component").distinct()
    elements = bags.join(docs, "id", "left_semi").select("id", F.explode("bag").alias("band"))
    often = elements.groupBy("band").agg(F.count("*").alias("often"))
    n = F.size("order")
    first = F.slice("order", 1, (n - F.ceil(n * F.lit(threshold - 1e-9)) + 1).cast("int"))
    early = n - F.ceil(n * F.lit(2 * threshold / (1 + threshold) - 1e-9)) + 1
    ordered = elements.join(often, "band").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("often", "band"))).alias("order"))
    placed = F.transform(first, lambda x, i: F.struct(
        x["often"].alias("often"), x["band"].cast("long").alias("band"), (i < early).alias("leads"), n.alias("size"), (n - i).alias("left")
    ))
    shared = ordered.select("id", F.inline(placed)).where("often > 1")
    return shared.join(docs, "id").select("band", "id", "crowd", "component", "leads", "size", "left")


def _relabelled(members: DataFrame, known: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the smallest component that new links reach in two steps.

    Equal components mean joined documents; joined documents that keep different
    components are only compared once more than needed.
    """
    now = known.select("id", "component").distinct()
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    for _ in range(2):
        reached = both.join(now.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("new"))
        now = now.join(reached, "id", "left").select("id", F.least("component", "new").alias("component"))
    return members.drop("component").join(now, "id").select("band", "id", "crowd", "component", "leads", "size", "left")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """``(id_col, class_id, copies)`` for every row of ``docs``.

    Documents linked by a similarity of ``threshold`` or more share the
    ``class_id``, which is the smallest id among them; ``copies`` counts the
    documents with exactly the same text.  Equal texts are always one class, empty
    ones too; NULL counts as empty.  A text without any word has no other near
    copies.  Rows with a NULL id keep it, and join the class of their text.
    """
    all_ = stored(sketches(docs, id_col, text_col, bands, rows), "sketches")
    texts = stored(all_.groupBy("copy").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "texts")
    # one document stands for all with its text
    one = all_.join(texts.select("copy", "id"), ["copy", "id"], "left_semi").dropDuplicates(["id"])
    members = stored(one.select(F.explode("bands").alias("band"), "id"), "members")
    joined = components(_links(members, one, threshold))
    classes = texts.join(joined.withColumnRenamed("node", "id"), "id", "left").select(
        "copy", F.coalesce("component", "id").alias("class_id"), "copies"
    )
    return all_.select(F.col("id").alias(id_col), "copy").join(classes, "copy").select(id_col, "class_id", "copies")


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(table(spark, tables, "documents"))
