"""Quality scores from document statistics: a kernel ridge model with calibrated output.

Shape, vocabulary and repetition of each text are summed up in a few numbers.
Random Fourier features turn them into coordinates in which a linear model is
about as good as one with a Gaussian kernel.  Each partition of the labelled rows
sums its normal equations, and the small sums are solved together.  Scores of
rows left out of the fit are then calibrated by isotonic regression, so that a
score is a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.ragged import text_bytes
from contrail.llm.store import stored, table
from contrail.llm.words import shingles, slices, words

STATISTICS = 18
FEATURES = 256
FOLDS, PARTS = 4, 8
MOST_LABELLED = 200_000
THRESHOLD = 0.3
RIDGE = 1e-3
WIDTH = 4.0
_BINS = 1000

_CLASS = np.full(256, 4, np.uint8)  # other signs
_CLASS[97:123] = 0
_CLASS[128:] = 0
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[[9, 11, 12, 13, 32]] = 3
_CLASS[10] = 5
_CLASS[[ord(c) for c in ".,;:!?'\"()-"]] = 6


def _shares_of_distinct(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, distinct keys by keys, and the share of the most frequent key."""
    n = len(counts)
    owner = np.repeat(np.arange(n), counts)
    order = np.lexsort((keys, owner))
    k, o = keys[order], owner[order]
    new = np.flatnonzero(np.append(True, (k[1:] != k[:-1]) | (o[1:] != o[:-1]))) if len(k) else np.zeros(0, np.int64)
    runs = np.diff(np.append(new, len(k)))
    most = np.zeros(n)
    np.maximum.at(most, o[new], runs)
    total = np.maximum(counts, 1)
    return np.bincount(o[new], minlength=n) / total, most / total


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` numbers for each text; empty texts have zeros."""
    raw, at = text_bytes(texts)
    n = len(texts)
    size = np.diff(at)
    kind = _CLASS[raw]
    owner = np.repeat(np.arange(n), size)
    by_kind = np.bincount(owner * 7 + kind, minlength=7 * n).reshape(n, 7)
    found = words(texts)
    count = np.maximum(found.counts, 1)
    s, k = shingles(found, 3)
    distinct, most = _shares_of_distinct(found.hashes, found.counts)
    distinct3, most3 = _shares_of_distinct(s, k)
    same = np.zeros(len(found.hashes) + 1)
    same[1:-1] = np.cumsum(found.hashes[1:] == found.hashes[:-1]) if len(found.hashes) > 1 else 0
    ends = np.cumsum(found.counts)
    twice = (same[np.maximum(ends - 1, 0)] - same[np.maximum(ends - found.counts, 0)]) if len(found.hashes) else np.zeros(n)
    letters = np.append(0, np.cumsum(found.ends - found.starts))
    length = (letters[ends] - letters[ends - found.counts]) / count
    squares = np.append(0, np.cumsum((found.ends - found.starts) ** 2))
    spread = np.sqrt(np.maximum((squares[ends] - squares[ends - found.counts]) / count - length**2, 0))
    share = by_kind / np.maximum(size, 1)[:, None]
    out = np.column_stack([
        share, by_kind[:, 4] / count, by_kind[:, 6] / count, np.log1p(found.counts), length, spread,
        distinct, most, distinct3, most3, np.abs(twice) / count, np.log1p(found.counts) * (1 - distinct),
    ])
    return np.where(size[:, None] > 0, out, 0.0)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        for a, b in slices(texts):
            x = statistics(texts.slice(a, b - a))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1, dtype=np.int32) * STATISTICS), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(a, b - a), lists], names=["id", "x"])


class Model(NamedTuple):
    """Scaling of the statistics, weights of the features (a column for each fold left out, and one for none), and the calibration."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    at: np.ndarray
    share: np.ndarray


def _features(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    draw = np.random.default_rng(20_240_601)
    directions = draw.normal(size=(STATISTICS, FEATURES)) / WIDTH
    phase = draw.uniform(0, 2 * np.pi, FEATURES)
    z = np.clip((x - mean) / scale, -8, 8)
    return np.column_stack([np.ones(len(x)), z, np.sqrt(2 / FEATURES) * np.cos(z @ directions + phase)])


def _stacked(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def _sums(mean: np.ndarray, scale: np.ndarray):
    """Normal equations of the rows of a partition, for each fold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = FEATURES + STATISTICS + 1
        total = np.zeros((FOLDS, width, width + 1))
        for batch in batches:
            z, y, fold = _features(_stacked(batch), mean, scale), batch.column("y").to_numpy(), batch.column("fold").to_numpy()
            for k in range(FOLDS):
                own = fold == k
                total[k] += z[own].T @ np.column_stack([z[own], y[own]])
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    return run


def _scores(model: Model) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = _features(_stacked(batch), model.mean, model.scale) @ model.weights[:, -1]
            score = np.clip(np.interp(raw, model.at, model.share), 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score)], names=["id", "score"])

    return run


def _left_out(mean: np.ndarray, scale: np.ndarray, weights: np.ndarray):
    """Scores of labelled rows by the model that was fitted without them, counted in bins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_ = _features(_stacked(batch), mean, scale) @ weights
            raw = all_[np.arange(len(all_)), batch.column("fold").to_numpy()]
            bins = np.clip((raw + 0.5) / 2 * _BINS, 0, _BINS - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column("y")], names=["bin", "y"])

    return run


def isotonic(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``value``: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for v, w in zip(value.tolist(), weight.tolist(), strict=True):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            b, wb, nb = pools.pop()
            a, wa, na = pools.pop()
            pools.append([(a * wa + b * wb) / (wa + wb), wa + wb, na + nb])
    return np.concatenate([np.full(n, v) for v, _, n in pools]) if pools else np.zeros(0)


def fit(labelled: DataFrame) -> Model:
    """A model from ``labelled(id, x, y)``; without any rows it scores everything 0.5."""
    parts = F.pmod(F.xxhash64("id"), F.lit(PARTS * FOLDS)).cast("int")
    rows = stored(labelled.select("id", "x", F.col("y").cast("double").alias("y"), F.pmod(parts, F.lit(FOLDS)).alias("fold")).repartition(PARTS), "labelled")
    moments = rows.select(*[f(F.get("x", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]).first()
    if moments[0] is None:
        return Model(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros((FEATURES + STATISTICS + 1, 1)), np.array([0.0]), np.array([0.5]))
    mean, scale = np.array(moments[:STATISTICS]), np.array(moments[STATISTICS:])
    scale = np.where(scale > 1e-9, scale, 1.0)
    width = FEATURES + STATISTICS + 1
    sums = rows.mapInArrow(_sums(mean, scale), "sums binary").collect()  # one small matrix for each of a fixed number of parts
    total = sum(np.frombuffer(r["sums"]).reshape(FOLDS, width, width + 1) for r in sums)
    every = total.sum(axis=0)

    def solved(m: np.ndarray) -> np.ndarray:
        return np.linalg.solve(m[:, :width] + RIDGE * max(m[0, 0], 1) * np.eye(width), m[:, width])

    weights = np.column_stack([*(solved(every - total[k]) for k in range(FOLDS)), solved(every)])
    counted = rows.mapInArrow(_left_out(mean, scale, weights), "bin int, y double").groupBy("bin").agg(F.count("*"), F.avg("y")).orderBy("bin").collect()
    bins, n, y = (np.array(c, float) for c in zip(*counted, strict=True))
    at = (bins + 0.5) / _BINS * 2 - 0.5
    # a slight slope keeps the order of rows within a pool
    return Model(mean, scale, weights, at, 0.99 * isotonic(y, n) + 0.01 * np.clip(at, 0, 1))


def _bucket(id_: Column) -> Column:
    return F.coalesce(F.crc32(id_.cast("string")) % 5, F.lit(0))


def scored(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    threshold: float = THRESHOLD, most_labelled: int = MOST_LABELLED,
) -> DataFrame:
    """``(id_col, held_out, score, predicted)`` for every row of ``docs``.

    A fifth of the ids is held out of training.  Of the other labelled rows, up
    to about ``most_labelled`` are used.  NULL texts count as empty and are scored as such; a
    label that is NULL or stands at an unknown id is ignored; of repeated
    labels the lowest counts.
    """
    given = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = stored(given.mapInArrow(_statistics, f"id {dict(given.dtypes)['id']}, x array<double>"), "statistics")
    taught = labels.where(F.col(label_col).isNotNull() & (_bucket(F.col(id_col)) != 0)).groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("y"))
    n = taught.count()
    if n > most_labelled:
        taught = taught.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(n)) < most_labelled)
    model = fit(known.dropDuplicates(["id"]).join(taught, "id"))
    scores = known.mapInArrow(_scores(model), f"id {dict(given.dtypes)['id']}, score double")
    return scores.select(
        F.col("id").alias(id_col), (_bucket(F.col("id")) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from the labels."""
    return scored(table(spark, tables, "documents"), table(spark, tables, "labels"))
