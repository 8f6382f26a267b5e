"""Removal of passages that occur earlier in the collection, by windows of three pieces.

A text is cut at the ends of lines and sentences.  Longer sentences are also cut
between words: of every twelve neighbouring words, before the one whose hash is
least.  Only the words nearby decide where a cut lies, so equal passages are cut
alike wherever they stand, also in the middle of a line, and any 50 words hold
three whole pieces.  In text without spaces, characters take the place of words.

Every three consecutive lines are a window, however short.  Pieces of lines make
one where they have 50 characters together; shorter runs take in further pieces.
Of windows with equal text, the first by (document id, position) stays, and all
pieces that a later one covers are removed.  What is left of a text is
unchanged, white space included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.store import stored, table

WINDOW = 3
MIN_CHARS = 50
LINE_CHARS = -(-MIN_CHARS // WINDOW)
# windows that make up more than this share of all are joined apart from the others; there are fewer than 1 / HOT of them
HOT = 0.001
# of so many neighbouring words, one begins a piece
NEAR = 12
# up to the end of a sentence or else of the line
_SENTENCE = r"\s*+[^\n.!?]++\S*+|\s*+\S++|\s++"
# a word, or one character where more than 24 follow without a space
_WORD = r"\s*+(?:\S{1,24}+(?!\S)|\S)|\s++"


def _cuts(words: Column) -> Column:
    """Positions of the words that begin a piece, but for the first word."""
    # hash of a word and the next one, above its position; the first word's white space depends on what is before it
    keys = F.transform(
        F.slice(words, 2, F.size(words)), lambda w, i: F.shiftleft(F.hash(w, F.get(words, i + 2)).cast("long"), 32) + (i + 1).cast("long")
    )
    # the least of each three neighbours, and of four such threes
    threes = F.transform(
        F.array(keys), lambda k: F.transform(F.slice(k, 1, F.greatest(F.size(k) - 2, F.lit(0))), lambda x, i: F.least(x, k[i + 1], k[i + 2]))
    )[0]
    least = F.transform(
        F.array(threes),
        lambda k: F.array_distinct(
            F.transform(F.slice(k, 1, F.greatest(F.size(k) - (NEAR - 3), F.lit(0))), lambda x, i: F.least(x, *[k[i + n] for n in range(3, NEAR, 3)]))
        ),
    )[0]
    place = lambda key: key.bitwiseAND(F.lit(2**32 - 1)).cast("int")
    # words repeated over and over have the least hash each time: there, a cut every few words will do
    new = lambda c, key, i: (
        (i == 0)
        | (F.shiftright(key, 32) != F.shiftright(F.get(c, i - 1), 32))
        | ((place(key) % NEAR == 0) & F.get(words, place(key)).rlike(r"^\s"))
    )
    return F.transform(F.array(least), lambda c: F.transform(F.filter(c, lambda key, i: new(c, key, i)), place))[0]


def _pieces(sentence: Column) -> Column:
    """The pieces of a sentence."""
    return F.transform(
        F.array(F.regexp_extract_all(sentence, F.lit(_WORD), F.lit(0))),
        lambda words: F.when(F.size(words) <= NEAR, F.array(sentence)).otherwise(
            F.transform(
                F.array(F.concat(F.array(F.lit(0)), _cuts(words), F.array(F.size(words)))),
                lambda at: F.transform(
                    F.slice(at, 1, F.size(at) - 1), lambda start, i: F.array_join(F.slice(words, start + 1, F.get(at, i + 1) - start), "")
                ),
            )[0]
        ),
    )[0]


def lines(text: Column) -> Column:
    """The pieces of a text; put together again they are the text."""
    sentences = F.regexp_extract_all(text, F.lit(_SENTENCE), F.lit(0))
    return F.flatten(F.transform(sentences, lambda s: F.when(F.length(s) <= 2 * NEAR, F.array(s)).otherwise(_pieces(s))))


def _windows(found: Column) -> Column:
    """``(pos, size, window)`` for each shortest run of three or more pieces that is long enough to be a passage."""
    begins = lambda x, i: (i == 0) | x.rlike(r"^\s*\n")
    ends = lambda i: (i == F.size(found) - 1) | F.get(found, i + 1).rlike(r"^\s*\n")
    # a third of a passage at least, if it is a whole line
    counted = lambda x, i: F.when((F.length(x) < LINE_CHARS) & begins(x, i) & ends(i), LINE_CHARS).otherwise(F.length(x))
    keys = F.transform(found, lambda x, i: F.struct(F.xxhash64(F.btrim(x, F.lit(" \t\r\n"))).alias("h"), counted(x, i).alias("n")))
    run = lambda size, window, n: F.struct(size.alias("size"), window.alias("window"), n.alias("n"))
    three = lambda k, x, i: run(F.lit(WINDOW), F.xxhash64(x["h"], k[i + 1]["h"], k[i + 2]["h"]), x["n"] + k[i + 1]["n"] + k[i + 2]["n"])
    longer = lambda r, x: F.when(r["n"] >= MIN_CHARS, r).otherwise(run(r["size"] + 1, F.xxhash64(r["window"], x["h"]), r["n"] + x["n"]))
    enough = lambda k, r, i: F.when(r["n"] >= MIN_CHARS, r).otherwise(F.aggregate(F.slice(k, i + WINDOW + 1, MIN_CHARS), r, longer))
    found = F.transform(
        F.array(keys),
        lambda k: F.transform(
            F.transform(F.slice(k, 1, F.greatest(F.size(k) - (WINDOW - 1), F.lit(0))), lambda x, i: three(k, x, i)),
            lambda r, i: F.struct(i.alias("pos"), enough(k, r, i).alias("run")),
        ),
    )[0]
    return F.filter(found, lambda w: w["run"]["n"] >= MIN_CHARS)


def _spans(runs: Column) -> Column:
    """Covered pieces as disjoint ``(start, end)`` ranges, from sorted runs ``(pos, end)``; later ones never end earlier."""
    starts = F.filter(runs, lambda r, i: (i == 0) | (r["pos"] > F.get(runs, i - 1)["end"]))
    ends = F.filter(runs, lambda r, i: (i == F.size(runs) - 1) | (F.get(runs, i + 1)["pos"] > r["end"]))
    return F.arrays_zip(F.transform(starts, lambda r: r["pos"]).alias("start"), F.transform(ends, lambda r: r["end"]).alias("end"))


def _without(found: Column, spans: Column) -> Column:
    """The text outside ``spans``, taken range by range."""
    begin = lambda k: F.when(k == 0, 0).otherwise(F.get(spans, k - 1)["end"])
    end = lambda k: F.when(k == F.size(spans), F.size(found)).otherwise(F.get(spans, k)["start"])
    return F.array_join(
        F.transform(F.sequence(F.lit(0), F.size(spans)), lambda k: F.array_join(F.slice(found, begin(k) + 1, end(k) - begin(k)), "")), ""
    )


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` of the documents that repeat earlier passages."""
    pieces = docs.select(F.col(id_col).alias("id"), lines(F.col(text_col)).alias("found"))
    found = pieces.select("id", F.explode(F.transform(F.array("found"), _windows)[0]).alias("w"))
    windows = stored(found.select("w.run.window", "id", "w.pos", "w.run.size"), "windows")
    often = stored(windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1"), "repeated")
    # so few that every task can hold them; the rows of one such window stay where they are instead of meeting in one task
    hot = F.broadcast(often.where(F.col("n") > HOT * windows.count()).select("window"))
    others = windows.join(hot, "window", "left_anti").join(often.select("window"), "window", "left_semi")
    place = F.col("id").cast("decimal(20,0)") * F.lit(2**31).cast("decimal(11,0)") + F.col("pos")
    run = F.struct("pos", (F.col("pos") + F.col("size")).alias("end"))

    def later(again: DataFrame, held: bool) -> DataFrame:
        first = again.groupBy("window").agg(F.min("place").alias("first"))
        return again.join(F.broadcast(first) if held else first, "window").where("place > first").select("id", run.alias("run"))

    rare = later(stored(others.withColumn("place", place), "repeats"), held=False)
    common = later(windows.join(hot, "window", "left_semi").withColumn("place", place), held=True)
    runs = rare.unionByName(common).groupBy("id").agg(F.array_sort(F.collect_set("run")).alias("runs"))
    return runs.select("id", _spans(F.col("runs")).alias("spans"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages removed from ``text_col``.

    All rows and columns stay.  A text of fewer than three pieces is never
    changed, nor are NULL and empty texts or rows without an id.  Rows that
    repeat an id and its text count as one document.
    """
    found = repeated_spans(docs, id_col, text_col).select(F.col("id").alias("_repeats_id"), F.col("spans").alias("_repeats_spans"))
    joined = docs.join(found, docs[id_col] == found["_repeats_id"], "left")
    rest = F.transform(F.array(lines(docs[text_col])), lambda x: _without(x, F.col("_repeats_spans")))[0]
    text = F.when(F.col("_repeats_spans").isNull(), docs[text_col]).otherwise(rest)
    return joined.select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns])


def deduplicated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return without_repeats(table(spark, tables, "documents").select("doc_id", "text"))
