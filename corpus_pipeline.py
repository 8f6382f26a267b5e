"""From raw documents to token ids: the stages of a training corpus, in order.

Every stage takes ``(spark, docs, tables)`` and returns a DataFrame.  All but
the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import decontamination, line_dedup, near_duplicates, quality, sentence_pieces
from contrail.llm.store import stored, table


def _kept(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is among the one-column ``ids``; rows without an id stay."""
    (name,) = ids.columns
    chosen = ids.select(F.col(name).alias("_kept_id")).distinct()
    found = docs.join(chosen, docs["doc_id"] == chosen["_kept_id"], "left_semi")
    return found.unionByName(docs.where(docs["doc_id"].isNull()))


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the classifier accepts."""
    return _kept(docs, quality.scored(docs, table(spark, tables, "labels")).where("predicted = 1").select("doc_id"))


def new_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those that held nothing else go, blank ones stay."""
    blank = lambda text: F.btrim(text, F.lit(" \t\r\n")) == ""
    left = line_dedup.without_repeats(docs.withColumn("_was_blank", F.coalesce(blank(docs["text"]), F.lit(False))))
    left = left.where(F.col("_was_blank") | F.col("text").isNull() | ~blank(F.col("text"))).drop("_was_blank")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    classes = near_duplicates.near_duplicates(docs)
    return _kept(docs, classes.where("doc_id = class_id").select("doc_id"))


def uncontaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that share no benchmark passages, or hardly any."""
    found = decontamination.contamination(docs, table(spark, tables, "benchmark"))
    return _kept(docs, found.where("not contaminated").select("doc_id"))


def token_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Ids of the remaining documents."""
    return sentence_pieces.encoded(docs, sentence_pieces.model_file()).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", good_quality),
    ("line dedup", new_passages),
    ("near duplicates", one_of_each),
    ("decontamination", uncontaminated),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written before the next stage reads it."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
