"""Connected components of a large undirected graph, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.store import stored


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect neighbours of each node to the smallest node among them and the node itself."""
    if larger_only:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = both.join(lowest, "a")
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
    kept = joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
    return kept.unionByName(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Alternates two contractions until nothing changes, which takes a number of
    steps that grows with the logarithm of the longest chain, not its length.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    state = None
    while True:
        edges = stored(_to_smallest(_to_smallest(edges, True), False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
