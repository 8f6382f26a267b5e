"""The flight network: weighted PageRank, connected components and hop distances.

Airports are nodes and directed routes are edges.  Flights are first
reduced to one edge row per route (a partially aggregated shuffle), so
every iteration below joins tables whose size is bounded by the number of
routes, not flights.  Iterations run as ordinary DataFrame joins and
aggregates; lineage is cut with ``DataFrame.checkpoint`` (reliable storage
under ``spark.checkpoint.dir``) so a lost executor recomputes at most a few
iterations and the plan does not grow without bound.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_root


def _known_ends(flights: DataFrame) -> DataFrame:
    return flights.where(F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull())


def airports(flights: DataFrame) -> DataFrame:
    """Distinct non-NULL airport codes appearing as origin or destination."""
    return (
        flights.select(F.explode(F.array("ORIGIN", "DEST")).alias("airport"))
        .where(F.col("airport").isNotNull())
        .distinct()
    )


def route_weights(flights: DataFrame) -> DataFrame:
    """Directed edges ``src -> dst`` weighted by flight count, self-loops excluded."""
    return (
        _known_ends(flights)
        .where(F.col("ORIGIN") != F.col("DEST"))
        .groupBy(F.col("ORIGIN").alias("src"), F.col("DEST").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def pagerank(
    flights: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    check_every: int = 10,
) -> DataFrame:
    """Weighted PageRank of airports; dangling airports spread their rank evenly.

    Solves p(v) = (1-d)/N + d * (sum_u p(u) w(u,v)/W(u) + sum_{W(u)=0} p(u)/N).
    Because dangling rank is spread like the teleport term, p is the
    normalised solution of the sparse system x = (1-d)/N + d * x P, where P
    has no rows for dangling airports.  Iterating that system needs no
    global sum per round, so each round is one join and one aggregate; the
    single normalisation happens at the end.  Rounds stop when the largest
    change, checked every ``check_every`` rounds, is below ``tol``.
    """
    spark = flights.sparkSession
    checkpoint_root(spark)
    nodes = airports(flights).withColumnRenamed("airport", "node").checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("airport"), F.lit(0.0).alias("rank"))
    edges = route_weights(flights)
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint()
    base = F.lit((1.0 - damping) / n)
    ranks = nodes.select("node", F.lit(1.0 / n).alias("x"))
    last = ranks
    for i in count(1):
        contrib = (
            trans.join(ranks, trans.src == ranks.node)
            .groupBy("dst")
            .agg(F.sum(F.col("p") * F.col("x")).alias("c"))
        )
        ranks = nodes.join(contrib, nodes.node == contrib.dst, "left").select(
            "node", (base + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("x")
        )
        if i % check_every == 0:
            ranks = ranks.checkpoint()
            delta = (
                ranks.join(last.withColumnRenamed("x", "old"), "node")
                .agg(F.max(F.abs(F.col("x") - F.col("old"))))
                .first()[0]
            )
            last = ranks
            if delta is not None and delta < tol * check_every:
                break
    total = ranks.agg(F.sum("x")).scalar()
    return ranks.select(F.col("node").alias("airport"), (F.col("x") / total).alias("rank"))


def undirected_edges(flights: DataFrame) -> DataFrame:
    """Both directions of every airport pair linked by some flight (distinct, no self-loops)."""
    pairs = _known_ends(flights).where(F.col("ORIGIN") != F.col("DEST")).select(
        F.col("ORIGIN").alias("a"), F.col("DEST").alias("b")
    ).distinct()
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def connected_components(flights: DataFrame) -> DataFrame:
    """Connected components of the undirected network, labelled by their smallest code.

    Minimum-label propagation: each round every airport takes the smallest
    label among itself and its neighbours; it stops when no label changes.
    """
    spark = flights.sparkSession
    checkpoint_root(spark)
    edges = undirected_edges(flights).checkpoint()
    labels = airports(flights).select(F.col("airport").alias("node"), F.col("airport").alias("label")).checkpoint()
    while True:
        best = edges.join(labels, edges.a == labels.node).groupBy("b").agg(F.min("label").alias("m"))
        new = (
            labels.join(best, labels.node == best.b, "left")
            .select("node", F.least(F.col("label"), F.coalesce(F.col("m"), F.col("label"))).alias("label"))
            .checkpoint()
        )
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        done = changed.isEmpty()
        labels = new
        if done:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("airport"), F.col("label").alias("component"), "component_size"
    )


def busiest_origin(flights: DataFrame) -> str | None:
    """The origin with most rows (smallest code on ties); one value to the driver."""
    row = (
        flights.where(F.col("ORIGIN").isNotNull())
        .groupBy("ORIGIN")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("ORIGIN").asc())
        .select("ORIGIN")
        .first()
    )
    return None if row is None else row[0]


def hops_from(flights: DataFrame, source: str | None = None) -> DataFrame:
    """Least number of flights from ``source`` to every reachable airport (breadth-first search).

    Each round joins the current frontier with the distinct directed edges
    and keeps airports not reached before; it stops when the frontier is empty.
    """
    spark = flights.sparkSession
    checkpoint_root(spark)
    if source is None:
        source = busiest_origin(flights)
    schema = "airport string, hops int"
    if source is None:
        return spark.createDataFrame([], schema)
    edges = _known_ends(flights).select(F.col("ORIGIN").alias("src"), F.col("DEST").alias("dst")).distinct().checkpoint()
    visited = spark.createDataFrame([(source, 0)], schema)
    frontier = visited
    for step in count(1):
        reached = (
            edges.join(frontier, edges.src == frontier.airport)
            .select(F.col("dst").alias("airport"))
            .distinct()
            .join(visited, "airport", "left_anti")
            .select("airport", F.lit(step).alias("hops"))
            .checkpoint()
        )
        if reached.isEmpty():
            break
        visited = visited.unionByName(reached).checkpoint()
        frontier = reached
    return visited
