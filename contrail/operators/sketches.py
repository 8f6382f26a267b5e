"""Quantiles, distinct counts and heavy hitters, exact and approximate.

The exact forms reduce flights to one row per (carrier, value) or
(carrier, route) before anything else, so their state is bounded by the
number of distinct values, not by the number of flights, and a carrier
with a third of all rows is combined map-side.  The approximate forms use
mergeable sketches (Greenwald-Khanna quantile summaries and HyperLogLog),
which is what makes partial results of separate date ranges combinable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.stats import finite, history_sql

# Quantiles reported, with the exact integer rank rule ceil(q * n) for each.
QUANTILES = [("p50", 1, 2), ("p90", 9, 10), ("p99", 99, 100)]


def _delays(flights: DataFrame) -> DataFrame:
    return flights.where(finite("DEP_DELAY")).select("OP_UNIQUE_CARRIER", "DEP_DELAY")


def exact_quantiles(flights: DataFrame) -> DataFrame:
    """Nearest-rank median, 90th and 99th percentile of departure delay per carrier.

    The value for q is the smallest delay v with at least ceil(q * n) delays
    <= v.  Delays are counted per (carrier, value); a running count over the
    sorted distinct values of each carrier finds the rank, with the rank
    threshold computed in integers so no floating error moves it.
    """
    counts = _delays(flights).groupBy("OP_UNIQUE_CARRIER", "DEP_DELAY").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("OP_UNIQUE_CARRIER").orderBy("DEP_DELAY").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy("OP_UNIQUE_CARRIER")
    ranked = counts.select(
        "OP_UNIQUE_CARRIER",
        "DEP_DELAY",
        F.sum("c").over(w).alias("cum"),
        F.sum("c").over(total).alias("n"),
    )
    aggs = [F.max("n").alias("n_values")]
    for name, num, den in QUANTILES:
        threshold = F.floor((F.col("n") * F.lit(num) + F.lit(den - 1)) / F.lit(den))
        aggs.append(F.min(F.when(F.col("cum") >= threshold, F.col("DEP_DELAY"))).alias(name))
    return ranked.groupBy("OP_UNIQUE_CARRIER").agg(*aggs).select(
        "OP_UNIQUE_CARRIER", F.col("n_values").cast("bigint").alias("n_values"), "p50", "p90", "p99"
    )


def approx_quantiles(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile per carrier (rank error about 1/accuracy)."""
    agg = _delays(flights).groupBy("OP_UNIQUE_CARRIER").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("DEP_DELAY", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "OP_UNIQUE_CARRIER",
        "n_values",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def route_key():
    """A 64-bit key of a directed route, NULL when either end is unknown."""
    return F.when(
        F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull(), F.xxhash64(F.col("ORIGIN"), F.col("DEST"))
    )


def route_sketches(flights: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per carrier, a mergeable HyperLogLog sketch of its directed routes (binary column ``sketch``).

    Sketches of separate date ranges combine with :func:`merge_route_sketches`.
    """
    return flights.groupBy("OP_UNIQUE_CARRIER").agg(F.hll_sketch_agg(route_key(), lg_k).alias("sketch"))


def merge_route_sketches(sketches: DataFrame) -> DataFrame:
    """Union route sketches per carrier, e.g. partial sketches of separate months."""
    return sketches.groupBy("OP_UNIQUE_CARRIER").agg(F.hll_union_agg("sketch").alias("sketch"))


def estimate_routes(sketches: DataFrame) -> DataFrame:
    return sketches.select("OP_UNIQUE_CARRIER", F.hll_sketch_estimate("sketch").cast("double").alias("est_routes"))


def approx_distinct_routes(flights: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated number of distinct directed routes per carrier (relative error about 1%)."""
    return estimate_routes(route_sketches(flights, lg_k))


def heavy_hitter_routes(flights: DataFrame, share: float = 0.01) -> DataFrame:
    """Directed routes carrying at least ``share`` of all flights with known ends.

    Route counts come from one partially aggregated pass (memory per task is
    bounded by the routes it sees, and spills); the total is a scalar
    subquery over those counts.  The counts reported are exact, which is
    within any error bound.
    """
    routes = (
        flights.where(F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull())
        .groupBy("ORIGIN", "DEST")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = routes.agg(F.sum("n")).scalar()
    return routes.where(F.col("n") >= F.lit(share) * total).select(
        "ORIGIN", "DEST", F.col("n").cast("double").alias("est_flights")
    )


EXACT_DELAY_QUANTILES_SQL = history_sql(
    """, v AS (SELECT OP_UNIQUE_CARRIER, DEP_DELAY,
                  row_number() OVER (PARTITION BY OP_UNIQUE_CARRIER ORDER BY DEP_DELAY) AS rn,
                  count(*) OVER (PARTITION BY OP_UNIQUE_CARRIER) AS n
           FROM h WHERE DEP_DELAY IS NOT NULL AND isfinite(DEP_DELAY))
SELECT OP_UNIQUE_CARRIER, any_value(n) AS n_values,
       min(DEP_DELAY) FILTER (WHERE rn >= (n + 1) // 2) AS p50,
       min(DEP_DELAY) FILTER (WHERE rn >= (9 * n + 9) // 10) AS p90,
       min(DEP_DELAY) FILTER (WHERE rn >= (99 * n + 99) // 100) AS p99
FROM v GROUP BY 1"""
)
