"""Gold tables: per-carrier and per-route statistics published from history.

:func:`refresh_gold` recomputes both gold tables from one pinned snapshot
of the history table.  :func:`refresh_gold_incremental` keeps the carrier
table current from mergeable per-carrier state (counts and sums), reading
only the newly arrived batch: the state has one row per carrier, so a
refresh costs one pass over the batch plus a carrier-sized merge.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.stats import MIN_ROUTE_FLIGHTS, airline_stats, route_stats
from contrail.schema import AIRLINE_STATS_TABLE, HISTORY_TABLE, ROUTE_STATS_TABLE
from contrail.sinks.tables import read_snapshot, replace_table

STATE_TABLE = "airline_stats_state"


def refresh_gold(
    spark: SparkSession,
    root: str,
    history_table: str = HISTORY_TABLE,
    airline_table: str = AIRLINE_STATS_TABLE,
    route_table: str = ROUTE_STATS_TABLE,
    more_than: int = MIN_ROUTE_FLIGHTS,
) -> tuple[str, str]:
    """Replace both gold tables from the same history snapshot; returns their new folders."""
    history = read_snapshot(spark, history_table)
    airline = replace_table(airline_stats(history), airline_table, root)
    route = replace_table(route_stats(history, more_than), route_table, root)
    return airline, route


def carrier_state(flights: DataFrame) -> DataFrame:
    """Mergeable per-carrier state: row count and the sum and count of each measure."""
    return flights.groupBy("OP_UNIQUE_CARRIER").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("DEP_DELAY").alias("dep_sum"),
        F.count("DEP_DELAY").alias("dep_n"),
        F.sum("CANCELLED").alias("cancel_sum"),
        F.count("CANCELLED").alias("cancel_n"),
    )


def merged_state(state: DataFrame) -> DataFrame:
    """One row per carrier from the states of all batches (NULL carriers combine with each other)."""
    sums = [F.sum(c).cast(state.schema[c].dataType).alias(c) for c in ("n_rows", "dep_sum", "dep_n", "cancel_sum", "cancel_n")]
    return state.groupBy("OP_UNIQUE_CARRIER").agg(*sums)


def stats_from_state(state: DataFrame) -> DataFrame:
    """The carrier gold table from carrier state; means are NULL where a measure has no values."""
    return state.select(
        "OP_UNIQUE_CARRIER",
        F.col("n_rows").alias("total_flights"),
        F.when(F.col("dep_n") > 0, F.col("dep_sum") / F.col("dep_n")).alias("avg_dep_delay"),
        F.when(F.col("cancel_n") > 0, F.lit(100.0) * F.col("cancel_sum") / F.col("cancel_n")).alias("cancel_pct"),
    )


def refresh_gold_incremental(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: str,
    root: str,
    gold_table: str = AIRLINE_STATS_TABLE,
    state_table: str = STATE_TABLE,
) -> bool:
    """Fold one new batch of history into the carrier state and republish the gold table.

    The state keeps the sums of each batch apart, with its id.  A batch is
    therefore counted exactly once, however often and wherever a refresh stops
    and is retried; the gold table is always published again.  Returns whether
    the batch was new.
    """
    known = read_snapshot(spark, state_table) if spark.catalog.tableExists(state_table) else None
    new = known is None or known.where(F.col("batch_id") == F.lit(batch_id)).isEmpty()
    if new:
        state = carrier_state(batch).withColumn("batch_id", F.lit(batch_id))
        # a row for each carrier and batch: small enough for one file
        replace_table((state if known is None else known.unionByName(state)).repartition(1), state_table, root)
    replace_table(stats_from_state(merged_state(read_snapshot(spark, state_table))), gold_table, root)
    return new


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m contrail.plans.gold WAREHOUSE [--history ...] [--airlines ...] [--routes ...]``."""
    parser = argparse.ArgumentParser(description="Refresh the gold tables from history")
    parser.add_argument("warehouse")
    parser.add_argument("--history", default=HISTORY_TABLE)
    parser.add_argument("--airlines", default=AIRLINE_STATS_TABLE)
    parser.add_argument("--routes", default=ROUTE_STATS_TABLE)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("gold-refresh").getOrCreate()
    refresh_gold(spark, args.warehouse, args.history, args.airlines, args.routes)


if __name__ == "__main__":
    main()
