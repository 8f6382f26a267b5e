"""Rankings and top-k reports.

A ranking never relies on stored row order: every order names its measure
and then breaks ties on the keys (ascending, NULLs last).  A top-k is an
``orderBy`` followed by ``limit``, which Spark plans as a per-partition
top-k (``TakeOrderedAndProject``); the 1-based ``rank`` is numbered after
the limit, over at most ``k`` rows.  Per-group top-k uses a window with a
``rank <= k`` filter, which Spark turns into a group limit applied before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.stats import AIRLINE_STATS_SQL, ROUTE_STATS_SQL, history_sql


def _ranked(stats: DataFrame, order: list[Column], k: int | None, columns: list[str]) -> DataFrame:
    top = stats.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    # Numbering runs over the (at most k, or one-per-carrier) result rows only.
    numbered = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("rank", *columns)


def worst_airlines(stats: DataFrame, k: int | None = 5) -> DataFrame:
    """Carriers by mean departure delay, worst first; ``k=None`` returns all of them."""
    order = [F.col("avg_dep_delay").desc_nulls_last(), F.col("OP_UNIQUE_CARRIER").asc_nulls_last()]
    return _ranked(stats, order, k, ["OP_UNIQUE_CARRIER", "total_flights", "avg_dep_delay", "cancel_pct"])


def worst_routes(stats: DataFrame, k: int | None = 10) -> DataFrame:
    """Routes by mean departure delay, worst first."""
    order = [
        F.col("avg_dep_delay").desc_nulls_last(),
        F.col("ORIGIN").asc_nulls_last(),
        F.col("DEST").asc_nulls_last(),
    ]
    cols = ["ORIGIN", "DEST", "total_flights", "avg_dep_delay", "avg_arr_delay", "cancel_pct"]
    return _ranked(stats, order, k, cols)


def most_cancelled(stats: DataFrame, k: int | None = None) -> DataFrame:
    """Carriers by cancellation percentage, highest first."""
    order = [F.col("cancel_pct").desc_nulls_last(), F.col("OP_UNIQUE_CARRIER").asc_nulls_last()]
    return _ranked(stats, order, k, ["OP_UNIQUE_CARRIER", "cancel_pct"])


def recent_flights(live: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` latest flights by day, ties broken on every shown column; no arrival delay."""
    shown = ["FL_DATE", "OP_UNIQUE_CARRIER", "ORIGIN", "DEST", "DEP_DELAY", "CANCELLED"]
    order = [F.col("FL_DATE").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in shown]
    return _ranked(live.select(*shown), order, k, shown)


def worst_routes_per_carrier(carrier_routes: DataFrame, k: int = 3) -> DataFrame:
    """Each carrier's ``k`` routes with the highest mean departure delay."""
    w = Window.partitionBy("OP_UNIQUE_CARRIER").orderBy(
        F.col("avg_dep_delay").desc_nulls_last(),
        F.col("ORIGIN").asc_nulls_last(),
        F.col("DEST").asc_nulls_last(),
    )
    return (
        carrier_routes.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= F.lit(k))
        .select("OP_UNIQUE_CARRIER", "rank", "ORIGIN", "DEST", "total_flights", "avg_dep_delay")
    )


def carrier_rank_by_year(yearly: DataFrame) -> DataFrame:
    """Rank carriers within each year by mean departure delay; equal means share a rank.

    The previous year's rank is that of the carrier's row before, if the years are adjacent.
    """
    known = yearly.where(
        F.col("fl_year").isNotNull() & F.col("OP_UNIQUE_CARRIER").isNotNull() & F.col("avg_dep_delay").isNotNull()
    )
    w = Window.partitionBy("fl_year").orderBy(F.col("avg_dep_delay").desc())
    ranked = known.select("fl_year", "OP_UNIQUE_CARRIER", "avg_dep_delay", F.rank().over(w).cast("int").alias("delay_rank"))
    years = Window.partitionBy("OP_UNIQUE_CARRIER").orderBy("fl_year")
    adjacent = F.lag("fl_year").over(years) == F.col("fl_year") - F.lit(1)
    return ranked.withColumn("prev_rank", F.when(adjacent, F.lag("delay_rank").over(years))).select(
        "fl_year",
        "OP_UNIQUE_CARRIER",
        "avg_dep_delay",
        "delay_rank",
        "prev_rank",
        (F.col("prev_rank") - F.col("delay_rank")).cast("int").alias("rank_change"),
    )


def hub_concentration(flights: DataFrame, k: int = 20) -> DataFrame:
    """Origin airports by share of all departures, with the cumulative share of the top ``k``.

    The total is a scalar subquery over the same per-airport counts, so the
    flight rows are aggregated once.
    """
    departures = (
        flights.where(F.col("ORIGIN").isNotNull()).groupBy("ORIGIN").agg(F.count(F.lit(1)).alias("departures"))
    )
    total = departures.agg(F.sum("departures")).scalar()
    order = [F.col("departures").desc(), F.col("ORIGIN").asc()]
    top = departures.orderBy(*order).limit(k).withColumn("share_pct", F.lit(100.0) * F.col("departures") / total)
    position = F.row_number().over(Window.orderBy(*order))
    running = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        top.withColumn("position", position.cast("int"))
        .withColumn("cum_share_pct", F.sum("share_pct").over(running))
        .select("position", "ORIGIN", "departures", "share_pct", "cum_share_pct")
    )


WORST_AIRLINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_dep_delay DESC NULLS LAST, OP_UNIQUE_CARRIER ASC NULLS LAST) AS INTEGER) AS rank,
       OP_UNIQUE_CARRIER, total_flights, avg_dep_delay, cancel_pct
FROM ({AIRLINE_STATS_SQL}) s
ORDER BY rank LIMIT 5
"""

WORST_ROUTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_dep_delay DESC NULLS LAST, ORIGIN ASC NULLS LAST, DEST ASC NULLS LAST) AS INTEGER) AS rank,
       ORIGIN, DEST, total_flights, avg_dep_delay, avg_arr_delay, cancel_pct
FROM ({ROUTE_STATS_SQL}) s
ORDER BY rank LIMIT 10
"""

MOST_CANCELLED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cancel_pct DESC NULLS LAST, OP_UNIQUE_CARRIER ASC NULLS LAST) AS INTEGER) AS rank,
       OP_UNIQUE_CARRIER, cancel_pct
FROM ({AIRLINE_STATS_SQL}) s
"""

WORST_ROUTES_PER_CARRIER_SQL = history_sql(
    """, s AS (SELECT OP_UNIQUE_CARRIER, ORIGIN, DEST, count(*) AS total_flights, avg(DEP_DELAY) AS avg_dep_delay
           FROM h GROUP BY 1, 2, 3 HAVING count(*) > 50)
SELECT OP_UNIQUE_CARRIER, rank, ORIGIN, DEST, total_flights, avg_dep_delay FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY OP_UNIQUE_CARRIER
             ORDER BY avg_dep_delay DESC NULLS LAST, ORIGIN ASC NULLS LAST, DEST ASC NULLS LAST) AS INTEGER) AS rank
  FROM s) WHERE rank <= 3"""
)

CARRIER_RANK_BY_YEAR_SQL = history_sql(
    """, y AS (SELECT CAST(year(FL_DATE) AS INTEGER) AS fl_year, OP_UNIQUE_CARRIER, avg(DEP_DELAY) AS avg_dep_delay
           FROM h GROUP BY 1, 2),
r AS (SELECT fl_year, OP_UNIQUE_CARRIER, avg_dep_delay,
             CAST(rank() OVER (PARTITION BY fl_year ORDER BY avg_dep_delay DESC) AS INTEGER) AS delay_rank
      FROM y WHERE fl_year IS NOT NULL AND OP_UNIQUE_CARRIER IS NOT NULL AND avg_dep_delay IS NOT NULL)
SELECT a.fl_year, a.OP_UNIQUE_CARRIER, a.avg_dep_delay, a.delay_rank, b.delay_rank AS prev_rank,
       CAST(b.delay_rank - a.delay_rank AS INTEGER) AS rank_change
FROM r a LEFT JOIN r b ON b.fl_year = a.fl_year - 1 AND b.OP_UNIQUE_CARRIER = a.OP_UNIQUE_CARRIER"""
)

HUB_CONCENTRATION_SQL = history_sql(
    """, d AS (SELECT ORIGIN, count(*) AS departures FROM h WHERE ORIGIN IS NOT NULL GROUP BY 1),
t AS (SELECT sum(departures) AS total FROM d),
top AS (SELECT CAST(row_number() OVER (ORDER BY departures DESC, ORIGIN) AS INTEGER) AS position, ORIGIN, departures,
               100.0 * departures / (SELECT total FROM t) AS share_pct FROM d)
SELECT position, ORIGIN, departures, share_pct,
       sum(share_pct) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_share_pct
FROM top WHERE position <= 20"""
)
