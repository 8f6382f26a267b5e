"""Grouped delay and cancellation statistics.

All measures follow SQL rules: ``total_flights`` counts every row of the
group (cancelled and NULL-delay rows included), each mean skips its own
NULLs, ``cancel_pct`` is 100 times the mean of the non-NULL flags, a NULL
key is a group of its own and nothing is rounded.

Every statistic is a single hash aggregate: Spark computes partial
aggregates before the shuffle, so a hot key (a hub airport or the largest
carrier) is combined on the map side and never reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.sources.archive import HISTORY_ROWS_SQL

# Routes need more than this many flights to be reported.
MIN_ROUTE_FLIGHTS = 50


def cancel_pct(flag: str = "CANCELLED") -> Column:
    """Cancellation percentage: 100 times the mean of the non-NULL flags."""
    return (F.avg(flag) * F.lit(100.0)).alias("cancel_pct")


def flight_measures(arr: bool = False, dep: bool = True) -> list[Column]:
    measures = [F.count(F.lit(1)).alias("total_flights")]
    if dep:
        measures.append(F.avg("DEP_DELAY").alias("avg_dep_delay"))
    if arr:
        measures.append(F.avg("ARR_DELAY").alias("avg_arr_delay"))
    measures.append(cancel_pct())
    return measures


def with_support(stats: DataFrame, more_than: int = MIN_ROUTE_FLIGHTS) -> DataFrame:
    """Keep groups with strictly more than ``more_than`` flights (50 is dropped, 51 kept)."""
    return stats.where(F.col("total_flights") > F.lit(more_than))


def airline_stats(flights: DataFrame) -> DataFrame:
    """Per carrier: flights, mean departure delay and cancellation percentage."""
    return flights.groupBy("OP_UNIQUE_CARRIER").agg(*flight_measures())


def route_stats(flights: DataFrame, more_than: int = MIN_ROUTE_FLIGHTS) -> DataFrame:
    """Per directed route with more than ``more_than`` flights: counts, mean delays, cancellations."""
    return with_support(flights.groupBy("ORIGIN", "DEST").agg(*flight_measures(arr=True)), more_than)


def flight_year(date_col: str = "FL_DATE") -> Column:
    return F.year(date_col).cast("int")


def airline_stats_by_year(flights: DataFrame) -> DataFrame:
    """Airline statistics per flight year; a NULL day gives a NULL-year group."""
    return flights.groupBy(flight_year().alias("fl_year"), "OP_UNIQUE_CARRIER").agg(*flight_measures())


def route_stats_by_year(flights: DataFrame, more_than: int = MIN_ROUTE_FLIGHTS) -> DataFrame:
    """Route statistics per flight year for routes with more than ``more_than`` flights that year."""
    dated = flights.where(F.col("FL_DATE").isNotNull())
    stats = dated.groupBy(flight_year().alias("fl_year"), "ORIGIN", "DEST").agg(*flight_measures(arr=True))
    return with_support(stats, more_than)


def carrier_monthly_delay(flights: DataFrame) -> DataFrame:
    """Per calendar month and carrier: flights, mean delays and cancellation percentage."""
    dated = flights.where(F.col("FL_DATE").isNotNull())
    month = F.trunc("FL_DATE", "month").alias("month_start")
    return dated.groupBy(month, "OP_UNIQUE_CARRIER").agg(*flight_measures(arr=True))


def airport_departure_stats(flights: DataFrame) -> DataFrame:
    """Per origin airport: departures, mean departure delay and cancellation percentage."""
    return flights.groupBy("ORIGIN").agg(*flight_measures())


def airport_arrival_stats(flights: DataFrame) -> DataFrame:
    """Per destination airport: arrivals, mean arrival delay and cancellation percentage."""
    return flights.groupBy("DEST").agg(*flight_measures(arr=True, dep=False))


def carrier_route_stats(flights: DataFrame, more_than: int = MIN_ROUTE_FLIGHTS) -> DataFrame:
    """Per carrier and directed route with more than ``more_than`` flights by that carrier."""
    stats = flights.groupBy("OP_UNIQUE_CARRIER", "ORIGIN", "DEST").agg(*flight_measures(arr=True))
    return with_support(stats, more_than)


def on_time_rate(flights: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Share of operated flights (not cancelled, arrival delay known) arriving at most ``threshold`` late."""
    operated = flights.where(
        (F.col("CANCELLED") == F.lit(0.0)) & F.col("ARR_DELAY").isNotNull() & ~F.isnan("ARR_DELAY")
    )
    counts = operated.groupBy("OP_UNIQUE_CARRIER").agg(
        F.count(F.lit(1)).alias("n_operated"),
        F.count(F.when(F.col("ARR_DELAY") <= F.lit(threshold), F.lit(1))).alias("n_on_time"),
    )
    return counts.withColumn("on_time_pct", F.lit(100.0) * F.col("n_on_time") / F.col("n_operated"))


def finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != F.lit(float("inf")))


def delay_histogram(flights: DataFrame, width: int = 15) -> DataFrame:
    """Departure delays per carrier counted in ``width``-minute buckets (floor division).

    Delays too large for an integer are counted in the NULL bucket.
    """
    bucket = F.try_multiply(F.floor(F.col("DEP_DELAY") / F.lit(width)), F.lit(width)).try_cast("int").alias("bucket_start")
    return (
        flights.where(finite("DEP_DELAY"))
        .groupBy("OP_UNIQUE_CARRIER", bucket)
        .agg(F.count(F.lit(1)).alias("n_flights"))
    )


def day_of_week_profile(flights: DataFrame) -> DataFrame:
    """Flights, mean departure delay and cancellations by ISO weekday (1 = Monday)."""
    weekday = ((F.dayofweek("FL_DATE") + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int").alias("weekday")
    return flights.where(F.col("FL_DATE").isNotNull()).groupBy(weekday).agg(*flight_measures())


def dep_arr_delay_correlation(flights: DataFrame) -> DataFrame:
    """Sample Pearson correlation of departure and arrival delay per carrier (2+ pairs).

    NULL when either delay is constant on the carrier.
    """
    pairs = flights.where(finite("DEP_DELAY") & finite("ARR_DELAY"))
    stats = pairs.groupBy("OP_UNIQUE_CARRIER").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.corr("DEP_DELAY", "ARR_DELAY").alias("r"),
        F.var_pop("DEP_DELAY").alias("vx"),
        F.var_pop("ARR_DELAY").alias("vy"),
    )
    return stats.where(F.col("n_pairs") >= 2).select(
        "OP_UNIQUE_CARRIER",
        "n_pairs",
        F.when((F.col("vx") > 0) & (F.col("vy") > 0), F.col("r")).alias("pearson_r"),
    )


def route_symmetry(flights: DataFrame) -> DataFrame:
    """Mean departure delay in both directions of every airport pair flown both ways.

    Both directions are summed in one pass, as two halves of the same pair.
    """
    outward = F.col("ORIGIN") < F.col("DEST")
    pairs = (
        flights.where(F.col("ORIGIN") != F.col("DEST"))
        .groupBy(F.least("ORIGIN", "DEST").alias("airport_a"), F.greatest("ORIGIN", "DEST").alias("airport_b"))
        .agg(
            F.count_if(outward).alias("flights_ab"),
            F.count_if(~outward).alias("flights_ba"),
            F.avg(F.when(outward, F.col("DEP_DELAY"))).alias("avg_dep_ab"),
            F.avg(F.when(~outward, F.col("DEP_DELAY"))).alias("avg_dep_ba"),
        )
    )
    return pairs.where("flights_ab > 0 and flights_ba > 0").select(
        "airport_a",
        "airport_b",
        "flights_ab",
        "flights_ba",
        "avg_dep_ab",
        "avg_dep_ba",
        (F.col("avg_dep_ab") - F.col("avg_dep_ba")).alias("gap"),
    )


def busiest_airport_days(flights: DataFrame) -> DataFrame:
    """For each origin, the day with most departures (earliest day on ties).

    Two aggregates: daily counts per origin, then the arg-max per origin via
    the minimum of ``(-count, day)``, which is mergeable and so skew-safe.
    """
    daily = (
        flights.where(F.col("ORIGIN").isNotNull() & F.col("FL_DATE").isNotNull())
        .groupBy("ORIGIN", "FL_DATE")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = daily.groupBy("ORIGIN").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("FL_DATE"))).alias("b"))
    return best.select(
        "ORIGIN",
        F.col("b.FL_DATE").alias("busiest_day"),
        (-F.col("b.neg")).cast("bigint").alias("n_departures"),
    )


def route_market_share(flights: DataFrame, more_than: int = MIN_ROUTE_FLIGHTS) -> DataFrame:
    """Each carrier's share of flights on every directed route with more than ``more_than`` flights."""
    per_carrier = flights.groupBy("ORIGIN", "DEST", "OP_UNIQUE_CARRIER").agg(F.count(F.lit(1)).alias("carrier_flights"))
    per_route = (
        per_carrier.groupBy("ORIGIN", "DEST")
        .agg(F.sum("carrier_flights").cast("bigint").alias("route_flights"))
        .where(F.col("route_flights") > F.lit(more_than))
        .select(F.col("ORIGIN").alias("r_origin"), F.col("DEST").alias("r_dest"), "route_flights")
    )
    on = F.col("ORIGIN").eqNullSafe(F.col("r_origin")) & F.col("DEST").eqNullSafe(F.col("r_dest"))
    return per_carrier.join(per_route, on).select(
        "ORIGIN",
        "DEST",
        "OP_UNIQUE_CARRIER",
        "carrier_flights",
        "route_flights",
        (F.lit(100.0) * F.col("carrier_flights") / F.col("route_flights")).alias("share_pct"),
    )


def competitive_routes(flights: DataFrame, min_carriers: int = 2) -> DataFrame:
    """Directed routes flown by at least ``min_carriers`` carriers, with the busiest carrier."""
    known = flights.where(
        F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull() & F.col("OP_UNIQUE_CARRIER").isNotNull()
    )
    per_carrier = known.groupBy("ORIGIN", "DEST", "OP_UNIQUE_CARRIER").agg(F.count(F.lit(1)).alias("n"))
    per_route = per_carrier.groupBy("ORIGIN", "DEST").agg(
        F.count(F.lit(1)).alias("n_carriers"),
        F.sum("n").cast("bigint").alias("total_flights"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("OP_UNIQUE_CARRIER"))).alias("top"),
    )
    return per_route.where(F.col("n_carriers") >= F.lit(min_carriers)).select(
        "ORIGIN", "DEST", "n_carriers", "total_flights", F.col("top.OP_UNIQUE_CARRIER").alias("top_carrier")
    )


def distinct_route_count(flights: DataFrame) -> DataFrame:
    """Exact distinct directed routes and origin airports per carrier.

    Distinct counting is done as two aggregates (per carrier and route, then
    per carrier), so no task ever holds a set of values.
    """
    routes = (
        flights.groupBy("OP_UNIQUE_CARRIER", "ORIGIN", "DEST")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_origin = routes.groupBy("OP_UNIQUE_CARRIER", "ORIGIN").agg(
        F.count(F.when(F.col("DEST").isNotNull(), F.lit(1))).alias("n_routes")
    )
    return per_origin.groupBy("OP_UNIQUE_CARRIER").agg(
        F.sum(F.when(F.col("ORIGIN").isNotNull(), F.col("n_routes")).otherwise(F.lit(0))).cast("bigint").alias("n_routes"),
        F.count(F.col("ORIGIN")).alias("n_origins"),
    )


def live_daily_summary(flights: DataFrame) -> DataFrame:
    """Per flight day of the live table: flights, mean delays and cancellation percentage."""
    return flights.groupBy("FL_DATE").agg(*flight_measures(arr=True))


def live_delay_by_carrier(flights: DataFrame) -> DataFrame:
    """Mean departure delay per carrier over the whole live table."""
    return flights.groupBy("OP_UNIQUE_CARRIER").agg(F.avg("DEP_DELAY").alias("avg_dep_delay"))


def flight_count(flights: DataFrame) -> DataFrame:
    """One row: the number of flight rows (0 for an empty table)."""
    return flights.agg(F.count(F.lit(1)).alias("total_flights"))


def history_sql(body: str) -> str:
    """A DuckDB statement over the history rows, exposed to ``body`` as ``h``."""
    return f"WITH h AS ({HISTORY_ROWS_SQL})\n{body}"


AIRLINE_STATS_SQL = history_sql(
    """SELECT OP_UNIQUE_CARRIER, count(*) AS total_flights, avg(DEP_DELAY) AS avg_dep_delay,
       avg(CANCELLED) * 100 AS cancel_pct
FROM h GROUP BY OP_UNIQUE_CARRIER"""
)

ROUTE_STATS_SQL = history_sql(
    """SELECT ORIGIN, DEST, count(*) AS total_flights, avg(DEP_DELAY) AS avg_dep_delay,
       avg(ARR_DELAY) AS avg_arr_delay, avg(CANCELLED) * 100 AS cancel_pct
FROM h GROUP BY ORIGIN, DEST HAVING count(*) > 50"""
)

AIRLINE_STATS_BY_YEAR_SQL = history_sql(
    """SELECT CAST(year(FL_DATE) AS INTEGER) AS fl_year, OP_UNIQUE_CARRIER, count(*) AS total_flights,
       avg(DEP_DELAY) AS avg_dep_delay, avg(CANCELLED) * 100 AS cancel_pct
FROM h GROUP BY 1, 2"""
)

ROUTE_STATS_BY_YEAR_SQL = history_sql(
    """SELECT CAST(year(FL_DATE) AS INTEGER) AS fl_year, ORIGIN, DEST, count(*) AS total_flights,
       avg(DEP_DELAY) AS avg_dep_delay, avg(ARR_DELAY) AS avg_arr_delay, avg(CANCELLED) * 100 AS cancel_pct
FROM h WHERE FL_DATE IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 50"""
)

CARRIER_MONTHLY_DELAY_SQL = history_sql(
    """SELECT CAST(date_trunc('month', FL_DATE) AS DATE) AS month_start, OP_UNIQUE_CARRIER,
       count(*) AS total_flights, avg(DEP_DELAY) AS avg_dep_delay, avg(ARR_DELAY) AS avg_arr_delay,
       avg(CANCELLED) * 100 AS cancel_pct
FROM h WHERE FL_DATE IS NOT NULL GROUP BY 1, 2"""
)

AIRPORT_DEPARTURE_STATS_SQL = history_sql(
    """SELECT ORIGIN, count(*) AS total_flights, avg(DEP_DELAY) AS avg_dep_delay, avg(CANCELLED) * 100 AS cancel_pct
FROM h GROUP BY ORIGIN"""
)

AIRPORT_ARRIVAL_STATS_SQL = history_sql(
    """SELECT DEST, count(*) AS total_flights, avg(ARR_DELAY) AS avg_arr_delay, avg(CANCELLED) * 100 AS cancel_pct
FROM h GROUP BY DEST"""
)

CARRIER_ROUTE_STATS_SQL = history_sql(
    """SELECT OP_UNIQUE_CARRIER, ORIGIN, DEST, count(*) AS total_flights, avg(DEP_DELAY) AS avg_dep_delay,
       avg(ARR_DELAY) AS avg_arr_delay, avg(CANCELLED) * 100 AS cancel_pct
FROM h GROUP BY 1, 2, 3 HAVING count(*) > 50"""
)

ON_TIME_RATE_SQL = history_sql(
    """SELECT OP_UNIQUE_CARRIER, count(*) AS n_operated,
       count(*) FILTER (WHERE ARR_DELAY <= 15) AS n_on_time,
       100.0 * count(*) FILTER (WHERE ARR_DELAY <= 15) / count(*) AS on_time_pct
FROM h WHERE CANCELLED = 0.0 AND ARR_DELAY IS NOT NULL AND NOT isnan(ARR_DELAY)
GROUP BY 1"""
)

DELAY_HISTOGRAM_SQL = history_sql(
    """SELECT OP_UNIQUE_CARRIER, CAST(floor(DEP_DELAY / 15) * 15 AS INTEGER) AS bucket_start, count(*) AS n_flights
FROM h WHERE DEP_DELAY IS NOT NULL AND isfinite(DEP_DELAY) GROUP BY 1, 2"""
)

DAY_OF_WEEK_PROFILE_SQL = history_sql(
    """SELECT CAST(isodow(FL_DATE) AS INTEGER) AS weekday, count(*) AS total_flights,
       avg(DEP_DELAY) AS avg_dep_delay, avg(CANCELLED) * 100 AS cancel_pct
FROM h WHERE FL_DATE IS NOT NULL GROUP BY 1"""
)

DEP_ARR_DELAY_CORRELATION_SQL = history_sql(
    """SELECT OP_UNIQUE_CARRIER, count(*) AS n_pairs,
       CASE WHEN var_pop(DEP_DELAY) > 0 AND var_pop(ARR_DELAY) > 0 THEN corr(DEP_DELAY, ARR_DELAY) END AS pearson_r
FROM h WHERE DEP_DELAY IS NOT NULL AND isfinite(DEP_DELAY) AND ARR_DELAY IS NOT NULL AND isfinite(ARR_DELAY)
GROUP BY 1 HAVING count(*) >= 2"""
)

ROUTE_SYMMETRY_SQL = history_sql(
    """, d AS (SELECT ORIGIN, DEST, count(*) AS n, avg(DEP_DELAY) AS a FROM h
           WHERE ORIGIN IS NOT NULL AND DEST IS NOT NULL AND ORIGIN <> DEST GROUP BY 1, 2)
SELECT x.ORIGIN AS airport_a, x.DEST AS airport_b, x.n AS flights_ab, y.n AS flights_ba,
       x.a AS avg_dep_ab, y.a AS avg_dep_ba, x.a - y.a AS gap
FROM d x JOIN d y ON x.ORIGIN = y.DEST AND x.DEST = y.ORIGIN
WHERE x.ORIGIN < x.DEST"""
)

BUSIEST_AIRPORT_DAYS_SQL = history_sql(
    """, d AS (SELECT ORIGIN, FL_DATE, count(*) AS n FROM h
           WHERE ORIGIN IS NOT NULL AND FL_DATE IS NOT NULL GROUP BY 1, 2)
SELECT ORIGIN, FL_DATE AS busiest_day, n AS n_departures FROM (
  SELECT *, row_number() OVER (PARTITION BY ORIGIN ORDER BY n DESC, FL_DATE) AS rn FROM d) WHERE rn = 1"""
)

ROUTE_MARKET_SHARE_SQL = history_sql(
    """, c AS (SELECT ORIGIN, DEST, OP_UNIQUE_CARRIER, count(*) AS carrier_flights FROM h GROUP BY 1, 2, 3),
r AS (SELECT ORIGIN, DEST, count(*) AS route_flights FROM h GROUP BY 1, 2 HAVING count(*) > 50)
SELECT c.ORIGIN, c.DEST, c.OP_UNIQUE_CARRIER, c.carrier_flights, r.route_flights,
       100.0 * c.carrier_flights / r.route_flights AS share_pct
FROM c JOIN r ON c.ORIGIN IS NOT DISTINCT FROM r.ORIGIN AND c.DEST IS NOT DISTINCT FROM r.DEST"""
)

COMPETITIVE_ROUTES_SQL = history_sql(
    """, c AS (SELECT ORIGIN, DEST, OP_UNIQUE_CARRIER, count(*) AS n FROM h
           WHERE ORIGIN IS NOT NULL AND DEST IS NOT NULL AND OP_UNIQUE_CARRIER IS NOT NULL GROUP BY 1, 2, 3)
SELECT ORIGIN, DEST, count(*) AS n_carriers, CAST(sum(n) AS BIGINT) AS total_flights,
       arg_min(OP_UNIQUE_CARRIER, (-n, OP_UNIQUE_CARRIER)) AS top_carrier
FROM c GROUP BY 1, 2 HAVING count(*) >= 2"""
)

DISTINCT_ROUTE_COUNT_SQL = history_sql(
    """SELECT OP_UNIQUE_CARRIER,
       count(DISTINCT CASE WHEN ORIGIN IS NOT NULL AND DEST IS NOT NULL THEN (ORIGIN, DEST) END) AS n_routes,
       count(DISTINCT ORIGIN) AS n_origins
FROM h GROUP BY 1"""
)
