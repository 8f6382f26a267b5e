"""Flights seen with their surroundings: readable names, periods of service, other carriers, another source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.parsing import canonical_code
from contrail.schema import FLIGHT_COLUMNS
from contrail.sources.archive import HISTORY_ROWS_SQL


def _canonical(flights: DataFrame) -> DataFrame:
    codes = {"OP_UNIQUE_CARRIER": "carrier_code", "ORIGIN": "origin_code", "DEST": "dest_code"}
    return flights.select("*", *[canonical_code(c).alias(name) for c, name in codes.items()])


def enriched(flights: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Every flight with canonical codes and the names, cities and regions they stand for; unknown codes have none."""
    carrier = carriers.select("carrier_code", "carrier_name")
    joined = _canonical(flights).join(carrier, "carrier_code", "left")
    for end in ("origin", "dest"):
        names = {"airport_code": "code", "airport_name": "name", "city": "city", "region_code": "region"}
        joined = joined.join(airports.select(*[F.col(c).alias(f"{end}_{n}") for c, n in names.items()]), f"{end}_code", "left")
    ends = [f"{end}_{n}" for end in ("origin", "dest") for n in ("code", "name", "city", "region")]
    return joined.select("FL_DATE", "carrier_code", "carrier_name", *ends, "DEP_DELAY", "ARR_DELAY", "CANCELLED")


def service_periods(flights: DataFrame) -> DataFrame:
    """Unbroken runs of months in which a carrier flew a directed route, with their flights.

    Flights are counted per month first, so a window holds months, not flights.
    """
    route = ["carrier_code", "origin_code", "dest_code"]
    months = (
        _canonical(flights.dropna(subset=["FL_DATE", "OP_UNIQUE_CARRIER", "ORIGIN", "DEST"]))
        .groupBy(*route, F.trunc("FL_DATE", "month").alias("month"))
        .agg(F.count("*").alias("n"))
    )
    # consecutive months keep the same distance to their position
    position = F.row_number().over(Window.partitionBy(*route).orderBy("month"))
    run = F.year("month") * 12 + F.month("month") - position
    return (
        months.withColumn("run", run)
        .groupBy(*route, "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").cast("int").alias("n_months"),
            F.sum("n").alias("n_flights"),
        )
        .drop("run")
    )


def delay_vs_peers(flights: DataFrame) -> DataFrame:
    """Mean departure delay per carrier, and by how much it exceeds that of others at the same airport and day.

    Flights are summed per carrier, airport and day first.  The others' sums come
    from the carriers before and after, not by subtraction, which a huge delay would spoil.
    """
    finite = F.abs("DEP_DELAY") < F.lit(float("inf"))
    groups = (
        _canonical(flights.dropna(subset=["FL_DATE", "OP_UNIQUE_CARRIER", "ORIGIN"]).where(finite))
        .groupBy("carrier_code", "origin_code", "FL_DATE")
        .agg(F.count("*").alias("n"), F.sum("DEP_DELAY").alias("delay"))
    )
    day = Window.partitionBy("origin_code", "FL_DATE").orderBy("carrier_code")
    before, after = day.rowsBetween(Window.unboundedPreceding, -1), day.rowsBetween(1, Window.unboundedFollowing)

    def others(c: str):
        return F.coalesce(F.sum(c).over(before), F.lit(0)) + F.coalesce(F.sum(c).over(after), F.lit(0))

    compared = groups.select("*", others("n").alias("peers"), others("delay").alias("peer_delay"))
    has_peers = F.col("peers") > 0
    n_compared = F.sum(F.when(has_peers, F.col("n")).otherwise(0))
    excess = F.when(has_peers, F.col("delay") - F.col("n") * F.col("peer_delay") / F.nullif("peers", F.lit(0)))
    return compared.groupBy("carrier_code").agg(
        F.sum("n").alias("n_flights"),
        n_compared.alias("n_compared"),
        (F.sum("delay") / F.sum("n")).alias("avg_dep_delay"),
        F.when(n_compared > 0, F.sum(excess) / F.nullif(n_compared, F.lit(0))).alias("avg_excess"),
    )


def source_diff(csv: DataFrame, merged: DataFrame) -> DataFrame:
    """Flights per month that two sources share or only one has; copies are counted, and NULL equals NULL."""
    both = csv.select(*FLIGHT_COLUMNS, F.lit(1).alias("a"), F.lit(0).alias("b")).unionByName(
        merged.select(*FLIGHT_COLUMNS, F.lit(0).alias("a"), F.lit(1).alias("b"))
    )
    flights = both.groupBy(*FLIGHT_COLUMNS).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    shared = F.least("a", "b")
    return flights.groupBy(F.trunc("FL_DATE", "month").alias("flight_month")).agg(
        F.sum("a").alias("n_csv"),
        F.sum("b").alias("n_parquet"),
        F.sum(shared).alias("n_both"),
        F.sum(F.col("a") - shared).alias("n_csv_only"),
        F.sum(F.col("b") - shared).alias("n_parquet_only"),
    )


# DuckDB statements for the results above, over the archive tables.
_CODED_SQL = rf"""
SELECT *, upper(regexp_replace(OP_UNIQUE_CARRIER, '^\s+|\s+$', '', 'g')) AS carrier_code,
       upper(regexp_replace(ORIGIN, '^\s+|\s+$', '', 'g')) AS origin_code,
       upper(regexp_replace(DEST, '^\s+|\s+$', '', 'g')) AS dest_code
FROM ({HISTORY_ROWS_SQL})
"""

FLIGHTS_ENRICHED_SQL = f"""
SELECT FL_DATE, h.carrier_code, carrier_name,
       origin_code, o.airport_name, o.city, o.region_code, dest_code, d.airport_name, d.city, d.region_code,
       DEP_DELAY, ARR_DELAY, CANCELLED
FROM ({_CODED_SQL}) h
LEFT JOIN carriers c ON c.carrier_code = h.carrier_code
LEFT JOIN airports o ON o.airport_code = origin_code
LEFT JOIN airports d ON d.airport_code = dest_code
"""

ROUTE_SERVICE_PERIODS_SQL = f"""
WITH m AS (
  SELECT DISTINCT carrier_code, origin_code, dest_code, CAST(date_trunc('month', FL_DATE) AS DATE) AS mon,
         count(*) OVER (PARTITION BY carrier_code, origin_code, dest_code, date_trunc('month', FL_DATE)) AS n
  FROM ({_CODED_SQL})
  WHERE FL_DATE IS NOT NULL AND carrier_code IS NOT NULL AND origin_code IS NOT NULL AND dest_code IS NOT NULL),
s AS (
  SELECT *, CASE WHEN lag(mon) OVER w = mon - INTERVAL 1 MONTH THEN 0 ELSE 1 END AS starts
  FROM m WINDOW w AS (PARTITION BY carrier_code, origin_code, dest_code ORDER BY mon)),
p AS (SELECT *, sum(starts) OVER (PARTITION BY carrier_code, origin_code, dest_code ORDER BY mon) AS period FROM s)
SELECT carrier_code, origin_code, dest_code, min(mon), max(mon), count(*), sum(n)
FROM p GROUP BY carrier_code, origin_code, dest_code, period
"""

CARRIER_DELAY_VS_PEERS_SQL = f"""
WITH g AS (
  SELECT carrier_code, origin_code, FL_DATE, count(*) AS n, sum(DEP_DELAY) AS s FROM ({_CODED_SQL})
  WHERE FL_DATE IS NOT NULL AND carrier_code IS NOT NULL AND origin_code IS NOT NULL AND isfinite(DEP_DELAY)
  GROUP BY ALL),
p AS (
  SELECT g.carrier_code, g.origin_code, g.FL_DATE, sum(o.s) / sum(o.n) AS peer_mean
  FROM g JOIN g o ON o.origin_code = g.origin_code AND o.FL_DATE = g.FL_DATE AND o.carrier_code <> g.carrier_code
  GROUP BY ALL)
SELECT carrier_code, sum(n), coalesce(sum(n) FILTER (WHERE peer_mean IS NOT NULL), 0), sum(s) / sum(n),
       sum(s - n * peer_mean) / sum(n) FILTER (WHERE peer_mean IS NOT NULL)
FROM g LEFT JOIN p USING (carrier_code, origin_code, FL_DATE) GROUP BY carrier_code
"""

_NUMBERED = "row_number() OVER (PARTITION BY FL_DATE, OP_UNIQUE_CARRIER, ORIGIN, DEST, DEP_DELAY, ARR_DELAY, CANCELLED) AS copy"

HISTORY_SOURCE_DIFF_SQL = f"""
WITH a AS (SELECT *, {_NUMBERED} FROM ({HISTORY_ROWS_SQL})),
b AS (SELECT *, {_NUMBERED} FROM (
  SELECT FL_DATE, OP_UNIQUE_CARRIER, ORIGIN, DEST, DEP_DELAY, ARR_DELAY, CANCELLED FROM merged_flights)),
u AS (
  SELECT FL_DATE, 1 AS a, 0 AS b, 0 AS s FROM a
  UNION ALL SELECT FL_DATE, 0, 1, 0 FROM b
  UNION ALL SELECT FL_DATE, 0, 0, 1 FROM (SELECT * FROM a INTERSECT SELECT * FROM b))
SELECT CAST(date_trunc('month', FL_DATE) AS DATE), sum(a), sum(b), sum(s), sum(a) - sum(s), sum(b) - sum(s)
FROM u GROUP BY 1
"""
