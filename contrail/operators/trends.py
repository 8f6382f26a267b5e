"""Calendar trends per carrier: rolling means, month-over-month change, anomalies, linear trends.

Each report first reduces flights to one row per carrier and day (or month)
with a partially aggregated shuffle; windows then run over those
daily or monthly rows, whose number is bounded by the calendar, not by the
flight volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.stats import carrier_monthly_delay, finite, history_sql


def _daily(flights: DataFrame) -> DataFrame:
    return (
        flights.where(F.col("FL_DATE").isNotNull() & F.col("OP_UNIQUE_CARRIER").isNotNull())
        .groupBy("OP_UNIQUE_CARRIER", F.col("FL_DATE").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("DEP_DELAY").alias("s"),
            F.count("DEP_DELAY").alias("m"),
        )
    )


def rolling_delay(flights: DataFrame, days: int = 7) -> DataFrame:
    """Per carrier and flight day: flights and mean departure delay over the last ``days`` calendar days."""
    daily = _daily(flights).withColumn("dn", F.unix_date("day"))
    w = Window.partitionBy("OP_UNIQUE_CARRIER").orderBy("dn").rangeBetween(-(days - 1), 0)
    return daily.select(
        "OP_UNIQUE_CARRIER",
        "day",
        F.sum("n").over(w).cast("bigint").alias("n_flights_7d"),
        F.try_divide(F.sum("s").over(w), F.sum("m").over(w)).alias("avg_dep_delay_7d"),
    )


def monthly_volume_change(flights: DataFrame) -> DataFrame:
    """Per carrier and month: flights, the previous calendar month's flights and the change in percent."""
    monthly = (
        flights.where(F.col("FL_DATE").isNotNull() & F.col("OP_UNIQUE_CARRIER").isNotNull())
        .groupBy("OP_UNIQUE_CARRIER", F.trunc("FL_DATE", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("n_flights"))
    )
    w = Window.partitionBy("OP_UNIQUE_CARRIER").orderBy("month_start")
    before = monthly.select("*", F.lag("month_start").over(w).alias("prev_month"), F.lag("n_flights").over(w).alias("prev_n"))
    adjacent = F.add_months("prev_month", 1) == F.col("month_start")
    prev_flights = F.when(adjacent, F.col("prev_n")).otherwise(F.lit(0)).cast("bigint")
    return before.select(
        "OP_UNIQUE_CARRIER",
        "month_start",
        "n_flights",
        prev_flights.alias("prev_flights"),
        F.when(prev_flights > 0, F.lit(100.0) * (F.col("n_flights") - prev_flights) / prev_flights).alias("change_pct"),
    )


def anomaly_days(flights: DataFrame, z: float = 3.0, min_flights: int = 5) -> DataFrame:
    """Carrier days whose mean departure delay exceeds the carrier's daily mean by ``z`` deviations.

    ``mu`` and ``sigma`` are the mean and population deviation of the
    carrier's daily means over all of its days.
    """
    daily = (
        flights.where(F.col("FL_DATE").isNotNull() & F.col("OP_UNIQUE_CARRIER").isNotNull() & finite("DEP_DELAY"))
        .groupBy("OP_UNIQUE_CARRIER", F.col("FL_DATE").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_flights"), F.avg("DEP_DELAY").alias("daily_mean"))
    )
    all_days = Window.partitionBy("OP_UNIQUE_CARRIER")
    compared = daily.select(
        "*", F.avg("daily_mean").over(all_days).alias("mu"), F.stddev_pop("daily_mean").over(all_days).alias("sigma")
    )
    return compared.where(
        (F.col("n_flights") >= F.lit(min_flights)) & (F.col("daily_mean") > F.col("mu") + F.lit(z) * F.col("sigma"))
    ).select(
        "OP_UNIQUE_CARRIER",
        "day",
        "n_flights",
        "daily_mean",
        F.try_divide(F.col("daily_mean") - F.col("mu"), F.col("sigma")).alias("z_score"),
    )


def least_squares(x: str, y: str) -> list:
    """Aggregates of an ordinary least-squares line ``y = intercept + slope * x``."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    ]


def delay_trend(flights: DataFrame, min_months: int = 3) -> DataFrame:
    """Per carrier: slope (minutes per month) and intercept of monthly mean departure delay."""
    monthly = carrier_monthly_delay(flights).where(
        F.col("OP_UNIQUE_CARRIER").isNotNull() & F.col("avg_dep_delay").isNotNull()
    )
    indexed = monthly.withColumn(
        "month_index", (F.lit(12) * F.year("month_start") + F.month("month_start") - F.lit(1)).cast("double")
    )
    fit = indexed.groupBy("OP_UNIQUE_CARRIER").agg(*least_squares("month_index", "avg_dep_delay"))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    return fit.where(F.col("n") >= F.lit(min_months)).select(
        "OP_UNIQUE_CARRIER",
        F.col("n").alias("n_months"),
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
    )


def delay_regression(flights: DataFrame, more_than: int = 50) -> DataFrame:
    """Per busy route: least-squares fit of arrival delay on departure delay, with r squared."""
    pairs = flights.where(finite("DEP_DELAY") & finite("ARR_DELAY"))
    fit = pairs.groupBy("ORIGIN", "DEST").agg(*least_squares("DEP_DELAY", "ARR_DELAY"))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    r2 = F.when((F.col("vx") > 0) & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return fit.where(F.col("n") > F.lit(more_than)).select(
        "ORIGIN",
        "DEST",
        F.col("n").alias("n_pairs"),
        slope.alias("slope"),
        F.when(F.col("vx") > 0, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(F.col("vx") > 0, r2).alias("r2"),
    )


CARRIER_ROLLING_7DAY_DELAY_SQL = history_sql(
    """, d AS (SELECT OP_UNIQUE_CARRIER, FL_DATE AS day, count(*) AS n, sum(DEP_DELAY) AS s, count(DEP_DELAY) AS m
           FROM h WHERE FL_DATE IS NOT NULL AND OP_UNIQUE_CARRIER IS NOT NULL GROUP BY 1, 2)
SELECT a.OP_UNIQUE_CARRIER, a.day, CAST(sum(b.n) AS BIGINT) AS n_flights_7d, sum(b.s) / sum(b.m) AS avg_dep_delay_7d
FROM d a JOIN d b ON a.OP_UNIQUE_CARRIER = b.OP_UNIQUE_CARRIER AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY 1, 2"""
)

CARRIER_MONTHLY_VOLUME_CHANGE_SQL = history_sql(
    """, m AS (SELECT OP_UNIQUE_CARRIER, CAST(date_trunc('month', FL_DATE) AS DATE) AS month_start, count(*) AS n_flights
           FROM h WHERE FL_DATE IS NOT NULL AND OP_UNIQUE_CARRIER IS NOT NULL GROUP BY 1, 2)
SELECT a.OP_UNIQUE_CARRIER, a.month_start, a.n_flights, coalesce(b.n_flights, 0) AS prev_flights,
       CASE WHEN coalesce(b.n_flights, 0) > 0 THEN 100.0 * (a.n_flights - b.n_flights) / b.n_flights END AS change_pct
FROM m a LEFT JOIN m b ON a.OP_UNIQUE_CARRIER = b.OP_UNIQUE_CARRIER
                       AND b.month_start = CAST(a.month_start - INTERVAL 1 MONTH AS DATE)"""
)

DELAY_ANOMALY_DAYS_SQL = history_sql(
    """, d AS (SELECT OP_UNIQUE_CARRIER, FL_DATE AS day, count(*) AS n_flights, avg(DEP_DELAY) AS daily_mean
           FROM h WHERE FL_DATE IS NOT NULL AND OP_UNIQUE_CARRIER IS NOT NULL AND DEP_DELAY IS NOT NULL
             AND isfinite(DEP_DELAY) GROUP BY 1, 2),
c AS (SELECT OP_UNIQUE_CARRIER, avg(daily_mean) AS mu, stddev_pop(daily_mean) AS sigma FROM d GROUP BY 1)
SELECT d.OP_UNIQUE_CARRIER, day, n_flights, daily_mean, (daily_mean - mu) / sigma AS z_score
FROM d JOIN c USING (OP_UNIQUE_CARRIER)
WHERE n_flights >= 5 AND daily_mean > mu + 3 * sigma"""
)

CARRIER_DELAY_TREND_SQL = history_sql(
    """, m AS (SELECT OP_UNIQUE_CARRIER, date_trunc('month', FL_DATE) AS ms, avg(DEP_DELAY) AS a
           FROM h WHERE FL_DATE IS NOT NULL GROUP BY 1, 2)
SELECT OP_UNIQUE_CARRIER, count(*) AS n_months,
       regr_slope(a, 12 * year(ms) + month(ms) - 1) AS slope,
       regr_intercept(a, 12 * year(ms) + month(ms) - 1) AS intercept
FROM m WHERE OP_UNIQUE_CARRIER IS NOT NULL AND a IS NOT NULL GROUP BY 1 HAVING count(*) >= 3"""
)

DELAY_REGRESSION_BY_ROUTE_SQL = history_sql(
    """SELECT ORIGIN, DEST, count(*) AS n_pairs,
       CASE WHEN var_pop(DEP_DELAY) > 0 THEN regr_slope(ARR_DELAY, DEP_DELAY) END AS slope,
       CASE WHEN var_pop(DEP_DELAY) > 0 THEN regr_intercept(ARR_DELAY, DEP_DELAY) END AS intercept,
       CASE WHEN var_pop(DEP_DELAY) > 0 AND var_pop(ARR_DELAY) > 0 THEN regr_r2(ARR_DELAY, DEP_DELAY) END AS r2
FROM h WHERE DEP_DELAY IS NOT NULL AND isfinite(DEP_DELAY) AND ARR_DELAY IS NOT NULL AND isfinite(ARR_DELAY)
GROUP BY 1, 2 HAVING count(*) > 50"""
)
