"""Jobs and reports of the speed layer over a folder of input tables.

The live topic is given as a table of broker messages.  Streaming jobs
replay it as a file stream (every message once, from the earliest offset)
into a fresh warehouse folder under the session's checkpoint folder and
return what they wrote.  Reports over the real-time table use the same
decoding on the messages as a batch, which yields exactly the rows the
ingest appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import rankings, stats
from contrail.operators.stats import AIRLINE_STATS_SQL
from contrail.plans.inputs import history, merged_archive, messages, table_path
from contrail.session import scratch_path, unique_name
from contrail.sinks.live_table import create_live_table
from contrail.sinks.tables import read_snapshot
from contrail.sources.messages import read_message_table
from contrail.streaming import decode as live
from contrail.streaming import hourly, jobs, risk


def live_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The real-time rows: every message decoded, broken ones as all-NULL rows."""
    return live.decode_messages(messages(spark, tables))


def live_stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the topic through the streaming ingest; returns the real-time table."""
    root = scratch_path(spark, "live")
    table = create_live_table(spark, unique_name("realtime_flights"), root)
    stream = read_message_table(spark, table_path(tables, "feed_messages"))
    jobs.run_until_done(jobs.start_ingest(stream, table.batches, f"{root}/checkpoints/{table.name}", trigger=None))
    return spark.table(table.name)


def live_metrics_running(spark: SparkSession, tables: str) -> DataFrame:
    """Running per-carrier live metrics maintained by a streaming aggregate; returns the metrics table."""
    root = scratch_path(spark, "live")
    name = unique_name("live_metrics")
    stream = read_message_table(spark, table_path(tables, "feed_messages"))
    jobs.run_until_done(jobs.start_live_metrics(stream, root, name, f"{root}/checkpoints/{name}", trigger=None))
    return read_snapshot(spark, name)


def live_flight_count(spark: SparkSession, tables: str) -> DataFrame:
    return stats.flight_count(live_rows(spark, tables))


def live_delay_by_carrier(spark: SparkSession, tables: str) -> DataFrame:
    return stats.live_delay_by_carrier(live_rows(spark, tables))


def recent_live_flights(spark: SparkSession, tables: str) -> DataFrame:
    return rankings.recent_flights(live_rows(spark, tables), k=10)


def live_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    return stats.live_daily_summary(live_rows(spark, tables))


def live_route_stats(spark: SparkSession, tables: str) -> DataFrame:
    return stats.route_stats(live_rows(spark, tables))


def feed_publish(spark: SparkSession, tables: str) -> DataFrame:
    """The messages publishing the merged archive would send, one JSON value per row."""
    return live.to_messages(merged_archive(spark, tables))


def live_message_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    return live.unusable_messages(messages(spark, tables))


def live_late_messages(spark: SparkSession, tables: str) -> DataFrame:
    return live.late_messages(messages(spark, tables))


def live_duplicate_messages(spark: SparkSession, tables: str) -> DataFrame:
    return live.duplicate_payloads(messages(spark, tables))


def _replayed_by_hour(spark: SparkSession, tables: str, result: hourly.HourlyResult) -> str:
    """Replay the topic through an hourly job, up to its last hour; returns the job's folder."""
    root = scratch_path(spark, "live")
    stream = read_message_table(spark, table_path(tables, "feed_messages"))
    jobs.run_until_done(hourly.start_hourly(stream, f"{root}/hours", f"{root}/checkpoint", result, trigger=None))
    hourly.publish_open_hours(spark, f"{root}/hours", result)
    return f"{root}/hours"


def live_stream_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """The topic's messages without redeliveries, as the stream writes them to their own table."""
    return hourly.kept_messages(spark, _replayed_by_hour(spark, tables, hourly.WITHOUT_REDELIVERIES))


def live_hourly_window_delay(spark: SparkSession, tables: str) -> DataFrame:
    """Messages and mean delay of each carrier and hour, as the stream publishes them."""
    return hourly.window_delays(spark, _replayed_by_hour(spark, tables, hourly.WINDOW_DELAYS))


def live_delay_risk(spark: SparkSession, tables: str) -> DataFrame:
    """The chance of each live flight to arrive late, as the stream scores it with a model learned from history."""
    root = scratch_path(spark, "live")
    risk.train_risk(history(spark, tables), f"{root}/risk")
    stream = read_message_table(spark, table_path(tables, "feed_messages"))
    jobs.run_until_done(risk.start_scoring(stream, f"{root}/risk", f"{root}/scores", f"{root}/checkpoint", trigger=None))
    return spark.read.schema(risk.SCORE_SCHEMA).parquet(f"{root}/scores")


def live_vs_history_carrier(spark: SparkSession, tables: str) -> DataFrame:
    hist = stats.airline_stats(history(spark, tables))
    return live.live_vs_history(hist, live.carrier_live_metrics(live_rows(spark, tables)))


def live_delay_alert(spark: SparkSession, tables: str) -> DataFrame:
    hist = stats.airline_stats(history(spark, tables))
    return live.delay_alerts(live.hourly_window_delay(messages(spark, tables)), hist)


# DuckDB statement decoding the messages the way the live ingest does, with their positions.
LIVE_MESSAGES_SQL = r"""
SELECT partition, "offset", timestamp, raw_text, prev_ts,
  CASE WHEN json_type(j, '$.FL_DATE') = 'VARCHAR'
        AND regexp_matches(j ->> '$.FL_DATE', '^\d{4}-\d{1,2}-\d{1,2}([T ].*)?$')
       THEN try_cast(regexp_extract(j ->> '$.FL_DATE', '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END AS FL_DATE,
  CASE WHEN json_type(j, '$.OP_UNIQUE_CARRIER') NOT IN ('NULL') THEN j ->> '$.OP_UNIQUE_CARRIER' END AS OP_UNIQUE_CARRIER,
  CASE WHEN json_type(j, '$.ORIGIN') NOT IN ('NULL') THEN j ->> '$.ORIGIN' END AS ORIGIN,
  CASE WHEN json_type(j, '$.DEST') NOT IN ('NULL') THEN j ->> '$.DEST' END AS DEST,
  CASE WHEN json_type(j, '$.DEP_DELAY') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.DEP_DELAY' AS DOUBLE) END AS DEP_DELAY,
  CASE WHEN json_type(j, '$.ARR_DELAY') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.ARR_DELAY' AS DOUBLE) END AS ARR_DELAY,
  CASE WHEN json_type(j, '$.CANCELLED') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.CANCELLED' AS DOUBLE) END AS CANCELLED
FROM (
  SELECT partition, "offset", timestamp, decode(value) AS raw_text,
         lag(timestamp) OVER (PARTITION BY value ORDER BY timestamp, partition, "offset") AS prev_ts,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value)::JSON END AS j
  FROM feed_messages)
"""

LIVE_ROWS_SQL = f"SELECT FL_DATE, OP_UNIQUE_CARRIER, ORIGIN, DEST, DEP_DELAY, ARR_DELAY, CANCELLED FROM ({LIVE_MESSAGES_SQL})"


def _live_sql(body: str) -> str:
    return f"WITH l AS ({LIVE_ROWS_SQL})\n{body}"


LIVE_STREAM_INGEST_SQL = LIVE_ROWS_SQL

LIVE_FLIGHT_COUNT_SQL = "SELECT count(*) AS total_flights FROM feed_messages"

LIVE_DELAY_BY_CARRIER_SQL = _live_sql("SELECT OP_UNIQUE_CARRIER, avg(DEP_DELAY) AS avg_dep_delay FROM l GROUP BY 1")

LIVE_METRICS_RUNNING_SQL = _live_sql(
    "SELECT OP_UNIQUE_CARRIER, count(*) AS total_flights, avg(DEP_DELAY) AS avg_dep_delay FROM l GROUP BY 1"
)

RECENT_LIVE_FLIGHTS_SQL = _live_sql(
    """SELECT CAST(row_number() OVER (ORDER BY FL_DATE DESC NULLS LAST, FL_DATE ASC NULLS LAST,
          OP_UNIQUE_CARRIER ASC NULLS LAST, ORIGIN ASC NULLS LAST, DEST ASC NULLS LAST, DEP_DELAY ASC NULLS LAST,
          CANCELLED ASC NULLS LAST) AS INTEGER) AS rank,
       FL_DATE, OP_UNIQUE_CARRIER, ORIGIN, DEST, DEP_DELAY, CANCELLED
FROM l ORDER BY rank LIMIT 10"""
)

LIVE_DAILY_SUMMARY_SQL = _live_sql(
    """SELECT FL_DATE, count(*) AS total_flights, avg(DEP_DELAY) AS avg_dep_delay, avg(ARR_DELAY) AS avg_arr_delay,
       avg(CANCELLED) * 100 AS cancel_pct FROM l GROUP BY 1"""
)

LIVE_ROUTE_STATS_SQL = _live_sql(
    """SELECT ORIGIN, DEST, count(*) AS total_flights, avg(DEP_DELAY) AS avg_dep_delay, avg(ARR_DELAY) AS avg_arr_delay,
       avg(CANCELLED) * 100 AS cancel_pct FROM l GROUP BY 1, 2 HAVING count(*) > 50"""
)

LIVE_DUPLICATE_MESSAGES_SQL = """
SELECT decode(value) AS payload, count(*) AS copies, min(timestamp) AS first_timestamp,
       max(timestamp) AS last_timestamp
FROM feed_messages GROUP BY value HAVING count(*) > 1
"""

LIVE_MESSAGE_QUARANTINE_SQL = f"""
SELECT partition, "offset", timestamp, raw_text FROM ({LIVE_MESSAGES_SQL})
WHERE FL_DATE IS NULL AND OP_UNIQUE_CARRIER IS NULL AND ORIGIN IS NULL AND DEST IS NULL
  AND DEP_DELAY IS NULL AND ARR_DELAY IS NULL AND CANCELLED IS NULL
"""

LIVE_LATE_MESSAGES_SQL = f"""
SELECT partition, "offset", FL_DATE, CAST(timestamp AS DATE) AS broker_day,
       CAST(CAST(timestamp AS DATE) - FL_DATE AS INTEGER) AS days_late
FROM ({LIVE_MESSAGES_SQL}) WHERE FL_DATE < CAST(timestamp AS DATE)
"""

LIVE_HOURLY_WINDOW_DELAY_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, timestamp) AS window_start, OP_UNIQUE_CARRIER, count(*) AS n_messages,
       avg(DEP_DELAY) AS avg_dep_delay
FROM ({LIVE_MESSAGES_SQL}) GROUP BY 1, 2
"""

LIVE_STREAM_DEDUP_SQL = f"""
SELECT partition, "offset", FL_DATE, OP_UNIQUE_CARRIER, ORIGIN, DEST, DEP_DELAY, ARR_DELAY, CANCELLED
FROM ({LIVE_MESSAGES_SQL})
WHERE prev_ts IS NULL OR epoch_us(timestamp) - epoch_us(prev_ts) > 3600000000
"""

LIVE_VS_HISTORY_CARRIER_SQL = f"""
WITH hs AS ({AIRLINE_STATS_SQL}),
lv AS (SELECT OP_UNIQUE_CARRIER, count(*) AS n, avg(DEP_DELAY) AS a FROM ({LIVE_ROWS_SQL}) GROUP BY 1)
SELECT CASE WHEN hs.total_flights IS NOT NULL THEN hs.OP_UNIQUE_CARRIER ELSE lv.OP_UNIQUE_CARRIER END AS OP_UNIQUE_CARRIER,
       hs.total_flights AS hist_flights, hs.avg_dep_delay AS hist_avg_dep_delay,
       lv.n AS live_flights, lv.a AS live_avg_dep_delay, lv.a - hs.avg_dep_delay AS delta
FROM hs FULL OUTER JOIN lv ON hs.OP_UNIQUE_CARRIER IS NOT DISTINCT FROM lv.OP_UNIQUE_CARRIER
"""

LIVE_DELAY_ALERT_SQL = f"""
WITH hs AS ({AIRLINE_STATS_SQL}), w AS ({LIVE_HOURLY_WINDOW_DELAY_SQL})
SELECT w.window_start, w.OP_UNIQUE_CARRIER, w.n_messages, w.avg_dep_delay, hs.avg_dep_delay AS hist_avg_dep_delay,
       w.avg_dep_delay - hs.avg_dep_delay AS excess
FROM w JOIN hs ON w.OP_UNIQUE_CARRIER = hs.OP_UNIQUE_CARRIER
WHERE w.n_messages >= 5 AND w.avg_dep_delay > hs.avg_dep_delay + 30
"""
