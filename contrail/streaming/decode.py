"""Message decoding and message-level reports; each works on a batch or a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.functions.parsing import epoch_micros, parse_payload, payload_fields, utc_day
from contrail.schema import FLIGHT_COLUMNS


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One flight row per message; broken messages give a row of seven NULLs.

    ``keep`` names broker columns (``partition``, ``offset``, ``timestamp``)
    to carry along in front of the flight columns.
    """
    parsed = messages.select(*keep, parse_payload(F.col("value")).alias("_payload"))
    return parsed.select(*keep, *payload_fields(F.col("_payload")))


def all_null(columns: list[str]) -> F.Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNull()
    return cond


def unusable_messages(messages: DataFrame) -> DataFrame:
    """Messages whose decoded row has all seven fields NULL, with position and raw text."""
    with_text = messages.withColumn("raw_text", F.col("value").cast("string"))
    decoded = decode_messages(with_text, keep=("partition", "offset", "timestamp", "raw_text"))
    return decoded.where(all_null(FLIGHT_COLUMNS)).select("partition", "offset", "timestamp", "raw_text")


def late_messages(messages: DataFrame) -> DataFrame:
    """Messages whose flight day is before the UTC day the broker received them."""
    ts_type = messages.schema["timestamp"].dataType
    dated = messages.withColumn("broker_day", utc_day(F.col("timestamp"), ts_type))
    decoded = decode_messages(dated, keep=("partition", "offset", "broker_day"))
    return decoded.where(F.col("FL_DATE") < F.col("broker_day")).select(
        "partition", "offset", "FL_DATE", "broker_day", F.datediff("broker_day", "FL_DATE").cast("int").alias("days_late")
    )


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payloads delivered more than once (identical bytes), with copies and first and last broker time."""
    return (
        messages.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("copies") > 1)
        .select(F.col("value").cast("string").alias("payload"), "copies", "first_timestamp", "last_timestamp")
    )


def with_redeliveries(messages: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """``(partition, offset, timestamp, value, redelivered)`` of all messages.

    In the order (timestamp, partition, offset), a message is a redelivery when
    the previous message with identical bytes is at most ``within_seconds``
    older.  To keep a hot payload from landing in one task, messages are
    grouped by payload *and* time bucket of ``within_seconds``: the previous
    copy is either earlier in the same bucket (a window lag) or the latest
    copy of the bucket just before (an aggregate joined back); copies two or
    more buckets back are always too old.
    """
    secs = epoch_micros(F.col("timestamp"), messages.schema["timestamp"].dataType) / F.lit(1_000_000.0)
    base = messages.select("partition", "offset", "timestamp", "value", secs.alias("t")).withColumn(
        "bucket", F.floor(F.col("t") / F.lit(within_seconds))
    )
    w = Window.partitionBy("value", "bucket").orderBy("t", "partition", "offset")
    with_prev = base.withColumn("prev_t", F.lag("t").over(w))
    last_in_bucket = base.groupBy("value", "bucket").agg(F.max("t").alias("bucket_last_t")).select(
        F.col("value").alias("prev_value"), (F.col("bucket") + F.lit(1)).alias("next_bucket"), "bucket_last_t"
    )
    # A missing payload counts as one payload value, like any other bytes.
    on = F.col("value").eqNullSafe(F.col("prev_value")) & (F.col("bucket") == F.col("next_bucket"))
    joined = with_prev.join(last_in_bucket, on, "left")
    prev = F.coalesce(F.col("prev_t"), F.col("bucket_last_t"))
    again = F.coalesce(F.col("t") - prev <= F.lit(float(within_seconds)), F.lit(False))
    return joined.select("partition", "offset", "timestamp", "value", again.alias("redelivered"))


def drop_redeliveries(messages: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """Messages that are no redeliveries, with their position and decoded flight."""
    return decode_messages(with_redeliveries(messages, within_seconds).where(~F.col("redelivered")), keep=("partition", "offset"))


def hourly_window_delay(messages: DataFrame, lateness: str = "3 hours") -> DataFrame:
    """Per UTC hour of broker time and carrier: messages and mean departure delay.

    Broker time is taken as a UTC instant whichever timestamp type the
    source uses.  On a stream the watermark lets a window close
    ``lateness`` after the newest broker time seen, and append mode emits
    it once; on a batch the watermark has no effect.
    """
    instant = F.timestamp_micros(epoch_micros(F.col("timestamp"), messages.schema["timestamp"].dataType))
    decoded = decode_messages(messages.withColumn("event_time", instant), keep=("event_time",))
    return (
        decoded.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "OP_UNIQUE_CARRIER")
        .agg(F.count(F.lit(1)).alias("n_messages"), F.avg("DEP_DELAY").alias("avg_dep_delay"))
        .select(F.col("w.start").alias("window_start"), "OP_UNIQUE_CARRIER", "n_messages", "avg_dep_delay")
    )


def delay_alerts(windows: DataFrame, history_stats: DataFrame, margin: float = 30.0, min_messages: int = 5) -> DataFrame:
    """Hourly windows in which a carrier departs more than ``margin`` minutes later than its history.

    ``history_stats`` has one row per carrier (the carrier gold table), so
    the join's build side is carrier-sized.
    """
    hist = history_stats.where(F.col("OP_UNIQUE_CARRIER").isNotNull()).select(
        "OP_UNIQUE_CARRIER", F.col("avg_dep_delay").alias("hist_avg_dep_delay")
    )
    joined = windows.where(F.col("n_messages") >= F.lit(min_messages)).join(hist, "OP_UNIQUE_CARRIER")
    return joined.where(F.col("avg_dep_delay") > F.col("hist_avg_dep_delay") + F.lit(margin)).select(
        "window_start",
        "OP_UNIQUE_CARRIER",
        "n_messages",
        "avg_dep_delay",
        "hist_avg_dep_delay",
        (F.col("avg_dep_delay") - F.col("hist_avg_dep_delay")).alias("excess"),
    )


def live_vs_history(history_stats: DataFrame, live_metrics: DataFrame) -> DataFrame:
    """Historical and live mean departure delay per carrier side by side (full outer, NULL-safe)."""
    h = history_stats.select(
        F.col("OP_UNIQUE_CARRIER").alias("h_carrier"),
        F.col("total_flights").alias("hist_flights"),
        F.col("avg_dep_delay").alias("hist_avg_dep_delay"),
    )
    lv = live_metrics.select(
        F.col("OP_UNIQUE_CARRIER").alias("l_carrier"),
        F.col("total_flights").alias("live_flights"),
        F.col("avg_dep_delay").alias("live_avg_dep_delay"),
    )
    joined = h.join(lv, F.col("h_carrier").eqNullSafe(F.col("l_carrier")), "full_outer")
    return joined.select(
        F.when(F.col("h_carrier").isNotNull() | F.col("hist_flights").isNotNull(), F.col("h_carrier"))
        .otherwise(F.col("l_carrier"))
        .alias("OP_UNIQUE_CARRIER"),
        "hist_flights",
        "hist_avg_dep_delay",
        "live_flights",
        "live_avg_dep_delay",
        (F.col("live_avg_dep_delay") - F.col("hist_avg_dep_delay")).alias("delta"),
    )


def carrier_live_metrics(flights: DataFrame) -> DataFrame:
    """Per carrier: live flights and mean departure delay (batch or streaming aggregate)."""
    return flights.groupBy("OP_UNIQUE_CARRIER").agg(
        F.count(F.lit(1)).alias("total_flights"), F.avg("DEP_DELAY").alias("avg_dep_delay")
    )


def to_messages(flights: DataFrame) -> DataFrame:
    """One JSON message per flight row: the seven fields, ISO day, JSON null for NULL."""
    payload = F.to_json(
        F.struct(
            F.date_format("FL_DATE", "yyyy-MM-dd").alias("FL_DATE"),
            *[F.col(c) for c in FLIGHT_COLUMNS[1:]],
        ),
        {"ignoreNullFields": "false"},
    )
    return flights.select(payload.alias("value"))
