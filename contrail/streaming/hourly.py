"""Streaming jobs whose results belong to hours of broker time, and are corrected when messages come late.

Each micro-batch is first stored as a step of its own.  An hour's result is published once the
newest message is some hours past its end, and again whenever a message for it arrives,
however late; readers get the last one.  Results are always derived from what is
stored, and a repeated micro-batch replaces what it wrote before, so neither the order
of arrival nor a restart changes them.  The streaming engine keeps no state but its offsets.

A result folder belongs to the checkpoint it was begun with.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.parsing import epoch_micros
from contrail.schema import FLIGHT_COLUMNS
from contrail.streaming.decode import decode_messages, with_redeliveries

LATENESS_HOURS = 3
TRIGGER = "5 minutes"
_HOUR = 3600
STEP_SCHEMA = "newest long, published int, hours array<int>, due array<int>, step int"


class HourlyResult(NamedTuple):
    """What a job stores of a micro-batch, and what it makes of the stored hours.

    ``store`` maps messages with an ``hour`` to the rows to keep, ``settle`` rows of some hours to their
    results; both keep the column ``hour``.  A result may depend on up to ``reach`` hours before its own.
    """

    store: Callable[[DataFrame], DataFrame]
    settle: Callable[[DataFrame], DataFrame]
    reach: int = 0


def _known_steps(spark: SparkSession, folder: str, before: int) -> list:
    """What the steps before this one noted: the hours they hold, and how far they had come."""
    try:
        found = spark.read.schema(STEP_SCHEMA).parquet(f"{folder}/steps").where(F.col("step") < before)
    except AnalysisException:  # nothing was written yet
        return []
    return found.orderBy("step").collect()


def _publish(spark: SparkSession, folder: str, result: HourlyResult, step: int, newest: int, waiting: int, hours: list[int]) -> None:
    """Publish all hours that are old enough, and are new or changed by ``hours``; then note the step."""
    steps = _known_steps(spark, folder, step)
    before = steps[-1].published if steps else -1
    newest = max([newest, *(s.newest for s in steps[-1:])])
    published = max(before, newest // _HOUR - waiting)
    held = {h for s in steps for h in s.hours} | set(hours)
    changed = {h + i for h in hours for i in range(result.reach + 1)}
    due = sorted(h for h in held if before < h <= published or h in changed and h <= before)
    needed = {h - i for h in due for i in range(result.reach + 1)}
    sources = [s.step for s in steps if needed.intersection(s.hours)] + [step]
    rows = spark.read.parquet(f"{folder}/stored").where(F.col("step").isin(sources) & F.col("hour").isin(sorted(needed))).drop("step")
    result.settle(rows).where(F.col("hour").isin(due)).write.mode("overwrite").parquet(f"{folder}/results/step={step}")
    noted = spark.createDataFrame([(newest, published, hours, due)], STEP_SCHEMA.rpartition(",")[0])
    noted.coalesce(1).write.mode("overwrite").parquet(f"{folder}/steps/step={step}")


def start_hourly(
    messages: DataFrame, folder: str, checkpoint: str, result: HourlyResult, lateness_hours: int = LATENESS_HOURS, trigger: str | None = TRIGGER
) -> StreamingQuery:
    """Keep the results of ``messages`` below ``folder``; ``trigger=None`` processes what is available and stops."""
    spark = messages.sparkSession
    second = F.floor(epoch_micros(F.col("timestamp"), messages.schema["timestamp"].dataType) / 1_000_000)

    def take(batch: DataFrame, batch_id: int) -> None:
        step, seen = 2 * batch_id, Observation()
        by_hour = batch.withColumn("hour", F.floor(second / _HOUR).cast("int"))
        by_hour = by_hour.observe(seen, F.max(second).alias("newest"), F.collect_set("hour").alias("hours"))
        result.store(by_hour).write.mode("overwrite").parquet(f"{folder}/stored/step={step}")
        _publish(spark, folder, result, step, seen.get["newest"], lateness_hours + 1, sorted(seen.get["hours"]))

    writer = messages.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()


def publish_open_hours(spark: SparkSession, folder: str, result: HourlyResult) -> None:
    """Publish the hours that still wait for late messages, as when a bounded replay has ended.

    The stream must have stopped.  Messages that it receives later correct these hours as well.
    """
    last = _known_steps(spark, folder, 1 << 62)[-1]
    # steps of micro-batches have even numbers, so there is room for one more after each
    _publish(spark, folder, result, last.step | 1, last.newest, 0, [])


def published(spark: SparkSession, folder: str) -> DataFrame:
    """The last published result of every hour."""
    steps = spark.read.schema(STEP_SCHEMA).parquet(f"{folder}/steps")
    last = steps.select(F.explode("due").alias("hour"), "step").groupBy("hour").agg(F.max("step").alias("step"))
    return spark.read.parquet(f"{folder}/results").join(F.broadcast(last), ["hour", "step"]).drop("step")


def _sums(messages: DataFrame) -> DataFrame:
    flights = decode_messages(messages, keep=("hour",))
    return flights.groupBy("hour", "OP_UNIQUE_CARRIER").agg(
        F.count("*").alias("n_messages"), F.count("DEP_DELAY").alias("n_delays"), F.sum("DEP_DELAY").alias("delays")
    )


def _means(sums: DataFrame) -> DataFrame:
    n, delays = F.sum("n_delays"), F.sum("delays")
    return sums.groupBy("hour", "OP_UNIQUE_CARRIER").agg(F.sum("n_messages").alias("n_messages"), F.when(n > 0, delays / n).alias("avg_dep_delay"))


WINDOW_DELAYS = HourlyResult(_sums, _means)


def window_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Published messages and mean departure delay of each carrier by hour."""
    start = F.timestamp_seconds(F.col("hour").cast("long") * _HOUR).alias("window_start")
    return published(spark, folder).select(start, "OP_UNIQUE_CARRIER", "n_messages", "avg_dep_delay")


_STORED = ["partition", "offset", "timestamp", "value"]


def _first_copies(messages: DataFrame) -> DataFrame:
    found = with_redeliveries(messages.select(*_STORED), _HOUR).where(~F.col("redelivered"))
    hour = F.floor(epoch_micros(F.col("timestamp"), messages.schema["timestamp"].dataType) / 1_000_000 / _HOUR).cast("int")
    return decode_messages(found.withColumn("hour", hour), keep=("hour", "partition", "offset"))


WITHOUT_REDELIVERIES = HourlyResult(lambda messages: messages.select("hour", *_STORED), _first_copies, reach=1)


def kept_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Published messages without those that repeat one of the hour before them, decoded, with their position."""
    return published(spark, folder).select("partition", "offset", *FLIGHT_COLUMNS)
