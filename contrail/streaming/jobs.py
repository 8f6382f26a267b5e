"""Long-running streaming jobs of the speed layer.

The real-time table is written by :func:`start_ingest` with
``foreachBatch``: every micro-batch lands in its own ``batch_id``
partition, written with dynamic partition overwrite, so a batch replayed
after a crash rewrites its own partition instead of appending twice.  The
checkpoint records source offsets; checkpoint and table folder are created
together and belong together.

Readers use the catalog table that ``contrail.sinks.live_table`` puts over these batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.schema import FLIGHT_SCHEMA
from contrail.sinks.live_table import LIVE_SCHEMA, create_empty
from contrail.sinks.tables import replace_table
from contrail.streaming.decode import carrier_live_metrics, decode_messages, delay_alerts, hourly_window_delay

DEFAULT_TRIGGER = "5 seconds"


def with_trigger(writer, trigger: str | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _first_batch(spark: SparkSession, location: str, checkpoint: str) -> int:
    """Number of the first batch that a checkpoint's stream writes to a live table.

    A new stream begins after all batches of the table, so that it overwrites
    none; the number is kept beside the checkpoint for restarts.
    """
    kept = f"{checkpoint.rstrip('/')}-first-batch"
    try:
        return spark.read.schema("first_batch long").parquet(kept).first()[0]
    except AnalysisException:
        last = read_batches(spark, location).agg(F.max("batch_id")).first()[0]
    first = 0 if last is None else last + 1
    spark.createDataFrame([(first,)], "first_batch long").coalesce(1).write.parquet(kept)
    return first


def start_ingest(
    messages: DataFrame,
    location: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    query_name: str | None = None,
) -> StreamingQuery:
    """Decode streaming messages and append them to the live table at ``location``.

    ``trigger=None`` processes what is available and stops (a bounded run).
    """
    spark = messages.sparkSession
    create_empty(spark, f"{location}/batch_id=-1", FLIGHT_SCHEMA)
    first = _first_batch(spark, location, checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(first + batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(location)
        )

    writer = decode_messages(messages).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start()


def read_batches(spark: SparkSession, location: str) -> DataFrame:
    """Every committed batch of a live table folder (partition ``batch_id``)."""
    return spark.read.schema(LIVE_SCHEMA).parquet(location)


def start_live_metrics(
    messages: DataFrame,
    root: str,
    table: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Keep per-carrier live counts and mean delay in ``table``, updated after every micro-batch.

    The aggregate state (one row per carrier) lives in the checkpoint, so a
    restart resumes the running totals; each batch publishes the complete
    result with an atomic table replace, which is idempotent on replay.
    """
    metrics = carrier_live_metrics(decode_messages(messages))

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, table, root)

    writer = metrics.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def start_delay_alerts(
    messages: DataFrame,
    history_stats: DataFrame,
    location: str,
    checkpoint: str,
    margin: float = 30.0,
    min_messages: int = 5,
    lateness: str = "3 hours",
    trigger: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Append alerts for windows as they close, comparing each carrier with its history."""
    windows = hourly_window_delay(messages, lateness)

    def write_alerts(batch: DataFrame, batch_id: int) -> None:
        alerts = delay_alerts(batch, history_stats, margin, min_messages).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        alerts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(location)

    writer = windows.writeStream.outputMode("append").foreachBatch(write_alerts).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def start_quarantine(messages: DataFrame, location: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Append unusable messages (all seven fields NULL) to their own Parquet table while ingest runs."""
    from contrail.streaming.decode import unusable_messages

    writer = (
        unusable_messages(messages)
        .writeStream.format("parquet")
        .option("path", location)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start()


def run_until_done(query: StreamingQuery) -> None:
    """Wait for a bounded (available-now) query to finish, however long it takes; its errors are raised."""
    query.awaitTermination()
