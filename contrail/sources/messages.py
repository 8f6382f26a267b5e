"""The live message topic, as a batch or as a stream.

A broker source (Kafka) hands Spark ``key, value, topic, partition,
offset, timestamp, timestampType``.  The same columns can also come from a
folder of Parquet files exported from the topic, which is how the topic is
replayed without a broker; every operator downstream only sees the columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.schema import LIVE_TOPIC


def read_message_files(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream messages from Parquet files (broker columns) landing in ``folder``.

    The file source reads files already present, then new ones as they land
    (like ``startingOffsets=earliest``); progress is kept in the query's
    checkpoint.
    """
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_message_table(spark: SparkSession, path: str) -> DataFrame:
    """Stream the messages of one table, which is a Parquet file or a folder of them."""
    schema = spark.read.parquet(path).schema
    folder, _, name = path.rstrip("/").rpartition("/")
    # a stream takes a single file only by a pattern
    return spark.readStream.schema(schema).parquet(f"{folder}/{{{name}}}")


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = LIVE_TOPIC,
    starting_offsets: str = "latest",
) -> DataFrame:
    """Stream a Kafka topic (needs the Spark Kafka connector on the classpath)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
