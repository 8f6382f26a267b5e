"""The live ingest as a program of its own.

``python -m contrail.streaming.ingest TOPIC WAREHOUSE CHECKPOINT --servers HOST:PORT`` subscribes to the topic,
creates the real-time table if it is absent, and appends a micro-batch every few seconds until it is stopped.
Started again with the same checkpoint, it goes on where it stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from contrail.schema import REALTIME_TABLE
from contrail.sinks.live_table import create_live_table
from contrail.sources.messages import read_message_files, read_topic
from contrail.streaming.jobs import DEFAULT_TRIGGER, start_ingest


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("topic", help="name of the topic or, without --servers, a folder of Parquet files exported from it")
    parser.add_argument("warehouse", help="folder of the tables")
    parser.add_argument("checkpoint")
    parser.add_argument("--table", default=REALTIME_TABLE)
    parser.add_argument("--servers", help="bootstrap servers of the broker")
    parser.add_argument("--starting-offsets", default="latest", help="where a new checkpoint begins: latest, earliest, or offsets as JSON")
    parser.add_argument("--trigger", default=DEFAULT_TRIGGER)
    parser.add_argument("--available-now", action="store_true", help="ingest what is there and stop")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ingest-{args.table}").getOrCreate()
    table = create_live_table(spark, args.table, args.warehouse)
    messages = read_topic(spark, args.servers, args.topic, args.starting_offsets) if args.servers else read_message_files(spark, args.topic)
    start_ingest(messages, table.batches, args.checkpoint, None if args.available_now else args.trigger).awaitTermination()


if __name__ == "__main__":
    main()
