"""Sending the flights of a table to the live topic, day by day, so that the speed layer runs on real records.

``python -m contrail.plans.replay TABLE TOPIC --servers HOST:PORT`` sends every row once, as one message without a key, in
the order of flight days; rows without a day come last.  Without ``--servers`` the topic is a folder, which the live
ingest reads in the same way.
"""

from __future__ import annotations

import argparse
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.schema import LIVE_TOPIC
from contrail.session import scratch_path
from contrail.sinks.tables import write_by
from contrail.streaming.decode import to_messages


def _by_year(flights: DataFrame) -> Iterator[DataFrame]:
    """The flights of one year after the other, each sorted by day; then those without a day.

    They are computed once and kept by year, so that each year reads only its own.
    """
    spark = flights.sparkSession
    dated, folder = flights.withColumn("_year", F.year("FL_DATE")), scratch_path(spark, "replayed")
    write_by(dated, folder, "_year")
    kept = spark.read.schema(dated.schema).parquet(folder)
    for r in kept.select("_year").distinct().orderBy(F.col("_year").asc_nulls_last()).collect():
        rows = kept.where(F.col("_year").eqNullSafe(F.lit(r[0]))).drop("_year")
        yield rows if r[0] is None else rows.orderBy("FL_DATE")


def replay(flights: DataFrame, topic: str = LIVE_TOPIC, servers: str | None = None) -> Iterator[int]:
    """Send flights to a topic; yields the number of years sent so far after each.

    Within a year, tasks send their ranges of days side by side.  A year whose sending fails may
    have been sent in part, as a broker knows no whole jobs; a folder gets all of it or nothing.
    """
    for sent, rows in enumerate(_by_year(flights), 1):
        messages = to_messages(rows).select(F.col("value").cast("binary").alias("value"))
        if servers:
            messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
        else:
            messages.write.mode("append").parquet(topic)
        yield sent


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Send the flights of a table to the live topic")
    parser.add_argument("table", help="catalog table, or a folder of Parquet files")
    parser.add_argument("topic", help="name of the topic or, without --servers, a folder")
    parser.add_argument("--servers", help="bootstrap servers of the broker")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("replay").getOrCreate()
    flights = spark.read.parquet(args.table) if "/" in args.table else spark.table(args.table)
    for sent in replay(flights, args.topic, args.servers):
        print(f"sent {sent} years")


if __name__ == "__main__":
    main()
