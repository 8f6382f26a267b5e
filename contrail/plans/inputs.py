"""Where jobs find their input tables: one Parquet file or folder per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.sources.archive import csv_lines, history_rows


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def archive_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Data lines of the CSV inputs in the archive row table."""
    return csv_lines(read_input(spark, tables, "archive_rows"))


def history(spark: SparkSession, tables: str) -> DataFrame:
    """The history rows: every CSV data line of the archive, typed."""
    return history_rows(archive_lines(spark, tables))


def merged_archive(spark: SparkSession, tables: str) -> DataFrame:
    return read_input(spark, tables, "merged_flights")


def messages(spark: SparkSession, tables: str) -> DataFrame:
    """The live topic's messages, as a batch."""
    return read_input(spark, tables, "feed_messages")
