"""Intermediate tables, written once to the shared folder and read from there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.session import scratch_path

# Parquet collects rows by the hundred before it looks at their size, and readers take a whole row group at once
_LARGE_ROWS = {
    "parquet.block.size": 4 << 20,
    "parquet.block.size.row.check.min": 1,
    "parquet.block.size.row.check.max": 1,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def stored(df: DataFrame, label: str, large_rows: bool = False) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return the written table.

    What follows reads the files, so a lost executor never repeats the work before them.  With
    ``large_rows``, of megabytes each, tasks hold a few of them in memory at a time, however large the files are.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.options(**_LARGE_ROWS if large_rows else {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")
