"""Numbered versions of the history table: kept after a load, readable by number, removed when they are old.

A version is a catalog view of its own over the folders that the table consisted of when the version was kept.
Those folders never change, so keeping a version copies nothing, and versions share the parts in which they do not
differ.  Flights that move in from the real-time table are the exception: a version also shows later moves, if
there were moves before it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.history import publish_history
from contrail.schema import HISTORY_TABLE
from contrail.sinks.parts import current_parts
from contrail.sinks.tables import delete_unused, quoted


def _view(table: str, version: int) -> str:
    return f"{table}_v{version}"


def kept_versions(spark: SparkSession, table: str = HISTORY_TABLE) -> list[int]:
    """Numbers of the versions that can be read, oldest first."""
    *database, name = table.split(".")
    within = f" IN {quoted('.'.join(database))}" if database else ""
    found = (re.fullmatch(rf"{re.escape(name)}_v(\d+)", r.viewName, re.I) for r in spark.sql(f"SHOW VIEWS{within} LIKE '{name}_v*'").collect())
    return sorted(int(m[1]) for m in found if m)


def keep_version(spark: SparkSession, table: str = HISTORY_TABLE) -> int:
    """Keep what the table holds now as a new version, and return its number; the first is 1."""
    parts = current_parts(spark, table)
    publish_history(spark, table, parts)  # takes over a table that another tool made
    version = max(kept_versions(spark, table), default=0) + 1
    publish_history(spark, _view(table, version), parts)
    return version


def read_version(spark: SparkSession, version: int, table: str = HISTORY_TABLE) -> DataFrame:
    """The table as it was when this version was kept."""
    return spark.table(_view(table, version))


def current_version(spark: SparkSession, table: str = HISTORY_TABLE) -> int | None:
    """The newest version that equals the table, or None if the table has changed since."""
    now = current_parts(spark, table)
    return next((v for v in reversed(kept_versions(spark, table)) if current_parts(spark, _view(table, v)) == now), None)


def expire_versions(spark: SparkSession, table: str = HISTORY_TABLE, keep: int = 2) -> set[str]:
    """Remove all but the newest ``keep`` versions, with the data that nothing else uses.

    The table itself and the version that equals it are never touched.  A version disappears from the catalog before its
    data is deleted, so that what is listed can be read.  Returns the sources of unused data that an earlier run wrote:
    they are left in place.
    """
    if keep < 1:
        raise ValueError("at least one version must be kept")
    versions, current = kept_versions(spark, table), current_version(spark, table)
    old = [v for v in versions[:-keep] if v != current]
    unused = {source for v in old for source in current_parts(spark, _view(table, v)).values()}
    for v in old:
        spark.sql(f"DROP VIEW {quoted(_view(table, v))}")
    used = {s for name in (table, *(_view(table, v) for v in versions if v not in old)) for s in current_parts(spark, name).values()}
    return delete_unused(spark, unused - used, used)


def version_report(spark: SparkSession, table: str = HISTORY_TABLE) -> DataFrame:
    """Every version ever kept: whether readers of the table get it, whether it can be read, and its number of flights."""
    readable, current = kept_versions(spark, table), current_version(spark, table)
    report = spark.createDataFrame([(v, v == current, v in readable) for v in range(1, max(readable, default=0) + 1)], "version int, is_current boolean, readable boolean")
    for v in readable:
        n = read_version(spark, v, table).agg(F.count("*").alias("n"), F.lit(v).alias("version"))
        counts = n if v == readable[0] else counts.unionByName(n)
    return report.join(counts, "version", "left").withColumnRenamed("n", "n_flights") if readable else report.withColumn("n_flights", F.lit(None).cast("long"))
