"""Catalog tables over Parquet folders, with an atomic replace.

Spark's built-in Parquet tables have no transactional replace: overwriting a
table in place deletes the old files before the new ones exist, and a
failed overwrite loses the table.  A replace here therefore writes the new
contents to a fresh snapshot folder and only then repoints the catalog
table at it (``ALTER TABLE ... SET LOCATION``), a single catalog update.
Readers that resolve the table see either the old or the new snapshot,
never a mix; queries already running keep reading the old files, which
stay in place.

When a transactional catalog (Iceberg, Delta) is configured, use its own
``DataFrame.writeTo(name).createOrReplace()`` instead; nothing else in the
library depends on how a table is stored.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PORTIONS = 4


def quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


_made_here: set[str] = set()


def snapshot_folder(root: str, name: str) -> str:
    """A new folder for contents of a table, which no other run writes to."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    folder = f"{root.rstrip('/')}/{name}/snapshot-{stamp}-{uuid.uuid4().hex[:8]}"
    _made_here.add(folder)
    return folder


def delete_unused(spark: SparkSession, unused: set[str], used: set[str]) -> set[str]:
    """Delete the folders that the query sources ``unused`` read, unless ``used`` ones need them; return the sources left.

    Only folders that this process made are deleted.  Those of earlier runs are for whoever looks after the storage.
    """
    left = set(unused)
    for made in sorted(_made_here):
        inside = {s for s in left if s.startswith(f"parquet.`{made}")}
        if inside and not any(made in s for s in used):
            _delete(spark, made)
            _made_here.remove(made)
        else:
            for source in inside:
                _delete(spark, source.split("`")[1])
        left -= inside
    return left


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def replace_table(df: DataFrame, name: str, root: str) -> str:
    """Replace a table's contents with ``df`` so readers see old or new, never both.

    Returns the new snapshot folder.
    """
    spark = df.sparkSession
    path = snapshot_folder(root, name)
    df.write.mode("errorifexists").parquet(path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {quoted(name)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
    return path


def write_by(df: DataFrame, folder: str, *columns: str) -> None:
    """Write ``df`` to a new folder, partitioned by these columns.

    A task sorts all that it writes by them.  Rows are therefore dealt out in portions of the session's advisory size
    first, as memory would grow with the tasks of the input otherwise.  What one task reads may have equal values
    throughout; it is spread over ``PORTIONS`` by the hash of the rows.
    """
    portion = F.pmod(F.xxhash64(*df.columns), F.lit(PORTIONS)).alias("_portion")
    dealt = df.select("*", portion).hint("rebalance", *columns, "_portion").drop("_portion")
    dealt.write.partitionBy(*columns).parquet(folder)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder a catalog table currently points at."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(name)}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    raise ValueError(f"table {name} has no location")


def read_snapshot(spark: SparkSession, name: str) -> DataFrame:
    """The table's current snapshot, pinned: later replaces do not change what this reads."""
    if spark.catalog.getTable(name).tableType == "VIEW":
        return spark.table(name)  # its folders never change, and are resolved here
    return spark.read.parquet(table_location(spark, name))


def read_latest(spark: SparkSession, name: str) -> DataFrame:
    """A fresh read of a table another job is appending to (file listings are refreshed)."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partition_by: list[str] | None = None,
) -> None:
    """Create a Parquet table with ``schema`` at ``location`` if absent; existing data is kept."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted(name)} ({cols}) USING parquet{parts} LOCATION '{location}'")


def append_table(df: DataFrame, name: str) -> None:
    """Append rows by column name; duplicates are kept."""
    spark = df.sparkSession
    cols = spark.table(name).columns
    df.select(*cols).write.insertInto(name)
    spark.catalog.refreshTable(name)
