"""History by export file, in which a newer export of a file replaces the rows of the one before.

Files with the same name, in whatever folder, are exports of the same data.  The one modified last counts, and at equal
times the one with the greater path; files that the listing lacks are older than all others.

Below one folder, ``rows`` holds what each run loaded, and ``exports`` a line for each loaded export.  The table is a
catalog view of the rows whose export counts.  A run writes its rows first, which nobody reads yet, and then its lines,
a single new file: at that moment all its exports replace the earlier ones.  A run that breaks off changes nothing, and
rows of other files are never written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.parsing import epoch_micros
from contrail.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from contrail.session import checkpoint_root
from contrail.sinks.live_table import create_empty, new_id
from contrail.sinks.tables import quoted
from contrail.sources.archive import csv_lines, history_columns

EXPORTS_TABLE = "history_exports"
LOG_SCHEMA = "file_name string, modified long, source_file string, run string"


def create_export_table(spark: SparkSession, root: str, table: str = EXPORTS_TABLE) -> str:
    """Create the table if it is absent; return its folder."""
    folder = f"{root.rstrip('/')}/{table}"
    create_empty(spark, f"{folder}/exports", LOG_SCHEMA)
    create_empty(spark, f"{folder}/rows/run=none", f"source_file string, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in FLIGHT_SCHEMA)}")
    spark.sql(f"""
        CREATE VIEW IF NOT EXISTS {quoted(table)} AS
        WITH counting AS (SELECT max(struct(modified, source_file, run)) AS e FROM parquet.`{folder}/exports` GROUP BY file_name)
        SELECT r.source_file, {', '.join(f'r.{c}' for c in FLIGHT_COLUMNS)} FROM parquet.`{folder}/rows` r
        LEFT SEMI JOIN counting ON r.run = e.run AND r.source_file = e.source_file""")
    return folder


def merge_exports(spark: SparkSession, lines: DataFrame, listing: DataFrame, root: str, table: str = EXPORTS_TABLE) -> int:
    """Load the given exports that are newer than what the table has; return how many.

    ``lines`` are archive lines and ``listing`` the files with their times.  Both may cover the whole archive or only what
    has arrived since the last run.  An export without lines leaves no rows under its name.  Repeated lines stay.
    """
    folder = create_export_table(spark, root, table)
    lines = csv_lines(lines)
    modified = epoch_micros(F.col("modified_at"), listing.schema["modified_at"].dataType).cast("long").alias("modified")
    given = csv_lines(listing).select("file_path", modified).join(lines.select("file_path").distinct(), "file_path", "full")
    name, run = F.substring_index("file_path", "/", -1).alias("file_name"), F.lit(None).cast("string").alias("run")
    known = spark.read.schema(LOG_SCHEMA).parquet(f"{folder}/exports")
    best = known.unionByName(given.select(name, "modified", F.col("file_path").alias("source_file"), run)).groupBy("file_name")
    checkpoint_root(spark)
    # of equal entries, one with a run is greater: an export is loaded once
    fresh = best.agg(F.max(F.struct("modified", "source_file", "run")).alias("e")).where("e.run IS NULL").select("file_name", "e.*").checkpoint()
    n, id_ = fresh.count(), new_id()
    if n:
        # there are few files beside their lines, which stay where they are read
        rows = lines.join(F.broadcast(fresh.select(F.col("source_file").alias("file_path"))), "file_path", "left_semi")
        rows.select(F.col("file_path").alias("source_file"), *history_columns()).write.parquet(f"{folder}/rows/run={id_}")
        fresh.withColumn("run", F.lit(id_)).coalesce(1).write.mode("append").parquet(f"{folder}/exports")
    return n


# DuckDB statement for the table once all exports of an archive are merged; {history_rows} are its lines with their file.
COUNTING_EXPORTS_SQL = r"""
WITH files AS (SELECT file_path FROM archive_rows UNION SELECT file_path FROM archive_files),
counting AS (
  SELECT file_path FROM files LEFT JOIN archive_files a USING (file_path) WHERE file_path LIKE '%.csv'
  QUALIFY row_number() OVER (PARTITION BY regexp_extract(file_path, '([^/]*)$', 1) ORDER BY a.modified_at DESC NULLS LAST, file_path DESC) = 1)
SELECT h.* FROM ({history_rows}) h WHERE source_file IN (SELECT file_path FROM counting)
"""
