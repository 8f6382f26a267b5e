"""The real-time table: what a stream appends, less what has moved on to history.

Everything lies below one folder: ``batches`` holds a folder for each
micro-batch of the stream, ``compacted`` the same rows in fewer files, and ``log``
a line for every finished compaction and every finished move of flight days.

The table itself is a catalog view over these folders that never changes.  A
compaction or a move first writes its rows, which nobody reads yet, and then
takes effect with its line in the log, a single new file.  Whatever stops before
that leaves the table as it was, and the stream goes on appending meanwhile.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from contrail.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from contrail.sinks.tables import quoted

LIVE_SCHEMA = StructType([*FLIGHT_SCHEMA.fields, StructField("batch_id", LongType())])
LOG_SCHEMA = "step string, id string, before date, upto long"


class LiveTable(NamedTuple):
    """Name and folder of a real-time table."""

    name: str
    folder: str

    @property
    def batches(self) -> str:
        return f"{self.folder}/batches"

    @property
    def compacted(self) -> str:
        return f"{self.folder}/compacted"

    @property
    def log(self) -> str:
        return f"{self.folder}/log"


def create_empty(spark: SparkSession, path: str, schema: StructType | str) -> None:
    """Create a Parquet folder without rows; an existing one is left as it is."""
    spark.createDataFrame([], schema).coalesce(1).write.mode("ignore").parquet(path)


def _held_sql(table: LiveTable, columns: list[str]) -> str:
    """Rows that the table holds now: of the newest compaction, of all batches after it, and not moved."""
    every = ", ".join([*FLIGHT_COLUMNS, "CAST(batch_id AS BIGINT) AS batch_id"])
    return f"""
        WITH steps AS (SELECT * FROM parquet.`{table.log}`),
        newest AS (SELECT max(struct(upto, id)) AS s FROM steps WHERE step = 'compacted'),
        held AS (
          SELECT {every} FROM parquet.`{table.batches}` WHERE batch_id > (SELECT coalesce(s.upto, -1) FROM newest)
          UNION ALL
          SELECT {every} FROM parquet.`{table.compacted}` WHERE snapshot = (SELECT coalesce(s.id, 'none') FROM newest))
        SELECT {', '.join(columns)} FROM held h WHERE NOT EXISTS (
          SELECT 1 FROM steps m WHERE m.step = 'moved' AND h.batch_id <= m.upto AND h.FL_DATE < m.before)"""


def create_live_table(spark: SparkSession, name: str, root: str) -> LiveTable:
    """The real-time table ``name`` below ``root``, created if absent; rows that it has are kept."""
    table = LiveTable(name, f"{root.rstrip('/')}/{name}")
    create_empty(spark, table.log, LOG_SCHEMA)
    create_empty(spark, f"{table.batches}/batch_id=-1", FLIGHT_SCHEMA)
    create_empty(spark, f"{table.compacted}/snapshot=none", LIVE_SCHEMA)
    spark.sql(f"CREATE VIEW IF NOT EXISTS {quoted(name)} AS {_held_sql(table, FLIGHT_COLUMNS)}")
    return table


def held_rows(spark: SparkSession, table: LiveTable) -> DataFrame:
    """The table's rows with the number of the batch that each came in."""
    return spark.sql(_held_sql(table, [*FLIGHT_COLUMNS, "batch_id"]))


def last_settled_batch(spark: SparkSession, table: LiveTable, running: bool = True) -> int:
    """Number of the last batch that the stream is done with, -1 if there is none.

    A stream that restarts may write its newest batch again, so while it runs that one does not count.
    """
    batches = spark.read.parquet(table.batches).where("batch_id >= 0").select(F.col("batch_id").cast("long")).distinct()
    newest = [r.batch_id for r in batches.orderBy(F.desc("batch_id")).limit(2).collect()]
    return (newest[1:] if running else newest)[0] if len(newest) > running else -1


def new_id() -> str:
    """A unique name; later ones sort after earlier ones."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def add_step(spark: SparkSession, table: LiveTable, step: str, id_: str, upto: int, before: dt.date | None = None) -> None:
    """Let a finished compaction or move take effect."""
    spark.createDataFrame([(step, id_, before, upto)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(table.log)


def compact(spark: SparkSession, table: LiveTable, running: bool = True) -> int:
    """Rewrite the rows of all settled batches into files of the session's advisory size; return the last batch covered.

    Readers see the same rows before, during and after it.
    """
    upto = last_settled_batch(spark, table, running)
    if upto >= 0:
        id_ = new_id()
        rows = held_rows(spark, table).where(F.col("batch_id") <= upto)
        rows.hint("rebalance").write.parquet(f"{table.compacted}/snapshot={id_}")
        add_step(spark, table, "compacted", id_, upto)
    return upto
