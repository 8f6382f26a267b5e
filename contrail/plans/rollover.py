"""Moving finished flight days from the real-time table into history while the stream keeps appending.

Moved rows are written below the real-time table's folder, where history reads
only moves that the table's log names.  The line in the log is therefore the one
step in which rows leave the real-time table and stand in history: at any moment,
and wherever a run breaks off, each flight is in exactly one of the two.

A full reload of history drops moved rows like all others.  Run it once the archive holds their days.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from contrail.plans.history import HISTORY_LAYOUT, add_history_part
from contrail.schema import FLIGHT_COLUMNS, HISTORY_TABLE, REALTIME_TABLE
from contrail.sinks.live_table import LiveTable, add_step, create_empty, create_live_table, held_rows, last_settled_batch, new_id
from contrail.sinks.parts import current_parts

_PART = "moved"
MOVED_SCHEMA = StructType([*HISTORY_LAYOUT.fields, StructField("move", StringType())])


def _moved_folder(spark: SparkSession, live: LiveTable, history: str) -> str:
    """The folder of moved rows that history reads; a new one if it reads none, as after a full reload."""
    source = current_parts(spark, history).get(_PART)
    if source:
        return source.split("`")[1]
    folder = f"{live.folder}/moved-{new_id()}"
    create_empty(spark, folder, MOVED_SCHEMA)
    add_history_part(spark, history, _PART, f"(SELECT * FROM parquet.`{folder}` WHERE move IN (SELECT id FROM parquet.`{live.log}`))")
    return folder


def roll_over(spark: SparkSession, live: LiveTable, before: dt.date, history: str = HISTORY_TABLE, running: bool = True) -> int:
    """Move all rows with an ``FL_DATE`` earlier than ``before`` into history; return how many.

    Rows without a date stay.  Rows of a day moved earlier that came late are moved by the next run.  While the
    stream is ``running``, rows of its newest batch wait for the next run too.
    """
    folder = _moved_folder(spark, live, history)
    upto = last_settled_batch(spark, live, running)
    id_ = new_id()
    rows: DataFrame = held_rows(spark, live).where((F.col("FL_DATE") < F.lit(before)) & (F.col("batch_id") <= upto))
    year, none = F.year("FL_DATE").alias("fl_year"), F.lit(None).cast("int").alias("folder_year")
    rows.select(*FLIGHT_COLUMNS, year, none, F.lit(id_).alias("move")).write.mode("append").parquet(folder)
    moved = spark.read.schema(MOVED_SCHEMA).parquet(folder).where(F.col("move") == id_).count()
    if moved:
        add_step(spark, live, "moved", id_, upto, before)
    return moved


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m contrail.plans.rollover WAREHOUSE BEFORE [--live ...] [--history ...]``."""
    parser = argparse.ArgumentParser(description="Move finished flight days from the real-time table into history")
    parser.add_argument("warehouse")
    parser.add_argument("before", type=dt.date.fromisoformat, help="first day that stays, e.g. 2026-11-17")
    parser.add_argument("--live", default=REALTIME_TABLE)
    parser.add_argument("--history", default=HISTORY_TABLE)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("rollover").getOrCreate()
    moved = roll_over(spark, create_live_table(spark, args.live, args.warehouse), args.before, args.history)
    print(f"moved {moved} rows into {args.history}")


if __name__ == "__main__":
    main()
