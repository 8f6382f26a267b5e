"""Loaders and tables: failures, atomic replace, re-runnable backfill, incremental append, gold state."""

import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from contrail.operators.stats import airline_stats
from contrail.plans import gold
from contrail.plans.inputs import history, read_input
from contrail.sinks.tables import read_snapshot, replace_table, write_by
from contrail.sources.archive import  read_csv_tree
from contrail.streaming.decode import decode_messages, to_messages
from tests.helpers import rows_of

HEADER = "YEAR,FL_DATE,OP_UNIQUE_CARRIER,ORIGIN,DEST,DEP_DELAY,ARR_DELAY,CANCELLED,DISTANCE"


def _root():
    return tempfile.mkdtemp(prefix="contrail-test-")


def test_replace_keeps_old_snapshot_readable(spark):
    root = _root()
    replace_table(spark.range(3).toDF("x"), "t_replace", root)
    pinned = read_snapshot(spark, "t_replace")
    replace_table(spark.range(5).toDF("x"), "t_replace", root)
    assert spark.table("t_replace").count() == 5
    assert pinned.count() == 3


def test_incremental_gold_equals_full(spark, small_tables):
    root = _root()
    h = history(spark, small_tables)
    for i, part in enumerate([h.where(F.year("FL_DATE") < 2021), h.where(F.year("FL_DATE") >= 2021), h.where(F.col("FL_DATE").isNull())]):
        assert gold.refresh_gold_incremental(spark, part, f"b{i}", root, "g_air", "g_state")
    assert not gold.refresh_gold_incremental(spark, h, "b0", root, "g_air", "g_state")
    assert rows_of(spark.table("g_air")) == rows_of(airline_stats(h))


def test_csv_tree_matches_columns_by_header(spark, tmp_path):
    # Made-up archive files for the test; the second has its delay columns swapped in the header.
    d = tmp_path / "flights" / "2019"
    d.mkdir(parents=True)
    (d / "a.csv").write_text(HEADER + "\n2019,1/5/2019 12:00:00 AM,AA,JFK,LAX,10.00,5.00,0.00,2475\n")
    swapped = HEADER.replace("DEP_DELAY,ARR_DELAY", "ARR_DELAY,DEP_DELAY")
    (d / "b.csv").write_text(swapped + '\n2019,1/6/2019 12:00:00 AM,DL,ATL,ORD,7.00,-3.00,0.00,606\n2019,1/7/2019 12:00:00 AM,UA,SFO,SEA,"1,5",2.00,,679\n')
    (d / "notes.txt").write_text("not flights\n")
    rows = read_csv_tree(spark, str(tmp_path / "flights")).select("OP_UNIQUE_CARRIER", "DEP_DELAY", "ARR_DELAY", "CANCELLED")
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [("AA", "10.00", "5.00", "0.00"), ("DL", "-3.00", "7.00", "0.00"), ("UA", "2.00", "1,5", None)]


def test_publish_round_trip(spark, small_tables):
    merged = read_input(spark, small_tables, "merged_flights").drop("DISTANCE")
    clean = merged.where(~F.isnan("DEP_DELAY") | F.col("DEP_DELAY").isNull())
    decoded = decode_messages(to_messages(clean).select(F.col("value").cast("binary").alias("value")))
    assert rows_of(decoded) == rows_of(clean)


def test_a_refresh_that_stopped_half_way_is_retried(spark, small_tables, monkeypatch):
    h, root = history(spark, small_tables), _root()
    replace, written = gold.replace_table, []

    def stops(df, name, where):
        if written:
            raise RuntimeError("stopped")
        written.append(replace(df, name, where))

    monkeypatch.setattr(gold, "replace_table", stops)
    with pytest.raises(RuntimeError):
        gold.refresh_gold_incremental(spark, h, "b", root, "g_air_retried", "g_state_retried")
    monkeypatch.undo()
    gold.refresh_gold_incremental(spark, h, "b", root, "g_air_retried", "g_state_retried")
    assert rows_of(spark.table("g_air_retried")) == rows_of(airline_stats(h))


def test_rows_of_one_large_task_are_written_in_portions(spark):
    rows = spark.range(0, 100_000, 1, 1).select(F.lit(2024).alias("year"), F.rand(1).alias("x"))
    folder, joined = f"{_root()}/rows", "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joined, "false")  # few rows would make one portion
    try:
        write_by(rows, folder, "year")
    finally:
        spark.conf.unset(joined)
    assert len([f for f in os.listdir(f"{folder}/year=2024") if f.endswith(".parquet")]) > 1
    assert rows_of(spark.read.parquet(folder).select("year", "x")) == rows_of(rows)
