"""The topic as a table of several files, replayed by the streaming jobs."""

import datetime as dt
import json

import pytest

from contrail.plans import live


@pytest.fixture
def tables(spark, tmp_path):
    # made-up flights and messages: one message an hour, the last one a redelivery of the one before
    line = "file_path string, line_no long, YEAR string, FL_DATE string, OP_UNIQUE_CARRIER string, ORIGIN string, DEST string, DEP_DELAY string, ARR_DELAY string, CANCELLED string, DISTANCE string"
    flown = [("in/flights/2024/a.csv", n, "2024", "1/2/2024 12:00:00 AM", "AA", "JFK", "LAX", "5.00", f"{10 * n}.00", "0.00", "1.00") for n in range(4)]
    spark.createDataFrame(flown, line).write.parquet(f"{tmp_path}/archive_rows.parquet")
    flight = {"FL_DATE": "2026-11-02", "OP_UNIQUE_CARRIER": "AA", "ORIGIN": "JFK", "DEST": "LAX", "ARR_DELAY": 1.0, "CANCELLED": 0.0}
    sent = [(0, n, dt.datetime(2026, 11, 2, n), json.dumps(flight | {"DEP_DELAY": 2.0 * n}).encode()) for n in range(5)]
    sent.append((0, 5, dt.datetime(2026, 11, 2, 4, 30), sent[-1][3]))
    rows = spark.createDataFrame(sent, "partition int, offset long, timestamp timestamp, value binary")
    rows.repartition(3).write.parquet(f"{tmp_path}/feed_messages.parquet")
    return str(tmp_path)


def test_risk_of_every_message(spark, tables):
    assert sorted(r.offset for r in live.live_delay_risk(spark, tables).collect()) == [0, 1, 2, 3, 4, 5]


def test_hourly_means_of_every_message(spark, tables):
    got = [(r.window_start.hour, r.n_messages, r.avg_dep_delay) for r in live.live_hourly_window_delay(spark, tables).collect()]
    assert sorted(got) == [(0, 1, 0.0), (1, 1, 2.0), (2, 1, 4.0), (3, 1, 6.0), (4, 2, 8.0)]


def test_running_metrics_of_every_message(spark, tables):
    assert [tuple(r) for r in live.live_metrics_running(spark, tables).collect()] == [("AA", 6, 28 / 6)]


def test_redeliveries_are_dropped_across_files(spark, tables):
    assert sorted(r.offset for r in live.live_stream_dedup(spark, tables).collect()) == [0, 1, 2, 3, 4]


def test_every_message_reaches_the_table(spark, tables):
    assert sorted(r.DEP_DELAY for r in live.live_stream_ingest(spark, tables).collect()) == [0.0, 2.0, 4.0, 6.0, 8.0, 8.0]
