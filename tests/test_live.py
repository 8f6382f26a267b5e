"""Speed layer: streams equal their batch forms, and message rules checked by brute force."""

import datetime as dt
import json
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from contrail.plans.inputs import messages
from contrail.sinks.live_table import create_live_table
from contrail.sinks.tables import read_snapshot
from contrail.sources.messages import read_message_files
from contrail.streaming import decode as live
from contrail.streaming import hourly, jobs
from tests.helpers import rows_of


def _stream(spark, tables):
    return read_message_files(spark, tables, "feed_messages.parquet")


def test_stream_ingest_equals_batch_decode(spark, small_tables):
    root = tempfile.mkdtemp(prefix="contrail-live-")
    table = create_live_table(spark, "rt_test", root)
    assert spark.table("rt_test").count() == 0
    jobs.run_until_done(jobs.start_ingest(_stream(spark, small_tables), table.batches, f"{root}/ck", trigger=None))
    assert create_live_table(spark, "rt_test", root) == table
    assert rows_of(spark.table("rt_test")) == rows_of(live.decode_messages(messages(spark, small_tables)))
    # A restart with the same checkpoint and no new messages adds nothing.
    jobs.run_until_done(jobs.start_ingest(_stream(spark, small_tables), table.batches, f"{root}/ck", trigger=None))
    assert spark.table("rt_test").count() == messages(spark, small_tables).count()


def test_running_metrics_equal_batch(spark, small_tables):
    root = tempfile.mkdtemp(prefix="contrail-live-")
    jobs.run_until_done(jobs.start_live_metrics(_stream(spark, small_tables), root, "lm_test", f"{root}/ck", trigger=None))
    batch = live.carrier_live_metrics(live.decode_messages(messages(spark, small_tables)))
    assert rows_of(read_snapshot(spark, "lm_test")) == rows_of(batch)


def _arriving(spark, tables, root, shuffled):
    """The topic as files that arrive in the order of their names: by time, or in an order that has nothing to do with it."""
    spread = F.xxhash64("partition", "offset") if shuffled else F.unix_micros(F.col("timestamp").cast("timestamp"))
    rows = messages(spark, tables).withColumn("part", F.ntile(3).over(Window.orderBy(spread)))
    for part in range(1, 4):
        rows.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{root}/topic")
        yield read_message_files(spark, f"{root}/topic", max_files_per_trigger=1)


@pytest.mark.parametrize("shuffled", [False, True])
@pytest.mark.parametrize(
    "result, read, batch",
    [(hourly.WINDOW_DELAYS, hourly.window_delays, live.hourly_window_delay), (hourly.WITHOUT_REDELIVERIES, hourly.kept_messages, live.drop_redeliveries)],
)
def test_hourly_results_do_not_depend_on_arrival(spark, small_tables, tmp_path, shuffled, result, read, batch):
    expected, folder = rows_of(batch(messages(spark, small_tables))), f"{tmp_path}/hours"
    for n, stream in enumerate(_arriving(spark, small_tables, tmp_path, shuffled)):
        # each run starts anew from the checkpoint
        jobs.run_until_done(hourly.start_hourly(stream, folder, f"{tmp_path}/checkpoint", result, trigger=None))
        if n == 1:
            hourly.publish_open_hours(spark, folder, result)
    if not shuffled:
        # the last hours still wait for late messages
        assert 0 < len(rows_of(read(spark, folder))) < len(expected)
    hourly.publish_open_hours(spark, folder, result)
    assert rows_of(read(spark, folder)) == expected


def test_a_late_copy_is_judged_by_its_own_time(spark, tmp_path):
    # made-up messages: the noon copy comes first, one of two hours earlier later, then one that makes noon's a redelivery
    folder, noon = f"{tmp_path}/hours", dt.datetime(2026, 11, 2, 12)
    for offset, (minutes, kept) in enumerate([(0, {0}), (-120, {0, 1}), (-30, {1, 2})]):
        row = (0, offset, noon + dt.timedelta(minutes=minutes), bytearray(b"{}"))
        spark.createDataFrame([row], "partition int, offset long, timestamp timestamp, value binary").write.mode("append").parquet(f"{tmp_path}/topic")
        stream = read_message_files(spark, f"{tmp_path}/topic")
        jobs.run_until_done(hourly.start_hourly(stream, folder, f"{tmp_path}/checkpoint", hourly.WITHOUT_REDELIVERIES, trigger=None))
        hourly.publish_open_hours(spark, folder, hourly.WITHOUT_REDELIVERIES)
        assert {r.offset for r in hourly.kept_messages(spark, folder).collect()} == kept


def _raw(spark, tables):
    return [(r.partition, r.offset, r.timestamp, bytes(r.value) if r.value is not None else None) for r in messages(spark, tables).collect()]


def test_redelivery_rule_brute_force(spark, odd_tables):
    msgs = sorted(_raw(spark, odd_tables), key=lambda m: (m[2], m[0], m[1]))
    last_seen, kept = {}, set()
    for p, o, ts, v in msgs:
        prev = last_seen.get(v)
        if prev is None or (ts - prev).total_seconds() > 3600:
            kept.add((p, o))
        last_seen[v] = ts
    got = {(r.partition, r.offset) for r in live.drop_redeliveries(messages(spark, odd_tables)).collect()}
    assert got == kept


def test_late_and_unusable_messages_brute_force(spark, odd_tables):
    late, unusable = set(), set()
    for p, o, ts, v in _raw(spark, odd_tables):
        try:
            obj = json.loads(v.decode("utf-8")) if v is not None else None
        except (ValueError, UnicodeDecodeError):
            obj = None
        fields = ["FL_DATE", "OP_UNIQUE_CARRIER", "ORIGIN", "DEST", "DEP_DELAY", "ARR_DELAY", "CANCELLED"]
        if not isinstance(obj, dict) or all(obj.get(f) is None for f in fields):
            unusable.add((p, o))
        if isinstance(obj, dict) and isinstance(obj.get("FL_DATE"), str):
            try:
                day = dt.date.fromisoformat(obj["FL_DATE"][:10])
            except ValueError:
                day = None
            if day is not None and day < ts.date():
                late.add((p, o, (ts.date() - day).days))
    got_late = {(r.partition, r.offset, r.days_late) for r in live.late_messages(messages(spark, odd_tables)).collect()}
    got_bad = {(r.partition, r.offset) for r in live.unusable_messages(messages(spark, odd_tables)).collect()}
    assert got_late == late
    assert got_bad == unusable


def test_duplicates_count_copies(spark, odd_tables):
    counts = defaultdict(int)
    for _, _, _, v in _raw(spark, odd_tables):
        counts[v] += 1
    got = {r.payload: r.copies for r in live.duplicate_payloads(messages(spark, odd_tables)).collect()}
    assert got == {v.decode("utf-8") if v is not None else None: c for v, c in counts.items() if c > 1}


def test_live_vs_history_null_carriers_match(spark):
    hist = spark.createDataFrame([("AA", 3, 10.0), (None, 1, 5.0), ("DL", 2, None)], "OP_UNIQUE_CARRIER string, total_flights bigint, avg_dep_delay double")
    lv = spark.createDataFrame([("AA", 2, 12.5), (None, 4, 1.0), ("UA", 1, 3.0)], "OP_UNIQUE_CARRIER string, total_flights bigint, avg_dep_delay double")
    got = [tuple(r) for r in live.live_vs_history(hist, lv).collect()]
    def key(t):
        return (t[0] is None, t[0] or "")

    assert sorted(got, key=key) == sorted(
        [("AA", 3, 10.0, 2, 12.5, 2.5), (None, 1, 5.0, 4, 1.0, -4.0), ("DL", 2, None, None, None, None), ("UA", None, None, 1, 3.0, None)],
        key=key,
    )
