"""Versions of history and merged exports, on flights made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter

from contrail.plans import exports


def delays(df):
    return sorted(r.DEP_DELAY for r in df.collect())


def snapshots(root, name):
    return sorted(f for f in os.listdir(f"{root}/{name}") if f.startswith("snapshot"))


LINE = "file_path string, line_no long, FL_DATE string, OP_UNIQUE_CARRIER string, ORIGIN string, DEST string, DEP_DELAY string, ARR_DELAY string, CANCELLED string"


def archive(spark, files):
    """``{path: (hour modified or None if unlisted, delays)}`` as lines and listing."""
    lines = [(p, i + 2, None, "AA", "P", "Q", str(d), None, "0") for p, (_, found) in files.items() for i, d in enumerate(found)]
    listing = [(p, dt.datetime(2024, 1, 1, h)) for p, (h, _) in files.items() if h is not None]
    return spark.createDataFrame(lines, LINE), spark.createDataFrame(listing, "file_path string, modified_at timestamp")


FILES = {
    "in/2023/a.csv": (1, [1, 1]),
    "in/2023/re/a.csv": (3, [2, 2, 3]),
    "in/2023/b.csv": (None, [4]),
    "in/2024/b.csv": (None, [5]),
    "in/2023/c.csv": (2, [6]),
    "in/2024/c.csv": (2, [7]),
    "in/2023/d.csv": (1, [8]),
    "in/2024/d.csv": (5, []),
    "in/2024/A.csv": (1, [2]),
    "in/2024/a.csv.bak": (9, [99]),
}
COUNTING = [("in/2023/re/a.csv", 2), ("in/2023/re/a.csv", 2), ("in/2023/re/a.csv", 3), ("in/2024/A.csv", 2), ("in/2024/b.csv", 5), ("in/2024/c.csv", 7)]


@pytest.mark.parametrize("runs", [[list(FILES)], [[p] for p in FILES], [[p] for p in reversed(FILES)]], ids=["at once", "one by one", "newest first"])
def test_one_export_of_each_file_counts(spark, tmp_path, runs):
    name = f"h_exports_{len(runs)}_{runs[0][0].count('bak')}"
    for run in runs:
        exports.merge_exports(spark, *archive(spark, {p: FILES[p] for p in run}), str(tmp_path), name)
    held = lambda: sorted((r.source_file, r.DEP_DELAY) for r in spark.table(name).collect())
    assert held() == COUNTING
    assert exports.merge_exports(spark, *archive(spark, FILES), str(tmp_path), name) == 0
    assert held() == COUNTING


def test_a_broken_off_merge_changes_nothing(spark, tmp_path):
    name = "h_exports_broken"
    exports.merge_exports(spark, *archive(spark, {"in/a.csv": (1, [1])}), str(tmp_path), name)
    # what a run leaves that stops after writing its rows
    spark.table(name).write.parquet(f"{tmp_path}/{name}/rows/run=stopped")
    assert delays(spark.table(name)) == [1]
    assert exports.merge_exports(spark, *archive(spark, {"in/re/a.csv": (2, [2])}), str(tmp_path), name) == 1
    assert delays(spark.table(name)) == [2]


def test_lines_stay_where_they_are_read(spark, tmp_path, monkeypatch):
    plans, write, limit = {}, DataFrameWriter.parquet, "spark.sql.autoBroadcastJoinThreshold"

    def noted(writer, path, *args, **kwargs):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    before = spark.conf.get(limit)
    # as with an archive that looks too large to be sent to all tasks
    spark.conf.set(limit, "-1")
    try:
        assert exports.merge_exports(spark, *archive(spark, {"in/a.csv": (1, [1])}), str(tmp_path), "h_exports_large") == 1
    finally:
        spark.conf.set(limit, before)
    loaded = next(plan for path, plan in plans.items() if "/rows/run=" in path and not path.endswith("none"))
    assert "BroadcastHashJoin" in loaded and "SortMergeJoin" not in loaded
