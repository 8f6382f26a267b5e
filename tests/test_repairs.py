"""Inputs that are easy to get wrong, made up for the tests: odd headers, loose JSON, stray months, huge delays."""

import datetime as dt

import pytest

from contrail.functions.parsing import parse_payload
from contrail.operators.stats import delay_histogram
from contrail.session import checkpoint_root
from contrail.sources.archive import list_archive, read_csv_tree

FLIGHTS = "FL_DATE date, OP_UNIQUE_CARRIER string, ORIGIN string, DEST string, DEP_DELAY double, ARR_DELAY double, CANCELLED double"


def test_csv_tree_with_odd_headers(spark, tmp_path):
    plain = "FL_DATE,OP_UNIQUE_CARRIER,ORIGIN,DEST,DEP_DELAY,ARR_DELAY,CANCELLED"
    day = "1/2/2020 12:00:00 AM"
    wide = ",".join([f"X{i}" for i in range(103)]) + "," + plain
    (tmp_path / "a b").mkdir()
    files = {
        "a b/plain.csv": [plain, f"{day},AA,P,Q,1,2,0", plain, f"{day},BB,P,Q,1,2,0"],
        "spaced.csv": [plain.replace(",", ", "), f"{day},CC,P,Q,1,2,0"],
        "swapped.csv": [plain.replace("DEP_DELAY,ARR_DELAY", "ARR_DELAY,DEP_DELAY"), f"{day},DD,P,Q,2,1,0"],
        "wide.csv": [wide, "x," * 103 + f"{day},EE,P,Q,1,2,0"],
        "header_only.csv": [plain],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    rows = read_csv_tree(spark, str(tmp_path)).collect()
    assert sorted(r.OP_UNIQUE_CARRIER for r in rows) == ["AA", "BB", "CC", "DD", "EE"]
    assert {(r.FL_DATE, r.DEST, r.DEP_DELAY, r.ARR_DELAY, r.CANCELLED) for r in rows} == {(day, "Q", "1", "2", "0")}
    heads = {r.file_path.rpartition("/")[2]: r.header_line for r in list_archive(spark, str(tmp_path)).collect()}
    assert heads == {k.rpartition("/")[2]: v[0] for k, v in files.items()}


@pytest.mark.parametrize("text", ['{"DEST":"X"} more', '{"DEST":"X"}{"DEST":"Y"}', '{"DEST":"X"},{"DEST":"Y"}', "{'DEST':'X'}", "[]", "7", "null", ""])
def test_only_one_json_object_is_a_message(spark, text):
    parsed = spark.createDataFrame([(text,)], "v string").select(parse_payload("v").alias("p")).first().p
    assert parsed is None or not any(parsed)


def test_a_bad_number_nulls_only_its_field(spark):
    for bad in ('"5"', '"NaN"'):
        text = f'{{"DEST":"X","DEP_DELAY":{bad},"ARR_DELAY":2.5}}'
        p = spark.createDataFrame([(text,)], "v string").select(parse_payload("v").alias("p")).first().p
        assert (p.DEST, p.DEP_DELAY, p.ARR_DELAY) == ("X", None, 2.5)


def test_a_huge_delay_has_the_null_bucket(spark):
    rows = [(None, "AA", "P", "Q", d, 0.0, 0.0) for d in (1e12, 1e300, 16.0)]
    found = {r.bucket_start: r.n_flights for r in delay_histogram(spark.createDataFrame(rows, FLIGHTS)).collect()}
    assert found == {None: 2, 15: 1}


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError):
        checkpoint_root(Session())


def test_a_new_checkpoint_keeps_earlier_live_rows(spark, small_tables, tmp_path):
    from contrail.sources.messages import read_message_files
    from contrail.streaming import jobs

    counts = []
    for checkpoint in ("one", "two", "two"):
        stream = read_message_files(spark, small_tables, "feed_messages.parquet")
        jobs.run_until_done(jobs.start_ingest(stream, f"{tmp_path}/live", f"{tmp_path}/{checkpoint}", trigger=None))
        counts.append(jobs.read_batches(spark, f"{tmp_path}/live").count())
    assert counts[0] > 0 and counts[1:] == [2 * counts[0]] * 2
