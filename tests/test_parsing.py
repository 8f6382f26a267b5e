"""Scalar parsing rules of the archive and of live messages."""

import datetime as dt

from pyspark.sql import functions as F

from contrail.functions.parsing import canonical_code, decode_payload, folder_year, is_csv_input, parse_flight_date, parse_measure
from contrail.streaming.decode import decode_messages


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_flight_date_accepts_only_the_us_form(spark):
    values = [
        "1/5/2019 12:00:00 AM",
        "01/06/2019 12:00:00 AM",
        "1/5/2019 1:2:3 pm",
        "1/5/21 12:00:00 AM",
        "2/30/2019 12:00:00 AM",
        "13/1/2019 12:00:00 AM",
        "1/5/2019 13:00:00 PM",
        "1/5/2019 0:00:00 AM",
        " 3/4/2022 12:00:00 AM",
        "2019-01-05",
        "8.4.2020",
        "N/A",
        "",
        None,
    ]
    got = _one(spark, values, parse_flight_date)
    assert got[:4] == [dt.date(2019, 1, 5), dt.date(2019, 1, 6), dt.date(2019, 1, 5), dt.date(21, 1, 5)]
    assert got[4:] == [None] * 10


def test_measures_accept_only_decimal_text(spark):
    values = ["-4.00", " 7 ", "1e2", "+3", ".5", "NA", "-", "NULL", "1,5", "12.5.1", "NaN", "Infinity", "5d", "", None]
    got = _one(spark, values, parse_measure)
    assert got[:5] == [-4.0, 7.0, 100.0, 3.0, 0.5]
    assert got[5:] == [None] * 10


def test_decode_payload_nulls_only_bad_fields(spark):
    # Made-up messages for the test, including broken ones.
    values = [
        '{"FL_DATE":"2024-03-01","OP_UNIQUE_CARRIER":"AA","ORIGIN":"JFK","DEST":"LAX","DEP_DELAY":12.5,"ARR_DELAY":3.25,"CANCELLED":0.0}',
        '{"FL_DATE":"2024-03-01","OP_UNIQUE_CARRIER":"AA","ORIGIN":"LAX","DEST":"SFO","DEP_DELAY":-2.5,"ARR_DELAY":-8.0}',
        '{"FL_DATE":"3/2/2024","OP_UNIQUE_CARRIER":"UA","ORIGIN":"ORD","DEST":"JFK","DEP_DELAY":"12.5","ARR_DELAY":4.0,"CANCELLED":0.0,"GATE":"B2"}',
        '{"fl_date":"2024-03-01","op_unique_carrier":"AA"}',
        "not json",
        "",
        "null",
        '{"FL_DATE": "2024-03-01", "DEP_DELAY": 1',
    ]
    df = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    rows = df.select(decode_payload("value").alias("f")).select("f.*").collect()
    assert tuple(rows[0]) == (dt.date(2024, 3, 1), "AA", "JFK", "LAX", 12.5, 3.25, 0.0)
    assert tuple(rows[1]) == (dt.date(2024, 3, 1), "AA", "LAX", "SFO", -2.5, -8.0, None)
    assert tuple(rows[2]) == (None, "UA", "ORD", "JFK", None, 4.0, 0.0)
    for r in rows[3:]:
        assert tuple(r) == (None,) * 7


def test_paths_and_codes(spark):
    paths = [
        "warehouse_in/flights/2019/ontime_2019_01_s000.csv",
        "warehouse_in/flights/2019/q1/ontime.csv",
        "warehouse_in/flights/2022/ontime_2022_02_s000.csv.bak",
        "warehouse_in/flights/2022/.ontime_2022_01_s000.csv.crc",
        "warehouse_in/flights/2022/_hidden.csv",
        "warehouse_in/flights/misc/x.csv",
    ]
    assert _one(spark, paths, is_csv_input) == [True, True, False, False, False, True]
    assert _one(spark, paths, folder_year) == [2019, 2019, 2022, 2022, 2022, None]
    assert _one(spark, [" or ", "UG", "dy", None], canonical_code) == ["OR", "UG", "DY", None]


def test_messages_are_parsed_once(spark):
    decoded = decode_messages(spark.createDataFrame([(b"{}",)], "value binary"))
    assert decoded._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
