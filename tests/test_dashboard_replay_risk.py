"""The dashboard, history sent to the topic and the risk of a late arrival, on flights made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from contrail.operators import stats
from contrail.plans import replay
from contrail.plans.dashboard import Dashboard
from contrail.schema import FLIGHT_SCHEMA
from contrail.sinks.live_table import create_live_table
from contrail.sinks.tables import replace_table
from contrail.streaming import ingest, jobs, risk
from contrail.streaming.decode import to_messages
from tests.helpers import rows_of

DAY = dt.date(2024, 3, 1)


def flights(spark, *carriers):
    return spark.createDataFrame([(DAY, c, "P", "Q", 5.0, 20.0, 0.0) for c in carriers], FLIGHT_SCHEMA)


def panels(df):
    found = {}
    for r in df.orderBy("panel", "rank").collect():
        found.setdefault(r.panel, []).append(r.OP_UNIQUE_CARRIER if r.panel != "live_count" else r.value)
    return found


def test_live_panels_are_fresh_and_history_panels_cached(spark, tmp_path):
    live = create_live_table(spark, "d_live", str(tmp_path))

    def gold(*carriers):
        replace_table(stats.airline_stats(flights(spark, *carriers)), "d_airlines", str(tmp_path))
        replace_table(stats.route_stats(flights(spark, *carriers), 0), "d_routes", str(tmp_path))

    gold("AA")
    dashboard = Dashboard(spark, live.name, "d_airlines", "d_routes")
    first = dashboard.refresh()
    assert panels(first) == {"live_count": [0], "airline_delay": ["AA"], "airline_cancelled": ["AA"], "worst_routes": [None]}
    gold("AA", "BB")
    list(replay.replay(flights(spark, "AA", None), f"{tmp_path}/topic"))
    ingest.main([f"{tmp_path}/topic", str(tmp_path), f"{tmp_path}/checkpoint", "--table", live.name, "--available-now"])
    second = panels(dashboard.refresh())
    assert second["live_count"] == [2] and second["live_delay"] == ["AA", None] and second["airline_delay"] == ["AA"]
    dashboard.clear_cache()
    assert panels(dashboard.refresh())["airline_delay"] == ["AA", "BB"]
    assert panels(first)["live_count"] == [0]


def test_replayed_flights_arrive_unchanged(spark, tmp_path):
    odd = [
        (dt.date(2023, 5, 1), ' "a\\', "é ", "", 1e-7, -0.0, 1.0),
        (dt.date(1, 1, 1), "AA", None, "null", 1e300, None, 0.0),
        (None,) * 7,
        (None,) * 7,
        (dt.date(9999, 12, 31), "AA", "P", "Q", 0.1, 12345678.9, None),
    ]
    spark.createDataFrame(odd, FLIGHT_SCHEMA).write.parquet(f"{tmp_path}/flights")
    replay.main([f"{tmp_path}/flights", f"{tmp_path}/topic"])
    ingest.main([f"{tmp_path}/topic", str(tmp_path), f"{tmp_path}/checkpoint", "--table", "r_live", "--available-now"])
    assert rows_of(spark.table("r_live")) == rows_of(spark.read.parquet(f"{tmp_path}/flights"))


def test_replayed_flights_are_computed_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    days = [(dt.date(year, 1, 1), "AA", "P", "Q", 5.0, 20.0, 0.0) for year in (2021, 2022, 2023)]
    given = spark.createDataFrame([*days, (None,) * 7], FLIGHT_SCHEMA).mapInArrow(noted, FLIGHT_SCHEMA)
    assert list(replay.replay(given, f"{tmp_path}/topic")) == [1, 2, 3, 4]
    assert read.value == 4 and spark.read.parquet(f"{tmp_path}/topic").count() == 4


def test_risk_is_learned_and_scored_as_messages_arrive(spark, tmp_path):
    # BB is late in three of four flights, AA in one of four
    past = [(DAY, c, "P", "Q", 0.0, 60.0 if (i % 4 < 1) == (c == "AA") else 0.0, 0.0) for c in ("AA", "BB") for i in range(200)]
    risk.train_risk(spark.createDataFrame(past, FLIGHT_SCHEMA), f"{tmp_path}/risk", spread=1.0)
    now = [(DAY, "AA", "P", "Q", 0.0, 0.0, 0.0), (DAY, " bb ", "p", "Q", 99.0, 90.0, 0.0), (DAY, "BB", "P", "Q", None, None, 1.0), (None, "??", None, None, None, None, None)]
    sent = to_messages(spark.createDataFrame(now, FLIGHT_SCHEMA).coalesce(1)).select(F.col("value").cast("binary").alias("value"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"))
    sent.unionByName(spark.createDataFrame([(bytearray(b"broken"), 1, 0)], "value binary, partition int, offset long")).write.parquet(f"{tmp_path}/topic")
    stream = spark.readStream.schema(spark.read.parquet(f"{tmp_path}/topic").schema).parquet(f"{tmp_path}/topic")
    jobs.run_until_done(risk.start_scoring(stream, f"{tmp_path}/risk", f"{tmp_path}/scores", f"{tmp_path}/checkpoint", trigger=None))
    scores = spark.read.schema(risk.SCORE_SCHEMA).parquet(f"{tmp_path}/scores")
    aa, bb, cancelled, unknown, broken = scores.orderBy("partition", "offset").collect()
    assert aa.late_risk < 0.35 and bb.late_risk > 0.65 and bb.late_risk == cancelled.late_risk
    assert 0 <= unknown.late_risk <= 1 and 0 <= broken.late_risk <= 1
    assert [r.was_late for r in (aa, bb, cancelled, unknown, broken)] == [False, True, None, None, None] and aa.base_risk == 0.5
    errors = risk.risk_errors(scores).first()
    assert errors.n_flights == 2 and errors.error < errors.base_error


def test_without_late_flights_all_have_the_base_risk(spark, tmp_path):
    for name, known in (("none", flights(spark)), ("all", flights(spark, "AA", "BB"))):
        risk.train_risk(known, f"{tmp_path}/{name}")
        assert [r.late_risk for r in risk.score_risk(flights(spark, "AA"), f"{tmp_path}/{name}").collect()] == [float(name == "all")]
