"""Physical plans: pruned scans, no Python evaluation, partial aggregation and top-k."""

import pytest

from contrail.plans import live, reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_airline_stats_prunes_and_aggregates_partially(spark, small_tables):
    plan = _plan(reports.airline_stats(spark, small_tables))
    assert "ReadSchema: struct<file_path:string,OP_UNIQUE_CARRIER:string,DEP_DELAY:string,CANCELLED:string>" in plan
    assert "DISTANCE" not in plan and "YEAR:" not in plan
    assert plan.count("HashAggregate") >= 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rankings_use_top_k(spark, small_tables):
    for df in (reports.worst_airlines(spark, small_tables), live.recent_live_flights(spark, small_tables)):
        assert "TakeOrderedAndProject" in _plan(df)


def test_message_decoding_stays_in_the_jvm(spark, small_tables):
    plan = _plan(live.live_delay_by_carrier(spark, small_tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<value:binary>" in plan


@pytest.mark.parametrize(
    "report",
    [
        reports.carrier_monthly_volume_change,
        reports.delay_anomaly_days,
        reports.carrier_rank_by_year,
        reports.route_symmetry,
        reports.delay_forecast,
        reports.route_service_periods,
        reports.carrier_delay_vs_peers,
    ],
)
def test_reports_scan_the_archive_once(spark, small_tables, report):
    plan = report(spark, small_tables)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1
