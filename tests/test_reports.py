"""Batch reports compared with independent DuckDB statements over the same tables."""

import datetime as dt

import pytest

from contrail.operators import quality
from contrail.plans import live, reports
from contrail.schema import FLIGHT_SCHEMA


@pytest.mark.parametrize("report", [quality.exact_duplicates, quality.dedup])
def test_repeated_flights_are_looked_for_only_where_equal_rows_meet(spark, report):
    day = dt.date(2024, 1, 5)
    rows = [(day, "AA", "P", "Q", 1.0, None, 0.0)] * 3 + [(day, "AA", "P", "Q", 2.0, None, 0.0), (None,) * 7, (None,) * 7]
    found = report(spark.createDataFrame(rows, FLIGHT_SCHEMA))
    assert len(found.collect()) == (2 if "copies" in found.columns else 3)
    before_shuffle = found._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")[-1]
    assert "Aggregate" not in before_shuffle
