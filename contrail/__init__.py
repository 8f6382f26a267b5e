"""contrail: flight on-time analytics on Spark.

Batch history (raw CSV archive or a merged Parquet archive) and a live
message topic are normalised into the same seven-column flight record and
analysed with DataFrame operators: carrier and route delay statistics,
cancellation rates, rankings, calendar trends, sketches, graph measures and
models.  Every operator is a plain ``DataFrame -> DataFrame`` function, so
the same code runs over a test folder on one machine or over a warehouse on
a cluster.
"""

from contrail.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA

__all__ = ["FLIGHT_COLUMNS", "FLIGHT_SCHEMA"]
