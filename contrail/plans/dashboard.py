"""What the dashboard shows: live panels read fresh, history panels from gold tables that are kept in the cache.

Gold tables change a few times a day and are read with every refresh, so each is cached at its first use and stays
as it was then until :meth:`Dashboard.clear_cache`.  The real-time table is read anew for each refresh, once for all
of its panels, so that they show the same state while the stream goes on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.operators import rankings, stats
from contrail.schema import AIRLINE_STATS_TABLE, REALTIME_TABLE, ROUTE_STATS_TABLE
from contrail.session import checkpoint_root
from contrail.sinks.tables import read_latest, read_snapshot

PANEL_SCHEMA = "panel string, rank int, FL_DATE date, OP_UNIQUE_CARRIER string, ORIGIN string, DEST string, CANCELLED double, value double"
_COLUMNS = [c.split()[0] for c in PANEL_SCHEMA.split(", ")]


def _panel(rows: DataFrame, name: str, value: str) -> DataFrame:
    shown = rows.withColumn("panel", F.lit(name)).withColumn("value", F.col(value).cast("double"))
    return shown.select(*[c for c in _COLUMNS if c in shown.columns])


class Dashboard:
    """The panels of one dashboard session."""

    def __init__(self, spark: SparkSession, live: str = REALTIME_TABLE, airlines: str = AIRLINE_STATS_TABLE, routes: str = ROUTE_STATS_TABLE):
        self.spark, self.live, self.airlines, self.routes = spark, live, airlines, routes
        self._cached: dict[str, DataFrame] = {}

    def gold(self, table: str) -> DataFrame:
        """A gold table as it was when it was first read."""
        if table not in self._cached:
            self._cached[table] = read_snapshot(self.spark, table).cache()
        return self._cached[table]

    def clear_cache(self) -> None:
        """Let the next refresh read the gold tables again."""
        for df in self._cached.values():
            df.unpersist()
        self._cached.clear()

    def live_panels(self) -> list[DataFrame]:
        """Flight count, mean delay of each carrier and latest flights; an empty table has only the count."""
        flights = read_latest(self.spark, self.live)
        worst_first = Window.orderBy(F.col("avg_dep_delay").desc_nulls_last(), F.col("OP_UNIQUE_CARRIER").asc_nulls_last())
        # one row for each carrier is ranked
        delays = stats.live_delay_by_carrier(flights).withColumn("rank", F.row_number().over(worst_first))
        return [
            _panel(stats.flight_count(flights).withColumn("rank", F.lit(1)), "live_count", "total_flights"),
            _panel(delays, "live_delay", "avg_dep_delay"),
            _panel(rankings.recent_flights(flights), "live_recent", "DEP_DELAY"),
        ]

    def history_panels(self) -> list[DataFrame]:
        """All carriers by delay and by cancellations, and the routes with the longest delays."""
        airlines, routes = self.gold(self.airlines), self.gold(self.routes)
        return [
            _panel(rankings.worst_airlines(airlines, k=None), "airline_delay", "avg_dep_delay"),
            _panel(rankings.most_cancelled(airlines), "airline_cancelled", "cancel_pct"),
            _panel(rankings.worst_routes(routes), "worst_routes", "avg_dep_delay"),
        ]

    def refresh(self) -> DataFrame:
        """All panels as they are now, a row for each place in each.

        The result is computed at once.  Spark takes two scans of one folder for the same, so that refreshes
        which are evaluated later, in one query, would all show the state of one of them.
        """
        panels = [*self.live_panels(), *self.history_panels()]
        empty = self.spark.createDataFrame([], PANEL_SCHEMA)
        checkpoint_root(self.spark)
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), panels, empty).coalesce(1).checkpoint()
