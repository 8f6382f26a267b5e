"""Read-only reports over the history rows of the archive.

Each job reads the archive row table under ``tables`` and returns a
DataFrame; nothing is collected.  The history rows are re-derived from the
archive in every job (a pruned Parquet scan plus a projection), so each
report is one independent Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import graph, models, quality, rankings, services, sketches, stats, trends
from contrail.plans.history import conform_flights
from contrail.plans.inputs import archive_lines, history, merged_archive, read_input
from contrail.sources import archive


def airline_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per-carrier flights, mean departure delay and cancellation percentage over all history."""
    return stats.airline_stats(history(spark, tables))


def route_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per-route statistics for routes with more than 50 flights."""
    return stats.route_stats(history(spark, tables))


def worst_airlines(spark: SparkSession, tables: str) -> DataFrame:
    """The five carriers with the highest mean departure delay."""
    return rankings.worst_airlines(stats.airline_stats(history(spark, tables)), k=5)


def worst_routes(spark: SparkSession, tables: str) -> DataFrame:
    """The ten busy routes with the highest mean departure delay."""
    return rankings.worst_routes(stats.route_stats(history(spark, tables)), k=10)


def most_cancelled(spark: SparkSession, tables: str) -> DataFrame:
    """All carriers by cancellation percentage."""
    return rankings.most_cancelled(stats.airline_stats(history(spark, tables)))


def airline_stats_by_year(spark: SparkSession, tables: str) -> DataFrame:
    return stats.airline_stats_by_year(history(spark, tables))


def route_stats_by_year(spark: SparkSession, tables: str) -> DataFrame:
    return stats.route_stats_by_year(history(spark, tables))


def carrier_monthly_delay(spark: SparkSession, tables: str) -> DataFrame:
    return stats.carrier_monthly_delay(history(spark, tables))


def airport_departure_stats(spark: SparkSession, tables: str) -> DataFrame:
    return stats.airport_departure_stats(history(spark, tables))


def airport_arrival_stats(spark: SparkSession, tables: str) -> DataFrame:
    return stats.airport_arrival_stats(history(spark, tables))


def carrier_route_stats(spark: SparkSession, tables: str) -> DataFrame:
    return stats.carrier_route_stats(history(spark, tables))


def on_time_rate(spark: SparkSession, tables: str) -> DataFrame:
    return stats.on_time_rate(history(spark, tables))


def delay_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return stats.delay_histogram(history(spark, tables))


def day_of_week_profile(spark: SparkSession, tables: str) -> DataFrame:
    return stats.day_of_week_profile(history(spark, tables))


def route_market_share(spark: SparkSession, tables: str) -> DataFrame:
    return stats.route_market_share(history(spark, tables))


def competitive_routes(spark: SparkSession, tables: str) -> DataFrame:
    return stats.competitive_routes(history(spark, tables))


def worst_routes_per_carrier(spark: SparkSession, tables: str) -> DataFrame:
    return rankings.worst_routes_per_carrier(stats.carrier_route_stats(history(spark, tables)))


def carrier_rank_by_year(spark: SparkSession, tables: str) -> DataFrame:
    return rankings.carrier_rank_by_year(stats.airline_stats_by_year(history(spark, tables)))


def carrier_rolling_7day_delay(spark: SparkSession, tables: str) -> DataFrame:
    return trends.rolling_delay(history(spark, tables))


def carrier_monthly_volume_change(spark: SparkSession, tables: str) -> DataFrame:
    return trends.monthly_volume_change(history(spark, tables))


def delay_anomaly_days(spark: SparkSession, tables: str) -> DataFrame:
    return trends.anomaly_days(history(spark, tables))


def dep_arr_delay_correlation(spark: SparkSession, tables: str) -> DataFrame:
    return stats.dep_arr_delay_correlation(history(spark, tables))


def route_symmetry(spark: SparkSession, tables: str) -> DataFrame:
    return stats.route_symmetry(history(spark, tables))


def busiest_airport_days(spark: SparkSession, tables: str) -> DataFrame:
    return stats.busiest_airport_days(history(spark, tables))


def hub_concentration(spark: SparkSession, tables: str) -> DataFrame:
    return rankings.hub_concentration(history(spark, tables))


def exact_delay_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return sketches.exact_quantiles(history(spark, tables))


def approx_delay_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return sketches.approx_quantiles(history(spark, tables))


def distinct_route_count(spark: SparkSession, tables: str) -> DataFrame:
    return stats.distinct_route_count(history(spark, tables))


def approx_distinct_routes(spark: SparkSession, tables: str) -> DataFrame:
    return sketches.approx_distinct_routes(history(spark, tables))


def heavy_hitter_routes(spark: SparkSession, tables: str) -> DataFrame:
    return sketches.heavy_hitter_routes(history(spark, tables))


def airport_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    return graph.pagerank(history(spark, tables))


def airport_components(spark: SparkSession, tables: str) -> DataFrame:
    return graph.connected_components(history(spark, tables))


def reachable_within_hops(spark: SparkSession, tables: str) -> DataFrame:
    return graph.hops_from(history(spark, tables))


def delay_regression_by_route(spark: SparkSession, tables: str) -> DataFrame:
    return trends.delay_regression(history(spark, tables))


def carrier_delay_trend(spark: SparkSession, tables: str) -> DataFrame:
    return trends.delay_trend(history(spark, tables))


def history_null_profile(spark: SparkSession, tables: str) -> DataFrame:
    return quality.null_profile(history(spark, tables))


def code_variants(spark: SparkSession, tables: str) -> DataFrame:
    return quality.code_variants(
        history(spark, tables), read_input(spark, tables, "carriers"), read_input(spark, tables, "airports")
    )


def history_exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    return quality.exact_duplicates(history(spark, tables))


def history_dedup(spark: SparkSession, tables: str) -> DataFrame:
    return quality.dedup(history(spark, tables))


def history_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    return quality.quarantine(archive_lines(spark, tables))


def history_stray_year_rows(spark: SparkSession, tables: str) -> DataFrame:
    return quality.stray_year_rows(archive_lines(spark, tables))


def archive_file_profile(spark: SparkSession, tables: str) -> DataFrame:
    return quality.file_profile(archive_lines(spark, tables))


def archive_input_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """CSV inputs of the archive listing; fails when there are none."""
    return archive.require_inputs(archive.input_manifest(read_input(spark, tables, "archive_files")))


def archive_header_check(spark: SparkSession, tables: str) -> DataFrame:
    return archive.header_check(read_input(spark, tables, "archive_files"))


def cancellation_model(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out 2025 flights scored by a cancellation model trained on earlier years."""
    return models.cancellation_model(history(spark, tables))


def delay_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Next-month mean departure delay forecast per carrier."""
    return models.delay_forecast(history(spark, tables))


def route_clustering(spark: SparkSession, tables: str) -> DataFrame:
    """Busy routes grouped into clusters of similar delay and cancellation profile."""
    return models.route_clusters(history(spark, tables))


def route_service_periods(spark: SparkSession, tables: str) -> DataFrame:
    """When each carrier entered and left each route."""
    return services.service_periods(history(spark, tables))


def carrier_delay_vs_peers(spark: SparkSession, tables: str) -> DataFrame:
    """Carriers' departure delays against those of others at the same airport and day."""
    return services.delay_vs_peers(history(spark, tables))


def history_source_diff(spark: SparkSession, tables: str) -> DataFrame:
    """The CSV archive against the merged Parquet archive, month by month."""
    return services.source_diff(history(spark, tables), conform_flights(merged_archive(spark, tables)))
