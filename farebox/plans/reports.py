"""Route report jobs over the fact rows (whole-row distinct enriched taps).

Each job takes ``(spark, data_dir)`` plus optional parameters; the defaults
are the "11S" route pattern, October, and weeks 41 and 45.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import reports
from farebox.operators.reports import DEFAULT_MONTHS, DEFAULT_ROUTE_PATTERN, DEFAULT_WEEKS
from farebox.plans.stages import stages


def _route_rows(spark: SparkSession, data_dir: str, pattern: str) -> DataFrame:
    return reports.route_filter(stages(spark, data_dir).facts, pattern)


def route_filter_taps(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_ROUTE_PATTERN) -> DataFrame:
    """Fact rows of the routes whose name matches ``pattern``."""
    return reports.fact_row_view(_route_rows(spark, data_dir, pattern))


def month_filter_taps(spark: SparkSession, data_dir: str, months: Sequence[int] = DEFAULT_MONTHS) -> DataFrame:
    """Fact rows in the given months of any year."""
    return reports.fact_row_view(stages(spark, data_dir).facts_in(months))


def week_lookup(
    spark: SparkSession, data_dir: str, weeks: Sequence[int] = DEFAULT_WEEKS, pattern: str = DEFAULT_ROUTE_PATTERN
) -> DataFrame:
    """Weekly session totals of the matched routes in the given weeks."""
    rows = reports.with_period_totals(_route_rows(spark, data_dir, pattern), stages(spark, data_dir).ridership)
    return reports.week_lookup(rows, weeks)


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct routes, riders and sessions of the fact rows."""
    return reports.distinct_keys(stages(spark, data_dir).facts)


def date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last service date and the span between them."""
    return reports.date_span(stages(spark, data_dir).facts)


def rider_trip_counts(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_ROUTE_PATTERN) -> DataFrame:
    """Taps per rider on the matched routes."""
    return reports.rider_trip_counts(_route_rows(spark, data_dir, pattern))


def rider_frequency_bands(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_ROUTE_PATTERN) -> DataFrame:
    """Riders and taps of the matched routes by 0-20, 20-50 and 50+ taps."""
    return reports.rider_frequency_bands(reports.rider_trip_counts(_route_rows(spark, data_dir, pattern)))


def rider_frequency_bands_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency bands for every route at once."""
    counts = stages(spark, data_dir).facts.groupBy("route", "user_id").count().withColumnRenamed("count", "taps")
    return reports.rider_frequency_bands(counts, keys=["route"])


def stop_boardings(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_ROUTE_PATTERN) -> DataFrame:
    """Boardings per stop on the matched routes, busiest first."""
    return reports.stop_boardings(_route_rows(spark, data_dir, pattern))


def stop_boardings_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boardings per stop for every route, ranked within the route."""
    return reports.stop_boardings_by_route(stages(spark, data_dir).facts)


def weekly_trend(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_ROUTE_PATTERN) -> DataFrame:
    """Mean weekly session total of the matched routes per ISO week number."""
    rows = reports.with_period_totals(_route_rows(spark, data_dir, pattern), stages(spark, data_dir).ridership)
    return reports.weekly_trend(rows)


def monthly_trend(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_ROUTE_PATTERN) -> DataFrame:
    """Mean monthly session total of the matched routes per month number."""
    rows = reports.with_period_totals(_route_rows(spark, data_dir, pattern), stages(spark, data_dir).ridership)
    return reports.monthly_trend(rows)


def weekly_trend_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's session total and riders per ISO week number."""
    return reports.weekly_trend_by_route(stages(spark, data_dir).ridership)


def top_routes(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The k routes with the most distinct sessions."""
    return reports.route_usage_ranking(stages(spark, data_dir).facts, k)


def hourly_bus_load(spark: SparkSession, data_dir: str, months: Sequence[int] = DEFAULT_MONTHS) -> DataFrame:
    """Riders per bus for each service hour in the given months, all routes."""
    rows = stages(spark, data_dir).facts_in(months)
    return reports.hourly_bus_load(spark, rows)


def mean_hourly_load(spark: SparkSession, data_dir: str, months: Sequence[int] = DEFAULT_MONTHS) -> DataFrame:
    """Mean of the hourly bus loads of the given months."""
    return reports.mean_hourly_load(hourly_bus_load(spark, data_dir, months))


def route_hourly_bus_load(spark: SparkSession, data_dir: str, months: Sequence[int] = DEFAULT_MONTHS) -> DataFrame:
    """Riders per bus for each route and service hour in the given months."""
    rows = stages(spark, data_dir).facts_in(months)
    return reports.hourly_bus_load(spark, rows, keys=["route"])
