"""Route reports over the fact rows: selections, rider frequency, stop
boardings, trends, top routes and hourly bus load.

All reports are aggregates whose output is bounded by routes, stops, weeks
or hours; the fact rows themselves are scanned once per report with the
filters pushed into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.config import broadcast_if_small
from farebox.functions.calendar import MONTH_ABBREVIATIONS
from farebox.functions.clock import hour_of_day
from farebox.functions.numeric import bin_right_closed, pct_half_even
from farebox.schemas import FACT_ROW_COLUMNS

# Default selection of the route reports: the "11S" routes.
DEFAULT_ROUTE_PATTERN = "11S"
DEFAULT_MONTHS = (10,)
DEFAULT_WEEKS = (41, 45)

# Rider frequency bands over taps per rider, right-closed: (0, 20], (20, 50], (50, 1000].
FREQUENCY_EDGES = (0, 20, 50, 1000)
FREQUENCY_LABELS = ("0-20", "20-50", "50+")

# Service hours of the load report and buses in service: 2 up to hour 18, then 1.
LOAD_FIRST_HOUR = 6
LOAD_LAST_HOUR = 23
LAST_TWO_BUS_HOUR = 18


def route_filter(facts: DataFrame, pattern: str = DEFAULT_ROUTE_PATTERN) -> DataFrame:
    """Rows whose route text matches ``pattern`` anywhere (case-sensitive regex)."""
    return facts.filter(F.col("route").rlike(pattern))


def fact_row_view(df: DataFrame) -> DataFrame:
    return df.select(*FACT_ROW_COLUMNS)


def rider_trip_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("taps"))


def rider_frequency_bands(
    counts: DataFrame,
    edges: Sequence[int] = FREQUENCY_EDGES,
    labels: Sequence[str] = FREQUENCY_LABELS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Riders and taps per frequency band, always one row per band (per key).

    ``counts`` holds one row per rider (and key) with its ``taps``.
    pct_riders is of all riders (unbanded included), 2 dp; pct_taps is of
    the taps of banded riders, 1 dp; halves to even, 0 for an empty base."""
    keys = list(keys)
    banded = counts.withColumn("band", bin_right_closed(F.col("taps"), edges, labels))
    per_band = (
        banded.filter(F.col("band").isNotNull())
        .groupBy(*keys, "band")
        .agg(F.count(F.lit(1)).alias("riders"), F.sum("taps").alias("taps"))
    )
    totals = banded.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_all_riders"),
        F.coalesce(F.sum(F.when(F.col("band").isNotNull(), F.col("taps"))), F.lit(0)).alias("_banded_taps"),
    )
    # Every band for every key: the totals row repeated once per band label.
    grid = totals.select(
        *keys, "_all_riders", "_banded_taps", F.explode(F.array(*[F.lit(lab) for lab in labels])).alias("band")
    )
    if not keys:
        # Also three zero rows when there are no riders at all.
        empty = counts.sparkSession.range(1).select(
            F.lit(0).cast("long").alias("_all_riders"),
            F.lit(0).cast("long").alias("_banded_taps"),
            F.explode(F.array(*[F.lit(lab) for lab in labels])).alias("band"),
        )
        grid = empty.join(grid.select("band"), "band", "left_anti").unionByName(grid)
    joined = grid.join(per_band, keys + ["band"], "left")
    riders = F.coalesce(F.col("riders"), F.lit(0)).cast("long")
    taps = F.coalesce(F.col("taps"), F.lit(0)).cast("long")
    return joined.select(
        *keys,
        "band",
        riders.alias("riders"),
        pct_half_even(riders, F.col("_all_riders"), 2).alias("pct_riders"),
        taps.alias("taps"),
        pct_half_even(taps, F.col("_banded_taps"), 1).alias("pct_taps"),
    )


def stop_boardings(rows: DataFrame) -> DataFrame:
    """Taps per boarding stop, busiest first, then by stop name."""
    return (
        rows.groupBy("boarding_stop")
        .agg(F.count(F.lit(1)).alias("boardings"))
        .orderBy(F.desc("boardings"), F.asc("boarding_stop"))
    )


def stop_boardings_by_route(facts: DataFrame) -> DataFrame:
    """Taps per route and stop, ranked within the route (no shared ranks)."""
    counts = facts.groupBy("route", "boarding_stop").agg(F.count(F.lit(1)).alias("boardings"))
    w = Window.partitionBy("route").orderBy(F.desc("boardings"), F.asc("boarding_stop"))
    return counts.withColumn("rank", F.row_number().over(w))


def with_period_totals(rows: DataFrame, ridership: DataFrame) -> DataFrame:
    """Rows carrying their route's weekly and monthly session totals."""
    weekly = ridership.select("route", "week_of_year", "total_sessions_weekly", "unique_users_weekly").distinct()
    monthly = ridership.select("route", "month_of_year", "total_sessions_monthly").distinct()
    return (
        rows.withColumns({"week_of_year": F.weekofyear("date"), "month_of_year": F.month("date")})
        .join(broadcast_if_small(weekly), ["route", "week_of_year"], "left")
        .join(broadcast_if_small(monthly), ["route", "month_of_year"], "left")
    )


def week_lookup(rows_with_totals: DataFrame, weeks: Sequence[int] = DEFAULT_WEEKS) -> DataFrame:
    """Distinct (week, weekly total) pairs of the rows in the given weeks."""
    return (
        rows_with_totals.filter(F.col("week_of_year").isin(list(weeks)))
        .select("week_of_year", "total_sessions_weekly")
        .distinct()
    )


def weekly_trend(rows_with_totals: DataFrame) -> DataFrame:
    """Mean weekly total per ISO week number over the rows (routes weigh by rows)."""
    return (
        rows_with_totals.groupBy("week_of_year")
        .agg(F.avg("total_sessions_weekly").alias("mean_weekly_sessions"))
        .orderBy("week_of_year")
    )


def monthly_trend(rows_with_totals: DataFrame) -> DataFrame:
    return (
        rows_with_totals.groupBy(F.col("month_of_year").alias("month"))
        .agg(F.avg("total_sessions_monthly").alias("mean_monthly_sessions"))
        .orderBy("month")
    )


def weekly_trend_by_route(ridership: DataFrame) -> DataFrame:
    return (
        ridership.select("route", "week_of_year", "total_sessions_weekly", "unique_users_weekly")
        .distinct()
        .orderBy("route", "week_of_year")
    )


def distinct_keys(facts: DataFrame) -> DataFrame:
    return facts.agg(
        F.countDistinct("route").alias("routes"),
        F.countDistinct("user_id").alias("riders"),
        F.countDistinct("session_id").alias("sessions"),
    )


def _day_month_year(d):
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.concat(
        F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
        F.lit("-"),
        F.element_at(names, F.month(d)),
        F.lit("-"),
        F.lpad(F.year(d).cast("string"), 4, "0"),
    )


def date_span(facts: DataFrame) -> DataFrame:
    """First and last date as dd-Mon-yyyy and the span in 365-day years,
    30-day months and days."""
    span = facts.agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    days = F.datediff(F.col("_last"), F.col("_first"))
    return span.select(
        _day_month_year(F.col("_first")).alias("first_date"),
        _day_month_year(F.col("_last")).alias("last_date"),
        days.alias("span_days"),
        F.floor(days / 365).cast("int").alias("years"),
        F.floor((days % 365) / 30).cast("int").alias("months"),
        ((days % 365) % 30).cast("int").alias("days"),
    )


def route_usage_ranking(facts: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` routes with most distinct sessions; ties by route text."""
    usage = facts.groupBy("route").agg(F.countDistinct("session_id").alias("unique_usages"))
    # One row per route, so this window is small.
    w = Window.orderBy(F.desc("unique_usages"), F.asc("route"))
    return (
        usage.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("rank", "route", "unique_usages")
    )


def hourly_bus_load(spark: SparkSession, rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Taps per bus for each service hour 6-23 (per key, if any).

    days counts the dates with a tap in that hour; buses is 2 up to hour 18
    and 1 after; load = taps / (days * buses), NULL for an hour without taps."""
    keys = list(keys)
    per_hour = (
        rows.withColumn("hour", hour_of_day(F.col("start_sec")))
        .groupBy(*keys, "hour")
        .agg(F.count(F.lit(1)).alias("taps"), F.countDistinct("date").alias("days"))
    )
    hours = F.sequence(F.lit(LOAD_FIRST_HOUR), F.lit(LOAD_LAST_HOUR))
    if keys:
        grid = rows.select(*keys).distinct().select(*keys, F.explode(hours).alias("hour"))
    else:
        grid = spark.range(1).select(F.explode(hours).alias("hour"))
    joined = grid.join(per_hour, keys + ["hour"], "left")
    taps = F.coalesce(F.col("taps"), F.lit(0)).cast("long")
    days = F.coalesce(F.col("days"), F.lit(0)).cast("long")
    buses = F.when(F.col("hour") <= LAST_TWO_BUS_HOUR, 2).otherwise(1)
    return joined.select(
        *keys,
        F.col("hour").cast("int").alias("hour"),
        taps.alias("taps"),
        days.alias("days"),
        buses.cast("int").alias("buses"),
        F.when(taps > 0, taps.cast("double") / (days * buses)).alias("load"),
    )


def mean_hourly_load(hourly: DataFrame) -> DataFrame:
    """Unweighted mean of the hourly loads over hours that have one."""
    return hourly.agg(F.avg("load").alias("mean_load"))
