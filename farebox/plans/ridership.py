"""Jobs from the raw exports to the enriched trip facts.

Each job takes ``(spark, data_dir)``, reads the raw tables in ``data_dir``
(``tap_log``, ``timetable_cells``, ``weather_daily``) and returns a
DataFrame. Shared intermediate tables come from ``plans.stages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.config import work_dir, write_and_reload
from farebox.functions.calendar import add_calendar_features
from farebox.operators import boarding, cleaning, enrich
from farebox.plans.stages import stages
from farebox.schemas import CLEAN_TAP_COLUMNS, HIGHLY
from farebox.sources.sinks import read_csv, write_csv
from farebox.sources.weather import prepare_weather, read_weather_export


def clean_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, in-service, non-Sunday taps with repeat taps removed (written table)."""
    return stages(spark, data_dir).cleaned


def tap_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid tap rows with the first failing check, copies included."""
    return cleaning.tap_rejects(stages(spark, data_dir).raw_taps)


def daily_route_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned taps and distinct riders per route text and service date."""
    return cleaning.daily_route_ridership(stages(spark, data_dir).cleaned)


def rider_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the riders who first rode in a month, how many ride in each later month."""
    return cleaning.rider_retention(stages(spark, data_dir).cleaned)


def late_tap_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service date, how many valid taps reached the log late, and how late."""
    return cleaning.late_tap_lag(stages(spark, data_dir).raw_taps)


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather export as dates, twelve measures (NaN as NULL) and sunrise hour."""
    return stages(spark, data_dir).weather


def repair_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long timetable cells with afternoon times restored (written by route)."""
    return stages(spark, data_dir).repaired


def departure_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boarding stop per route and departure time."""
    return stages(spark, data_dir).departures


def assign_boarding_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned taps with the stop of the next departure two minutes later (written table)."""
    return stages(spark, data_dir).boarded.select(*CLEAN_TAP_COLUMNS, "boarding_stop")


def scheduled_route_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned taps whose route text equals a timetable sheet name."""
    st = stages(spark, data_dir)
    return boarding.scheduled_route_taps(st.cleaned, st.cells)


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boarded taps with the day's weather (enriched taps)."""
    return stages(spark, data_dir).enriched


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of every service date of the cleaned taps."""
    dates = stages(spark, data_dir).cleaned.select(F.col("start_date").alias("date")).distinct()
    return add_calendar_features(dates).select(
        "date", "day", "month", "year", "week_of_year", "month_of_year", "month_year", "season"
    )


def route_period_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and distinct riders per route for each day, ISO week and month."""
    return stages(spark, data_dir).ridership


def route_period_ridership_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and distinct riders per route and week or month, years apart."""
    return enrich.route_period_ridership_by_year(stages(spark, data_dir).rider_days)


def popularity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three daily-popularity thresholds, taken over tap rows."""
    return enrich.popularity_quartiles(stages(spark, data_dir).route_days)


def approx_popularity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily-popularity thresholds from a mergeable quantile sketch."""
    st = stages(spark, data_dir)
    return enrich.approx_popularity_quartiles(st.enriched, st.route_days)


def approx_route_day_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact taps and estimated distinct riders per route and day."""
    return cleaning.approx_route_day_riders(stages(spark, data_dir).cleaned)


def route_day_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route-day labelled against the daily-popularity quartiles."""
    st = stages(spark, data_dir)
    q25, q50, q75 = st.quartiles
    return enrich.label_daily_popularity(st.route_days, q25, q50, q75).select(
        "route", "date", "total_sessions_daily", "daily_popularity"
    )


def seasonal_weather_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure's mean per ISO week and per month over tap rows, 2 dp."""
    return enrich.seasonal_weather_means(stages(spark, data_dir).weather_taps)


def impute_weather_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched taps with missing measures filled from their weekly means."""
    return stages(spark, data_dir).imputed


def route_usage_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage and overall tier of routes with at least 400 sessions (written table)."""
    st = stages(spark, data_dir)
    return write_and_reload(st.tiers, spark, "route_metrics")


def attach_route_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enriched tap with its route's tier (NULL under the usage floor)."""
    st = stages(spark, data_dir)
    return enrich.attach_route_tier(st.enriched, st.tiers).select(
        "session_id", "user_id", "route", "date", "start_sec", "overall_popularity"
    )


def routes_in_tier(spark: SparkSession, data_dir: str, tier: str = HIGHLY) -> DataFrame:
    """Route metrics of one overall tier, from a table written with one folder per tier."""
    by_tier = write_and_reload(stages(spark, data_dir).tiers, spark, "routes_by_tier", ["overall_popularity"])
    return by_tier.filter(F.col("overall_popularity") == tier)


def fact_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row distinct enriched taps: the fact rows used by the reports."""
    return stages(spark, data_dir).facts


def tap_loss_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taps per route and fate: kept as a fact, or lost at one of the steps before."""
    st = stages(spark, data_dir)
    return boarding.tap_fates(st.raw_taps, st.cells, st.departures, st.weather).groupBy("route", "fate").agg(F.count(F.lit(1)).alias("taps"))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and riders between each boarding stop and the stop where the rider boards next that day."""
    return boarding.origin_destination_flows(stages(spark, data_dir).boarded)


def trip_facts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rows, built with weather from a CSV export, written as CSV and read back from it."""
    exports = work_dir(spark, "csv_exports")
    write_csv(read_weather_export(spark, data_dir), f"{exports}/weather_daily.csv")
    weather = prepare_weather(read_weather_export(spark, exports, fmt="csv"))
    facts = enrich.fact_rows(stages(spark, data_dir).boarded, weather)
    write_csv(facts, f"{exports}/trip_facts.csv")
    return read_csv(spark, f"{exports}/trip_facts.csv", facts.schema)


def build_trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 58-column trip fact table, written partitioned by year and month."""
    st = stages(spark, data_dir)
    days = enrich.trip_fact_days(st.weather, st.weekly_means, enrich.monthly_means_wide(st.weather_taps))
    labels = route_day_popularity(spark, data_dir).select("route", "date", "daily_popularity")
    facts = enrich.build_trip_facts(st.boarded, days, st.ridership.join(labels, ["route", "date"]), st.tiers)
    return write_and_reload(facts, spark, "trip_facts", ["year", "month"])
