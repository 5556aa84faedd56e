"""Enrichment of boarded taps into the trip fact table.

Weather is a daily dimension (one row per day and export row), so it is
broadcast after a size check; the taps are not shuffled to join it. Whatever
depends on the date alone (filled gaps, seasonal means, calendar) is computed on
the weather rows, and means over taps weigh each weather row by its taps.
Ridership per route and day, ISO week and month is computed once from a
pre-aggregated ``(route, date, user_id)`` table rather than by window
functions over the taps: windows partitioned by route would put a whole
busy route in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.config import broadcast_if_small
from farebox.functions.calendar import add_calendar_features, iso_week_year
from farebox.functions.numeric import mean_from_sum
from farebox.schemas import (
    ENRICHED_COLUMNS,
    HIGHLY,
    LESS,
    MODERATELY,
    VERY_LESS,
    WEATHER_MEASURES,
)

QUARTILES = (0.25, 0.5, 0.75)
ROUTE_USAGE_FLOOR = 400
HIGH_TIER_FACTOR = 2


def join_weather(boarded: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner join on the service date: a date with two weather rows gives each
    of its taps twice, and taps on dates without weather are dropped."""
    w = broadcast_if_small(weather.filter(F.col("date").isNotNull()))
    joined = boarded.join(w, boarded["start_date"] == w["date"], "inner")
    return joined.select(*ENRICHED_COLUMNS)


def rider_day_counts(enriched: DataFrame) -> DataFrame:
    """``(route, date, user_id, sessions)``: sessions counts non-null session ids.

    This pre-aggregate is much smaller than the taps and feeds every
    per-period ridership figure."""
    return enriched.groupBy("route", "date", "user_id").agg(F.count("session_id").alias("sessions"))


def _period_totals(base: DataFrame, period_cols: list[str], suffix: str) -> DataFrame:
    per_rider = base.groupBy("route", *period_cols, "user_id").agg(F.sum("sessions").alias("_s"))
    return per_rider.groupBy("route", *period_cols).agg(
        F.sum("_s").cast("long").alias(f"total_sessions{suffix}"),
        F.count("user_id").cast("long").alias(f"unique_users{suffix}"),
    )


def route_period_ridership(rider_days: DataFrame) -> DataFrame:
    """From ``rider_day_counts``, per route and date: sessions and distinct riders for the day, for its
    ISO week number and for its month number, weeks and months pooled over
    years (a route's week 41 counts week 41 of every year)."""
    base = rider_days.withColumns(
        {"week_of_year": F.weekofyear("date"), "month_of_year": F.month("date")}
    )
    daily = _period_totals(base, ["date"], "_daily").withColumns(
        {"week_of_year": F.weekofyear("date"), "month_of_year": F.month("date")}
    )
    weekly = _period_totals(base, ["week_of_year"], "_weekly")
    monthly = _period_totals(base, ["month_of_year"], "_monthly")
    return (
        daily.join(weekly, ["route", "week_of_year"])
        .join(monthly, ["route", "month_of_year"])
        .select(
            "route",
            "date",
            "total_sessions_daily",
            "unique_users_daily",
            "week_of_year",
            "total_sessions_weekly",
            "unique_users_weekly",
            "month_of_year",
            "total_sessions_monthly",
            "unique_users_monthly",
        )
    )


def route_period_ridership_by_year(rider_days: DataFrame) -> DataFrame:
    """From ``rider_day_counts``, in long form with years kept apart: ISO week-year and week, or calendar
    year and month, per route."""
    base = rider_days
    weekly = _period_totals(
        base.withColumns({"period_year": iso_week_year(F.col("date")), "period": F.weekofyear("date")}),
        ["period_year", "period"],
        "",
    ).withColumn("grain", F.lit("weekly"))
    monthly = _period_totals(
        base.withColumns({"period_year": F.year("date"), "period": F.month("date")}),
        ["period_year", "period"],
        "",
    ).withColumn("grain", F.lit("monthly"))
    cols = ["route", "grain", "period_year", "period", "total_sessions", "unique_users"]
    return weekly.select(*cols).unionByName(monthly.select(*cols))


def route_day_sessions(enriched: DataFrame) -> DataFrame:
    """Per route and date: total_sessions_daily and the number of enriched rows."""
    return enriched.groupBy("route", "date").agg(
        F.count("session_id").cast("long").alias("total_sessions_daily"),
        F.count(F.lit(1)).cast("long").alias("tap_rows"),
    )


def popularity_quartiles(route_days: DataFrame, qs=QUARTILES) -> DataFrame:
    """Exact interpolated quantiles of the route-day session counts taken over
    tap rows: a route-day with n rows counts n times, so busy days weigh more.

    The weighting is passed as a frequency to Spark's exact ``percentile`` on
    the route-day table, so no tap row is repeated."""
    pct = F.percentile(
        F.col("total_sessions_daily").cast("double"), F.array(*[F.lit(q) for q in qs]), F.col("tap_rows")
    )
    return route_days.agg(pct.alias("_q")).select(
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


# Rank error of the quartile sketch is at most n / QUARTILE_SKETCH_ACCURACY.
QUARTILE_SKETCH_ACCURACY = 10_000


def approx_popularity_quartiles(
    enriched: DataFrame, route_days: DataFrame, qs=QUARTILES, accuracy: int = QUARTILE_SKETCH_ACCURACY
) -> DataFrame:
    """Quartiles of the route-day session counts over tap rows from a
    Greenwald-Khanna sketch: each answer is one of the values, with rank
    error at most n / ``accuracy``.

    Every enriched row takes its route-day's count from the route-day table
    (broadcast only when its size is checked), and the sketches are merged
    map-side, so the tap rows are never shuffled."""
    daily = broadcast_if_small(route_days.select("route", "date", "total_sessions_daily"))
    rows = enriched.select("route", "date").join(daily, ["route", "date"], "inner")
    pct = F.percentile_approx(
        F.col("total_sessions_daily").cast("double"), F.array(*[F.lit(q) for q in qs]), accuracy
    )
    return rows.agg(pct.alias("_q")).select(
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def label_daily_popularity(route_days: DataFrame, q25: float, q50: float, q75: float) -> DataFrame:
    n = F.col("total_sessions_daily")
    label = (
        F.when(n >= F.lit(q75), HIGHLY)
        .when(n >= F.lit(q50), MODERATELY)
        .when(n >= F.lit(q25), LESS)
        .otherwise(VERY_LESS)
    )
    return route_days.withColumn("daily_popularity", label)


def measure_column_name(grain: str, measure: str) -> str:
    """``avg_weekly_`` / ``avg_monthly_`` plus the measure without its ``avg_``."""
    base = measure[4:] if measure.startswith("avg_") else measure
    return f"avg_{grain}_{base}"


MEAN_SCALE = 6


def weather_tap_counts(boarded: DataFrame, weather: DataFrame) -> DataFrame:
    """Weather rows of the days with boarded taps, and ``taps``, their number."""
    taps = boarded.groupBy(F.col("start_date").alias("date")).agg(F.count(F.lit(1)).alias("taps"))
    return weather.join(taps, "date")


def measure_means_long(df: DataFrame, period: F.Column, measures=WEATHER_MEASURES, dp: int = 2) -> DataFrame:
    """``period``, ``measure``, ``mean_value``: each measure's mean per period
    over tap rows, rounded half to even at ``dp`` decimals (exact, see ``mean_half_even``).

    ``df`` comes from ``weather_tap_counts``: each weather row counts once per tap."""
    measures = list(measures)
    taps = F.col("taps").cast("decimal(15,0)")
    sums = df.groupBy(period.alias("period")).agg(
        *[F.sum(F.col(m).cast(f"decimal(22,{MEAN_SCALE})") * taps).alias(f"_s{i}") for i, m in enumerate(measures)],
        *[F.sum(F.when(F.col(m).isNotNull(), F.col("taps"))).alias(f"_n{i}") for i, m in enumerate(measures)],
    )
    stack = ", ".join(f"'{m}', _s{i}, _n{i}" for i, m in enumerate(measures))
    long = sums.selectExpr("period", f"stack({len(measures)}, {stack}) as (measure, _s, _n)")
    return long.select(
        "period", "measure", mean_from_sum(F.col("_s"), F.col("_n"), dp, MEAN_SCALE).alias("mean_value")
    )


def measure_means_wide(df: DataFrame, period: F.Column, period_name: str, prefix: str) -> DataFrame:
    """``measure_means_long`` pivoted to one row per period and one
    ``<prefix><measure>`` column per measure (at most 53 rows)."""
    long = measure_means_long(df, period)
    wide = long.groupBy("period").pivot("measure", WEATHER_MEASURES).agg(F.first("mean_value"))
    return wide.select(
        F.col("period").alias(period_name), *[F.col(m).alias(f"{prefix}{m}") for m in WEATHER_MEASURES]
    )


def _period_means(weather_taps: DataFrame, period: F.Column, grain: str) -> DataFrame:
    long = measure_means_long(weather_taps, period)
    names = F.create_map(*[x for m in WEATHER_MEASURES for x in (F.lit(m), F.lit(measure_column_name(grain, m)))])
    return long.select(
        F.lit(grain).alias("grain"),
        F.col("period").cast("int").alias("period"),
        "measure",
        names[F.col("measure")].alias("column_name"),
        F.col("mean_value"),
    )


def seasonal_weather_means(weather_taps: DataFrame) -> DataFrame:
    """Long table of each measure's mean per ISO week and per month (years
    pooled) over tap rows, before imputation, rounded half-even to 2 dp."""
    weekly = _period_means(weather_taps, F.weekofyear("date"), "weekly")
    monthly = _period_means(weather_taps, F.month("date"), "monthly")
    return weekly.unionByName(monthly)


def weekly_means_wide(weather_taps: DataFrame) -> DataFrame:
    """``week_of_year`` plus each measure's rounded weekly mean (at most 53 rows)."""
    return measure_means_wide(weather_taps, F.weekofyear("date"), "week_of_year", "_wk_")


def monthly_means_wide(weather_taps: DataFrame) -> DataFrame:
    """``month_of_year`` plus each measure's rounded monthly mean (12 rows)."""
    return measure_means_wide(weather_taps, F.month("date"), "month_of_year", "_mo_")


def impute_weather_weekly(weather: DataFrame, weekly: DataFrame) -> DataFrame:
    """Fills each missing measure of the weather rows with the rounded mean of its
    ISO week (years pooled); an all-null week stays null. sunrise_hh is never filled."""
    joined = weather.withColumn("_week", F.weekofyear("date")).join(
        F.broadcast(weekly.withColumnRenamed("week_of_year", "_week")), "_week", "left"
    )
    filled = {m: F.coalesce(F.col(m), F.col(f"_wk_{m}")) for m in WEATHER_MEASURES}
    return joined.withColumns(filled).select(*weather.columns)


def route_usage(enriched: DataFrame) -> DataFrame:
    """Per route: distinct non-null sessions (unique_usages) and riders."""
    return enriched.groupBy("route").agg(
        F.countDistinct("session_id").cast("long").alias("unique_usages"),
        F.countDistinct("user_id").cast("long").alias("unique_users"),
    )


def route_usage_tiers(
    usage: DataFrame, floor: int = ROUTE_USAGE_FLOOR, factor: float = HIGH_TIER_FACTOR
) -> DataFrame:
    """Routes with at least ``floor`` distinct sessions, tiered against the
    median m of their usages: >= factor*m Highly, >= m Moderately, else Less."""
    kept = usage.filter(F.col("unique_usages") >= floor)
    m = kept.agg(F.median(F.col("unique_usages").cast("double"))).first()[0]
    if m is None:
        return kept.withColumn("overall_popularity", F.lit(None).cast("string"))
    u = F.col("unique_usages")
    tier = F.when(u >= F.lit(factor * m), HIGHLY).when(u >= F.lit(m), MODERATELY).otherwise(LESS)
    return kept.withColumn("overall_popularity", tier)


def attach_route_tier(enriched: DataFrame, tiers: DataFrame) -> DataFrame:
    """Left join of each route's tier; routes under the floor get NULL."""
    t = broadcast_if_small(tiers.select("route", "overall_popularity"))
    return enriched.join(t, "route", "left")


def fact_rows(boarded: DataFrame, weather: DataFrame) -> DataFrame:
    """Whole-row distinct enriched taps (NULLs compare equal).

    Cleaned taps are unique by rider, route and second, so only repeated weather
    rows can repeat a tap: dropping those spares a shuffle of the taps."""
    return join_weather(boarded, weather.distinct())


def trip_fact_days(weather: DataFrame, weekly: DataFrame, monthly: DataFrame) -> DataFrame:
    """What the trip facts say about a date: its distinct weather rows with filled
    measures, the weekly and monthly means, and the calendar attributes."""
    days = add_calendar_features(impute_weather_weekly(weather, weekly).distinct())
    days = days.join(F.broadcast(weekly), "week_of_year", "left").join(F.broadcast(monthly), "month_of_year", "left")
    means = {}
    for m in WEATHER_MEASURES:
        means[measure_column_name("weekly", m)] = F.col(f"_wk_{m}")
        means[measure_column_name("monthly", m)] = F.col(f"_mo_{m}")
    return days.withColumns(means)


def build_trip_facts(boarded: DataFrame, days: DataFrame, route_days: DataFrame, tiers: DataFrame) -> DataFrame:
    """The 58-column trip fact table, without repeated rows (see ``fact_rows``).

    ``days`` comes from ``trip_fact_days``; ``route_days`` has the period ridership
    and popularity label of every route and date, ``tiers`` the tier of the routes
    above the usage floor. All are joined to the taps without moving these."""
    facts = (
        boarded.select("session_id", "user_id", "route", "boarding_stop", "start_sec", F.col("start_date").alias("date"))
        .join(broadcast_if_small(days), "date")
        .join(broadcast_if_small(route_days.drop("week_of_year", "month_of_year")), ["route", "date"])
        .join(broadcast_if_small(tiers.select("route", "overall_popularity")), "route", "left")
    )
    clock = F.format_string(
        "%02d:%02d:%02d",
        F.floor(F.col("start_sec") / 3600),
        F.floor(F.col("start_sec") % 3600 / 60),
        F.col("start_sec") % 60,
    )
    facts = facts.withColumn("start_time", clock)
    fact_cols = (
        ["date", "day", "month", "year", "week_of_year", "month_of_year", "month_year", "season"]
        + ["route", "boarding_stop", "start_time", "user_id", "session_id"]
        + [
            "total_sessions_daily",
            "unique_users_daily",
            "total_sessions_weekly",
            "unique_users_weekly",
            "total_sessions_monthly",
            "unique_users_monthly",
            "daily_popularity",
            "overall_popularity",
        ]
        + WEATHER_MEASURES[:11]
        + ["sunrise_hh", "avg_visibility"]
    )
    for m in WEATHER_MEASURES:
        fact_cols += [measure_column_name("weekly", m), measure_column_name("monthly", m)]
    return facts.select(*fact_cols)
