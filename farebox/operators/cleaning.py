"""Validation and cleaning of the raw tap log.

A tap is valid when every field is present, the service date is a real date
in one of the two export formats and the clock text is an exact 24-hour or
12-hour time. Valid taps are then limited to service hours and to days with
service, and accidental repeat taps are removed: within one rider, route and
day, a tap followed by another less than five minutes later is dropped, so
a chain of quick taps keeps only its last tap (the rider most likely boarded
then).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.clock import parse_tap_date, parse_tap_time
from farebox.schemas import CLEAN_TAP_COLUMNS

REQUIRED_FIELDS = ["session_id", "user_id", "route", "start_date", "start_time"]

# Service hours, both ends inclusive: 06:00:00 to 23:00:00.
SERVICE_START_SEC = 6 * 3600
SERVICE_END_SEC = 23 * 3600

# Spark's dayofweek numbers days 1 (Sunday) to 7 (Saturday).
SUNDAY = 1

REPEAT_TAP_GAP_SEC = 300


def validate_taps(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``tap_date``, ``start_sec`` and ``reason``.

    ``reason`` is the first failing check, or NULL for a valid row:
    ``missing_field``, then ``bad_date``, then ``bad_time``."""
    parsed = F.struct(parse_tap_date(F.col("start_date")).alias("tap_date"), parse_tap_time(F.col("start_time")).alias("start_sec"))
    missing = None
    for c in REQUIRED_FIELDS:
        cond = F.col(c).isNull()
        missing = cond if missing is None else (missing | cond)
    # Filters stay above generated columns, so each text is parsed once and not again in every filter.
    return raw.select("*", F.inline(F.array(parsed))).withColumn(
        "reason",
        F.when(missing, "missing_field")
        .when(F.col("tap_date").isNull(), "bad_date")
        .when(F.col("start_sec").isNull(), "bad_time"),
    )


def valid_taps(raw: DataFrame) -> DataFrame:
    """Valid rows, with the date parsed and the time as seconds; copies kept."""
    return (
        validate_taps(raw)
        .dropna(subset=[*REQUIRED_FIELDS, "tap_date", "start_sec"])
        .select(
            "object_id",
            "session_id",
            "user_id",
            "route",
            F.col("tap_date").alias("start_date"),
            "start_sec",
            "logged_at",
        )
    )


def tap_rejects(raw: DataFrame) -> DataFrame:
    """Quarantine: every invalid raw row (copies included) with its reason."""
    return (
        validate_taps(raw)
        .filter(F.col("reason").isNotNull())
        .select("object_id", "start_date", "start_time", "reason")
    )


def service_hours(taps: DataFrame, start_sec: int = SERVICE_START_SEC, end_sec: int = SERVICE_END_SEC) -> DataFrame:
    """Taps between ``start_sec`` and ``end_sec`` inclusive."""
    return taps.filter(F.col("start_sec").between(start_sec, end_sec))


def drop_weekdays(taps: DataFrame, days: Sequence[int] = (SUNDAY,), date_col: str = "start_date") -> DataFrame:
    """Drops taps on the given Spark weekday numbers (1 = Sunday)."""
    return taps.filter(~F.dayofweek(F.col(date_col)).isin(list(days)))


def mark_repeat_taps(
    taps: DataFrame,
    gap_sec: int = REPEAT_TAP_GAP_SEC,
    keys: Sequence[str] = ("user_id", "route", "start_date"),
) -> DataFrame:
    """Adds ``repeated``: whether the next tap of the same rider, route and day comes
    less than ``gap_sec`` later; a gap of exactly ``gap_sec`` marks neither.

    Taps are ordered by ``start_sec`` then ``object_id``. Copies of one row
    (same ``object_id``) sort next to each other, so the earlier copy sees a
    zero gap and is marked: the rule finds re-sent rows as well.

    The taps move once, and a task holds one rider's taps of one route and day at a time."""
    following = F.lead("start_sec").over(Window.partitionBy(*keys).orderBy("start_sec", "object_id"))
    return taps.withColumn("repeated", F.coalesce(following - F.col("start_sec") < gap_sec, F.lit(False)))


def debounce_taps(
    taps: DataFrame,
    gap_sec: int = REPEAT_TAP_GAP_SEC,
    keys: Sequence[str] = ("user_id", "route", "start_date"),
) -> DataFrame:
    """Drops the taps that ``mark_repeat_taps`` marks."""
    return mark_repeat_taps(taps, gap_sec, keys).filter(~F.col("repeated")).drop("repeated")


def clean_taps(raw: DataFrame) -> DataFrame:
    """Raw tap log -> cleaned taps (one row per surviving tap).

    Validate, keep service hours, drop Sundays, then remove repeat taps.
    The hour and Sunday filters run before the repeat rule, so a tap just
    after 23:00 never removes one at 23:00."""
    kept = drop_weekdays(service_hours(valid_taps(raw)))
    return debounce_taps(kept).select(*CLEAN_TAP_COLUMNS)


def daily_route_ridership(cleaned: DataFrame) -> DataFrame:
    """Per route text and service date: cleaned taps and distinct riders."""
    return cleaned.groupBy("route", "start_date").agg(
        F.count(F.lit(1)).alias("taps"), F.countDistinct("user_id").alias("riders")
    )


# Relative standard deviation of the HyperLogLog++ rider estimate: 2 % keeps
# 4,096 registers (about 3 KB) per route-day in the aggregation buffer.
RIDERS_RSD = 0.02


def approx_route_day_riders(cleaned: DataFrame, rsd: float = RIDERS_RSD) -> DataFrame:
    """Per route and service date: exact cleaned taps and a HyperLogLog++
    estimate of distinct riders.

    The sketches merge map-side, so the shuffle carries one sketch per
    route-day and partition instead of (route-day, rider) pairs. Sketch
    merging is order-free, so the estimate does not depend on partitioning."""
    return cleaned.groupBy("route", "start_date").agg(
        F.count(F.lit(1)).alias("taps"), F.approx_count_distinct("user_id", rsd).alias("riders_approx")
    )


def late_tap_lag(raw: DataFrame) -> DataFrame:
    """Per service date: valid taps (one per object_id), how many reached the
    log more than 1 or 7 days after the tap, and the largest lag in seconds.

    The lag compares ``logged_at`` with the tap moment (service date plus
    clock time), both as local time without a zone."""
    valid = valid_taps(raw).dropDuplicates(["object_id"])
    tap_moment_sec = F.unix_date(F.col("start_date")).cast("long") * 86400 + F.col("start_sec")
    logged = F.col("logged_at")
    # Whole seconds of the zone-less log time; fractions are cut, so the lag
    # counts second boundaries crossed.
    logged_sec = (
        F.unix_date(F.to_date(logged)).cast("long") * 86400
        + F.hour(logged) * 3600
        + F.minute(logged) * 60
        + F.second(logged)
    )
    lag = (logged_sec - tap_moment_sec).cast("long")
    return (
        valid.withColumn("lag_sec", lag)
        .groupBy("start_date")
        .agg(
            F.count(F.lit(1)).alias("taps"),
            F.count_if(F.col("lag_sec") > 86400).alias("late_1d"),
            F.count_if(F.col("lag_sec") > 7 * 86400).alias("late_7d"),
            F.max("lag_sec").alias("max_lag_sec"),
        )
    )


def rider_retention(cleaned: DataFrame) -> DataFrame:
    """Riders by the month of their first tap, and how many of them ride in each month
    from then to the last month with any tap; months without any of them have 0."""
    months = cleaned.select("user_id", F.trunc("start_date", "month").alias("month")).distinct()
    first = months.groupBy("user_id").agg(F.min("month").alias("first_month"))
    active = months.join(first, "user_id").groupBy("first_month", "month").agg(F.count(F.lit(1)).alias("active_riders"))
    cohorts = first.groupBy("first_month").agg(F.count(F.lit(1)).alias("cohort_riders"))
    last = F.lit(cleaned.agg(F.max(F.trunc("start_date", "month"))).first()[0]).cast("date")
    each = F.sequence("first_month", last, F.expr("interval 1 month"))
    grid = cohorts.select("first_month", "cohort_riders", F.explode(each).alias("month"))
    riders = F.coalesce("active_riders", F.lit(0))
    return grid.join(active, ["first_month", "month"], "left").select(
        "first_month", "month", "cohort_riders", riders.alias("active_riders"), (riders / F.col("cohort_riders")).alias("retention")
    )
