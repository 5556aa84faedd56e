"""Boarding-stop inference: a forward as-of join of taps to departures.

A rider taps the app about two minutes before the bus leaves, so a tap
boards at the stop of the route's first departure at or after the tap time
plus two minutes (seconds discarded). Because that probe is always a whole
minute, the as-of join becomes an equi-join: each route's departures are
expanded into a ``(route, minute) -> stop`` table with at most 1,440 rows
per route, which is broadcast after a size check. The taps are never
shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.config import broadcast_if_small
from farebox.functions.clock import boarding_probe_minute
from farebox.operators.cleaning import SERVICE_END_SEC, SERVICE_START_SEC, SUNDAY, mark_repeat_taps, validate_taps

MINUTES_PER_DAY = 1440
BOARDING_LEAD_MIN = 2


def departure_minute_lookup(departures: DataFrame) -> DataFrame:
    """``(route, probe_minute, boarding_stop)``: the stop of the first departure
    at or after minute ``probe_minute`` of the day.

    A departure covers the minutes after the previous departure of its route
    up to its own time; minutes after the last departure have no row."""
    by_time = Window.partitionBy("route").orderBy("stop_sec")
    prev = F.lag("stop_sec").over(by_time)
    first_minute = F.when(prev.isNull(), F.lit(0)).otherwise(F.floor(prev / 60) + 1).cast("int")
    last_minute = F.floor(F.col("stop_sec") / 60).cast("int")
    spans = departures.select(
        "route", "stop", first_minute.alias("_first"), last_minute.alias("_last")
    ).filter(F.col("_first") <= F.col("_last"))
    return spans.select(
        "route",
        F.explode(F.sequence(F.col("_first"), F.col("_last"))).alias("probe_minute"),
        F.col("stop").alias("boarding_stop"),
    )


def next_departure(events: DataFrame, departures: DataFrame, probe: Column) -> DataFrame:
    """``events`` with ``stop`` and ``stop_sec`` of their route's first departure at or after ``probe``.

    ``probe`` may be any second of the day, fractions included. A departure serves the time
    since the one before it. It is filed under every minute of that time, so the join needs
    equal minutes and then picks the one departure whose time holds the probe; events are
    neither copied nor sorted. Events after their route's last departure are left out."""
    by_time = Window.partitionBy("route").orderBy("stop_sec")
    spans = departures.select("route", "stop", "stop_sec", F.coalesce(F.lag("stop_sec").over(by_time), F.lit(-1)).alias("_after"))
    first_minute = F.floor(F.greatest("_after", F.lit(0)) / 60)
    filed = spans.withColumn("_minute", F.explode(F.sequence(first_minute, F.floor(F.col("stop_sec") / 60))))
    probed = events.withColumn("_probe", probe).withColumn("_minute", F.floor(F.col("_probe") / 60))
    met = probed.join(broadcast_if_small(filed), ["route", "_minute"])
    return met.where("_probe > _after and _probe <= stop_sec").select(*(F.col(f"`{c}`") for c in events.columns), "stop", "stop_sec")


def assign_boarding_stops(taps: DataFrame, departures: DataFrame, lead_min: int = BOARDING_LEAD_MIN) -> DataFrame:
    """Cleaned taps plus ``boarding_stop``; taps without a later departure on
    their route (or on routes with no timetable) are dropped. Route text must
    equal the sheet name exactly."""
    lookup = broadcast_if_small(departure_minute_lookup(departures))
    probed = taps.withColumn("probe_minute", boarding_probe_minute(F.col("start_sec"), lead_min))
    return probed.join(lookup, ["route", "probe_minute"], "inner").drop("probe_minute")


def scheduled_route_taps(taps: DataFrame, sheets: DataFrame) -> DataFrame:
    """Taps whose route text equals a timetable sheet name; each tap once."""
    names = broadcast_if_small(sheets.select(F.col("sheet").alias("route")).distinct())
    return taps.join(names, "route", "left_semi").select(*taps.columns)


def tap_fates(raw: DataFrame, sheets: DataFrame, departures: DataFrame, weather: DataFrame) -> DataFrame:
    """``route`` and ``fate`` of every tap of the raw log; copies of a row are one tap.

    The fate is the first step that loses the tap: a validation check (``missing_field``,
    ``bad_date``, ``bad_time``), ``off_hours``, ``sunday``, ``repeat``, ``no_timetable``,
    ``no_departure`` or ``no_weather``. Taps that become facts are ``kept``."""
    early = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(~F.col("start_sec").between(SERVICE_START_SEC, SERVICE_END_SEC), "off_hours")
        .when(F.dayofweek("tap_date") == SUNDAY, "sunday")
    )
    taps = validate_taps(raw.dropDuplicates(["object_id"])).withColumn("fate", early)
    served = taps.filter(F.col("fate").isNull()).select("object_id", "user_id", "route", F.col("tap_date").alias("start_date"), "start_sec")

    yes = F.lit(True)
    names = sheets.select(F.col("sheet").alias("route")).distinct().withColumn("scheduled", yes)
    days = weather.select(F.col("date").alias("start_date")).distinct().withColumn("known_weather", yes)
    stops = departure_minute_lookup(departures)
    followed = (
        mark_repeat_taps(served)
        .withColumn("probe_minute", boarding_probe_minute(F.col("start_sec"), BOARDING_LEAD_MIN))
        .join(broadcast_if_small(names), "route", "left")
        .join(broadcast_if_small(stops), ["route", "probe_minute"], "left")
        .join(broadcast_if_small(days), "start_date", "left")
    )
    late = (
        F.when(F.col("repeated"), "repeat")
        .when(F.col("scheduled").isNull(), "no_timetable")
        .when(F.col("boarding_stop").isNull(), "no_departure")
        .when(F.col("known_weather").isNull(), "no_weather")
        .otherwise("kept")
    )
    lost = taps.filter(F.col("fate").isNotNull()).select("route", "fate")
    return lost.unionByName(followed.select("route", late.alias("fate")))


def origin_destination_flows(boarded: DataFrame) -> DataFrame:
    """``trips`` and ``riders`` per ``origin`` and ``destination`` over the boarded taps.

    A rider is taken to leave the bus where they board the next one that day, and after the
    last ride where the day began. The destination is null if that is the origin itself, and
    for a rider's only tap of a day. One task holds one rider's day at a time."""
    day = Window.partitionBy("user_id", "start_date").orderBy("start_sec", "route")
    following = F.coalesce(F.lead("boarding_stop").over(day), F.first("boarding_stop").over(day))
    trips = boarded.select("user_id", F.col("boarding_stop").alias("origin"), following.alias("following"))
    trips = trips.withColumn("destination", F.when(F.col("following") != F.col("origin"), F.col("following")))
    return trips.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("trips"), F.countDistinct("user_id").alias("riders"))


def trip_boardings(boarded: DataFrame, repaired: DataFrame, departures: DataFrame) -> DataFrame:
    """Boardings of every scheduled trip, in all and on an average service day of its route.

    A tap counts for the trip that owns its departure time: of the trips that show this time,
    the one showing it at the right-most stop, then the earliest. Taps are counted by second
    of the day first, so a busy route meets its timetable as a bounded number of rows."""
    timed = repaired.where(F.col("stop_sec").isNotNull())
    trips = timed.groupBy("route", "trip_pos").agg(F.min("stop_sec").alias("first_sec"))
    owners = timed.groupBy("route", "stop_sec").agg(F.max_by("trip_pos", F.struct("stop_pos", -F.col("trip_pos"))).alias("trip_pos"))
    seconds = boarded.groupBy("route", "start_sec").agg(F.count(F.lit(1)).alias("taps"))
    ridden = next_departure(seconds, departures, 60 * boarding_probe_minute(F.col("start_sec"), BOARDING_LEAD_MIN))
    per_trip = ridden.join(owners, ["route", "stop_sec"]).groupBy("route", "trip_pos").agg(F.sum("taps").alias("taps"))
    days = boarded.groupBy("route").agg(F.countDistinct("start_date").alias("days"))
    boardings, n_days = F.coalesce("taps", F.lit(0)), F.coalesce("days", F.lit(0))
    return trips.join(per_trip, ["route", "trip_pos"], "left").join(days, "route", "left").select(
        "route",
        "trip_pos",
        "first_sec",
        boardings.alias("boardings"),
        n_days.alias("days"),
        F.try_divide(boardings.cast("double"), n_days.cast("double")).alias("mean_boardings"),
    )
