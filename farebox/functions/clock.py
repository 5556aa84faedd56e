"""Parsing of service dates and clock texts into dates and seconds since midnight.

Times of day are kept as ``INT`` seconds since midnight: Spark's ``TIME``
type is not enabled by default, and plain integers join, sort and bucket
cheaply. Every parser here returns NULL for text it does not accept, so the
callers decide whether a NULL means "reject" or "blank cell".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Service dates: ISO text, or US month/day/year text. Year 0000 is not a date.
TAP_DATE_SHAPE = r"^((?!0000)\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/(?!0000)\d{4})\z"

# Tap clock text: 24-hour H:mm:ss, or 12-hour h:mm:ss followed by " AM"/" PM".
TAP_CLOCK_SHAPE = r"^(([01]?\d|2[0-3]):[0-5]\d:[0-5]\d|(0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M)\z"

# Timetable cells: trimmed H:mm or H:mm:ss, hour 0-23, no AM/PM marker.
CELL_CLOCK = r"^(\d{1,2}):([0-5]\d)(?::([0-5]\d))?\z"

# Sunrise in the weather export: HH:mm.
SUNRISE_CLOCK = r"^(\d{1,2}):([0-5]\d)\z"


def _group_int(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).try_cast("int")


def parse_tap_date(text: Column) -> Column:
    """``yyyy-MM-dd`` or ``MM/dd/yyyy`` text -> DATE; NULL unless a real date.

    One regex checks the shape; the cast then rejects days that do not exist
    (2021-02-30)."""
    us = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 1, 2), F.substring(text, 4, 2))
    return F.when(text.rlike(TAP_DATE_SHAPE), F.when(text.contains("/"), us).otherwise(text).try_cast("date"))


def parse_tap_time(text: Column) -> Column:
    """Exact tap clock text -> seconds since midnight; NULL when not valid.

    ``H:mm:ss`` takes hours 0-23; ``h:mm:ss AM|PM`` takes hours 1-12, with
    12 AM as hour 0 and 12 PM as hour 12. One regex checks all of that, so the
    fields are then read by their place."""
    hour = F.substring_index(text, ":", 1).try_cast("int")
    minute = F.substring_index(F.substring_index(text, ":", 2), ":", -1).try_cast("int")
    second = F.substring(F.substring_index(text, ":", -1), 1, 2).try_cast("int")
    hour = F.when(text.endswith("AM"), hour % 12).when(text.endswith("PM"), hour % 12 + 12).otherwise(hour)
    return F.when(text.rlike(TAP_CLOCK_SHAPE), hour * 3600 + minute * 60 + second)


def parse_clock_lenient(text: Column) -> Column:
    """Timetable cell -> seconds since midnight; junk, blanks and NULL give NULL."""
    t = F.trim(text)
    h = _group_int(t, CELL_CLOCK, 1)
    m = _group_int(t, CELL_CLOCK, 2)
    s = F.coalesce(_group_int(t, CELL_CLOCK, 3), F.lit(0))
    return F.when(t.rlike(CELL_CLOCK) & (h <= 23), h * 3600 + m * 60 + s).cast("int")


def parse_sunrise_hour(text: Column) -> Column:
    """Hour part of an ``HH:mm`` clock text; NULL when not a clock time."""
    h = _group_int(text, SUNRISE_CLOCK, 1)
    return F.when(text.rlike(SUNRISE_CLOCK) & (h <= 23), h).cast("int")


def hour_of_day(sec: Column) -> Column:
    """Hour 0-23 of a time held as seconds since midnight."""
    return F.floor(sec / 3600).cast("int")


def boarding_probe_minute(sec: Column, lead_min: int = 2) -> Column:
    """Minute of day a tap is matched against the timetable.

    The tap's seconds are discarded, then ``lead_min`` minutes are added:
    probe = sec - sec % 60 + 60 * lead_min, expressed in whole minutes."""
    return (F.floor(sec / 60) + F.lit(lead_min)).cast("int")
