"""Timetable sheets -> long cells -> departure list.

Timetables are printed on a 12-hour clock without AM/PM. Down each stop
column, times only grow during the day, so once a column has shown a time
at or after noon, later cells whose hour is not 12 are afternoon times and
get 12 hours added. A sheet that already uses a 24-hour clock would
overflow past midnight under that rule (13:00 -> 25:00); such a route is
left exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.clock import parse_clock_lenient

NOON_SEC = 12 * 3600
HALF_DAY_SEC = 12 * 3600
DAY_SEC = 24 * 3600

# Sheet layout: row 1 names the stops, trips start on row 2.
STOP_NAME_ROW = 1
FIRST_TRIP_ROW = 2


def unpivot_timetable(cells: DataFrame) -> DataFrame:
    """Sheet cells -> ``(route, stop, stop_pos, trip_pos, raw_time)``.

    One row per cell of a trip row in a column whose row-1 cell names a stop;
    ``stop_pos`` is the column and ``trip_pos`` the trip's order on the sheet."""
    stops = cells.filter((F.col("row_num") == STOP_NAME_ROW) & F.col("cell").isNotNull()).select(
        F.col("sheet").alias("route"), F.col("col_num").alias("stop_pos"), F.col("cell").alias("stop")
    )
    trips = cells.filter(F.col("row_num") >= FIRST_TRIP_ROW).select(
        F.col("sheet").alias("route"),
        F.col("col_num").alias("stop_pos"),
        (F.col("row_num") - FIRST_TRIP_ROW).alias("trip_pos"),
        F.col("cell").alias("raw_time"),
    )
    return trips.join(stops, ["route", "stop_pos"], "inner").select(
        "route", "stop", "stop_pos", "trip_pos", "raw_time"
    )


def repair_pm_times(long_cells: DataFrame) -> DataFrame:
    """Adds ``stop_sec``: the parsed cell, moved to the afternoon where needed.

    Per route and column in trip order, a parsed cell gets 12 hours added
    when an earlier parsed cell was at or after noon and its own hour is not
    12. If any such shift would reach midnight or later, no cell of that
    route is shifted. Junk and blank cells give NULL and are skipped."""
    raw_sec = parse_clock_lenient(F.col("raw_time"))
    earlier = Window.partitionBy("route", "stop_pos").orderBy("trip_pos").rowsBetween(
        Window.unboundedPreceding, -1
    )
    route_w = Window.partitionBy("route")
    with_raw = long_cells.withColumn("_raw_sec", raw_sec)
    shift = (
        F.col("_raw_sec").isNotNull()
        & (F.max("_raw_sec").over(earlier) >= NOON_SEC)
        & (F.floor(F.col("_raw_sec") / 3600) != 12)
    )
    flagged = with_raw.withColumn("_shift", F.coalesce(shift, F.lit(False)))
    overflow = F.max(
        (F.col("_shift") & (F.col("_raw_sec") + HALF_DAY_SEC >= DAY_SEC)).cast("int")
    ).over(route_w)
    return (
        flagged.withColumn("_overflow", overflow == 1)
        .withColumn(
            "stop_sec",
            F.when(F.col("_shift") & ~F.col("_overflow"), F.col("_raw_sec") + HALF_DAY_SEC)
            .otherwise(F.col("_raw_sec"))
            .cast("int"),
        )
        .select("route", "stop", "stop_pos", "trip_pos", "raw_time", "stop_sec")
    )


def repair_timetable(cells: DataFrame) -> DataFrame:
    """Sheet cells -> repaired long timetable, keyed by route, stop_pos, trip_pos."""
    return repair_pm_times(unpivot_timetable(cells))


def departure_list(repaired: DataFrame) -> DataFrame:
    """One stop per route and departure time; the right-most column wins a
    time shown by several stops of one trip row."""
    return (
        repaired.filter(F.col("stop_sec").isNotNull())
        .groupBy("route", "stop_sec")
        .agg(F.max_by("stop", "stop_pos").alias("stop"))
    )


def repair_workbook_cells(cells: DataFrame) -> DataFrame:
    """The repaired timetables of many workbooks, as cells to be written into workbooks again.

    ``cells`` has file_id, path, tab, sheet, row_num, col_num and cell; each sheet is a route of
    its own. The title row goes: stop names stand in row 0 and trips from row 1 on, as
    ``clock_sec``. Cells without a time and columns without a stop name are left out."""
    of_file = ["file_id", "path", "tab", "sheet"]
    sheets = cells.select(F.struct(*of_file).alias("sheet"), "row_num", "col_num", "cell")
    names = cells.filter(F.col("row_num") == STOP_NAME_ROW).select(
        *of_file, F.lit(0).alias("row_num"), "col_num", "cell", F.lit(None).cast("int").alias("clock_sec")
    )
    times = repair_timetable(sheets).filter(F.col("stop_sec").isNotNull()).select(
        *(F.col("route")[c].alias(c) for c in of_file),
        (F.col("trip_pos") + 1).alias("row_num"),
        F.col("stop_pos").alias("col_num"),
        F.lit(None).cast("string").alias("cell"),
        F.col("stop_sec").alias("clock_sec"),
    )
    return names.unionByName(times)
