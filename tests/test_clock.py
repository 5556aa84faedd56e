"""Tap date and clock parsing on edge texts the tests make up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farebox.functions.clock import parse_tap_date, parse_tap_time

TIMES = {
    "00:00:00": 0,
    "7:05:03": 7 * 3600 + 5 * 60 + 3,
    "23:59:59": 86399,
    "24:00:00": None,
    "007:05:03": None,
    "7:5:03": None,
    "7:60:00": None,
    " 7:05:03": None,
    "12:00:00 AM": 0,
    "12:30:15 PM": 12 * 3600 + 30 * 60 + 15,
    "1:00:00 PM": 13 * 3600,
    "11:59:59 PM": 86399,
    "0:30:00 AM": None,
    "13:00:00 PM": None,
    "7:05:03 pm": None,
    "7:05:03PM": None,
    "": None,
    None: None,
}

DATES = {
    "2021-03-02": dt.date(2021, 3, 2),
    "03/02/2021": dt.date(2021, 3, 2),
    "2021-02-30": None,
    "02/30/2021": None,
    "0000-01-01": None,
    "01/01/0000": None,
    "2021-3-02": None,
    "2021/03/02": None,
    "2021-03-02 ": None,
    None: None,
}


def test_parse_tap_time(spark):
    df = spark.createDataFrame([(k,) for k in TIMES], "t STRING")
    got = {r["t"]: r["s"] for r in df.select("t", parse_tap_time(F.col("t")).alias("s")).collect()}
    assert got == TIMES


def test_parse_tap_date(spark):
    df = spark.createDataFrame([(k,) for k in DATES], "t STRING")
    got = {r["t"]: r["d"] for r in df.select("t", parse_tap_date(F.col("t")).alias("d")).collect()}
    assert got == DATES


def test_a_final_line_break_is_no_clock_or_date(spark):
    from pyspark.sql import functions as F

    from farebox.functions.clock import parse_tap_date, parse_tap_time

    row = spark.createDataFrame([("8:00:00 PM\n", "2021-03-01\n")], "t string, d string")
    assert row.select(parse_tap_time(F.col("t")), parse_tap_date(F.col("d"))).first() == (None, None)


def test_written_tables_keep_text_partitions_and_column_order(spark):
    from farebox.config import write_and_reload

    rows = spark.createDataFrame([("007", 1), ("12", 2)], "route string, n int")
    back = write_and_reload(rows, spark, "partition_text", ["route"])
    assert back.columns == ["route", "n"] and {r.route for r in back.collect()} == {"007", "12"}


def test_filters_on_valid_taps_do_not_parse_again(spark):
    from farebox.operators.cleaning import drop_weekdays, service_hours, valid_taps
    from farebox.schemas import TAP_LOG_SCHEMA

    taps = drop_weekdays(service_hours(valid_taps(spark.createDataFrame([], TAP_LOG_SCHEMA))))
    plan = taps._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE(start_time") == 1 and plan.count("RLIKE(start_date") == 1
