"""Explicit schemas of the raw inputs and the names shared by the jobs."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TAP_LOG_SCHEMA = StructType(
    [
        StructField("object_id", LongType()),
        StructField("session_id", LongType()),
        StructField("user_id", LongType()),
        StructField("route", StringType()),
        StructField("start_date", StringType()),
        StructField("start_time", StringType()),
        StructField("logged_at", TimestampNTZType()),
    ]
)

TIMETABLE_CELL_SCHEMA = StructType(
    [
        StructField("sheet", StringType()),
        StructField("row_num", IntegerType()),
        StructField("col_num", IntegerType()),
        StructField("cell", StringType()),
    ]
)

# The twelve daily weather measures used as demand drivers, in report order.
WEATHER_MEASURES = [
    "max_temperature",
    "avg_temperature",
    "min_temperature",
    "max_relative_humidity",
    "avg_relative_humidity",
    "min_relative_humidity",
    "max_wind_speed",
    "avg_wind_speed",
    "precipitation",
    "rain",
    "snow",
    "avg_visibility",
]

WEATHER_EXPORT_SCHEMA = StructType(
    [StructField("date", StringType()), StructField("station_name", StringType())]
    + [StructField(m, DoubleType()) for m in WEATHER_MEASURES]
    + [
        StructField("sunrise_hhmm", StringType()),
        StructField("sunset_hhmm", StringType()),
        StructField("max_humidex", DoubleType()),
        StructField("min_windchill", DoubleType()),
        StructField("avg_pressure_sea", DoubleType()),
    ]
)

CLEAN_TAP_COLUMNS = ["session_id", "user_id", "route", "start_date", "start_sec"]

ENRICHED_COLUMNS = (
    ["session_id", "user_id", "route", "boarding_stop", "start_sec", "date"]
    + WEATHER_MEASURES
    + ["sunrise_hh"]
)

FACT_ROW_COLUMNS = ["session_id", "user_id", "route", "boarding_stop", "date", "start_sec"]

# Daily-popularity and route-tier labels.
HIGHLY = "Highly Popular"
MODERATELY = "Moderately Popular"
LESS = "Less Popular"
VERY_LESS = "Very Less Popular"
