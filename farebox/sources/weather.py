"""The daily weather export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.clock import parse_sunrise_hour
from farebox.schemas import WEATHER_EXPORT_SCHEMA, WEATHER_MEASURES
from farebox.sources.sinks import read_csv


def read_weather_export(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The export as ``weather_daily.parquet`` or, with ``fmt`` csv, ``weather_daily.csv`` in ``data_dir``."""
    if fmt == "csv":
        return read_csv(spark, f"{data_dir.rstrip('/')}/weather_daily.csv", WEATHER_EXPORT_SCHEMA)
    return spark.read.schema(WEATHER_EXPORT_SCHEMA).parquet(
        f"{data_dir.rstrip('/')}/weather_daily.parquet"
    )


def prepare_weather(export: DataFrame) -> DataFrame:
    """One row per export row: date, the twelve measures with NaN as NULL, sunrise_hh.

    Repeated dates stay repeated; nothing is averaged here. NaN must become
    NULL at ingest because a single NaN turns Spark's ``avg`` into NaN."""
    measures = [F.nanvl(F.col(m), F.lit(None).cast("double")).alias(m) for m in WEATHER_MEASURES]
    return export.select(
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("date"),
        *measures,
        parse_sunrise_hour(F.col("sunrise_hhmm")).alias("sunrise_hh"),
    )


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_weather(read_weather_export(spark, data_dir))
