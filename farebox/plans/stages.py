"""Shared stages of the ridership pipeline for one data folder.

Many jobs start from the same intermediate tables (cleaned taps, boarded
taps, rider-days). ``Stages`` builds each one at most once per
session and data folder. The large ones are written as Parquet tables into a
fresh folder under ``spark.checkpoint.dir`` and read back: the job keeps the
table the pipeline is meant to write, and later stages read it instead of
recomputing the upstream plan (a lost executor re-reads the table too).
Without a checkpoint folder the stages are persisted instead.

When a raw table's files change, the stages are built anew; ``reset_stages()``
forces that.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farebox.config import shared_root, write_and_reload
from farebox.operators import boarding, cleaning, enrich, timetable
from farebox.sources.taps import read_tap_log
from farebox.sources.timetable import read_timetable_cells
from farebox.sources.weather import load_weather

_REGISTRY: dict[tuple[str, str], "Stages"] = {}


def _version(spark: SparkSession, data_dir: str) -> Row:
    """Number, size and latest change of the raw tables' files, whose contents aren't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listed = files.load(f"{data_dir.rstrip('/')}/{{tap_log,timetable_cells,weather_daily}}.parquet")
    return listed.agg(F.count("path"), F.sum("length"), F.max("modificationTime")).first()


def stages(spark: SparkSession, data_dir: str) -> "Stages":
    key, version = (spark.sparkContext.applicationId, data_dir.rstrip("/")), _version(spark, data_dir)
    known = _REGISTRY.get(key)
    if known is None or known.version != version:
        if known is not None:
            known.release()
        _REGISTRY[key] = Stages(spark, data_dir, version)
    return _REGISTRY[key]


def reset_stages() -> None:
    for st in _REGISTRY.values():
        st.release()
    _REGISTRY.clear()


class Stages:
    def __init__(self, spark: SparkSession, data_dir: str, version: Row):
        self.spark = spark
        self.version = version
        self.data_dir = data_dir.rstrip("/")
        self._persisted: list[DataFrame] = []

    def keep(self, df: DataFrame, name: str, partition_by=None) -> DataFrame:
        """Write the stage as a table when a shared folder is set, else persist."""
        if shared_root(self.spark):
            return write_and_reload(df, self.spark, name, partition_by)
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def cache_small(self, df: DataFrame) -> DataFrame:
        """Persist a small derived table (route-days, route metrics)."""
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    # Raw inputs -----------------------------------------------------------
    @cached_property
    def raw_taps(self) -> DataFrame:
        return read_tap_log(self.spark, self.data_dir)

    @property
    def cells(self) -> DataFrame:
        return read_timetable_cells(self.spark, self.data_dir)

    @cached_property
    def weather(self) -> DataFrame:
        return load_weather(self.spark, self.data_dir)

    # Cleaning -------------------------------------------------------------
    @cached_property
    def cleaned(self) -> DataFrame:
        return self.keep(cleaning.clean_taps(self.raw_taps), "cleaned_taps")

    # Timetable ------------------------------------------------------------
    @cached_property
    def repaired(self) -> DataFrame:
        table = self.keep(timetable.repair_timetable(self.cells), "repaired_timetable", ["route"])
        return table.select("route", "stop", "stop_pos", "trip_pos", "raw_time", "stop_sec")

    @cached_property
    def departures(self) -> DataFrame:
        return self.cache_small(timetable.departure_list(self.repaired))

    # Boarding and enrichment ----------------------------------------------
    @cached_property
    def boarded(self) -> DataFrame:
        """Boarded taps, partitioned by ``service_month`` (1-12) for the month reports."""
        taps = boarding.assign_boarding_stops(self.cleaned, self.departures)
        return self.keep(taps.withColumn("service_month", F.month("start_date")), "boarded_taps", ["service_month"])

    @cached_property
    def enriched(self) -> DataFrame:
        """Boarded taps with their weather: joined on reading, so jobs read only the columns they use."""
        return enrich.join_weather(self.boarded, self.weather)

    @cached_property
    def facts(self) -> DataFrame:
        """Fact rows: whole-row distinct enriched taps."""
        return enrich.fact_rows(self.boarded, self.weather)

    def facts_in(self, months: Sequence[int]) -> DataFrame:
        """Fact rows in the given months of any year; only their partitions are read."""
        return enrich.fact_rows(self.boarded.where(F.col("service_month").isin(list(months))), self.weather)

    @cached_property
    def rider_days(self) -> DataFrame:
        return self.keep(enrich.rider_day_counts(self.enriched), "rider_days")

    @cached_property
    def ridership(self) -> DataFrame:
        """route_period_ridership: one row per route and date."""
        return self.cache_small(enrich.route_period_ridership(self.rider_days))

    @cached_property
    def route_days(self) -> DataFrame:
        return self.cache_small(enrich.route_day_sessions(self.enriched))

    @cached_property
    def quartiles(self) -> tuple[float, float, float]:
        row = enrich.popularity_quartiles(self.route_days).first()
        return row["q25"], row["q50"], row["q75"]

    @cached_property
    def weather_taps(self) -> DataFrame:
        return self.cache_small(enrich.weather_tap_counts(self.boarded, self.weather))

    @cached_property
    def weekly_means(self) -> DataFrame:
        return self.cache_small(enrich.weekly_means_wide(self.weather_taps))

    @cached_property
    def imputed(self) -> DataFrame:
        """Enriched taps with measures filled from their weekly means."""
        return enrich.join_weather(self.boarded, enrich.impute_weather_weekly(self.weather, self.weekly_means))

    @cached_property
    def facts_imputed(self) -> DataFrame:
        """Fact rows with measures filled from their weekly means."""
        return enrich.join_weather(self.boarded, enrich.impute_weather_weekly(self.weather.distinct(), self.weekly_means))

    @cached_property
    def tiers(self) -> DataFrame:
        return self.cache_small(enrich.route_usage_tiers(self.cache_small(enrich.route_usage(self.enriched))))
