"""The transit app's tap log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.config import shared_root, write_and_reload
from farebox.schemas import TAP_LOG_SCHEMA
from farebox.sources.sinks import read_csv


def tap_log_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/tap_log.parquet"


def spread_narrow_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    A small export can be one Parquet row group, which Spark reads as one
    task. Filters are pushed below a plain ``repartition``, so parsing and
    validation would still run in that one task; instead the rows are dealt
    round-robin into a table in the shared folder and read back, one split
    per core. A large log already has a split per file block and is
    returned unchanged."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    if shared_root(spark):
        return write_and_reload(df.repartition(cores), spark, "tap_log_spread")
    return df.repartition(cores)


def read_tap_log(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Raw tap rows with the export's schema applied, never inferred.

    ``fmt`` may be ``parquet`` (``<data_dir>/tap_log.parquet``) or ``csv``
    (a headed CSV export at ``<data_dir>/tap_log.csv``)."""
    if fmt == "csv":
        df = read_csv(spark, f"{data_dir.rstrip('/')}/tap_log.csv", TAP_LOG_SCHEMA)
    else:
        df = spark.read.schema(TAP_LOG_SCHEMA).parquet(tap_log_path(data_dir))
    return spread_narrow_scan(df)
