"""Session settings, shared work folders and size checks used by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A dimension (weather days, timetable minutes, weekly means) is broadcast only
# when a count shows it has at most this many rows; above it the join shuffles.
BROADCAST_ROW_LIMIT = 2_000_000


def build_session(
    app_name: str = "farebox",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Create or get a session with the settings the jobs are written for.

    ``checkpoint_dir`` is applied only when the cluster has not named one;
    on a cluster it must be a shared folder (HDFS, object store)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one written table of this run.

    Tables are never written over an existing path: each call returns a new
    folder below ``<spark.checkpoint.dir>/farebox/<application id>/``."""
    root = shared_root(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for written tables"
        )
    app = spark.sparkContext.applicationId
    return f"{root}/farebox/{app}/{name}-{uuid.uuid4().hex[:12]}"


def write_and_reload(df: DataFrame, spark: SparkSession, name: str, partition_by=None) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh shared folder and read it back.

    This both keeps the stage as a table and cuts the lineage, so a lost
    executor re-reads the table instead of recomputing the upstream plan."""
    path = work_dir(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # With its own schema and order: partition values would else be guessed ("007" as 7) and come last.
    return spark.read.schema(df.schema).parquet(path).select(*(F.col(f"`{c}`") for c in df.columns))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for a side whose row count is checked first.

    Above ``limit`` the side is returned unchanged and the join falls back to
    a shuffle join (AQE may still pick a broadcast at runtime)."""
    if df.count() <= limit:
        return F.broadcast(df)
    return df


def ship_code_with_tasks() -> None:
    """Pickle this package's functions by value into Python tasks.

    Grouped pandas jobs (silhouette blocks, forecasting) then run on
    executors that do not have the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["farebox"])
