"""Streaming tap cleaning with late data and a maintained route-day table.

The tap log arrives as files in ``logged_at`` order; a tap can reach the log
up to ``lateness_days`` after it happened, and re-sent copies arrive again
later. The stream applies the batch rules of ``operators.cleaning``:

* invalid rows go to a quarantine sink, once per arriving row;
* valid, in-service, non-Sunday taps feed a stateful operator
  (``applyInPandasWithState``). One group holds a service day's taps of one part of
  the riders, so a micro-batch meets few groups and each is handled as a whole table.
  Its state keeps, for every second in which a rider tapped on a route, the tap with
  the largest ``object_id``: lower ids at the same second are removed by the repeat
  rule for good, and so are their re-sent copies.
* whenever a rider-route-day receives taps, its whole kept set is emitted again
  with a higher version number. A late tap may drop a tap kept earlier, or be
  dropped itself; a re-sent copy changes nothing.

The kept sets go to a Parquet file sink. The file sink and the checkpoint
commit output and progress together, so a restarted query neither loses nor
repeats rows. Readers take the latest version of every key; the route-day
table is an aggregation of that.

Files may bring rows out of ``logged_at`` order: the watermark trails the newest
row by ``lateness_days``. A tap that was logged more than ``lateness_days`` after
its service day goes to the quarantine as ``too_late``. So once the watermark has
passed that span, no tap of the day can come any more, and the day's state goes.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from farebox.config import ship_code_with_tasks
from farebox.operators.cleaning import REPEAT_TAP_GAP_SEC, drop_weekdays, service_hours, valid_taps, validate_taps
from farebox.schemas import CLEAN_TAP_COLUMNS, TAP_LOG_SCHEMA

KEY = ["user_id", "route", "start_date"]
TAP_COLUMNS = ["user_id", "route", "start_sec", "object_id", "session_id"]
STATE_SCHEMA = "taps BINARY, version INT"
KEPT_COLUMNS = ["user_id", "route", "start_date", "version", "session_id", "start_sec"]
KEPT_SCHEMA = "user_id BIGINT, route STRING, start_date DATE, version INT, session_id BIGINT, start_sec INT"
DAY_MS = 86_400_000
# Groups that a service day's riders are dealt into. More of them make smaller groups.
DAY_PARTS = 4


def tap_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The tap log as a stream of Parquet files, with its explicit schema.

    Files are taken oldest first; ``files_per_trigger`` bounds a micro-batch."""
    reader = spark.readStream.schema(TAP_LOG_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def days_until_logged(service_day: str) -> Column:
    """Days from the service day to the day on which the tap was logged."""
    return F.datediff(F.to_date("logged_at"), F.col(service_day))


def stream_rejects(stream: DataFrame, lateness_days: int) -> DataFrame:
    """Invalid rows, and valid ones logged too late, with the reason."""
    # A tap of the last evening hour may be logged after midnight, hence the extra day.
    late = F.when(days_until_logged("tap_date") > lateness_days + 1, "too_late")
    rows = validate_taps(stream).withColumn("reason", F.coalesce("reason", late))
    return rows.filter(F.col("reason").isNotNull()).select("object_id", "start_date", "start_time", "reason")


def kept_taps(taps: pd.DataFrame, arrived: np.ndarray, gap: int = REPEAT_TAP_GAP_SEC) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Of one service day, the last tap of every rider, route and second, and the taps kept of
    those riders and routes that have a tap marked in ``arrived``.

    A tap is kept when the rider's next tap on the route is ``gap`` seconds or more later."""
    route = pd.factorize(taps["route"])[0]
    order = np.lexsort((taps["object_id"], taps["start_sec"], route, taps["user_id"]))
    taps, route, arrived = taps.take(order), route[order], arrived[order]
    user, second = taps["user_id"].to_numpy(), taps["start_sec"].to_numpy()
    same = (user[1:] == user[:-1]) & (route[1:] == route[:-1])
    wait = second[1:] - second[:-1]
    last = np.append(~(same & (wait == 0)), True)
    kept = np.append(~(same & (wait < gap)), True)
    ridden = np.cumsum(np.append(0, ~same))
    changed = np.bincount(ridden, arrived)[ridden] > 0
    return taps[last], taps[kept & changed]


def _make_state_fn(lateness_days: int, gap: int):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        start_date = key[0]
        if state.hasTimedOut:
            state.remove()
            return
        parts, known, version = [pdf[TAP_COLUMNS] for pdf in batches], 0, 0
        if state.exists:
            stored, version = state.get
            parts.insert(0, pd.read_feather(io.BytesIO(stored)))
            known = len(parts[0])
        taps = pd.concat(parts, ignore_index=True)
        taps, changed = kept_taps(taps, np.arange(len(taps)) >= known, gap)
        version += 1
        stored = io.BytesIO()
        taps.reset_index(drop=True).to_feather(stored)
        state.update((stored.getvalue(), version))
        day_ms = int(pd.Timestamp(start_date).value // 1_000_000)
        state.setTimeoutTimestamp(day_ms + (lateness_days + 2) * DAY_MS)
        yield changed.assign(start_date=start_date, version=np.int32(version))[KEPT_COLUMNS]

    return update


def kept_versions(
    stream: DataFrame, lateness_days: int = 60, gap: int = REPEAT_TAP_GAP_SEC, day_parts: int = DAY_PARTS
) -> DataFrame:
    """Stream of kept sets: every change of a rider-route-day, versioned."""
    ship_code_with_tasks()
    # Event time must be a zoned timestamp; the log's local time is read as UTC,
    # the session zone the jobs run in, and timeouts use the same clock.
    taps = (
        drop_weekdays(service_hours(valid_taps(stream)))
        .filter(days_until_logged("start_date") <= lateness_days + 1)
        .withColumn("_event_time", F.to_utc_timestamp(F.col("logged_at").cast("timestamp"), "UTC"))
        .withWatermark("_event_time", f"{lateness_days} days")
    )
    dealt = taps.withColumn("_part", F.pmod(F.xxhash64("user_id", "route"), F.lit(day_parts)))
    return dealt.groupBy("start_date", "_part").applyInPandasWithState(
        _make_state_fn(lateness_days, gap),
        outputStructType=KEPT_SCHEMA,
        stateStructType=STATE_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )


def start_cleaning(
    spark: SparkSession,
    stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    lateness_days: int = 60,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the two queries: quarantine of invalid or too late rows and kept sets.

    Both write Parquet file sinks under ``out_dir`` with checkpoints under
    ``checkpoint_dir``; restarting with the same folders resumes from the
    last committed micro-batch.

    The state gets no more partitions than there are cores, since every micro-batch
    opens and commits each of them. A checkpoint keeps the number it was started with."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    versions = kept_versions(stream, lateness_days)
    rejects = (
        stream_rejects(stream, lateness_days)
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/rejects")
        .option("checkpointLocation", f"{checkpoint_dir}/rejects")
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), spark.sparkContext.defaultParallelism))
        kept = (
            versions.writeStream.format("parquet")
            .option("path", f"{out_dir}/kept")
            .option("checkpointLocation", f"{checkpoint_dir}/kept")
            .outputMode("append")
            .trigger(**trigger)
            .start()
        )
    except Exception:
        rejects.stop()
        raise
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    return [rejects, kept]


def _latest(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = spark.read.parquet(f"{out_dir}/kept")
    latest = rows.groupBy(*KEY).agg(F.max("version").alias("version"))
    return rows.join(latest, [*KEY, "version"], "left_semi")


def maintained_clean_taps(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cleaned taps as the stream maintains them: latest kept set per key."""
    return _latest(spark, out_dir).select(*CLEAN_TAP_COLUMNS)


def maintained_route_day_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Boardings and distinct riders per route and day from the kept sets;
    a route-day without kept taps has no row."""
    return (
        _latest(spark, out_dir)
        .groupBy("route", "start_date")
        .agg(F.count(F.lit(1)).alias("taps"), F.countDistinct("user_id").alias("riders"))
    )


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every invalid or too late arriving row with its first failing check."""
    return spark.read.parquet(f"{out_dir}/rejects")
