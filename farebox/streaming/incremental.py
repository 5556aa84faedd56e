"""Incremental upsert of the route-day ridership table, one log batch at a time.

The tap log arrives in batches cut by ``logged_at`` ranges, in order. Each
batch is applied with ``apply_batch``:

1. its valid, in-service, non-Sunday taps are written as a new folder of the
   table's tap store, in the order of their service dates, so each file and row
   group spans few dates;
2. a batch changes only the rider-route-days it has taps of. Their earlier taps are
   looked up among the stored taps of those days, and the repeat-tap rule is applied
   with and without the new taps, so a late tap can lower a day's count;
3. the new table is the previous snapshot plus the difference of the two counts (a
   route-day without kept taps has no row); it is written as a new snapshot folder;
4. a progress row (sequence, ``logged_at`` range, tap folder and its service
   dates, snapshot folder) is appended last. That row is the commit: readers and later
   batches only see folders named by committed rows, so a batch that failed
   half-way leaves nothing visible, and rerunning a committed range is a
   no-op.

The route-day table is bounded by routes x service days, so rewriting it per
batch is cheap next to the taps. Few taps come late, so few earlier ones are counted again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from farebox.config import broadcast_if_small
from farebox.operators.cleaning import daily_route_ridership, debounce_taps, drop_weekdays, service_hours, valid_taps

PROGRESS_SCHEMA = (
    "seq INT, lo TIMESTAMP_NTZ, hi TIMESTAMP_NTZ, taps_folder STRING, days ARRAY<DATE>, snapshot_folder STRING"
)
RIDER_DAY = ["user_id", "route", "start_date"]
TABLE_SCHEMA = "route STRING, start_date DATE, taps BIGINT, riders BIGINT"


def progress(spark: SparkSession, table_dir: str) -> DataFrame:
    """Committed batches, one row each."""
    try:
        return spark.read.schema(PROGRESS_SCHEMA).parquet(f"{table_dir}/progress")
    except AnalysisException:
        return spark.createDataFrame([], PROGRESS_SCHEMA)


def _committed(spark: SparkSession, table_dir: str) -> list:
    return sorted(progress(spark, table_dir).collect(), key=lambda r: r["seq"])


def _snapshot(spark: SparkSession, done: list) -> DataFrame:
    if not done:
        return spark.createDataFrame([], TABLE_SCHEMA)
    return spark.read.schema(TABLE_SCHEMA).parquet(done[-1]["snapshot_folder"])


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The route-day table as of the last committed batch."""
    return _snapshot(spark, _committed(spark, table_dir))


def apply_batch(spark: SparkSession, table_dir: str, batch: DataFrame, lo, hi) -> bool:
    """Upsert the route-days of one batch of log rows with ``lo <= logged_at < hi``.

    Returns False when this range was already committed (nothing is done).
    Ranges must come in order: one starting before the last committed end
    is refused."""
    done = _committed(spark, table_dir)
    if any(r["lo"] == lo and r["hi"] == hi for r in done):
        return False
    if done and lo < done[-1]["hi"]:
        raise ValueError(f"range [{lo}, {hi}) overlaps the committed log up to {done[-1]['hi']}")

    tag = uuid.uuid4().hex[:12]
    taps_folder = f"{table_dir}/taps/{tag}"
    in_range = batch.filter((F.col("logged_at") >= F.lit(lo)) & (F.col("logged_at") < F.lit(hi)))
    valid = drop_weekdays(service_hours(valid_taps(in_range)))
    valid.hint("rebalance", "start_date").sortWithinPartitions("start_date").write.mode("errorifexists").parquet(taps_folder)

    # With the schema given, a batch without a single valid tap reads as an empty table.
    new = spark.read.schema(valid.schema).parquet(taps_folder)
    days = [r["start_date"] for r in new.select("start_date").distinct().collect()]
    counts = daily_route_ridership(debounce_taps(new))
    shared = {day for r in done for day in r["days"]}.intersection(days)
    if shared:
        # Days that earlier batches have too are bounded by the lateness window, so the list is short.
        again = F.col("start_date").isin(sorted(shared))
        riders = new.where(again).select(*RIDER_DAY).distinct()
        folders = [r["taps_folder"] for r in done if not shared.isdisjoint(r["days"])]
        stored = spark.read.schema(valid.schema).parquet(*folders).where(again)
        earlier = stored.join(broadcast_if_small(riders), RIDER_DAY, "left_semi").persist()
        replaced = daily_route_ridership(debounce_taps(earlier)).withColumns({c: -F.col(c) for c in ("taps", "riders")})
        counts = daily_route_ridership(debounce_taps(new.unionByName(earlier))).unionByName(replaced)

    table = _snapshot(spark, done).unionByName(counts).groupBy("route", "start_date").agg(*(F.sum(c).alias(c) for c in ("taps", "riders")))
    snapshot_folder = f"{table_dir}/snapshots/snap-{tag}"
    table.filter(F.col("taps") > 0).write.mode("errorifexists").parquet(snapshot_folder)
    if shared:
        earlier.unpersist()

    seq = (done[-1]["seq"] + 1) if done else 1
    commit = spark.createDataFrame([(seq, lo, hi, taps_folder, days, snapshot_folder)], PROGRESS_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(f"{table_dir}/progress")
    return True
