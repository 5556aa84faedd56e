"""Rider segmentation jobs: profiles, K-Means segments and their scores.

The profile and the fitted segmentation are built once per session and data
folder and reused by the scoring, summary and cohort jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.config import BROADCAST_ROW_LIMIT, broadcast_if_small, write_and_reload
from farebox.operators import profiles, reports, segments
from farebox.operators.reports import DEFAULT_MONTHS
from farebox.plans.stages import Stages, stages
from farebox.schemas import FACT_ROW_COLUMNS

CLUSTER_RANGE = range(2, 11)
DEFAULT_SAMPLE = 10000


def _memo(st: Stages, key: str, build):
    cache = st.__dict__.setdefault("_segment_cache", {})
    if key not in cache:
        cache[key] = build()
    return cache[key]


def _routes(st: Stages) -> list[str]:
    return _memo(st, "routes", lambda: profiles.profile_routes(st.facts))


def _profile(st: Stages) -> DataFrame:
    return _memo(st, "profile", lambda: st.cache_small(profiles.rider_profile(st.facts, _routes(st))))


def _segmentation(st: Stages, k: int = segments.DEFAULT_K, seed: int = segments.DEFAULT_SEED):
    return _memo(st, f"seg-{k}-{seed}", lambda: segments.fit_kmeans(_profile(st), k, seed))


def _assignments(st: Stages) -> DataFrame:
    def build():
        seg = _segmentation(st)
        return write_and_reload(segments.assign_segments(_profile(st), seg), st.spark, "rider_segments")

    return _memo(st, "assignments", build)


def rider_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taps per rider and route, sparse."""
    return profiles.rider_route_counts(stages(spark, data_dir).facts)


def rider_daypart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taps per rider in the morning, mid-day and evening."""
    return profiles.rider_daypart_counts(stages(spark, data_dir).facts)


def rider_stop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taps per rider and boarding stop, sparse."""
    return profiles.rider_stop_counts(stages(spark, data_dir).facts)


def rider_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled route and daypart counts per rider, as one feature array."""
    return _profile(stages(spark, data_dir))


def rider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-Means segment (k = 8, seed 28) of every rider (written table)."""
    return _assignments(stages(spark, data_dir))


def segment_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre of each segment, one row per cluster and feature (written table)."""
    st = stages(spark, data_dir)
    seg = _segmentation(st)
    rows = segments.segment_centers(seg, profiles.feature_names(_routes(st)))
    centers = spark.createDataFrame(rows, "cluster INT, feature STRING, center DOUBLE")
    return write_and_reload(centers, spark, "segment_centers")


def segment_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squared distances of the segmentation."""
    st = stages(spark, data_dir)
    return segments.inertia(_profile(st), _assignments(st))


def _labelled(st: Stages, assignments: DataFrame) -> DataFrame:
    return _profile(st).join(assignments, "user_id").select(
        "user_id", "features", F.array(F.col("cluster")).alias("_labels")
    )


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Euclidean silhouette of the segmentation over all riders."""
    st = stages(spark, data_dir)
    scores = segments.exact_silhouette(_labelled(st, _assignments(st)), 1)
    return scores.select("silhouette")


def approx_segment_silhouette(
    spark: SparkSession, data_dir: str, m: int = DEFAULT_SAMPLE, seed: int = 7
) -> DataFrame:
    """Silhouette estimated from a seeded sample of m riders scored against all riders."""
    st = stages(spark, data_dir)
    scores, sample = segments.sampled_silhouette(_labelled(st, _assignments(st)), m, seed)
    n = sample.count()
    return scores.select(F.col("silhouette").alias("silhouette_approx"), F.lit(n).cast("long").alias("sampled"))


def select_cluster_count(spark: SparkSession, data_dir: str, ks: Sequence[int] = CLUSTER_RANGE, seed: int = 28) -> DataFrame:
    """Inertia and silhouette of K-Means for each k; the best silhouette wins."""
    st = stages(spark, data_dir)
    prof = _profile(st)
    ks = list(ks)
    segs = [_segmentation(st, k, seed) for k in ks]
    labels = F.array(*[s.assign(F.col("features")) for s in segs])
    labelled = prof.select("user_id", "features", labels.alias("_labels")).persist(StorageLevel.MEMORY_AND_DISK)
    sil = {r["lab"]: r["silhouette"] for r in segments.exact_silhouette(labelled, len(ks)).collect()}
    rows = []
    for i, (k, seg) in enumerate(zip(ks, segs)):
        assigned = labelled.select("user_id", F.col("_labels")[i].alias("cluster"))
        inertia = segments.inertia(prof, assigned).first()["inertia"]
        rows.append((k, float(inertia), float(sil.get(i, 0.0))))
    labelled.unpersist()
    best = max(rows, key=lambda r: (r[2], -r[0]))[0]
    return spark.createDataFrame(
        [(k, i, s, k == best) for k, i, s in rows], "k INT, inertia DOUBLE, silhouette DOUBLE, is_best BOOLEAN"
    )


def rider_segment_drift(spark: SparkSession, data_dir: str, cut: str = "2021-09-01") -> DataFrame:
    """Each rider's segment before the date ``cut`` and from then on.

    Segments are fitted on the riders before. Their centres are stored, and the later
    profiles are scored against the stored centres, without a new fit."""
    st = stages(spark, data_dir)
    later = F.col("date") >= F.lit(cut).cast("date")
    before, after = (profiles.rider_profile(st.facts.where(part), _routes(st)) for part in (~later, later))
    before = st.cache_small(before)
    fit = segments.fit_kmeans(before)
    centers = segments.stored_centers(fit, spark)
    known = segments.assign_segments(before, fit) if fit.centers else segments.score_riders(before, centers)
    scored = segments.score_riders(after, centers)
    return known.withColumnRenamed("cluster", "cluster_before").join(
        scored.withColumnRenamed("cluster", "cluster_after"), "user_id", "full"
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders, taps and share of all taps per segment."""
    from farebox.functions.numeric import pct_half_even

    st = stages(spark, data_dir)
    seg = _segmentation(st)
    assignments = _assignments(st)
    per_rider = st.facts.groupBy("user_id").agg(F.count(F.lit(1)).alias("taps"))
    per_cluster = per_rider.join(assignments, "user_id").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("riders"), F.sum("taps").alias("taps")
    )
    total = st.facts.count()
    grid = spark.createDataFrame([(c,) for c in range(len(seg.centers))], "cluster INT")
    joined = grid.join(per_cluster, "cluster", "left")
    riders = F.coalesce(F.col("riders"), F.lit(0)).cast("long")
    taps = F.coalesce(F.col("taps"), F.lit(0)).cast("long")
    return joined.select(
        "cluster", riders.alias("riders"), taps.alias("taps"), pct_half_even(taps, F.lit(total), 2).alias("pct_taps")
    )


def taps_of(taps: DataFrame, riders: DataFrame, broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The taps of the given riders, each once.

    With more riders than ``broadcast_limit`` both sides are shuffled by rider; adaptive
    execution then splits the partition of an account that holds very many taps."""
    return taps.join(broadcast_if_small(riders.select("user_id"), broadcast_limit), "user_id", "left_semi")


def _cohort(st: Stages, facts: DataFrame, clusters: Sequence[int] | None) -> DataFrame:
    assignments = _assignments(st)
    if clusters is not None:
        assignments = assignments.filter(F.col("cluster").isin(list(clusters)))
    return taps_of(facts, assignments)


def cohort_taps(spark: SparkSession, data_dir: str, clusters: Sequence[int] | None = None) -> DataFrame:
    """Fact rows of the riders in the given segments (default: all)."""
    st = stages(spark, data_dir)
    return _cohort(st, st.facts, clusters).select(*FACT_ROW_COLUMNS)


def cohort_hourly_load(
    spark: SparkSession, data_dir: str, clusters: Sequence[int] | None = None, months: Sequence[int] = DEFAULT_MONTHS
) -> DataFrame:
    """Hourly riders per bus in the given months for the riders of the given segments."""
    st = stages(spark, data_dir)
    return reports.hourly_bus_load(spark, _cohort(st, st.facts_in(months), clusters))


def ridership_without_segments(spark: SparkSession, data_dir: str, drop: Sequence[int] = (0, 2, 3, 6)) -> DataFrame:
    """Each route's taps and riders, and what is left of them without the riders of the
    segments in ``drop``; routes that keep nothing stay, with zeros."""
    st = stages(spark, data_dir)
    # Counted by rider first, so the taps of a shared account meet its segment as one row per route.
    per_rider = st.facts.groupBy("route", "user_id").agg(F.count(F.lit(1)).alias("n"))
    left = ~F.col("cluster").isin(list(drop))
    return (
        per_rider.join(_assignments(st).select("user_id", "cluster"), "user_id", "left")
        .groupBy("route")
        .agg(
            F.sum("n").alias("taps"),
            F.count("user_id").alias("riders"),
            F.coalesce(F.sum(F.when(left, F.col("n"))), F.lit(0)).alias("taps_left"),
            F.count(F.when(left, F.col("user_id"))).alias("riders_left"),
        )
        .withColumn("pct_left", F.lit(100.0) * F.col("taps_left") / F.col("taps"))
    )
