"""Segmentation checked against brute force on small profiles the tests build."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from farebox.plans import segments as G
from farebox.plans.stages import reset_stages


def _brute_silhouette(x: np.ndarray, lab: np.ndarray) -> float:
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        m = max(a, b)
        s.append(0.0 if m == 0 else (b - a) / m)
    return float(np.mean(s))


def _labelled(spark, x, lab):
    rows = [(i, [float(v) for v in xi], [int(c)]) for i, (xi, c) in enumerate(zip(x, lab))]
    return spark.createDataFrame(rows, "user_id BIGINT, features ARRAY<DOUBLE>, _labels ARRAY<INT>")


def test_segmentation_jobs_on_tables(spark, sf_small):
    assignments = G.rider_segments(spark, sf_small)
    prof = G.rider_profile(spark, sf_small)
    joined = prof.join(assignments, "user_id").orderBy("user_id").collect()
    x = np.array([r["features"] for r in joined], float)
    lab = np.array([r["cluster"] for r in joined])
    assert len(joined) == prof.count()
    sil = G.segment_silhouette(spark, sf_small).first()["silhouette"]
    assert abs(sil - _brute_silhouette(x, lab)) < 1e-9
    means = {c: x[lab == c].mean(0) for c in set(lab)}
    inertia = sum(((x[lab == c] - m) ** 2).sum() for c, m in means.items())
    assert abs(G.segment_inertia(spark, sf_small).first()["inertia"] - inertia) < 1e-6 * max(1, inertia)
    summary = G.segment_summary(spark, sf_small).collect()
    facts = G.stages(spark, sf_small).facts.count()
    assert sum(r["riders"] for r in summary) == len(joined)
    assert sum(r["taps"] for r in summary) == facts
    approx = G.approx_segment_silhouette(spark, sf_small).first()
    assert approx["sampled"] == len(joined) and abs(approx["silhouette_approx"] - sil) < 1e-9
    hourly_all = G.cohort_hourly_load(spark, sf_small).collect()
    from farebox.plans import reports

    assert [tuple(r) for r in hourly_all] == [tuple(r) for r in reports.hourly_bus_load(spark, sf_small).collect()]


def test_profiles_count_taps_by_route_and_daypart(spark, odd_dir):
    facts = G.stages(spark, odd_dir).facts.select("user_id", "route", "start_sec").toPandas()
    routes = sorted(set(facts["route"]))
    parts = {"mornings": range(7, 12), "midday": range(12, 18), "evenings": range(18, 24)}
    hours = facts["start_sec"] // 3600
    expected = {}
    for user, taps in facts.groupby("user_id"):
        own = hours[taps.index]
        expected[user] = [(taps["route"] == r).sum() for r in routes] + [own.isin(part).sum() for part in parts.values()]
    assert {r["user_id"]: r["features"] for r in G.rider_profile(spark, odd_dir).collect()} == expected
    dayparts = G.rider_daypart_counts(spark, odd_dir).collect()
    assert {r["user_id"]: [r[part] for part in parts] for r in dayparts} == {u: v[-3:] for u, v in expected.items()}


def test_taps_of_a_busy_account_are_spread_over_tasks(spark):
    """A made-up table in which one account holds most taps, joined with too many riders to broadcast."""
    taps = spark.range(400_000).select(F.when(F.col("id") % 4 > 0, 7).otherwise(F.col("id")).alias("user_id"), F.sha2(F.col("id").cast("string"), 256).alias("tap"))
    riders = spark.range(0, 400_000, 2).select(F.col("id").alias("user_id")).union(spark.range(7, 8))
    changes = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1MB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2MB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        found = G.taps_of(taps.repartition(8), riders, broadcast_limit=0)
        assert len(found.collect()) == 400_000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def teardown_module(module):
    reset_stages()
