"""Trip facts, tiers, segments without riders and rider retention, checked with pandas."""

from __future__ import annotations

import datetime as dt

import pytest

from farebox.operators.cleaning import rider_retention
from farebox.plans import reports, ridership, segments
from farebox.plans.stages import reset_stages, stages


def test_trip_facts_repeat_no_row_and_fill_gaps(spark, odd_dir):
    facts = ridership.build_trip_facts(spark, odd_dir)
    assert len(facts.columns) == 58
    rows = facts.count()
    assert rows == facts.distinct().count()
    # Weather rows that differ only in a filled gap may fall together, so no more than the fact rows.
    assert 0 < rows <= ridership.fact_dedupe(spark, odd_dir).count()
    gaps = facts.where("avg_temperature is null and avg_weekly_temperature is not null")
    assert gaps.isEmpty()


def test_month_reports_read_only_their_partitions(spark, odd_dir):
    plan = reports.month_filter_taps(spark, odd_dir, [10])._jdf.queryExecution().toString()
    filters = [line for line in plan.splitlines() if "PartitionFilters" in line and "service_month" in line]
    assert any("10" in line.split("PartitionFilters")[1] for line in filters)


def test_each_tier_has_its_routes(spark, odd_dir):
    usage = ridership.route_usage_tiers(spark, odd_dir).toPandas()
    for tier, routes in usage.groupby("overall_popularity"):
        found = ridership.routes_in_tier(spark, odd_dir, tier)
        assert found.columns == list(usage.columns)
        assert {r["route"] for r in found.collect()} == set(routes["route"])


def test_sparse_rider_counts(spark, odd_dir):
    facts = stages(spark, odd_dir).facts.select("user_id", "route", "boarding_stop").toPandas()
    for job, key in ((segments.rider_route_counts, "route"), (segments.rider_stop_counts, "boarding_stop")):
        found = job(spark, odd_dir).toPandas()
        expected = facts.groupby(["user_id", key]).size()
        assert found.set_index(list(found.columns[:2])).iloc[:, 0].to_dict() == expected.to_dict()


def test_ridership_without_segments(spark, odd_dir):
    facts = stages(spark, odd_dir).facts.select("user_id", "route").toPandas()
    clusters = segments.rider_segments(spark, odd_dir).toPandas().set_index("user_id")["cluster"]
    found = segments.ridership_without_segments(spark, odd_dir, [0, 2, 99]).toPandas().set_index("route")
    assert set(found.index) == set(facts["route"])
    kept = facts[~facts["user_id"].map(clusters).isin([0, 2])]
    for route, row in found.iterrows():
        whole, left = facts[facts["route"] == route], kept[kept["route"] == route]
        assert (row["taps"], row["riders"]) == (len(whole), whole["user_id"].nunique())
        assert (row["taps_left"], row["riders_left"]) == (len(left), left["user_id"].nunique())
        assert row["pct_left"] == pytest.approx(100 * len(left) / len(whole))
    assert (segments.ridership_without_segments(spark, odd_dir, range(8)).toPandas()["taps_left"] == 0).all()
    nothing = segments.ridership_without_segments(spark, odd_dir, []).toPandas()
    assert (nothing["taps_left"] == nothing["taps"]).all()


def test_rider_retention_counts_idle_months(spark):
    day = dt.date
    taps = [(1, day(2021, 1, 5)), (2, day(2021, 1, 31)), (1, day(2021, 3, 1)), (1, day(2021, 3, 9)), (3, day(2021, 3, 2))]
    found = rider_retention(spark.createDataFrame(taps, "user_id long, start_date date")).orderBy("first_month", "month")
    assert [tuple(r) for r in found.collect()] == [
        (day(2021, 1, 1), day(2021, 1, 1), 2, 2, 1.0),
        (day(2021, 1, 1), day(2021, 2, 1), 2, 0, 0.0),
        (day(2021, 1, 1), day(2021, 3, 1), 2, 1, 0.5),
        (day(2021, 3, 1), day(2021, 3, 1), 1, 1, 1.0),
    ]
    assert rider_retention(spark.createDataFrame([], "user_id long, start_date date")).isEmpty()


def teardown_module(module):
    reset_stages()
