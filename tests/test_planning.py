"""Planning jobs against SQL, and on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.operators import boarding, riding
from farebox.plans import planning
from farebox.plans import planning_sql as S
from farebox.plans.stages import reset_stages, stages

from compare import assert_same_rows, duck_views

CASES = [
    ("scheduled_trip_boardings", planning.scheduled_trip_boardings, S.SCHEDULED_TRIP_BOARDINGS_SQL),
    ("shared_accounts", planning.shared_accounts, S.SHARED_ACCOUNTS_SQL),
    ("precipitation_effect", planning.precipitation_effect, S.PRECIPITATION_EFFECT_SQL),
]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck_views(data_dir).execute(sql).df())


def test_every_boarded_tap_counts_for_one_trip(spark, sf_small):
    total = planning.scheduled_trip_boardings(spark, sf_small).agg(F.sum("boardings")).first()[0]
    assert total == stages(spark, sf_small).boarded.count()


def test_next_departure_at_any_second(spark):
    times = {"a": [0, 59, 60, 3599, 3630, 7200], "b": [30]}
    departures = [(r, t, f"{r}{t}") for r, ts in times.items() for t in ts]
    probes = [(r, p) for r in "abc" for p in [*range(0, 130), 3598.5, 3599.0, 3599.5, 3600.0, 3630.5, 7199.9, 7200.0, 7200.5]]
    found = boarding.next_departure(
        spark.createDataFrame([(r, float(p)) for r, p in probes], "route string, at double"),
        spark.createDataFrame(departures, "route string, stop_sec int, stop string"),
        F.col("at"),
    )
    expected = {}
    for r, p in probes:
        later = [t for t in times.get(r, []) if t >= p]
        if later:
            expected[r, float(p)] = min(later)
    rows = found.collect()
    assert {(r["route"], r["at"]): r["stop_sec"] for r in rows} == expected
    assert all(r["stop"] == f"{r['route']}{r['stop_sec']}" for r in rows)


def test_shared_accounts_at_the_limit(spark):
    day = dt.date(2021, 3, 1)
    taps = [(1, "A", 28800), (1, "B", 29099), (1, "A", 29399), (2, "A", 28800), (2, " a ", 28801), (3, "A", 28800), (3, "B", 28800), (3, "B", 28800)]
    rows = spark.createDataFrame([(u, r, day, s) for u, r, s in taps], "user_id long, route string, start_date date, start_sec int")
    found = {r["user_id"]: (r["taps"], r["clashes"]) for r in riding.shared_accounts(rows).collect()}
    assert found == {1: (3, 2), 3: (3, 3)}


def test_popularity_is_predicted_on_unseen_dates(spark, sf_small):
    found = planning.daily_popularity_prediction(spark, sf_small).toPandas()
    train, test = found[found["split"] == "train"], found[found["split"] == "test"]
    assert not set(train["date"]) & set(test["date"]) and train["predicted"].isna().all()
    assert test["predicted"].isin(set(train["actual"])).all()
    usual = train.groupby("route")["actual"].agg(lambda labels: labels.mode().min())
    baseline = (test["route"].map(usual) == test["actual"]).mean()
    assert (test["predicted"] == test["actual"]).mean() >= baseline - 2 / math.sqrt(len(test))


def teardown_module(module):
    reset_stages()
