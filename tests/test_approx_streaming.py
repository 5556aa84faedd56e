"""Approximate jobs against their exact versions, and the streaming and
incremental cleaning against the batch job on small logs the tests build."""

from __future__ import annotations

import datetime as dt
import numpy as np
import pytest

from farebox.config import work_dir
from farebox.operators import cleaning
from farebox.plans import ridership as R
from farebox.plans.stages import reset_stages, stages
from farebox.schemas import TAP_LOG_SCHEMA
from farebox.streaming import clean, incremental


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_approx_riders_within_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {(r["route"], r["start_date"]): (r["taps"], r["riders"]) for r in R.daily_route_ridership(spark, data_dir).collect()}
    approx = R.approx_route_day_riders(spark, data_dir).collect()
    assert len(approx) == len(exact)
    rel = []
    for r in approx:
        taps, riders = exact[(r["route"], r["start_date"])]
        assert r["taps"] == taps
        assert abs(r["riders_approx"] - riders) <= max(1, 0.1 * riders)
        rel.append(abs(r["riders_approx"] - riders) / riders)
    assert np.mean(rel) <= 0.03


def test_approx_riders_ignore_partitioning(spark, sf_small):
    cleaned = stages(spark, sf_small).cleaned
    a = sorted(map(tuple, cleaning.approx_route_day_riders(cleaned).collect()))
    b = sorted(map(tuple, cleaning.approx_route_day_riders(cleaned.repartition(5, "user_id")).collect()))
    assert a == b


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_approx_quartiles_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    st = stages(spark, data_dir)
    values = np.sort(
        st.enriched.join(st.route_days, ["route", "date"]).select("total_sessions_daily").toPandas()["total_sessions_daily"].to_numpy(float)
    )
    n = len(values)
    got = R.approx_popularity_quartiles(spark, data_dir).first()
    for q, v in zip((0.25, 0.5, 0.75), (got["q25"], got["q50"], got["q75"])):
        assert v in set(values)
        lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
        # Some rank of the value lies within 0.01 n of q n.
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def _tap(oid, user, route, day, clock, logged, session=None):
    return (oid, session if session is not None else oid, user, route, day, clock, logged)


# Made-up tap log rows: one rider's taps arriving late, a re-sent copy, an
# invalid clock text and a Sunday tap.
EARLY = [
    _tap(1, 7, "R1", "2021-03-02", "08:00:00", dt.datetime(2021, 3, 2, 8, 1)),
    _tap(2, 7, "R1", "2021-03-02", "08:10:00", dt.datetime(2021, 3, 2, 8, 11)),
    _tap(3, 8, "R1", "2021-03-02", "09:00:00", dt.datetime(2021, 3, 2, 9, 1)),
    _tap(4, 9, "R2", "2021-03-02", "25:00:00", dt.datetime(2021, 3, 2, 9, 2)),
    _tap(5, 9, "R2", "2021-03-07", "10:00:00", dt.datetime(2021, 3, 7, 10, 1)),
]
LATE = [
    # Arrives weeks later and removes the kept 08:00:00 tap (gap 120 s).
    _tap(6, 7, "R1", "2021-03-02", "08:02:00", dt.datetime(2021, 4, 20, 12, 0)),
    # Re-sent copy of tap 1: adds nothing.
    _tap(1, 7, "R1", "2021-03-02", "08:00:00", dt.datetime(2021, 4, 21, 12, 0)),
    # A later tap of rider 8 within 300 s removes nothing (it comes after).
    _tap(7, 8, "R1", "2021-03-02", "09:04:00", dt.datetime(2021, 4, 22, 12, 0)),
]


def _write(spark, rows, folder):
    spark.createDataFrame(rows, TAP_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _batch_clean(spark, rows):
    return sorted(map(tuple, cleaning.clean_taps(spark.createDataFrame(rows, TAP_LOG_SCHEMA)).collect()))


def test_stream_matches_batch_and_resumes(spark):
    base = work_dir(spark, "stream-test")
    landing, out, ck = (f"{base}/{p}" for p in ("landing", "out", "ck"))
    _write(spark, EARLY, landing)
    stream = clean.tap_stream(spark, landing, files_per_trigger=1)
    for q in clean.start_cleaning(spark, stream, out, ck):
        q.awaitTermination()
    assert sorted(map(tuple, clean.maintained_clean_taps(spark, out).collect())) == _batch_clean(spark, EARLY)

    # Stop, let late rows arrive, restart from the same checkpoints.
    _write(spark, LATE, landing)
    stream = clean.tap_stream(spark, landing, files_per_trigger=1)
    for q in clean.start_cleaning(spark, stream, out, ck):
        q.awaitTermination()
    got = sorted(map(tuple, clean.maintained_clean_taps(spark, out).collect()))
    assert got == _batch_clean(spark, EARLY + LATE)
    assert (1, 7, "R1", dt.date(2021, 3, 2), 8 * 3600) not in got

    rejects = clean.quarantine(spark, out).collect()
    assert [(r["object_id"], r["reason"]) for r in rejects] == [(4, "bad_time")]

    counts = {(r["route"], r["start_date"]): (r["taps"], r["riders"]) for r in clean.maintained_route_day_counts(spark, out).collect()}
    assert counts == {("R1", dt.date(2021, 3, 2)): (3, 2)}


def test_stream_keeps_unordered_taps_and_quarantines_too_late_ones(spark):
    base = work_dir(spark, "stream-order-test")
    landing, out, ck = (f"{base}/{p}" for p in ("landing", "out", "ck"))
    # Made up: the second file holds a tap logged weeks before those of the first, and one with a mistyped year.
    newest = [_tap(1, 7, "R1", "2021-03-30", "08:00:00", dt.datetime(2021, 3, 30, 8, 1))]
    older = [_tap(2, 7, "R1", "2021-03-02", "09:00:00", dt.datetime(2021, 3, 2, 9, 1))]
    mistyped = [_tap(3, 8, "R1", "2020-03-31", "09:00:00", dt.datetime(2021, 3, 31, 9, 1))]
    again = [_tap(4, 7, "R1", "2021-03-02", "09:01:00", dt.datetime(2021, 4, 9, 9, 1))]
    for rows in (newest, older + mistyped, again):
        _write(spark, rows, landing)
        for q in clean.start_cleaning(spark, clean.tap_stream(spark, landing, files_per_trigger=1), out, ck):
            q.awaitTermination()
    assert sorted(map(tuple, clean.maintained_clean_taps(spark, out).collect())) == _batch_clean(spark, newest + older + again)
    assert [(r["object_id"], r["reason"]) for r in clean.quarantine(spark, out).collect()] == [(3, "too_late")]


def test_stream_state_has_few_groups_for_a_day(spark):
    base = work_dir(spark, "stream-groups-test")
    # Made up: one tap each of 200 riders on one day.
    rows = [_tap(i, i, "R1", "2021-03-02", "08:00:00", dt.datetime(2021, 3, 2, 8, 1)) for i in range(200)]
    _write(spark, rows, f"{base}/landing")
    queries = clean.start_cleaning(spark, clean.tap_stream(spark, f"{base}/landing"), f"{base}/out", f"{base}/ck")
    for q in queries:
        q.awaitTermination()
    states = [p["stateOperators"][0]["numRowsTotal"] for p in queries[1].recentProgress if p["stateOperators"]]
    assert 0 < max(states) <= clean.DAY_PARTS
    assert clean.maintained_clean_taps(spark, f"{base}/out").count() == 200


def test_stream_state_has_no_more_partitions_than_cores(spark):
    base, before = work_dir(spark, "stream-partitions-test"), spark.conf.get("spark.sql.shuffle.partitions")
    _write(spark, EARLY, f"{base}/landing")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        queries = clean.start_cleaning(spark, clean.tap_stream(spark, f"{base}/landing"), f"{base}/out", f"{base}/ck")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for q in queries:
        q.awaitTermination()
    found = {p["stateOperators"][0]["numShufflePartitions"] for p in queries[1].recentProgress if p["stateOperators"]}
    assert found == {spark.sparkContext.defaultParallelism}


def test_incremental_batch_without_valid_taps(spark):
    table = work_dir(spark, "incremental-empty-test")
    sunday = [_tap(1, 7, "R1", "2021-03-07", "08:00:00", dt.datetime(2021, 3, 7, 8, 1))]
    assert incremental.apply_batch(spark, table, spark.createDataFrame(sunday, TAP_LOG_SCHEMA), dt.datetime(2021, 3, 1), dt.datetime(2021, 3, 8))
    monday = [_tap(2, 7, "R1", "2021-03-08", "08:00:00", dt.datetime(2021, 3, 8, 8, 1))]
    assert incremental.apply_batch(spark, table, spark.createDataFrame(monday, TAP_LOG_SCHEMA), dt.datetime(2021, 3, 8), dt.datetime(2021, 3, 9))
    assert list(map(tuple, incremental.current_table(spark, table).collect())) == [("R1", dt.date(2021, 3, 8), 1, 1)]


def test_incremental_upsert_matches_batch_and_rerun_is_noop(spark):
    table = work_dir(spark, "incremental-test")
    batches = [
        (EARLY, dt.datetime(2021, 3, 1), dt.datetime(2021, 4, 1)),
        (LATE, dt.datetime(2021, 4, 1), dt.datetime(2021, 5, 1)),
    ]
    seen = []
    for rows, lo, hi in batches:
        seen += rows
        assert incremental.apply_batch(spark, table, spark.createDataFrame(rows, TAP_LOG_SCHEMA), lo, hi)
        want = sorted(map(tuple, cleaning.daily_route_ridership(cleaning.clean_taps(spark.createDataFrame(seen, TAP_LOG_SCHEMA))).collect()))
        assert sorted(map(tuple, incremental.current_table(spark, table).collect())) == want
    before = sorted(map(tuple, incremental.current_table(spark, table).collect()))
    rows, lo, hi = batches[1]
    assert not incremental.apply_batch(spark, table, spark.createDataFrame(rows, TAP_LOG_SCHEMA), lo, hi)
    assert sorted(map(tuple, incremental.current_table(spark, table).collect())) == before
    assert incremental.progress(spark, table).count() == 2
    with pytest.raises(ValueError):
        incremental.apply_batch(spark, table, spark.createDataFrame(EARLY, TAP_LOG_SCHEMA), dt.datetime(2021, 3, 15), dt.datetime(2021, 6, 1))


def teardown_module(module):
    reset_stages()
