"""Report jobs against independent DuckDB SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from farebox.plans import reports as P
from farebox.plans import reports_sql as S
from farebox.plans.stages import reset_stages

from compare import assert_same_rows, duck_views

CASES = [
    ("route_filter_taps", P.route_filter_taps, S.ROUTE_FILTER_TAPS_SQL),
    ("month_filter_taps", P.month_filter_taps, S.MONTH_FILTER_TAPS_SQL),
    ("week_lookup", P.week_lookup, S.WEEK_LOOKUP_SQL),
    ("distinct_keys", P.distinct_keys, S.DISTINCT_KEYS_SQL),
    ("date_span", P.date_span, S.DATE_SPAN_SQL),
    ("rider_trip_counts", P.rider_trip_counts, S.RIDER_TRIP_COUNTS_SQL),
    ("rider_frequency_bands", P.rider_frequency_bands, S.RIDER_FREQUENCY_BANDS_SQL),
    ("rider_frequency_bands_by_route", P.rider_frequency_bands_by_route, S.RIDER_FREQUENCY_BANDS_BY_ROUTE_SQL),
    ("stop_boardings", P.stop_boardings, S.STOP_BOARDINGS_SQL),
    ("stop_boardings_by_route", P.stop_boardings_by_route, S.STOP_BOARDINGS_BY_ROUTE_SQL),
    ("weekly_trend", P.weekly_trend, S.WEEKLY_TREND_SQL),
    ("monthly_trend", P.monthly_trend, S.MONTHLY_TREND_SQL),
    ("weekly_trend_by_route", P.weekly_trend_by_route, S.WEEKLY_TREND_BY_ROUTE_SQL),
    ("top_routes", P.top_routes, S.TOP_ROUTES_SQL),
    ("hourly_bus_load", P.hourly_bus_load, S.HOURLY_BUS_LOAD_SQL),
    ("mean_hourly_load", P.mean_hourly_load, S.MEAN_HOURLY_LOAD_SQL),
    ("route_hourly_bus_load", P.route_hourly_bus_load, S.ROUTE_HOURLY_BUS_LOAD_SQL),
]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    expected = duck_views(data_dir).execute(sql).df()
    assert_same_rows(job(spark, data_dir), expected)


def test_stop_boardings_are_ordered(spark, sf_small):
    rows = P.stop_boardings(spark, sf_small).collect()
    keys = [(-r["boardings"], r["boarding_stop"]) for r in rows]
    assert keys == sorted(keys)


def teardown_module(module):
    reset_stages()
