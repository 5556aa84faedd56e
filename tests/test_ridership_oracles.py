"""Spark jobs against independent DuckDB SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from farebox.plans import ridership as R
from farebox.plans import ridership_sql as S
from farebox.plans.stages import reset_stages

from compare import assert_same_rows, duck_views

CASES = [
    ("clean_taps", R.clean_taps, S.CLEANED_TAPS_SQL),
    ("tap_rejects", R.tap_rejects, S.TAP_REJECTS_SQL),
    ("daily_route_ridership", R.daily_route_ridership, S.DAILY_ROUTE_RIDERSHIP_SQL),
    ("late_tap_lag", R.late_tap_lag, S.LATE_TAP_LAG_SQL),
    ("load_weather", R.load_weather, S.LOAD_WEATHER_SQL),
    ("repair_timetable", R.repair_timetable, S.REPAIRED_TIMETABLE_SQL),
    ("departure_list", R.departure_list, S.DEPARTURE_LIST_SQL),
    ("assign_boarding_stops", R.assign_boarding_stops, S.BOARDED_TAPS_SQL),
    ("scheduled_route_taps", R.scheduled_route_taps, S.SCHEDULED_ROUTE_TAPS_SQL),
    ("join_weather", R.join_weather, S.ENRICHED_TAPS_SQL),
    ("calendar_features", R.calendar_features, S.CALENDAR_FEATURES_SQL),
    ("route_period_ridership", R.route_period_ridership, S.ROUTE_PERIOD_RIDERSHIP_SQL),
    ("route_period_ridership_by_year", R.route_period_ridership_by_year, S.ROUTE_PERIOD_RIDERSHIP_BY_YEAR_SQL),
    ("popularity_quartiles", R.popularity_quartiles, S.POPULARITY_QUARTILES_SQL),
    ("route_day_popularity", R.route_day_popularity, S.ROUTE_DAY_POPULARITY_SQL),
    ("seasonal_weather_means", R.seasonal_weather_means, S.SEASONAL_WEATHER_MEANS_SQL),
    ("impute_weather_weekly", R.impute_weather_weekly, S.IMPUTED_ENRICHED_TAPS_SQL),
    ("route_usage_tiers", R.route_usage_tiers, S.ROUTE_USAGE_TIERS_SQL),
    ("attach_route_tier", R.attach_route_tier, S.ATTACH_ROUTE_TIER_SQL),
    ("fact_dedupe", R.fact_dedupe, S.FACT_ROWS_SQL),
    ("trip_facts_csv", R.trip_facts_csv, S.FACT_ROWS_SQL),
    ("tap_loss_by_route", R.tap_loss_by_route, S.TAP_LOSS_BY_ROUTE_SQL),
    ("origin_destination_flows", R.origin_destination_flows, S.ORIGIN_DESTINATION_FLOWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    expected = duck_views(data_dir).execute(sql).df()
    assert_same_rows(job(spark, data_dir), expected)


def teardown_module(module):
    reset_stages()
