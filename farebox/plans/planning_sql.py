"""Reference SQL (DuckDB dialect) for the planning jobs."""

from farebox.plans.ridership_sql import _WEATHER, BOARDED_BASE, CLEANED_TAPS_BASE, _with

SCHEDULED_TRIP_BOARDINGS_SQL = _with(*BOARDED_BASE) + """
, ridden AS (
  SELECT p.route, p.start_date, dep.stop_sec FROM probes p ASOF JOIN departures dep ON p.route = dep.route AND p.probe <= dep.stop_sec
)
, owners AS (
  SELECT route, stop_sec, trip_pos FROM repaired WHERE stop_sec IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY route, stop_sec ORDER BY stop_pos DESC, trip_pos) = 1
)
, per_trip AS (SELECT route, trip_pos, count(*) AS n FROM ridden JOIN owners USING (route, stop_sec) GROUP BY ALL)
, days AS (SELECT route, count(DISTINCT start_date) AS days FROM ridden GROUP BY route)
, trips AS (SELECT route, trip_pos, min(stop_sec) AS first_sec FROM repaired WHERE stop_sec IS NOT NULL GROUP BY ALL)
SELECT route, trip_pos, first_sec, coalesce(n, 0) AS boardings, coalesce(days, 0) AS days,
  CASE WHEN days > 0 THEN coalesce(n, 0) / days END AS mean_boardings
FROM trips LEFT JOIN per_trip USING (route, trip_pos) LEFT JOIN days USING (route)"""

SHARED_ACCOUNTS_SQL = _with(*CLEANED_TAPS_BASE) + """
, named AS (SELECT user_id, start_date, start_sec, lower(trim(route)) AS route FROM cleaned)
, marked AS (
  SELECT user_id, EXISTS (
    SELECT 1 FROM named o WHERE o.user_id = n.user_id AND o.start_date = n.start_date AND o.route <> n.route
      AND o.start_sec > n.start_sec - 300 AND o.start_sec < n.start_sec + 300) AS clash
  FROM named n
)
SELECT user_id, count(*) AS taps, count(*) FILTER (WHERE clash) AS clashes, count(*) FILTER (WHERE clash) / count(*) AS share
FROM marked GROUP BY user_id HAVING bool_or(clash)"""

PRECIPITATION_EFFECT_SQL = _with(*CLEANED_TAPS_BASE, _WEATHER) + """
, skies AS (SELECT date, avg(precipitation) AS precipitation, avg(rain) AS rain, avg(snow) AS snow FROM weather GROUP BY date)
, days AS (
  SELECT route, start_date, count(*) AS taps, any_value(precipitation) AS precipitation, any_value(rain) AS rain, any_value(snow) AS snow
  FROM cleaned JOIN skies ON date = start_date GROUP BY route, start_date
)
, wet AS (
  SELECT route, start_date, taps, 'precipitation' AS condition FROM days WHERE precipitation > 0
  UNION ALL SELECT route, start_date, taps, 'rain' FROM days WHERE rain > 0
  UNION ALL SELECT route, start_date, taps, 'snow' FROM days WHERE snow > 0
)
, compared AS (
  SELECT w.*, (SELECT avg(d.taps) FROM days d WHERE d.route = w.route AND dayofweek(d.start_date) = dayofweek(w.start_date)
    AND date_trunc('month', d.start_date) = date_trunc('month', w.start_date)
    AND d.precipitation <= 0 AND d.rain <= 0 AND d.snow <= 0) AS expected
  FROM wet w
)
SELECT route, condition, count(*) AS days, avg(taps) AS mean_taps, avg(expected) AS expected_taps, avg(taps) / avg(expected) AS ratio
FROM compared WHERE expected IS NOT NULL GROUP BY ALL"""
