"""Reference SQL (DuckDB dialect) for the ridership jobs.

Each constant states what one job returns, written independently of the
Spark plan (plain window functions, ``ASOF JOIN``, ``quantile_cont``) over
views named ``tap_log``, ``timetable_cells`` and ``weather_daily``. The
tests run both and compare the results.
"""

# Shared steps, as WITH-clause entries ----------------------------------------

_PARSED_TAPS = r"""
parsed_taps AS (
  SELECT object_id, session_id, user_id, route, start_date AS raw_date, start_time AS raw_time, logged_at,
    CASE
      WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') AND NOT starts_with(start_date, '0000')
        THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(start_date, '\d{2}/\d{2}/\d{4}') AND substr(start_date, 7, 4) <> '0000'
        THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE)
    END AS d,
    CASE
      WHEN regexp_full_match(start_time, '\d{1,2}:[0-5]\d:[0-5]\d')
           AND CAST(split_part(start_time, ':', 1) AS INT) <= 23
        THEN CAST(split_part(start_time, ':', 1) AS INT) * 3600
           + CAST(split_part(start_time, ':', 2) AS INT) * 60
           + CAST(split_part(start_time, ':', 3) AS INT)
      WHEN regexp_full_match(start_time, '\d{1,2}:[0-5]\d:[0-5]\d (AM|PM)')
           AND CAST(split_part(start_time, ':', 1) AS INT) BETWEEN 1 AND 12
        THEN (CAST(split_part(start_time, ':', 1) AS INT) % 12
              + CASE WHEN ends_with(start_time, 'PM') THEN 12 ELSE 0 END) * 3600
           + CAST(split_part(start_time, ':', 2) AS INT) * 60
           + CAST(substr(split_part(start_time, ':', 3), 1, 2) AS INT)
    END AS s
  FROM tap_log
)"""

_VALID_TAPS = """
valid_taps AS (
  SELECT * FROM parsed_taps
  WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND route IS NOT NULL
    AND raw_date IS NOT NULL AND raw_time IS NOT NULL AND d IS NOT NULL AND s IS NOT NULL
)"""

_CLEANED_TAPS = """
one_per_object AS (
  SELECT * FROM valid_taps QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY logged_at) = 1
),
in_service AS (
  SELECT * FROM one_per_object WHERE s BETWEEN 21600 AND 82800 AND dayofweek(d) <> 0
),
with_next AS (
  SELECT *, lead(s) OVER (PARTITION BY user_id, route, d ORDER BY s, object_id) AS next_s FROM in_service
),
cleaned AS (
  SELECT session_id, user_id, route, d AS start_date, CAST(s AS INT) AS start_sec
  FROM with_next WHERE next_s IS NULL OR next_s - s >= 300
)"""

_REPAIRED = r"""
stops AS (
  SELECT sheet AS route, col_num AS stop_pos, cell AS stop FROM timetable_cells WHERE row_num = 1 AND cell IS NOT NULL
),
trip_cells AS (
  SELECT t.sheet AS route, st.stop, t.col_num AS stop_pos, t.row_num - 2 AS trip_pos, t.cell AS raw_time,
    CASE WHEN regexp_full_match(trim(t.cell), '\d{1,2}:[0-5]\d(:[0-5]\d)?')
              AND CAST(split_part(trim(t.cell), ':', 1) AS INT) <= 23
         THEN CAST(split_part(trim(t.cell), ':', 1) AS INT) * 3600
            + CAST(split_part(trim(t.cell), ':', 2) AS INT) * 60
            + COALESCE(TRY_CAST(NULLIF(split_part(trim(t.cell), ':', 3), '') AS INT), 0)
    END AS raw_sec
  FROM timetable_cells t JOIN stops st ON st.route = t.sheet AND st.stop_pos = t.col_num
  WHERE t.row_num >= 2
),
flagged AS (
  SELECT *,
    COALESCE(raw_sec IS NOT NULL
      AND max(raw_sec) OVER (PARTITION BY route, stop_pos ORDER BY trip_pos
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= 43200
      AND raw_sec // 3600 <> 12, FALSE) AS shift
  FROM trip_cells
),
repaired AS (
  SELECT route, stop, stop_pos, trip_pos, raw_time,
    CAST(CASE WHEN shift AND NOT bool_or(shift AND raw_sec + 43200 >= 86400) OVER (PARTITION BY route)
              THEN raw_sec + 43200 ELSE raw_sec END AS INT) AS stop_sec
  FROM flagged
)"""

_DEPARTURES = """
departures AS (
  SELECT route, stop_sec, arg_max(stop, stop_pos) AS stop FROM repaired WHERE stop_sec IS NOT NULL GROUP BY route, stop_sec
)"""

_BOARDED = """
probes AS (
  SELECT *, start_sec - start_sec % 60 + 120 AS probe FROM cleaned
),
boarded AS (
  SELECT p.session_id, p.user_id, p.route, p.start_date, p.start_sec, dep.stop AS boarding_stop
  FROM probes p ASOF JOIN departures dep ON p.route = dep.route AND p.probe <= dep.stop_sec
)"""

_WEATHER = r"""
weather AS (
  SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date,
    CASE WHEN isnan(max_temperature) THEN NULL ELSE max_temperature END AS max_temperature,
    CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END AS avg_temperature,
    CASE WHEN isnan(min_temperature) THEN NULL ELSE min_temperature END AS min_temperature,
    CASE WHEN isnan(max_relative_humidity) THEN NULL ELSE max_relative_humidity END AS max_relative_humidity,
    CASE WHEN isnan(avg_relative_humidity) THEN NULL ELSE avg_relative_humidity END AS avg_relative_humidity,
    CASE WHEN isnan(min_relative_humidity) THEN NULL ELSE min_relative_humidity END AS min_relative_humidity,
    CASE WHEN isnan(max_wind_speed) THEN NULL ELSE max_wind_speed END AS max_wind_speed,
    CASE WHEN isnan(avg_wind_speed) THEN NULL ELSE avg_wind_speed END AS avg_wind_speed,
    CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation,
    CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain,
    CASE WHEN isnan(snow) THEN NULL ELSE snow END AS snow,
    CASE WHEN isnan(avg_visibility) THEN NULL ELSE avg_visibility END AS avg_visibility,
    CASE WHEN regexp_full_match(sunrise_hhmm, '\d{1,2}:[0-5]\d') AND CAST(split_part(sunrise_hhmm, ':', 1) AS INT) <= 23
         THEN CAST(split_part(sunrise_hhmm, ':', 1) AS INT) END AS sunrise_hh
  FROM weather_daily
)"""

_ENRICHED = """
enriched AS (
  SELECT b.session_id, b.user_id, b.route, b.boarding_stop, b.start_sec, w.date,
    w.max_temperature, w.avg_temperature, w.min_temperature, w.max_relative_humidity,
    w.avg_relative_humidity, w.min_relative_humidity, w.max_wind_speed, w.avg_wind_speed,
    w.precipitation, w.rain, w.snow, w.avg_visibility, w.sunrise_hh
  FROM boarded b JOIN weather w ON w.date = b.start_date
)"""

_FACTS = """
facts AS (SELECT DISTINCT * FROM enriched)"""

_RIDERSHIP = """
ridership AS (
  SELECT route, date,
    count(session_id) OVER (PARTITION BY route, date) AS total_sessions_daily,
    week_of_year,
    count(session_id) OVER (PARTITION BY route, week_of_year) AS total_sessions_weekly,
    month_of_year,
    count(session_id) OVER (PARTITION BY route, month_of_year) AS total_sessions_monthly,
    user_id
  FROM (SELECT *, weekofyear(date) AS week_of_year, month(date) AS month_of_year FROM enriched)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


CLEANED_TAPS_BASE = (_PARSED_TAPS, _VALID_TAPS, _CLEANED_TAPS)
BOARDED_BASE = CLEANED_TAPS_BASE + (_REPAIRED, _DEPARTURES, _BOARDED)
ENRICHED_BASE = BOARDED_BASE + (_WEATHER, _ENRICHED)
FACTS_BASE = ENRICHED_BASE + (_FACTS,)

CLEANED_TAPS_SQL = _with(*CLEANED_TAPS_BASE) + "SELECT * FROM cleaned"

TAP_REJECTS_SQL = _with(_PARSED_TAPS) + """
SELECT object_id, raw_date AS start_date, raw_time AS start_time,
  CASE WHEN session_id IS NULL OR user_id IS NULL OR route IS NULL OR raw_date IS NULL OR raw_time IS NULL
         THEN 'missing_field'
       WHEN d IS NULL THEN 'bad_date'
       ELSE 'bad_time' END AS reason
FROM parsed_taps
WHERE session_id IS NULL OR user_id IS NULL OR route IS NULL OR raw_date IS NULL OR raw_time IS NULL
   OR d IS NULL OR s IS NULL"""

DAILY_ROUTE_RIDERSHIP_SQL = _with(*CLEANED_TAPS_BASE) + """
SELECT route, start_date, count(*) AS taps, count(DISTINCT user_id) AS riders FROM cleaned GROUP BY ALL"""

LATE_TAP_LAG_SQL = _with(_PARSED_TAPS, _VALID_TAPS) + """
, lagged AS (
  SELECT d, date_diff('second', CAST(d AS TIMESTAMP) + to_seconds(s), CAST(logged_at AS TIMESTAMP)) AS lag_sec
  FROM (SELECT DISTINCT ON (object_id) * FROM valid_taps)
)
SELECT d AS start_date, count(*) AS taps, count(*) FILTER (WHERE lag_sec > 86400) AS late_1d,
  count(*) FILTER (WHERE lag_sec > 604800) AS late_7d, max(lag_sec) AS max_lag_sec
FROM lagged GROUP BY d"""

LOAD_WEATHER_SQL = _with(_WEATHER) + "SELECT * FROM weather"

REPAIRED_TIMETABLE_SQL = _with(_REPAIRED) + "SELECT * FROM repaired"

DEPARTURE_LIST_SQL = _with(_REPAIRED, _DEPARTURES) + "SELECT * FROM departures"

BOARDED_TAPS_SQL = _with(*BOARDED_BASE) + "SELECT * FROM boarded"

SCHEDULED_ROUTE_TAPS_SQL = _with(*CLEANED_TAPS_BASE) + """
SELECT * FROM cleaned WHERE route IN (SELECT sheet FROM timetable_cells)"""

ENRICHED_TAPS_SQL = _with(*ENRICHED_BASE) + "SELECT * FROM enriched"

CALENDAR_FEATURES_SQL = _with(*CLEANED_TAPS_BASE) + """
SELECT start_date AS date, day(start_date) AS day, month(start_date) AS month, year(start_date) AS year,
  weekofyear(start_date) AS week_of_year, month(start_date) AS month_of_year,
  strftime(start_date, '%b-%Y') AS month_year,
  CASE WHEN month(start_date) IN (12, 1, 2, 3, 4) THEN 'Winter'
       WHEN month(start_date) IN (5, 6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
FROM (SELECT DISTINCT start_date FROM cleaned)"""

ROUTE_PERIOD_RIDERSHIP_SQL = _with(*ENRICHED_BASE) + """
, e AS (SELECT *, weekofyear(date) AS week_of_year, month(date) AS month_of_year FROM enriched)
, daily AS (SELECT route, date, count(session_id) AS total_sessions_daily, count(DISTINCT user_id) AS unique_users_daily,
                   any_value(week_of_year) AS week_of_year, any_value(month_of_year) AS month_of_year
            FROM e GROUP BY route, date)
, weekly AS (SELECT route, week_of_year, count(session_id) AS total_sessions_weekly,
                    count(DISTINCT user_id) AS unique_users_weekly FROM e GROUP BY ALL)
, monthly AS (SELECT route, month_of_year, count(session_id) AS total_sessions_monthly,
                     count(DISTINCT user_id) AS unique_users_monthly FROM e GROUP BY ALL)
SELECT d.route, d.date, d.total_sessions_daily, d.unique_users_daily, d.week_of_year,
  w.total_sessions_weekly, w.unique_users_weekly, d.month_of_year, m.total_sessions_monthly, m.unique_users_monthly
FROM daily d JOIN weekly w USING (route, week_of_year) JOIN monthly m USING (route, month_of_year)"""

ROUTE_PERIOD_RIDERSHIP_BY_YEAR_SQL = _with(*ENRICHED_BASE) + """
SELECT route, 'weekly' AS grain, yearweek(date) // 100 AS period_year, weekofyear(date) AS period,
  count(session_id) AS total_sessions, count(DISTINCT user_id) AS unique_users FROM enriched GROUP BY ALL
UNION ALL
SELECT route, 'monthly', year(date), month(date), count(session_id), count(DISTINCT user_id) FROM enriched GROUP BY ALL"""

POPULARITY_QUARTILES_SQL = _with(*ENRICHED_BASE) + """
, per_row AS (SELECT count(session_id) OVER (PARTITION BY route, date) AS n FROM enriched)
SELECT quantile_cont(n, 0.25) AS q25, quantile_cont(n, 0.5) AS q50, quantile_cont(n, 0.75) AS q75 FROM per_row"""

ROUTE_DAY_POPULARITY_SQL = _with(*ENRICHED_BASE) + """
, per_row AS (SELECT route, date, count(session_id) OVER (PARTITION BY route, date) AS n FROM enriched)
, q AS (SELECT quantile_cont(n, 0.25) AS q25, quantile_cont(n, 0.5) AS q50, quantile_cont(n, 0.75) AS q75 FROM per_row)
SELECT route, date, total_sessions_daily,
  CASE WHEN total_sessions_daily >= q75 THEN 'Highly Popular'
       WHEN total_sessions_daily >= q50 THEN 'Moderately Popular'
       WHEN total_sessions_daily >= q25 THEN 'Less Popular' ELSE 'Very Less Popular' END AS daily_popularity
FROM (SELECT route, date, count(session_id) AS total_sessions_daily FROM enriched GROUP BY ALL), q"""

_MEASURES = [
    "max_temperature", "avg_temperature", "min_temperature", "max_relative_humidity",
    "avg_relative_humidity", "min_relative_humidity", "max_wind_speed", "avg_wind_speed",
    "precipitation", "rain", "snow", "avg_visibility",
]


def _strip_avg(m: str) -> str:
    return m[4:] if m.startswith("avg_") else m


def _exact_mean(m: str) -> str:
    """Mean of the non-null values of m at 2 dp, halves to even, in whole numbers:
    a = sum * 10^8 and b = count * 10^6, so mean * 100 = a / b."""
    a = f"CAST(sum(CAST({m} AS DECIMAL(38,6))) * 100000000 AS HUGEINT)"
    b = f"CAST(count({m}) AS HUGEINT) * 1000000"
    q = f"({a} // ({b}) - CASE WHEN {a} % ({b}) < 0 THEN 1 ELSE 0 END)"
    r = f"({a} - {q} * ({b}))"
    return (
        f"CASE WHEN count({m}) > 0 THEN CAST({q} + CASE WHEN 2 * {r} > {b} THEN 1 "
        f"WHEN 2 * {r} = {b} AND {q} % 2 <> 0 THEN 1 ELSE 0 END AS DOUBLE) / 100 END"
    )


SEASONAL_WEATHER_MEANS_SQL = _with(*ENRICHED_BASE) + "\nUNION ALL\n".join(
    f"SELECT '{g}' AS grain, {fn}(date) AS period, '{m}' AS measure, 'avg_{g}_{_strip_avg(m)}' AS column_name, "
    f"{_exact_mean(m)} AS mean_value FROM enriched GROUP BY {fn}(date)"
    for g, fn in (("weekly", "weekofyear"), ("monthly", "month"))
    for m in _MEASURES
)

IMPUTED_ENRICHED_TAPS_SQL = _with(*ENRICHED_BASE) + """
, wk AS (SELECT weekofyear(date) AS wk, """ + ", ".join(
    f"{_exact_mean(m)} AS m_{m}" for m in _MEASURES
) + """ FROM enriched GROUP BY 1)
SELECT e.session_id, e.user_id, e.route, e.boarding_stop, e.start_sec, e.date, """ + ", ".join(
    f"coalesce(e.{m}, wk.m_{m}) AS {m}" for m in _MEASURES
) + """, e.sunrise_hh
FROM enriched e JOIN wk ON wk.wk = weekofyear(e.date)"""

ROUTE_USAGE_TIERS_SQL = _with(*ENRICHED_BASE) + """
, usage AS (SELECT route, count(DISTINCT session_id) AS unique_usages, count(DISTINCT user_id) AS unique_users
            FROM enriched GROUP BY route HAVING count(DISTINCT session_id) >= 400)
, m AS (SELECT median(unique_usages) AS m FROM usage)
SELECT route, unique_usages, unique_users,
  CASE WHEN unique_usages >= 2 * m THEN 'Highly Popular' WHEN unique_usages >= m THEN 'Moderately Popular'
       ELSE 'Less Popular' END AS overall_popularity
FROM usage, m"""

ATTACH_ROUTE_TIER_SQL = _with(*ENRICHED_BASE) + """
, usage AS (SELECT route, count(DISTINCT session_id) AS u FROM enriched GROUP BY route HAVING count(DISTINCT session_id) >= 400)
, m AS (SELECT median(u) AS m FROM usage)
, tiers AS (SELECT route, CASE WHEN u >= 2 * m THEN 'Highly Popular' WHEN u >= m THEN 'Moderately Popular'
                               ELSE 'Less Popular' END AS overall_popularity FROM usage, m)
SELECT e.session_id, e.user_id, e.route, e.date, e.start_sec, t.overall_popularity
FROM enriched e LEFT JOIN tiers t USING (route)"""

FACT_ROWS_SQL = _with(*FACTS_BASE) + "SELECT * FROM facts"

TAP_LOSS_BY_ROUTE_SQL = _with(*CLEANED_TAPS_BASE, _REPAIRED, _DEPARTURES, _WEATHER) + """, taps AS (
  SELECT * FROM parsed_taps QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY logged_at) = 1
),
fates AS (
  SELECT t.route, CASE
    WHEN t.session_id IS NULL OR t.user_id IS NULL OR t.route IS NULL OR t.raw_date IS NULL OR t.raw_time IS NULL THEN 'missing_field'
    WHEN t.d IS NULL THEN 'bad_date'
    WHEN t.s IS NULL THEN 'bad_time'
    WHEN t.s < 21600 OR t.s > 82800 THEN 'off_hours'
    WHEN dayofweek(t.d) = 0 THEN 'sunday'
    WHEN n.next_s - n.s < 300 THEN 'repeat'
    WHEN NOT EXISTS (SELECT 1 FROM timetable_cells c WHERE c.sheet = t.route) THEN 'no_timetable'
    WHEN dep.last_sec IS NULL OR dep.last_sec < t.s - t.s % 60 + 120 THEN 'no_departure'
    WHEN NOT EXISTS (SELECT 1 FROM weather w WHERE w.date = t.d) THEN 'no_weather'
    ELSE 'kept' END AS fate
  FROM taps t
  LEFT JOIN with_next n ON n.object_id = t.object_id
  LEFT JOIN (SELECT route, max(stop_sec) AS last_sec FROM departures GROUP BY route) dep ON dep.route = t.route
)
SELECT route, fate, count(*) AS taps FROM fates GROUP BY route, fate"""

ORIGIN_DESTINATION_FLOWS_SQL = _with(*BOARDED_BASE) + """
SELECT origin, nullif(following, origin) AS destination, count(*) AS trips, count(DISTINCT user_id) AS riders
FROM (
  SELECT user_id, boarding_stop AS origin, coalesce(lead(boarding_stop) OVER day, first_value(boarding_stop) OVER day) AS following
  FROM boarded WINDOW day AS (PARTITION BY user_id, start_date ORDER BY start_sec, route)
)
GROUP BY ALL"""
