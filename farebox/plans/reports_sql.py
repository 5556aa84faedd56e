"""Reference SQL (DuckDB dialect) for the route report jobs.

Written over the same raw views as ``ridership_sql`` and independently of
the Spark plans; the tests compare both.
"""

from farebox.plans.ridership_sql import ENRICHED_BASE, FACTS_BASE, _with

_ROUTE_ROWS = """
route_rows AS (SELECT * FROM facts WHERE regexp_matches(route, '11S'))"""

_WEEKLY_TOTALS = """
weekly_totals AS (
  SELECT route, weekofyear(date) AS week_of_year, count(session_id) AS total_sessions_weekly,
         count(DISTINCT user_id) AS unique_users_weekly
  FROM enriched GROUP BY ALL
),
monthly_totals AS (
  SELECT route, month(date) AS month_of_year, count(session_id) AS total_sessions_monthly
  FROM enriched GROUP BY ALL
)"""


def _pct_half_even(part: str, whole: str, dp: int) -> str:
    """100 * part / whole at dp decimals, halves to even, in whole numbers; 0 if whole is 0."""
    n = f"(CAST({part} AS HUGEINT) * {100 * 10 ** dp})"
    d = f"CAST({whole} AS HUGEINT)"
    q = f"({n} // {d})"
    r = f"({n} - {q} * {d})"
    return (
        f"CASE WHEN {whole} > 0 THEN CAST({q} + CASE WHEN 2 * {r} > {d} THEN 1 "
        f"WHEN 2 * {r} = {d} AND {q} % 2 <> 0 THEN 1 ELSE 0 END AS DOUBLE) / {10 ** dp} ELSE 0.0 END"
    )


_FACT_COLS = "session_id, user_id, route, boarding_stop, date, start_sec"

ROUTE_FILTER_TAPS_SQL = _with(*FACTS_BASE, _ROUTE_ROWS) + f"SELECT {_FACT_COLS} FROM route_rows"

MONTH_FILTER_TAPS_SQL = _with(*FACTS_BASE) + f"SELECT {_FACT_COLS} FROM facts WHERE month(date) = 10"

WEEK_LOOKUP_SQL = _with(*FACTS_BASE, _ROUTE_ROWS, _WEEKLY_TOTALS) + """
SELECT DISTINCT w.week_of_year, w.total_sessions_weekly
FROM route_rows r JOIN weekly_totals w ON w.route = r.route AND w.week_of_year = weekofyear(r.date)
WHERE w.week_of_year IN (41, 45)"""

DISTINCT_KEYS_SQL = _with(*FACTS_BASE) + """
SELECT count(DISTINCT route) AS routes, count(DISTINCT user_id) AS riders, count(DISTINCT session_id) AS sessions
FROM facts"""

DATE_SPAN_SQL = _with(*FACTS_BASE) + """
SELECT strftime(min(date), '%d-%b-%Y') AS first_date, strftime(max(date), '%d-%b-%Y') AS last_date,
  CAST(max(date) - min(date) AS INT) AS span_days,
  CAST((max(date) - min(date)) // 365 AS INT) AS years,
  CAST(((max(date) - min(date)) % 365) // 30 AS INT) AS months,
  CAST(((max(date) - min(date)) % 365) % 30 AS INT) AS days
FROM facts"""

RIDER_TRIP_COUNTS_SQL = _with(*FACTS_BASE, _ROUTE_ROWS) + """
SELECT user_id, count(*) AS taps FROM route_rows GROUP BY user_id"""

_BANDS = """
bands AS (SELECT * FROM (VALUES ('0-20', 0, 20), ('20-50', 20, 50), ('50+', 50, 1000)) t(band, lo, hi))"""


def _band_report(counts_cte: str, keys: str) -> str:
    k = f"{keys}, " if keys else ""
    grid_keys = f"(SELECT DISTINCT {keys} FROM counts) ks CROSS JOIN bands" if keys else "bands"
    return f"""
, counts AS ({counts_cte})
, per_band AS (
  SELECT {k}b.band, count(*) AS riders, sum(c.taps) AS taps
  FROM counts c JOIN bands b ON c.taps > b.lo AND c.taps <= b.hi GROUP BY ALL
)
, totals AS (
  SELECT {k}count(*) AS all_riders,
    coalesce(sum(taps) FILTER (WHERE taps > 0 AND taps <= 1000), 0) AS banded_taps
  FROM counts {"GROUP BY " + keys if keys else ""}
)
, grid AS (SELECT * FROM {grid_keys})
SELECT {("g." + keys.replace(", ", ", g.") + ", ") if keys else ""}g.band,
  coalesce(p.riders, 0) AS riders,
  {_pct_half_even("coalesce(p.riders, 0)", "coalesce(t.all_riders, 0)", 2)} AS pct_riders,
  CAST(coalesce(p.taps, 0) AS BIGINT) AS taps,
  {_pct_half_even("coalesce(p.taps, 0)", "coalesce(t.banded_taps, 0)", 1)} AS pct_taps
FROM grid g
LEFT JOIN per_band p ON p.band = g.band {"AND " + " AND ".join(f"p.{x.strip()} = g.{x.strip()}" for x in keys.split(",")) if keys else ""}
LEFT JOIN totals t {"ON " + " AND ".join(f"t.{x.strip()} = g.{x.strip()}" for x in keys.split(",")) if keys else "ON TRUE"}"""


RIDER_FREQUENCY_BANDS_SQL = _with(*FACTS_BASE, _ROUTE_ROWS, _BANDS) + _band_report(
    "SELECT user_id, count(*) AS taps FROM route_rows GROUP BY user_id", ""
)

RIDER_FREQUENCY_BANDS_BY_ROUTE_SQL = _with(*FACTS_BASE, _BANDS) + _band_report(
    "SELECT route, user_id, count(*) AS taps FROM facts GROUP BY route, user_id", "route"
)

STOP_BOARDINGS_SQL = _with(*FACTS_BASE, _ROUTE_ROWS) + """
SELECT boarding_stop, count(*) AS boardings FROM route_rows GROUP BY boarding_stop"""

STOP_BOARDINGS_BY_ROUTE_SQL = _with(*FACTS_BASE) + """
SELECT route, boarding_stop, count(*) AS boardings,
  CAST(row_number() OVER (PARTITION BY route ORDER BY count(*) DESC, boarding_stop) AS INT) AS rank
FROM facts GROUP BY route, boarding_stop"""

WEEKLY_TREND_SQL = _with(*FACTS_BASE, _ROUTE_ROWS, _WEEKLY_TOTALS) + """
SELECT w.week_of_year, avg(w.total_sessions_weekly) AS mean_weekly_sessions
FROM route_rows r JOIN weekly_totals w ON w.route = r.route AND w.week_of_year = weekofyear(r.date)
GROUP BY w.week_of_year"""

MONTHLY_TREND_SQL = _with(*FACTS_BASE, _ROUTE_ROWS, _WEEKLY_TOTALS) + """
SELECT m.month_of_year AS month, avg(m.total_sessions_monthly) AS mean_monthly_sessions
FROM route_rows r JOIN monthly_totals m ON m.route = r.route AND m.month_of_year = month(r.date)
GROUP BY m.month_of_year"""

WEEKLY_TREND_BY_ROUTE_SQL = _with(*ENRICHED_BASE, _WEEKLY_TOTALS) + """
SELECT route, week_of_year, total_sessions_weekly, unique_users_weekly FROM weekly_totals"""

TOP_ROUTES_SQL = _with(*FACTS_BASE) + """
SELECT CAST(rank AS INT) AS rank, route, unique_usages FROM (
  SELECT route, count(DISTINCT session_id) AS unique_usages,
         row_number() OVER (ORDER BY count(DISTINCT session_id) DESC, route) AS rank
  FROM facts GROUP BY route)
WHERE rank <= 2"""

_HOURLY = """
, october AS (SELECT *, start_sec // 3600 AS hour FROM facts WHERE month(date) = 10)
, hours AS (SELECT CAST(h AS INT) AS hour FROM range(6, 24) t(h))
, per_hour AS (SELECT hour, count(*) AS taps, count(DISTINCT date) AS days FROM october GROUP BY hour)
, hourly AS (
  SELECT h.hour, coalesce(p.taps, 0) AS taps, coalesce(p.days, 0) AS days,
    CASE WHEN h.hour <= 18 THEN 2 ELSE 1 END AS buses,
    CASE WHEN coalesce(p.taps, 0) > 0 THEN p.taps / (p.days * CASE WHEN h.hour <= 18 THEN 2 ELSE 1 END) END AS load
  FROM hours h LEFT JOIN per_hour p USING (hour)
)"""

HOURLY_BUS_LOAD_SQL = _with(*FACTS_BASE) + _HOURLY + "\nSELECT * FROM hourly"

MEAN_HOURLY_LOAD_SQL = _with(*FACTS_BASE) + _HOURLY + """
SELECT avg(load) AS mean_load FROM hourly"""

ROUTE_HOURLY_BUS_LOAD_SQL = _with(*FACTS_BASE) + """
, october AS (SELECT *, start_sec // 3600 AS hour FROM facts WHERE month(date) = 10)
, grid AS (SELECT DISTINCT o.route, CAST(h.h AS INT) AS hour FROM october o CROSS JOIN range(6, 24) h(h))
, per_hour AS (SELECT route, hour, count(*) AS taps, count(DISTINCT date) AS days FROM october GROUP BY ALL)
SELECT g.route, g.hour, coalesce(p.taps, 0) AS taps, coalesce(p.days, 0) AS days,
  CASE WHEN g.hour <= 18 THEN 2 ELSE 1 END AS buses,
  CASE WHEN coalesce(p.taps, 0) > 0 THEN p.taps / (p.days * CASE WHEN g.hour <= 18 THEN 2 ELSE 1 END) END AS load
FROM grid g LEFT JOIN per_hour p USING (route, hour)"""
