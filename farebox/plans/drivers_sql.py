"""Reference SQL (DuckDB dialect) for the weather-driver and daily-series jobs.

Written independently of the Spark plans over the views ``tap_log``,
``timetable_cells`` and ``weather_daily``; the tests compare both.
"""

from farebox.plans.ridership_sql import ENRICHED_BASE, _exact_mean, _MEASURES, _with

# Fact rows (distinct enriched taps) with each missing measure filled from the
# rounded mean of its ISO week over all enriched rows, and the route-day
# session count of all enriched rows.
_FEATURE_ROWS = """
, wk AS (SELECT weekofyear(date) AS wk, """ + ", ".join(f"{_exact_mean(m)} AS m_{m}" for m in _MEASURES) + """
         FROM enriched GROUP BY 1)
, daily AS (SELECT route, date, count(session_id) AS total_sessions_daily FROM enriched GROUP BY route, date)
, feature_rows AS (
  SELECT f.route, f.date, """ + ", ".join(f"coalesce(f.{m}, wk.m_{m}) AS {m}" for m in _MEASURES) + """,
    d.total_sessions_daily
  FROM (SELECT DISTINCT * FROM enriched) f
  JOIN wk ON wk.wk = weekofyear(f.date)
  JOIN daily d ON d.route = f.route AND d.date = f.date
)"""

FEATURE_ROWS_BASE = _with(*ENRICHED_BASE) + _FEATURE_ROWS

WEATHER_FEATURE_TABLE_SQL = FEATURE_ROWS_BASE + """
SELECT date, """ + ", ".join(_MEASURES) + """, CAST(total_sessions_daily AS BIGINT) AS label
FROM feature_rows"""

_CORR_COLUMNS = _MEASURES + ["total_sessions_daily"]
_PAIRS = [(a, b) for i, a in enumerate(_CORR_COLUMNS) for b in _CORR_COLUMNS[i:]]


def _pearson(a: str, b: str) -> str:
    """Pearson r over rows where both are non-null; NULL below two rows or on a constant side."""
    sxx, syy, sxy, n = (f"regr_{f}({a}, {b})" for f in ("syy", "sxx", "sxy", "count"))
    return (
        f"CASE WHEN {n} >= 2 AND {sxx} > 0 AND {syy} > 0 "
        f"THEN greatest(-1.0, least(1.0, {sxy} / sqrt({sxx} * {syy}))) END"
    )


WEATHER_DEMAND_CORRELATION_SQL = FEATURE_ROWS_BASE + """
, c AS (SELECT """ + ", ".join(f"{_pearson(a, b)} AS c{k}" for k, (a, b) in enumerate(_PAIRS)) + """ FROM feature_rows)
""" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS col_a, '{y}' AS col_b, "
    + (f"CASE WHEN c{k} IS NOT NULL THEN 1.0 END" if a == b else f"c{k}")
    + " AS corr FROM c"
    for k, (a, b) in enumerate(_PAIRS)
    for x, y in ({(a, b), (b, a)} if a != b else {(a, b)})
)

WEATHER_CORRELATION_RANKING_SQL = (
    "WITH pairs AS (" + WEATHER_DEMAND_CORRELATION_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, col_a) AS INT) AS rank, col_a AS measure, corr
FROM pairs WHERE col_b = 'total_sessions_daily' AND col_a <> 'total_sessions_daily'"""
)

ROUTE_DAILY_SERIES_SQL = FEATURE_ROWS_BASE + """
SELECT route, date, CAST(isodow(date) AS INT) AS day_of_week, CAST(month(date) AS INT) AS month_of_year,
  avg(total_sessions_daily) AS y, """ + ", ".join(f"avg({m}) AS {m}" for m in _MEASURES) + """
FROM feature_rows GROUP BY route, date ORDER BY route, date"""

NAIVE_FORECAST_ACCURACY_SQL = (
    "WITH series AS (" + ROUTE_DAILY_SERIES_SQL + """)
, ranked AS (SELECT route, y, row_number() OVER (PARTITION BY route ORDER BY date DESC) AS k FROM series)
, last_train AS (SELECT route, y AS forecast FROM ranked WHERE k = 31)
, scored AS (
  SELECT r.route, sqrt(avg((r.y - l.forecast) ^ 2)) AS rmse, avg(r.y) AS mean_actual
  FROM ranked r JOIN last_train l USING (route) WHERE r.k <= 30 GROUP BY r.route
)
SELECT route, rmse,
  CASE WHEN mean_actual <> 0 THEN round_even(100 * rmse / mean_actual, 2) END AS rmse_pct,
  CASE WHEN mean_actual <> 0 THEN round_even(100 - round_even(100 * rmse / mean_actual, 2), 2) END AS accuracy
FROM scored"""
)
