"""Reference SQL (DuckDB dialect) for the saved dashboard tables and what is answered from them."""

from __future__ import annotations

from incidentscope.plans.cleaning_sql import CLEAN_INCIDENTS_SQL, ROWS_NEEDING_GEOCODE_SQL, UNRESOLVED_PLACES_SQL
from incidentscope.plans.requests_sql import (
    PASSING_INCIDENTS_SQL,
    REQUEST_RACE_SHARES_SQL,
    REQUEST_SERIES_SQL,
    REQUEST_STATE_COUNTS_SQL,
)

# The cleaning rules applied to the latest version of every id.
_LATEST = """(SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC) AS rn FROM raw_incidents
) WHERE rn = 1)"""
CURRENT_INCIDENTS_SQL = CLEAN_INCIDENTS_SQL.replace("FROM raw_incidents r", f"FROM {_LATEST} r")


def _current(sql: str) -> str:
    return sql.replace(CLEAN_INCIDENTS_SQL, CURRENT_INCIDENTS_SQL)


REFRESH_DASHBOARD_SQL = f"""
SELECT request_id, 'series' AS view, period_key AS key, n, CAST(NULL AS DOUBLE) AS pct FROM ({_current(REQUEST_SERIES_SQL)})
UNION ALL
SELECT request_id, 'race', race_full, n, pct FROM ({_current(REQUEST_RACE_SHARES_SQL)})
UNION ALL
SELECT request_id, 'state', state, n, NULL FROM ({_current(REQUEST_STATE_COUNTS_SQL)})
"""

REQUEST_MAP_POINTS_SQL = f"""{PASSING_INCIDENTS_SQL}
SELECT request_id, id, gender, longitude, latitude, is_geocoding_exact, name, date, age, race_full
FROM dsr WHERE in_g AND gender IN ('M', 'F')
"""

CROSS_FILTER_SERIES_SQL = f"""
WITH cleaned AS ({CLEAN_INCIDENTS_SQL}),
passing AS (
    SELECT 'states' AS selection, 'month' AS asked, date FROM cleaned
    WHERE date BETWEEN '2016-01-01' AND '2018-06-30' AND state IN ('CA', 'TX', 'FL', 'NY', 'AK') AND gender IN ('M', 'F')
    UNION ALL
    SELECT 'race', 'day', date FROM cleaned
    WHERE date BETWEEN '2019-01-01' AND '2019-12-31' AND race_full = 'Black' AND gender IN ('M', 'F')
    UNION ALL
    SELECT 'women', 'month', date FROM cleaned WHERE date BETWEEN '2015-01-01' AND '2022-12-31' AND gender = 'F'
),
graded AS (
    SELECT *, CASE WHEN asked = 'month' AND span <= 36 THEN 'month' WHEN asked = 'day' AND span <= 12 THEN 'day' ELSE 'year' END AS grain
    FROM (SELECT *, date_diff('month', min(date) OVER (PARTITION BY selection), max(date) OVER (PARTITION BY selection)) AS span FROM passing)
)
SELECT selection, grain, CAST(date_trunc(grain, date) AS DATE) AS period_start,
       CASE grain WHEN 'month' THEN year(date) || '-' || month(date) WHEN 'day' THEN strftime(date, '%Y-%m-%d') ELSE CAST(year(date) AS VARCHAR) END AS period_key,
       CASE grain WHEN 'month' THEN strftime(date_trunc('month', date), '%b, %Y') WHEN 'day' THEN strftime(date, '%Y-%m-%d') ELSE CAST(year(date) AS VARCHAR) END AS period_label,
       count(*) AS n
FROM graded GROUP BY ALL
"""

_NORMAL = "lower(trim(regexp_replace({}, ' +', ' ', 'g'), ' '))"
SUGGEST_PLACES_SQL = f"""
WITH unresolved AS ({UNRESOLVED_PLACES_SQL}),
pairs AS (
    SELECT u.city, u.state, g.place AS suggestion, u.n,
           levenshtein({_NORMAL.format('u.place')}, {_NORMAL.format('g.place')}) AS distance
    FROM unresolved u JOIN state_dim s USING (state)
    JOIN gazetteer g ON suffix(g.place, ' ' || s.state_full) AND g.geo_longitude IS NOT NULL AND g.geo_latitude IS NOT NULL
    WHERE u.place IS NOT NULL AND NOT u.in_gazetteer
)
SELECT city, state, suggestion, CAST(distance AS INTEGER) AS distance, n FROM pairs WHERE distance <= 2
QUALIFY distance = min(distance) OVER (PARTITION BY city, state)
"""

GAZETTEER_COVERAGE_SQL = f"""
WITH needing AS ({ROWS_NEEDING_GEOCODE_SQL})
SELECT n.state, count(*) AS n, count(g.place) AS listed,
       count(*) FILTER (WHERE g.geo_longitude IS NOT NULL AND g.geo_latitude IS NOT NULL) AS located,
       count(g.place) * 100.0 / count(*) AS pct_listed
FROM needing n LEFT JOIN gazetteer g ON g.place = n.place GROUP BY n.state
"""
