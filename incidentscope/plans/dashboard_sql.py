"""Reference SQL (DuckDB dialect) for the dashboard queries with their default parameters.

Written over the input tables registered as views under their own names;
``cleaned`` is the cleaning rules restated in SQL. Selections compare dates
as ``yyyy-MM-dd`` text, exactly as the dashboard defines them.
"""

from __future__ import annotations

from incidentscope.plans.cleaning_sql import ANNOTATED_INCIDENTS_SQL, CLEAN_INCIDENTS_SQL

_WITH_CLEANED = f"WITH cleaned AS ({CLEAN_INCIDENTS_SQL})"

# Example selection: 2016-01-01 to 2018-06-30, five states, M and F, no race drill-down.
_D = "strftime(date, '%Y-%m-%d') BETWEEN '2016-01-01' AND '2018-06-30'"
_S = "state IN ('CA', 'TX', 'FL', 'NY', 'AK')"
_G = "gender IN ('M', 'F')"
_ALL = f"{_D} AND {_S} AND {_G}"

COUNT_BY_RACE_SQL = f"{_WITH_CLEANED} SELECT race_full, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY 1"

SHARE_BY_RACE_SQL = f"""{_WITH_CLEANED}
SELECT race_full, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) AS DOUBLE) * 100 / CAST(sum(count(*)) OVER () AS DOUBLE) AS pct
FROM cleaned GROUP BY 1
"""

COUNT_BY_YEAR_SQL = f"{_WITH_CLEANED} SELECT year, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY 1"

COUNT_BY_MONTH_SQL = f"""{_WITH_CLEANED}
SELECT year, month, make_date(year, month, 1) AS period_start,
       CAST(year AS VARCHAR) || '-' || CAST(month AS VARCHAR) AS month_key,
       strftime(make_date(year, month, 1), '%b, %Y') AS month_label,
       CAST(count(*) AS BIGINT) AS n
FROM cleaned GROUP BY year, month
"""

COUNT_BY_DAY_SQL = f"{_WITH_CLEANED} SELECT date, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY 1"

COUNT_BY_STATE_SQL = f"{_WITH_CLEANED} SELECT state, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY 1"

STATE_COUNT_RANKING_SQL = f"""{_WITH_CLEANED}
SELECT state, n, CAST(row_number() OVER (ORDER BY n DESC, state) AS INTEGER) AS position
FROM (SELECT state, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY 1)
"""

MAX_STATE_COUNT_SQL = f"""{_WITH_CLEANED}
SELECT max(n) AS max_n FROM (SELECT state, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY 1)
"""

STATES_WITH_AT_LEAST_SQL = f"""{_WITH_CLEANED}
SELECT state, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY 1 HAVING count(*) >= 550
"""

STATES_FOR_RACE_SQL = f"{_WITH_CLEANED} SELECT DISTINCT state FROM cleaned WHERE race_full = 'Native American'"

DATE_BOUNDS_SQL = f"""{_WITH_CLEANED}
SELECT min(date) AS min_date, max(date) AS max_date,
       CAST(year(min(date)) AS INTEGER) AS min_year, CAST(year(max(date)) AS INTEGER) AS max_year
FROM cleaned
"""

BOUNDARY_ROWS_SQL = f"""{_WITH_CLEANED}
SELECT 'first' AS side, id, received_at, date, year, month, day FROM cleaned
WHERE date = (SELECT min(date) FROM cleaned)
UNION ALL
SELECT 'last' AS side, id, received_at, date, year, month, day FROM cleaned
WHERE date = (SELECT max(date) FROM cleaned)
"""

DISTINCT_YEARS_SQL = f"""{_WITH_CLEANED}
SELECT DISTINCT year, lpad(CAST(year AS VARCHAR), 4, '0') AS year_label FROM cleaned
"""

DISTINCT_STATES_SQL = f"{_WITH_CLEANED} SELECT DISTINCT state, state_full FROM cleaned"

DISTINCT_GENDERS_SQL = f"{_WITH_CLEANED} SELECT DISTINCT gender FROM cleaned"

DISTINCT_MONTHS_SQL = f"""{_WITH_CLEANED}
SELECT DISTINCT year, month, make_date(year, month, 1) AS period_start FROM cleaned
"""

INCIDENT_COUNT_CUBE_SQL = f"""{_WITH_CLEANED}
SELECT date, state, gender, race_full, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY ALL
"""

STATE_YEAR_COUNTS_SQL = f"{_WITH_CLEANED} SELECT state, year, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY ALL"

STATE_RACE_SHARES_SQL = f"""{_WITH_CLEANED}
SELECT state, race_full, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) AS DOUBLE) * 100 / CAST(sum(count(*)) OVER (PARTITION BY state) AS DOUBLE) AS pct
FROM cleaned GROUP BY state, race_full
"""

GEOCODING_QUALITY_BY_STATE_SQL = f"""
WITH annotated AS ({ANNOTATED_INCIDENTS_SQL})
SELECT state,
       CAST(count_if(reason IS NULL) AS BIGINT) AS n,
       CAST(count_if(coalesce(reason IS NULL AND (needs_geo OR is_geocoding_exact = false), false)) AS BIGINT)
           AS inexact,
       CAST(count_if(reason IS NULL AND NOT needs_geo AND is_geocoding_exact IS NULL) AS BIGINT) AS unknown_exactness,
       CAST(count_if(reason IS NULL AND needs_geo) AS BIGINT) AS backfilled,
       CAST(count_if(reason IS NULL AND NOT needs_geo AND latitude IS NULL) AS BIGINT) AS null_latitude,
       CAST(count_if(coalesce(reason = 'unresolved_location', false)) AS BIGINT) AS rejected_unresolved
FROM annotated GROUP BY state HAVING count_if(reason IS NULL) > 0
"""

FILTER_DOMAINS_SQL = f"""{_WITH_CLEANED}
SELECT DISTINCT 'year' AS dimension, lpad(CAST(year AS VARCHAR), 4, '0') AS value FROM cleaned
UNION ALL SELECT DISTINCT 'gender', gender FROM cleaned
UNION ALL SELECT 'state', state FROM cleaned GROUP BY state HAVING count(*) >= 0
UNION ALL SELECT 'min_date', strftime(min(date), '%Y-%m-%d') FROM cleaned
UNION ALL SELECT 'max_date', strftime(max(date), '%Y-%m-%d') FROM cleaned
"""

SELECTION_ROWS_SQL = f"""{_WITH_CLEANED}
SELECT id, received_at, date, state, gender, race_full FROM cleaned WHERE {_ALL}
"""

SELECTION_BOUNDS_SQL = f"{_WITH_CLEANED} SELECT min(date) AS min_date, max(date) AS max_date FROM cleaned WHERE {_ALL}"

SELECTION_IS_EMPTY_SQL = f"{_WITH_CLEANED} SELECT count(*) = 0 AS is_empty FROM cleaned WHERE {_ALL}"

SELECTION_MAX_STATE_COUNT_SQL = f"""{_WITH_CLEANED}
SELECT CASE WHEN EXISTS (SELECT 1 FROM cleaned WHERE {_ALL})
            THEN (SELECT max(n) FROM (SELECT state, CAST(count(*) AS BIGINT) AS n
                                      FROM cleaned WHERE {_D} AND {_S} GROUP BY state))
            ELSE (SELECT max(n) FROM (SELECT state, CAST(count(*) AS BIGINT) AS n
                                      FROM cleaned GROUP BY state)) END AS max_n
"""

_SPAN = """CAST((year(max(date)) - year(min(date))) * 12 + month(max(date)) - month(min(date)) AS INTEGER)"""

GRAIN_GATES_SQL = f"""{_WITH_CLEANED}
SELECT month_span, coalesce(month_span <= 36, false) AS allow_month, coalesce(month_span <= 12, false) AS allow_day
FROM (SELECT {_SPAN} AS month_span FROM cleaned WHERE {_ALL})
"""

ADAPTIVE_SERIES_SQL = f"""{_WITH_CLEANED},
sel AS (SELECT * FROM cleaned WHERE {_ALL}),
g AS (SELECT CASE WHEN {_SPAN} <= 36 THEN 'month' ELSE 'year' END AS grain FROM sel)
SELECT grain,
       CASE WHEN grain = 'month' THEN make_date(year, month, 1) ELSE make_date(year, 1, 1) END AS period_start,
       CASE WHEN grain = 'month' THEN CAST(year AS VARCHAR) || '-' || CAST(month AS VARCHAR)
            ELSE CAST(year AS VARCHAR) END AS period_key,
       CASE WHEN grain = 'month' THEN strftime(make_date(year, month, 1), '%b, %Y')
            ELSE CAST(year AS VARCHAR) END AS period_label,
       CAST(count(*) AS BIGINT) AS n
FROM sel, g
GROUP BY ALL
"""

SELECTION_RACE_SHARES_SQL = f"""{_WITH_CLEANED}
SELECT race_full, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) AS DOUBLE) * 100 / CAST(sum(count(*)) OVER () AS DOUBLE) AS pct
FROM cleaned WHERE {_D} AND {_S} AND {_G} AND EXISTS (SELECT 1 FROM cleaned WHERE {_ALL})
GROUP BY race_full
"""

SELECTION_STATE_COUNTS_SQL = f"""{_WITH_CLEANED}
SELECT state, CAST(count(*) AS BIGINT) AS n
FROM cleaned WHERE {_D} AND {_S} AND EXISTS (SELECT 1 FROM cleaned WHERE {_ALL})
GROUP BY state
"""

MAP_POINTS_SQL = f"""{_WITH_CLEANED}
SELECT id, gender, longitude, latitude, is_geocoding_exact, name, date, age, race_full
FROM cleaned WHERE {_D} AND {_S} AND gender IN ('M', 'F')
"""

# Example slider move: 2016-02-29 .. 2019-12-31 moved to the years 2017 .. 2018.
FILTER_YEAR_RANGE_SQL = f"""{_WITH_CLEANED},
ext AS (SELECT strftime(min(date), '%Y-%m-%d') AS lo, strftime(max(date), '%Y-%m-%d') AS hi FROM cleaned),
moved AS (SELECT '2017' || substr('2016-02-29', 5) AS s, '2018' || substr('2019-12-31', 5) AS e, lo, hi FROM ext),
resolved AS (SELECT CASE WHEN lo >= s THEN lo ELSE s END AS start_date,
                    CASE WHEN hi <= e THEN hi ELSE e END AS end_date FROM moved)
SELECT start_date, end_date,
       (SELECT CAST(count(*) AS BIGINT) FROM cleaned
        WHERE strftime(date, '%Y-%m-%d') BETWEEN start_date AND end_date) AS n
FROM resolved
"""

SELECTION_SUMMARY_SQL = f"""{_WITH_CLEANED},
sel AS (SELECT * FROM cleaned WHERE {_ALL}),
gate AS (SELECT {_SPAN} AS month_span FROM sel)
SELECT (SELECT count(*) = 0 FROM sel) AS is_empty,
       2016 AS start_year, 2018 AS end_year,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM sel)
            THEN (SELECT max(n) FROM (SELECT state, count(*) AS n FROM cleaned WHERE {_D} AND {_S} GROUP BY state))
            ELSE (SELECT max(n) FROM (SELECT state, count(*) AS n FROM cleaned GROUP BY state)) END AS BIGINT)
           AS max_state_count,
       month_span, coalesce(month_span <= 36, false) AS allow_month, coalesce(month_span <= 12, false) AS allow_day
FROM gate
"""
