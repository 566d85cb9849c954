"""Reference SQL (DuckDB dialect) for the request queries: every request joined to every
cleaned incident it admits, with date bounds compared as ``yyyy-MM-dd`` text."""

from __future__ import annotations

from incidentscope.plans.cleaning_sql import CLEAN_INCIDENTS_SQL

PASSING_INCIDENTS_SQL = f"""
WITH cleaned AS ({CLEAN_INCIDENTS_SQL}),
ext AS (SELECT strftime(min(date), '%Y-%m-%d') AS lo, strftime(max(date), '%Y-%m-%d') AS hi FROM cleaned),
moved AS (
    SELECT r.*, ext.lo, ext.hi,
           CAST(r.year_lo AS VARCHAR) || substr(r.start_date, 5) AS ms,
           CAST(r.year_hi AS VARCHAR) || substr(r.end_date, 5) AS me
    FROM view_requests r, ext
),
req AS (
    SELECT *,
           CASE WHEN year_lo IS NOT NULL AND year_hi IS NOT NULL
                THEN CASE WHEN lo >= ms THEN lo ELSE ms END ELSE start_date END AS s,
           CASE WHEN year_lo IS NOT NULL AND year_hi IS NOT NULL
                THEN CASE WHEN hi <= me THEN hi ELSE me END ELSE end_date END AS e
    FROM moved
),
dsr AS (
    SELECT q.request_id, c.*, list_contains(q.genders, c.gender) AS in_g
    FROM req q JOIN cleaned c
      ON strftime(c.date, '%Y-%m-%d') BETWEEN q.s AND q.e
     AND (q.states IS NULL OR list_contains(q.states, c.state))
     AND (q.race_label IS NULL OR c.race_full = q.race_label)
),
dsg AS (
    SELECT q.request_id, q.race_label, c.*
    FROM req q JOIN cleaned c
      ON strftime(c.date, '%Y-%m-%d') BETWEEN q.s AND q.e
     AND (q.states IS NULL OR list_contains(q.states, c.state))
     AND list_contains(q.genders, c.gender)
),
passing AS (
    SELECT request_id, count(*) AS n_pass, min(date) AS lo_d, max(date) AS hi_d FROM dsr WHERE in_g GROUP BY 1
),
global_max AS (SELECT max(n) AS m FROM (SELECT state, count(*) AS n FROM cleaned GROUP BY 1))
"""

REQUEST_DATE_RANGES_SQL = f"{PASSING_INCIDENTS_SQL} SELECT request_id, s AS start_date, e AS end_date FROM req"

_SPAN = "CAST((year(p.hi_d) - year(p.lo_d)) * 12 + month(p.hi_d) - month(p.lo_d) AS INTEGER)"

REQUEST_SUMMARY_SQL = f"""{PASSING_INCIDENTS_SQL}
SELECT q.request_id,
       p.request_id IS NULL AS is_empty,
       CASE WHEN regexp_full_match(substr(q.s, 1, 4), '[0-9]{{4}}') THEN CAST(substr(q.s, 1, 4) AS INTEGER) END AS start_year,
       CASE WHEN regexp_full_match(substr(q.e, 1, 4), '[0-9]{{4}}') THEN CAST(substr(q.e, 1, 4) AS INTEGER) END AS end_year,
       CAST(CASE WHEN p.request_id IS NULL THEN (SELECT m FROM global_max)
            ELSE (SELECT max(n) FROM (SELECT state, count(*) AS n FROM dsr d
                                      WHERE d.request_id = q.request_id GROUP BY state)) END AS BIGINT) AS max_n,
       {_SPAN} AS month_span,
       coalesce({_SPAN} <= 36, false) AS allow_month,
       coalesce({_SPAN} <= 12, false) AS allow_day
FROM req q LEFT JOIN passing p ON p.request_id = q.request_id
"""

REQUEST_STATE_COUNTS_SQL = f"""{PASSING_INCIDENTS_SQL}
SELECT d.request_id, d.state, CAST(count(*) AS BIGINT) AS n
FROM dsr d JOIN passing p ON p.request_id = d.request_id
GROUP BY d.request_id, d.state
"""

REQUEST_RACE_SHARES_SQL = f"""{PASSING_INCIDENTS_SQL}
SELECT d.request_id, d.race_full, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) AS DOUBLE) * 100 / CAST(sum(count(*)) OVER (PARTITION BY d.request_id) AS DOUBLE) AS pct
FROM dsg d JOIN passing p ON p.request_id = d.request_id
GROUP BY d.request_id, d.race_full
"""

REQUEST_SERIES_SQL = f"""{PASSING_INCIDENTS_SQL},
graded AS (
    SELECT q.request_id,
           CASE WHEN q.grain = 'month' AND {_SPAN} <= 36 THEN 'month'
                WHEN q.grain = 'day' AND {_SPAN} <= 12 THEN 'day' ELSE 'year' END AS g
    FROM req q JOIN passing p ON p.request_id = q.request_id
)
SELECT d.request_id, g.g AS grain,
       CASE WHEN g.g = 'month' THEN make_date(d.year, d.month, 1)
            WHEN g.g = 'day' THEN d.date ELSE make_date(d.year, 1, 1) END AS period_start,
       CASE WHEN g.g = 'month' THEN CAST(d.year AS VARCHAR) || '-' || CAST(d.month AS VARCHAR)
            WHEN g.g = 'day' THEN strftime(d.date, '%Y-%m-%d') ELSE CAST(d.year AS VARCHAR) END AS period_key,
       CASE WHEN g.g = 'month' THEN strftime(make_date(d.year, d.month, 1), '%b, %Y')
            WHEN g.g = 'day' THEN strftime(d.date, '%Y-%m-%d') ELSE CAST(d.year AS VARCHAR) END AS period_label,
       CAST(count(*) AS BIGINT) AS n
FROM dsr d JOIN graded g ON g.request_id = d.request_id
WHERE d.in_g
GROUP BY ALL
"""

REQUEST_OFFERED_STATES_SQL = f"""
WITH cleaned AS ({CLEAN_INCIDENTS_SQL}),
counts AS (SELECT state, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY state)
SELECT r.request_id, c.state, c.n FROM view_requests r JOIN counts c ON c.n >= r.min_count
"""

REQUEST_RACE_STATES_SQL = f"""
WITH cleaned AS ({CLEAN_INCIDENTS_SQL})
SELECT DISTINCT r.request_id, c.state
FROM view_requests r JOIN cleaned c ON c.race_full = r.race_label
"""
