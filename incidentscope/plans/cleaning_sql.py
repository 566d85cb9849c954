"""Reference SQL (DuckDB dialect) for the cleaning queries.

Each constant states, in plain SQL over the input tables registered as views
under their own names, what the matching query in ``cleaning_job`` returns.
The test suite runs both and compares the results as multisets. The SQL is
written independently of the DataFrame code: row-by-row rules, scalar
subqueries and windows, with no attention to performance.
"""

from __future__ import annotations

# Every raw row with its cleaning decisions and the first failed rule (null when kept).
ANNOTATED_INCIDENTS_SQL = """
WITH base AS (
    SELECT r.*,
           coalesce(r.race, 'unknown') AS race_key,
           (r.name IS NOT NULL AND r.age IS NOT NULL AND NOT isnan(r.age)) AS has_name_age,
           (r.gender IS NOT NULL AND r.gender <> 'unknown') AS has_gender,
           s.state_full,
           CASE WHEN regexp_full_match(r.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(r.date, '%Y-%m-%d') AS DATE) END AS date_value
    FROM raw_incidents r
    LEFT JOIN state_dim s ON r.state = s.state
),
keyed AS (
    SELECT *, (has_name_age AND has_gender AND longitude IS NULL) AS needs_geo FROM base
),
located AS (
    SELECT k.*, g.geo_longitude, g.geo_latitude, d.race_full
    FROM keyed k
    LEFT JOIN (SELECT place, geo_longitude, geo_latitude FROM gazetteer
               WHERE geo_longitude IS NOT NULL AND geo_latitude IS NOT NULL) g
           ON k.needs_geo AND g.place = k.city || ' ' || k.state_full
    LEFT JOIN race_dim d ON d.race = k.race_key
)
SELECT *,
       CASE WHEN NOT has_name_age THEN 'missing_name_or_age'
            WHEN NOT has_gender THEN 'unknown_gender'
            WHEN needs_geo AND geo_longitude IS NULL THEN 'unresolved_location'
            WHEN date_value IS NULL THEN 'invalid_date'
            WHEN state_full IS NULL THEN 'unknown_state'
            WHEN race_full IS NULL THEN 'unknown_race' END AS reason
FROM located
"""

CLEAN_INCIDENTS_SQL = f"""
WITH annotated AS ({ANNOTATED_INCIDENTS_SQL})
SELECT id, name, date_value AS date, coalesce(armed, 'undetermined') AS armed, age, gender,
       race_key AS race, city, state, coalesce(flee, 'unknown') AS flee,
       CASE WHEN needs_geo THEN round_even(geo_longitude, 3) ELSE longitude END AS longitude,
       CASE WHEN needs_geo THEN round_even(geo_latitude, 3) ELSE latitude END AS latitude,
       CASE WHEN needs_geo THEN false ELSE is_geocoding_exact END AS is_geocoding_exact,
       threat_level, body_camera, received_at, race_full, state_full,
       CAST(CASE WHEN gender = 'M' THEN 1 ELSE 0 END AS INTEGER) AS gender_binary,
       CAST(year(date_value) AS INTEGER) AS year,
       CAST(month(date_value) AS INTEGER) AS month,
       CAST(day(date_value) AS INTEGER) AS day
FROM annotated
WHERE reason IS NULL
"""

CLEAN_REJECTS_SQL = f"""
WITH annotated AS ({ANNOTATED_INCIDENTS_SQL})
SELECT id, received_at, state, date, reason FROM annotated WHERE reason IS NOT NULL
"""

REJECT_SUMMARY_SQL = f"""
WITH rejects AS ({CLEAN_REJECTS_SQL})
SELECT reason, state, CAST(count(*) AS BIGINT) AS n FROM rejects GROUP BY reason, state
"""

DROP_MISSING_NAME_AGE_SQL = """
SELECT id, received_at, name, age FROM raw_incidents
WHERE name IS NOT NULL AND age IS NOT NULL AND NOT isnan(age)
"""

FILL_CATEGORY_DEFAULTS_SQL = """
SELECT id, received_at,
       coalesce(armed, 'undetermined') AS armed, coalesce(gender, 'unknown') AS gender,
       coalesce(race, 'unknown') AS race, coalesce(flee, 'unknown') AS flee
FROM raw_incidents
"""

EXCLUDE_UNKNOWN_GENDER_SQL = """
SELECT id, received_at, gender FROM raw_incidents WHERE gender IS NOT NULL AND gender <> 'unknown'
"""

ROWS_NEEDING_GEOCODE_SQL = """
SELECT r.id, r.received_at, r.city, r.state, r.city || ' ' || s.state_full AS place
FROM raw_incidents r LEFT JOIN state_dim s ON r.state = s.state
WHERE r.name IS NOT NULL AND r.age IS NOT NULL AND NOT isnan(r.age)
  AND r.gender IS NOT NULL AND r.gender <> 'unknown'
  AND r.longitude IS NULL
"""

BACKFILL_COORDINATES_SQL = f"""
WITH annotated AS ({ANNOTATED_INCIDENTS_SQL})
SELECT id, received_at,
       CASE WHEN needs_geo THEN round_even(geo_longitude, 3) ELSE longitude END AS longitude,
       CASE WHEN needs_geo THEN round_even(geo_latitude, 3) ELSE latitude END AS latitude,
       CASE WHEN needs_geo THEN false ELSE is_geocoding_exact END AS is_geocoding_exact
FROM annotated
WHERE has_name_age AND has_gender AND (NOT needs_geo OR geo_longitude IS NOT NULL)
"""

UNRESOLVED_PLACES_SQL = f"""
WITH annotated AS ({ANNOTATED_INCIDENTS_SQL}),
failed AS (
    SELECT city, state, any_value(city || ' ' || state_full) AS place, CAST(count(*) AS BIGINT) AS n
    FROM annotated WHERE reason = 'unresolved_location'
    GROUP BY city, state
)
SELECT city, state, place, n,
       coalesce((SELECT true FROM gazetteer g WHERE g.place = failed.place LIMIT 1), false) AS in_gazetteer
FROM failed
"""

VALIDATE_GAZETTEER_SQL = """
SELECT place, problem, rows FROM (
    SELECT place, CAST(count(*) AS BIGINT) AS rows,
           CASE WHEN count(*) > 1 THEN 'repeated_place'
                WHEN bool_or(geo_longitude IS NULL OR geo_latitude IS NULL) THEN 'missing_coordinates'
                WHEN bool_or(NOT (geo_longitude BETWEEN -180 AND 180) OR NOT (geo_latitude BETWEEN -90 AND 90))
                     THEN 'out_of_range' END AS problem
    FROM gazetteer GROUP BY place
) WHERE problem IS NOT NULL
"""

DECODE_CODES_SQL = """
SELECT r.id, r.received_at, r.race, d.race_full, r.state, s.state_full
FROM raw_incidents r
LEFT JOIN race_dim d ON d.race = coalesce(r.race, 'unknown')
LEFT JOIN state_dim s ON s.state = r.state
"""

DERIVE_DATE_PARTS_SQL = """
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date_value
    FROM raw_incidents
)
SELECT id, received_at, date, date_value,
       CAST(year(date_value) AS INTEGER) AS year, CAST(month(date_value) AS INTEGER) AS month,
       CAST(day(date_value) AS INTEGER) AS day,
       CAST(CASE WHEN gender = 'M' THEN 1 ELSE 0 END AS INTEGER) AS gender_binary
FROM parsed
"""

RAW_TABLE_SHAPE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, 16 AS n_cols FROM raw_incidents
"""

RAW_COLUMNS = [
    "id", "name", "date", "armed", "age", "gender", "race", "city", "state", "flee",
    "longitude", "latitude", "is_geocoding_exact", "threat_level", "body_camera", "received_at",
]
CLEAN_COLUMNS = RAW_COLUMNS + ["race_full", "state_full", "gender_binary", "year", "month", "day"]
FLOATING_COLUMNS = {"age", "longitude", "latitude"}


def _null_counts_sql(table_sql: str, columns: list[str]) -> str:
    def missing(c):
        return f"({c} IS NULL OR isnan({c}))" if c in FLOATING_COLUMNS else f"{c} IS NULL"

    parts = [
        f"SELECT '{c}' AS column_name, CAST(count_if({missing(c)}) AS BIGINT) AS n_null FROM t"
        for c in columns
    ]
    return f"WITH t AS ({table_sql})\n" + "\nUNION ALL\n".join(parts)


RAW_NULL_COUNTS_SQL = _null_counts_sql("SELECT * FROM raw_incidents", RAW_COLUMNS)
CLEAN_NULL_COUNTS_SQL = _null_counts_sql(CLEAN_INCIDENTS_SQL, CLEAN_COLUMNS)

PREVIEW_ROWS_SQL = f"""
WITH cleaned AS ({CLEAN_INCIDENTS_SQL})
SELECT *, CAST(row_number() OVER (ORDER BY id, received_at) AS INTEGER) AS position
FROM cleaned ORDER BY id, received_at LIMIT 5
"""

REPEATED_RAW_ROWS_SQL = """
SELECT id, received_at, CAST(count(*) AS BIGINT) AS copies
FROM raw_incidents GROUP BY ALL HAVING count(*) > 1
"""

LATEST_INCIDENT_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC) AS rn FROM raw_incidents
) WHERE rn = 1
"""

REVISED_INCIDENTS_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS versions,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM raw_incidents)
GROUP BY id HAVING count(*) > 1
"""
