"""Each query against its reference SQL, run by DuckDB over the same tables (sf0.01 and the odd set)."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck_for
from incidentscope.plans import cleaning_job, cleaning_sql, csv_job, dashboard, dashboard_sql

CASES = {
    "clean_incidents": (cleaning_job.clean_incidents, cleaning_sql.CLEAN_INCIDENTS_SQL),
    "clean_rejects": (cleaning_job.clean_rejects, cleaning_sql.CLEAN_REJECTS_SQL),
    "reject_summary": (cleaning_job.reject_summary, cleaning_sql.REJECT_SUMMARY_SQL),
    "drop_missing_name_age": (cleaning_job.drop_missing_name_age, cleaning_sql.DROP_MISSING_NAME_AGE_SQL),
    "fill_category_defaults": (cleaning_job.fill_category_defaults, cleaning_sql.FILL_CATEGORY_DEFAULTS_SQL),
    "exclude_unknown_gender": (cleaning_job.exclude_unknown_gender, cleaning_sql.EXCLUDE_UNKNOWN_GENDER_SQL),
    "rows_needing_geocode": (cleaning_job.rows_needing_geocode, cleaning_sql.ROWS_NEEDING_GEOCODE_SQL),
    "backfill_coordinates": (cleaning_job.backfill_coordinates, cleaning_sql.BACKFILL_COORDINATES_SQL),
    "unresolved_places": (cleaning_job.unresolved_places, cleaning_sql.UNRESOLVED_PLACES_SQL),
    "validate_gazetteer": (cleaning_job.validate_gazetteer, cleaning_sql.VALIDATE_GAZETTEER_SQL),
    "decode_codes": (cleaning_job.decode_codes, cleaning_sql.DECODE_CODES_SQL),
    "derive_date_parts": (cleaning_job.derive_date_parts, cleaning_sql.DERIVE_DATE_PARTS_SQL),
    "raw_table_shape": (cleaning_job.raw_table_shape, cleaning_sql.RAW_TABLE_SHAPE_SQL),
    "raw_null_counts": (cleaning_job.raw_null_counts, cleaning_sql.RAW_NULL_COUNTS_SQL),
    "clean_null_counts": (cleaning_job.clean_null_counts, cleaning_sql.CLEAN_NULL_COUNTS_SQL),
    "preview_rows": (cleaning_job.preview_rows, cleaning_sql.PREVIEW_ROWS_SQL),
    "repeated_raw_rows": (cleaning_job.repeated_raw_rows, cleaning_sql.REPEATED_RAW_ROWS_SQL),
    "latest_incident_versions": (cleaning_job.latest_incident_versions, cleaning_sql.LATEST_INCIDENT_VERSIONS_SQL),
    "revised_incidents": (cleaning_job.revised_incidents, cleaning_sql.REVISED_INCIDENTS_SQL),
    "count_by_race": (dashboard.count_by_race, dashboard_sql.COUNT_BY_RACE_SQL),
    "share_by_race": (dashboard.share_by_race, dashboard_sql.SHARE_BY_RACE_SQL),
    "count_by_year": (dashboard.count_by_year, dashboard_sql.COUNT_BY_YEAR_SQL),
    "count_by_month": (dashboard.count_by_month, dashboard_sql.COUNT_BY_MONTH_SQL),
    "count_by_day": (dashboard.count_by_day, dashboard_sql.COUNT_BY_DAY_SQL),
    "count_by_state": (dashboard.count_by_state, dashboard_sql.COUNT_BY_STATE_SQL),
    "state_count_ranking": (dashboard.state_count_ranking, dashboard_sql.STATE_COUNT_RANKING_SQL),
    "max_state_count": (dashboard.max_state_count, dashboard_sql.MAX_STATE_COUNT_SQL),
    "states_with_at_least": (dashboard.states_with_at_least, dashboard_sql.STATES_WITH_AT_LEAST_SQL),
    "states_for_race": (dashboard.states_for_race, dashboard_sql.STATES_FOR_RACE_SQL),
    "date_bounds": (dashboard.date_bounds, dashboard_sql.DATE_BOUNDS_SQL),
    "boundary_rows": (dashboard.boundary_rows, dashboard_sql.BOUNDARY_ROWS_SQL),
    "distinct_years": (dashboard.distinct_years, dashboard_sql.DISTINCT_YEARS_SQL),
    "distinct_states": (dashboard.distinct_states, dashboard_sql.DISTINCT_STATES_SQL),
    "distinct_genders": (dashboard.distinct_genders, dashboard_sql.DISTINCT_GENDERS_SQL),
    "distinct_months": (dashboard.distinct_months, dashboard_sql.DISTINCT_MONTHS_SQL),
    "incident_count_cube": (dashboard.incident_count_cube, dashboard_sql.INCIDENT_COUNT_CUBE_SQL),
    "state_year_counts": (dashboard.state_year_counts, dashboard_sql.STATE_YEAR_COUNTS_SQL),
    "state_race_shares": (dashboard.state_race_shares, dashboard_sql.STATE_RACE_SHARES_SQL),
    "geocoding_quality_by_state": (dashboard.geocoding_quality_by_state, dashboard_sql.GEOCODING_QUALITY_BY_STATE_SQL),
    "filter_domains": (dashboard.filter_domains, dashboard_sql.FILTER_DOMAINS_SQL),
    "selection_rows": (dashboard.selection_rows, dashboard_sql.SELECTION_ROWS_SQL),
    "selection_bounds": (dashboard.selection_bounds, dashboard_sql.SELECTION_BOUNDS_SQL),
    "selection_is_empty": (dashboard.selection_is_empty, dashboard_sql.SELECTION_IS_EMPTY_SQL),
    "selection_max_state_count": (dashboard.selection_max_state_count, dashboard_sql.SELECTION_MAX_STATE_COUNT_SQL),
    "grain_gates": (dashboard.grain_gates, dashboard_sql.GRAIN_GATES_SQL),
    "adaptive_series": (dashboard.adaptive_series, dashboard_sql.ADAPTIVE_SERIES_SQL),
    "selection_race_shares": (dashboard.selection_race_shares, dashboard_sql.SELECTION_RACE_SHARES_SQL),
    "selection_state_counts": (dashboard.selection_state_counts, dashboard_sql.SELECTION_STATE_COUNTS_SQL),
    "map_points": (dashboard.map_points, dashboard_sql.MAP_POINTS_SQL),
    "filter_year_range": (dashboard.filter_year_range, dashboard_sql.FILTER_YEAR_RANGE_SQL),
    "selection_summary": (dashboard.selection_summary, dashboard_sql.SELECTION_SUMMARY_SQL),
    # The exported files, read back, must equal the cleaned table.
    "export_clean_csv": (csv_job.export_clean_csv, cleaning_sql.CLEAN_INCIDENTS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder_and_duck(request, sf001, odd):
    folder = sf001 if request.param == "sf0.01" else odd
    return folder, duck_for(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(name, spark, folder_and_duck):
    folder, con = folder_and_duck
    query, sql = CASES[name]
    # Coordinates filled from the gazetteer may differ by one unit in the third decimal on a rounding tie.
    tol = 1.5e-3 if name in {"clean_incidents", "backfill_coordinates", "export_clean_csv"} else 1e-6
    assert_same_rows(query(spark, folder), con, sql, float_tol=tol)
