"""Cleaning rules on small hand-built rows, one odd case per row.

All names, places and coordinates here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import types as T

from incidentscope.operators import cleaning, lookups
from incidentscope.sources.tables import IncidentSources
from incidentscope.streaming.incidents import RAW_INCIDENT_SCHEMA

ARRIVED = dt.datetime(2015, 1, 5, 12, 0, 0)
BASE = dict(
    id=1, name="Test Person", date="2015-01-02", armed="knife", age=30.0, gender="M", race="W",
    city="Alpha", state="WA", flee="Car", longitude=-120.0625, latitude=47.0625,
    is_geocoding_exact=True, threat_level="attack", body_camera=False, received_at=ARRIVED,
)
# The race labels and a few state names used by the cleaning job.
RACES = [("W", "White"), ("B", "Black"), ("A", "Asian"), ("N", "Native American"),
         ("H", "Hispanic"), ("O", "Other"), ("unknown", "unknown")]
STATES = [("WA", "Washington"), ("CA", "California"), ("DC", "District of Columbia")]

# (change to the base row, expected reject reason or None)
CASES = {
    "base": ({}, None),
    "name_null": ({"name": None}, "missing_name_or_age"),
    "age_null": ({"age": None}, "missing_name_or_age"),
    "age_nan": ({"age": float("nan")}, "missing_name_or_age"),
    "blank_name": ({"name": "  "}, None),
    "defaults": ({"armed": None, "race": None, "flee": None}, None),
    "gender_null": ({"gender": None}, "unknown_gender"),
    "gender_unknown": ({"gender": "unknown"}, "unknown_gender"),
    "gender_Unknown_kept": ({"gender": "Unknown"}, None),
    "gender_x": ({"gender": "X"}, None),
    "geocoded": ({"longitude": None}, None),
    "latitude_only_missing": ({"latitude": None}, None),
    "city_null": ({"longitude": None, "city": None}, "unresolved_location"),
    "city_unlisted": ({"longitude": None, "city": "Beta"}, "unresolved_location"),
    "city_case": ({"longitude": None, "city": "alpha"}, "unresolved_location"),
    "unlisted_state_needing_lookup": ({"longitude": None, "state": "PR"}, "unresolved_location"),
    "unlisted_state": ({"state": "PR"}, "unknown_state"),
    "unlisted_race": ({"race": "Z"}, "unknown_race"),
    "impossible_day": ({"date": "2015-02-30"}, "invalid_date"),
    "year_only": ({"date": "2015"}, "invalid_date"),
    "slashes": ({"date": "2016/07/04"}, "invalid_date"),
    "leading_space": ({"date": " 2015-01-02"}, "invalid_date"),
    "date_null": ({"date": None}, "invalid_date"),
    "leap_day": ({"date": "2016-02-29"}, None),
    "name_before_date": ({"name": None, "date": "2015"}, "missing_name_or_age"),
}


@pytest.fixture(scope="module")
def sources(spark):
    rows = []
    for i, (change, _) in enumerate(CASES.values()):
        rows.append({**BASE, **change, "id": i})
    raw = spark.createDataFrame([tuple(r[f.name] for f in RAW_INCIDENT_SCHEMA.fields) for r in rows],
                                RAW_INCIDENT_SCHEMA)
    gazetteer = spark.createDataFrame(
        [("Alpha Washington", -122.33207, 47.60621), ("Gamma California", None, 36.0)],
        "place string, geo_longitude double, geo_latitude double",
    )
    return IncidentSources(
        raw=raw,
        gazetteer=gazetteer,
        state_dim=spark.createDataFrame(STATES, "state string, state_full string"),
        race_dim=spark.createDataFrame(RACES, "race string, race_full string"),
    )


@pytest.fixture(scope="module")
def annotated(sources):
    rows = cleaning.annotate_incidents(lookups.preflight(sources)).collect()
    names = list(CASES)
    return {names[r["id"]]: r for r in rows}


@pytest.mark.parametrize("case", sorted(CASES))
def test_first_failed_rule(case, annotated):
    assert annotated[case]["reject_reason"] == CASES[case][1]


def test_kept_row_gains_derived_columns(annotated):
    r = annotated["base"]
    assert (r["race_full"], r["state_full"], r["gender_binary"]) == ("White", "Washington", 1)
    assert (r["year"], r["month"], r["day"]) == (2015, 1, 2)
    assert (r["longitude"], r["latitude"], r["is_geocoding_exact"]) == (-120.0625, 47.0625, True)


def test_defaults_fill_categories(annotated):
    r = annotated["defaults"]
    assert (r["armed"], r["race"], r["flee"], r["race_full"]) == ("undetermined", "unknown", "unknown", "unknown")


def test_backfill_rounds_and_replaces_both_coordinates(annotated):
    r = annotated["geocoded"]
    assert math.isclose(r["longitude"], -122.332) and math.isclose(r["latitude"], 47.606)
    assert r["is_geocoding_exact"] is False and r["backfilled"] is True


def test_null_latitude_alone_is_kept(annotated):
    r = annotated["latitude_only_missing"]
    assert r["latitude"] is None and r["longitude"] == -120.0625 and r["is_geocoding_exact"] is True


def test_other_gender_is_kept_with_flag_zero(annotated):
    assert annotated["gender_x"]["gender_binary"] == 0


def test_clean_and_rejects_partition_the_input(sources):
    checked = lookups.preflight(sources)
    kept = cleaning.clean_incidents(checked).count()
    rejected = cleaning.clean_rejects(checked).count()
    assert kept + rejected == sources.raw.count()
    assert kept == sum(1 for _, reason in CASES.values() if reason is None)


def test_extra_columns_pass_through(spark, sources):
    raw = sources.raw.withColumn("source_note", sources.raw["id"].cast("string"))
    cleaned = cleaning.clean_incidents(lookups.preflight(IncidentSources(
        raw=raw, gazetteer=sources.gazetteer, state_dim=sources.state_dim, race_dim=sources.race_dim)))
    assert "source_note" in cleaned.columns
    assert cleaned.columns.index("source_note") < cleaned.columns.index("race_full")
    assert isinstance(cleaned.schema["date"].dataType, T.DateType)


def test_repeated_gazetteer_place_is_refused(spark, sources):
    doubled = sources.gazetteer.unionByName(sources.gazetteer)
    with pytest.raises(lookups.LookupTableError):
        lookups.preflight(IncidentSources(raw=sources.raw, gazetteer=doubled,
                                          state_dim=sources.state_dim, race_dim=sources.race_dim))


def test_shuffle_join_path_matches_broadcast_path(sources):
    checked = lookups.preflight(sources)
    broadcast = sorted(map(tuple, cleaning.clean_incidents(checked).collect()), key=str)
    shuffled = sorted(map(tuple, cleaning.clean_incidents(
        IncidentSources(raw=sources.raw, gazetteer=sources.gazetteer, state_dim=sources.state_dim,
                        race_dim=sources.race_dim), max_broadcast_rows=0).collect()), key=str)
    assert broadcast == shuffled


def test_validate_gazetteer_reports_first_problem(spark):
    gaz = spark.createDataFrame(
        [("A", 1.0, 1.0), ("A", 2.0, 2.0), ("B", None, 1.0), ("C", 200.0, 1.0), ("D", 1.0, 1.0)],
        "place string, geo_longitude double, geo_latitude double",
    )
    got = {r["place"]: (r["problem"], r["rows"]) for r in lookups.validate_gazetteer(gaz).collect()}
    assert got == {"A": ("repeated_place", 2), "B": ("missing_coordinates", 1), "C": ("out_of_range", 1)}
