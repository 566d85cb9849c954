"""CSV files that land in a folder are loaded once each, also after a stop. All records are made up for the test."""

from __future__ import annotations

import os

import pytest

from incidentscope.operators import lookups
from incidentscope.sources import csv_files
from incidentscope.sources.tables import IncidentSources
from incidentscope.streaming import csv_intake
from incidentscope.streaming.incidents import RAW_INCIDENT_SCHEMA

HEADER = "id,name,date,armed,age,gender,race,city,state,flee,longitude,latitude,is_geocoding_exact,threat_level,body_camera"


def line(id_, name="Ann", state="WA", date="2016-02-01"):
    return f"{id_},{name},{date},gun,30.0,M,W,Alpha,{state},Car,-120.0,47.0,True,attack,False"


@pytest.fixture(scope="module")
def lookups_only(spark):
    return lookups.preflight(IncidentSources(
        raw=spark.createDataFrame([], RAW_INCIDENT_SCHEMA),
        gazetteer=spark.createDataFrame([("Alpha Washington", -122.0, 47.5)],
                                        "place string, geo_longitude double, geo_latitude double"),
        state_dim=spark.createDataFrame([("WA", "Washington")], "state string, state_full string"),
        race_dim=spark.createDataFrame([("W", "White"), ("unknown", "unknown")], "race string, race_full string"),
    ))


def deliver(folder, name, *lines, encoding="latin-1"):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes("\n".join([*lines, ""]).encode(encoding))


def load(spark, lookups_only, work, files_per_batch=None):
    arrivals = csv_intake.read_csv_arrivals(spark, str(work / "in"), files_per_batch)
    csv_intake.start_csv_intake(arrivals, lookups_only, str(work / "out"), str(work / "state")).awaitTermination()
    return sorted((r["id"], r["name"]) for r in csv_intake.loaded_incidents(spark, str(work / "out")).collect())


def test_each_file_is_loaded_once(spark, lookups_only, tmp_path):
    deliver(tmp_path / "in", "a.csv", HEADER, line(1, "José"), line(2), line(2))
    assert load(spark, lookups_only, tmp_path) == [(1, "José"), (2, "Ann"), (2, "Ann")]
    deliver(tmp_path / "in" / "later", "a.csv", "," + HEADER, "0," + line(3))
    # An old file that arrives late must not be skipped.
    deliver(tmp_path / "in", "old.csv", HEADER, line(4))
    os.utime(tmp_path / "in" / "old.csv", (1e9, 1e9))
    wanted = [(1, "José"), (2, "Ann"), (2, "Ann"), (3, "Ann"), (4, "Ann")]
    assert load(spark, lookups_only, tmp_path) == wanted
    assert load(spark, lookups_only, tmp_path) == wanted


def test_lost_lines_are_kept_with_file_and_reason(spark, lookups_only, tmp_path):
    deliver(
        tmp_path / "in", "a b.csv", HEADER, line(1), line(2, '"Ann'), "", line("x"), line(3, ""), line(4, state="PR"),
        line(5, '"Ann, ""A"""'), line(6, date="2016-02-30"), HEADER,
    )
    assert load(spark, lookups_only, tmp_path) == [(1, "Ann"), (5, 'Ann, "A"')]
    lost = csv_intake.lost_lines(spark, str(tmp_path / "out")).collect()
    assert sorted((r["outcome"], r["reason"]) for r in lost) == [
        ("rejected", "invalid_date"), ("rejected", "missing_name_or_age"), ("rejected", "unknown_state"),
        ("unparsed", "bad_value"), ("unparsed", "bad_value"), ("unparsed", "empty"), ("unparsed", "malformed"),
    ]
    assert all(r["file_name"].endswith("a%20b.csv") for r in lost)


def test_a_stopped_batch_is_loaded_again_without_repeats(spark, lookups_only, tmp_path):
    for i in range(4):
        deliver(tmp_path / "in", f"{i}.csv", HEADER, line(i))
    wanted = load(spark, lookups_only, tmp_path, files_per_batch=1)
    assert wanted == [(i, "Ann") for i in range(4)]
    # As after a stop between a batch's output and the note that it is done.
    commits = tmp_path / "state" / "commits"
    (commits / "3").unlink()
    (commits / ".3.crc").unlink(missing_ok=True)
    deliver(tmp_path / "in", "4.csv", HEADER, line(4))
    assert load(spark, lookups_only, tmp_path) == [*wanted, (4, "Ann")]


def test_open_quote_spoils_its_own_line_only(spark, tmp_path):
    deliver(tmp_path, "a.csv", "id,name,state", "1,Ann,WA", '2,"Bob,WA', "3,Cy,WA", "4,Di,WA")
    rows = {r["id"]: (r["name"], r["state"]) for r in csv_files.read_raw_csv(spark, str(tmp_path)).collect()}
    assert len(rows) == 4 and [rows[i] for i in (1, 3, 4)] == [("Ann", "WA"), ("Cy", "WA"), ("Di", "WA")]
