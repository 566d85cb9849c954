"""Counts of current incidents under corrections that arrive in any order. All records are made up for the test."""

from __future__ import annotations

import random

import pytest

from incidentscope.operators import lookups
from incidentscope.sources.tables import IncidentSources
from incidentscope.streaming import current_counts
from incidentscope.streaming import incidents as streams
from test_streaming import deliver, record


@pytest.fixture(scope="module")
def lookups_only(spark):
    return lookups.preflight(IncidentSources(
        raw=spark.createDataFrame([], streams.RAW_INCIDENT_SCHEMA),
        gazetteer=spark.createDataFrame([("Alpha Washington", -122.0, 47.5)],
                                        "place string, geo_longitude double, geo_latitude double"),
        state_dim=spark.createDataFrame([("WA", "Washington"), ("CA", "California")], "state string, state_full string"),
        race_dim=spark.createDataFrame([("W", "White"), ("unknown", "unknown")], "race string, race_full string"),
    ))


def count(spark, lookups_only, work, rows):
    if rows:
        deliver(spark, str(work / "in"), rows)
    stream = streams.read_arrivals(spark, str(work / "in"), streams.RAW_INCIDENT_SCHEMA)
    current_counts.start_current_counts(stream, lookups_only, str(work / "out"), str(work / "state")).awaitTermination()
    found = current_counts.current_counts(spark, str(work / "out")).collect()
    return {(r["date"].isoformat(), r["state"]): r["n"] for r in found}


def test_corrections_move_incidents(spark, lookups_only, tmp_path):
    day = "2015-12-30"
    first = [record(1, day, 0), record(2, day, 0), record(2, day, 0), record(3, day, 0, name=None)]
    assert count(spark, lookups_only, tmp_path, first) == {(day, "WA"): 2}
    # Id 1 moves to another state, id 3 passes now, and id 2 gets a version older than its first.
    second = [record(1, day, 5, state="CA"), record(3, "2016-01-02", 5), record(2, "2014-01-01", -3)]
    assert count(spark, lookups_only, tmp_path, second) == {(day, "WA"): 1, (day, "CA"): 1, ("2016-01-02", "WA"): 1}
    # The latest version of id 1 is rejected; copies of id 2 change nothing.
    third = [record(1, day, 9, state="PR"), record(2, day, 0)]
    assert count(spark, lookups_only, tmp_path, third) == {(day, "WA"): 1, ("2016-01-02", "WA"): 1}
    # As after a stop between a batch's output and the note that it is done.
    (tmp_path / "state" / "commits" / "2").unlink()
    (tmp_path / "state" / "commits" / ".2.crc").unlink(missing_ok=True)
    assert count(spark, lookups_only, tmp_path, []) == {(day, "WA"): 1, ("2016-01-02", "WA"): 1}


def test_split_into_batches_does_not_matter(spark, lookups_only, tmp_path):
    rng = random.Random(2)
    rows = [record(rng.randint(1, 30), f"2016-01-0{rng.randint(1, 4)}", day, rng.choice(["WA", "CA", "PR"])) for day in range(120)]
    latest = {r[0]: r for r in rows}
    wanted = {}
    for r in latest.values():
        if r[8] != "PR":
            wanted[r[2], r[8]] = wanted.get((r[2], r[8]), 0) + 1
    rng.shuffle(rows)
    for i in range(0, 120, 40):
        found = count(spark, lookups_only, tmp_path, rows[i : i + 40])
    assert found == wanted


def test_no_record_passes_through_python(spark, lookups_only, capsys):
    groups = current_counts.latest_groups(spark.createDataFrame([], streams.RAW_INCIDENT_SCHEMA), lookups_only)
    current_counts.group_changes(groups, groups).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Pandas" not in plan and "Python" not in plan
