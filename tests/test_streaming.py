"""Streaming jobs on hand-built arrival files: restart from the checkpoint loses and repeats nothing,
and late records still count. All records are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from incidentscope.operators import cleaning, lookups
from incidentscope.sources.tables import IncidentSources
from incidentscope.streaming import incidents as streams

T0 = dt.datetime(2016, 1, 1, 8, 0, 0)


def record(id_, date, arrived_days, state="WA", name="Someone"):
    return (id_, name, date, "gun", 30.0, "M", "W", "Alpha", state, "Car", -120.0, 47.0, True,
            "attack", False, T0 + dt.timedelta(days=arrived_days))


@pytest.fixture(scope="module")
def lookups_only(spark):
    return lookups.preflight(IncidentSources(
        raw=spark.createDataFrame([], streams.RAW_INCIDENT_SCHEMA),
        gazetteer=spark.createDataFrame([("Alpha Washington", -122.0, 47.5)],
                                        "place string, geo_longitude double, geo_latitude double"),
        state_dim=spark.createDataFrame([("WA", "Washington"), ("CA", "California")], "state string, state_full string"),
        race_dim=spark.createDataFrame([("W", "White"), ("unknown", "unknown")], "race string, race_full string"),
    ))


DELIVERIES = [
    [record(1, "2015-12-30", 0), record(2, "2015-12-31", 0, name=None)],
    [record(3, "2016-01-01", 1, state="CA"), record(3, "2016-01-01", 1, state="CA")],
    # Arrives years after its date.
    [record(4, "2013-05-05", 900), record(5, "2015-12-30", 901, state="PR")],
]


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, streams.RAW_INCIDENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_clean_stream_restarts_exactly_once(spark, lookups_only):
    work = tempfile.mkdtemp(prefix="incidentscope-stream-")
    arrivals, out, ckpt = (os.path.join(work, d) for d in ("in", "out", "ckpt"))
    for rows in DELIVERIES:
        deliver(spark, arrivals, rows)
        stream = streams.read_arrivals(spark, arrivals, streams.RAW_INCIDENT_SCHEMA)
        streams.start_clean_stream(spark, stream, lookups_only, out, ckpt).awaitTermination()
    everything = spark.createDataFrame([r for rows in DELIVERIES for r in rows], streams.RAW_INCIDENT_SCHEMA)
    expected_clean = cleaning.clean_incidents(
        IncidentSources(raw=everything, gazetteer=lookups_only.gazetteer, state_dim=lookups_only.state_dim,
                        race_dim=lookups_only.race_dim))
    cleaned = streams.read_stream_output(spark, os.path.join(out, "cleaned"), expected_clean.columns)
    assert sorted(map(tuple, cleaned.collect())) == sorted(map(tuple, expected_clean.collect()))
    rejects = {r["id"]: r["reason"] for r in streams.read_stream_output(spark, os.path.join(out, "rejects")).collect()}
    assert rejects == {2: "missing_name_or_age", 5: "unknown_state"}


def test_daily_counts_keep_late_records(spark, lookups_only):
    work = tempfile.mkdtemp(prefix="incidentscope-stream-")
    arrivals, out, ckpt = (os.path.join(work, d) for d in ("in", "out", "ckpt"))
    for rows in DELIVERIES:
        deliver(spark, arrivals, rows)
        stream = streams.read_arrivals(spark, arrivals, streams.RAW_INCIDENT_SCHEMA)
        streams.start_daily_state_counts(spark, stream, lookups_only, out, ckpt).awaitTermination()
    got = {(r["date"].isoformat(), r["state"]): r["n"] for r in streams.latest_counts(spark, out).collect()}
    assert got == {("2015-12-30", "WA"): 1, ("2016-01-01", "CA"): 2, ("2013-05-05", "WA"): 1}
