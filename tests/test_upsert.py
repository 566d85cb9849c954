"""Keyed upsert of the cleaned table on small hand-built deliveries (all values made up for the test)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from incidentscope.operators import lookups
from incidentscope.plans import upsert
from incidentscope.sources.tables import IncidentSources
from incidentscope.streaming.incidents import RAW_INCIDENT_SCHEMA

T0 = dt.datetime(2016, 1, 1, 8, 0, 0)


def record(id_, name, hours, state="WA", race="W"):
    return (id_, name, "2015-06-01", "gun", 30.0, "M", race, "Alpha", state, "Car", -120.0, 47.0, True,
            "attack", False, T0 + dt.timedelta(hours=hours))


@pytest.fixture(scope="module")
def lookups_only(spark):
    empty = spark.createDataFrame([], RAW_INCIDENT_SCHEMA)
    return lookups.preflight(IncidentSources(
        raw=empty,
        gazetteer=spark.createDataFrame([("Alpha Washington", -122.0, 47.5)],
                                        "place string, geo_longitude double, geo_latitude double"),
        state_dim=spark.createDataFrame([("WA", "Washington")], "state string, state_full string"),
        race_dim=spark.createDataFrame([("W", "White"), ("unknown", "unknown")], "race string, race_full string"),
    ))


def batch(spark, rows):
    return spark.createDataFrame(rows, RAW_INCIDENT_SCHEMA)


def names(df):
    return {r["id"]: r["name"] for r in df.select("id", "name").collect()}


def test_latest_version_wins_whatever_the_batch_order(spark, lookups_only):
    table = os.path.join(tempfile.mkdtemp(prefix="incidentscope-upsert-"), "t")
    upsert.merge_batches(spark, table, [(1, batch(spark, [record(1, "new", 5), record(2, "two", 1)]))])
    # An older version of id 1 delivered later must not replace the newer one.
    upsert.merge_batches(spark, table, [(2, batch(spark, [record(1, "old", 1)]))])
    assert names(upsert.current_table(spark, table, lookups_only)) == {1: "new", 2: "two"}


def test_rerunning_a_batch_changes_nothing(spark, lookups_only):
    table = os.path.join(tempfile.mkdtemp(prefix="incidentscope-upsert-"), "t")
    first = batch(spark, [record(1, "a", 1), record(1, "a", 1)])
    assert upsert.merge_batches(spark, table, [(1, first)]) == [1]
    before = sorted(map(tuple, upsert.current_table(spark, table, lookups_only).collect()))
    assert upsert.merge_batches(spark, table, [(1, first)]) == []
    after = sorted(map(tuple, upsert.current_table(spark, table, lookups_only).collect()))
    assert before == after and len(after) == 1


def test_rejected_latest_version_removes_the_id(spark, lookups_only):
    table = os.path.join(tempfile.mkdtemp(prefix="incidentscope-upsert-"), "t")
    upsert.merge_batches(spark, table, [(1, batch(spark, [record(1, "ok", 1), record(2, "stays", 1)]))])
    upsert.merge_batches(spark, table, [(2, batch(spark, [record(1, "moved", 2, state="PR")]))])
    assert names(upsert.current_table(spark, table, lookups_only)) == {2: "stays"}


def test_later_batches_update_the_table(spark, lookups_only):
    table = os.path.join(tempfile.mkdtemp(prefix="incidentscope-upsert-"), "t")
    upsert.merge_batches(spark, table, [
        (1, batch(spark, [record(1, "a1", 1), record(2, "b1", 1)])),
        (2, batch(spark, [record(1, "a2", 2)])),
    ])
    before = names(upsert.current_table(spark, table, lookups_only))
    upsert.merge_batches(spark, table, [(3, batch(spark, [record(2, "b3", 3)]))])
    assert before == {1: "a2", 2: "b1"}
    assert names(upsert.current_table(spark, table, lookups_only)) == {1: "a2", 2: "b3"}


def test_late_lower_numbered_batch_is_kept(spark, lookups_only):
    table = os.path.join(tempfile.mkdtemp(prefix="incidentscope-upsert-"), "t")
    upsert.merge_batches(spark, table, [(1, batch(spark, [record(1, "a", 1)])), (3, batch(spark, [record(3, "c", 1)]))])
    assert upsert.merge_batches(spark, table, [(2, batch(spark, [record(2, "b", 1)]))]) == [2]
    assert names(upsert.current_table(spark, table, lookups_only)) == {1: "a", 2: "b", 3: "c"}


def test_half_written_batch_is_ignored_and_redone(spark, lookups_only):
    table = os.path.join(tempfile.mkdtemp(prefix="incidentscope-upsert-"), "t")
    whole = batch(spark, [record(1, "a", 1), record(2, "b", 1)])
    # What a job leaves that stopped before its delivery was complete.
    stopped = whole.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    stopped.parquet(os.path.join(table, "batch=1"))
    upsert.merge_batches(spark, table, [(2, batch(spark, [record(3, "c", 1)]))])
    assert names(upsert.current_table(spark, table, lookups_only)) == {3: "c"}
    assert upsert.merge_batches(spark, table, [(1, whole)]) == [1]
    assert names(upsert.current_table(spark, table, lookups_only)) == {1: "a", 2: "b", 3: "c"}
