"""Physical plans: lookups broadcast, filters and columns pushed into scans, no Python evaluation."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pytest

from incidentscope.operators import selection, views
from incidentscope.plans import cleaning_job, dashboard
from incidentscope.plans.cleaning_job import read_cleaned, run_clean_job, sources_checked


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def cleaned_path(spark, sf0001):
    sources = sources_checked(spark, sf0001)
    out = run_clean_job(spark, sources, os.path.join(tempfile.mkdtemp(prefix="incidentscope-plan-"), "job"))
    return out.cleaned, sources.raw.columns


def test_cleaning_broadcasts_every_lookup_and_never_shuffles_incidents(spark, sf0001):
    plan = plan_text(cleaning_job.cleaned_incidents(spark, sf0001))
    details = [line for line in plan.splitlines() if line.startswith("(") and "BroadcastHashJoin" in line]
    assert len(details) == 3
    assert "SortMergeJoin" not in plan
    assert "Exchange hashpartitioning" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_yearly_counts_read_only_the_needed_columns(spark, sf0001):
    plan = plan_text(dashboard.count_by_year(spark, sf0001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert schemas
    for schema in schemas:
        for unused in ("threat_level", "body_camera", "received_at", "armed", "flee", "is_geocoding_exact"):
            assert unused not in schema


def test_selection_prunes_year_partitions_and_pushes_the_date_filter(spark, cleaned_path):
    path, raw_columns = cleaned_path
    stored = read_cleaned(spark, path, raw_columns)
    sel = selection.Selection("2016-01-01", "2016-06-30", ("CA", "TX"), ("M", "F"))
    plan = plan_text(selection.selection_rows(stored, sel))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year" in plan
    pushed = plan.split("PushedFilters:")[1].splitlines()[0]
    assert "date" in pushed and "state" in pushed


@pytest.mark.parametrize("query", [
    lambda t, s: views.selection_race_shares(t, s),
    lambda t, s: views.selection_state_counts(t, s),
    lambda t, s: views.filter_year_range(t, s.start, s.end, 2017, 2018),
], ids=["race shares", "state counts", "year range"])
def test_views_of_a_stored_table_prune_years(spark, cleaned_path, query):
    stored = read_cleaned(spark, *cleaned_path)
    plan = plan_text(query(stored, selection.Selection("2016-01-01", "2016-06-30", ("CA", "TX"), ("M", "F"))))
    assert "PartitionFilters: [isnotnull(year" in plan


def test_latest_versions_sort_no_rows_before_dealing_them(spark, sf0001):
    tree = plan_text(cleaning_job.latest_incident_versions(spark, sf0001)).split("\n\n")[0]
    assert "Sort" in tree and "Sort" not in tree[tree.index("Exchange"):]
