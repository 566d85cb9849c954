"""The linked views of one selection answered from the count cube equal the views computed from incident rows."""

from __future__ import annotations

import pytest

from incidentscope.operators import selection, views
from incidentscope.operators.selection import Selection
from incidentscope.plans.cleaning_job import cleaned_incidents

SELECTIONS = [
    Selection("2016-01-01", "2018-06-30", ("CA", "TX", "FL", "NY", "AK"), ("M", "F"), None, "month"),
    Selection("2017-02-29", "2017-09-30", None, ("F",), "White", "day"),
    Selection("2015-01-01", "2022-12-31", ("WA",), ("M", "F", "X"), None, "year"),
    Selection("2016-01-01", "2016-12-31", ("CA",), (), None, "year"),
    Selection("2019-01-01", "2018-01-01", None, ("M",), None, "year"),
]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def incidents(spark, odd):
    return cleaned_incidents(spark, odd).checkpoint()


@pytest.mark.parametrize("sel", SELECTIONS, ids=range(len(SELECTIONS)))
def test_cube_views_equal_row_views(incidents, sel):
    cube = views.count_cube(incidents)
    out = views.cross_filter(incidents, sel, cube)
    assert rows(out["series"].select("grain", "period_start", "period_key", "period_label", "n")) == rows(
        views.adaptive_series(incidents, sel))
    assert rows(out["race_share"]) == rows(views.selection_race_shares(incidents, sel))
    assert rows(out["state_counts"]) == rows(views.selection_state_counts(incidents, sel))
    assert rows(out["points"]) == rows(views.map_points(incidents, sel))
    summary = out["summary"].first()
    assert summary["is_empty"] == selection.selection_is_empty(incidents, sel).first()["is_empty"]
    assert summary["max_state_count"] == selection.selection_max_state_count(incidents, sel).first()["max_n"]
    gates = views.grain_gates(incidents, sel).first()
    assert (summary["month_span"], summary["allow_month"], summary["allow_day"]) == tuple(gates)
