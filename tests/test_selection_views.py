"""Selections and linked views on small hand-built incident tables.

Every row here is made up for the test; only the columns the views read are filled.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from incidentscope.operators import aggregates, selection, views
from incidentscope.operators.selection import Selection

D = dt.date.fromisoformat


def incidents(spark, rows):
    """rows: (date text, state, gender, race_full)"""
    data = [
        (i, D(d), st, g, r, D(d).year, D(d).month, D(d).day, f"Person {i}", 30.0, -100.0, 40.0, True)
        for i, (d, st, g, r) in enumerate(rows)
    ]
    return spark.createDataFrame(
        data,
        "id long, date date, state string, gender string, race_full string, year int, month int, day int, "
        "name string, age double, longitude double, latitude double, is_geocoding_exact boolean",
    ).withColumn("received_at", F.lit(None).cast("timestamp"))


def test_state_codes_keep_their_own_counts(spark):
    df = incidents(spark, [("2015-01-01", "WA", "M", "White"), ("2015-01-02", "CA", "M", "White"),
                           ("2015-01-03", "CA", "F", "White")])
    assert {r["state"]: r["n"] for r in aggregates.count_by_state(df).collect()} == {"WA": 1, "CA": 2}


def test_month_keys_are_paired_with_their_counts(spark):
    df = incidents(spark, [("2015-10-01", "WA", "M", "White"), ("2015-02-01", "WA", "M", "White"),
                           ("2015-02-02", "WA", "M", "White")])
    got = [(r["month_key"], r["month_label"], r["n"]) for r in aggregates.count_by_month(df).orderBy("period_start").collect()]
    assert got == [("2015-2", "Feb, 2015", 2), ("2015-10", "Oct, 2015", 1)]


@pytest.mark.parametrize("lo,hi,grain,span,expected", [
    ("2015-01-01", "2016-01-31", "day", 12, "day"),
    ("2015-01-31", "2016-02-01", "day", 13, "year"),
    ("2015-01-01", "2018-01-31", "month", 36, "month"),
    ("2015-01-31", "2018-02-01", "month", 37, "year"),
    ("2015-03-01", "2015-03-20", "day", 0, "day"),
])
def test_grain_follows_span_of_surviving_rows(spark, lo, hi, grain, span, expected):
    df = incidents(spark, [(lo, "WA", "M", "White"), (hi, "WA", "F", "White")])
    sel = Selection("2010-01-01", "2020-12-31", genders=("M", "F"), grain=grain)
    gates = views.grain_gates(df, sel).first()
    assert gates["month_span"] == span
    series = views.adaptive_series(df, sel).collect()
    assert {r["grain"] for r in series} == {expected}
    assert sum(r["n"] for r in series) == 2


def test_empty_gender_list_blanks_every_view(spark):
    df = incidents(spark, [("2015-01-01", "WA", "M", "White"), ("2015-01-02", "CA", "F", "Black"),
                           ("2015-01-03", "CA", "F", "Black")])
    sel = Selection("2015-01-01", "2015-12-31", genders=())
    assert selection.selection_is_empty(df, sel).first()["is_empty"] is True
    gates = views.grain_gates(df, sel).first()
    assert (gates["month_span"], gates["allow_month"], gates["allow_day"]) == (None, False, False)
    assert views.selection_state_counts(df, sel).count() == 0
    assert views.selection_race_shares(df, sel).count() == 0
    assert views.map_points(df, sel).count() == 0
    assert views.adaptive_series(df, sel).count() == 0
    assert selection.selection_max_state_count(df, sel).first()["max_n"] == 2


def test_views_take_different_filters(spark):
    df = incidents(spark, [("2015-01-01", "WA", "M", "White"), ("2015-01-02", "WA", "F", "Black"),
                           ("2015-01-03", "WA", "X", "White"), ("2015-01-04", "CA", "M", "White")])
    sel = Selection("2015-01-01", "2015-12-31", states=("WA",), genders=("M",), race="White")
    # Race shares ignore the race drill-down; state counts ignore the gender filter.
    shares = {r["race_full"]: r["n"] for r in views.selection_race_shares(df, sel).collect()}
    assert shares == {"White": 1}
    assert {r["state"]: r["n"] for r in views.selection_state_counts(df, sel).collect()} == {"WA": 2}
    points = views.map_points(df, sel).collect()
    assert [r["gender"] for r in points] == ["M"]
    assert selection.selection_max_state_count(df, sel).first()["max_n"] == 2


def test_other_genders_are_never_points(spark):
    df = incidents(spark, [("2015-01-01", "WA", "X", "White")])
    sel = Selection("2015-01-01", "2015-12-31", genders=("X",))
    assert selection.selection_rows(df, sel).count() == 1
    assert views.map_points(df, sel).count() == 0


def test_threshold_equal_to_a_count_is_included(spark):
    df = incidents(spark, [("2015-01-01", "WA", "M", "White"), ("2015-01-02", "WA", "M", "White"),
                           ("2015-01-03", "CA", "M", "White")])
    assert {r["state"] for r in aggregates.states_with_at_least(df, 2).collect()} == {"WA"}


@pytest.mark.parametrize("start,end,expected", [
    ("2017-02-29", "2017-12-31", ["2017-03-01"]),
    ("2017-01-01", "2017-02-29", ["2017-02-28"]),
    ("2016-11-01", "2016-02-01", []),
    ("2017-02-00", "2017-02-28", ["2017-02-28"]),
    ("2017-13-01", "2018-12-31", []),
])
def test_text_bounds_compare_like_iso_text(spark, start, end, expected):
    df = incidents(spark, [("2017-02-28", "WA", "M", "White"), ("2017-03-01", "WA", "M", "White")])
    sel = Selection(start, end)
    got = sorted(r["date"].isoformat() for r in selection.selection_rows(df, sel).collect())
    assert got == expected


def test_year_slider_move_keeps_invalid_text_and_clamps(spark):
    df = incidents(spark, [("2015-01-02", "WA", "M", "White"), ("2017-03-01", "WA", "M", "White"),
                           ("2022-06-23", "WA", "M", "White")])
    r = views.filter_year_range(df, "2016-02-29", "2019-12-31", 2017, 2018).first()
    assert (r["start_date"], r["end_date"], r["n"]) == ("2017-02-29", "2018-12-31", 1)
    r = views.filter_year_range(df, "2016-02-29", "2019-12-31", 2010, 2030).first()
    assert (r["start_date"], r["end_date"], r["n"]) == ("2015-01-02", "2022-06-23", 3)
    r = views.filter_year_range(df, "2015-11-01", "2017-02-01", 2016, 2016).first()
    assert (r["start_date"], r["end_date"], r["n"]) == ("2016-11-01", "2016-02-01", 0)


def test_race_label_with_a_quote_is_a_literal(spark):
    df = incidents(spark, [("2015-01-01", "WA", "M", "O'Neil"), ("2015-01-02", "CA", "M", "White")])
    assert [r["state"] for r in aggregates.states_for_race(df, "O'Neil").collect()] == ["WA"]
    assert aggregates.states_for_race(df, "' OR '1'='1").count() == 0


def test_filter_domains_single_day(spark):
    df = incidents(spark, [("2015-01-01", "WA", "M", "White")])
    got = sorted((r["dimension"], r["value"]) for r in aggregates.filter_domains(df, 0).collect())
    assert got == [("gender", "M"), ("max_date", "2015-01-01"), ("min_date", "2015-01-01"),
                   ("state", "WA"), ("year", "2015")]


def test_shares_add_up_to_one_hundred(spark):
    df = incidents(spark, [("2015-01-01", "WA", "M", "White"), ("2015-01-02", "WA", "M", "Black"),
                           ("2015-01-03", "CA", "M", "Black")])
    assert abs(sum(r["pct"] for r in aggregates.share_by_race(df).collect()) - 100.0) < 1e-9
    per_state = {}
    for r in aggregates.state_race_shares(df).collect():
        per_state[r["state"]] = per_state.get(r["state"], 0.0) + r["pct"]
    assert all(abs(v - 100.0) < 1e-9 for v in per_state.values())


def test_boundary_rows_single_day_counts_each_row_per_side(spark):
    df = incidents(spark, [("2015-01-01", "WA", "M", "White"), ("2015-01-01", "CA", "F", "White")])
    sides = sorted(r["side"] for r in aggregates.boundary_rows(df).collect())
    assert sides == ["first", "first", "last", "last"]
    top = aggregates.boundary_row(df, "last").first()
    assert (top["year"], top["month"], top["day"]) == (2015, 1, 1)
