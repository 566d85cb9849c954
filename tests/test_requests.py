"""Bulk request answers against a brute-force reference: every request joined to every incident it admits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck_for
from incidentscope.plans import requests_job, requests_sql

NAMES = [
    "request_date_ranges", "request_summary", "request_series", "request_race_shares",
    "request_state_counts", "request_offered_states", "request_race_states",
]


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck_for(odd)


@pytest.mark.parametrize("name", NAMES)
def test_request_query_matches_brute_force(name, spark, odd, duck_odd):
    query = getattr(requests_job, name)
    sql = getattr(requests_sql, f"{name.upper()}_SQL")
    assert_same_rows(query(spark, odd), duck_odd, sql)


INCIDENTS = [
    # (date, state, gender, race_full, n); the year 2915 is a typing error made up for the test
    ("2015-03-01", "CA", "M", "White", 2),
    ("2015-03-05", "TX", "F", "Black", 1),
    ("2018-07-09", "CA", "F", "White", 4),
    ("2915-01-03", "CA", "M", "White", 1),
]


@pytest.fixture(scope="module")
def small_cube(spark):
    rows = spark.createDataFrame(INCIDENTS, "date string, state string, gender string, race_full string, n long")
    return rows.withColumn("date", F.col("date").cast("date")).checkpoint()


def one_request(spark, start, end, states=None, genders=("M", "F"), race=None, grain="year"):
    schema = ("request_id long, start_date string, end_date string, states array<string>, genders array<string>, "
              "race_label string, grain string, year_lo int, year_hi int, min_count int")
    return spark.createDataFrame([(1, start, end, states, list(genders), race, grain, None, None, 0)], schema)
