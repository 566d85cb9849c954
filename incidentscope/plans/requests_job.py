"""Bulk answers for the logged dashboard requests in a folder's ``view_requests`` table.

All request queries read the count cube of the cleaned incidents, and most of
them the prefix table built from it (see ``operators.requests``). Requests meet
the prefix table through equi-joins and are never joined to incident rows, which
are cleaned in a single pass for each query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incidentscope.operators import requests as ops
from incidentscope.operators.aggregates import incident_count_cube
from incidentscope.plans.cleaning_job import cleaned_incidents
from incidentscope.session import checkpoint_dir
from incidentscope.sources.tables import read_table


def _inputs(spark: SparkSession, folder: str):
    return read_table(spark, folder, "view_requests"), incident_count_cube(cleaned_incidents(spark, folder))


def stored_tables(spark: SparkSession, cube: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The count cube and its prefix table, each computed once and checkpointed.

    Their sizes are bounded by the dimensions, so writing them is cheap; every
    lookup and the broadcast size check then read the stored copies.
    """
    checkpoint_dir(spark)
    cube = cube.checkpoint(eager=True)
    return cube, ops.prefix_table(cube).checkpoint(eager=True)


def request_date_ranges(spark: SparkSession, folder: str) -> DataFrame:
    reqs, cube = _inputs(spark, folder)
    return ops.request_date_ranges(reqs, cube)


def request_summary(spark: SparkSession, folder: str) -> DataFrame:
    reqs, cube = _inputs(spark, folder)
    return ops.request_summary(reqs, *stored_tables(spark, cube))


def request_series(spark: SparkSession, folder: str) -> DataFrame:
    reqs, cube = _inputs(spark, folder)
    return ops.request_series(reqs, *stored_tables(spark, cube))


def request_race_shares(spark: SparkSession, folder: str) -> DataFrame:
    reqs, cube = _inputs(spark, folder)
    return ops.request_race_shares(reqs, *stored_tables(spark, cube))


def request_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    reqs, cube = _inputs(spark, folder)
    return ops.request_state_counts(reqs, *stored_tables(spark, cube))


def request_offered_states(spark: SparkSession, folder: str) -> DataFrame:
    reqs, cube = _inputs(spark, folder)
    return ops.request_offered_states(reqs, cube)


def request_race_states(spark: SparkSession, folder: str) -> DataFrame:
    reqs, cube = _inputs(spark, folder)
    return ops.request_race_states(reqs, cube)
