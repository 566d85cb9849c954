"""Dashboard queries over the cleaned incidents of the inputs in a folder.

Each function takes the session and the folder of input tables and returns
a lazy DataFrame. Parameterised queries take keyword arguments; their
defaults are the dashboard's example selection: mid-2016 to mid-2018 in five
large states, both genders, no race drill-down, monthly bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incidentscope.operators import aggregates, selection, views
from incidentscope.operators.selection import Selection
from incidentscope.plans.cleaning_job import cleaned_incidents, sources_checked
from incidentscope.operators.cleaning import annotate_incidents

EXAMPLE_SELECTION = Selection(
    start="2016-01-01",
    end="2018-06-30",
    states=("CA", "TX", "FL", "NY", "AK"),
    genders=("M", "F"),
    race=None,
    grain="month",
)


def count_by_race(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.count_by_race(cleaned_incidents(spark, folder))


def share_by_race(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.share_by_race(cleaned_incidents(spark, folder))


def count_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.count_by_year(cleaned_incidents(spark, folder))


def count_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.count_by_month(cleaned_incidents(spark, folder))


def count_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.count_by_day(cleaned_incidents(spark, folder))


def count_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.count_by_state(cleaned_incidents(spark, folder))


def state_count_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.state_count_ranking(cleaned_incidents(spark, folder))


def max_state_count(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.max_state_count(cleaned_incidents(spark, folder))


def states_with_at_least(spark: SparkSession, folder: str, k: int = 550) -> DataFrame:
    return aggregates.states_with_at_least(cleaned_incidents(spark, folder), k)


def states_for_race(spark: SparkSession, folder: str, label: str = "Native American") -> DataFrame:
    return aggregates.states_for_race(cleaned_incidents(spark, folder), label)


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.date_bounds(cleaned_incidents(spark, folder))


def boundary_rows(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.boundary_rows(cleaned_incidents(spark, folder))


def distinct_years(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.distinct_years(cleaned_incidents(spark, folder))


def distinct_states(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.distinct_states(cleaned_incidents(spark, folder))


def distinct_genders(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.distinct_genders(cleaned_incidents(spark, folder))


def distinct_months(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.distinct_months(cleaned_incidents(spark, folder))


def incident_count_cube(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.incident_count_cube(cleaned_incidents(spark, folder))


def state_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.state_year_counts(cleaned_incidents(spark, folder))


def state_race_shares(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.state_race_shares(cleaned_incidents(spark, folder))


def geocoding_quality_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.geocoding_quality_by_state(annotate_incidents(sources_checked(spark, folder)))


def approx_distinct_cities_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.approx_distinct_cities_by_state(cleaned_incidents(spark, folder))


def filter_domains(spark: SparkSession, folder: str, min_count: int = 0) -> DataFrame:
    return aggregates.filter_domains(cleaned_incidents(spark, folder), min_count)


def selection_rows(spark: SparkSession, folder: str, sel: Selection = EXAMPLE_SELECTION) -> DataFrame:
    return selection.selection_rows(cleaned_incidents(spark, folder), sel)


def selection_bounds(spark: SparkSession, folder: str, sel: Selection = EXAMPLE_SELECTION) -> DataFrame:
    return selection.selection_bounds(cleaned_incidents(spark, folder), sel)


def selection_is_empty(spark: SparkSession, folder: str, sel: Selection = EXAMPLE_SELECTION) -> DataFrame:
    return selection.selection_is_empty(cleaned_incidents(spark, folder), sel)


def selection_max_state_count(spark: SparkSession, folder: str, sel: Selection = EXAMPLE_SELECTION) -> DataFrame:
    return selection.selection_max_state_count(cleaned_incidents(spark, folder), sel)


def grain_gates(spark: SparkSession, folder: str, sel: Selection = EXAMPLE_SELECTION) -> DataFrame:
    return views.grain_gates(cleaned_incidents(spark, folder), sel)


def adaptive_series(spark: SparkSession, folder: str, sel: Selection = EXAMPLE_SELECTION) -> DataFrame:
    return views.adaptive_series(cleaned_incidents(spark, folder), sel)


def selection_race_shares(spark: SparkSession, folder: str, sel: Selection = EXAMPLE_SELECTION) -> DataFrame:
    return views.selection_race_shares(cleaned_incidents(spark, folder), sel)


def selection_state_counts(spark: SparkSession, folder: str, sel: Selection = EXAMPLE_SELECTION) -> DataFrame:
    return views.selection_state_counts(cleaned_incidents(spark, folder), sel)


def map_points(spark: SparkSession, folder: str, sel: Selection = EXAMPLE_SELECTION) -> DataFrame:
    return views.map_points(cleaned_incidents(spark, folder), sel)


def filter_year_range(spark: SparkSession, folder: str, start: str = "2016-02-29", end: str = "2019-12-31",
                      year_lo: int | None = 2017, year_hi: int | None = 2018) -> DataFrame:
    return views.filter_year_range(cleaned_incidents(spark, folder), start, end, year_lo, year_hi)


def selection_summary(spark: SparkSession, folder: str, sel: Selection = EXAMPLE_SELECTION) -> DataFrame:
    """One-row summary of a selection (emptiness, slider years, colour-scale top, grain gates),
    answered from the count cube like every linked view except the map points."""
    return views.cross_filter(cleaned_incidents(spark, folder), sel)["summary"]
