"""Whole-table aggregates over the cleaned incident table.

Every grouped count is a ``groupBy`` whose partial aggregation runs before
the shuffle, so a hot key (one state holding a large share of the rows)
reaches the reducers as one partial count per task, not as raw rows. The
percentage and ranking windows only ever see aggregated rows, bounded by the
number of labels or states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentscope.functions.dates import iso_text, month_key, month_label


def n_rows() -> F.Column:
    """Row count named ``n``."""
    return F.count(F.lit(1)).alias("n")


def count_by(incidents: DataFrame, *keys: str) -> DataFrame:
    """Incidents per key combination; no zero rows."""
    return incidents.groupBy(*keys).agg(n_rows())


def count_by_race(incidents: DataFrame) -> DataFrame:
    return count_by(incidents, "race_full")


def share_of_total(counts: DataFrame, *partition: str) -> DataFrame:
    """Adds ``pct`` = n * 100 / total of n within ``partition`` (whole frame if empty)."""
    total = F.sum("n").over(Window.partitionBy(*partition))
    return counts.withColumn("pct", (F.col("n") * 100.0 / total).cast("double"))


def share_by_race(incidents: DataFrame) -> DataFrame:
    return share_of_total(count_by_race(incidents))


def count_by_year(incidents: DataFrame) -> DataFrame:
    return count_by(incidents, "year")


def count_by_month(incidents: DataFrame) -> DataFrame:
    """Counts per calendar month with the dashboard's key (``2015-1``) and label (``Jan, 2015``)."""
    start = F.make_date("year", "month", F.lit(1))
    return count_by(incidents, "year", "month").select(
        "year", "month",
        start.alias("period_start"),
        month_key(start).alias("month_key"),
        month_label(start).alias("month_label"),
        "n",
    )


def count_by_day(incidents: DataFrame) -> DataFrame:
    return count_by(incidents, "date")


def count_by_state(incidents: DataFrame) -> DataFrame:
    return count_by(incidents, "state")


def state_count_ranking(incidents: DataFrame) -> DataFrame:
    """States by count, largest first; ties by state code. Positions 1..k without gaps."""
    order = Window.orderBy(F.desc("n"), F.asc("state"))
    return count_by_state(incidents).withColumn("position", F.row_number().over(order).cast("int"))


def max_state_count(incidents: DataFrame) -> DataFrame:
    """Largest per-state count; null when there are no incidents."""
    return count_by_state(incidents).agg(F.max("n").alias("max_n"))


def states_with_at_least(incidents: DataFrame, k: int) -> DataFrame:
    """States whose whole-table count is at least ``k`` (equal included)."""
    return count_by_state(incidents).where(F.col("n") >= F.lit(k))


def states_for_race(incidents: DataFrame, label: str) -> DataFrame:
    """States with any incident whose race label equals ``label`` exactly."""
    return incidents.where(F.col("race_full") == F.lit(label)).select("state").distinct()


def date_bounds(incidents: DataFrame) -> DataFrame:
    bounds = incidents.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))
    return bounds.select(
        "min_date", "max_date",
        F.year("min_date").alias("min_year"),
        F.year("max_date").alias("max_year"),
    )


def boundary_rows(incidents: DataFrame) -> DataFrame:
    """Incidents on the earliest and on the latest date, tagged ``first`` / ``last``.

    Both extremes come from one scalar subquery; one filtered scan then tags
    each matching row with its side(s), so a single-day table yields each row twice.
    """
    cols = ["id", "received_at", "date", "year", "month", "day"]
    extremes = incidents.agg(F.struct(F.min("date").alias("lo"), F.max("date").alias("hi"))).scalar()
    with_extremes = incidents.withColumn("_ext", extremes)
    lo, hi = F.col("_ext.lo"), F.col("_ext.hi")
    sides = F.filter(
        F.array(F.when(F.col("date") == lo, F.lit("first")), F.when(F.col("date") == hi, F.lit("last"))),
        lambda x: x.isNotNull(),
    )
    return with_extremes.where((F.col("date") == lo) | (F.col("date") == hi)).select(
        F.explode(sides).alias("side"), *cols
    )


def boundary_row(incidents: DataFrame, which: str = "first") -> DataFrame:
    """Date parts of the earliest (``first``) or latest (``last``) incident: a top-1, planned as
    ``TakeOrderedAndProject`` so each task keeps only its own best row."""
    order = F.asc("date") if which == "first" else F.desc("date")
    return incidents.orderBy(order).limit(1).select("year", "month", "day")


def sort_by_period(series: DataFrame, column: str = "period_start") -> DataFrame:
    """Time buckets in time order (never by their text key, which sorts ``2015-10`` before ``2015-2``)."""
    return series.orderBy(column)


def sort_by_count(counts: DataFrame, key: str) -> DataFrame:
    """Groups by descending count, ties by key."""
    return counts.orderBy(F.desc("n"), F.asc(key))


def distinct_years(incidents: DataFrame) -> DataFrame:
    return incidents.select("year").distinct().select(
        "year", F.format_string("%04d", F.col("year")).alias("year_label")
    )


def distinct_states(incidents: DataFrame) -> DataFrame:
    return incidents.select("state", "state_full").distinct()


def distinct_genders(incidents: DataFrame) -> DataFrame:
    return incidents.select("gender").distinct()


def distinct_months(incidents: DataFrame) -> DataFrame:
    return incidents.select("year", "month").distinct().select(
        "year", "month", F.make_date("year", "month", F.lit(1)).alias("period_start")
    )


def incident_count_cube(incidents: DataFrame) -> DataFrame:
    """Counts by (date, state, gender, race_full): bounded by the dimensions, not by the rows.

    Every dashboard view is a sum over this table.
    """
    return count_by(incidents, "date", "state", "gender", "race_full")


def state_year_counts(incidents: DataFrame) -> DataFrame:
    return count_by(incidents, "state", "year")


def state_race_shares(incidents: DataFrame) -> DataFrame:
    return share_of_total(count_by(incidents, "state", "race_full"), "state")


def geocoding_quality_by_state(annotated: DataFrame) -> DataFrame:
    """Per state with incidents: coordinate quality of kept rows and unresolved rejects.

    One conditional aggregation over the annotated cleaning plan, so kept
    rows and rejects come from the same scan.
    """
    kept = F.col("reject_reason").isNull()
    per_state = annotated.groupBy("state").agg(
        F.count_if(kept).alias("n"),
        F.count_if(kept & (F.col("is_geocoding_exact") == F.lit(False))).alias("inexact"),
        F.count_if(kept & F.col("is_geocoding_exact").isNull()).alias("unknown_exactness"),
        F.count_if(kept & F.col("backfilled")).alias("backfilled"),
        F.count_if(kept & F.col("latitude").isNull()).alias("null_latitude"),
        F.count_if(F.col("reject_reason") == F.lit("unresolved_location")).alias("rejected_unresolved"),
    )
    return per_state.where(F.col("n") > 0)


def approx_distinct_cities_by_state(incidents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cities per state, with the exact incident count."""
    return incidents.groupBy("state").agg(
        F.approx_count_distinct("city", rsd=rsd).alias("cities"),
        n_rows(),
    )


def filter_domains(incidents: DataFrame, min_count: int = 0) -> DataFrame:
    """Valid filter values as (dimension, value) text pairs, from one scan.

    Incidents are first counted per (date, state, gender), a table bounded by
    the dimensions; only its rows are turned into one (dimension, value) pair
    per dimension. Dates are kept only to find the two extremes over the
    (calendar-bounded) set of distinct days.
    """
    pairs = F.explode(F.array(
        F.struct(F.lit("year").alias("dimension"), F.format_string("%04d", F.year("date")).alias("value")),
        F.struct(F.lit("gender").alias("dimension"), F.col("gender").alias("value")),
        F.struct(F.lit("state").alias("dimension"), F.col("state").alias("value")),
        F.struct(F.lit("date").alias("dimension"), iso_text("date").alias("value")),
    ))
    cells = count_by(incidents, "date", "state", "gender")
    counts = cells.select(pairs.alias("p"), "n").groupBy("p.dimension", "p.value").agg(F.sum("n").alias("n"))
    by_dim = Window.partitionBy("dimension")
    ranked = counts.withColumn("_lo", F.min("value").over(by_dim)).withColumn("_hi", F.max("value").over(by_dim))
    is_date = F.col("dimension") == F.lit("date")
    date_names = F.filter(
        F.array(
            F.when(F.col("value") == F.col("_lo"), F.lit("min_date")),
            F.when(F.col("value") == F.col("_hi"), F.lit("max_date")),
        ),
        lambda x: x.isNotNull(),
    )
    names = (
        F.when(is_date, date_names)
        .when((F.col("dimension") == F.lit("state")) & (F.col("n") < F.lit(min_count)), F.array().cast("array<string>"))
        .otherwise(F.array(F.col("dimension")))
    )
    return ranked.select(F.explode(names).alias("dimension"), "value")
