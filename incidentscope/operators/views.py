"""Linked dashboard views of one selection.

Each view reads the cleaned table once. Per-selection decisions that depend
on the data (is the selection empty, which bar-chart grains are allowed)
stay inside the plan as aggregates over already-aggregated rows (one per
race label, state or day), so no fact row is collected to the driver and no
one-row side table is cross-joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentscope.functions.dates import (
    iso_text,
    leading_year,
    month_key,
    month_label,
    month_span,
    move_to_year,
)
from incidentscope.operators.selection import Selection

# Longest spans, in calendar months, that still allow the finer bar-chart grains.
MONTH_GRAIN_MAX_SPAN = 36
DAY_GRAIN_MAX_SPAN = 12

# Genders drawn as map points; other values are counted but never drawn.
POINT_GENDERS = ("M", "F")


def gates(span: Column, month_limit: int = MONTH_GRAIN_MAX_SPAN, day_limit: int = DAY_GRAIN_MAX_SPAN):
    """(allow_month, allow_day) for a month span; both false when the span is null."""
    allow_month = F.coalesce(span <= F.lit(month_limit), F.lit(False))
    allow_day = F.coalesce(span <= F.lit(day_limit), F.lit(False))
    return allow_month, allow_day


def effective_grain(requested: Column, allow_month: Column, allow_day: Column) -> Column:
    """Requested grain if allowed, otherwise ``year``."""
    return (
        F.when((requested == F.lit("month")) & allow_month, F.lit("month"))
        .when((requested == F.lit("day")) & allow_day, F.lit("day"))
        .otherwise(F.lit("year"))
    )


def bucket_columns(grain: Column, date: Column):
    """(period_start, period_key, period_label) of ``date`` at ``grain``."""
    year_start = F.trunc(date, "year")
    month_first = F.trunc(date, "month")
    period_start = (
        F.when(grain == F.lit("month"), month_first)
        .when(grain == F.lit("day"), date)
        .otherwise(year_start)
    )
    year_text = F.format_string("%04d", F.year(date))
    key = (
        F.when(grain == F.lit("month"), month_key(month_first))
        .when(grain == F.lit("day"), iso_text(date))
        .otherwise(year_text)
    )
    label = (
        F.when(grain == F.lit("month"), month_label(month_first))
        .when(grain == F.lit("day"), iso_text(date))
        .otherwise(year_text)
    )
    return period_start, key, label


def grain_gates(incidents: DataFrame, sel: Selection) -> DataFrame:
    """Month span of the incidents passing all four filters, and the grains it allows."""
    bounds = incidents.where(sel.filters().all).agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    span = month_span("lo", "hi").cast("int")
    allow_month, allow_day = gates(span)
    return bounds.select(span.alias("month_span"), allow_month.alias("allow_month"), allow_day.alias("allow_day"))


def series_from_daily(daily: DataFrame, requested: Column, partition: list[str]) -> DataFrame:
    """Bucket daily counts at the effective grain of each ``partition`` group.

    ``daily`` has ``date`` and ``n`` per group (at most one row per day).
    The span and gates come from a window over the group's daily rows.
    """
    group = Window.partitionBy(*partition)
    span = month_span(F.min("date").over(group), F.max("date").over(group)).cast("int")
    allow_month, allow_day = gates(span)
    grain = effective_grain(requested, allow_month, allow_day)
    graded = daily.withColumn("grain", grain)
    period_start, key, label = bucket_columns(F.col("grain"), F.col("date"))
    return (
        graded.select(*partition, "grain", period_start.alias("period_start"),
                      key.alias("period_key"), label.alias("period_label"), "n")
        .groupBy(*partition, "grain", "period_start", "period_key", "period_label")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def adaptive_series(incidents: DataFrame, sel: Selection, grain: str | None = None) -> DataFrame:
    """Counts over time at the requested grain, falling back to years when the span is too long.

    Daily counts (one row per day) carry the gates through a window, so the
    decision never leaves the plan.
    """
    requested = F.lit(grain or sel.grain)
    daily = incidents.where(sel.filters().all).groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    series = series_from_daily(daily.withColumn("_all", F.lit(0)), requested, ["_all"])
    return series.select("grain", "period_start", "period_key", "period_label", "n")


def selection_race_shares(incidents: DataFrame, sel: Selection) -> DataFrame:
    """Race pie: counts per label under D, S and G (race drill-down ignored); empty if nothing passes all four."""
    f = sel.filters()
    # Rows that pass all four filters are among those counted, so the scan can drop the others.
    per_race = incidents.where(f.combine("date", "state", "gender")).groupBy("race_full").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(f.all).alias("_pass"),
    )
    everything = Window.partitionBy()
    shares = per_race.withColumn("_any", F.sum("_pass").over(everything)).withColumn(
        "pct", (F.col("n") * 100.0 / F.sum("n").over(everything)).cast("double")
    )
    return shares.where((F.col("n") > 0) & (F.col("_any") > 0)).select("race_full", "n", "pct")


def selection_state_counts(incidents: DataFrame, sel: Selection) -> DataFrame:
    """Choropleth: counts per state under D, S and R (gender ignored); empty if nothing passes all four."""
    f = sel.filters()
    per_state = incidents.where(f.combine("date", "state", "race")).groupBy("state").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(f.all).alias("_pass"),
    )
    any_pass = F.sum("_pass").over(Window.partitionBy())
    return per_state.withColumn("_any", any_pass).where((F.col("n") > 0) & (F.col("_any") > 0)).select("state", "n")


def map_points(incidents: DataFrame, sel: Selection) -> DataFrame:
    """One point per incident under D, S and R whose gender is a selected point gender.

    Such a row also passes all four filters, so an empty selection has no
    points without a separate check. Stays distributed: it grows with the data.
    """
    f = sel.filters()
    genders = [g for g in POINT_GENDERS if sel.genders is None or g in sel.genders]
    drawn = F.col("gender").isin(genders) if genders else F.lit(False)
    return incidents.where(f.combine("date", "state", "race") & drawn).select(
        "id", "gender", "longitude", "latitude", "is_geocoding_exact", "name", "date", "age", "race_full"
    )


def resolve_year_range(start: Column, end: Column, year_lo: Column, year_hi: Column,
                       lo_text: Column, hi_text: Column):
    """Date range after a year-slider move, clamped to the data's extent, as text.

    With both years given, each bound keeps its month and day text and takes
    the new year; a bound beyond the data is replaced by the data's extreme.
    Otherwise the range is returned unchanged.
    """
    moved = year_lo.isNotNull() & year_hi.isNotNull()
    new_start = move_to_year(start, year_lo)
    new_end = move_to_year(end, year_hi)
    new_start = F.when(lo_text >= new_start, lo_text).otherwise(new_start)
    new_end = F.when(hi_text <= new_end, hi_text).otherwise(new_end)
    return (
        F.when(moved, new_start).otherwise(start),
        F.when(moved, new_end).otherwise(end),
    )


def filter_year_range(incidents: DataFrame, start: str, end: str,
                      year_lo: int | None, year_hi: int | None) -> DataFrame:
    """Resolved (start_date, end_date) text and the number of incidents it admits.

    The data's extent enters as one scalar subquery and shapes only the returned text: clamping
    a range to the data never changes which rows it admits, so the scan filters by the literal range.
    """
    extent = incidents.agg(F.struct(
        iso_text(F.min("date")).alias("lo"), iso_text(F.max("date")).alias("hi")
    )).scalar()
    s, e = resolve_year_range(
        F.lit(start), F.lit(end), F.lit(year_lo).cast("int"), F.lit(year_hi).cast("int"),
        extent.getField("lo"), extent.getField("hi"),
    )
    if year_lo is not None and year_hi is not None:
        start, end = f"{year_lo}{start[4:]}", f"{year_hi}{end[4:]}"
    admitted = incidents.where(Selection(start, end).filters().date)
    return admitted.agg(F.count(F.lit(1)).alias("n")).select(
        s.alias("start_date"), e.alias("end_date"), "n"
    )


def point_layer(incidents: DataFrame, sel: Selection, gender: str) -> DataFrame:
    """Map points of one gender (one layer of ``map_points``)."""
    f = sel.filters()
    return incidents.where(
        f.combine("date", "state", "race") & (F.col("gender") == F.lit(gender))
        & (F.lit(sel.genders is None) | F.lit(gender in (sel.genders or ())))
    ).select("id", "gender", "longitude", "latitude", "is_geocoding_exact", "name", "date", "age", "race_full")


def cross_filter(incidents: DataFrame, sel: Selection, cube: DataFrame | None = None) -> dict[str, DataFrame]:
    """All linked views of one selection: series, race_share, state_counts, points and summary.

    Everything but the map points is a sum over the count cube by (date,
    year, state, gender, race_full), whose size is bounded by the dimensions;
    pass a persisted or stored ``cube`` (``count_cube``) to answer many
    selections from one scan of the incidents. The summary row is
    (is_empty, start_year, end_year, max_state_count, month_span, allow_month,
    allow_day), with the years taken from the requested range.
    """
    cube = count_cube(incidents) if cube is None else cube
    f = sel.filters()
    dsg = f.combine("date", "state", "gender")
    dsr = f.combine("date", "state", "race")
    passing = f.all

    def total(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0)).cast("bigint")

    daily = cube.where(passing).groupBy("date").agg(F.sum("n").alias("n"))
    series = series_from_daily(daily.withColumn("_all", F.lit(0)), F.lit(sel.grain), ["_all"]).drop("_all")

    everything = Window.partitionBy()
    per_race = cube.groupBy("race_full").agg(total(dsg).alias("n"), total(passing).alias("_pass"))
    race_share = (
        per_race.withColumn("_any", F.sum("_pass").over(everything))
        .withColumn("pct", (F.col("n") * 100.0 / F.sum("n").over(everything)).cast("double"))
        .where((F.col("n") > 0) & (F.col("_any") > 0))
        .select("race_full", "n", "pct")
    )
    per_state = cube.groupBy("state").agg(
        F.sum("n").alias("n_all"),
        total(dsr).alias("n"),
        total(passing).alias("_pass"),
        F.min(F.when(passing, F.col("date"))).alias("lo"),
        F.max(F.when(passing, F.col("date"))).alias("hi"),
    )
    state_counts = (
        per_state.withColumn("_any", F.sum("_pass").over(everything))
        .where((F.col("n") > 0) & (F.col("_any") > 0))
        .select("state", "n")
    )
    totals = per_state.agg(
        F.sum("_pass").alias("_pass"), F.max("n").alias("_max_sel"), F.max("n_all").alias("_max_all"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"),
    )
    span = month_span("lo", "hi").cast("int")
    allow_month, allow_day = gates(span)
    summary = totals.select(
        (F.coalesce(F.col("_pass"), F.lit(0)) == 0).alias("is_empty"),
        leading_year(F.lit(sel.start)).alias("start_year"),
        leading_year(F.lit(sel.end)).alias("end_year"),
        F.when(F.col("_pass") > 0, F.col("_max_sel")).otherwise(F.col("_max_all")).cast("bigint").alias("max_state_count"),
        span.alias("month_span"),
        allow_month.alias("allow_month"),
        allow_day.alias("allow_day"),
    )
    return {
        "series": series,
        "race_share": race_share,
        "state_counts": state_counts,
        "points": map_points(incidents, sel),
        "summary": summary,
    }


def count_cube(incidents: DataFrame) -> DataFrame:
    """Incident counts by (date, year, state, gender, race_full); ``year`` follows the date, so it adds no rows."""
    return incidents.groupBy("date", "year", "state", "gender", "race_full").agg(F.count(F.lit(1)).alias("n"))
