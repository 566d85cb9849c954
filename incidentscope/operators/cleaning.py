"""Cleaning rules for delivered incident records.

Rules, applied in order (a row failing one is rejected):

1. ``missing_name_or_age``: name null, or age null or NaN.
2. Defaults: null ``armed`` becomes ``undetermined``; null ``race`` and
   ``flee`` become ``unknown``. ``unknown_gender``: gender null or exactly
   ``unknown``.
3. ``unresolved_location``: longitude null and the place key (city, one
   space, full state name) has no gazetteer entry with both coordinates. A
   resolved row takes the gazetteer's coordinates rounded to three decimals
   and ``is_geocoding_exact`` false. A null latitude alone is kept.
4. ``invalid_date`` (not a real day written exactly ``yyyy-MM-dd``),
   ``unknown_state`` and ``unknown_race`` (codes missing from the code tables).

``annotate_incidents`` evaluates every rule in one pass and tags each row with
the first reason it fails (null when it passes). The cleaned table and the
reject table are two projections of that one plan, so they always partition
the input exactly. Lookups are broadcast joins after a size check, so the
incident rows are never shuffled for cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentscope.functions.dates import parse_iso_date
from incidentscope.functions.geo import is_missing, place_key, round_coordinate
from incidentscope.operators.lookups import (
    MAX_BROADCAST_GAZETTEER_ROWS,
    lookup_join,
    usable_places,
)
from incidentscope.sources.tables import IncidentSources

# Sentinels the dashboard shows for missing category values.
CATEGORY_DEFAULTS = {"armed": "undetermined", "race": "unknown", "flee": "unknown"}
UNKNOWN_GENDER = "unknown"
MALE = "M"

# Reject reasons, in the order the rules are checked.
REJECT_REASONS = [
    "missing_name_or_age",
    "unknown_gender",
    "unresolved_location",
    "invalid_date",
    "unknown_state",
    "unknown_race",
]

DERIVED_COLUMNS = ["race_full", "state_full", "gender_binary", "year", "month", "day"]


def has_name_and_age() -> F.Column:
    return F.col("name").isNotNull() & ~is_missing("age")


def has_known_gender() -> F.Column:
    return F.col("gender").isNotNull() & (F.col("gender") != F.lit(UNKNOWN_GENDER))


def drop_missing_name_age(raw: DataFrame) -> DataFrame:
    """Rule 1 as a filter: rows with a name (blank counts) and a non-NaN age."""
    return raw.where(has_name_and_age())


def fill_category_defaults(raw: DataFrame) -> DataFrame:
    """Null categories become the dashboard's sentinels; gender too becomes ``unknown``."""
    return raw.na.fill({**CATEGORY_DEFAULTS, "gender": UNKNOWN_GENDER})


def exclude_unknown_gender(raw: DataFrame) -> DataFrame:
    """Drop rows whose gender is null or exactly ``unknown`` (case-sensitive)."""
    return raw.where(has_known_gender())


def gender_flag(gender="gender") -> F.Column:
    """1 for gender exactly ``M``, otherwise 0 (null included)."""
    g = F.col(gender) if isinstance(gender, str) else gender
    return F.when(g == F.lit(MALE), 1).otherwise(0).cast("int")


def derive_date_parts(raw: DataFrame) -> DataFrame:
    """Strictly parsed date, its parts, and the male flag, for every raw row."""
    value = parse_iso_date("date")
    return raw.select(
        "id", "received_at", "date",
        value.alias("date_value"),
        F.year(value).alias("year"),
        F.month(value).alias("month"),
        F.dayofmonth(value).alias("day"),
        gender_flag().alias("gender_binary"),
    )


def _with_place(raw: DataFrame, state_dim: DataFrame) -> DataFrame:
    """Adds ``state_full`` and, for rows that must be geocoded, the ``place`` key."""
    with_state = raw.join(state_dim.select("state", "state_full"), on="state", how="left")
    needs = has_name_and_age() & has_known_gender() & F.col("longitude").isNull()
    return with_state.withColumn("_needs_geo", needs).withColumn(
        "place", F.when(needs, place_key("city", "state_full"))
    )


def rows_needing_geocode(raw: DataFrame, state_dim: DataFrame) -> DataFrame:
    """Rows passing rules 1 and 2 whose longitude is null, with their lookup key."""
    return (
        _with_place(raw, state_dim)
        .where(F.col("_needs_geo"))
        .select("id", "received_at", "city", "state", "place")
    )


def _geocoded(raw: DataFrame, sources: IncidentSources, max_broadcast_rows: int) -> DataFrame:
    keyed = _with_place(raw, sources.state_dim)
    return lookup_join(keyed, usable_places(sources.gazetteer), "place", max_broadcast_rows,
                       broadcast=sources.broadcast_gazetteer)


def annotate_incidents(
    sources: IncidentSources,
    raw: DataFrame | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_GAZETTEER_ROWS,
) -> DataFrame:
    """Every raw row with its cleaned values and ``reject_reason`` (null if kept).

    Output: the raw columns in their order (``date`` as delivered text,
    categories filled, coordinates back-filled), then ``date_value``,
    ``race_full``, ``state_full``, ``gender_binary``, ``year``, ``month``,
    ``day``, ``backfilled`` and ``reject_reason``. ``raw`` overrides the
    sources' raw table, e.g. with a streaming micro-batch.
    """
    raw = sources.raw if raw is None else raw
    raw_columns = raw.columns
    races = sources.race_dim.select("race", "race_full")

    located = _geocoded(raw, sources, max_broadcast_rows)
    race_key = F.coalesce(F.col("race"), F.lit(CATEGORY_DEFAULTS["race"]))
    decoded = located.withColumn("_race_key", race_key).join(
        races.withColumnRenamed("race", "_race_key"), on="_race_key", how="left"
    )

    date_value = parse_iso_date("date")
    needs_geo = F.col("_needs_geo")
    reason = (
        F.when(~has_name_and_age(), REJECT_REASONS[0])
        .when(~has_known_gender(), REJECT_REASONS[1])
        .when(needs_geo & F.col("geo_longitude").isNull(), REJECT_REASONS[2])
        .when(F.col("date_value").isNull(), REJECT_REASONS[3])
        .when(F.col("state_full").isNull(), REJECT_REASONS[4])
        .when(F.col("race_full").isNull(), REJECT_REASONS[5])
    )
    replaced = {
        "armed": F.coalesce(F.col("armed"), F.lit(CATEGORY_DEFAULTS["armed"])),
        "race": race_key,
        "flee": F.coalesce(F.col("flee"), F.lit(CATEGORY_DEFAULTS["flee"])),
        "longitude": F.when(needs_geo, round_coordinate("geo_longitude")).otherwise(F.col("longitude")),
        "latitude": F.when(needs_geo, round_coordinate("geo_latitude")).otherwise(F.col("latitude")),
        "is_geocoding_exact": F.when(needs_geo, F.lit(False)).otherwise(F.col("is_geocoding_exact")),
    }
    with_date = decoded.withColumn("date_value", date_value)
    return with_date.select(
        *[replaced.get(c, F.col(c)).alias(c) for c in raw_columns],
        "date_value",
        "race_full",
        "state_full",
        gender_flag().alias("gender_binary"),
        F.year("date_value").alias("year"),
        F.month("date_value").alias("month"),
        F.dayofmonth("date_value").alias("day"),
        needs_geo.alias("backfilled"),
        reason.alias("reject_reason"),
    )


def cleaned_from_annotated(annotated: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Kept rows in the cleaned table's layout: raw columns with ``date`` as DATE, then the derived ones."""
    return annotated.where(F.col("reject_reason").isNull()).select(
        *[F.col("date_value").alias("date") if c == "date" else F.col(c) for c in raw_columns],
        *DERIVED_COLUMNS,
    )


def rejects_from_annotated(annotated: DataFrame) -> DataFrame:
    """Rejected rows: id, received_at, state and date as delivered, and the first failed rule."""
    return annotated.where(F.col("reject_reason").isNotNull()).select(
        "id", "received_at", "state", "date", F.col("reject_reason").alias("reason")
    )


def clean_incidents(sources: IncidentSources, **kwargs) -> DataFrame:
    """The cleaned, decoded and geocoded incident table."""
    return cleaned_from_annotated(annotate_incidents(sources, **kwargs), sources.raw.columns)


def clean_rejects(sources: IncidentSources, **kwargs) -> DataFrame:
    """Every raw row the cleaning rules reject, with the first rule it fails."""
    return rejects_from_annotated(annotate_incidents(sources, **kwargs))


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected rows per (reason, state as delivered)."""
    return rejects.groupBy("reason", "state").agg(F.count(F.lit(1)).alias("n"))


def backfill_coordinates(sources: IncidentSources, **kwargs) -> DataFrame:
    """Rows passing rules 1 and 2 with coordinates filled; unplaceable rows dropped."""
    max_rows = kwargs.get("max_broadcast_rows", MAX_BROADCAST_GAZETTEER_ROWS)
    located = _geocoded(sources.raw, sources, max_rows)
    needs_geo = F.col("_needs_geo")
    return located.where(
        has_name_and_age() & has_known_gender() & (~needs_geo | F.col("geo_longitude").isNotNull())
    ).select(
        "id",
        "received_at",
        F.when(needs_geo, round_coordinate("geo_longitude")).otherwise(F.col("longitude")).alias("longitude"),
        F.when(needs_geo, round_coordinate("geo_latitude")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(needs_geo, F.lit(False)).otherwise(F.col("is_geocoding_exact")).alias("is_geocoding_exact"),
    )


def unresolved_places(sources: IncidentSources, **kwargs) -> DataFrame:
    """Place keys whose lookup failed: (city, state, place, n, in_gazetteer).

    ``in_gazetteer`` marks places the gazetteer lists without usable
    coordinates. The failed keys are aggregated first, so the second
    gazetteer join sees one row per distinct key.
    """
    annotated = annotate_incidents(sources, **kwargs)
    failed = (
        annotated.where(F.col("reject_reason") == F.lit("unresolved_location"))
        .groupBy("city", "state")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    states = sources.state_dim.select("state", "state_full")
    listed = sources.gazetteer.select("place").distinct().withColumn("in_gazetteer", F.lit(True))
    keyed = failed.join(states, on="state", how="left").withColumn("place", place_key("city", "state_full"))
    return keyed.join(listed, on="place", how="left").select(
        "city", "state", "place", "n",
        F.coalesce(F.col("in_gazetteer"), F.lit(False)).alias("in_gazetteer"),
    )
