"""Code tables, the gazetteer, and the size-checked lookup join.

The state and race code tables are small, so Spark broadcasts them by their size
in plain joins. The gazetteer grows with the data (roughly with the
square root of the incident volume): it is broadcast only while its row count
stays under a bound, and otherwise joined by a shuffle in which only the rows
that need a lookup take part, so the many rows without a key neither move nor
pile up on one reducer as null keys would.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentscope.sources.tables import IncidentSources

# Largest gazetteer broadcast to every task (about 100 bytes a row in memory).
MAX_BROADCAST_GAZETTEER_ROWS = 1_000_000


class LookupTableError(ValueError):
    """A lookup table breaks an assumption the cleaning job depends on."""


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    max_broadcast_rows: int = MAX_BROADCAST_GAZETTEER_ROWS,
    broadcast: bool | None = None,
) -> DataFrame:
    """Left join ``facts`` to a lookup table with a unique ``key``.

    Broadcast when the lookup's row count is within ``max_broadcast_rows``.
    Beyond it, rows whose key is null skip the join (they cannot match), and
    the rest meet the lookup in a shuffle join; adaptive execution splits a
    skewed key's partition. ``broadcast`` passes a size verdict made earlier.
    """
    if broadcast is None:
        broadcast = lookup.count() <= max_broadcast_rows
    if broadcast:
        return facts.join(F.broadcast(lookup), on=key, how="left")
    keyed = facts.where(F.col(key).isNotNull()).join(lookup, on=key, how="left")
    unkeyed = facts.where(F.col(key).isNull())
    return keyed.unionByName(unkeyed, allowMissingColumns=True)


def validate_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """One row per problematic place: (place, problem, rows).

    ``problem`` is the first that applies of ``repeated_place``,
    ``missing_coordinates`` and ``out_of_range``; ``rows`` is the number of
    gazetteer rows with that place. One aggregation over the gazetteer.
    """
    lon, lat = F.col("geo_longitude"), F.col("geo_latitude")
    per_place = gazetteer.groupBy("place").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max((lon.isNull() | lat.isNull()).cast("int")).alias("_missing"),
        F.max((~lon.between(-180.0, 180.0) | ~lat.between(-90.0, 90.0)).cast("int")).alias("_out"),
    )
    problem = (
        F.when(F.col("rows") > 1, "repeated_place")
        .when(F.col("_missing") == 1, "missing_coordinates")
        .when(F.col("_out") == 1, "out_of_range")
    )
    return (
        per_place.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("place", "problem", F.col("rows").cast("bigint").alias("rows"))
    )


def require_unique_places(gazetteer: DataFrame) -> None:
    """Refuse a gazetteer in which a place repeats: it would multiply incidents."""
    repeated = gazetteer.groupBy("place").count().where(F.col("count") > 1).limit(3).collect()
    if repeated:
        examples = ", ".join(repr(r["place"]) for r in repeated)
        raise LookupTableError(f"gazetteer repeats places, e.g. {examples}")


def preflight(sources: IncidentSources,
              max_broadcast_rows: int = MAX_BROADCAST_GAZETTEER_ROWS) -> IncidentSources:
    """Check the lookups in one small job; returns the sources marked as checked.

    Refuses a gazetteer whose places repeat, and records whether it may be broadcast.
    """
    places = sources.gazetteer.groupBy("place").count()
    found = places.agg(F.sum("count").alias("rows"), F.max("count").alias("most")).first()
    if (found["most"] or 0) > 1:
        require_unique_places(sources.gazetteer)
    return replace(sources, checked=True, broadcast_gazetteer=(found["rows"] or 0) <= max_broadcast_rows)


def usable_places(gazetteer: DataFrame) -> DataFrame:
    """Gazetteer rows that can place an incident: both coordinates present."""
    return gazetteer.where(
        F.col("geo_longitude").isNotNull() & F.col("geo_latitude").isNotNull()
    ).select("place", "geo_longitude", "geo_latitude")


def decode_codes(raw: DataFrame, state_dim: DataFrame, race_dim: DataFrame) -> DataFrame:
    """Full race and state names for each raw row; an unlisted code gives null.

    The race is looked up after a null race became ``unknown``.
    """
    races = race_dim.select("race", "race_full")
    states = state_dim.select("state", "state_full")
    keyed = raw.select(
        "id", "received_at", "race", "state",
        F.coalesce(F.col("race"), F.lit("unknown")).alias("_race_key"),
    )
    return (
        keyed.join(races.withColumnRenamed("race", "_race_key"), on="_race_key", how="left")
        .join(states, on="state", how="left")
        .select("id", "received_at", "race", "race_full", "state", "state_full")
    )
