"""Incidents lost for want of coordinates, placed where other incidents of the same city lie."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentscope.functions.geo import place_key, round_coordinate
from incidentscope.operators import cleaning
from incidentscope.operators.map_views import on_earth
from incidentscope.operators.versions import latest_versions
from incidentscope.sources.tables import IncidentSources


def lost_incidents(sources: IncidentSources) -> DataFrame:
    """Raw rows that cleaning rejects only because their place has no coordinates, repeats kept."""
    annotated = cleaning.annotate_incidents(sources)
    return annotated.where(F.col("reject_reason") == "unresolved_location").select(sources.raw.columns)


def places_of_incidents(lost: DataFrame, sources: IncidentSources) -> DataFrame:
    """Coordinates of the places of ``lost`` in the gazetteer's form: the medians of their exactly placed incidents.

    Each id counts once, by its latest version. Equal coordinates of a place are counted inside the tasks,
    so a city with very many incidents takes no more memory than it has different coordinates.
    """
    states = sources.state_dim.select("state", "state_full")
    wanted = lost.join(states, "state").select(place_key("city", "state_full").alias("place")).distinct()
    needed = sources.raw.select("id", "received_at", "city", "state", "longitude", "latitude", "is_geocoding_exact")
    known = latest_versions(needed).where(F.col("is_geocoding_exact") & on_earth("longitude", "latitude"))
    known = known.join(states, "state").withColumn("place", place_key("city", "state_full"))
    return known.join(wanted, "place", "left_semi").groupBy("place").agg(
        round_coordinate(F.median("longitude")).alias("geo_longitude"),
        round_coordinate(F.median("latitude")).alias("geo_latitude"),
    )


def recovered_incidents(lost: DataFrame, places: DataFrame, sources: IncidentSources) -> DataFrame:
    """The rows of ``lost`` that pass cleaning once ``places`` are listed, as cleaned incidents.

    None of them is in the cleaned table, which lacks all lost rows.
    """
    return cleaning.clean_incidents(replace(sources, raw=lost, gazetteer=places, broadcast_gazetteer=None))
