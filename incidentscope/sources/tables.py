"""Parquet inputs of the cleaning job and the dashboard.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers select columns by name, so a dataset with extra or reordered columns
still binds correctly, and Catalyst prunes whatever a query does not use.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Columns of a delivered incident record, in delivery order.
RAW_INCIDENT_COLUMNS = [
    "id", "name", "date", "armed", "age", "gender", "race", "city", "state",
    "flee", "longitude", "latitude", "is_geocoding_exact", "threat_level",
    "body_camera", "received_at",
]


def table_path(folder: str, table: str) -> str:
    return os.path.join(folder, f"{table}.parquet")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


@dataclass(frozen=True)
class IncidentSources:
    """The four inputs of the cleaning job.

    ``checked`` is set once one preflight job has verified that the code
    tables are small and the gazetteer's places unique; ``broadcast_gazetteer``
    then records whether the gazetteer is small enough to broadcast.
    """

    raw: DataFrame
    gazetteer: DataFrame
    state_dim: DataFrame
    race_dim: DataFrame
    checked: bool = False
    broadcast_gazetteer: bool | None = None


def incident_sources(spark: SparkSession, folder: str) -> IncidentSources:
    return IncidentSources(
        raw=read_table(spark, folder, "raw_incidents"),
        gazetteer=read_table(spark, folder, "gazetteer"),
        state_dim=read_table(spark, folder, "state_dim"),
        race_dim=read_table(spark, folder, "race_dim"),
    )
