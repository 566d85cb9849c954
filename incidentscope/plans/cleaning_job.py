"""The batch cleaning job and the queries over its inputs.

``run_clean_job`` is what a scheduler runs: it refuses a gazetteer with a
repeated place, profiles the raw table, writes the cleaned table partitioned
by year (replacing earlier output), writes the rejects with their reasons and
profiles the cleaned table. Each output is one write of a lazily planned
DataFrame; the cleaned table and the rejects are two projections of the
same annotated plan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from incidentscope.operators import cleaning, lookups, places, profiling, versions
from incidentscope.session import ensure_settings, scratch_path
from incidentscope.sources.tables import IncidentSources, incident_sources, read_table


@dataclass(frozen=True)
class CleanJobOutput:
    cleaned: str
    rejects: str
    raw_null_counts: str
    clean_null_counts: str


def run_clean_job(spark: SparkSession, sources: IncidentSources, out_dir: str) -> CleanJobOutput:
    """Clean ``sources`` into ``out_dir``, replacing what a previous run wrote there."""
    ensure_settings(spark)
    if not sources.checked:
        sources = lookups.preflight(sources)
    out = CleanJobOutput(
        cleaned=os.path.join(out_dir, "cleaned"),
        rejects=os.path.join(out_dir, "rejects"),
        raw_null_counts=os.path.join(out_dir, "raw_null_counts"),
        clean_null_counts=os.path.join(out_dir, "clean_null_counts"),
    )
    profiling.null_counts(sources.raw).write.mode("overwrite").parquet(out.raw_null_counts)
    annotated = cleaning.annotate_incidents(sources)
    cleaned = cleaning.cleaned_from_annotated(annotated, sources.raw.columns)
    cleaned.write.mode("overwrite").partitionBy("year").parquet(out.cleaned)
    cleaning.rejects_from_annotated(annotated).write.mode("overwrite").parquet(out.rejects)
    written = read_cleaned(spark, out.cleaned, sources.raw.columns)
    profiling.null_counts(written).write.mode("overwrite").parquet(out.clean_null_counts)
    return out


def read_cleaned(spark: SparkSession, path: str, raw_columns: list[str]) -> DataFrame:
    """Cleaned table written by ``run_clean_job``, in its column order (``year`` comes back as a partition)."""
    df = spark.read.parquet(path)
    order = list(raw_columns) + cleaning.DERIVED_COLUMNS
    return df.select(*order)


def sources_checked(spark: SparkSession, folder: str) -> IncidentSources:
    """Inputs of the cleaning job from ``folder``, with the gazetteer's places checked unique."""
    ensure_settings(spark)
    return lookups.preflight(incident_sources(spark, folder))


def cleaned_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned incident table as a lazy plan over the raw inputs in ``folder``."""
    return cleaning.clean_incidents(sources_checked(spark, folder))


# --- queries over the inputs in a folder -------------------------------------------------


def clean_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the cleaning job into a fresh folder under the checkpoint folder and reads the cleaned table back."""
    sources = sources_checked(spark, folder)
    out = run_clean_job(spark, sources, scratch_path(spark, "clean"))
    return read_cleaned(spark, out.cleaned, sources.raw.columns)


def clean_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_rejects(sources_checked(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.reject_summary(cleaning.clean_rejects(sources_checked(spark, folder)))


def drop_missing_name_age(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "raw_incidents")
    return cleaning.drop_missing_name_age(raw).select("id", "received_at", "name", "age")


def fill_category_defaults(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "raw_incidents")
    return cleaning.fill_category_defaults(raw).select("id", "received_at", "armed", "gender", "race", "flee")


def exclude_unknown_gender(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "raw_incidents")
    return cleaning.exclude_unknown_gender(raw).select("id", "received_at", "gender")


def rows_needing_geocode(spark: SparkSession, folder: str) -> DataFrame:
    sources = incident_sources(spark, folder)
    return cleaning.rows_needing_geocode(sources.raw, sources.state_dim)


def backfill_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.backfill_coordinates(sources_checked(spark, folder))


def unresolved_places(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.unresolved_places(sources_checked(spark, folder))


def validate_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.validate_gazetteer(read_table(spark, folder, "gazetteer"))


def decode_codes(spark: SparkSession, folder: str) -> DataFrame:
    sources = incident_sources(spark, folder)
    return lookups.decode_codes(sources.raw, sources.state_dim, sources.race_dim)


def derive_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.derive_date_parts(read_table(spark, folder, "raw_incidents"))


def raw_table_shape(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.table_shape(read_table(spark, folder, "raw_incidents"))


def raw_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_counts(read_table(spark, folder, "raw_incidents"))


def clean_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_counts(cleaned_incidents(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.preview(cleaned_incidents(spark, folder), ["id", "received_at"], 5)


def repeated_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    return versions.repeated_raw_rows(read_table(spark, folder, "raw_incidents"))


def latest_incident_versions(spark: SparkSession, folder: str) -> DataFrame:
    return versions.latest_versions(read_table(spark, folder, "raw_incidents"))


def revised_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return versions.revised_incidents(read_table(spark, folder, "raw_incidents"))


def correction_log(spark: SparkSession, folder: str) -> DataFrame:
    return versions.correction_log(read_table(spark, folder, "raw_incidents"))


def gazetteer_coverage(spark: SparkSession, folder: str) -> DataFrame:
    sources = incident_sources(spark, folder)
    return places.gazetteer_coverage(sources.raw, sources.gazetteer, sources.state_dim)


def suggest_places(spark: SparkSession, folder: str) -> DataFrame:
    sources = sources_checked(spark, folder)
    return places.suggest_places(cleaning.unresolved_places(sources), sources.gazetteer, sources.state_dim)
