"""Batch job over delivered CSV files, and CSV export of the cleaned table.

``run_csv_clean_job`` classifies every delivered line once and writes that
table, which cuts the lineage: the quarantine, the per-file report and the
parsed rows are all read from it. The parsed rows then go through the same
cleaning rules as the Parquet deliveries, and the cleaned rows are written as
CSV with a header, replacing earlier output.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentscope.operators import cleaning, lookups, profiling
from incidentscope.plans.cleaning_job import cleaned_incidents, sources_checked
from incidentscope.session import ensure_settings, scratch_path
from incidentscope.sources import csv_files, csv_lines
from incidentscope.sources.tables import IncidentSources, read_table


@dataclass(frozen=True)
class CsvJobOutput:
    classified: str
    quarantine: str
    file_report: str
    profile_before: str
    profile_after: str
    rejects: str
    cleaned_csv: str


def _profile(df: DataFrame) -> DataFrame:
    """Shape and null counts of one table as (measure, value) rows."""
    shape = profiling.table_shape(df).select(
        F.explode(F.array(
            F.struct(F.lit("n_rows").alias("measure"), F.col("n_rows").alias("value")),
            F.struct(F.lit("n_cols").alias("measure"), F.col("n_cols").cast("bigint").alias("value")),
        )).alias("m")
    ).select("m.*")
    nulls = profiling.null_counts(df).select(
        F.concat(F.lit("null:"), F.col("column_name")).alias("measure"), F.col("n_null").alias("value")
    )
    return shape.unionByName(nulls)


def run_csv_clean_job(spark: SparkSession, lines: DataFrame, lookups_from: IncidentSources,
                      out_dir: str) -> CsvJobOutput:
    """Parse, profile, clean, geocode, enrich, profile again and save the delivered CSV files."""
    ensure_settings(spark)
    if not lookups_from.checked:
        lookups_from = lookups.preflight(lookups_from)
    out = CsvJobOutput(*(os.path.join(out_dir, name) for name in CsvJobOutput.__dataclass_fields__))
    csv_lines.classify_lines(lines).write.mode("overwrite").parquet(out.classified)
    classified = spark.read.parquet(out.classified)

    classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "text") \
        .write.mode("overwrite").parquet(out.quarantine)
    csv_lines.csv_file_report(lines, classified).write.mode("overwrite").parquet(out.file_report)

    parsed = classified.where(F.col("reason").isNull()).select("file_name", "line_no", *csv_lines.INCIDENT_COLUMNS)
    _profile(parsed).write.mode("overwrite").parquet(out.profile_before)

    annotated = cleaning.annotate_incidents(lookups_from, raw=parsed)
    annotated.where(F.col("reject_reason").isNotNull()).select(
        "file_name", "line_no", "id", "state", "date", F.col("reject_reason").alias("reason")
    ).write.mode("overwrite").parquet(out.rejects)
    cleaned = cleaning.cleaned_from_annotated(annotated, parsed.columns)
    csv_files.write_csv(cleaned, out.cleaned_csv)

    _profile(read_cleaned_files(spark, out.cleaned_csv)).write.mode("overwrite").parquet(out.profile_after)
    return out


CLEANED_FILE_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [f for f in csv_files.CLEAN_SCHEMA.fields if f.name != "received_at"]
)


def annotate_lines(classified: DataFrame, lookups_from: IncidentSources) -> DataFrame:
    """Classified lines after cleaning, with the one ``reason`` for which each is lost (null if kept).

    A line that could not be parsed keeps that reason; a parsed one gets the first cleaning rule it fails.
    """
    annotated = cleaning.annotate_incidents(lookups_from, raw=classified)
    return annotated.withColumn("reason", F.coalesce("reason", "reject_reason")).drop("reject_reason")


def csv_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How many data lines each delivered file loses, and why, in one pass over the lines."""
    annotated = annotate_lines(csv_lines.classify_lines(_lines(spark, folder)), sources_checked(spark, folder))
    return annotated.where(F.col("reason").isNotNull()).groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("n"))


def read_cleaned_files(spark: SparkSession, path: str) -> DataFrame:
    return csv_files.read_csv_by_name(spark, path, CLEANED_FILE_SCHEMA)


# --- queries over the inputs in a folder -------------------------------------------------


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_csv_lines")


def ingest_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.ingest_raw_csv(_lines(spark, folder))


def quarantine_bad_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.quarantine_bad_csv_lines(_lines(spark, folder))


def csv_file_report(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.csv_file_report(_lines(spark, folder))


def clean_incident_files(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the CSV job into a fresh folder under the checkpoint folder; returns the saved cleaned rows."""
    lookups_from = IncidentSources(
        raw=_lines(spark, folder),
        gazetteer=read_table(spark, folder, "gazetteer"),
        state_dim=read_table(spark, folder, "state_dim"),
        race_dim=read_table(spark, folder, "race_dim"),
    )
    out = run_csv_clean_job(spark, _lines(spark, folder), lookups_from, scratch_path(spark, "csv-clean"))
    return read_cleaned_files(spark, out.cleaned_csv)


def export_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the cleaned table as CSV into a fresh folder and reads the files back."""
    path = scratch_path(spark, "export")
    csv_files.write_csv(cleaned_incidents(spark, folder), path)
    return csv_files.read_clean_csv(spark, path)
