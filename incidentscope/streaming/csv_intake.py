"""Loads incident CSV files that land in a folder, each file exactly once.

A stream watches the folder, and its checkpoint remembers which files are done. Each micro-batch
parses and cleans the lines of its files in one pass and writes all of them, kept or lost, into its
own ``batch_id=<n>`` folder. A batch that was stopped is run again over the same files and
replaces what it had written, so no file is lost or loaded twice.

Inside a batch, lines are stored by ``outcome``: ``kept`` rows form the incident table, ``rejected``
ones failed a cleaning rule and ``unparsed`` ones are no record of their file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from incidentscope.operators.cleaning import DERIVED_COLUMNS
from incidentscope.plans.csv_job import annotate_lines
from incidentscope.session import ensure_settings
from incidentscope.sources import csv_lines
from incidentscope.sources.tables import IncidentSources

OUTCOMES = ("kept", "rejected", "unparsed")
# A stream forgets files that are this much older than its newest one, so this must outlast every delay.
REMEMBERED = "36500d"


def read_csv_arrivals(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the lines of all files below ``folder``, as bytes with their file's path."""
    stream = spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", REMEMBERED)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.format("text").load(folder).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").cast("binary").alias("line"),
    )


def parse_files(lines: DataFrame) -> DataFrame:
    """The data lines of whole files, classified by each file's own first line.

    Lines come in file order within a block, so a file's first line is the one with the smallest
    number in its first block. ``line_no`` is that number: it identifies a line, but is not its position.
    """
    numbered = lines.withColumn("line_no", F.monotonically_increasing_id())
    first = numbered.where("block_start = 0").groupBy("file_name").agg(
        F.min_by("line", "line_no").alias("line"), F.min("line_no").alias("first_line")
    )
    opening = first.select("file_name", "first_line")
    if first.count() <= csv_lines.MAX_BROADCAST_FILES:
        opening = F.broadcast(opening)
    data = numbered.join(opening, "file_name").where("line_no <> first_line")
    return csv_lines.classify_data(data, csv_lines.parse_headers(first))


def start_csv_intake(
    arrivals: DataFrame, lookups: IncidentSources, out_dir: str, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    """Load the files of ``arrivals`` (from ``read_csv_arrivals``) into ``out_dir``; see the module's text."""
    ensure_settings(arrivals.sparkSession)

    def load(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_files(batch)
        unparsed = F.col("reason").isin(csv_lines.QUARANTINE_REASONS)
        outcome = F.when(F.col("reason").isNull(), OUTCOMES[0]).when(unparsed, OUTCOMES[2]).otherwise(OUTCOMES[1])
        annotated = annotate_lines(parsed, lookups).withColumn("outcome", outcome)
        annotated.write.mode("overwrite").partitionBy("outcome").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))

    writer = arrivals.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def loaded_incidents(spark: SparkSession, out_dir: str) -> DataFrame:
    """The incident table of all files loaded so far, in the cleaned table's layout."""
    rows = spark.read.parquet(out_dir).where(F.col("outcome") == OUTCOMES[0])
    columns = [F.col("date_value").alias("date") if c == "date" else F.col(c) for c in csv_lines.INCIDENT_COLUMNS]
    return rows.select(*columns, *DERIVED_COLUMNS)


def lost_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every line that is not in the incident table, with its file, its text and the reason."""
    rows = spark.read.parquet(out_dir).where(F.col("outcome") != OUTCOMES[0])
    return rows.select("file_name", "outcome", "reason", "text")
