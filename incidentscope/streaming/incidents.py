"""Structured Streaming jobs over arriving incident records and dashboard requests.

Each job reads a folder that receives Parquet files as they are delivered
and keeps its progress in a checkpoint location, so a restarted job resumes
after the last committed micro-batch. Sinks are written per micro-batch into
``batch_id=<n>`` folders with overwrite, which makes a replayed batch replace
its own earlier attempt instead of adding to it: together with the
checkpoint this gives exactly-once output.

* ``start_clean_stream`` cleans records as they arrive (the same rules and
  broadcast lookups as the batch job) and appends cleaned rows and rejects.
* ``start_daily_state_counts`` keeps counts per (incident date, state). Late
  records must still count, so there is no watermark; the state is bounded by
  the calendar times the states, not by the number of records.
* ``start_request_summaries`` answers each arriving request against the count cube
  of a cleaned table and its precomputed prefix table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from incidentscope.operators import cleaning, requests
from incidentscope.session import ensure_settings
from incidentscope.sources.tables import IncidentSources

RAW_INCIDENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("armed", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("gender", T.StringType()),
    T.StructField("race", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("flee", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("is_geocoding_exact", T.BooleanType()),
    T.StructField("threat_level", T.StringType()),
    T.StructField("body_camera", T.BooleanType()),
    T.StructField("received_at", T.TimestampType()),
])

VIEW_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("states", T.ArrayType(T.StringType())),
    T.StructField("genders", T.ArrayType(T.StringType())),
    T.StructField("race_label", T.StringType()),
    T.StructField("grain", T.StringType()),
    T.StructField("year_lo", T.IntegerType()),
    T.StructField("year_hi", T.IntegerType()),
    T.StructField("min_count", T.IntegerType()),
])


def read_arrivals(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, oldest first.

    A micro-batch takes all files that have arrived, or at most ``files_per_batch`` of them.
    """
    stream = spark.readStream.schema(schema)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(folder)


def _batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def start_clean_stream(
    spark: SparkSession,
    arrivals: DataFrame,
    lookups: IncidentSources,
    out_dir: str,
    checkpoint_location: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean arriving records; cleaned rows go to ``out_dir/cleaned``, rejects to ``out_dir/rejects``."""
    ensure_settings(spark)
    cleaned_root = os.path.join(out_dir, "cleaned")
    rejects_root = os.path.join(out_dir, "rejects")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        annotated = cleaning.annotate_incidents(lookups, raw=batch)
        cleaning.cleaned_from_annotated(annotated, batch.columns).write.mode("overwrite").parquet(
            _batch_path(cleaned_root, batch_id)
        )
        cleaning.rejects_from_annotated(annotated).write.mode("overwrite").parquet(_batch_path(rejects_root, batch_id))
        batch.unpersist()

    writer = arrivals.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_output(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """All committed micro-batch outputs under ``root``, without the batch folder column."""
    df = spark.read.parquet(root).drop("batch_id")
    return df.select(*columns) if columns else df


def start_daily_state_counts(
    spark: SparkSession,
    arrivals: DataFrame,
    lookups: IncidentSources,
    out_dir: str,
    checkpoint_location: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Counts per (date, state) of cleaned incidents, rewritten whole after every micro-batch.

    Complete output mode: each micro-batch writes the full (calendar x states
    bounded) table into its own folder; the latest folder is the answer.
    """
    ensure_settings(spark)
    cleaned = cleaning.cleaned_from_annotated(cleaning.annotate_incidents(lookups, raw=arrivals), arrivals.columns)
    counts = cleaned.groupBy("date", "state").agg(F.count(F.lit(1)).alias("n"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(out_dir, batch_id))

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts table written by the latest committed micro-batch."""
    batches = spark.read.parquet(out_dir)
    latest = batches.agg(F.max("batch_id")).scalar()
    return batches.where(F.col("batch_id") == latest).select("date", "state", "n")


def start_request_summaries(
    spark: SparkSession,
    arrivals: DataFrame,
    cube: DataFrame,
    prefix: DataFrame,
    out_dir: str,
    checkpoint_location: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Answer each arriving request once, against a count cube and its prefix table.

    ``cube`` and ``prefix`` should be stored tables (written or
    checkpointed), so each micro-batch only reads them
    and never meets an incident row.
    """
    ensure_settings(spark)
    broadcast = requests.broadcastable(prefix)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        requests.request_summary(batch, cube, prefix, broadcast).write.mode("overwrite").parquet(
            _batch_path(out_dir, batch_id)
        )

    writer = arrivals.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
