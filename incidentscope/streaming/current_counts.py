"""Incident counts that stay true to the latest version of every incident while corrections stream in.

Each micro-batch stores the latest version that it brings of each id: when it arrived and the group that it
is counted in. Where it is newer than all that earlier batches brought, it changes the counts: -1
for the group of the version before it and +1 for its own. An older version or a copy changes
nothing. The changes are added to the counts of the batch before, and the whole count table, which the
dimensions bound, is stored too. Both go into ``batch_id=<n>`` folders and rest on earlier batches only, so
a repeated batch replaces its first attempt, and a stop neither loses nor repeats a record.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from incidentscope.operators import cleaning
from incidentscope.session import ensure_settings
from incidentscope.sources.tables import IncidentSources

GROUP = ["date", "state", "gender", "race_full"]
_GROUP_TYPES = "date date, state string, gender string, race_full string"
_COUNTS = f"{_GROUP_TYPES}, n long"
_VERSIONS = f"id long, received_at timestamp, place struct<{_GROUP_TYPES}>"


def _latest(versions: DataFrame) -> DataFrame:
    return versions.groupBy("id").agg(F.max("received_at").alias("received_at"), F.max_by("place", "received_at").alias("place"))


def latest_groups(arrivals: DataFrame, lookups: IncidentSources) -> DataFrame:
    """``id``, ``received_at`` and ``place``, the group of each id's latest version; null if that is rejected."""
    annotated = cleaning.annotate_incidents(lookups, raw=arrivals)
    place = F.struct(F.col("date_value").alias("date"), *GROUP[1:])
    return _latest(annotated.select("id", "received_at", F.when(F.col("reject_reason").isNull(), place).alias("place")))


def group_changes(arrived: DataFrame, earlier: DataFrame) -> DataFrame:
    """What the versions in ``arrived``, one for each id, change in the counts of those in ``earlier``."""
    before = _latest(earlier.join(arrived.select("id"), "id", "left_semi")).select(
        "id", F.col("received_at").alias("replaced_at"), F.col("place").alias("old")
    )
    newer = arrived.join(before, "id", "left").where("replaced_at IS NULL OR received_at > replaced_at")
    changes = F.array(F.struct(F.col("old").alias("place"), F.lit(-1).alias("n")), F.struct("place", F.lit(1).alias("n")))
    return newer.select(F.explode(changes).alias("c")).where("c.place IS NOT NULL").select("c.place.*", F.col("c.n").cast("long").alias("n"))


def start_current_counts(
    arrivals: DataFrame, lookups: IncidentSources, out_dir: str, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the counts of ``arrivals``, a stream of raw records, up to date in ``out_dir``."""
    spark = arrivals.sparkSession
    ensure_settings(spark)

    counts_dir, versions_dir = (os.path.join(out_dir, d) for d in ("counts", "versions"))

    def add(batch: DataFrame, batch_id: int) -> None:
        own = f"batch_id={batch_id}"
        latest_groups(batch, lookups).write.mode("overwrite").parquet(os.path.join(versions_dir, own))
        versions = spark.read.schema(f"{_VERSIONS}, batch_id long").parquet(versions_dir)
        arrived, earlier = (versions.where(c).drop("batch_id") for c in (f"batch_id = {batch_id}", f"batch_id < {batch_id}"))
        counts = group_changes(arrived, earlier)
        if batch_id:
            counts = counts.unionByName(spark.read.schema(_COUNTS).parquet(os.path.join(counts_dir, f"batch_id={batch_id - 1}")))
        summed = counts.groupBy(*GROUP).agg(F.sum("n").alias("n")).where("n <> 0")
        summed.write.mode("overwrite").parquet(os.path.join(counts_dir, own))

    writer = arrivals.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The count table after the last finished micro-batch."""
    batches = spark.read.parquet(os.path.join(out_dir, "counts"))
    latest = batches.agg(F.max("batch_id")).first()[0]
    return batches.where(F.col("batch_id") == latest).select(*GROUP, "n")
