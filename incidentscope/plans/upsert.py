"""The cleaned incident table kept up to date by id as corrected records arrive.

Each delivery is stored once, as it arrived, in its own ``batch=<id>`` Parquet folder. Spark's
``_SUCCESS`` file marks it as complete; a write that stopped halfway has none, is not read, and is
done again. The current table is computed on read: the latest version of each id (greatest
``received_at``) over all complete deliveries, then cleaned. So the order of deliveries does not
matter, and an id whose latest version fails cleaning is absent even if an older one passed.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from incidentscope.operators import cleaning, versions
from incidentscope.sources.tables import IncidentSources


def _batch_path(table_dir: str, batch_id: int | str) -> str:
    return os.path.join(table_dir, f"batch={batch_id}")


def merged_batches(spark: SparkSession, table_dir: str) -> set[int]:
    """The ids of all complete deliveries."""
    context = spark.sparkContext
    marks = context._jvm.org.apache.hadoop.fs.Path(os.path.join(_batch_path(table_dir, "*"), "_SUCCESS"))
    found = marks.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(marks)
    return {int(f.getPath().getParent().getName().partition("=")[2]) for f in found or ()}


def merge_batches(spark: SparkSession, table_dir: str, batches: list[tuple[int, DataFrame]]) -> list[int]:
    """Store the deliveries that are not complete yet, in id order; returns their ids."""
    done = merged_batches(spark, table_dir)
    missing = sorted((b for b in batches if b[0] not in done), key=lambda b: b[0])
    for batch_id, batch in missing:
        batch.write.mode("overwrite").parquet(_batch_path(table_dir, batch_id))
    return [batch_id for batch_id, _ in missing]


def delivered_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of all complete deliveries."""
    done = sorted(merged_batches(spark, table_dir))
    if not done:
        raise ValueError(f"no deliveries merged into {table_dir}")
    return spark.read.parquet(*[_batch_path(table_dir, b) for b in done])


def current_table(spark: SparkSession, table_dir: str, lookups: IncidentSources) -> DataFrame:
    """The cleaned table keyed by id: each id's latest version, if that version passes cleaning."""
    return cleaning.clean_incidents(replace(lookups, raw=versions.latest_versions(delivered_rows(spark, table_dir))))
