"""Session settings the operators rely on.

The library never creates its own cluster session; callers pass one in.
``ensure_settings`` only fills in settings that are still unset, so a
cluster's configuration always wins.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the operators assume. AQE re-plans joins at runtime (broadcast
# conversion, skew splitting, partition coalescing); UTC keeps timestamp
# text stable across machines; small Arrow batches keep long texts from
# filling the memory that executors and Python workers have beside the heap.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def ensure_settings(spark: SparkSession) -> None:
    """Set the operators' expected SQL settings where the session leaves them unset."""
    conf = spark.conf
    for key, value in DEFAULT_SETTINGS.items():
        if conf.get(key, None) is None:
            conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session, then the folder the application
    set on the context, which is never replaced. A local session without either gets a
    fresh temporary folder; on a cluster that folder would not be shared, so it is an error.
    """
    context = spark.sparkContext
    configured, current = spark.conf.get("spark.checkpoint.dir", None), context.getCheckpointDir()
    if configured and not current:
        context.setCheckpointDir(configured)
    if configured or current:
        return configured or current
    if not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="incidentscope-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    context.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder path of the checkpoint folder for one job's output.

    A random suffix keeps paths unique across processes and machines sharing the folder.
    """
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the checkpoint folder and read back, so that later steps don't compute it again."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
