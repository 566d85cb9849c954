"""Table profiles: shape, missing values per column, and an ordered preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def table_shape(df: DataFrame) -> DataFrame:
    """One row: (n_rows, n_cols)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, n_null) for every column, zeros included; NaN counts as missing in floating columns.

    One aggregation computes every count; ``unpivot`` turns the single row
    into one row per column.
    """
    counts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(c)
        counts.append(F.count_if(missing).alias(field.name))
    wide = df.agg(*counts)
    return wide.unpivot([], wide.columns, "column_name", "n_null")


def preview(df: DataFrame, order: list[str], k: int = 5) -> DataFrame:
    """First ``k`` rows by ``order`` with their 1-based ``position``.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own k
    best rows, so the final ordering sees at most k rows per task.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
