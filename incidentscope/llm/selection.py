"""Keep or drop documents by a table of ids without moving their texts when the table is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``rows`` rows; Spark chooses the join otherwise.

    Counts ``df``, so it should be stored or cheap. Only for narrow rows.
    """
    return F.broadcast(df) if df.count() <= rows else df


def without_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is not in the stored table ``ids``; a null ``doc_id`` always stays."""
    return docs.join(small_side(ids.select("doc_id")), "doc_id", "left_anti").select(docs.columns)


def one_row_each(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` with one row for each ``doc_id`` of the stored table ``repeated``; only those rows are moved."""
    if repeated.isEmpty():
        return docs
    ids = small_side(repeated.select("doc_id"))
    again = docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return without_documents(docs, repeated).union(again)
