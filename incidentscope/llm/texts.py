"""Map functions over the text column of a DataFrame in Arrow groups of bounded bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from incidentscope.session import ensure_settings

GROUP_BYTES = 4 << 20
ENCODED_BYTES = 1 << 20


def byte_groups(column: pa.Array, limit: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``limit`` bytes each; a larger value stands alone."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield first, last
        first = last


def append_columns(
    docs: DataFrame,
    column: str,
    fields: list[T.StructField],
    make: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    limit: int = GROUP_BYTES,
) -> DataFrame:
    """Rows of ``docs`` with new columns computed from one text or binary column.

    ``make`` runs once per task and returns the function from a group of values to the
    new columns. Input columns named like a new one are replaced. A group holds about ``limit``
    bytes; encoders take ``ENCODED_BYTES``, as they need many times a group's size.
    """
    ensure_settings(docs.sparkSession)
    new = {f.name for f in fields}
    kept = [f for f in docs.schema.fields if f.name not in new]
    names = [f.name for f in [*kept, *fields]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            values = batch.column(batch.schema.get_field_index(column))
            for first, last in byte_groups(values, limit):
                part = batch.slice(first, last - first)
                old = [part.column(part.schema.get_field_index(f.name)) for f in kept]
                yield pa.RecordBatch.from_arrays([*old, *compute(values.slice(first, last - first))], names)

    return docs.mapInArrow(run, T.StructType([*kept, *fields]))
