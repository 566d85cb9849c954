"""Exact top-k search by inner product, eliminating candidates with a table of pivot distances.

Every vector's distance to a set of pivots is computed once. By the triangle inequality the
largest difference between a query's and a candidate's distances to the same pivot is a lower
bound of their own distance, and with the norms an upper bound of their inner product.
Candidates are evaluated in the order of that bound until no remaining one can reach the
query's k-th best score, so the result is exact.

Queries and candidates meet in blocks of bounded size. Each pair of blocks is one row of work, and the
rows of one query block spread over all tasks. Both sides are shuffled: repeated for each other's
blocks, neither is small enough to be collected and broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIVOTS = 32
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096
FIRST_EVALUATED = 128

BLOCK = T.StructType([
    T.StructField("dims", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("ids", T.BinaryType()),
    T.StructField("vectors", T.BinaryType()),
])
FOUND = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("vec_id", T.LongType()),
    T.StructField("score", T.LongType()),
])


def scaled_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``v``: each component as floor(scale * x), x as double.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    bad: Column = F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf"))
    )
    floors = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    return vectors.where(F.col("embedding").isNotNull() & ~bad).select("vec_id", floors.alias("v"))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.int64)


def _narrowest(x: np.ndarray) -> np.ndarray:
    """The same integers in as few bytes each as all of them fit into."""
    low, high = (int(x.min()), int(x.max())) if x.size else (0, 0)
    return x.astype(next(t for t in ("<i2", "<i4", "<i8") if np.iinfo(t).min <= low and high <= np.iinfo(t).max))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each vector length of up to 4,096 vectors: ids and components as packed integers."""
    for batch in (b.slice(i, CANDIDATE_BLOCK) for b in batches for i in range(0, b.num_rows, CANDIDATE_BLOCK)):
        sizes = np.array([len(v) for v in batch.column(1).to_pylist()], np.int32)
        for dims in np.unique(sizes):
            part = batch.filter(pa.array(sizes == dims))
            ids = part.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            x = _narrowest(_matrix(part.column(1)))
            numbers = [pa.array([n], pa.int32()) for n in (int(dims), x.itemsize)]
            yield pa.RecordBatch.from_arrays([*numbers, pa.array([ids.tobytes()]), pa.array([x.tobytes()])], BLOCK.names)


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((x - p) ** 2).sum(axis=1)) for p in pivots]) if len(pivots) else np.zeros((1, len(x)))


def _products(x: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Integer inner products; in floating point where all partial sums are exact in it."""
    if len(x) and x.shape[1] and np.abs(x).max() * np.abs(q).max() * float(x.shape[1]) < 2**53:
        return (x.astype(np.float64) @ q.astype(np.float64)).astype(np.int64)
    return x @ q


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, x: np.ndarray, pivots: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's ``k`` best candidates of a block: query id, candidate ids and scores."""
    exact = x.astype(np.float64)
    to_pivots, squares = _distances(exact, pivots), (exact**2).sum(axis=1)
    for query_id, q in zip(query_ids, queries, strict=True):
        own = q.astype(np.float64)
        apart = np.abs(to_pivots - _distances(own[None], pivots)).max(axis=0)
        bound = (squares + own @ own - np.maximum(apart * (1 - 1e-9) - 1e-3, 0) ** 2) / 2 + 1
        order = np.argsort(-bound, kind="stable")
        order = order[ids[order] != query_id]
        best, scores = order[:0], np.empty(0, np.int64)
        at, size = 0, FIRST_EVALUATED
        while at < len(order) and (len(best) < k or bound[order[at]] >= scores[-1]):
            seen = np.concatenate([best, order[at : at + size]])
            values = np.concatenate([scores, _products(x[order[at : at + size]], q)])
            top = np.lexsort((ids[seen], -values))[:k]
            best, scores = seen[top], values[top]
            at, size = at + size, size * 2
        yield int(query_id), ids[best], scores


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors.

    ``vectors`` holds ``vec_id`` and ``v`` (integers); ``is_query`` selects the queries.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, all candidates if there
    are fewer, with ties to the smaller ``vec_id``. A query's own id is no candidate. Vectors
    are compared only with those of their own length. Products must fit into 64 bits.
    """
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    by_dims = {n: np.array([r.v for r in chosen if len(r.v) == n], np.float64) for n in {len(r.v) for r in chosen}}
    queries = vectors.where(is_query)
    total = vectors.agg(F.count(F.lit(1)).alias("held"), F.count_if(is_query).alias("asked")).first()
    blocks = max(1, -(-total.asked // QUERY_BLOCK))
    slices = max(1, -(-total.held // CANDIDATE_BLOCK))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    asked = (
        queries.groupBy(block.alias("block"), F.size("v").alias("dims"))
        .agg(F.collect_list(F.struct("vec_id", "v")).alias("queries"))
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    )
    held = (
        vectors.mapInArrow(_pack, BLOCK)
        .withColumn("slice", F.pmod(F.xxhash64("ids"), F.lit(slices)).cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], "<i8")
                x = np.frombuffer(row["vectors"], f"<i{row['width']}").astype(np.int64).reshape(len(ids), row["dims"])
                q_ids = np.array([q["vec_id"] for q in row["queries"]], np.int64)
                q = np.array([q["v"] for q in row["queries"]], np.int64).reshape(len(q_ids), row["dims"])
                near = by_dims.get(row["dims"], np.empty((0, row["dims"])))
                found = list(search_block(q_ids, q, ids, x, near, k))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)),
                        pa.array(np.concatenate([f[1] for f in found])),
                        pa.array(np.concatenate([f[2] for f in found])),
                    ],
                    FOUND.names,
                )

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        held.join(asked.hint("merge"), ["block", "slice", "dims"])
        .select("dims", "width", "ids", "vectors", "queries")
        .mapInArrow(search, FOUND)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
