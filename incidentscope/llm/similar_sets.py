"""Exact similarity join of documents by the Jaccard similarity of their word-shingle sets.

Two documents are linked when their sets are similar enough, and documents joined by links
form a component. The join finds every link between components without listing all pairs:

1. Documents with equal sets form a class, of which one represents all.
2. A class is set aside when more of its shingles occur nowhere else than a similar set may
   differ by. Counting a fixed quarter of all possible shingles settles this for most texts.
3. The shingles of the remaining classes are ordered from rare to frequent. Similar sets share
   a shingle in the short prefixes of that order, so only prefix shingles are joined, and
   length, positional and suffix filters drop pairs that cannot be similar.
4. Each prefix shingle first links its classes to one of them, the most ordinary. Large groups
   of near copies are connected by this, so that only classes that are still apart are paired
   in a second step. Each pair is compared once, over its whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentscope.llm.shingles import mix, shingle_sets
from incidentscope.operators.components import connected_components
from incidentscope.session import scratch_path

WIDTH = 5
PERCENT = 80
SUFFIX_PARTS = 16
BROADCAST_CLASSES = 1_000_000

_QUARTER = np.uint64(1 << 62)
_SETS = "doc_id long, n_shingles long, class binary, tag long, part array<long>"
_CLASSES = "doc_id long, n long, spread array<int>, shingles array<long>"


def _lists(arrays: list[np.ndarray], kind: type) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*arrays, np.empty(0, kind)]).astype(kind)))


def _summaries(width: int):
    """For each document: set size, a 128-bit digest of the set, and its shingles in the counted quarter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, tags, parts = [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                digest = np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)])
                sizes.append(len(s))
                digests.append(digest.tobytes())
                tags.append(digest[:1].view(np.int64)[0])
                parts.append(s[: np.searchsorted(s, _QUARTER)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(tags, pa.int64()), _lists(parts, np.int64)],
                ["doc_id", "n_shingles", "class", "tag", "part"],
            )

    return run


def _whole_sets(width: int):
    """For each document: set size, how many shingles fall into each equal part of the hash range, and all shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first in range(0, batch.num_rows, 512):
                sets = list(shingle_sets(batch.column(1).slice(first, 512), width))
                spread = [np.bincount((s >> np.uint64(60)).astype(np.int64), minlength=SUFFIX_PARTS) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, 512), pa.array([len(s) for s in sets], pa.int64()), _lists(spread, np.int32), _lists([s.view(np.int64) for s in sets], np.int64)],
                    ["doc_id", "n", "spread", "shingles"],
                )

    return run


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _ceil(x: Column, by: int) -> Column:
    return F.floor((x + (by - 1)) / by)


def _needed(n: Column, m: Column, percent: int) -> Column:
    """The least intersection of similar sets of sizes ``n`` and ``m``."""
    return _ceil((n + m) * percent, 100 + percent)


def _possible(x: str, y: str, percent: int) -> Column:
    """Length, positional and suffix filters for two entries of one prefix shingle.

    At the first shingle two sets share, their intersection is at most what follows in the
    shorter rest; and at most the sum, over parts of the hash range, of the smaller count.
    """
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    common = F.aggregate(F.zip_with(f"{x}.spread", f"{y}.spread", lambda a, b: F.least(a, b)), F.lit(0), lambda a, b: a + b)
    return (
        (100 * F.least(n, m) >= percent * F.greatest(n, m))
        & (F.least(n - F.col(f"{x}.place"), m - F.col(f"{y}.place")) >= _needed(n, m, percent))
        & (common >= _needed(n, m, percent))
    )


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """The prefix shingles of each set that other sets have too, with their place in the rare-first order."""
    held = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    counts = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("count")).where("count > 1")
    shared = (
        held.join(counts, "shingle")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("count", "shingle"))).alias("shared"))
        .join(sets.select("doc_id", "n", "spread"), "doc_id")
        .withColumn("own", F.col("n") - F.size("shared"))
    )
    length = (F.col("n") - _ceil(F.col("n") * percent, 100) + 1 - F.col("own")).cast("int")
    return (
        shared.where(length > 0)
        .select("doc_id", "n", "own", "spread", F.posexplode(F.slice("shared", F.lit(1), length)).alias("at", "s"))
        .select(
            F.col("s.shingle").alias("shingle"),
            F.struct("own", "doc_id", "n", (F.col("own") + F.col("at")).alias("place"), "spread").alias("x"),
        )
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("s"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("t"))
    both = F.size(F.array_intersect("s", "t"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where(100 * both >= percent * (F.size("s") + F.size("t") - both))
        .select("a", "b")
    )


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect the same classes as all links do."""
    entries = _saved(_prefixes(sets, percent), "prefixes")
    first = entries.groupBy("shingle").agg(
        F.min("x").alias("first"), F.min("x.n").alias("least"), F.min("x.doc_id").alias("low"), F.max("x.doc_id").alias("high")
    )
    n = F.col("x.n")
    smallest = F.greatest(F.col("least"), _ceil(n * percent, 100))
    entries = (
        entries.join(first.where("low < high").drop("low", "high"), "shingle")
        .where(n - F.col("x.place") >= _needed(n, smallest, percent))
        .drop("least")
    )
    near = entries.where((F.col("x.doc_id") != F.col("first.doc_id")) & _possible("first", "x", percent))
    near = near.select(F.col("first.doc_id").alias("a"), F.col("x.doc_id").alias("b")).distinct()
    links = _saved(_verified(near, sets, percent), "links")

    groups = connected_components(links)
    of_first = groups.select(F.col("node").alias("_first"), F.col("component").alias("main"))
    of_own = groups.select(F.col("node").alias("_own"), F.col("component").alias("group"))
    placed = (
        entries.withColumns({"_first": F.col("first.doc_id"), "_own": F.col("x.doc_id")})
        .join(of_first, "_first", "left")
        .join(of_own, "_own", "left")
        .select("shingle", "x", F.coalesce("main", "_first").alias("main"), F.coalesce("group", "_own").alias("group"))
    )
    placed = _saved(placed, "placed")
    apart = placed.where("group != main").select("shingle", F.col("x").alias("y"), F.col("group").alias("other"))
    rest = (
        placed.join(apart, "shingle")
        .where((F.col("group") != F.col("other")) & ((F.col("group") == F.col("main")) | (F.col("x.doc_id") < F.col("y.doc_id"))))
        .where(_possible("x", "y", percent))
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
        .distinct()
    )
    return links.union(_verified(rest, sets, percent))


def similar_components(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored. Documents are
    linked when 100 * intersection >= ``percent`` * union of their sets of ``width``-word
    shingles, and ``component_id`` is the smallest ``doc_id`` that links lead to. A null text or
    one without words has the empty set and is linked with nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    summaries = _saved(texts.mapInArrow(_summaries(width), _SETS), "summaries")
    alone = (
        summaries.select("tag", F.explode("part").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("tag").alias("tag"), F.max("tag").alias("last"))
        .where("tag = last")
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("alone"))
    )
    classes = summaries.where("n_shingles > 0").groupBy("class", "tag").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n")
    )
    classes = _saved(classes.join(alone, "tag", "left"), "classes")
    may_match = F.coalesce("alone", F.lit(0)) <= F.col("n") - _ceil(F.col("n") * percent, 100)
    open_classes = classes.where(may_match).select(F.col("first_id").alias("doc_id"))
    small = open_classes.count() <= BROADCAST_CLASSES
    chosen = texts.join(F.broadcast(open_classes) if small else open_classes, "doc_id", "left_semi")
    sets = _saved(chosen.mapInArrow(_whole_sets(width), _CLASSES), "sets")
    groups = connected_components(_links(sets, percent)).withColumnRenamed("node", "first_id")
    found = classes.join(groups, "first_id", "left").select("class", F.coalesce("component", "first_id").alias("component"))
    return summaries.select("doc_id", "n_shingles", "class").join(found, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
