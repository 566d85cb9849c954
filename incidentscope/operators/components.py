"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentscope.session import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Move the links of every node to its smallest neighbour: those of larger ones, or of smaller ones and its own."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    if large:
        moved = both.where("b > a").join(least, "a").select("b", "m")
    else:
        smaller = both.where("b < a").join(least, "a")
        moved = smaller.select("b", "m").union(smaller.select("a", "m"))
    moved = moved.toDF("x", "m").where("x != m")
    return moved.select(F.least("x", "m").alias("a"), F.greatest("x", "m").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with directly or through others.

    ``links`` has two columns of ids; order, repetition and links of a node to itself don't
    matter, and links with a null are ignored. Each round turns the graph closer to stars around
    the smallest nodes, which takes a number of rounds logarithmic in the graph's size. Rounds
    are saved in the checkpoint folder, so a lost executor repeats one round at most.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    edges, before = stored(edges, "components"), None
    while True:
        state = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("h")).first()
        if state.n == 0 or state == before:
            break
        before = state
        edges = stored(_star(_star(edges, True), False), "components")
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select("a", "a").distinct()
    )
