"""Find passages of benchmark items in documents by SimHash fingerprints of item-sized windows.

A passage matches an item when a window of as many words as the item has shares at least
``percent`` % of the shingles of both, each shingle weighted by how often it occurs.

1. Every shingle of every document is looked up among the items' shingles. Only these hits can
   add to a match, and moving a window's start to its first hit loses none, so windows begin at
   hits, and those with too few hits to be similar to any item of their size are left out.
2. A window's hits give a 64-bit SimHash. Its eight bytes are looked up among the items of that
   size, whose bytes are listed with every change of up to two bits. Two fingerprints that
   differ in at most 23 bits differ in at most two bits of some byte, so all of them are found.
3. The exact weighted similarity decides.

An item of fewer words than a shingle is a single, shorter shingle: a document either holds it or not.

All steps are DataFrame operations; no step gathers more than one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentscope.llm.selection import BROADCAST_ROWS, small_side
from incidentscope.session import scratch_path

WIDTH = 5
PERCENT = 80
BLOCKS = 8
BLOCK_FLIPS = 2
RADIUS = BLOCKS * (BLOCK_FLIPS + 1) - 1


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str, width: int) -> Column:
    """Hashes of all runs of ``width`` words in order; empty for fewer words."""
    begun = F.slice(words, F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(0)))
    return F.transform(begun, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, width))))


def fingerprint(shingles: Column) -> Column:
    """SimHash: bit by bit what most of the shingles have, repeated ones counted as often as they occur."""

    def add(found: Column, bit: Column) -> Column:
        votes = F.size(F.filter(shingles, lambda x: F.getbit(x, bit) == 1))
        one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        return F.when(2 * votes > F.size(shingles), found.bitwiseOR(one)).otherwise(found)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), add)


def _block(number: Column) -> Column:
    return F.call_function("shiftrightunsigned", F.col("print"), (number * 8).cast("int")).bitwiseAND(F.lit(255)).cast("int")


def read_items(benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """``item_id``, ``width``, ``size``, ``shingles``, ``repeats`` (shingles that occur more than once) and ``print`` of each item.

    ``width`` is the number of words in a shingle. That of an item with fewer words is its whole text.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).distinct().where(F.size("words") > 0)
    # Missing words don't change a hash, so a short text hashes like a run of as many words.
    whole = F.array(F.xxhash64(*(F.get("words", F.lit(k)) for k in range(width))))
    shingles = F.when(F.size("words") < width, whole).otherwise(_shingles("words", width))
    items = items.select("item_id", F.least(F.size("words"), F.lit(width)).alias("width"), shingles.alias("shingles"))

    def times(x: Column) -> Column:
        return F.size(F.filter("shingles", lambda y: y == x))

    repeats = F.transform(F.array_distinct("shingles"), lambda x: F.struct(x.alias("shingle"), times(x).alias("times")))
    return items.select(
        "item_id",
        "width",
        F.size("shingles").alias("size"),
        "shingles",
        F.filter(repeats, lambda r: r.times > 1).alias("repeats"),
        fingerprint(F.col("shingles")).alias("print"),
    )


def _hits(docs: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Where documents hold a shingle of an item: a row for each size of the items that have it."""
    sizes = items.select("size", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.collect_set("size").alias("sizes"))
    # The outer form keeps Spark from testing the arrays for emptiness, which would build them twice.
    held = (
        docs.select("doc_id", F.xxhash64("text").alias("version"), _words(F.col("text")).alias("words"))
        .select("doc_id", "version", _shingles("words", width).alias("all"))
        .select("doc_id", "version", F.size("all").alias("held"), F.posexplode_outer("all").alias("at", "shingle"))
    )
    found = held.join(small_side(sizes), "shingle").withColumn("size", F.explode("sizes")).drop("sizes")
    return found.dropDuplicates(["doc_id", "version", "size", "at"])


def _windows(hits: DataFrame, percent: int) -> DataFrame:
    """Item-sized windows that begin at a hit and hold enough hits; ``total`` is both sides' shingles."""
    # Places are divided by the window's size, so that one frame serves windows of all sizes.
    frame = "PARTITION BY doc_id, version, size ORDER BY at / size RANGE BETWEEN CURRENT ROW AND 0.9999999D FOLLOWING"
    total = F.col("size") + F.least("size", "held")
    return (
        hits.withColumn("window", F.expr(f"collect_list(shingle) OVER ({frame})"))
        .withColumn("total", total)
        .where((100 + percent) * F.size("window") >= percent * F.col("total"))
        .select("doc_id", "at", "size", "total", "window")
    )


def _short_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold the whole text of an item of fewer words than a shingle."""
    def runs(n: int) -> Column:
        return F.transform(_shingles("words", n), lambda s, i: F.struct(F.lit(n).alias("width"), s.alias("shingle"), i.alias("at")))

    widths = [r.width for r in items.select("width").distinct().collect()]
    held = docs.select("doc_id", _words(F.col("text")).alias("words")).select("doc_id", F.explode_outer(F.concat(*map(runs, widths))).alias("run"))
    texts = items.select("item_id", "width", F.element_at("shingles", 1).alias("shingle"))
    found = held.select("doc_id", "run.*").join(small_side(texts), ["width", "shingle"])
    return found.groupBy("doc_id", "item_id").agg(F.lit(1.0).alias("similarity"), F.min("at").alias("at"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity`` and ``at`` (first word) of the best match of each pair.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored. Words are lower-case runs of letters and digits. Null and empty texts
    match nothing. An item of fewer than ``width`` words matches where all of them stand in order, so
    items that ordinary text contains should be left out of ``benchmark``. A document shorter than an
    item is compared as a whole. Repeated documents or items give one row, and items with equal texts
    are each reported.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "benchmark-items")
    read_items(benchmark, width).withColumn("item", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    items, short = stored.where(F.col("width") == width), stored.where(F.col("width") < width)

    flips = F.array(*(F.lit(m) for m in range(256) if m.bit_count() <= BLOCK_FLIPS))
    numbers = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")
    near_items = (
        items.select("*", numbers)
        .withColumn("flip", F.explode(flips))
        .select("item", "size", F.col("print").alias("item_print"), "block",
                _block(F.col("block")).bitwiseXOR(F.col("flip")).alias("byte"))
    )
    # Spark's own estimate doesn't see how many copies there are of each item.
    near_items = F.broadcast(near_items) if near_items.count() <= BROADCAST_ROWS else near_items.hint("merge")
    windows = _windows(_hits(docs, items, width), percent).withColumn("print", fingerprint(F.col("window")))
    windows = windows.select("*", numbers).withColumn("byte", _block(F.col("block")))
    repeated = F.aggregate(
        "repeats",
        F.lit(0),
        lambda n, r: n + F.greatest(F.lit(0), F.least(r.times, F.size(F.filter("window", lambda y: y == r.shingle))) - 1),
    )
    shared = F.size(F.array_intersect("window", "shingles")) + repeated
    found = (
        windows.join(near_items, ["size", "block", "byte"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .join(items.select("item", "item_id", "shingles", "repeats"), "item")
        .withColumn("shared", shared)
        .where((100 + percent) * F.col("shared") >= percent * F.col("total"))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct((F.col("shared") / (F.col("total") - F.col("shared"))).alias("similarity"), (-F.col("at")).alias("at"))).alias("best"))
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.at")).alias("at"))
    )
    return found if short.isEmpty() else found.union(_short_leaks(docs, short))
