"""Exact word-frequency scores of texts: the baseline that a language model is compared with.

Words are those of :mod:`incidentscope.llm.shingles`, known by their 64-bit hashes, and one end
token closes each text. The counts of all words stay a table. Only the most frequent words,
whose number is bounded by their share of all words, are handed to every task; they make up most
of a text, so few rows are left to be joined with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentscope.llm.shingles import word_hashes
from incidentscope.llm.texts import byte_groups
from incidentscope.session import scratch_path

FREQUENT = 100_000


def _read(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.empty(0, np.uint8)
    return word_hashes(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in byte_groups(batch.column(0)):
            words, counts = np.unique(_read(batch.column(0).slice(first, last - first))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (hash) and ``count`` over all texts of ``docs``, without the end tokens."""
    return docs.select(text).mapInArrow(_count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def score_words(docs: DataFrame, counts: DataFrame, ends: int, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` of every row of ``docs``.

    ``counts`` is a stored table from :func:`count_words` over ``ends`` training texts. The score
    is the sum of log10((c + 0.5) / (N + 0.5 * (V + 1))) over a text's words and its end, where c
    is the token's count, N that of all tokens and V the number of distinct ones. A null or empty
    text has only its end.
    """
    spark = docs.sparkSession
    found = counts.agg(F.count(F.lit(1)).alias("words"), F.coalesce(F.sum("count"), F.lit(0)).alias("total")).first()
    total = found.total + ends
    norm = float(np.log10(total + 0.5 * (found.words + (ends > 0) + 1)))
    often = counts.where(F.col("count") > total // FREQUENT).toPandas().sort_values("word")
    known_words, known_scores = often["word"].to_numpy(np.int64), np.log10(often["count"].to_numpy(float) + 0.5)
    end_score = float(np.log10(ends + 0.5))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = np.append(known_scores, 0.0)
        for batch in batches:
            for first, last in byte_groups(batch.column(1)):
                hashes, bounds = _read(batch.column(1).slice(first, last - first))
                words, sizes = hashes.view(np.int64), np.diff(bounds)
                at = np.searchsorted(known_words, words)
                known = np.append(known_words, 0)[at] == words
                known &= at < len(known_words)
                doc = np.repeat(np.arange(len(sizes)), sizes)
                own = np.bincount(doc, np.where(known, scores[at], 0), len(sizes)) + end_score
                held = np.bincount(doc, known, len(sizes)).astype(np.int64)
                rare = np.cumsum(np.append(0, sizes - held)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(sizes), pa.array(held), pa.array(own),
                     pa.ListArray.from_arrays(pa.array(rare), pa.array(words[~known]))],
                    ["doc_id", "n_words", "n_frequent", "part", "rare"],
                )

    path = scratch_path(spark, "word-scores")
    parts = docs.select(F.col("doc_id").cast("long"), text).mapInArrow(
        split, "doc_id long, n_words long, n_frequent long, part double, rare array<long>"
    )
    # Stored with a number for each row, so that repeated documents keep apart.
    parts.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    parts = spark.read.parquet(path)
    rare = (
        parts.select("row", F.explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.log10(F.col("count") + 0.5)).alias("s"))
    )
    n_tokens, n_known = F.col("n_words") + 1, F.col("n_frequent") + F.coalesce("n", F.lit(0)) + int(ends > 0)
    unseen = (n_tokens - n_known - int(ends == 0)) * float(np.log10(0.5))
    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("part") + F.coalesce("s", F.lit(0.0)) + unseen - n_tokens * norm).alias("base_score"),
    )
