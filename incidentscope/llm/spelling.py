"""Groups the spelling variants of a large vocabulary around their most frequent forms.

Two words are near if one inserted, deleted or replaced character turns one into the other. A
word's form is its most frequent near word, if that is at least ``FACTOR`` times as frequent.

Near words share the first or the last half of their letters, so the vocabulary is dealt out
twice: in ranges of the words, and in ranges of the reversed words. Each range becomes a suffix
index of bounded size (see ``suffix_index``), and each word is looked up only in the ranges that
hold words with its own first or last half. A common beginning such as a prefix of the language
spreads over several ranges, so no task grows with it.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentscope.llm.suffix_index import near_words
from incidentscope.session import scratch_path

LEAST_LENGTH = 6
LEAST_COUNT = 5
FACTOR = 5
RANGE_WORDS = 25_000
QUERY_BLOCK = 50_000
BOUND_LENGTH = 64

_RANGES = "shard int, asks boolean, turned boolean, word string, n long"
_FOUND = "word string, n_near long, form string, form_n long"


def letter_runs(docs: DataFrame, shortest: int = LEAST_LENGTH) -> DataFrame:
    """Each run of at least ``shortest`` Latin letters of each whole text, as (``doc_id``, ``word``).

    Letters are A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased. A null text has no runs.
    """
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lowered, F.lit(f"[a-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _half(word: str, turned: bool) -> int:
    """How many letters of a word, read from its near end, a search matches exactly."""
    return len(word) - len(word) // 2 if turned else len(word) // 2


def _ranges(vocabulary: DataFrame, n_words: int, range_words: int) -> DataFrame:
    """Both readings of every word in sorted ranges, stored with the range's number."""
    readings = F.explode(F.array(F.lit(False), F.lit(True))).alias("turned")
    keyed = vocabulary.select("word", "n", readings).withColumn(
        "key", F.when(F.col("turned"), F.reverse("word")).otherwise(F.col("word"))
    )
    parts = math.ceil(2 * n_words / range_words) or 1
    return _stored(keyed.repartitionByRange(parts, "turned", "key").withColumn("shard", F.spark_partition_id()), "word-ranges")


def _asked(ranges: DataFrame) -> DataFrame:
    """Every reading of every word, once for each range that may hold words with the same half."""
    key = F.struct("turned", F.left("key", F.lit(BOUND_LENGTH)).alias("key"))
    bounds = sorted(map(tuple, ranges.groupBy("shard").agg(F.min(key), F.max(key)).collect()), key=lambda b: b[1])
    shards, lows, highs = [b[0] for b in bounds], [tuple(b[1]) for b in bounds], [tuple(b[2]) for b in bounds]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for turned, word in zip(batch["turned"].to_pylist(), batch["word"].to_pylist(), strict=True):
                half = (word[::-1] if turned else word)[: min(BOUND_LENGTH, _half(word, turned))]
                first = bisect_left(highs, (turned, half))
                last = bisect_right(lows, (turned, half + "\U0010ffff"))
                rows += [(shards[i], True, turned, word) for i in range(first, last)]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = [pa.int32(), pa.bool_(), pa.bool_(), pa.string()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*arrays, pa.nulls(len(rows), pa.int64())], ["shard", "asks", "turned", "word", "n"])

    return ranges.select("turned", "word").mapInArrow(ask, _RANGES)


def _search(words: list[str], counts: list[int], queries: list[str], turned: bool) -> pa.RecordBatch:
    """For each query its number of near words in one range, and the most frequent of them."""
    order = sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    near, best = np.zeros(len(queries), np.int64), np.full(len(queries), len(words))
    exact = np.array([_half(q, turned) for q in queries])
    read = (lambda w: w[::-1]) if turned else (lambda w: w)
    for query, word in near_words(list(map(read, words)), list(map(read, queries)), exact):
        if turned:  # words that also share the first half are found there
            other = [not words[w].startswith(queries[q][: len(queries[q]) // 2]) for q, w in zip(query, word, strict=True)]
            query, word = query[other], word[other]
        near += np.bincount(query, minlength=len(queries))
        np.minimum.at(best, query, place[word])
    hit = np.flatnonzero(near)
    forms = [order[i] for i in best[hit]]
    columns = [[queries[i] for i in hit], near[hit], [words[i] for i in forms], [counts[i] for i in forms]]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int64()]
    arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, ["word", "n_near", "form", "form_n"])


def _search_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads each range's words, then its queries in blocks."""
    at, words, counts, queries = None, [], [], []
    for batch in batches:
        for shard, asks, turned, word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (shard, turned) != at or len(queries) == QUERY_BLOCK:
                if queries:
                    yield _search(words, counts, queries, at[1])
                if (shard, turned) != at:
                    at, words, counts = (shard, turned), [], []
                queries = []
            if asks:
                queries.append(word)
            else:
                words.append(word)
                counts.append(n)
    if queries:
        yield _search(words, counts, queries, at[1])


def near_counts(vocabulary: DataFrame, n_words: int, range_words: int = RANGE_WORDS) -> DataFrame:
    """For each word with near words: ``n_near``, and ``form``, the most frequent of them, with its count.

    ``vocabulary`` is a stored table of ``n_words`` distinct words with their counts.
    """
    ranges = _ranges(vocabulary, n_words, range_words)
    indexed = ranges.select("shard", F.lit(False).alias("asks"), "turned", "word", "n")
    dealt = indexed.union(_asked(ranges)).repartition(math.ceil(2 * n_words / range_words) or 1, "shard")
    found = dealt.sortWithinPartitions("shard", "turned", "asks").mapInArrow(_search_ranges, _FOUND)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")
    )


def _roots(forms: DataFrame, most: int, factor: int) -> DataFrame:
    """The last form reached from each word of ``forms`` (``word``, ``form``).

    Each form is ``factor`` times as frequent as its word, so chains are short; every pass doubles
    how far a word sees.
    """
    roots = _stored(forms.select("word", F.col("form").alias("root")), "roots")
    seen = 1
    while factor**seen < most:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = _stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        seen *= 2
    return roots


def spelling_variants(
    runs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, factor: int = FACTOR
) -> DataFrame:
    """Every frequent word with its form, the root its forms lead to, and its number of near words.

    ``runs`` has a row for each occurrence of a ``word``; other columns are ignored, and so are null
    words, those of fewer than ``least_length`` characters and those that occur less than
    ``least_count`` times. Ties between forms go to the smaller word in code point order. A word
    without a form has a null ``form`` and is its own ``root``. No words give no rows.
    """
    if least_length < 2 or factor < 2:
        raise ValueError("words need at least 2 characters, and forms must be at least twice as frequent")
    counts = runs.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = _stored(counts.where(F.col("n") >= least_count), "vocabulary")
    size = vocabulary.agg(F.count("*").alias("words"), F.max("n").alias("most")).first()
    near = vocabulary.join(near_counts(vocabulary, size.words), "word", "left")
    is_form = F.col("form_n") >= factor * F.col("n")
    words = _stored(
        near.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(words.where("form is not null"), size.most or 0, factor)
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
