"""Prepares a document table for training: filters, removes duplicates and benchmark items, and encodes.

``run(spark, folder)`` applies the stages in order to the folder's ``documents``. Each stage takes
what the one before kept, and its result is stored before the next one starts, so a lost executor
repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentscope.llm import byte_bpe, decontamination, language, quality, selection, similar_sets
from incidentscope.llm.encoding import read_tokenizer
from incidentscope.session import scratch_path
from incidentscope.sources.tables import read_table

LEAST_QUALITY = 0.5
LEAST_LANGUAGE_SHARE = 0.5


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are more likely bad than good."""
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    return quality.score_quality(docs, model).where(F.col("quality_score") >= LEAST_QUALITY).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a letter, and those in which no language holds half of the words.

    If the documents have too little labelled text to learn languages from, all with a letter are kept.
    """
    model = language.learn_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_language(docs, model)
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("lang_score") >= LEAST_LANGUAGE_SHARE)
    return found.where(known).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the smallest ``doc_id`` of each group of near duplicates."""
    groups = _stored(similar_sets.similar_components(docs), "groups")
    repeated = _stored(groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null"), "repeated")
    copies = groups.where("component_id < doc_id")
    return selection.one_row_each(selection.without_documents(docs, copies), repeated)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return selection.without_documents(docs, _stored(leaks.select("doc_id").distinct(), "leaks"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    encoded = byte_bpe.encode_texts(docs, read_tokenizer(None, "byte_bpe_50k.tiktoken"), offsets=False)
    return encoded.select("doc_id", "lang", "source", "n_tokens", "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded training documents of a folder's tables."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = _stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
