"""The operators applied to the tables of a folder, one function of (session, folder) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentscope.llm import (
    byte_bpe,
    decontamination,
    exact_search,
    language,
    language_model,
    personal_data,
    perspectives,
    quality,
    similar_sets,
    token_counts,
    token_files,
    word_scores,
)
from incidentscope.llm.encoding import load_tokenizer, read_tokenizer
from incidentscope.session import scratch_path
from incidentscope.sources.tables import read_table

CONTEXT_TOKENS = 1024
END_ID = 2


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, read_tokenizer(None, "byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files, reads them back, and gives each one's place and checksum."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    out = scratch_path(spark, "token-files")
    index = token_files.write_token_files(docs, read_tokenizer(None, "byte_bpe_50k.json"), out, END_ID)
    found = token_files.read_documents(index, out)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document by byte-level BPE, decodes the ids, and gives digests of both and of the tokens' places."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ranks = read_tokenizer(None, "byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(docs, ranks).select(
        "doc_id", "n_tokens", "ids", F.sha2("offsets", 256).alias("offsets_sha256")
    )
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), "offsets_sha256"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts every document's language with a model that has not seen a third of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.learn_languages(docs.where(~held_out))
    found = language.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good, and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("keep"))


def participant_dialogues(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered from each participant's point of view, a row for each turn."""
    return perspectives.rotate_perspectives(read_table(spark, folder, "conversations"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = exact_search.scaled_vectors(read_table(spark, folder, "embeddings"))
    return exact_search.top_k(vectors, F.col("vec_id") % 100 == 0)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups documents that share at least 85 % of their four-word shingles."""
    return similar_sets.similar_components(read_table(spark, folder, "documents"), width=4, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the best match for each pair."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document by a language model and by word frequencies, learnt from four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    tokenizer = read_tokenizer(None, "byte_bpe_50k.json")
    vocabulary = load_tokenizer(tokenizer).get_vocab_size()
    end_id = vocabulary - 1

    ids, words = scratch_path(spark, "document-ids"), scratch_path(spark, "word-counts")
    language_model.encode_ids(docs, tokenizer).select("doc_id", "ids").write.parquet(ids)
    encoded = spark.read.parquet(ids)
    model = language_model.fit_language_model(encoded.where(~held_out), vocabulary, end_id)
    scores = language_model.score_language(encoded, model, end_id).select("doc_id", "score")

    training = docs.where(~held_out)
    word_scores.count_words(training).write.parquet(words)
    base = word_scores.score_words(docs, spark.read.parquet(words), training.count())
    return base.join(scores, "doc_id").select("doc_id", held_out.alias("held_out"), *base.columns[1:], "score")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and digests of the personal data found in every document, and where all of it stands."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(number, personal_data.KINDS)
    return found.select("doc_id", *counts, F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))
