"""Score texts with a causal self-attention model over subword ids.

The ids of all documents are stored once. Token counts and the network are learnt from every
token of every training document. In each pass all tasks start from the same weights and fit them
to their own documents; the next pass starts from the average of what they found. Only counts and
weights reach the driver, and their size is set by the vocabulary. The network is described in
:mod:`incidentscope.llm.attention`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentscope.llm.attention import (
    SHARED_ROWS,
    SINGLE,
    SIZE,
    AttentionModel,
    frequent_classes,
    improve,
    new_model,
    score_texts,
    to_blocks,
)
from incidentscope.llm.encoding import load_tokenizer, pack_ids, release_encoders, shared_encoder
from incidentscope.llm.texts import ENCODED_BYTES, append_columns, byte_groups

PASSES = 5


def encode_ids(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``: packed 32-bit token ids. A null or empty text has none."""

    def make():
        encoder = shared_encoder(load_tokenizer, tokenizer, pack_ids)
        return lambda texts: [pa.array([b"".join(v) for v in encoder.values(texts.to_pylist())], pa.binary())]

    return append_columns(docs, text, [T.StructField("ids", T.BinaryType())], make, ENCODED_BYTES)


def _join_ids(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in one array, and where each text starts in it."""
    held = [np.frombuffer(v or b"", "<u4") for v in values.to_pylist()]
    return np.concatenate(held), np.cumsum([0, *map(len, held)])


def _blocks(batches: Iterator[pa.RecordBatch], end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Whole texts cut into blocks, a group of texts at a time."""
    release_encoders()
    for batch in batches:
        for first, last in byte_groups(batch.column(0)):
            yield to_blocks(*_join_ids(batch.column(0).slice(first, last - first)), end_id)[:3]


def _count(encoded: DataFrame, end_id: int, size: int, key: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """How often each ``key`` below ``size`` occurs; it is computed from all tokens and those before them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for inputs, targets, _ in _blocks(batches, end_id):
            real = targets >= 0
            np.add.at(total, key(targets[real], inputs[real]), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["key", "n"])

    found = encoded.select("ids").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[found["key"].to_numpy()] = found["n"].to_numpy()
    return counts


def _train_once(encoded: DataFrame, end_id: int, token_class: np.ndarray, table: np.ndarray, squares: np.ndarray) -> None:
    """Fit the weights in ``table`` to all texts once.

    Each task's result counts by the tokens it rests on: for a token's own row, how often the
    task read that token, and for the shared rows all tokens it read.
    """
    names = [f"v{i}" for i in range(2 * SIZE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, own_squares = table.copy(), squares.copy()
        weight = np.zeros(len(table))
        for blocks in _blocks(batches, end_id):
            improve(own, own_squares, token_class, blocks)
            read = blocks[0][blocks[1] >= 0]
            weight[:SHARED_ROWS] += len(read)
            weight[SHARED_ROWS:] += np.bincount(read, minlength=len(table) - SHARED_ROWS)
        used = np.flatnonzero(weight)
        values = np.concatenate([own[used], own_squares[used]], axis=1).T
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weight[used]), *map(pa.array, values)], ["row", "weight", *names])

    learnt = encoded.select("ids").mapInArrow(run, f"row long, weight double, {', '.join(f'{n} float' for n in names)}")
    means = [(F.sum(F.col(n) * F.col("weight")) / F.sum("weight")).alias(n) for n in names]
    found = learnt.groupBy("row").agg(*means).toArrow()
    values = np.stack([found[n].to_numpy() for n in names], axis=1)
    rows = found["row"].to_numpy()
    table[rows], squares[rows] = values[:, :SIZE], values[:, SIZE:]


def fit_language_model(encoded: DataFrame, vocabulary: int, end_id: int, passes: int = PASSES) -> AttentionModel:
    """Learn from the ``ids`` of all rows of ``encoded`` (a stored table), each text closed by ``end_id``.

    ``vocabulary`` is the number of ids. Without any text the model knows no token better than another.
    """
    counts = _count(encoded, end_id, vocabulary, lambda token, before: token)
    classes, width = frequent_classes(counts), SINGLE + 1
    profile = _count(encoded, end_id, vocabulary * width, lambda token, before: token * width + classes[before])
    model, table = new_model(counts, profile.reshape(vocabulary, width))
    squares = np.full_like(table, 1e-6)
    for _ in range(passes):
        _train_once(encoded, end_id, model.token_class, table, squares)
    return model


def score_language(encoded: DataFrame, model: AttentionModel, end_id: int) -> DataFrame:
    """``encoded`` with ``score``: the log10 probability of each text and its end.

    A text without ids has the probability that a text ends at once. An input column named
    ``score`` is replaced.
    """

    def make():
        def score(values: pa.Array) -> list[pa.Array]:
            return [pa.array(score_texts(model, *_join_ids(values), end_id) / np.log(10))]

        return score

    return append_columns(encoded, "ids", [T.StructField("score", T.DoubleType())], make)
