"""Token counts of whole texts, without keeping the tokens.

Texts reach the encoder in Arrow groups of about equal bytes, cut at boundaries that no
token crosses (see :mod:`incidentscope.llm.encoding`), and only lengths leave it.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from incidentscope.llm.encoding import load_tokenizer, shared_encoder
from incidentscope.llm.texts import ENCODED_BYTES, append_columns

FIELDS = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    ``tokenizer`` is the content of a byte-level tokenizer's JSON file. No begin, end or other
    special tokens are added; special strings inside a text count as the library treats them
    by default. A null or empty text has zero bytes and tokens. Rows are neither merged nor
    reordered, and input columns named ``n_bytes`` or ``n_tokens`` are replaced.
    """

    def make():
        encoder = shared_encoder(load_tokenizer, tokenizer, len)

        def lengths(texts: pa.Array) -> list[pa.Array]:
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            return [sizes, pa.array([sum(v) for v in encoder.values(texts.to_pylist())], pa.int64())]

        return lengths

    return append_columns(docs, text, FIELDS, make, ENCODED_BYTES)
