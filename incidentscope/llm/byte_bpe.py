"""Byte-level BPE encoding to token ids with character offsets, and exact decoding to bytes.

Built from a rank file (one base64 token and its rank a line) on the ``tokenizers`` library.
Every byte is mapped to a printable character, so that any text is encoded without loss; a
character of several bytes may be split between tokens. Decoding reverses the byte table
token by token and joins the bytes before anything is read as text, so split characters
come back whole.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from incidentscope.llm.encoding import pack_ids, shared_encoder
from incidentscope.llm.texts import ENCODED_BYTES, append_columns


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def parse_ranks(content: str) -> dict[bytes, int]:
    """Token bytes to rank, from the content of a rank file."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@functools.lru_cache(maxsize=2)
def token_bytes(content: str) -> list[bytes]:
    """The bytes of each id; built once per worker."""
    ranks = parse_ranks(content)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def rank_tokenizer(content: str) -> Tokenizer:
    """A tokenizer that merges by rank.

    Any two neighbours whose joined bytes are a token may merge, lowest rank first, so every
    such pair becomes a merge rule, in the order of the ranks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    ranks = parse_ranks(content)
    shown = byte_characters()
    name = {token: "".join(shown[b] for b in token) for token in ranks}
    merges = [
        (name[token[:i]], name[token[i:]])
        for token in sorted(ranks, key=ranks.__getitem__)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(vocab={name[t]: r for t, r in ranks.items()}, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


def character_starts(text: str, lengths: np.ndarray) -> bytes:
    """Index of the character in which each token begins, packed as unsigned 32-bit integers.

    ``lengths`` holds the tokens' bytes. Tokens that share a split character share its index.
    """
    data = np.frombuffer(text.encode("utf-8"), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80, dtype=np.uint32) - np.uint32(1)
    return character[np.cumsum(lengths) - lengths].astype("<u4").tobytes()


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", offsets: bool = True) -> DataFrame:
    """``docs`` with ``ids`` (binary), ``n_tokens`` and, if asked for, ``offsets`` (binary).

    ``ranks`` is the content of a rank file. Both binary columns hold one little-endian
    unsigned 32-bit integer a token. No special tokens are added or recognised. A null or
    empty text has no tokens and empty binaries. Input columns of these names are replaced.
    """
    fields = [T.StructField("ids", T.BinaryType()), T.StructField("n_tokens", T.LongType())]
    fields += [T.StructField("offsets", T.BinaryType())] * offsets

    def make():
        encoder = shared_encoder(rank_tokenizer, ranks, pack_ids)
        sizes = np.array([len(t) for t in token_bytes(ranks)], np.int32) if offsets else None

        def encode(texts: pa.Array) -> list[pa.Array]:
            values = texts.to_pylist()
            ids = [b"".join(v) for v in encoder.values(values)]
            out = [pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())]
            if offsets:
                starts = [character_starts(t or "", sizes[np.frombuffer(x, "<u4")]) for t, x in zip(values, ids, strict=True)]
                out.append(pa.array(starts, pa.binary()))
            return out

        return encode

    return append_columns(docs, text, fields, make, ENCODED_BYTES)


def decode_ids(encoded: DataFrame, ranks: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded`` (binary): the bytes that the packed ids stand for.

    Null ids decode to null. An input column named ``decoded`` is replaced.
    """

    def make():
        table = token_bytes(ranks)

        def decode(values: pa.Array) -> list[pa.Array]:
            found = [
                None if v is None else b"".join(map(table.__getitem__, np.frombuffer(v, "<u4").tolist()))
                for v in values.to_pylist()
            ]
            return [pa.array(found, pa.binary())]

        return decode

    return append_columns(encoded, ids, [T.StructField("decoded", T.BinaryType())], make)
