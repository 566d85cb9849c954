"""Exact, fast subword encoding of whole texts with the ``tokenizers`` library.

A byte-level tokenizer never lets a token reach from a non-space character into the white
space after it, so a text may be cut before any white space that follows other characters
without changing a single token. Nor does a token hold both a letter and the punctuation after
it. Texts are cut at these boundaries, and each distinct piece of a batch is encoded once:
running text repeats its words, so this takes a fraction of the time of encoding every
occurrence. A long text needs no more memory than short ones unless a stretch of it has no
boundary; such a stretch is encoded whole.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterable
from itertools import chain, filterfalse, islice

import numpy as np
from tokenizers import Tokenizer

# The characters that the tokenizers' split patterns treat as white space.
_SPACE = "\t-\r \x85\xa0  -     　"
_LATIN = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
_PUNCTUATION = r"!-/:-@\[-`{-~"
PIECE = re.compile(f"[{_SPACE}]*(?:[{_LATIN}]++(?=[{_PUNCTUATION}])|[^{_SPACE}]+)|[{_SPACE}]+")

CACHED_PIECES = 600_000
CACHED_LENGTH = 64


def pack_ids(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return np.asarray(ids, "<u4").tobytes()


class PieceEncoder:
    """Looks up ``value(ids)`` for every piece of a text, encoding unseen pieces in batches.

    A full cache keeps its older half, which holds the most common pieces, so its memory is
    bounded; results never depend on it.
    """

    def __init__(self, tokenizer: Tokenizer, value: Callable[[list[int]], object]):
        self.tokenizer = tokenizer
        self.value = value
        self.known: dict[str, object] = {}

    def values(self, texts: Iterable[str | None]) -> list[list]:
        """The piece values of each text, in order; a null text counts as empty."""
        pieces = [PIECE.findall(t) if t else [] for t in texts]
        if len(self.known) > CACHED_PIECES:
            self.known = dict(islice(self.known.items(), CACHED_PIECES // 2))
        known = self.known
        missing = list(set(filterfalse(known.__contains__, chain.from_iterable(pieces))))
        long = {}
        for i in range(0, len(missing), 20_000):
            part = missing[i : i + 20_000]
            for piece, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                (known if len(piece) <= CACHED_LENGTH else long)[piece] = self.value(found.ids)
        if long:
            known = {**known, **long}
        return [list(map(known.__getitem__, p)) for p in pieces]


def read_tokenizer(folder: str | None, name: str) -> str:
    """Content of a tokenizer file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def load_tokenizer(content: str) -> Tokenizer:
    """A byte-level tokenizer from the content of its JSON file, parsed once per worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content)
    if "ByteLevel" not in type(tokenizer.pre_tokenizer).__name__ or tokenizer.normalizer is not None:
        raise ValueError("texts can be cut at white space only for byte-level tokenizers without a normalizer")
    return tokenizer


@functools.lru_cache(maxsize=4)
def shared_encoder(load: Callable[[str], Tokenizer], content: str, value: Callable) -> PieceEncoder:
    """One encoder a worker process, so that later tasks start with the pieces already known."""
    return PieceEncoder(load(content), value)


def release_encoders() -> None:
    """Free the memory of this worker's encoders, for steps that read stored ids. A later encoding builds them anew."""
    shared_encoder.cache_clear()
    load_tokenizer.cache_clear()
