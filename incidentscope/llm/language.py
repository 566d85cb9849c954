"""Word-level language identification in mixed text with a linear-chain conditional random field.

Each word is scored for every language by its affixes, its letter trigrams and a lexicon of
known words; learned transitions say how likely neighbouring words are to share a language.
Forward-backward gives each word's probabilities, and a document's language is the one with
the largest expected share of its words.

Words are runs of letters in the UTF-8 bytes, with A-Z lower-cased. All steps work on whole
arrays: the features of all words of a window at once, and many chains side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentscope.llm.texts import append_columns

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 3000
SAMPLE_SPANS = 12_000
SPAN_WORDS = 32
SPAN_CHARACTERS = 200
CHAIN_WORDS = 64
CHAIN_OVERLAP = 8
BUCKETS = 1 << 16
LEXICON_COUNT = 3
WINDOW_BYTES = 1 << 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_CODE = np.random.default_rng(7).integers(1, 1 << 62, 256, dtype=np.uint64)
_CODE[0x41:0x5B] = _CODE[0x61:0x7B]
_CODE[~_LETTER] = 0


def _hash(*codes: np.ndarray) -> np.ndarray:
    out = codes[0]
    for c in codes[1:]:
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + c
    return (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _bucket(hashed: np.ndarray) -> np.ndarray:
    return (hashed >> np.uint64(48)).astype(np.int32)


@dataclass(frozen=True)
class Words:
    """The words of a stretch of text and their hashed features.

    ``trigrams`` has one bucket for each letter byte, ``first`` the place of each word's first
    one; ``affixes`` has a word's prefix and suffix buckets, ``key`` identifies the word.
    """

    starts: np.ndarray
    trigrams: np.ndarray
    first: np.ndarray
    affixes: np.ndarray
    key: np.ndarray


def read_words(data: np.ndarray) -> Words:
    """Find the words of UTF-8 ``data`` and hash their features."""
    code = np.zeros(len(data) + 8, np.uint64)
    code[4:-4] = _CODE[data]
    letter = code > 0
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    at = np.flatnonzero(letter)
    size = ends - starts
    first = np.cumsum(size) - size
    grams = _hash(code[at - 1], code[at], code[at + 1])
    inside = [(size > i).astype(np.uint64) for i in range(4)]
    prefix = _hash(*(code[starts + i] * inside[i] for i in range(4)))
    suffix = _hash(*(code[ends - 1 - i] * inside[i] for i in range(4))) + np.uint64(1 << 60)
    key = np.add.reduceat(grams, first) if len(first) else grams
    return Words(starts - 4, _bucket(grams), first, np.stack([_bucket(prefix), _bucket(suffix)]), key)


@dataclass(frozen=True)
class ChainModel:
    """Weights by language: of trigram and affix buckets, of the lexicon's words, and of transitions."""

    languages: list[str]
    trigrams: np.ndarray
    affixes: np.ndarray
    lexicon: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    def known(self, words: Words) -> np.ndarray:
        """Each word's place in the lexicon; unknown words have the last place, whose weight is 0."""
        at = np.searchsorted(self.lexicon, words.key)
        found = np.append(self.lexicon, np.uint64(0))[at] == words.key
        return np.where(found & (at < len(self.lexicon)), at, len(self.lexicon))

    def emissions(self, words: Words) -> np.ndarray:
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        out = np.add.reduceat(self.trigrams[words.trigrams], words.first, axis=0)
        out += self.affixes[words.affixes].sum(axis=0)
        return out + self.lexicon_weights[self.known(words)]


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Word marginals of chains side by side, and the expected number of each transition.

    ``emissions`` is (chains, words, languages); a chain's words beyond its length are ignored.
    """
    n, steps, k = emissions.shape
    valid = np.arange(steps)[None] < lengths[:, None]
    f = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    a = np.exp(transitions - transitions.max()).astype(f.dtype)
    alpha, beta = np.empty_like(f), np.ones_like(f)
    alpha[:, 0] = f[:, 0] / f[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        x = (alpha[:, t - 1] @ a) * f[:, t]
        alpha[:, t] = x / x.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        x = (f[:, t + 1] * beta[:, t + 1]) @ a.T
        beta[:, t] = np.where(valid[:, t + 1, None], x / x.sum(axis=1, keepdims=True), 1)
    marginals = alpha * beta
    marginals /= marginals.sum(axis=2, keepdims=True)
    marginals *= valid[:, :, None]
    pairs = np.zeros((k, k))
    for t in range(1, steps):
        p = alpha[:, t - 1, :, None] * a * (f[:, t] * beta[:, t])[:, None]
        pairs += (p / p.sum(axis=(1, 2), keepdims=True) * valid[:, t, None, None]).sum(axis=0)
    return marginals, pairs


def _word_counts(texts: list[bytes], block: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """How many words each text has, and the words that occur ``LEXICON_COUNT`` times in all texts."""
    sizes, keys, counts = [], [], []
    for first in range(0, len(texts), block):
        part = texts[first : first + block]
        words = read_words(np.frombuffer(b"".join(part), np.uint8))
        text = np.searchsorted(np.cumsum([len(t) for t in part]), words.starts, "right")
        sizes.append(np.bincount(text, minlength=len(part)))
        found = np.unique(words.key, return_counts=True)
        keys.append(found[0])
        counts.append(found[1])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return np.concatenate(sizes), distinct[np.bincount(at, np.concatenate(counts)) >= LEXICON_COUNT]


def _words_between(texts: list[bytes], before: np.ndarray, start: int, stop: int) -> Words:
    """Words ``start`` to ``stop`` of all texts; ``before`` has the number of words ahead of each text."""
    first, last = np.searchsorted(before, start, "right") - 1, np.searchsorted(before, stop, "left")
    words = read_words(np.frombuffer(b"".join(texts[first:last]), np.uint8))
    rows = slice(start - before[first], stop - before[first])
    grams = slice(words.first[rows.start], np.append(words.first, len(words.trigrams))[rows.stop])
    return Words(
        words.starts[rows], words.trigrams[grams], words.first[rows] - grams.start, words.affixes[:, rows], words.key[rows]
    )


def fit_chain(spans: list[str], labels: list[str], epochs: int = 4, batch: int = 100, rate: float = 0.3) -> ChainModel | None:
    """Train on text spans of one language each, strung together so that languages alternate.

    Maximises the conditional likelihood by adaptive gradient steps with a little decay. Features
    are computed for one step at a time, so memory hardly grows with the number of spans.
    None if the spans have too few words for one training chain.
    """
    languages = sorted(set(labels))
    k = len(languages)
    rng = np.random.default_rng(11)
    order = rng.permutation(len(spans))
    texts = [spans[i].encode() + b"\n" for i in order]
    if not texts:
        return None
    n_words, lexicon = _word_counts(texts)
    before = np.append(0, np.cumsum(n_words))
    chain = 4 * SPAN_WORDS
    if before[-1] < chain:
        return None
    truth = np.repeat(np.array([languages.index(labels[i]) for i in order], np.int32), n_words)
    model = ChainModel(
        languages,
        np.zeros((BUCKETS, k), np.float32),
        np.zeros((BUCKETS, k), np.float32),
        lexicon,
        np.zeros((len(lexicon) + 1, k), np.float32),
        np.zeros((k, k)),
    )
    weights = [model.trigrams, model.affixes, model.lexicon_weights, model.transitions]
    squares = [np.full_like(w, 1e-2) for w in weights]
    chains = len(truth) // chain
    for _ in range(epochs):
        for first in range(0, chains, batch):
            rows = slice(first * chain, min(first + batch, chains) * chain)
            part = _words_between(texts, before, rows.start, rows.stop)
            y = truth[rows].reshape(-1, chain)
            marginals, pairs = forward_backward(
                model.emissions(part).reshape(*y.shape, k), np.full(len(y), chain), model.transitions
            )
            error = (np.eye(k)[y] - marginals).reshape(-1, k)
            seen = np.zeros((k, k))
            np.add.at(seen, (y[:, :-1], y[:, 1:]), 1)
            spread = np.repeat(error, np.diff(np.append(part.first, len(part.trigrams))), axis=0)
            known = model.known(part)
            steps = [
                _sums(part.trigrams, spread, BUCKETS),
                _sums(part.affixes.ravel(), np.concatenate([error, error]), BUCKETS),
                _sums(known, error * (known < len(lexicon))[:, None], len(lexicon) + 1),
                seen - pairs,
            ]
            for w, s, g in zip(weights, squares, steps, strict=True):
                g = g / len(y) - 1e-4 * w
                s += g * g
                w += rate * g / np.sqrt(s)
            model.lexicon_weights[-1] = 0
    return model


def _sums(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(index, v, size) for v in values.T], axis=1)


def _draw(rows: DataFrame, size: int, *key: str) -> DataFrame:
    """About ``size`` rows of each ``lang``, chosen by a hash of ``key``; all rows of a language with fewer."""
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n_lang"))
    return rows.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64(*key), "n_lang") < size).drop("n_lang")


def learn_languages(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS, spans: int = SAMPLE_SPANS) -> ChainModel | None:
    """Train on a sample of ``docs`` (``doc_id``, ``text``, ``lang``) of bounded size for each language.

    About ``sample`` documents of each language are chosen, and about ``spans`` spans from anywhere
    in them, so that rare languages are learnt too. A span has up to 32 words, or up to 200
    characters where fewer than 8 words are set apart by spaces. None if they hold too little text
    to learn from.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    pattern = r"(?:\S{1,64}\s+){8,%d}|\S[\s\S]{0,%d}" % (SPAN_WORDS, SPAN_CHARACTERS - 1)
    found = F.posexplode(F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("place", "span")
    parts = _draw(labelled, sample, "doc_id", "text").select("doc_id", "lang", found)
    rows = sorted(_draw(parts, spans, "doc_id", "place", "span").select("span", "lang").collect())
    return fit_chain([r.span for r in rows], [r.lang for r in rows])


def _windows(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Windows of bounded size that end between words (a longer word makes a longer window)."""
    at = 0
    while at < len(data):
        end = at + WINDOW_BYTES
        while end < len(data) and _LETTER[data[end]]:
            end += 1
        yield at, data[at:end]
        at = end


def language_shares(model: ChainModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """For each text the expected number of words in each language, and its number of words.

    Long texts are read as chains of 64 words. Each chain also sees a few words on either side,
    which count in their own chains only.
    """
    held = [(t or "").encode() + b"\n" for t in texts]
    ends = np.cumsum([len(h) for h in held])
    k = len(model.languages)
    totals, n_words = np.zeros((len(texts), k)), np.zeros(len(texts), np.int64)
    for offset, window in _windows(np.frombuffer(b"".join(held), np.uint8)):
        words = read_words(window)
        n = len(words.starts)
        if not n:
            continue
        doc = np.searchsorted(ends, words.starts + offset, "right")
        at = np.arange(n)
        opens = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
        text = np.searchsorted(opens, at, "right") - 1
        heads = np.flatnonzero((at - opens[text]) % CHAIN_WORDS == 0)
        chain = np.searchsorted(heads, at, "right") - 1
        low = np.maximum(heads - CHAIN_OVERLAP, opens[text[heads]])
        high = np.minimum(heads + CHAIN_WORDS + CHAIN_OVERLAP, np.append(opens[1:], n)[text[heads]])
        lengths = high - low
        seen = np.minimum(low[:, None] + np.arange(lengths.max()), n - 1)
        emissions = model.emissions(words)[seen]
        marginals = forward_backward(emissions, lengths, model.transitions)[0][chain, at - low[chain]]
        totals += _sums(doc, marginals, len(texts))
        n_words += np.bincount(doc, minlength=len(texts))
    return totals, n_words


def identify_language(docs: DataFrame, model: ChainModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, the expected share of words in that language.

    A text that is null or has no letter is ``und`` with score 0, as is every text when there
    is no model. Input columns of these names are replaced.
    """
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())]

    def make():
        def identify(texts: pa.Array) -> list[pa.Array]:
            values = texts.to_pylist()
            if model is None:
                return [pa.array([UNDETERMINED] * len(values), pa.string()), pa.array([0.0] * len(values))]
            totals, n_words = language_shares(model, values)
            best = totals.argmax(axis=1)
            score = np.minimum(1, totals[np.arange(len(values)), best] / np.maximum(1, n_words))
            lettered = [n > 0 and any(map(str.isalpha, t)) for n, t in zip(n_words, values, strict=True)]
            names = [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)]
            return [pa.array(names, pa.string()), pa.array(np.where(lettered, score, 0.0))]

        return identify

    return append_columns(docs, text, fields, make)
