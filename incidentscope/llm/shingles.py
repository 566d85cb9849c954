"""Word-shingle sets of whole texts as sorted 64-bit hashes.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A text's
set holds its distinct ``width``-word shingles; a text of fewer words has its whole
word sequence as its only shingle, and a text without words has the empty set.

Work is done on the UTF-8 buffer of an Arrow column in windows of bounded size, so
memory does not depend on how long the texts of a batch are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WINDOW_BYTES = 1 << 20

_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(_SPACES)] = False

_rng = np.random.default_rng(20240229)
_BYTE_CODE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODE[ord("A") : ord("Z") + 1] = _BYTE_CODE[ord("a") : ord("z") + 1]

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(_BASE, WINDOW_BYTES + 1)
_INVERSES = _powers(_INVERSE, WINDOW_BYTES + 1)


def _window_words(window: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    n = len(window)
    powers, inverses = (
        (_POWERS, _INVERSES) if n <= WINDOW_BYTES else (_powers(_BASE, n), _powers(_INVERSE, n))
    )
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODE[window] * powers[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch of texts, and where each text's words begin.

    ``offsets`` (one more than there are texts) delimits the texts in the UTF-8 ``data``.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_WORD[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] |= inside[edges + 1]
    stops[edges - 1] |= inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + WINDOW_BYTES, "right")))
        hashes[i:j] = _window_words(data[low : ends[j - 1]], starts[i:j] - low, ends[i:j] - low)
        i = j
    return hashes, np.searchsorted(starts, offsets)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes of one text's word hashes."""
    if not len(words):
        return words
    size = min(width, len(words))
    n = len(words) - size + 1
    out = words[:n].copy()
    for k in range(1, size):
        out = out * _STEP + words[k : k + n]
    out = np.sort(mix(out))
    return out[np.concatenate(([True], out[1:] != out[:-1]))]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The shingle set of each text of a string column; a null text has the empty set."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts):
        return
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + 4 * WINDOW_BYTES, "right")) - 1)
        part = offsets[first : last + 1]
        words, bounds = word_hashes(data[part[0] : part[-1]], part - part[0])
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield shingle_set(words[a:b], width)
        first = last
