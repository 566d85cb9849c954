"""A small causal self-attention language model over subword ids, trained and applied in numpy.

Texts are cut into blocks of ``BLOCK`` tokens. A token attends to the tokens up to it in its own
block and to the whole block before, so context windows overlap and every token is scored once.
All blocks of a batch are worked out together, with a mask for what a token may not see.

The next token's probability is that of its class, which the network predicts, times its share
of the class in the counts of the whole training corpus. Frequent tokens are classes of their own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

BLOCK = 32
SIZE = 16
SINGLE = 96
GROUPS = 160
CLASSES = SINGLE + GROUPS
HIDDEN = np.float32(-1e9)
SAFE = 60
SHARED = {
    "query": (SIZE, SIZE),
    "key": (SIZE, SIZE),
    "value": (SIZE, SIZE),
    "distance": (2 * BLOCK,),
    "output": (SIZE, CLASSES),
    "bias": (CLASSES,),
}
SHARED_ROWS = sum(math.prod(shape) for shape in SHARED.values()) // SIZE


@dataclass(frozen=True)
class AttentionModel:
    """``token_class`` and ``token_score`` (log share of the class) by token, and the network's weights."""

    token_class: np.ndarray
    token_score: np.ndarray
    weights: dict[str, np.ndarray]


def frequent_classes(counts: np.ndarray) -> np.ndarray:
    """A class of its own for each of the ``SINGLE`` most frequent tokens, and one for all others."""
    order = np.argsort(-counts, kind="stable")
    classes = np.full(len(counts), SINGLE, np.int64)
    classes[order[:SINGLE]] = np.arange(min(SINGLE, len(order)))
    return classes


def group_tokens(counts: np.ndarray, profile: np.ndarray) -> np.ndarray:
    """The class of every token: itself if frequent, else that of tokens that follow similar ones.

    ``profile`` holds how often each token follows each of the :func:`frequent_classes`.
    """
    order = np.argsort(-counts, kind="stable")
    classes = frequent_classes(counts)
    rest = order[SINGLE:]
    x = np.sqrt(profile[rest] + 0.01).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    centres = x[:GROUPS].copy()
    for _ in range(8):
        nearest = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest[: 20 * SINGLE], x[: 20 * SINGLE])
        filled = np.linalg.norm(sums, axis=1) > 0
        centres[filled] = sums[filled] / np.linalg.norm(sums[filled], axis=1, keepdims=True)
    classes[rest] = SINGLE + (x @ centres.T).argmax(axis=1)
    return classes


def to_blocks(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of inputs and targets of texts in ``ids``, whether each block begins a text, and its text.

    ``starts`` has one more entry than there are texts. Each text is read from an end token on
    and closed by one; targets past its end are -1.
    """
    sizes = np.diff(starts) + 1
    blocks = -(-sizes // BLOCK)
    first = np.cumsum(blocks) - blocks
    text = np.repeat(np.arange(len(sizes)), blocks)
    inputs = np.full(blocks.sum() * BLOCK, end_id, np.int32)
    targets = np.full(len(inputs), -1, np.int32)
    place = np.arange(len(ids)) + np.repeat(first * BLOCK - starts[:-1], sizes - 1)
    targets[place] = ids
    inputs[place + 1] = ids
    targets[first * BLOCK + sizes - 1] = end_id
    begins = np.zeros(len(text), bool)
    begins[first] = True
    return inputs.reshape(-1, BLOCK), targets.reshape(-1, BLOCK), begins, text


def _distances() -> np.ndarray:
    """How far back each key is from each query: negative if it lies ahead."""
    return np.arange(BLOCK, 2 * BLOCK)[:, None] - np.arange(2 * BLOCK)[None]


def _with_previous(x: np.ndarray) -> np.ndarray:
    return np.concatenate([np.concatenate([x[:1], x[:-1]]), x], axis=1)


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=-1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=-1, keepdims=True)
    return x


def _attend(w: dict[str, np.ndarray], inputs: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    x = w["embedding"][inputs]
    q = x @ w["query"]
    k, v = _with_previous(x @ w["key"]), _with_previous(x @ w["value"])
    away = _distances()
    scores = q @ k.transpose(0, 2, 1)
    scores += np.where(away >= 0, w["distance"][np.maximum(away, 0)], HIDDEN)
    scores[begins, :, :BLOCK] = HIDDEN
    attention = _softmax(scores)
    return x, q, k, v, attention, x + attention @ v


def weight_views(table: np.ndarray) -> dict[str, np.ndarray]:
    """The network's weights by name, as views of a table with ``SIZE`` columns.

    The rows of the embedding come last, so that a token's row is its id plus ``SHARED_ROWS``.
    """
    views, first = {}, 0
    for name, shape in SHARED.items():
        last = first + math.prod(shape) // SIZE
        views[name] = table[first:last].reshape(shape)
        first = last
    return views | {"embedding": table[first:]}


def new_model(counts: np.ndarray, profile: np.ndarray) -> tuple[AttentionModel, np.ndarray]:
    """An untrained model and the table that holds its weights.

    ``counts`` and ``profile`` say how often each token occurs in the whole corpus and after which others.
    """
    rng = np.random.default_rng(5)
    classes = group_tokens(counts, profile)
    smoothed = counts + 0.1
    score = np.log(smoothed / np.bincount(classes, smoothed, CLASSES)[classes]).astype(np.float32)
    shares = np.bincount(classes, smoothed, CLASSES) + 1
    table = np.zeros((SHARED_ROWS + len(counts), SIZE), np.float32)
    w = weight_views(table)
    w["embedding"][:] = rng.normal(0, 0.1, (len(counts), SIZE))
    for name in ("query", "key", "value"):
        w[name][:] = rng.normal(0, 0.3, (SIZE, SIZE))
    w["distance"][:] = -0.1 * np.arange(2 * BLOCK)
    w["output"][:] = rng.normal(0, 0.1, (SIZE, CLASSES))
    w["bias"][:] = np.log(shares / shares.sum())
    return AttentionModel(classes.astype(np.int32), score, w), table


def _output_gradients(
    w: dict[str, np.ndarray], h: np.ndarray, wanted: np.ndarray, real: np.ndarray, part: int = 256
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of the mean loss by ``h``, the output weights and the bias, worked out in parts that fit a cache."""
    dh, output, bias = np.empty_like(h), np.zeros_like(w["output"]), np.zeros_like(w["bias"])
    share = real / np.float32(real.sum())
    ones = np.ones(max(CLASSES, part), np.float32)
    for first in range(0, len(h), part):
        rows = slice(first, first + part)
        p = h[rows] @ w["output"]
        p += w["bias"]
        if max(p.max(), -p.min()) > SAFE:
            p -= p.max(axis=1, keepdims=True)
        np.exp(p, out=p)
        p *= (share[rows] / (p @ ones[:CLASSES]))[:, None]
        p[np.arange(len(p)), wanted[rows]] -= share[rows]
        dh[rows] = p @ w["output"].T
        output += h[rows].T @ p
        bias += ones[: len(p)] @ p
    return dh, output, bias


def improve(
    table: np.ndarray,
    squares: np.ndarray,
    token_class: np.ndarray,
    blocks: tuple[np.ndarray, np.ndarray, np.ndarray],
    batch: int = 256,
    rate: float = 0.15,
) -> None:
    """Fit the weights in ``table`` to all ``blocks`` (inputs, targets, begins) once, by adaptive gradient steps.

    ``squares`` has the shape of ``table`` and holds the sums of squared gradients.
    """
    w, s = weight_views(table), weight_views(squares)
    inputs, targets, begins = blocks
    seen = _distances() >= 0
    # Batches are runs of blocks, so that each block still follows the one before it.
    for first in np.random.default_rng(5).permutation(np.arange(0, len(inputs), batch)):
        rows = slice(first, first + batch)
        own, y, new = inputs[rows], targets[rows], begins[rows].copy()
        new[0] = True
        x, q, k, v, attention, h = _attend(w, own, new)
        dh, output, bias = _output_gradients(w, h.reshape(-1, SIZE), token_class[y.ravel()], y.ravel() >= 0)
        dh = dh.reshape(h.shape)
        da = dh @ v.transpose(0, 2, 1)
        ds = attention * (da - (da * attention).sum(axis=2, keepdims=True))
        dk, dv = ds.transpose(0, 2, 1) @ q, attention.transpose(0, 2, 1) @ dh
        dk, dv = (np.concatenate([d[:-1, BLOCK:] + d[1:, :BLOCK], d[-1:, BLOCK:]]) for d in (dk, dv))
        dq = ds @ k
        dx = dh + dq @ w["query"].T + dk @ w["key"].T + dv @ w["value"].T
        flat = x.reshape(-1, SIZE)
        steps = {
            "query": flat.T @ dq.reshape(-1, SIZE),
            "key": flat.T @ dk.reshape(-1, SIZE),
            "value": flat.T @ dv.reshape(-1, SIZE),
            "distance": np.bincount(_distances()[seen], ds.sum(axis=0)[seen], 2 * BLOCK),
            "output": output,
            "bias": bias,
        }
        for name, g in steps.items():
            s[name] += g * g
            w[name] -= rate * g / np.sqrt(s[name])
        used, at = np.unique(own, return_inverse=True)
        g = np.stack([np.bincount(at.ravel(), d, len(used)) for d in dx.reshape(-1, SIZE).T], axis=1)
        s["embedding"][used] += g * g
        w["embedding"][used] -= rate * g / np.sqrt(s["embedding"][used])


def score_texts(model: AttentionModel, ids: np.ndarray, starts: np.ndarray, end_id: int, batch: int = 64) -> np.ndarray:
    """The natural logarithm of each text's probability, its end included."""
    inputs, targets, begins, text = to_blocks(ids, starts, end_id)
    total = np.zeros(len(starts) - 1)
    ones = np.ones(CLASSES, np.float32)
    for first in range(0, len(inputs), batch):
        # One more block in front gives the first one its context.
        low = max(0, first - 1)
        rows = slice(low, first + batch)
        logits = _attend(model.weights, inputs[rows], begins[rows])[-1][first - low :] @ model.weights["output"]
        logits += model.weights["bias"]
        y = targets[first : first + batch]
        found = np.take_along_axis(logits, model.token_class[y][..., None], 2)[..., 0]
        # Logits are small enough to do without each row's maximum, unless they are extreme.
        if np.abs(logits).max() > SAFE:
            top = logits.max(axis=2, keepdims=True)
            logits -= top
            found -= top[..., 0]
        np.exp(logits, out=logits)
        found += model.token_score[y] - np.log(logits @ ones)
        total += np.bincount(text[first : first + batch], np.where(y >= 0, found, 0).sum(axis=1), len(total))
    return total
