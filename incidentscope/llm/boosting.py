"""Gradient boosted decision trees for two classes, on numeric features with few different values.

The examples may lie in many parts: a tree level needs only sums over all of them, whose size is
set by the number of features.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of equal depth: the feature and limit of each split, and the leaves' values."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the positive class for each row."""
        total = np.full(len(rows), self.start)
        at = np.arange(len(rows))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(leaves) > 1 and len(node) and node[0] < len(features):
                node = 2 * node + 1 + (rows[at, features[node]] > limits[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


@dataclass(frozen=True)
class Part:
    """Some of the examples: the bins of their features, whether they are positive, and how often each occurs."""

    binned: np.ndarray
    truth: np.ndarray
    weight: np.ndarray


def bin_edges(values: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Upper limits of at most ``BINS`` ranges of values with about equal weight; the last range has none."""
    order = np.argsort(values, kind="stable")
    reached = np.cumsum(weight[order])
    at = np.searchsorted(reached, np.linspace(0, 1, BINS) * reached[-1])
    return np.unique(values[order][np.minimum(at, len(order) - 1)])[: BINS - 1]


def to_part(rows: np.ndarray, truth: np.ndarray, weight: np.ndarray, edges: list[np.ndarray]) -> Part:
    return Part(np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, rows.T, strict=True)], axis=1), truth, weight)


def _node(binned: np.ndarray, features: list[int], bins: list[int]) -> np.ndarray:
    """The node below the given complete levels of splits that each example reaches."""
    node, at = np.zeros(len(binned), np.int64), np.arange(len(binned))
    f, b = np.array(features, np.int64), np.array(bins, np.int64)
    for _ in range((len(f) + 1).bit_length() - 1):
        node = 2 * node + 1 + (binned[at, f[node]] > b[node])
    return node - len(f)


def _sums(part: Part, start: float, grown: list[tuple], features: list[int], bins: list[int]) -> np.ndarray:
    """Slope and curve of the loss after the trees ``grown``, summed by feature, node and bin."""
    total = np.full(len(part.truth), start)
    for *splits, leaves in grown:
        total += leaves[_node(part.binned, *splits)]
    p = 1 / (1 + np.exp(-total))
    node, nodes = _node(part.binned, features, bins), len(features) + 1
    slope, curve = (part.truth - p) * part.weight, p * (1 - p) * part.weight
    sums = [[np.bincount(node * BINS + c, w, nodes * BINS) for c in part.binned.T] for w in (slope, curve)]
    return np.array(sums).reshape(2, -1, nodes, BINS)


def grow_trees(
    total: Callable[[Callable[[Part], np.ndarray]], np.ndarray],
    edges: list[np.ndarray],
    trees: int = 40,
    depth: int = 4,
    rate: float = 0.3,
    damping: float = 1.0,
) -> Trees:
    """Each tree follows the gradient that the ones before have left, by Newton steps.

    ``total`` applies a function to every part of the examples and adds up the results.
    """
    positive, number = total(lambda part: np.array([part.truth @ part.weight, part.weight.sum()]))
    share = np.clip(positive / number, 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    grown: list[tuple] = []
    for _ in range(trees):
        features, bins = [], []
        for _ in range(depth):
            left = total(lambda part, f=features, b=bins: _sums(part, start, grown, f, b)).cumsum(axis=3)
            right = left[..., -1:] - left
            gains = sum(s * s / (c + damping) for s, c in (left, right)).transpose(1, 0, 2)
            feature, bin_ = np.divmod(gains.reshape(len(gains), -1).argmax(axis=1), BINS)
            features, bins = features + feature.tolist(), bins + bin_.tolist()
        node = np.arange(len(feature))
        slope, curve = np.stack([x[:, feature, node, bin_] for x in (left, right)], axis=2).reshape(2, -1)
        grown.append((features, bins, rate * slope / (curve + damping)))
    limits = [[edges[f][b] if b < len(edges[f]) else np.inf for f, b in zip(*tree[:2], strict=True)] for tree in grown]
    return Trees(np.array([t[0] for t in grown]), np.array(limits), np.array([t[2] for t in grown]), start)


def fit_trees(rows: np.ndarray, truth: np.ndarray) -> Trees:
    """Trees for examples that are held in one array."""
    weight = np.ones(len(rows))
    edges = [bin_edges(c, weight) for c in rows.T]
    part = to_part(rows, truth, weight, edges)
    return grow_trees(lambda f: f(part), edges)
