"""Gradient-boosted trees with monotonic constraints, kept as flat numpy node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees [tree, node]; node k has children 2k+1 and 2k+2."""

    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float


def predict(trees: Trees, rows: np.ndarray) -> np.ndarray:
    """Probability of the positive class for each row; all trees advance together."""
    rows = np.nan_to_num(np.asarray(rows, float))
    if not len(trees.feature):
        return np.full(len(rows), 1 / (1 + np.exp(-trees.start)))
    total = np.full(len(rows), trees.start)
    for at in range(0, len(rows), 4096):
        block = rows[at : at + 4096]
        node = np.zeros((len(trees.feature), len(block)), np.int64)
        which = np.arange(len(trees.feature))[:, None]
        for _ in range(trees.depth):
            right = block[np.arange(len(block)), trees.feature[which, node]] > trees.threshold[which, node]
            node = 2 * node + 1 + right
        total[at : at + 4096] += trees.value[which, node].sum(axis=0)
    return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def fit(
    rows: np.ndarray,
    labels: np.ndarray,
    monotonic: dict[int, int] | None = None,
    count: int = 60,
    depth: int = 3,
    rate: float = 0.15,
    bins: int = 48,
    penalty: float = 5.0,
) -> Trees:
    """Boost ``count`` trees on the logistic loss.

    ``monotonic`` maps a feature to +1 or -1 where the prediction may only rise
    or only fall with it: a split that would break this is not taken, and the
    values below it stay on their side of the middle between its two sides.
    """
    rows, labels = np.nan_to_num(np.asarray(rows, float)), np.asarray(labels, float)
    nodes = 2 ** (depth + 1) - 1
    if not len(rows) or labels.min() == labels.max():
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        empty = np.zeros((0, nodes))
        return Trees(depth, empty.astype(int), empty, empty, float(np.log(share / (1 - share))))
    monotonic = monotonic or {}
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(rows.shape[1])]
    binned = np.stack([np.searchsorted(e, rows[:, f]) for f, e in enumerate(edges)])
    share = labels.mean()
    start = float(np.log(share / (1 - share)))
    score = np.full(len(rows), start)
    feature, threshold, value = np.zeros((count, nodes), int), np.full((count, nodes), np.inf), np.zeros((count, nodes))
    for tree in range(count):
        guess = 1 / (1 + np.exp(-score))
        slope, weight = labels - guess, guess * (1 - guess)
        members, limits = {0: np.arange(len(rows))}, {0: (-np.inf, np.inf)}
        for node in range(nodes):
            if node not in members:
                continue
            own, (low, high) = members[node], limits[node]
            g, h = slope[own].sum(), weight[own].sum()
            value[tree, node] = np.clip(g / (h + penalty), low, high)
            left = 2 * node + 1
            if left >= nodes:
                continue
            best = (1e-6, None)
            for f, e in enumerate(edges):
                if not len(e):
                    continue
                gl = np.bincount(binned[f, own], slope[own], len(e) + 1).cumsum()[:-1]
                hl = np.bincount(binned[f, own], weight[own], len(e) + 1).cumsum()[:-1]
                vl = np.clip(gl / (hl + penalty), low, high)
                vr = np.clip((g - gl) / (h - hl + penalty), low, high)
                gain = gl * vl - (hl + penalty) * vl**2 / 2 + (g - gl) * vr - (h - hl + penalty) * vr**2 / 2
                gain -= g * value[tree, node] - (h + penalty) * value[tree, node] ** 2 / 2
                gain[(vr - vl) * monotonic.get(f, 0) < 0] = 0
                gain[(hl < 1) | (h - hl < 1)] = 0
                k = int(gain.argmax())
                if gain[k] > best[0]:
                    best = (gain[k], (f, k, float(vl[k]), float(vr[k])))
            if best[1] is None:
                # Everything goes left, where the same value stands.
                members[left], limits[left] = own, (low, high)
                continue
            f, k, vl, vr = best[1]
            feature[tree, node], threshold[tree, node] = f, edges[f][k]
            to_right = binned[f, own] > k
            members[left], members[left + 1] = own[~to_right], own[to_right]
            limits[left] = limits[left + 1] = (low, high)
            if sign := monotonic.get(f, 0):
                middle = (vl + vr) / 2
                limits[left], limits[left + 1] = ((low, middle), (middle, high))[:: 1 if sign > 0 else -1]
        value[tree] *= rate
        trained = Trees(depth, feature[tree : tree + 1], threshold[tree : tree + 1], value[tree : tree + 1], 0.0)
        p = predict(trained, rows)
        score += np.log(p / (1 - p))
    return Trees(depth, feature, threshold, value, start)
