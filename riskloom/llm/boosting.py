"""Small gradient-boosted trees with monotonic constraints, kept as flat numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64
LEAST_ROWS = 20
PENALTY = 1.0


@dataclass
class Trees:
    """All nodes of all trees: a row with x[feature] <= cut goes left. Leaves lead to themselves."""

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of ``x``; all trees step down together."""
        at = np.tile(self.roots, (len(x), 1))
        row = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = np.where(x[row, self.feature[at]] <= self.cut[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-self.start - self.value[at].sum(axis=1)))


def fit(x: np.ndarray, y: np.ndarray, monotone: list[int], trees: int = 60, depth: int = 3, rate: float = 0.15) -> Trees:
    """Fit trees to labels 0 and 1 by second-order boosting over quantile bins.

    ``monotone`` has +1 for a feature that may only raise the score, -1 for one
    that may only lower it, 0 for a free one. A split of a constrained feature must
    order its two values, and their middle bounds everything below it.
    """
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T] if len(x) else [np.zeros(0)] * len(monotone)
    binned = np.stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)], axis=1)
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    margin, nodes, roots = np.full(len(y), start), [], []

    def grow(rows: np.ndarray, grad: np.ndarray, hess: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = grad[rows].sum(), hess[rows].sum()
        me, best = len(nodes), (1e-6, None)
        nodes.append([0, np.inf, me, me, float(np.clip(-g / (h + PENALTY), low, high)) * rate])
        for f, sign in enumerate(monotone if level < depth else []):
            b = binned[rows, f]
            gl, hl, nl = (np.bincount(b, w, BINS)[:len(cuts[f])].cumsum() for w in (grad[rows], hess[rows], None))
            vl, vr = np.clip(-gl / (hl + PENALTY), low, high), np.clip((gl - g) / (h - hl + PENALTY), low, high)
            gain = gl**2 / (hl + PENALTY) + (g - gl)**2 / (h - hl + PENALTY) - g**2 / (h + PENALTY)
            gain[(nl < LEAST_ROWS) | (len(rows) - nl < LEAST_ROWS) | (sign * (vr - vl) < 0)] = 0
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], (f, k, sign, (vl[k] + vr[k]) / 2))
        if best[1]:
            f, k, sign, middle = best[1]
            goes = binned[rows, f] <= k
            left = grow(rows[goes], grad, hess, level + 1, middle if sign < 0 else low, middle if sign > 0 else high)
            right = grow(rows[~goes], grad, hess, level + 1, middle if sign > 0 else low, middle if sign < 0 else high)
            nodes[me][:4] = [f, cuts[f][k], left, right]
        else:
            margin[rows] += nodes[me][4]
        return me

    for _ in range(trees if len(y) else 0):
        p = 1 / (1 + np.exp(-margin))
        roots.append(grow(np.arange(len(y)), p - y, p * (1 - p), 0, -np.inf, np.inf))
    feature, cut, left, right, value = zip(*nodes) if nodes else [()] * 5
    return Trees(np.array(roots, int), np.array(feature, int), np.array(cut, float), np.array(left, int), np.array(right, int),
                 np.array(value, float), depth, start)
