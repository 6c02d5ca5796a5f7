"""Training rows for the text classifiers, and the small models they share.

Models are fitted on the driver from at most a stated number of labelled rows, so
their cost and memory don't depend on the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from all learning: a quarter of the ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``most`` labelled documents that aren't held out.

    The sample is the same on every run.  An id with several labels counts with the larger.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max(label).alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    # At most ``most`` ids: small enough for every task.
    found = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    return found.dropDuplicates(["doc_id"]).select("doc_id", "text", "label")


def tidy(path: tuple[tuple[int, bool, float], ...]) -> tuple[tuple[int, bool, float], ...]:
    """The same conjunction with the tightest cut per feature and direction."""
    cuts: dict[tuple[int, bool], float] = {}
    for f, above, cut in path:
        known = cuts.get((f, above), cut)
        cuts[f, above] = max(known, cut) if above else min(known, cut)
    return tuple((f, above, cut) for (f, above), cut in sorted(cuts.items()))


@dataclass
class Tree:
    """A regression tree as arrays; leaves have feature -1."""

    feature: list[int]
    threshold: list[float]
    left: list[int]
    right: list[int]
    value: list[float]

    def paths(self) -> list[tuple[tuple[int, bool, float], ...]]:
        """The conditions (feature, above, threshold) that lead to each node but the root."""
        out, todo = [], [(0, ())]
        while todo:
            node, path = todo.pop()
            if path:
                out.append(path)
            if self.feature[node] >= 0:
                cut = self.feature[node], self.threshold[node]
                todo += [(self.left[node], (*path, (cut[0], False, cut[1]))), (self.right[node], (*path, (cut[0], True, cut[1])))]
        return out

    def predict(self, x: np.ndarray) -> np.ndarray:
        at, feature = np.zeros(len(x), int), np.array(self.feature)
        threshold, left, right = np.array(self.threshold), np.array(self.left), np.array(self.right)
        while (inner := feature[at] >= 0).any():
            rows = np.flatnonzero(inner)
            above = x[rows, feature[at[rows]]] > threshold[at[rows]]
            at[rows] = np.where(above, right[at[rows]], left[at[rows]])
        return np.array(self.value)[at]


def grow_tree(x: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, depth: int, least: int, cuts: int = 48) -> Tree:
    """A tree whose leaves hold Newton steps; splits are sought between quantiles."""
    tree = Tree([], [], [], [], [])

    def grow(rows: np.ndarray, depth: int) -> int:
        node, g, h = len(tree.value), gradient[rows].sum(), curvature[rows].sum()
        for part, value in ((tree.feature, -1), (tree.threshold, 0.0), (tree.left, -1), (tree.right, -1), (tree.value, g / (h + 1.0))):
            part.append(value)
        best = (1e-6, -1, 0.0)
        for f in range(x.shape[1]) if depth and len(rows) >= 2 * least else ():
            column = x[rows, f]
            # A cut lies halfway between two values, so that unseen rows near it are treated evenly.
            values = np.unique(np.quantile(column, np.linspace(0, 1, cuts), method="nearest"))
            for a, b in zip(values[:-1], values[1:], strict=True):
                cut = (a + b) / 2
                above = column > cut
                if least <= (n := above.sum()) <= len(rows) - least:
                    ga, ha = gradient[rows[above]].sum(), curvature[rows[above]].sum()
                    gain = ga * ga / (ha + 1) + (g - ga) ** 2 / (h - ha + 1) - g * g / (h + 1)
                    best = max(best, (gain, f, cut))
        if best[1] >= 0:
            above = x[rows, best[1]] > best[2]
            tree.feature[node], tree.threshold[node] = best[1], float(best[2])
            tree.left[node] = grow(rows[~above], depth - 1)
            tree.right[node] = grow(rows[above], depth - 1)
        return node

    grow(np.arange(len(x)), depth)
    return tree


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def boost(x: np.ndarray, y: np.ndarray, trees: int, depth: int, rate: float = 0.2, share: float = 0.7, seed: int = 1) -> tuple[float, list[Tree]]:
    """Gradient-boosted trees for a 0/1 label: the first log-odds and the trees, steps included."""
    rng, mean = np.random.default_rng(seed), (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(mean / (1 - mean)))
    z, out = np.full(len(y), start), []
    for _ in range(trees if 0 < y.sum() < len(y) else 0):
        rows = rng.random(len(y)) < share
        p = sigmoid(z)
        tree = grow_tree(x[rows], (y - p)[rows], (p * (1 - p))[rows], depth, least=max(3, len(y) // 400))
        tree.value = [v * rate for v in tree.value]
        z += tree.predict(x)
        out.append(tree)
    return start, out


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Intercept and weights that minimise mean log-loss plus ``penalty`` times their absolute sum."""
    n, mean = len(y), (y.sum() + 0.5) / (len(y) + 1)
    b, w = float(np.log(mean / (1 - mean))), np.zeros(x.shape[1])
    step = 4 / max(1e-9, np.linalg.norm(np.c_[x, np.ones(n)], 2) ** 2 / n)
    ahead, last = (b, w), 1.0
    for _ in range(steps):
        error = sigmoid(ahead[0] + x @ ahead[1]) - y
        new = ahead[1] - step * (x.T @ error) / n
        new, first = np.sign(new) * np.maximum(np.abs(new) - step * penalty, 0), ahead[0] - step * error.mean()
        now = (1 + np.sqrt(1 + 4 * last * last)) / 2
        ahead = first + (last - 1) / now * (first - b), new + (last - 1) / now * (new - w)
        b, w, last = first, new, now
    return b, w


def isotonic(score: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing map from score to share of ones, by pooling neighbours."""
    order = np.argsort(score, kind="stable")
    pools: list[list[float]] = []
    for s, v in zip(score[order], y[order], strict=True):
        pools.append([float(v), 1.0, float(s), float(s)])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            v2, n2, _, high = pools.pop()
            pools[-1] = [pools[-1][0] + v2, pools[-1][1] + n2, pools[-1][2], high]
    points = [(at, v / n) for v, n, low, high in pools for at in (low, high)]
    return np.array([p[0] for p in points]), np.array([p[1] for p in points])
