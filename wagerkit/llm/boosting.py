"""Small gradient-boosted trees over yes/no features, as plain column expressions.

With a few dozen yes/no features, all training rows fall into at most a few thousand distinct
combinations. Spark counts those over the whole data, the trees are fitted to the counts, and
the result is a sum of ``CASE`` expressions that runs inside any query.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from math import exp, log
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Counted(NamedTuple):
    """How many positive and negative training rows have one combination of features."""

    features: tuple[bool, ...]
    positive: int
    negative: int


class Tree(NamedTuple):
    """A tree of depth two: a first question, and per answer (no, yes) a second one with its
    two leaf values."""

    first: int
    second: tuple[int, int]
    leaves: tuple[tuple[float, float], tuple[float, float]]

    def value(self, features: Sequence[bool]) -> float:
        side = int(features[self.first])
        return self.leaves[side][int(features[self.second[side]])]


class Model(NamedTuple):
    """Boosted trees and the score from which a candidate is accepted."""

    trees: list[Tree]
    start: float
    threshold: float

    def score(self, features: Sequence[bool]) -> float:
        return self.start + sum(tree.value(features) for tree in self.trees)

    def column(self, feature: Callable[[int], Column]) -> Column:
        """The score as a column, where ``feature(i)`` is the i-th boolean feature."""

        def leaf(tree: Tree, side: int) -> Column:
            no, yes = tree.leaves[side]
            return F.when(feature(tree.second[side]), yes).otherwise(no)

        parts = (F.when(feature(t.first), leaf(t, 1)).otherwise(leaf(t, 0)) for t in self.trees)
        return reduce(add, parts, F.lit(self.start))


Gradients = list[tuple[tuple[bool, ...], float, float]]


def _leaf(rows: Gradients) -> tuple[float, float]:
    """Newton step and its gain for rows of (features, gradient, curvature)."""
    gradient, curvature = sum(r[1] for r in rows), sum(r[2] for r in rows) + 1.0
    return -gradient / curvature, gradient * gradient / curvature


def _best_split(rows: Gradients, width: int) -> tuple[float, int, tuple[float, float]]:
    found = []
    for i in range(width):
        (no, gain_no), (yes, gain_yes) = _leaf([r for r in rows if not r[0][i]]), _leaf([r for r in rows if r[0][i]])
        found.append((gain_no + gain_yes, -i, (no, yes)))
    gain, i, leaves = max(found)
    return gain, -i, leaves


def fit(rows: Sequence[Counted], rounds: int = 20, rate: float = 0.5, passing: float = 0.001) -> Model | None:
    """Boost ``rounds`` trees on counted rows; None unless both classes occur.

    The threshold is calibrated so that at most a share ``passing`` of the negative rows
    reaches it, and it is never below even odds.
    """
    positive, negative = sum(r.positive for r in rows), sum(r.negative for r in rows)
    if not positive or not negative:
        return None
    width, start, trees = len(rows[0].features), log(positive / negative), []
    scores = [start] * len(rows)
    for _ in range(rounds):
        gradients = []
        for row, score in zip(rows, scores):
            p, n = 1 / (1 + exp(-score)), row.positive + row.negative
            gradients.append((row.features, n * p - row.positive, n * p * (1 - p)))
        first = max(
            range(width),
            key=lambda i: sum(_best_split([g for g in gradients if g[0][i] == side], width)[0] for side in (False, True)),
        )
        sides = [_best_split([g for g in gradients if g[0][first] == side], width) for side in (False, True)]
        tree = Tree(first, (sides[0][1], sides[1][1]), tuple(tuple(rate * v for v in side[2]) for side in sides))
        trees.append(tree)
        scores = [score + tree.value(row.features) for row, score in zip(rows, scores)]
    allowed, threshold = passing * negative, 0.0
    for score, row in sorted(zip(scores, rows), key=lambda x: -x[0]):
        allowed -= row.negative
        if allowed < 0:
            threshold = max(threshold, score + 1e-9)
            break
    return Model(trees, start, threshold)
