"""Clusters over the approximation file against a plain scan."""

from hashlib import sha256
from math import inf, nan

import numpy as np
import pytest

from wagerkit.llm import centroids

SCHEMA = "vec_id long, embedding array<float>"
COLUMNS = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def plain(rows, dimensions, clusters, steps):
    """Assign all vectors to all centroids, in whole numbers."""
    good = [r for r in rows if r[1] is not None and len(r[1]) == dimensions and all(x is not None and abs(x) < inf for x in r[1])]
    vectors = np.floor(64 * np.array([r[1] for r in good], np.float32).astype(float)).astype(np.int64)
    order = sorted(range(len(good)), key=lambda i: sha256(f"1:{good[i][0]}".encode()).hexdigest())
    means = vectors[order[:clusters]].copy()
    for step in range(steps + 1):
        distances = np.stack([((vectors - c) ** 2).sum(axis=1) for c in means], axis=1)
        nearest = distances.argmin(axis=1)
        for c in range(len(means)) if step < steps else []:
            if (nearest == c).any():
                means[c] = vectors[nearest == c].sum(axis=0) // (nearest == c).sum()
    least = distances.min(axis=1)
    names = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in means]
    return sorted(
        (r[0], int(c), int(d), int(least[nearest == c].sum()), int(least.sum()), names[c]) for r, c, d in zip(good, nearest, least)
    )


def result(spark, rows, *args):
    got = centroids.clustered(spark.createDataFrame(rows, SCHEMA), *args)
    assert got.columns == COLUMNS
    return sorted(map(tuple, got.collect()))


@pytest.mark.parametrize("spread", [0.01, 0.2, 30.0])
def test_equals_a_plain_scan(spark, spread):
    chooser = np.random.default_rng(3)
    centres = chooser.normal(0, spread, (5, 8))
    rows = [(i, (centres[i % 5] + chooser.normal(0, spread / 3, 8)).astype(np.float32).tolist()) for i in range(400)]
    assert result(spark, rows, 8, 6, 3) == plain(rows, 8, 6, 3)


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [0.5, 1.0]), (2, None), (3, [0.5]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, []), (8, [-0.3, 0.0])]
    assert result(spark, rows, 2, 16, 3) == plain(rows, 2, 16, 3)
    assert {r[0] for r in result(spark, rows, 2, 16, 3)} == {1, 8}
    assert result(spark, [(1, None)], 2, 16, 3) == []
    assert result(spark, [], 2, 16, 3) == []


def test_equal_vectors_and_ties_go_to_the_smaller_cluster(spark):
    rows = [(i, [1.0, 2.0]) for i in range(40)]
    assert {r[1:3] for r in result(spark, rows, 2, 4, 3)} == {(0, 0)}


def test_cells_bound_the_true_distances():
    vectors = np.random.default_rng(5).integers(-40, 40, (300, 6))
    spread = np.array([np.full(6, 300), vectors.sum(0), (vectors**2).sum(0), vectors.min(0), vectors.max(0)], float).T
    cells = centroids._cells(spread, 3)
    codes = cells.of(vectors)
    least, greatest = cells.bounds(vectors[:9])
    for number, centroid in enumerate(vectors[:9]):
        true = ((vectors - centroid) ** 2 - vectors**2).sum(axis=1)
        low, high = (sum(t[d][codes[:, d], number] for d in range(6)) for t in (least, greatest))
        assert (low <= true).all() and (true <= high).all()
