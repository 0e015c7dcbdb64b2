"""Nearest neighbours against brute force."""

import numpy as np
import pytest

from wagerkit.llm import nearest
from wagerkit.llm.nearest import Index, nearest_neighbours, scan, tightening_scan

SCHEMA = "vec_id long, embedding array<float>"
EVERY_FIFTH = "vec_id % 5 = 0"


def brute_force(vectors, query, count):
    scores = [(-float(np.dot(np.float64(vectors[query]), np.float64(v))), i) for i, v in vectors.items() if i != query]
    return [i for _, i in sorted(scores)[:count]]


def answers(frame):
    found = {}
    for r in sorted(frame.collect(), key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append(r)
    return found


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_recall_with_equal_and_unequal_lengths(spark, spread):
    generator = np.random.default_rng(2)
    points = generator.normal(size=(1500, 24)) + 3 * generator.normal(size=(12, 24))[generator.integers(0, 12, 1500)]
    points *= np.exp(spread * generator.normal(size=(1500, 1))) / np.linalg.norm(points, axis=1)[:, None]
    vectors = {i: p.astype(np.float32) for i, p in enumerate(points)}
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], SCHEMA)
    got = answers(nearest_neighbours(frame, EVERY_FIFTH, 10))
    assert set(got) == set(range(0, 1500, 5)) and all([r["rank"] for r in rows] == list(range(1, 11)) for rows in got.values())
    recall = np.mean([len({r["vec_id"] for r in rows} & set(brute_force(vectors, q, 10))) / 10 for q, rows in got.items()])
    assert recall >= 0.9
    first = got[0][0]
    assert first["score"] == pytest.approx(float(np.float64(vectors[0]) @ np.float64(vectors[first["vec_id"]])), abs=1e-12)


def test_copies_tie_by_id_and_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0]) for i in range(300)] + [(400, [2.0, 0.0]), (405, [0.5, 0.5]), (405, [0.5, 0.5])]
    rows += [(500, None), (505, [0.0, 0.0]), (510, [nan, 1.0]), (515, [inf, 1.0]), (520, [None, 1.0]), (525, [1.0]), (None, [9.0, 9.0])]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS class", "2 AS list")
    got = answers(nearest_neighbours(frame, EVERY_FIFTH, 4))
    assert set(got) == {*range(0, 300, 5), 400, 405}
    assert [r["vec_id"] for r in got[0]] == [400, 1, 2, 3]
    assert [r["vec_id"] for r in got[10]] == [400, 0, 1, 2]
    assert [r["vec_id"] for r in got[405]] == [400, 0, 1, 2]


def test_few_or_no_rows(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0]), (3, [2.0, 1.0])], SCHEMA)
    assert [tuple(r) for r in nearest_neighbours(frame, EVERY_FIFTH).collect()] == [(0, 1, 3, 4.0)]
    assert nearest_neighbours(frame.limit(1), EVERY_FIFTH).collect() == []
    assert nearest_neighbours(frame.limit(0), EVERY_FIFTH).collect() == []


def test_scan_keeps_the_points_within_the_bound():
    generator = np.random.default_rng(3)
    points = generator.normal(size=(3000, 64))
    queries = points[:40] + 0.3 * generator.normal(size=(40, 64))
    distances = ((queries[:, None] - points) ** 2).sum(axis=2)
    bounds = np.partition(distances, 10, axis=1)[:, 10]
    query, point = scan(queries, points, bounds)
    near = distances <= bounds[:, None]
    assert near[query, point].all()
    assert near[query, point].sum() >= 0.97 * near.sum()


def test_index_probes_fewer_lists_for_clustered_vectors():
    generator = np.random.default_rng(4)
    clusters = generator.normal(size=(40, 32)) * 5
    points = clusters[generator.integers(0, 40, 4000)] + generator.normal(size=(4000, 32)) * 0.3
    index = Index(points, float(np.linalg.norm(points, axis=1).max()), 4000)
    assert index.probed < len(index.centroids) / 3


def test_longer_lists_leave_hardly_more_candidates():
    generator = np.random.default_rng(6)
    queries, points = generator.normal(size=(50, 64)), generator.normal(size=(40_000, 64))
    sample = ((queries[:, None] - points[:500]) ** 2).sum(axis=2)
    bounds = np.partition(sample, 20, axis=1)[:, 20]
    left = {}
    for size in (4000, 40_000):
        query, point = tightening_scan(queries, points[:size], bounds, 21)
        left[size] = len(query) / len(queries)
        distances = (queries * queries).sum(axis=1)[:, None] + (points[:size] ** 2).sum(axis=1) - 2 * queries @ points[:size].T
        nearest_points = np.argsort(distances, axis=1)[:, :21]
        kept = set(zip(query.tolist(), point.tolist()))
        assert np.mean([(q, p) in kept for q, row in enumerate(nearest_points.tolist()) for p in row]) >= 0.97
    assert left[40_000] < 2 * left[4000]


@pytest.mark.parametrize("width", [64, 768])
def test_recall_when_the_index_is_fitted_on_a_small_part(spark, monkeypatch, width):
    monkeypatch.setattr(nearest, "TRAINING_ROWS", 600)
    generator = np.random.default_rng(7)
    centres = 2 * generator.normal(size=(30, width))
    points = (generator.normal(size=(6000, width)) + centres[generator.integers(0, 30, 6000)]).astype(np.float32)
    frame = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA).repartition(4)
    got = answers(nearest_neighbours(frame, "vec_id % 20 = 0"))
    exact = np.float64(points[::20]) @ np.float64(points).T
    exact[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    best = np.argsort(-exact, axis=1)[:, :20]
    assert len(got) == 300
    assert np.mean([len({r["vec_id"] for r in got[20 * q]} & set(best[q].tolist())) / 20 for q in range(300)]) >= 0.9
