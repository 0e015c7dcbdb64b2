"""Exact k-means clustering over a vector approximation file.

Every vector is stored twice: in full, and as a cell number of a few bits per dimension. For a
set of centroids, small tables give the least and greatest distance that a vector in a cell can
have from each centroid in that dimension; summed over dimensions they bound its whole
distance. A centroid whose least distance exceeds another's greatest is out, and the full
vector is only looked at when more than one centroid is left. So clusters are those of a plain
scan, ties included.

A centroid's sum changes only by vectors that change cluster. Each step therefore assigns every
vector to the old and to the new centroids and adds up the full vectors of those that moved;
nothing but a few rows per task, one for each changed cluster, leaves the tasks. Components are
whole numbers, so all sums and distances are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerkit.llm.staging import staged
from wagerkit.llm.tasks import map_batches
from wagerkit.llm.words import small_batches
from wagerkit.sources import read_source

DIMENSIONS, CLUSTERS, STEPS, SCALE = 64, 16, 3, 64
#: Bits of a cell number. Cells are equally wide and span this many deviations around the mean;
#: the outer ones reach to the least and greatest value.
CELL_BITS, SPAN = 6, 3.0
#: Components beyond this size could make a distance overflow 64 bits.
LARGEST = 1 << 27
_STORED = "vec_id long, cells binary, vector binary"


class Cells(NamedTuple):
    """Edges of the cells: a row per dimension, one more edge than cells."""

    edges: np.ndarray

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Cell numbers of whole-number vectors, one byte each."""
        inner = self.edges[:, 1:-1]
        return np.stack([np.searchsorted(inner[d], vectors[:, d], "right") for d in range(len(inner))], 1).astype(np.uint8)

    def bounds(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest value of (x - c)**2 - x**2 = c * (c - 2 * x) in each dimension and
        cell for each centroid. The square of x is the same for all centroids, so leaving it out
        narrows the intervals and keeps their order."""
        at = centroids.T[:, None, :]
        ends = [at * (at - 2 * x) for x in (self.edges[:, :-1, None], self.edges[:, 1:, None] - 1)]
        return np.minimum(*ends), np.maximum(*ends)


def whole_vectors(column: pa.Array, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and whole-number vectors, floor(scale * x), of the usable vectors in a list
    column: those of the right length without null, non-finite or too large components."""
    rows = np.flatnonzero(np.asarray(column.value_lengths().fill_null(-1)) == dimensions)
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64())
    values = np.asarray(flat.fill_null(float("nan"))).reshape(-1, dimensions)
    with np.errstate(over="ignore"):
        scaled = np.floor(values * scale)
    good = (np.abs(scaled) <= LARGEST).all(axis=1)  # not true of NaN either
    return rows[good], scaled[good].astype(np.int64)


def _spread(vectors: DataFrame, dimensions: int, scale: int) -> np.ndarray:
    """Per dimension over all vectors: number, sum, sum of squares, least and greatest value."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 4096):
            _, v = whole_vectors(batch.column(0), dimensions, scale)
            if len(v):
                f = v.astype(np.float64)
                columns = [np.arange(dimensions), np.full(dimensions, len(v)), f.sum(0), (f * f).sum(0), f.min(0), f.max(0)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["d", "n", "s", "q", "low", "high"])

    parts = map_batches(vectors, summed, "d long, n long, s double, q double, low double, high double")
    total = parts.groupBy("d").agg(F.sum("n"), F.sum("s"), F.sum("q"), F.min("low"), F.max("high"))
    return np.array([list(row)[1:] for row in total.orderBy("d").collect()])


def _cells(spread: np.ndarray, bits: int) -> Cells:
    n, s, q, low, high = spread.T
    mean = s / n
    width = SPAN * np.sqrt(np.maximum(q / n - mean * mean, 0)) + 0.5
    inner = np.ceil(np.linspace(mean - width, mean + width, (1 << bits) + 1, axis=1)[:, 1:-1])
    inner = np.clip(inner, low[:, None], high[:, None])
    return Cells(np.concatenate([low[:, None], inner, high[:, None] + 1], 1).astype(np.int64))


def approximated(embeddings: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE, bits: int = CELL_BITS):
    """The vector approximation file of ``embeddings`` (vec_id, embedding) and its cells: rows of
    vec_id, cells and full vector. (None, None) when no vector is usable."""
    spread = _spread(embeddings.select("embedding"), dimensions, scale)
    if not len(spread):
        return None, None
    cells = _cells(spread, bits)

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 4096):
            rows, vectors = whole_vectors(batch.column(1), dimensions, scale)
            if len(rows):
                ids = batch.column(0).take(pa.array(rows))
                packed = [pa.array([r.tobytes() for r in m], pa.binary()) for m in (cells.of(vectors), vectors.astype("<i4"))]
                yield pa.RecordBatch.from_arrays([ids, *packed], names=["vec_id", "cells", "vector"])

    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    return staged(map_batches(rows, stored, _STORED), "approximations"), cells


def _bytes(column: pa.Array, kind: str) -> np.ndarray:
    """A binary column of equally long values as a matrix, without copying it."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data.view(kind).reshape(len(column), -1)


def nearest(codes: np.ndarray, vectors: np.ndarray, centroids: np.ndarray, cells: Cells) -> np.ndarray:
    """The nearest centroid of each vector, ties to the smaller number. Rows of ``vectors`` are
    read only where the cells leave more than one."""
    least, greatest = cells.bounds(centroids)
    low, high = np.zeros((2, len(codes), len(centroids)), np.int64)
    for d in range(codes.shape[1]):
        low += least[d][codes[:, d]]
        high += greatest[d][codes[:, d]]
    left = low <= high.min(axis=1)[:, None]
    found = left.argmax(axis=1)
    unsure = np.flatnonzero(left.sum(axis=1) > 1)
    best = np.full(len(unsure), np.iinfo(np.int64).max)
    full = vectors[unsure].astype(np.int64)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(left[unsure, number])
        distance = ((full[rows] - centroid) ** 2).sum(axis=1)
        nearer = distance < best[rows]
        best[rows[nearer]] = distance[nearer]
        found[unsure[rows[nearer]]] = number
    return found


def _moves(vectors: DataFrame, old: np.ndarray | None, new: np.ndarray, cells: Cells) -> dict[int, tuple[int, list[int]]]:
    """How the number of vectors and their sum change in each cluster when centroids ``old``
    give way to ``new``; without ``old`` all vectors are new."""
    dimensions = new.shape[1]

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = np.zeros((len(new), dimensions + 1), np.int64)
        for batch in small_batches(batches, 4096):
            codes, full = _bytes(batch.column(0), "u1"), _bytes(batch.column(1), "<i4")
            to = nearest(codes, full, new, cells)
            come = np.arange(len(to))
            if old is not None:
                was = nearest(codes, full, old, cells)
                come = np.flatnonzero(was != to)
                np.subtract.at(change, was[come], np.insert(full[come].astype(np.int64), 0, 1, axis=1))
            np.add.at(change, to[come], np.insert(full[come].astype(np.int64), 0, 1, axis=1))
        cluster, place = np.nonzero(change)
        columns = [cluster, place, change[cluster, place]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "place", "change"])

    parts = map_batches(vectors.select("cells", "vector"), moved, "cluster long, place long, change long")
    total = parts.groupBy("cluster", "place").agg(F.sum(F.col("change").cast("decimal(20,0)")).alias("change"))
    found: dict[int, tuple[int, list[int]]] = {}
    for cluster, place, change in total.collect():
        count, sums = found.get(cluster, (0, [0] * dimensions))
        if place == 0:
            count = int(change)
        else:
            sums[place - 1] = int(change)
        found[cluster] = (count, sums)
    return found


def _first_centroids(vectors: DataFrame, clusters: int) -> np.ndarray:
    """The vectors with the smallest hashes of their ids, repeated ids by their components."""
    order = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    rows = vectors.select(order.alias("order"), "vector").orderBy("order", "vector").limit(clusters).collect()
    return np.stack([np.frombuffer(row["vector"], "<i4") for row in rows]).astype(np.int64)


def fit(vectors: DataFrame, cells: Cells, clusters: int = CLUSTERS, steps: int = STEPS) -> np.ndarray:
    """Centroids after ``steps`` rounds of assigning all vectors and replacing each centroid by
    the floor of its vectors' mean; a cluster without vectors keeps its centroid."""
    new, old = _first_centroids(vectors, clusters), None
    counts, sums = [0] * len(new), [[0] * new.shape[1] for _ in new]
    for _ in range(steps):
        for cluster, (count, change) in _moves(vectors, old, new, cells).items():
            counts[cluster] += count
            sums[cluster] = [a + b for a, b in zip(sums[cluster], change)]
        old, new = new, new.copy()
        for cluster, count in enumerate(counts):
            if count:
                new[cluster] = [total // count for total in sums[cluster]]
    return new


def assign(vectors: DataFrame, centroids: np.ndarray, cells: Cells) -> DataFrame:
    """vec_id, nearest cluster and squared distance of every vector."""

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 4096):
            codes, full = _bytes(batch.column(1), "u1"), _bytes(batch.column(2), "<i4")
            cluster = nearest(codes, full, centroids, cells)
            distance = ((full - centroids[cluster]) ** 2).sum(axis=1)
            columns = [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    return map_batches(vectors, assigned, "vec_id long, cluster int, distance long")


def clustered(
    embeddings: DataFrame, dimensions: int = DIMENSIONS, clusters: int = CLUSTERS, steps: int = STEPS, scale: int = SCALE
) -> DataFrame:
    """Cluster the vectors of ``embeddings`` (vec_id, embedding), components being taken as the
    whole numbers floor(scale * x).

    One row per vector: vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over its cluster and over all), centroid_sha256 (of the centroid's
    comma-joined components). Null vectors and those of another length, with a null or
    non-finite component or one beyond LARGEST take no part; without any other the result is
    empty. Repeated rows count and are returned each; fewer vectors than clusters give fewer
    clusters. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    vectors, cells = approximated(embeddings, dimensions, scale)
    names = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    if vectors is None:
        empty = spark.createDataFrame([], f"vec_id long, {names}")
        return empty.select("vec_id", "cluster", F.lit(0).cast("long").alias("distance"), *empty.columns[2:])
    centroids = fit(vectors, cells, clusters, steps)
    found = staged(assign(vectors, centroids, cells), "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    about = [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()]
    return found.join(F.broadcast(spark.createDataFrame(about, names)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Sixteen clusters of the table ``embeddings``."""
    return clustered(read_source(spark, source, "embeddings"))
