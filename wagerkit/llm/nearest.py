"""Approximate nearest neighbours by largest inner product, with an adaptive dimension scan.

Vectors get one more component that makes all lengths equal, so that the largest inner
product is the smallest distance, and are turned by a random rotation, so that any first few
components tell about the whole. Lists around centroids fitted on a sample divide the space.
Each query probes its nearest lists; within a list, distances are summed over blocks of
columns, and after each block a test drops the candidates whose partial distance already says
that they will not make the result. The sample gives the first limit for that test, and the
neighbours found so far tighten it, so a longer list leaves hardly more candidates. Survivors
are measured exactly on the original vectors.

Equal vectors are searched once, as a class with its smallest ids, so copies cost nothing. A
list is cut into bounded blocks of candidates and of queries, which meet in one task each.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wagerkit.llm.staging import staged
from wagerkit.sources import read_source

NEIGHBOURS = 20
#: The index is fitted on at most this many vectors, and this many components in all.
TRAINING_ROWS, TRAINING_VALUES = 20_000, 2_000_000
MOST_LISTS = 4096
#: Lists are probed until this share of true neighbours is covered on the training sample.
COVERED = 0.97
BLOCK_CANDIDATES, BLOCK_QUERIES = 4096, 512
#: Candidates scanned between two updates of the queries' bounds.
SCANNED = 512
#: Width of a column block, and how many standard deviations a partial distance may mislead.
COLUMNS, CAUTION = 16, 2.1
_SEED = 5


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of all pairs."""
    return np.maximum(
        (points * points).sum(axis=1)[:, None] + (others * others).sum(axis=1) - 2 * points @ others.T, 0
    )


class Index:
    """Rotation, list centroids and number of lists to probe, fitted on a sample of vectors."""

    def __init__(self, sample: np.ndarray, longest: float, rows: int, wanted: int = NEIGHBOURS):
        generator = np.random.default_rng(_SEED)
        self.longest = longest
        self.wanted = wanted
        self.rotation = np.linalg.qr(generator.normal(size=(sample.shape[1] + 1,) * 2))[0]
        self.points = self.turn(sample)
        lists = max(1, min(MOST_LISTS, round(sqrt(rows)), len(sample) // 8))
        self.centroids = self.points[generator.permutation(len(sample))[:lists]]
        for _ in range(8):
            nearest = self.lists_of(self.points)[:, 0]
            sizes = np.bincount(nearest, minlength=lists)[:, None]
            sums = np.zeros_like(self.centroids)
            np.add.at(sums, nearest, self.points)
            self.centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), self.centroids)
        self.probed = lists
        self.probed = self._lists_needed(sample[generator.permutation(len(sample))[:256]])

    def turn(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Scale to at most unit length, even out lengths by one more component, and rotate."""
        if query:  # a query's own length does not change the order of its neighbours
            scaled = vectors / np.abs(vectors).max(axis=1)[:, None]
            scaled, last = scaled / np.sqrt((scaled * scaled).sum(axis=1))[:, None], np.zeros(len(vectors))
        else:
            scaled = vectors / self.longest
            last = np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1)))
        return np.column_stack([scaled, last]) @ self.rotation

    def lists_of(self, points: np.ndarray) -> np.ndarray:
        """All lists, nearest first, for each point."""
        return np.argsort(_distances(points, self.centroids), axis=1, kind="stable")

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Distance within which each query surely has enough neighbours, itself left out."""
        enough = min(self.wanted + 1, len(self.points) - 1)
        found = [np.partition(_distances(q, self.points), enough, axis=1)[:, enough] for q in _blocks(queries, 256)]
        return np.concatenate(found) if self.wanted + 1 < len(self.points) else np.full(len(queries), np.inf)

    def _lists_needed(self, vectors: np.ndarray) -> int:
        queries = self.turn(vectors, query=True)
        own = self.lists_of(self.points)[:, 0]
        order = np.argsort(self.lists_of(queries), axis=1)  # place of each list in a query's order
        nearest = np.argsort(_distances(queries, self.points), axis=1)[:, : self.wanted + 1]
        places = np.take_along_axis(order, own[nearest], axis=1)
        return int(np.quantile(places, COVERED, method="higher")) + 1


def _blocks(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    for start in range(0, max(len(rows), 1), size):
        yield rows[start : start + size]


def scan(queries: np.ndarray, points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, point) within each query's bound, by position.

    Distances grow block by block of columns. After each block a query abandons the points
    whose partial distance, scaled up to all columns, exceeds its bound by more than chance
    allows; points that no query follows any more are not read further.
    """
    width, left = points.shape[1], np.arange(len(points))
    partial, alive = np.zeros((len(queries), len(points))), np.ones((len(queries), len(points)), bool)
    for start in range(0, width, COLUMNS):
        done = min(width, start + COLUMNS)
        partial = partial + _distances(queries[:, start:done], points[left, start:done])
        slack = (1 + CAUTION / sqrt(done)) ** 2 * done / width if done < width else 1 + 1e-9
        alive &= partial <= (bounds * slack + 1e-12)[:, None]
        followed = alive.any(axis=0)
        left, partial, alive = left[followed], partial[:, followed], alive[:, followed]
    query, point = np.nonzero(alive)
    return query, left[point]


def tightening_scan(
    queries: np.ndarray, points: np.ndarray, bounds: np.ndarray, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, point) that hold each query's ``wanted`` nearest points within its bound.

    Points come in stretches. Once a query has enough neighbours, the farthest of its nearest
    ones is its new bound for the stretches that follow.
    """
    best, found = np.full((len(queries), wanted), np.inf), []
    for start in range(0, len(points), SCANNED):
        query, point = scan(queries, points[start : start + SCANNED], bounds)
        point = point + start
        found.append((query, point))
        distances = ((queries[query] - points[point]) ** 2).sum(axis=1)
        order = np.lexsort((distances, query))
        place = np.arange(order.size) - np.searchsorted(query[order], query[order])
        order, place = order[place < wanted], place[place < wanted]
        near = np.full_like(best, np.inf)
        near[query[order], place] = distances[order]
        best = np.sort(np.hstack([best, near]), axis=1)[:, :wanted]
        bounds = np.minimum(bounds, best[:, -1])
    query, point = (np.concatenate(column) for column in zip(*found))
    return query, point


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that are not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _classes(vectors: DataFrame, kept: int) -> DataFrame:
    """Equal vectors as one row: their smallest ``kept`` ids and a number for the class.

    Ids are cut down in parts first, so that a vector with very many copies is never gathered
    in one task.
    """
    part = F.pmod(F.xxhash64("vec_id"), F.lit(256))
    first = Window.partitionBy("vector", "part").orderBy("vec_id")
    second = Window.partitionBy("vector").orderBy("vec_id")
    few = vectors.withColumn("part", part).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= kept)
    few = few.withColumn("rank", F.row_number().over(second)).where(F.col("rank") <= kept)
    grouped = few.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    return grouped.select(F.get("ids", F.lit(0)).alias("class"), "vector", "ids")


def _lists(rows: DataFrame, index: Index, query: bool, everywhere: bool = False) -> DataFrame:
    """``rows`` (class, vector) with their list; queries repeat for each list they probe and
    carry the distance bound of their search. ``everywhere`` probes all lists without bound."""
    probed = len(index.centroids) if everywhere else index.probed

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 1024):
                part = frame.iloc[start : start + 1024]
                points = index.turn(np.vstack(part["vector"]), query)
                lists = index.lists_of(points)[:, : probed if query else 1]
                bounds = index.bounds(points) if query and not everywhere else np.full(len(part), np.inf)
                yield part.assign(list=lists.tolist(), bound=bounds)

    found = rows.select("class", "vector").mapInPandas(
        run, "class long, vector array<double>, list array<int>, bound double"
    )
    return found.withColumn("list", F.explode("list"))


def _parts(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Number of parts of at most about ``size`` rows per list; one row for each list."""
    return rows.groupBy("list").agg(F.ceil(F.count("*") / size).cast("int").alias(name))


def _search(index: Index, queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Nearest classes of each query class: query, class, score."""
    parts = _parts(queries, BLOCK_QUERIES, "query_parts").join(_parts(candidates, BLOCK_CANDIDATES, "parts"), "list")
    parts = F.broadcast(parts)  # at most MOST_LISTS rows

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one part of its own kind, repeated for every part of the other kind."""
        mine = F.pmod(F.xxhash64("class"), F.col(own)).cast("int").alias(f"{own}_no")
        facing = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_no")
        return rows.join(parts, "list").select("list", "class", "vector", "bound", mine, facing)

    def meet(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or given.empty:
            return pd.DataFrame({"query": [], "class": [], "score": []})
        wanted, vectors = np.vstack(asked["vector"]), np.vstack(given["vector"])
        names, found = given["class"].to_numpy(), []
        turned = index.turn(vectors)
        for rows in _blocks(np.arange(len(asked)), BLOCK_QUERIES):
            turned_queries, bounds = index.turn(wanted[rows], query=True), asked["bound"].to_numpy()[rows]
            query, point = tightening_scan(turned_queries, turned, bounds, index.wanted + 1)
            query = rows[query]
            score = np.concatenate(
                [(wanted[query[at]] * vectors[point[at]]).sum(axis=1) for at in _blocks(np.arange(len(query)), 1 << 15)]
            )
            order = np.lexsort((names[point], -score, query))
            place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
            order = order[place <= index.wanted]
            found.append(
                pd.DataFrame(
                    {"query": asked["class"].to_numpy()[query[order]], "class": names[point[order]], "score": score[order]}
                )
            )
        return pd.concat(found)

    keys = ["list", "query_parts_no", "parts_no"]
    return (
        dealt(queries, "query_parts", "parts")
        .groupBy(*keys)
        .cogroup(dealt(candidates, "parts", "query_parts").groupBy(*keys))
        .applyInPandas(meet, "query long, class long, score double")
    )


def nearest_neighbours(vectors: DataFrame, is_query: Column | str, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` rows of largest inner product for every row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``.
    Returns query_id, rank (from 1), vec_id and score, nearest first and ties to the smaller
    id; a row is not its own neighbour. Left out are null ids and vectors that are null, zero,
    hold null or non-finite components or have another length than most. An id given more
    than once counts once, with its smallest vector. No usable vector gives an empty result.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    rows = staged(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    spark = rows.sparkSession
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    sizes = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("rows"), F.max(norm).alias("longest"))
    most = sizes.orderBy(F.desc("rows"), "width").first()
    if most is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == most["width"])

    limit = max(1, min(TRAINING_ROWS, TRAINING_VALUES // most["width"]))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(limit).select("vector").collect()
    index = Index(np.array([r[0] for r in sample]), most["longest"], most["rows"], count)

    classes = staged(_classes(rows, count + 1), "classes")
    asking = staged(
        rows.where(is_query).join(classes.select("class", "vector"), "vector").select("vec_id", "class", "vector"), "queries"
    )
    queries = asking.groupBy("class").agg(F.first("vector").alias("vector"))
    lists = staged(_lists(classes, index, False), "lists")
    found = staged(_search(index, staged(_lists(queries, index, True), "probes"), lists), "near-classes")
    # the few queries whose lists held too little within the bound look everywhere
    enough = found.groupBy(F.col("query").alias("class")).count().where(F.col("count") > count)
    short = staged(queries.join(enough, "class", "left_anti"), "short-queries")
    if not short.isEmpty():
        again = _search(index, staged(_lists(short, index, True, everywhere=True), "probes"), lists)
        found = staged(found.join(short.select(F.col("class").alias("query")), "query", "left_anti").unionByName(again), "near-classes")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "class")
    near = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= count + 1)
    each = near.join(classes.select("class", "ids"), "class").select("query", "score", F.explode("ids").alias("vec_id"))
    first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    each = staged(each.withColumn("place", F.row_number().over(first)).where(F.col("place") <= count + 1), "near-rows")
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asking.select(F.col("vec_id").alias("query_id"), F.col("class").alias("query"))
        .join(each, "query")
        .where(F.col("query_id") != F.col("vec_id"))
        .select("query_id", F.row_number().over(own).alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= count)
    )


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    return nearest_neighbours(read_source(spark, source, "embeddings"), F.col("vec_id") % 20 == 0)
