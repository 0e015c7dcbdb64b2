"""Ranking helpers against a brute-force sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from wagerkit.operators.ranking import global_rank, top_k


def _rows(n: int, seed: int = 7):
    rnd = random.Random(seed)
    # Counts with many ties, names unique, one NULL name.
    rows = [(f"name{i:04d}", rnd.randint(0, 20)) for i in range(n)]
    rows.append((None, 5))
    return rows


def _expected(rows):
    ordered = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    return {(r[0], r[1]): i + 1 for i, r in enumerate(ordered)}


def test_global_rank_matches_a_sort_over_many_partitions(spark):
    rows = _rows(500)
    df = spark.createDataFrame(rows, "name string, n int").repartition(13)
    order = [F.col("n").desc(), F.col("name").asc_nulls_last()]
    got = {(r.name, r.n): r["rank"] for r in global_rank(df, order).collect()}
    assert got == _expected(rows)


def test_top_k_numbers_the_first_k(spark):
    rows = _rows(200, seed=3)
    df = spark.createDataFrame(rows, "name string, n int").repartition(5)
    order = [F.col("n").desc(), F.col("name").asc_nulls_last()]
    got = {(r.name, r.n): r["rank"] for r in top_k(df, order, 10).collect()}
    assert got == {k: v for k, v in _expected(rows).items() if v <= 10}
