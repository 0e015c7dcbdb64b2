"""Shared fixtures: one local Spark session, the test-data folder, and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy), from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="wagerkit-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("wagerkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


def normalise(value):
    """Make Spark and DuckDB values comparable: UTC-naive times, rounded doubles, sorted maps."""
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def duck_views(con, folder: str) -> None:
    for f in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE OR REPLACE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")


def assert_same(spark_df, duck_sql: str, folder: str) -> None:
    """The Spark result equals the DuckDB SQL result as a multiset, with the same column names."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    duck_views(con, folder)
    rel = con.execute(duck_sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    got = spark_df.collect()
    assert list(spark_df.columns) == duck_cols
    expected, actual = as_multiset(duck_rows), as_multiset(got)
    if expected != actual:
        missing = list((expected - actual).elements())[:5]
        extra = list((actual - expected).elements())[:5]
        raise AssertionError(f"{len(got)} vs {len(duck_rows)} rows; missing {missing}; extra {extra}")
