"""Intermediate tables in the cluster's shared folder.

Writing a table and reading it back cuts a long plan: later steps then start from files that
every executor can read, so losing an executor repeats only the running step, and joins see
the real sizes. Each table goes to a fresh folder and is left there for the session's jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagerkit.session import run_id, shared_dir


def fresh_folder(df: DataFrame, name: str) -> str:
    """A folder below ``spark.checkpoint.dir`` that no other run uses."""
    return f"{shared_dir(df.sparkSession)}/staged/{name}-{run_id()}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and return a reader of it."""
    path = fresh_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt_out(df: DataFrame, name: str, per_task: int, *keys: str) -> DataFrame:
    """Spread the rows of a small table over tasks, about ``per_task`` each, for work that is
    large per row: by their bytes alone Spark would give them all to one task."""
    rows = staged(df, name)
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // per_task))
    return rows.repartition(tasks, *keys)
