"""Dealing rows out so that a task's share stays the same however large a table is."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000


def parts_for(df: DataFrame, rows_per_part: int = ROWS_PER_TASK, least: int = 1) -> int:
    """Parts of about ``rows_per_part`` rows, ``least`` or more; Parquet is counted by its footers."""
    return max(least, -(-df.count() // rows_per_part))


def deal_out(df: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Rows of ``df`` with those of equal ``keys`` in one task, each task with about ``rows_per_task``.

    Grouping by these keys, or by more, then needs no further shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parts_for(df, rows_per_task, cores), *[f"`{key}`" for key in keys])
