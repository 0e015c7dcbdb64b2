"""Ordering, top-k and ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str | None = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (which should end in a unique tie-break).

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one merge of at
    most ``k`` rows per partition, so no full sort happens. The rank is numbered on those
    ``k`` rows only.
    """
    head = df.orderBy(*order).limit(int(k))
    if rank_name is None:
        return head
    # A window without partitioning is fine here: it sees at most k rows.
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_rank(df: DataFrame, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """Number every row 1..n by ``order`` without pulling the table into one task.

    A range-partitioned sort spreads rows over tasks; each task numbers its own rows, and
    per-partition row counts (one small row per partition) give each task its offset.
    ``order`` must be a total order (end in a unique tie-break) for ranks to be repeatable.
    """
    sorted_df = df.orderBy(*order).withColumn("__part", F.spark_partition_id())
    within = Window.partitionBy("__part").orderBy(*order)
    numbered = sorted_df.withColumn("__local", F.row_number().over(within))
    # Counts come from the same numbered rows, so both sides share one sort exchange.
    counts = numbered.groupBy("__part").agg(F.max("__local").alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("__part", "__offset")
    # offsets has one row per partition of the sort: a bounded, broadcast-sized table.
    return (
        numbered.join(F.broadcast(offsets), "__part")
        .withColumn(rank_name, (F.col("__offset") + F.col("__local")).cast("int"))
        .drop("__part", "__local", "__offset")
    )
