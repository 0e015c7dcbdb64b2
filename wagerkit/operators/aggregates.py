"""Grouped summaries.

All of them are single declarative aggregations: Spark plans partial (map-side) and final
aggregation, and a distinct count is split into a (keys, id) step and a keys step, so a
hot group is reduced on the map side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerkit.functions.numeric import safe_ratio


def _cols(keys: Mapping[str, Column | str]) -> list[Column]:
    out = []
    for name, expr in keys.items():
        c = F.col(f"`{expr}`") if isinstance(expr, str) else expr
        out.append(c.alias(name))
    return out


def group_distinct_sum(
    df: DataFrame,
    keys: Mapping[str, Column | str],
    id_col: str,
    amount_col: str,
    count_name: str = "bet_count",
    sum_name: str = "total_stake",
) -> DataFrame:
    """Per group: distinct non-NULL ids and the sum of ``amount_col`` over all rows.

    NULL is a key value. The count is 0 for a group whose ids are all NULL; the sum is
    NULL when every amount is NULL. Repeated rows add to the sum, not to the count.
    """
    return df.groupBy(*_cols(keys)).agg(
        F.count_distinct(F.col(f"`{id_col}`")).alias(count_name),
        F.sum(F.col(f"`{amount_col}`")).alias(sum_name),
    )


def group_count_sum_avg(
    df: DataFrame,
    keys: Mapping[str, Column | str],
    amount_col: str,
    count_name: str = "bet_count",
    sum_name: str = "total_stake",
    avg_name: str = "avg_stake",
) -> DataFrame:
    """Per group: rows, summed amount, and the mean of the non-NULL amounts as a double.

    The mean is the exact decimal sum divided by the non-NULL count, in double precision.
    """
    amount = F.col(f"`{amount_col}`")
    return (
        df.groupBy(*_cols(keys))
        .agg(
            F.count(F.lit(1)).alias(count_name),
            F.sum(amount).alias(sum_name),
            F.count(amount).alias("__n_amounts"),
        )
        .withColumn(avg_name, safe_ratio(F.col(sum_name), F.col("__n_amounts")))
        .drop("__n_amounts")
    )


def approx_distinct(
    df: DataFrame,
    keys: Mapping[str, Column | str] | None,
    id_col: str,
    rsd: float = 0.02,
    name: str = "approx_bets",
) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ids, overall or per group.

    The sketch is a fixed-size buffer, merged map-side, so neither hot groups nor table
    size grow the state a task holds.
    """
    est = F.approx_count_distinct(F.col(f"`{id_col}`"), rsd).cast("bigint").alias(name)
    if not keys:
        return df.agg(est)
    return df.groupBy(*_cols(keys)).agg(est)
