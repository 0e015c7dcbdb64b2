"""Data-quality checks that return small DataFrames, so results can be stored and compared.

Each profile is one aggregation: a single scan however many columns are checked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerkit.functions.numeric import percent_of_total
from wagerkit.operators.dealing import deal_out


class ValidationFailed(RuntimeError):
    """A table failed its gate (missing columns or too few rows)."""


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row with the number of rows, duplicates and NULL-holding rows included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def validation_report(df: DataFrame, required: Sequence[str], min_rows: int = 1) -> DataFrame:
    """One row: ``missing_columns``, ``row_count`` and ``passed``.

    Names match case-sensitively and extra columns are fine. When a column is missing the
    row count is NULL and no scan runs. Exactly ``min_rows`` rows pass.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    missing_col = F.array(*[F.lit(c) for c in missing]).cast("array<string>")
    if missing:
        return df.sparkSession.range(1).select(
            missing_col.alias("missing_columns"),
            F.lit(None).cast("bigint").alias("row_count"),
            F.lit(False).alias("passed"),
        )
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        missing_col.alias("missing_columns"),
        F.col("row_count"),
        (F.col("row_count") >= F.lit(int(min_rows))).alias("passed"),
    )


def require_valid(df: DataFrame, required: Sequence[str], min_rows: int = 1) -> None:
    """Gate: raise :class:`ValidationFailed` unless columns exist and ``min_rows`` rows do.

    Reads at most ``min_rows`` rows (an early limit), not the whole table.
    """
    missing = [c for c in required if c not in set(df.columns)]
    if missing:
        raise ValidationFailed(f"missing columns: {missing}")
    if min_rows > 0:
        seen = df.limit(int(min_rows)).count()
        if seen < min_rows:
            raise ValidationFailed(f"{seen} rows, at least {min_rows} required")


def _checked(df: DataFrame, columns: Sequence[str] | None, default_first: int) -> list[str]:
    cols = list(df.columns[:default_first]) if columns is None else list(columns)
    seen: dict[str, None] = {}
    for c in cols:
        seen.setdefault(c, None)
    return list(seen)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: ``total_rows`` and one ``count_if(c IS NULL)`` column per checked column."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(columns)]
    return df.agg(*aggs)


def null_profile(df: DataFrame, columns: Sequence[str] | None = None, default_first: int = 10) -> DataFrame:
    """One row: ``total_rows``, ``null_counts`` (map of columns with NULLs), ``total_nulls``,
    ``columns_checked``.

    ``columns=None`` checks the first ``default_first`` columns in table order; ``[]``
    checks none; a repeated name counts once. Only SQL NULL counts ('' and NaN are values).
    An empty table gives zeros and an empty map.
    """
    cols = _checked(df, columns, default_first)
    counts = null_counts(df, cols)
    if cols:
        full = F.map_from_arrays(
            F.array(*[F.lit(c) for c in cols]),
            F.array(*[F.col(f"n{i}").cast("bigint") for i in range(len(cols))]),
        )
        total = sum((F.col(f"n{i}").cast("bigint") for i in range(len(cols))), F.lit(0).cast("bigint"))
    else:
        full = F.create_map().cast("map<string,bigint>")
        total = F.lit(0).cast("bigint")
    return counts.select(
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.map_filter(full, lambda k, v: v > 0).alias("null_counts"),
        total.alias("total_nulls"),
        F.lit(len(cols)).cast("int").alias("columns_checked"),
    )


def _null_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long form of :func:`null_counts`: one row per column with its position."""
    counts = null_counts(df, cols)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("ordinal"),
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").cast("bigint").alias("null_count"),
                )
                for i, c in enumerate(cols)
            ]
        )
    ).alias("e")
    return counts.select(F.col("total_rows").cast("bigint").alias("total_rows"), stack).select(
        "total_rows", "e.*"
    )


def null_ranking(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Columns holding NULLs, most first (ties by table position), with the share of rows."""
    cols = list(df.columns) if columns is None else _checked(df, columns, len(df.columns))
    long = _null_table(df, cols).where(F.col("null_count") > 0)
    # One row per column: the window sees a table bounded by the column count.
    order = Window.orderBy(F.col("null_count").desc(), F.col("ordinal").asc())
    return long.select(
        F.row_number().over(order).cast("int").alias("position"),
        "column_name",
        "null_count",
        percent_of_total(F.col("null_count"), F.col("total_rows")).alias("null_percent"),
    )


def null_profile_long(frames: Mapping[str, DataFrame]) -> DataFrame:
    """NULL counts for every column of several tables, one row per (table, column)."""
    parts = []
    for name, df in frames.items():
        long = _null_table(df, list(df.columns))
        parts.append(
            long.select(
                F.lit(name).alias("table_name"),
                "column_name",
                "null_count",
                "total_rows",
                percent_of_total(F.col("null_count"), F.col("total_rows")).alias("null_percent"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_range(df: DataFrame, col: str, low: str = "min_date", high: str = "max_date") -> DataFrame:
    """One row with the least and greatest non-NULL value; both NULL when none exists."""
    c = F.col(f"`{col}`")
    return df.agg(F.min(c).alias(low), F.max(c).alias(high))


def duplicate_report(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: total rows, distinct rows, surplus copies and rows that have copies.

    Rows compare on every column, NULL equal to NULL. They are dealt out by all columns, as
    many to a task in a large table as in a small one, which bounds the memory of the grouping;
    copies of one row take a single entry there.
    """
    parts = []
    for name, df in frames.items():
        groups = deal_out(df, *df.columns).groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__copies"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
                F.count_if(F.col("__copies") > 1).cast("bigint").alias("rows_with_copies"),
            ).select(
                F.lit(name).alias("table_name"),
                "total_rows",
                "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
                "rows_with_copies",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def occurrences(df: DataFrame, name: str) -> DataFrame:
    """Distinct rows of ``df`` with how often each occurs, in column ``name``."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias(name))


def null_safe_condition(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    cond = None
    for c in columns:
        part = left[f"`{c}`"].eqNullSafe(right[f"`{c}`"])
        cond = part if cond is None else (cond & part)
    return cond
