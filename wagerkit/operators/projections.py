"""Column selection, renaming and per-row flags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the columns named in ``mapping`` (source -> output name), in mapping order."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def leading_columns(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` columns in table order; all when ``n`` exceeds the count, none at 0."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns[: max(0, int(n))]])


def null_flags(df: DataFrame, columns: Sequence[str], carry: Sequence[str] = (), suffix: str = "_null") -> DataFrame:
    """Carried columns, then one 0/1 column per checked column: 1 where it is SQL NULL.

    Only NULL counts; '' and spaces give 0. The flags themselves are never NULL.
    """
    return df.select(
        *[F.col(f"`{c}`") for c in carry],
        *[F.col(f"`{c}`").isNull().cast("int").alias(f"{c}{suffix}") for c in columns],
    )
