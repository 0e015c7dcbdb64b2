"""Concatenating sources, keeping duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class UnionTypeError(TypeError):
    """Positional union of columns whose types differ."""


def union_by_position(frames: Sequence[DataFrame]) -> DataFrame:
    """``UNION ALL`` by column position; names come from the first frame.

    Types must agree exactly at every position. Spark would otherwise widen or cast
    silently, and a table with two columns swapped would be mixed up without error.
    """
    if not frames:
        raise ValueError("nothing to union")
    first = frames[0]
    expected = [f.dataType for f in first.schema.fields]
    for i, other in enumerate(frames[1:], start=2):
        got = [f.dataType for f in other.schema.fields]
        if len(got) != len(expected):
            raise UnionTypeError(f"input {i} has {len(got)} columns, the first has {len(expected)}")
        for pos, (a, b) in enumerate(zip(expected, got), start=1):
            if a != b:
                raise UnionTypeError(
                    f"input {i}, column {pos} ({other.columns[pos - 1]}) is {b.simpleString()}; "
                    f"the first input has {first.columns[pos - 1]} {a.simpleString()}"
                )
    return reduce(DataFrame.union, frames)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """``UNION ALL`` matching columns by name; order and types follow the first frame."""
    if not frames:
        raise ValueError("nothing to union")
    first = frames[0]
    cols = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in first.schema.fields]
    aligned = [df.select(*cols) for df in frames]
    return reduce(DataFrame.union, aligned)
