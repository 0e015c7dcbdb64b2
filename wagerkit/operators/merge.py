"""Keyed merges without ``MERGE INTO``.

Parquet tables in Spark's own catalog reject ``MERGE``, so an upsert is a full outer join
on the key with a marker on the source side: where the marker is set the whole source row
wins (a NULL in the source overwrites), otherwise the target row is kept. Target rows with
duplicate keys are each replaced, unmatched source rows are inserted, nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(RuntimeError):
    """A key occurs more than once in a merge source."""


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_distinct_of: str | None = None,
    count_name: str = "change_count",
) -> DataFrame:
    """For each non-NULL key, the row that is greatest by ``order_by`` (later fields break ties).

    Exact copies are the same row, so replays never change the winner. The winner is taken
    with ``max`` over a struct, an aggregate that merges map-side: a key with millions of
    rows never has them gathered in one place. Optionally also counts distinct values of
    ``count_distinct_of`` per key.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    data = df.where(_all_not_null(keys))
    packed = F.struct(*[F.col(f"`{c}`") for c in [*order_by, *rest]])
    aggs = [F.max(packed).alias("__win")]
    if count_distinct_of:
        aggs.append(F.count_distinct(F.col(f"`{count_distinct_of}`")).alias(count_name))
    grouped = data.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(*aggs)
    out = [F.col(f"`{c}`") if c in keys else F.col(f"__win.`{c}`").alias(c) for c in df.columns]
    if count_distinct_of:
        out.append(F.col(count_name))
    return grouped.select(*out)


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"`{k}`").isNotNull()
    return cond


def duplicate_keys(df: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Keys that occur more than once (NULL keys only when ``null_safe``)."""
    data = df if null_safe else df.where(_all_not_null(keys))
    return (
        data.groupBy(*[F.col(f"`{k}`") for k in keys])
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def assert_unique_keys(df: DataFrame, keys: Sequence[str], null_safe: bool = False) -> None:
    """Raise :class:`DuplicateKeyError` if any key occurs twice; stops at the first one found."""
    found = duplicate_keys(df, keys, null_safe).limit(1).collect()
    if found:
        raise DuplicateKeyError(f"key occurs {found[0]['occurrences']} times in the merge source: {found[0].asDict()}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Rows of ``target`` with matched keys replaced by the ``source`` row, plus new source rows.

    Standard ``MERGE ... WHEN MATCHED UPDATE SET * WHEN NOT MATCHED INSERT *`` semantics,
    columns matched by name in the target's order. With ``null_safe=False`` NULL keys never
    match: such rows bypass the join (they would all land on one join task) and are kept
    from both sides. With ``null_safe=True`` NULL equals NULL, as needed for group keys.
    The source should hold each key once (:func:`assert_unique_keys`).
    """
    cols = target.columns
    src = source.select(*[F.col(f"`{c}`") for c in cols]).withColumn("__src", F.lit(True))
    if null_safe:
        return _outer_merge(target, src, keys, cols, null_safe=True)
    has_keys = _all_not_null(keys)
    merged = _outer_merge(target.where(has_keys), src.where(has_keys), keys, cols, null_safe=False)
    null_rows = target.where(~has_keys).unionByName(src.where(~has_keys).drop("__src"))
    return merged.unionByName(null_rows)


def _outer_merge(target: DataFrame, src: DataFrame, keys: Sequence[str], cols: Sequence[str], null_safe: bool) -> DataFrame:
    t = target.alias("t")
    s = src.alias("s")
    cond = None
    for k in keys:
        left, right = F.col(f"t.`{k}`"), F.col(f"s.`{k}`")
        part = left.eqNullSafe(right) if null_safe else (left == right)
        cond = part if cond is None else (cond & part)
    matched = F.col("s.__src").isNotNull()
    return t.join(s, cond, "full_outer").select(
        *[F.when(matched, F.col(f"s.`{c}`")).otherwise(F.col(f"t.`{c}`")).alias(c) for c in cols]
    )
