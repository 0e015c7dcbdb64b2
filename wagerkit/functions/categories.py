"""Ordered keyword rules turned into one native ``CASE`` expression.

The categoriser runs inside whole-stage code generation: no Python worker, no per-row UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sport category rules in priority order: (label, keywords). A lower-cased name gets the
# label of the first rule that has a keyword anywhere inside it; otherwise "Other".
SPORT_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Football", ("football", "soccer")),
    ("Basketball", ("basketball", "nba")),
    ("Baseball", ("baseball", "mlb")),
    ("Hockey", ("hockey", "nhl")),
    ("Tennis", ("tennis",)),
)
SPORT_DEFAULT = "Other"


def keyword_category(
    col: Column | str,
    rules: Sequence[tuple[str, Sequence[str]]] = SPORT_RULES,
    default: str = SPORT_DEFAULT,
) -> Column:
    """Label of the first rule with a keyword inside the lower-cased text, else ``default``.

    Matching is by substring, not by word, and case-insensitive. NULL and '' give
    ``default``, so the result is never NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.lower(c)
    expr = None
    for label, keywords in rules:
        cond = None
        for kw in keywords:
            hit = text.contains(kw.lower())
            cond = hit if cond is None else (cond | hit)
        if cond is None:
            continue
        # contains() on NULL is NULL, which CASE treats as false.
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def categorise(
    df: DataFrame,
    source: str,
    target: str = "sport_category",
    rules: Sequence[tuple[str, Sequence[str]]] = SPORT_RULES,
    default: str = SPORT_DEFAULT,
) -> DataFrame:
    """Append ``target`` holding the keyword category of column ``source``."""
    return df.withColumn(target, keyword_category(source, rules, default))


def category_sql_function(
    name: str = "sport_category",
    rules: Sequence[tuple[str, Sequence[str]]] = SPORT_RULES,
    default: str = SPORT_DEFAULT,
) -> str:
    """``CREATE TEMPORARY FUNCTION`` text that exposes the rules to Spark SQL."""

    def lit(s: str) -> str:
        return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"

    whens = []
    for label, keywords in rules:
        cond = " OR ".join(f"instr(lower(s), {lit(k.lower())}) > 0" for k in keywords)
        whens.append(f"WHEN {cond} THEN {lit(label)}")
    body = "CASE " + " ".join(whens) + f" ELSE {lit(default)} END"
    return f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING RETURN {body}"
