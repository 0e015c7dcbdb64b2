"""Stake profiles: subtotals for drill-down reports, and figures for any range of days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagerkit.functions.text import clean_name
from wagerkit.operators.dealing import deal_out
from wagerkit.session import quote_name
from wagerkit.sinks.catalog import fresh_database
from wagerkit.sinks.publish import replace_partitions
from wagerkit.sources.tables import read_source

NAMES = {
    "sport": "leg_sport_name_reporting",
    "competition": "leg_competition_name_reporting",
    "market": "leg_market_name_reporting",
}

# Subtotals -------------------------------------------------------------------------------


def subtotals(legs: DataFrame) -> DataFrame:
    """Legs, distinct bets and stake for every subset of sport, competition and market.

    ``by_<name>`` tells whether a name is part of a row's subset, so a subtotal differs from
    legs that lack the name. A bet counts once per subset and names: one of its legs with those
    names is marked to stand for it. Marks, legs and stakes are then added up per mix of all
    three names, and only these totals go through the eight subsets.
    """
    names = [f"{name}_name" for name in NAMES]
    cleaned = legs.select("bet_id", "bet_portion", *[clean_name(column).alias(f"{name}_name") for name, column in NAMES.items()])
    marked = deal_out(cleaned.where("bet_id IS NOT NULL"), "bet_id")
    for order in _ORDERS:
        marked = _mark_first_legs(marked, [names[i] for i in order])
    without_bet = cleaned.where("bet_id IS NULL")
    marks = [_mark(some) for some in _subsets(names)]
    mixes = marked.unionByName(without_bet, allowMissingColumns=True).groupBy(*names).agg(
        F.count(F.lit(1)).alias("legs"), F.sum("bet_portion").alias("stake"), *[F.count_if(mark).alias(mark) for mark in marks]
    )
    bets = F.lit(0)
    for some, mark in zip(_subsets(names), marks, strict=True):
        shown = sum(1 << (len(names) - 1 - i) for i, name in enumerate(names) if name not in some)
        bets = F.when(F.grouping_id() == shown, F.sum(mark)).otherwise(bets)
    return (
        mixes.cube(*names)
        .agg(
            *[(F.grouping(name) == 0).alias(f"by_{name.removesuffix('_name')}") for name in names],
            F.sum("legs").alias("leg_count"),
            bets.alias("bet_count"),
            F.sum("stake").cast("decimal(28,2)").alias("total_stake"),
        )
        .select(*[f"by_{name}" for name in NAMES], *names, "leg_count", "bet_count", "total_stake")
    )


#: Sorted in these orders of the three names, each subset of them comes first in one.
_ORDERS = ((0, 1, 2), (1, 2, 0), (2, 0, 1))


def _subsets(names: list[str]) -> list[tuple[str, ...]]:
    return [some for n in range(len(names) + 1) for some in combinations(names, n)]


def _mark(some: Iterable[str]) -> str:
    return "_".join(["first_of", *sorted(some)])


def _mark_first_legs(legs: DataFrame, order: list[str]) -> DataFrame:
    """Mark a bet's first leg for each value of the first name in ``order``, the first two, and so on."""
    in_bet = Window.partitionBy("bet_id").orderBy(*order)
    starts = F.row_number().over(in_bet) == 1
    marks = {_mark([]): starts}
    for n, name in enumerate(order, 1):
        starts = starts | ~F.col(name).eqNullSafe(F.lag(name).over(in_bet))
        marks[_mark(order[:n])] = starts
    return legs.withColumns({mark: first for mark, first in marks.items() if mark not in legs.columns})


def stake_subtotals(spark: SparkSession, source: str) -> DataFrame:
    """Bets and stake of online legs for every mix of sport, competition and market."""
    return subtotals(read_source(spark, source, "bet_legs"))


# Figures for any range of days -----------------------------------------------------------

#: Relative error of distinct bets about 0.8%, rank error of stakes about 0.7%.
BETS_PRECISION, STAKES_PRECISION = 14, 400


def daily_figures(legs: DataFrame) -> DataFrame:
    """One row per placement day that can be merged with those of other days: sketches of its
    distinct bets and of their stakes, and the exact total stake.

    Replayed legs count once, and legs without a bet id or time not at all. A bet's stake on a
    day is the sum of its portions placed that day; a bet without any has none.
    """
    usable = legs.where("bet_id IS NOT NULL AND bet_placed_local_ts IS NOT NULL").distinct()
    per_bet = usable.groupBy(F.to_date("bet_placed_local_ts").alias("day"), "bet_id").agg(F.sum("bet_portion").alias("stake"))
    return per_bet.groupBy("day").agg(
        F.hll_sketch_agg("bet_id", F.lit(BETS_PRECISION)).alias("bets"),
        F.sum("stake").cast("decimal(28,2)").alias("total_stake"),
        F.kll_sketch_agg_double(F.col("stake").cast("double"), F.lit(STAKES_PRECISION)).alias("stakes"),
    )


def store_figures(spark: SparkSession, legs: DataFrame, target: str) -> None:
    """Create table ``target`` with the daily figures of all ``legs``."""
    daily_figures(legs).write.format("parquet").partitionBy("day").saveAsTable(target)


def refresh_figures(spark: SparkSession, legs: DataFrame, target: str, loaded_after: dt.date) -> None:
    """Renew in ``target`` the days on which legs loaded after ``loaded_after`` were placed.

    Those days are computed again from all of their legs; all others stay as they are.
    """
    day = F.to_date("bet_placed_local_ts")
    fresh = legs.where((F.col("load_date") > loaded_after) & F.col("bet_placed_local_ts").isNotNull())
    days = [row[0] for row in fresh.select(day).distinct().collect()]  # bounded by the calendar
    if days:
        touched = legs.where(F.col("bet_placed_local_ts").between(min(days), max(days) + dt.timedelta(days=1)) & day.isin(days))
        replace_partitions(daily_figures(touched), target)


def _merged(figures: DataFrame, *keys: str) -> DataFrame:
    merged = figures.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("bets")).alias("bet_count"),
        F.sum("total_stake").cast("decimal(28,2)").alias("total_stake"),
        F.kll_merge_agg_double("stakes").alias("stakes"),
    )
    known = F.kll_sketch_get_n_double("stakes") > 0
    quantiles = {"median_stake": 0.5, "p95_stake": 0.95}
    found = [F.when(known, F.kll_sketch_get_quantile_double("stakes", F.lit(q))).alias(name) for name, q in quantiles.items()]
    return merged.select(*keys, "bet_count", "total_stake", *found)


def figures_between(figures: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct bets, total, median and 95th percentile stake of the days from ``first`` to
    ``last``, answered from stored figures alone: one row."""
    return _merged(figures.where(F.col("day").between(first, last)))


def trailing_figures(figures: DataFrame, days: int = 30) -> DataFrame:
    """The same for every stored day together with the ``days`` - 1 calendar days before it."""
    ends = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    spread = figures.select(ends.alias("end"), "bets", "total_stake", "stakes")
    stored = figures.select(F.col("day").alias("end"))
    return _merged(spread.join(stored, "end", "left_semi"), "end").withColumnRenamed("end", "day")


def trailing_stake_profile(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Distinct bets and typical stakes of the 30 days up to each day, from daily figures kept in
    ``target`` (default: a table in a fresh database)."""
    target = target or f"{fresh_database(spark, 'stake_profile')}.daily_stakes"
    store_figures(spark, read_source(spark, source, "bet_legs"), target)
    return trailing_figures(spark.table(quote_name(target)))
