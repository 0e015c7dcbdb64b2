"""Small leg tables built in the tests, with the edge cases the summary must handle."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from wagerkit.sources.schemas import LEGS_SCHEMA

AS_OF = dt.date(2024, 3, 31)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def legs_small(spark: SparkSession) -> DataFrame:
    """Ten legs: repeats, a bet in two groups, a spelling variant, cutoff edges, NULLs.

    The bets are made up for the tests.
    """
    rows = [
        (1, 1, ts("2024-03-30 10:00:00"), "Soccer", "League A", "Winner", Decimal("5.00")),
        (1, 1, ts("2024-03-30 10:00:00"), "Soccer", "League A", "Winner", Decimal("5.00")),
        (2, 1, ts("2024-03-30 10:00:00"), "Soccer", "League A", "Winner", Decimal("20.00")),
        (2, 2, ts("2024-03-30 10:00:00"), "NBA", "League B", "Spread", Decimal("20.00")),
        (3, 1, ts("2024-03-30 10:00:00"), " SOCCER ", "League A", "Winner", Decimal("7.00")),
        (4, 1, ts("2024-03-01 00:00:00"), "NFL", "League C", "Total", Decimal("8.00")),
        (5, 1, ts("2024-02-29 23:59:59"), "Tennis", "Open", "Winner", Decimal("9.00")),
        (6, 1, ts("2024-04-02 09:00:00"), "Ice Hockey", "League D", "Winner", None),
        (None, 1, ts("2024-03-29 12:00:00"), None, None, None, Decimal("4.00")),
        (7, 1, None, "MLB", "League E", "Winner", Decimal("3.00")),
    ]
    load = dt.date(2024, 4, 3)
    return spark.createDataFrame([(*r[:6], r[6], load) for r in rows], LEGS_SCHEMA).select(
        "bet_id",
        "leg_number",
        "bet_placed_local_ts",
        "leg_sport_name_reporting",
        "leg_competition_name_reporting",
        "leg_market_name_reporting",
        "bet_portion",
        "load_date",
    )
