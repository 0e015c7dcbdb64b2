"""Late legs and open stakes against plain searches, version differences, and stored stake figures."""

# Legs, ledger rows and changes below are made up for the tests.

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wagerkit.operators.difference import changed_rows
from wagerkit.plans import exposure, profiles
from wagerkit.session import quote_name
from wagerkit.sinks.catalog import fresh_database
from wagerkit.sources.schemas import CHANGES_SCHEMA, LEDGER_SCHEMA, LEGS_SCHEMA

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 3, 1)


def invented_legs(spark, rows):
    """(bet, placed, competition, stake, load date) as legs."""
    full = [(b, n, at, "Soccer", c, "Winner", s, load) for n, (b, at, c, s, load) in enumerate(rows)]
    return spark.createDataFrame(full, LEGS_SCHEMA)


def test_as_of_join_equals_a_search_per_bet(spark):
    chooser = random.Random(3)
    utc = lambda at: at.replace(tzinfo=dt.timezone.utc)
    ledger = [(b, None, "pending", Decimal(b), None, utc(START + chooser.random() * 3 * DAY)) for b in range(20)]
    changes = []
    for i in range(80):
        bet, status = chooser.choice([None, *range(25)]), chooser.choice(["won", "lost", "void"])
        at = utc(START + chooser.randrange(20) * DAY / 2)  # many fall on a midnight or on each other
        changes.append((i, bet, START.date(), status, Decimal(1), Decimal(i), at))
    legs = [
        (chooser.choice([None, *range(25)]), START, "Cup", chooser.choice([None, Decimal(i)]), (START + chooser.randrange(12) * DAY).date())
        for i in range(150)
    ]
    got = exposure.legs_landed_settled(
        invented_legs(spark, legs), spark.createDataFrame(ledger, LEDGER_SCHEMA), spark.createDataFrame(changes * 2, CHANGES_SCHEMA)
    )
    expected = set()
    for bet, load in {(r[0], r[4]) for r in legs if r[0] is not None}:
        states = [(r[5], -1, r[2], r[4]) for r in ledger if r[0] == bet]
        states += [(c[6], c[0], c[3], c[5]) for c in changes if c[1] == bet]
        midnight = dt.datetime.combine(load, dt.time(), dt.timezone.utc)
        held = max((s for s in states if s[0] < midnight), default=None)
        if held and held[2] != "pending":
            own = [r[3] for r in legs if (r[0], r[4]) == (bet, load)]
            stake = sum((s for s in own if s is not None), Decimal(0)) if any(s is not None for s in own) else None
            expected.add((bet, load, len(own), stake, held[2], held[3]))
    assert {(r.bet_id, r.load_date, r.leg_count, r.legs_stake, r.status, r.returns) for r in got.collect()} == expected
    assert len(expected) > 20


def test_open_stakes_equal_a_count_at_every_moment(spark):
    chooser = random.Random(8)
    intervals = []
    for _ in range(300):
        opened = START + chooser.randrange(6 * 24) * DAY / 24
        closed = chooser.choice([None, dt.datetime.combine(opened.date() + chooser.randrange(1, 4) * DAY, dt.time())])
        intervals.append((chooser.choice("ab"), Decimal(chooser.randrange(0, 50)), opened, closed))
    rows = spark.createDataFrame(intervals, "competition_name string, stake decimal(18,2), opened timestamp_ntz, closed timestamp_ntz")
    got = {r.competition_name: tuple(r)[1:] for r in exposure.highest_open_stakes(rows).collect()}
    for name in "ab":
        own = [i for i in intervals if i[0] == name]
        levels = []
        for moment in sorted({i[2] for i in own}):
            there = [i[1] for i in own if i[2] <= moment and (i[3] is None or i[3] > moment)]
            levels.append((sum(there), moment, len(there)))
        best = max(level[0] for level in levels)
        assert got[name] == next(level for level in levels if level[0] == best)


def test_changed_rows_count_copies(spark):
    schema = "k int, v string"
    before = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c"), (None, None)], schema)
    after = spark.createDataFrame([("a", 1), (None, 2), ("d", 3), (None, None), (None, None)], "v string, k int")
    found = {tuple(r) for r in changed_rows(before, after).collect()}
    assert found == {(1, "a", 2, 1), (3, "c", 1, 0), (3, "d", 0, 1), (None, None, 1, 2)}
    assert {(k, v, b, a) for k, v, a, b in map(tuple, changed_rows(after.select("k", "v"), before).collect())} == found
    assert changed_rows(before, before).count() == 0
    with pytest.raises(ValueError, match="columns differ"):
        changed_rows(before, after.drop("v"))


@pytest.fixture(scope="module")
def profile_legs(spark):
    chooser = random.Random(5)
    rows = []
    for bet in range(4000):
        placed = START + chooser.random() * 50 * DAY
        stake = chooser.choice([None, Decimal(chooser.randrange(1, 10_000)) / 100])
        rows += [(bet if bet % 50 else None, placed, "Cup", stake, placed.date() + DAY)] * chooser.choice([1, 1, 2])
    full = [(b, 1, at, "Soccer", c, "Winner", s, load) for b, at, c, s, load in rows]
    return spark.createDataFrame(full, LEGS_SCHEMA).cache()


def check_figures(legs, figures, days):
    """Each day's figures against exact ones, with the error allowed for each."""
    rows = {tuple(r) for r in legs.select("bet_id", "bet_placed_local_ts", "bet_portion").collect() if r.bet_id is not None}
    got = {r.day: r for r in profiles.trailing_figures(figures, days).collect()}
    assert set(got) == {at.date() for _, at, _ in rows}
    for day, row in got.items():
        within = [r for r in rows if day - (days - 1) * DAY <= r[1].date() <= day]
        stakes = [float(s) for _, _, s in within if s is not None]
        assert abs(row.bet_count - len({b for b, _, _ in within})) <= 0.05 * len(within) + 1
        assert row.total_stake == (sum(s for _, _, s in within if s is not None) if stakes else None)
        for found, below, above in ((row.median_stake, 0.53, 0.53), (row.p95_stake, 0.98, 0.08)) if stakes else ():
            assert sum(s < found for s in stakes) <= below * len(stakes)
            assert sum(s > found for s in stakes) <= above * len(stakes)


def test_stored_figures_answer_any_range(spark, profile_legs):
    target = f"{fresh_database(spark, 'figures')}.daily"
    profiles.store_figures(spark, profile_legs, target)
    figures = spark.table(quote_name(target))
    check_figures(profile_legs, figures, 30)
    (march,) = profiles.figures_between(figures, dt.date(2024, 3, 1), dt.date(2024, 3, 31)).collect()
    exact = profile_legs.distinct().where("bet_id is not null and bet_placed_local_ts < '2024-04-01'")
    assert march.total_stake == exact.agg(F.sum("bet_portion")).first()[0]


def test_refresh_renews_only_the_touched_days(spark, profile_legs):
    target = f"{fresh_database(spark, 'figures')}.daily"
    mark = dt.date(2024, 4, 1)
    profiles.store_figures(spark, profile_legs.where(F.col("load_date") <= mark), target)
    files = lambda: Counter(r[0] for r in spark.table(quote_name(target)).select(F.input_file_name()).distinct().collect())
    before = files()
    late = profile_legs.where("bet_placed_local_ts < '2024-03-05'").limit(1).withColumns(
        {"bet_id": F.lit(10**6), "load_date": F.lit(dt.date(2024, 4, 9))}
    )
    legs = profile_legs.unionByName(late).select(*LEGS_SCHEMA.names)
    profiles.refresh_figures(spark, legs, target, mark)
    spark.catalog.refreshTable(target)
    check_figures(legs, spark.table(quote_name(target)), 7)
    assert len(before - files()) == 1  # the one earlier day that a late leg fell on
    profiles.refresh_figures(spark, legs, target, dt.date(2025, 1, 1))
