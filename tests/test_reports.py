"""Reports on ten small legs, compared with results worked out by hand."""

# Ledger rows are made up for the tests.

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import product

import pytest

from tests.legs_small import AS_OF, legs_small
from wagerkit.plans import exploration, insights, jobs, legs, profiles, settlements
from wagerkit.session import run_id, shared_dir
from wagerkit.sinks.catalog import fresh_database
from wagerkit.sinks.publish import overwrite_table
from wagerkit.sources.schemas import CHANGES_SCHEMA, LEDGER_SCHEMA, LEGS_SCHEMA

STAMP = dt.datetime(2024, 4, 2, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """The small legs online, bet 3 also in a shop, nothing from Canada, and a ledger."""
    folder = str(tmp_path_factory.mktemp("reports"))
    online = legs_small(spark)
    online.write.parquet(f"{folder}/bet_legs.parquet")
    online.where("bet_id = 3").write.parquet(f"{folder}/gameplay_legs.parquet")
    online.limit(0).write.parquet(f"{folder}/can_bet_legs.parquet")
    settled = [
        (1, dt.date(2024, 3, 31), "won", Decimal("5.00"), Decimal("9.00"), STAMP),
        (2, None, "pending", Decimal("40.00"), None, STAMP),
        (5, dt.date(2024, 3, 2), "lost", Decimal("9.00"), Decimal("0.00"), STAMP),
        (6, None, "pending", Decimal("6.00"), None, STAMP),
        (7, dt.date(2024, 3, 2), "won", Decimal("3.00"), None, STAMP),
    ]
    spark.createDataFrame(settled, LEDGER_SCHEMA).write.parquet(f"{folder}/bet_ledger.parquet")
    change = [(1, 2, dt.date(2024, 3, 31), "won", Decimal("40.00"), Decimal("50.00"), STAMP)]
    spark.createDataFrame(change, CHANGES_SCHEMA).write.parquet(f"{folder}/ledger_changes.parquet")
    return folder


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_busy_hours(spark, source):
    assert _rows(insights.hourly_stake_heatmap(spark, source)) == {
        (6, 10, 5, 3, Decimal("57.00")),
        (5, 0, 1, 1, Decimal("8.00")),
        (4, 23, 1, 1, Decimal("9.00")),
        (2, 9, 1, 1, None),
        (5, 12, 1, 0, Decimal("4.00")),
    }


def test_settlement_lag_leaves_out_bets_without_a_time(spark, source):
    assert _rows(insights.settlement_lag_profile(spark, source)) == {
        ("won", 1, 1, Decimal("5.00")),
        ("lost", 2, 1, Decimal("9.00")),
    }


def test_open_exposure(spark, source):
    assert _rows(insights.pending_exposure_by_competition(spark, source)) == {
        ("League A", 1, Decimal("20.00"), 20.0),
        ("League B", 1, Decimal("20.00"), 20.0),
        ("League D", 1, None, None),
    }


def test_channel_shares_of_a_week(spark, source):
    soccer = insights.channel_share_by_sport(spark, source).where("sport_name_clean = 'soccer'")
    found = {(r["channel"], r["leg_count"], r["total_stake"], r["leg_share_percent"]) for r in soccer.collect()}
    assert found == {("online", 4, Decimal("37.00"), 80.0), ("retail", 1, Decimal("7.00"), 20.0)}


def test_preview_shows_rows_of_the_table(spark, source):
    shown = legs.legs_preview(spark, source, 4)
    assert shown.count() == 4 and shown.exceptAll(legs_small(spark)).count() == 0


def test_exploration_of_the_last_days(spark, source):
    found = {(r["section"], r["item"]): r["value"] for r in exploration.recent_legs_exploration(spark, source, AS_OF).collect()}
    assert found["row_count", "rows"] == "7"
    assert found["null_count", "bet_id"] == found["null_count", "bet_portion"] == "1"
    assert found["time_range", "min_date"] == "2024-03-29 12:00:00"
    assert found["top_sport", "Soccer"] == "3"
    assert (found["category", "NBA"], found["category", "Ice Hockey"]) == ("Basketball", "Hockey")


def test_monthly_revenue(spark, source):
    assert _rows(settlements.monthly_revenue_report(spark, source)) == {
        (dt.date(2024, 3, 1), "Football", 1, 0, Decimal("5.00"), Decimal("9.00"), Decimal("-4.00"), -80.0),
        (dt.date(2024, 3, 1), "Mixed", 1, 0, Decimal("40.00"), Decimal("50.00"), Decimal("-10.00"), -25.0),
        (dt.date(2024, 3, 1), "Tennis", 1, 0, Decimal("9.00"), Decimal("0.00"), Decimal("9.00"), 100.0),
        (dt.date(2024, 3, 1), "Baseball", 1, 1, None, None, None, None),
    }


def test_bets_are_gathered_from_three_schemas(spark):
    online = legs_small(spark)
    feeds = {"sportsbook.bet_legs": online, "sportsbook_retail.gameplay_legs": online.where("bet_id = 99")}
    feeds["sportsbook_can.bet_legs"] = online.where("bet_id = 1").unionByName(
        online.where("bet_id = 5").selectExpr("98L AS bet_id", *[c for c in online.columns if c != "bet_id"])
    )
    for name, rows in feeds.items():
        schema, table = name.split(".")
        spark.sql(f"CREATE DATABASE t_feeds__{schema} LOCATION '{shared_dir(spark)}/t_feeds_{run_id()}'")
        overwrite_table(rows, f"t_feeds__{schema}.{table}")
    bets = jobs.all_channel_bets_refresh(spark, "t_feeds", catalog="qa_feeds", schema="betting")
    found = {r["bet_id"]: (r["channel"], r["leg_count"], r["total_stake"]) for r in bets.collect()}
    assert found[1] == ("online", 1, Decimal("5.00"))  # its copies, one of them Canadian, change nothing
    assert found[2] == ("online", 2, Decimal("40.00")) and found[98] == ("canada", 1, Decimal("9.00"))
    assert len(found) == 8 and bets.where("bet_id = 7").first()["bet_date"] is None
    assert [r["channel"] for r in spark.table("qa_feeds__betting.all_channel_bets_quarantine").collect()] == ["online"]


def test_history_is_the_same_in_any_order_and_when_repeated(spark):
    def change(cid, bet, hour):
        return (cid, bet, dt.date(2024, 4, 1), "won", Decimal(1), None, STAMP + dt.timedelta(hours=hour))

    early, late = ([change(1, 5, 1), change(2, 5, 1)], [change(3, 5, 2), change(4, None, 2), change(5, 8, 0)])
    ledger = spark.createDataFrame([(5, None, "pending", Decimal(1), None, STAMP)], LEDGER_SCHEMA)
    database, results = fresh_database(spark, "t_history"), []
    for name, batches in {"once": [early + late], "mixed": [late, early, late]}.items():
        target = f"{database}.{name}"
        settlements.extend_history(spark, target, settlements.ledger_states(ledger))
        for batch in batches:
            states = settlements.change_states(spark.createDataFrame(batch, CHANGES_SCHEMA))
            settlements.extend_history(spark, target, states)
        results.append(_rows(spark.table(target)))
    assert results[0] == results[1]
    assert {r[:3] for r in results[0]} == {(5, 1, None), (5, 2, 1), (5, 3, 2), (5, 4, 3), (8, 1, 5)}


def test_only_totals_per_mix_of_names_go_through_the_subsets(spark):
    # Legs made up for the test: bets that repeat names, legs without a bet or a name.
    names = [("a", "x", "m"), ("a", "y", "m"), ("b", "x", None), ("A ", "x", "m"), (None, "x", "n")]
    rows = [
        (None if i % 7 == 0 else i % 5, 1, None, *names[(i * i + i // 5) % 5], Decimal(i), dt.date(2024, 5, 1)) for i in range(40)
    ]
    found = profiles.subtotals(spark.createDataFrame(rows, LEGS_SCHEMA))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not any("bet_id" in line for line in plan.splitlines() if "Expand" in line)
    expected = Counter()
    cleaned = [(r[0], tuple(n and n.strip(" ").lower() for n in r[3:6])) for r in rows]
    for subset in product((True, False), repeat=3):
        groups = {}
        for bet, mix in cleaned:
            groups.setdefault(tuple(n if kept else None for n, kept in zip(mix, subset, strict=True)), []).append(bet)
        expected.update((*subset, *key, len(bets), len(set(bets) - {None})) for key, bets in groups.items())
    assert Counter(tuple(r)[:8] for r in found.collect()) == expected
