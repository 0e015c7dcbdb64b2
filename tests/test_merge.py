"""Keyed upserts, latest-change selection and ledger merges, with a brute-force check."""

# Ledger rows, changes and legs below are made up for the tests.

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wagerkit.operators.merge import DuplicateKeyError, assert_unique_keys, latest_per_key, upsert
from wagerkit.plans.ledger import apply_changes, latest_change_per_bet, split_changes, stake_mismatches
from wagerkit.sources.schemas import CHANGES_SCHEMA, LEDGER_SCHEMA, LEGS_SCHEMA


def test_upsert_merge_semantics(spark):
    target = spark.createDataFrame(
        [(1, "keep"), (2, "old"), (3, "old"), (4, "a"), (4, "b"), (None, "t")], "id bigint, v string"
    )
    source = spark.createDataFrame(
        [(2, "new"), (3, None), (4, "both"), (5, "x"), (5, "y"), (None, "s")], "id bigint, v string"
    )
    got = Counter(map(tuple, upsert(target, source, ["id"]).collect()))
    assert got == Counter(
        [(1, "keep"), (2, "new"), (3, None), (4, "both"), (4, "both"), (5, "x"), (5, "y"), (None, "t"), (None, "s")]
    )


def test_duplicate_source_key_raises(spark):
    source = spark.createDataFrame([(2, "new"), (2, "again"), (None, "a"), (None, "b")], "id bigint, v string")
    with pytest.raises(DuplicateKeyError):
        assert_unique_keys(source, ["id"])
    assert_unique_keys(source.where("v != 'again'"), ["id"])


def test_null_safe_upsert_replaces_null_key_groups(spark):
    target = spark.createDataFrame([(None, "a", 1), (None, None, 2), ("x", None, 3)], "k1 string, k2 string, n int")
    source = spark.createDataFrame([(None, None, 20), ("y", "z", 9)], "k1 string, k2 string, n int")
    got = Counter(map(tuple, upsert(target, source, ["k1", "k2"], null_safe=True).collect()))
    assert got == Counter([(None, "a", 1), (None, None, 20), ("x", None, 3), ("y", "z", 9)])


def ts(h: int, m: int = 0) -> dt.datetime:
    return dt.datetime(2024, 6, 10, h, m)


def test_latest_per_key_with_replays_and_ties(spark):
    rows = [
        (10, 1, "a", ts(1)),
        (11, 1, "b", ts(2)),
        (11, 1, "b", ts(2)),  # replay
        (12, 1, "c", ts(2)),  # tie on time, greater id wins
        (13, 2, "d", ts(1)),
        (14, None, "e", ts(5)),
    ]
    df = spark.createDataFrame(rows, "change_id bigint, id bigint, v string, updated_ts timestamp")
    got = {r.id: (r.change_id, r.v, r.change_count) for r in latest_per_key(df, ["id"], ["updated_ts", "change_id"], "change_id", "change_count").collect()}
    assert got == {1: (12, "c", 3), 2: (13, "d", 1)}


def _change(cid, bet, status, returns, hour, date=dt.date(2024, 6, 9), stake="10.00"):
    return (cid, bet, date, status, Decimal(stake), None if returns is None else Decimal(returns), dt.datetime(2024, 6, 10, hour, tzinfo=dt.timezone.utc))


def _ledger_row(bet, status, returns, date=dt.date(2024, 6, 1)):
    return (bet, date, status, Decimal("10.00"), None if returns is None else Decimal(returns), dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc))


def brute_force_merge(ledger_rows, change_rows):
    winners = {}
    for row in set(change_rows):
        cid, bet = row[0], row[1]
        if bet is None:
            continue
        key = (row[6], cid)
        if bet not in winners or key > winners[bet][0]:
            winners[bet] = (key, row[1:])
    out = {r[0]: r for r in ledger_rows}
    for bet, (_, row) in winners.items():
        out[bet] = row
    return Counter(out.values())


def _norm(rows):
    return Counter(
        (r[0], r[1], r[2], r[3], r[4], r[5].astimezone(dt.timezone.utc).replace(tzinfo=None) if r[5].tzinfo else r[5])
        for r in rows
    )


def test_apply_changes_matches_brute_force(spark):
    ledger = [_ledger_row(1, "pending", None, None), _ledger_row(2, "won", "20.00"), _ledger_row(3, "lost", "0.00")]
    changes = [
        _change(100, 1, "won", "15.00", 3),
        _change(101, 1, "lost", "0.00", 4),
        _change(101, 1, "lost", "0.00", 4),  # replay
        _change(102, 2, "void", None, 5),  # NULL returns overwrites
        _change(103, 4, "won", "30.00", 6),  # new bet
        _change(104, None, "won", "1.00", 7),  # no id: ignored
    ]
    got = apply_changes(spark.createDataFrame(ledger, LEDGER_SCHEMA), spark.createDataFrame(changes, CHANGES_SCHEMA))
    assert _norm(map(tuple, got.collect())) == _norm(brute_force_merge(ledger, changes).elements())


change_rows = st.lists(
    st.tuples(
        st.integers(100, 130),
        st.one_of(st.none(), st.integers(1, 6)),
        st.sampled_from(["won", "lost", "void"]),
        st.one_of(st.none(), st.sampled_from(["0.00", "5.50"])),
        st.integers(0, 3),
    ),
    max_size=12,
)


@settings(max_examples=15, deadline=None)
@given(change_rows)
def test_merge_properties(spark, raw):
    # change_id decides the rest of the row, so equal change ids are exact copies
    by_id = {}
    for cid, bet, status, returns, hour in raw:
        by_id.setdefault(cid, (cid, bet, status, returns, hour))
    changes = [_change(cid, bet, status, returns, hour) for cid, bet, status, returns, hour in [by_id[r[0]] for r in raw]]
    ledger = [_ledger_row(1, "pending", None, None), _ledger_row(2, "won", "20.00")]
    ldf = spark.createDataFrame(ledger, LEDGER_SCHEMA)
    cdf = spark.createDataFrame(changes, CHANGES_SCHEMA) if changes else spark.createDataFrame([], CHANGES_SCHEMA)
    once = apply_changes(ldf, cdf)
    assert _norm(map(tuple, once.collect())) == _norm(brute_force_merge(ledger, changes).elements())
    twice = apply_changes(once, cdf)
    assert _norm(map(tuple, twice.collect())) == _norm(map(tuple, once.collect()))


def test_split_changes_puts_each_row_in_one_set(spark):
    changes = [_change(1, None, "won", None, 1), _change(2, 5, "won", None, 1), _change(3, 6, "won", "1.00", 1)]
    valid, quarantined = split_changes(spark.createDataFrame(changes, CHANGES_SCHEMA))
    assert [r.change_id for r in valid.collect()] == [3]
    assert sorted((r.change_id, r.reason) for r in quarantined.collect()) == [(1, "missing_id"), (2, "missing_returns")]


def test_latest_change_counts_distinct_changes(spark):
    changes = [_change(1, 5, "won", "1.00", 1), _change(1, 5, "won", "1.00", 1), _change(2, 5, "lost", "0.00", 2)]
    row = latest_change_per_bet(spark.createDataFrame(changes, CHANGES_SCHEMA)).collect()[0]
    assert (row.change_id, row.change_count) == (2, 2)


def test_stake_mismatches(spark):
    ledger = spark.createDataFrame(
        [_ledger_row(1, "won", "1.00"), _ledger_row(2, "won", "1.00"), _ledger_row(3, "won", "1.00")], LEDGER_SCHEMA
    )
    day = dt.date(2024, 6, 1)
    when = dt.datetime(2024, 6, 1, 10)
    legs = spark.createDataFrame(
        [
            (1, 1, when, "Soccer", "A", "W", Decimal("6.00"), day),
            (1, 1, when, "Soccer", "A", "W", Decimal("6.00"), day),  # exact copy counts once
            (1, 2, when, "Soccer", "B", "W", Decimal("4.00"), day),
            (2, 1, when, "Soccer", "A", "W", Decimal("3.00"), day),
            (2, 2, when, "Soccer", "A", "W", None, day),
        ],
        LEGS_SCHEMA,
    )
    got = {r.id: (r.legs_stake, r.leg_count) for r in stake_mismatches(ledger, legs).collect()}
    assert got == {2: (Decimal("3.00"), 2), 3: (None, 0)}


def test_replay_by_day_resumes_at_the_first_unprocessed_day(spark):
    from wagerkit.plans.ledger import PROGRESS_PROPERTY, publish_ledger, replay_by_day
    from wagerkit.sinks.catalog import fresh_database
    from wagerkit.sinks.publish import table_properties

    def change(cid, bet, status, day, hour):
        return (cid, bet, dt.date(2024, 6, 9), status, Decimal("10.00"), Decimal("1.00"),
                dt.datetime(2024, 6, day, hour, tzinfo=dt.timezone.utc))

    ledger_rows = [_ledger_row(1, "pending", None, None), _ledger_row(2, "won", "20.00")]
    changes = [
        change(10, 1, "won", 10, 23),
        change(11, 1, "lost", 11, 0),  # next UTC day
        change(12, 3, "void", 11, 5),
        change(13, 2, "lost", 12, 1),
        change(13, 2, "lost", 12, 1),  # replay
        change(14, None, "won", 12, 2),
    ]
    ldf = spark.createDataFrame(ledger_rows, LEDGER_SCHEMA)
    cdf = spark.createDataFrame(changes, CHANGES_SCHEMA)
    target = f"{fresh_database(spark, 't_replay')}.ledger"
    publish_ledger(spark, ldf, target)
    first = replay_by_day(spark, target, cdf, stop_after=lambda day: True)
    assert first == [dt.date(2024, 6, 10)]
    assert table_properties(spark, target)[PROGRESS_PROPERTY] == "2024-06-10"
    rest = replay_by_day(spark, target, cdf)
    assert rest == [dt.date(2024, 6, 11), dt.date(2024, 6, 12)]
    assert replay_by_day(spark, target, cdf) == []
    assert _norm(map(tuple, spark.table(target).collect())) == _norm(map(tuple, apply_changes(ldf, cdf).collect()))


def test_a_replayed_day_writes_its_changes_and_not_the_ledger(spark):
    from wagerkit.plans.ledger import PROGRESS_PROPERTY, merge_changes, publish_ledger, replay_by_day
    from wagerkit.sinks.catalog import fresh_database
    from wagerkit.sinks.publish import old_versions, table_properties

    def change(cid, bet, status, day):
        return (cid, bet, dt.date(2024, 6, 9), status, Decimal("10.00"), None, dt.datetime(2024, 6, day, 5, tzinfo=dt.timezone.utc))

    ledger = spark.createDataFrame([_ledger_row(i, "won", "20.00") for i in (*range(500), 7)], LEDGER_SCHEMA)
    days = [change(1, 7, "lost", 10), change(2, 900, "won", 10), change(3, 7, "void", 11), change(4, 900, "lost", 12)]
    changes = spark.createDataFrame(days, CHANGES_SCHEMA)
    target = f"{fresh_database(spark, 't_replay_cost')}.ledger"
    publish_ledger(spark, ledger, target)

    class Stopped(Exception):
        pass

    def stop(day):
        if day.day == 11:
            raise Stopped

    with pytest.raises(Stopped):
        replay_by_day(spark, target, changes, stop_after=stop)
    # each merged day is shown at once, from the ledger as it was and the three changes written
    through_11 = apply_changes(ledger, changes.where("change_id < 4"))
    assert _norm(map(tuple, spark.table(target).collect())) == _norm(map(tuple, through_11.collect()))
    assert table_properties(spark, target)[PROGRESS_PROPERTY] == "2024-06-11"
    names = [r["tableName"] for r in spark.sql(f"SHOW TABLES IN {target.split('.')[0]} LIKE '*__version_*'").collect()]
    assert sorted(spark.table(f"{target.split('.')[0]}.{n}").count() for n in names) == [3, 501]
    assert old_versions(spark, target) == []  # the view still reads both

    assert replay_by_day(spark, target, changes) == [dt.date(2024, 6, 12)]
    everything = _norm(map(tuple, apply_changes(ledger, changes).collect()))
    assert _norm(map(tuple, spark.table(target).collect())) == everything
    merge_changes(spark, target, changes)
    assert _norm(map(tuple, spark.table(target).collect())) == everything


def test_incremental_merge_creates_a_missing_ledger_from_every_change(spark):
    from wagerkit.plans.ledger import incremental_merge
    from wagerkit.sinks.catalog import fresh_database

    changes = [_change(1, 5, "won", "1.00", 1), _change(2, 6, "lost", "0.00", 2), _change(3, None, "won", "1.00", 3)]
    cdf = spark.createDataFrame(changes, CHANGES_SCHEMA)
    target = f"{fresh_database(spark, 't_incr_missing')}.ledger"
    report = incremental_merge(spark, target, cdf)
    assert report.mark is None and report.rows_before == 0 and report.rows_after == 2
    assert sorted(r.id for r in spark.table(target).collect()) == [5, 6]
