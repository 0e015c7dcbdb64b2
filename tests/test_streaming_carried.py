"""Sessions and regrade alerts fed in several batches, out of order, restarted and replayed."""

# Events, ledger rows and changes are made up for the tests.

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal
from pathlib import Path
from wagerkit.streaming.sessions import session_stream, user_sessions

START = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
EVENTS = "user_id long, ts timestamp_ntz, value double"


def plain_sessions(events, gap=dt.timedelta(minutes=30)):
    found = []
    for user in {u for u, ts, _ in events if u is not None}:
        own = sorted((ts, v) for u, ts, v in events if u == user and ts is not None)
        for ts, value in own:
            if not found or found[-1][0] != user or ts > found[-1][2] + gap:
                found.append([user, ts, ts, 0, None])
            found[-1][2], found[-1][3] = ts, found[-1][3] + 1
            if value is not None:
                found[-1][4] = (found[-1][4] or 0) + value
    return {tuple(s) for s in found}


def feed(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder, schema):
    schema = spark.createDataFrame([], schema).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def forget_last_commit(checkpoint):
    """Make the stream take its last batch for unfinished, as after a crash at its end."""
    commits = Path(checkpoint, "commits")
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    for path in (last, commits / f".{last.name}.crc"):
        path.unlink(missing_ok=True)


def test_sessions_join_across_batches_restarts_and_replays(spark):
    chooser = random.Random(2)
    start = START.replace(tzinfo=None)
    minute = dt.timedelta(minutes=1)
    events = [(chooser.randrange(6), start + i * 7 * minute, chooser.choice([None, 1.0, 2.0])) for i in range(900)]
    events += [(1, start, None), (1, start, None), (None, start, 1.0), (2, None, 1.0)]
    events += [(9, start + 30 * minute * i, 1.0) for i in range(4)]  # exactly the gap apart
    # each batch holds a stretch of time; a tenth of its events come up to a day late
    order = sorted(events, key=lambda e: (e[1] or start) + (chooser.random() < 0.1) * chooser.random() * dt.timedelta(hours=23))
    folder, target, checkpoint = (tempfile.mkdtemp(prefix=f"sessions-{name}-") for name in ("in", "out", "state"))
    for i in range(0, len(order), 230):
        feed(spark, order[i : i + 230], EVENTS, folder)
        session_stream(stream(spark, folder, EVENTS), target, checkpoint).awaitTermination()
    expected = plain_sessions(events)
    assert {tuple(r) for r in user_sessions(spark, target).collect()} == expected
    assert spark.read.parquet(f"{target}/closed").count() > 0
    forget_last_commit(checkpoint)
    session_stream(stream(spark, folder, EVENTS), target, checkpoint).awaitTermination()
    assert {tuple(r) for r in user_sessions(spark, target).collect()} == expected
    # far too late, but still counted once
    feed(spark, [(3, start, 5.0)], EVENTS, folder)
    session_stream(stream(spark, folder, EVENTS), target, checkpoint).awaitTermination()
    assert {tuple(r) for r in user_sessions(spark, target).collect()} == plain_sessions([*events, (3, start, 5.0)])


def plain_alerts(ledger, changes):
    found = set()
    for bet in {c[1] for c in changes if c[1] is not None}:
        states = [(r[5], None, r[2], r[4]) for r in ledger if r[0] == bet]
        states += sorted({(c[6], c[0], c[3], c[5]) for c in changes if c[1] == bet})
        for i in range(2, len(states)):
            now, before = states[i], states[i - 1]
            earlier = any(s[2] == now[2] and s[0] >= now[0] - dt.timedelta(days=30) for s in states[: i - 1])
            if now[2] != before[2] and earlier:
                change = None if None in (now[3], before[3]) else now[3] - before[3]
                found.add((bet, now[1], before[2], now[2], change))
    return found
