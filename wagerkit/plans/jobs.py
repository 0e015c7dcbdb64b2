"""Scheduled jobs: publish under the environment's namespace, refresh or load incrementally.

Every job resolves its namespaces through :class:`wagerkit.sources.routing.Environment`:
an explicit argument wins, then the Spark configuration the job was launched with, then a
default. Outputs are published by staged full refresh, so readers never see a half-written
table.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerkit.functions.time import typed_literal
from wagerkit.operators.merge import upsert
from wagerkit.plans.channels import CHANNELS, LEG_COLUMNS, bets_of_channels
from wagerkit.plans.summary import (
    DEFAULT_AS_OF,
    SUMMARY_KEYS,
    group_legs,
    refresh_summary,
)
from wagerkit.session import quote_name, run_id, shared_dir
from wagerkit.sinks.catalog import table_exists
from wagerkit.sinks.publish import overwrite_table, staged_publish, table_properties
from wagerkit.sinks.ranges import merge_ranges, publish_ranges
from wagerkit.sources.routing import Environment

log = logging.getLogger(__name__)

SUMMARY_TABLE = "betting_summary"
LOADED_THROUGH = "wagerkit.loaded_through"
GROUP_KEYS = list(SUMMARY_KEYS)

# The all-time summary is kept by placement week, counted from 1970; groups without a time share one number.
PLACEMENT_WEEK = "coalesce(unix_date(to_date(bet_date)) div 7, -1000000)"


def _environment(spark: SparkSession, source: str | None, catalog=None, schema=None, source_catalog=None) -> Environment:
    """Resolve the environment and create its output namespace when the catalog lacks it.

    Without ``source`` the inputs' namespace comes from the job settings.

    A namespace the catalog already knows is used as it is. One it lacks gets a folder of
    its own under the shared folder: a session-scoped catalog forgets its tables while
    their files stay, and a fresh folder keeps those files from clashing with new tables.
    """
    env = Environment.resolve(spark, catalog, schema, source_catalog if source_catalog is not None else source)
    if not spark.catalog.databaseExists(env.namespace):
        env.ensure_namespace(f"{shared_dir(spark)}/wagerkit-warehouse/{env.namespace}_{run_id()}.db")
    log.info("environment %s: outputs in %s, sources in %s", env.label, env.namespace, env.source_catalog)
    return env


def betting_summary_refresh(
    spark: SparkSession,
    source: str | None = None,
    as_of: dt.date | str | None = DEFAULT_AS_OF,
    run_ts: dt.datetime | None = None,
    user: str = "system",
    catalog: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Build the 30-day summary, check it, publish it under the environment, report on it.

    Returns the published table. The run's reports (before/after statistics, NULL check,
    totals, top sports, newest rows, row delta) are logged.
    """
    env = _environment(spark, source, catalog, schema)
    target = env.table_name(SUMMARY_TABLE)
    run = refresh_summary(spark, env.read_source("bet_legs"), target, as_of, run_ts, user)
    log.info("summary totals: %s", run.totals.collect())
    log.info("rows after minus rows before: %s", run.row_delta)
    # Both reports are bounded (10 and 20 rows).
    log.info("top sports by bets: %s", run.top_sports.collect())
    log.info("newest summary rows: %s", run.newest.collect())
    return spark.table(quote_name(target))


# Incremental summary ---------------------------------------------------------------------


def touched_groups(all_legs: DataFrame, new_legs: DataFrame) -> DataFrame:
    """Summary rows recomputed from ``all_legs`` for every placement time in ``new_legs``.

    Times match NULL-safely, so NULL-time groups are recomputed too. The touched time range
    (one aggregate row) is applied first as a plain range filter, which reaches the scan of
    ``all_legs`` as a pushed filter. Non-NULL times then go through a semi-join (broadcast
    by adaptive execution when the touched set is small); NULL-time legs are taken with a
    filter instead, so they never pile onto one join task.
    """
    ts = "bet_placed_local_ts"
    bounds = new_legs.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi"), F.count_if(F.col(ts).isNull()).alias("nulls"))
    lo, hi, nulls = bounds.collect()[0]
    parts = []
    if lo is not None:
        window = F.col(ts).between(typed_literal(lo, "timestamp_ntz"), typed_literal(hi, "timestamp_ntz"))
        times = new_legs.where(F.col(ts).isNotNull()).select(F.col(ts).alias("__t")).distinct()
        candidates = all_legs.where(window)
        parts.append(candidates.join(times, candidates[ts] == times["__t"], "left_semi"))
    if nulls:
        parts.append(all_legs.where(F.col(ts).isNull()))
    if not parts:
        return group_legs(all_legs.limit(0))
    picked = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return group_legs(picked)


def merge_touched_groups(
    spark: SparkSession,
    target: str,
    all_legs: DataFrame,
    mark_col: str = "load_date",
    before_swap=None,
    from_mark: bool = False,
) -> dict:
    """Upsert into summary ``target`` the groups touched by legs loaded after its mark.

    The mark (last load date included) is a property of the published target, written in
    the same swap as the rows, so a second run with no new legs changes nothing. Group keys
    match NULL-safely, so groups with NULL keys are replaced, never duplicated. Only the placement
    weeks of those legs are read and written anew. With
    ``from_mark`` the mark's own day is taken again, for sources that may still have added to
    it after the last load; recomputing a group twice is harmless.
    """
    props = table_properties(spark, target)
    mark = props.get(LOADED_THROUGH)
    new_legs = all_legs
    if mark is not None:
        day = typed_literal(mark, "date")
        new_legs = all_legs.where(F.col(mark_col) >= day if from_mark else F.col(mark_col) > day)
    newest = new_legs.agg(F.max(mark_col).alias("m")).collect()[0]["m"]
    if newest is None:
        return {"target": target, "mark": mark, "groups": 0}
    recomputed = touched_groups(all_legs, new_legs)
    report = merge_ranges(
        new_legs.select(F.col("bet_placed_local_ts").alias("bet_date")),
        target,
        lambda current: upsert(current, recomputed, GROUP_KEYS, null_safe=True),
        before_swap=before_swap,
        properties={LOADED_THROUGH: newest.isoformat()},
    )
    return {"target": target, "mark": mark, "loaded_through": newest, "rows": report.rows}


def publish_all_time_summary(spark: SparkSession, legs: DataFrame, target: str, through: dt.date | None = None) -> None:
    """Full rebuild of the all-time summary from ``legs`` (optionally up to a load date)."""
    rows = legs if through is None else legs.where(F.col("load_date") <= typed_literal(through, "date"))
    newest = through or rows.agg(F.max("load_date").alias("m")).collect()[0]["m"]
    props = {LOADED_THROUGH: newest.isoformat()} if newest is not None else {}
    publish_ranges(group_legs(rows), target, PLACEMENT_WEEK, ["bet_date"], properties=props)


def summary_load_mode(
    spark: SparkSession,
    source: str | None = None,
    catalog: str | None = None,
    schema: str | None = None,
    source_catalog: str | None = None,
    refresh: bool | str | None = None,
) -> DataFrame:
    """Job entry point: full rebuild (``refresh`` true) or incremental load of the summary.

    ``refresh`` comes from the argument, else the ``wagerkit.refresh`` setting, else false.
    Both modes maintain the all-time summary of raw groups: a rebuild recomputes every
    group; an incremental load recomputes only groups touched by legs loaded since the
    last run. A missing target is always built in full. Returns the published table.
    """
    if refresh is None:
        refresh = spark.conf.get("wagerkit.refresh", "false")
    if isinstance(refresh, str):
        refresh = refresh.strip().lower() in ("true", "1", "yes")
    env = _environment(spark, source, catalog, schema, source_catalog)
    target = env.table_name(f"{SUMMARY_TABLE}_all_time")
    legs = env.read_source("bet_legs")
    if refresh or not table_exists(spark, target):
        log.info("full rebuild of %s", target)
        publish_all_time_summary(spark, legs, target)
    else:
        log.info("incremental load of %s", target)
        merge_touched_groups(spark, target, legs, from_mark=True)
    return spark.table(quote_name(target)).select(*GROUP_KEYS, "bet_count", "total_stake")


def routed_ledger_publish(
    spark: SparkSession,
    source: str | None = None,
    catalog: str | None = None,
    schema: str | None = None,
    source_catalog: str | None = None,
) -> DataFrame:
    """Read ``bet_ledger`` from the shared sources and publish it as ``catalog.schema.bet_ledger``."""
    env = _environment(spark, source, catalog, schema, source_catalog)
    target = env.table_name("bet_ledger")
    staged_publish(env.read_source("bet_ledger"), target)
    log.info("published %s for environment %s", target, env.label)
    return spark.table(quote_name(target))


# Channel -> (schema, table) of its leg feed in the shared source catalog.
FEED_TABLES = {
    "online": ("sportsbook", "bet_legs"),
    "retail": ("sportsbook_retail", "gameplay_legs"),
    "canada": ("sportsbook_can", "bet_legs"),
}


def all_channel_bets_refresh(
    spark: SparkSession,
    source: str | None = None,
    catalog: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Publish one row per bet of all channels as ``all_channel_bets``.

    Each feed is read from its own schema of the source catalog. Legs without a bet id go to
    ``all_channel_bets_quarantine`` with their channel. Returns the published table.
    """
    env = _environment(spark, source, catalog, schema)
    target = env.table_name("all_channel_bets")
    feeds = {label: env.read_feed(*FEED_TABLES[label], file_name=CHANNELS[label]) for label in CHANNELS}
    unknown = None
    for label, legs in feeds.items():
        rows = legs.where(F.col("bet_id").isNull()).select(F.lit(label).alias("channel"), *LEG_COLUMNS)
        unknown = rows if unknown is None else unknown.unionByName(rows)
    overwrite_table(unknown, f"{target}_quarantine")
    staged_publish(bets_of_channels(feeds), target)
    return spark.table(quote_name(target))
