"""The settled-bet ledger and its change feed.

Each change carries the full new state of one bet. Merging picks, per bet id, the change
with the greatest ``updated_ts`` (ties to the greater ``change_id``; exact replays are the
same change) and replaces or inserts that bet's ledger row whole, NULLs included. Changes
without an id are set aside. Nothing is ever deleted from the ledger.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wagerkit.functions.audit import add_audit_columns
from wagerkit.operators.filters import filter_after_mark
from wagerkit.operators.merge import assert_unique_keys, latest_per_key, upsert
from wagerkit.operators.projections import leading_columns as first_columns
from wagerkit.operators.quality import null_safe_condition
from wagerkit.session import quote_ident, quote_name, run_id
from wagerkit.sinks.catalog import fresh_database, table_exists
from wagerkit.sinks.publish import (
    READS_PROPERTY,
    STATE_PROPERTY,
    VERSION_TAG,
    PublishReport,
    append_rows,
    overwrite_table,
    published_rows,
    published_table,
    require_view,
    show_combined,
    table_properties,
    version_folder,
)
from wagerkit.sinks.ranges import merge_ranges, publish_ranges
from wagerkit.sources.schemas import LEDGER_SCHEMA
from wagerkit.sources.tables import is_path, read_source, source_path

log = logging.getLogger(__name__)

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]
CHANGE_ORDER = ("updated_ts", "change_id")
DEFAULT_MARK = dt.date(2024, 6, 8)
PROGRESS_PROPERTY = "wagerkit.replayed_through"
MERGED_DAY = "merged_day"
CHANGES_STAGING_TAG = "__changes_staging"

# Quarantine rules for the change feed as (reason, SQL condition that fails the row),
# checked in order; the first failing rule names the reason.
CHANGE_RULES: tuple[tuple[str, str], ...] = (
    ("missing_id", "id IS NULL"),
    ("missing_returns", "returns IS NULL"),
)


def _ledger(spark: SparkSession, source: str) -> DataFrame:
    return read_source(spark, source, "bet_ledger")


def _changes(spark: SparkSession, source: str) -> DataFrame:
    return read_source(spark, source, "ledger_changes")


# Pure transformations ---------------------------------------------------------------------


def winning_changes(changes: DataFrame) -> DataFrame:
    """Per non-NULL id, the latest change (max updated_ts, then max change_id), as ledger rows."""
    return latest_per_key(changes, ["id"], list(CHANGE_ORDER)).select(*LEDGER_COLUMNS)


def apply_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """The ledger after merging ``changes`` (see the module docstring)."""
    return upsert(ledger.select(*LEDGER_COLUMNS), winning_changes(changes), ["id"])


def latest_change_per_bet(changes: DataFrame) -> DataFrame:
    """Per id, its winning change (all change columns) and its count of distinct changes."""
    return latest_per_key(changes, ["id"], list(CHANGE_ORDER), count_distinct_of="change_id")


def split_changes(
    changes: DataFrame, rules: Sequence[tuple[str, str | Column]] = CHANGE_RULES
) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``reason``); every row lands in exactly one."""
    reason = None
    for name, condition in rules:
        failed = F.expr(condition) if isinstance(condition, str) else condition
        failed = F.coalesce(failed, F.lit(False))
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    tagged = changes.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return valid, quarantined


def settled_totals(ledger: DataFrame) -> DataFrame:
    """Bets, stake and returns per settlement date and status; NULL date is a key."""
    return ledger.groupBy("date", "status").agg(
        F.count(F.lit(1)).alias("bet_count"),
        F.sum("stake").alias("total_stake"),
        F.sum("returns").alias("total_returns"),
    )


def stake_mismatches(ledger: DataFrame, legs: DataFrame) -> DataFrame:
    """Ledger bets whose stake differs from the sum of their distinct legs' portions.

    Legs are de-duplicated on all columns first (exact copies count once). A bet with no
    legs, or only NULL portions, has ``legs_stake`` NULL and is reported too. Legs are dealt
    out by bet once; that serves the de-duplication, the sums and the join.
    """
    per_bet = (
        legs.where(F.col("bet_id").isNotNull())
        .repartition("bet_id")
        .distinct()
        .groupBy(F.col("bet_id").alias("id"))
        .agg(F.sum("bet_portion").alias("legs_stake"), F.count_distinct("leg_number").alias("leg_count"))
    )
    joined = ledger.select("id", F.col("stake").alias("ledger_stake")).join(per_bet, "id", "left")
    return joined.where(
        F.col("legs_stake").isNull() | (F.col("legs_stake") != F.col("ledger_stake"))
    ).select("id", "ledger_stake", "legs_stake", F.coalesce("leg_count", F.lit(0)).alias("leg_count"))


def utc_day(col: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def utc_day_range(col: str, day: dt.date) -> Column:
    """``col`` within UTC calendar day ``day``, as a half-open range of instants.

    Unlike a computed day, a plain range on the column reaches the Parquet scan as pushed
    filters, so each day's batch reads only the row groups that can hold that day.
    """
    start = dt.datetime.combine(day, dt.time(0), dt.timezone.utc)
    end = start + dt.timedelta(days=1)

    def instant(t: dt.datetime) -> Column:
        return F.lit(t.strftime("%Y-%m-%d %H:%M:%S+00:00")).cast("timestamp")

    c = F.col(col)
    return (c >= instant(start)) & (c < instant(end))


# Merge jobs -------------------------------------------------------------------------------


@dataclass(frozen=True)
class MergeReport:
    target: str
    rows_before: int
    rows_after: int
    changes_taken: int
    mark: object = None

    @property
    def row_delta(self) -> int:
        return self.rows_after - self.rows_before


def _row_count(spark: SparkSession, table: str) -> int:
    """Rows in ``table``: the count recorded at publish time, else a count (footers only)."""
    if not table_exists(spark, table):
        return 0
    recorded = published_rows(spark, table)
    return recorded if recorded is not None else spark.table(quote_name(table)).count()


IDS_PER_RANGE = 4_000_000


def publish_ledger(
    spark: SparkSession, rows: DataFrame, target: str, ids_per_range: int = IDS_PER_RANGE, **kwargs
) -> PublishReport:
    """Publish ledger rows by id range, about a million bets each.

    Bet ids rise with time, so a growing ledger gets new ranges rather than larger ones, and a
    batch of changes touches few of them.
    """
    return publish_ranges(rows, target, f"coalesce(id div {int(ids_per_range)}L, 0L)", order_by=["id"], **kwargs)


def keep_quarantined(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Add quarantined rows to ``table`` unless it holds them already, as it does when a
    merge is repeated. Rows compare on every column, NULL equal to NULL."""
    if table_exists(spark, table):
        known = spark.table(quote_name(table))
        rows = rows.join(known, null_safe_condition(rows, known, rows.columns), "left_anti")
    append_rows(rows, table)


def merge_changes(
    spark: SparkSession,
    target: str,
    changes: DataFrame,
    before_swap: Callable[[str], None] | None = None,
    properties: dict[str, str] | None = None,
    quarantine: str | None = None,
) -> MergeReport:
    """Merge a batch of changes into ledger ``target`` and publish the result atomically.

    1. Winning changes are written to the staging table ``<target>__changes_staging``
       (replacing whatever a stopped run left there), while the same pass counts the staged
       rows and the changes without an id; a staged id occurring twice raises and leaves
       the ledger unchanged.
    2. Changes without an id, when there are any, are added to ``quarantine`` (default
       ``<target>_quarantine``), which keeps those of earlier merges.
    3. The id ranges that staging touches are joined with it and written anew; the published
       version then lists them beside the unchanged ranges. The old version stays readable. A
       missing ledger is created.
    4. The staging table this run wrote is dropped.
    """
    rows_before = _row_count(spark, target)

    token = run_id()
    staging = f"{target}{CHANGES_STAGING_TAG}"
    seen = Observation(f"changes_{token}")
    observed = changes.observe(seen, F.count_if(F.col("id").isNull()).alias("no_id"))
    staged_count = Observation(f"staged_{token}")
    winners = winning_changes(observed).observe(staged_count, F.count(F.lit(1)).alias("rows"))
    winners.write.mode("overwrite").format("parquet").saveAsTable(staging)
    if int(seen.get["no_id"]):
        keep_quarantined(spark, changes.where(F.col("id").isNull()), quarantine or f"{target}_quarantine")
    try:
        staged = spark.table(quote_name(staging))
        assert_unique_keys(staged, ["id"])
        taken = int(staged_count.get["rows"])
        swap = {"before_swap": before_swap, "properties": properties}
        if table_exists(spark, target):
            report = merge_ranges(staged, target, lambda current: upsert(current, staged, ["id"]), **swap)
        else:
            report = publish_ledger(spark, staged, target, **swap)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(staging)}")  # written by this run
        raise
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(staging)}")  # written by this run
    return MergeReport(target, rows_before, report.rows, taken)


def ledger_mark(spark: SparkSession, target: str):
    """Newest non-NULL settlement date of ledger ``target``; None when missing or undated."""
    if not table_exists(spark, target):
        return None
    return spark.table(quote_name(target)).agg(F.max("date").alias("m")).collect()[0]["m"]


def incremental_merge(spark: SparkSession, target: str, changes: DataFrame, **kwargs) -> MergeReport:
    """Merge only changes dated strictly after the ledger's newest settlement date.

    The mark is read before anything is written; without a ledger (or a dated row) every
    change is taken. Changes dated on or before the mark are skipped even when they arrive
    late, so late re-grades are not applied by this load.
    """
    mark = ledger_mark(spark, target)
    report = merge_changes(spark, target, filter_after_mark(changes, "date", mark), **kwargs)
    return MergeReport(report.target, report.rows_before, report.rows_after, report.changes_taken, mark)


def change_days(changes: DataFrame) -> list[dt.date]:
    """UTC dates of ``updated_ts`` present in the feed, ascending (one small row per day)."""
    days = changes.select(utc_day("updated_ts").alias("d")).where(F.col("d").isNotNull()).distinct().orderBy("d")
    return [r["d"] for r in days.collect()]


def replay_by_day(
    spark: SparkSession,
    target: str,
    changes: DataFrame,
    stop_after: Callable[[dt.date], bool] | None = None,
) -> list[dt.date]:
    """Merge the feed into the ledger one UTC day of ``updated_ts`` at a time, in order.

    A day's merge writes only that day's winning changes, and the ledger's view then shows them
    in place of the rows they replace; so a day costs what its changes cost, however large the
    ledger is. Once the last day is merged the ledger is written anew as one plain version.

    Each merge publishes the day it completed as a property of the ledger, in the same swap
    as its rows, so a stopped replay resumes at the first unprocessed day. ``stop_after``
    lets a caller stop once a given day is done. Changes without an id go to
    ``<target>_quarantine``. Returns the days merged by this call.
    """
    require_view(spark, target)
    shown = table_properties(spark, target)
    done = shown.get(PROGRESS_PROPERTY)
    if READS_PROPERTY in shown:  # an earlier replay was stopped before it wrote the ledger anew
        publish_ledger(spark, spark.table(quote_name(target)), target, properties={PROGRESS_PROPERTY: done})
    days = [day for day in change_days(changes) if done is None or day > dt.date.fromisoformat(done)]
    if not days:
        return []
    if not table_exists(spark, target):
        publish_ledger(spark, spark.createDataFrame([], LEDGER_SCHEMA), target)
    no_id = changes.where(F.col("id").isNull() & (utc_day("updated_ts") >= F.lit(days[0])))
    if not no_id.isEmpty():
        keep_quarantined(spark, no_id, f"{target}_quarantine")

    base, merged = published_table(spark, target), _merged_days(spark, target)
    finished = []
    for day in days:
        winners = winning_changes(changes.where(utc_day_range("updated_ts", day)))
        winners.withColumn(MERGED_DAY, F.lit(day)).write.insertInto(merged)
        progress = {PROGRESS_PROPERTY: day.isoformat()}
        show_combined(spark, target, _replayed_rows(base, merged, day), [base, merged], progress)
        finished.append(day)
        if stop_after is not None and stop_after(day):
            break
    publish_ledger(spark, spark.table(quote_name(target)), target, properties=progress)
    return finished


def _merged_days(spark: SparkSession, target: str) -> str:
    """A new table for the winning changes of each day of a replay, kept like a version."""
    name = f"{target}{VERSION_TAG}{run_id()}"
    fields = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in LEDGER_SCHEMA.fields)
    spark.sql(
        f"CREATE TABLE {quote_name(name)} ({fields}, {MERGED_DAY} DATE) USING parquet PARTITIONED BY ({MERGED_DAY}) "
        f"LOCATION '{version_folder(spark, name)}' TBLPROPERTIES ('{STATE_PROPERTY}' = 'published')"
    )
    return name


def _replayed_rows(base: str, merged: str, through: dt.date) -> str:
    """SQL for the ledger ``base`` after the merges up to a day: per bet, the last day's row wins."""
    fields = ", ".join(quote_ident(c) for c in LEDGER_COLUMNS)
    rows = ", ".join(f"if(won IS NULL, b.{c}, won.{c}) AS {c}" for c in map(quote_ident, LEDGER_COLUMNS))
    return (
        f"SELECT {rows} FROM {quote_name(base)} b FULL OUTER JOIN "
        f"(SELECT id AS won_id, max(struct({MERGED_DAY}, {fields})) AS won FROM {quote_name(merged)} "
        f"WHERE {MERGED_DAY} <= DATE'{through}' GROUP BY id) ON b.id = won_id"
    )


# Jobs over a source namespace -------------------------------------------------------------


def changes_after_mark(spark: SparkSession, source: str, mark=DEFAULT_MARK) -> DataFrame:
    """Ledger changes dated strictly after ``mark`` (every change when ``mark`` is None)."""
    return filter_after_mark(_changes(spark, source), "date", mark)


def leading_columns(spark: SparkSession, source: str, n: int = 4) -> DataFrame:
    """The first ``n`` columns of the change feed, in table order."""
    return first_columns(_changes(spark, source), n)


def ledger_audit_stamp(
    spark: SparkSession, source: str, user: str = "system", run_ts: dt.datetime | None = None
) -> DataFrame:
    """Every ledger row with created/updated time and user appended."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return add_audit_columns(_ledger(spark, source), user=user, run_ts=run_ts)


def _existing_ledger(spark: SparkSession, source: str) -> DataFrame | None:
    """The ledger in ``source``, or None when it does not exist (other errors propagate)."""
    if is_path(source):
        try:
            return spark.read.parquet(source_path(source, "bet_ledger"))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err.getCondition() or "") or "Path does not exist" in str(err):
                return None
            raise
    name = f"{source}.bet_ledger"
    return spark.table(quote_name(name)) if table_exists(spark, name) else None


def ledger_high_water_mark(spark: SparkSession, source: str) -> DataFrame:
    """One row: the newest non-NULL settlement date, NULL when none or no ledger."""
    ledger = _existing_ledger(spark, source)
    if ledger is None:
        return spark.range(1).select(F.lit(None).cast("date").alias("mark"))
    return ledger.agg(F.max("date").alias("mark"))


def ledger_target_stats(spark: SparkSession, source: str) -> DataFrame:
    """Row count and settlement-date range of the ledger; a missing ledger counts as empty."""
    ledger = _existing_ledger(spark, source)
    if ledger is None:
        return spark.range(1).select(
            F.lit(0).cast("bigint").alias("row_count"),
            F.lit(None).cast("date").alias("min_date"),
            F.lit(None).cast("date").alias("max_date"),
        )
    return ledger.agg(
        F.count(F.lit(1)).alias("row_count"), F.min("date").alias("min_date"), F.max("date").alias("max_date")
    )


def ledger_latest_change_per_bet(spark: SparkSession, source: str) -> DataFrame:
    """Each bet's latest change and its number of distinct changes."""
    return latest_change_per_bet(_changes(spark, source))


def ledger_change_validation(
    spark: SparkSession, source: str, valid_table: str | None = None, quarantine_table: str | None = None
) -> DataFrame:
    """Quarantined change rows with their reason.

    Both sets are written under the names given (replacing those tables), the valid changes
    for the next step, the merge; a name left out gets a table in a fresh database. The
    quarantine table is returned.
    """
    valid, quarantined = split_changes(_changes(spark, source))
    if not (valid_table and quarantine_table):
        database = fresh_database(spark, "change_validation")
        valid_table = valid_table or f"{database}.ledger_changes_valid"
        quarantine_table = quarantine_table or f"{database}.ledger_changes_quarantine"
    overwrite_table(quarantined, quarantine_table)
    overwrite_table(valid, valid_table)
    return spark.table(quote_name(quarantine_table))


def settled_totals_after_changes(spark: SparkSession, source: str) -> DataFrame:
    """Bets, stake and returns per settlement date and status after merging the feed."""
    return settled_totals(apply_changes(_ledger(spark, source), _changes(spark, source)))


def ledger_leg_stake_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Ledger bets whose stake does not match the sum of their online legs' portions."""
    return stake_mismatches(_ledger(spark, source), read_source(spark, source, "bet_legs"))


def _working_ledger(spark: SparkSession, source: str, purpose: str) -> str:
    """Publish the source ledger, unchanged, as the target of a merge job in a fresh namespace."""
    target = f"{fresh_database(spark, purpose)}.bet_ledger"
    publish_ledger(spark, _ledger(spark, source), target)
    return target


def ledger_upsert(spark: SparkSession, source: str) -> DataFrame:
    """The ledger after merging the whole change feed by bet id."""
    target = _working_ledger(spark, source, "ledger_upsert")
    merge_changes(spark, target, _changes(spark, source))
    return spark.table(quote_name(target))


def ledger_incremental_upsert(spark: SparkSession, source: str) -> DataFrame:
    """The ledger after merging only changes dated after its newest settlement date."""
    target = _working_ledger(spark, source, "ledger_incremental")
    incremental_merge(spark, target, _changes(spark, source))
    return spark.table(quote_name(target))


def ledger_row_delta(spark: SparkSession, source: str) -> DataFrame:
    """Ledger rows before and after merging the change feed, and their difference."""
    target = _working_ledger(spark, source, "ledger_row_delta")
    report = merge_changes(spark, target, _changes(spark, source))
    return spark.range(1).select(
        F.lit(report.rows_before).cast("bigint").alias("rows_before"),
        F.lit(report.rows_after).cast("bigint").alias("rows_after"),
        F.lit(report.row_delta).cast("bigint").alias("row_delta"),
    )


def ledger_replay_backfill(spark: SparkSession, source: str) -> DataFrame:
    """The ledger after replaying the change feed one UTC day at a time."""
    target = _working_ledger(spark, source, "ledger_replay")
    replay_by_day(spark, target, _changes(spark, source))
    return spark.table(quote_name(target))
