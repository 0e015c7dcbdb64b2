"""User sessions kept current from a stream of events.

Sessions are summaries that can be merged: two belong together when the later begins at most
the allowed gap after the earlier ends. Every batch turns its events into such summaries and
merges them with the sessions still open. Those that no event on time can reach any more are
closed and not read again; the others are carried on to the next batch.

Each batch writes folders of its own, ``closed/batch_id=<n>`` and ``open/batch_id=<n>``, from its
events and the open sessions of the batch before, so a batch run again after a crash writes the
same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from wagerkit.streaming.jobs import start_batches
from wagerkit.streaming.tables import read_folder

GAP_MINUTES, LATE_HOURS = 30, 24
SESSION_SCHEMA = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, event_count bigint, total_value double"


def _minutes(count: int) -> F.Column:
    return F.make_dt_interval(mins=F.lit(count))


def event_spans(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Events of a user within one stretch of the clock as long as the gap, as one session each.

    Such events always share a session. Adding them up before the shuffle leaves a user with
    any number of events at most one row per stretch.
    """
    usable = events.where("user_id IS NOT NULL AND ts IS NOT NULL")
    stretch = F.window("ts", f"{gap_minutes} minutes")
    return usable.groupBy("user_id", stretch).agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
        F.sum("value").alias("total_value"),
    ).drop("window")


def merge_sessions(parts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Join sessions of a user that are at most ``gap_minutes`` apart."""
    turn = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(turn.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("session_start") > reached + _minutes(gap_minutes), F.lit(True))
    numbered = parts.withColumn("begins", begins.cast("int")).withColumn("number", F.sum("begins").over(turn))
    merged = numbered.groupBy("user_id", "number").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
        F.sum("total_value").alias("total_value"),
    )
    return merged.drop("number")


def session_stream(
    events: DataFrame,
    target: str,
    checkpoint: str,
    gap_minutes: int = GAP_MINUTES,
    late_hours: int = LATE_HOURS,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the sessions of a stream of events (user_id, ts, value) current below ``target``.

    An event that arrives up to ``late_hours`` after a newer one still joins its session, and
    may join two into one. One that arrives later is kept too: :func:`user_sessions` merges it
    when the sessions are read.
    """
    spark = events.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        parts = event_spans(batch, gap_minutes)
        carried = read_folder(spark, f"{target}/open/batch_id={batch_id - 1}")
        if carried is not None:
            parts = parts.unionByName(carried)
        landed = f"{target}/merged/batch_id={batch_id}"
        merge_sessions(parts, gap_minutes).write.mode("overwrite").parquet(landed)
        merged = spark.read.parquet(landed)
        newest = merged.agg(F.max("session_end")).first()[0]
        done = F.col("session_end") < F.lit(newest) - _minutes(gap_minutes + 60 * late_hours)
        merged.where(done).write.mode("overwrite").parquet(f"{target}/closed/batch_id={batch_id}")
        merged.where(~F.coalesce(done, F.lit(False))).write.mode("overwrite").parquet(f"{target}/open/batch_id={batch_id}")

    return start_batches(events, apply, checkpoint, "append", available_now, "user_sessions")


def user_sessions(spark: SparkSession, target: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """All sessions so far: user_id, session_start, session_end, event_count, total_value."""
    schema = spark.createDataFrame([], SESSION_SCHEMA).schema
    carried = read_folder(spark, f"{target}/open")
    if carried is None:
        return spark.createDataFrame([], schema)
    last = carried.agg(F.max("batch_id")).first()[0]
    if last is None:  # batches without any session
        return spark.createDataFrame([], schema)
    still_open = carried.where(F.col("batch_id") == last)
    closed = read_folder(spark, f"{target}/closed", still_open.schema)
    return merge_sessions(closed.unionByName(still_open).drop("batch_id"), gap_minutes).select(*schema.names)
