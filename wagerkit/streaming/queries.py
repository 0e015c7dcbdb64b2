"""Streaming jobs run over a source namespace until every available row is processed.

Each call reads its tables as file streams, runs with ``availableNow`` (process what is
there, then stop), and returns the result table. Checkpoints live under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from wagerkit.session import run_id, shared_dir
from wagerkit.sinks.catalog import fresh_database
from wagerkit.sources.schemas import CHANGES_SCHEMA, LEGS_SCHEMA
from wagerkit.sources.tables import read_source, source_path
from wagerkit.streaming.sessions import session_stream, user_sessions


def read_stream(spark: SparkSession, source: str, table: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Table ``table`` of a folder namespace as a Parquet file stream with a declared schema.

    The stream watches the namespace folder for files named like the table, the same
    ``<root>/<name>.parquet`` layout the batch readers use.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", source_path("", table).lstrip("/"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source.rstrip("/"))


def _checkpoint(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/wagerkit-streams/{name}_{run_id()}/checkpoint"


def _output(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/wagerkit-streams/{name}_{run_id()}/table"


def _feed_schema(spark: SparkSession, source: str, table: str):
    """A feed's own column order (the retail feed differs), checked against the leg types."""
    actual = read_source(spark, source, table).schema
    declared = {f.name: f.dataType for f in LEGS_SCHEMA.fields}
    for f in actual.fields:
        if f.name in declared and declared[f.name] != f.dataType:
            raise TypeError(f"{table}.{f.name} is {f.dataType.simpleString()}")
    return actual


def streaming_user_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Sessions of all users, from a stream of events."""
    target = _output(spark, "user_sessions")
    events = read_stream(spark, source, "events", read_source(spark, source, "events").schema)
    session_stream(events, target, _checkpoint(spark, "user_sessions")).awaitTermination()
    return user_sessions(spark, target)
