"""Publishing tables.

Parquet tables in Spark's session catalog support neither ``CREATE OR REPLACE TABLE`` nor
``MERGE``, and a table cannot be overwritten while a query reads it. Staged publishing
therefore writes every version to a table of its own (``<name>__version_<run>``) behind a view
under the public name:

1. rows are written once, into the new version, and counted during the write;
2. the new version is checked: the rows read back must equal the rows written, plus an
   optional expected count and caller checks;
3. the view is pointed at it with ``CREATE OR REPLACE VIEW`` -- one catalog operation, so
   readers see the old rows or the new rows, never a mix.

Published versions are never removed here, so readers of an old one are not disturbed;
:func:`old_versions` lists those that may be dropped. A version that fails its checks is
dropped by the run that wrote it. A run notes its staging with the public name before it
writes, so the next run drops the staging of one that was stopped. Version tables do not own
their files: dropping one removes no data, and its folder (:func:`version_folder`) is left to
whoever looks after the storage. One writer per name is assumed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wagerkit.session import quote_name, run_id

VERSION_PROPERTY = "wagerkit.version"
ROWS_PROPERTY = "wagerkit.rows"
STATE_PROPERTY = "wagerkit.state"
STAGING_PROPERTY = "wagerkit.staging"
READS_PROPERTY = "wagerkit.reads"
VERSION_TAG = "__version_"


class PublishCheckFailed(RuntimeError):
    """Staged rows failed a check; the published table was left as it was."""


@dataclass(frozen=True)
class PublishReport:
    target: str
    version: str
    rows: int


def split_name(name: str) -> tuple[str, str]:
    db, _, table = name.rpartition(".")
    return db, table


def _qualify(db: str, table: str) -> str:
    return f"{db}.{table}" if db else table


def _escape(text: str) -> str:
    return str(text).replace("\\", "\\\\").replace("'", "\\'")


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Properties of table or view ``name``; empty when it does not exist."""
    if not spark.catalog.tableExists(name):
        return {}
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}").collect()}


def published_table(spark: SparkSession, name: str) -> str:
    """The table that holds the rows behind ``name``.

    For a name published by :func:`staged_publish` (a view) this is its current version; for
    a plain table it is ``name`` itself.
    """
    version = table_properties(spark, name).get(VERSION_PROPERTY)
    if version:
        db, _ = split_name(name)
        return _qualify(db, version)
    return name


def published_rows(spark: SparkSession, name: str) -> int | None:
    """Row count recorded when ``name`` was last published; None when not recorded."""
    value = table_properties(spark, name).get(ROWS_PROPERTY)
    return int(value) if value is not None else None


def _versions(spark: SparkSession, target: str, state: str) -> list[str]:
    """Versions of ``target`` in a state, except those its view reads."""
    db, table = split_name(target)
    shown = table_properties(spark, target)
    current = {shown.get(VERSION_PROPERTY), *shown.get(READS_PROPERTY, "").split(",")}
    listed = spark.sql(f"SHOW TABLES{f' IN {quote_name(db)}' if db else ''} LIKE '{table}{VERSION_TAG}*'").collect()
    names = [_qualify(db, r["tableName"]) for r in listed if r["tableName"] not in current]
    return sorted(n for n in names if table_properties(spark, n).get(STATE_PROPERTY) == state)


def table_folder(spark: SparkSession, target: str, suffix: str) -> str:
    """A folder beside the tables of ``target``'s database, named after it."""
    database, table = split_name(target)
    database = database or spark.catalog.currentDatabase()
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table}{suffix}"


def version_folder(spark: SparkSession, version: str) -> str:
    """Where the files of a version of a staged publish lie."""
    target, _, run = version.rpartition(VERSION_TAG)
    return f"{table_folder(spark, target, '__versions')}/{run}"


def begin_staging(spark: SparkSession, target: str, staging: str) -> None:
    """Drop what a stopped run staged for ``target``, and note ``staging`` in its place.

    A target that was never published has no view to note it with; its leftovers are looked up.
    """
    published = table_properties(spark, target)
    left = [published[STAGING_PROPERTY]] if STAGING_PROPERTY in published else []
    for name in left if published else leftover_staging(spark, target):
        if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE {quote_name(name)}")  # the files stay: the table does not own them
    if published:
        spark.sql(f"ALTER VIEW {quote_name(target)} SET TBLPROPERTIES ('{STAGING_PROPERTY}' = '{_escape(staging)}')")


def leftover_staging(spark: SparkSession, target: str) -> list[str]:
    """Versions of ``target`` that a stopped run wrote but never published."""
    return _versions(spark, target, "staged")


def old_versions(spark: SparkSession, target: str) -> list[str]:
    """Earlier published versions of ``target``, for whoever decides when to drop them."""
    return _versions(spark, target, "published")


def overwrite_table(df: DataFrame, name: str, partition_by: Sequence[str] | None = None) -> str:
    """Create table ``name`` or replace all of its rows and its schema with ``df``.

    A Parquet overwrite in Spark's catalog replaces the schema as well, so no option is
    needed for a schema change. ``df`` must not read from ``name`` itself; use
    :func:`staged_publish` for that.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return name


def append_rows(df: DataFrame, name: str) -> str:
    """Append ``df`` to ``name``, keeping every earlier row; creates the table if missing.

    A published name is a view, which cannot take rows, so the rows go to the table behind
    it. Columns are matched by name, in the target's order.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        df.write.format("parquet").saveAsTable(name)
        return name
    target = published_table(spark, name)
    cols = spark.table(quote_name(target)).columns
    if target != name:  # the count recorded at publish time no longer holds
        spark.sql(f"ALTER VIEW {quote_name(name)} UNSET TBLPROPERTIES IF EXISTS ('{ROWS_PROPERTY}')")
    df.select(*[F.col(f"`{c}`") for c in cols]).write.insertInto(target)
    return target


def replace_partitions(df: DataFrame, name: str) -> None:
    """Write ``df`` into partitioned table ``name``, replacing exactly the partitions it holds.

    Whatever lies in those partitions' folders goes, registered in the catalog or not. The
    session's overwrite mode is set for this write only.
    """
    spark, mode = df.sparkSession, "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    cols = spark.table(quote_name(name)).columns
    spark.conf.set(mode, "dynamic")
    try:
        df.select(*[F.col(f"`{c}`") for c in cols]).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(mode, before)


def set_state(spark: SparkSession, table: str, state: str) -> None:
    spark.sql(f"ALTER TABLE {quote_name(table)} SET TBLPROPERTIES ('{STATE_PROPERTY}' = '{state}')")


def staged_publish(
    df: DataFrame,
    target: str,
    expected_rows: int | None = None,
    checks: Sequence[Callable[[DataFrame], None]] = (),
    partition_by: Sequence[str] | None = None,
    before_swap: Callable[[str], None] | None = None,
    properties: dict[str, str] | None = None,
    columns: Sequence[str] | None = None,
) -> PublishReport:
    """Publish ``df`` as ``target`` by staged full refresh (see the module docstring).

    ``expected_rows`` is compared with the count taken while staging is written; each
    callable in ``checks`` receives the staged rows and raises to stop the publish.
    ``before_swap`` is called with the staging name just before the swap (a hook for
    stopping a run at that point). ``properties`` are stored on the published view in the
    same catalog operation as the swap (for example a job's progress marker). ``columns``
    limits what the public view shows (bookkeeping columns stay behind it). On any
    failure ``target`` keeps its old rows. A plain table under the public name is refused; see
    :func:`put_behind_view`.
    """
    spark = df.sparkSession
    require_view(spark, target)
    staging = f"{target}{VERSION_TAG}{run_id()}"
    begin_staging(spark, target, staging)

    counter = Observation(f"staging_rows_{run_id()}")
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.observe(counter, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.option("path", version_folder(spark, staging)).saveAsTable(staging)
    set_state(spark, staging, "staged")
    rows = int(counter.get["rows"])

    try:
        readable = spark.table(quote_name(staging)).count()
        if readable != rows:
            raise PublishCheckFailed(f"wrote {rows} rows but staging reads back {readable}")
        if expected_rows is not None and rows != expected_rows:
            raise PublishCheckFailed(f"staging holds {rows} rows, expected {expected_rows}")
        for check in checks:
            check(spark.table(quote_name(staging)))
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(staging)}")  # written by this run
        raise
    if before_swap is not None:
        before_swap(staging)

    return record_published(spark, target, staging, rows, properties, columns)


def record_published(
    spark: SparkSession,
    target: str,
    version: str,
    rows: int,
    properties: dict[str, str] | None = None,
    columns: Sequence[str] | None = None,
) -> PublishReport:
    """Make the checked ``version`` of ``rows`` rows what readers of ``target`` see."""
    set_state(spark, version, "published")
    show_version(spark, target, version, {**(properties or {}), ROWS_PROPERTY: str(rows)}, columns)
    return PublishReport(target, version, rows)


def show_version(
    spark: SparkSession, target: str, version: str, properties: dict[str, str], columns: Sequence[str] | None = None
) -> None:
    """Point the view ``target`` at ``version`` in one catalog operation."""
    shown = ", ".join(f"`{c}`" for c in columns) if columns else "*"
    properties = {**properties, VERSION_PROPERTY: split_name(version)[1]}
    _replace_view(spark, target, f"SELECT {shown} FROM {quote_name(version)}", properties)


def show_combined(
    spark: SparkSession, target: str, select: str, reads: Sequence[str], properties: dict[str, str]
) -> None:
    """Point the view ``target`` at the rows of SQL query ``select`` in one catalog operation.

    ``reads`` names the versions that the query reads; while it is shown they don't count as old.
    """
    noted = ",".join(split_name(version)[1] for version in reads)
    _replace_view(spark, target, select, {**properties, READS_PROPERTY: noted})


def _replace_view(spark: SparkSession, target: str, select: str, properties: dict[str, str]) -> None:
    listed = ", ".join(f"'{_escape(k)}' = '{_escape(v)}'" for k, v in properties.items())
    spark.sql(f"CREATE OR REPLACE VIEW {quote_name(target)} TBLPROPERTIES ({listed}) AS {select}")


def _is_plain_table(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW"


def require_view(spark: SparkSession, target: str) -> None:
    if _is_plain_table(spark, target):
        raise ValueError(f"{target} is a plain table; call put_behind_view once before publishing to it")


def put_behind_view(spark: SparkSession, name: str) -> str:
    """Turn plain table ``name`` into the first version behind a view of that name.

    The name is missing for a moment between the two catalog operations, so this is a step of
    its own, to be run while nobody reads the table. Returns the version's name.
    """
    if not _is_plain_table(spark, name):
        raise ValueError(f"{name} is not a plain table")
    version = f"{name}{VERSION_TAG}{run_id()}"
    spark.sql(f"ALTER TABLE {quote_name(name)} RENAME TO {quote_name(version)}")
    set_state(spark, version, "published")
    show_version(spark, name, version, {})
    return version
