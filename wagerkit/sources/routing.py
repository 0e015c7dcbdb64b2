"""Environment routing: logical table names to catalog names for dev, qa and prd.

Settings come from an explicit argument, else the Spark configuration the job was started
with, else a default. Outputs go to ``catalog.schema.<table>``; inputs come from a shared
source namespace that every environment reads.

Stock Spark has one catalog (``spark_catalog``). When the named catalog is not configured
(``spark.sql.catalog.<name>`` unset) catalog and schema fold into one database
``<catalog>__<schema>``, so writes under one catalog stay invisible under another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wagerkit.session import active_session, quote_name
from wagerkit.sources.tables import is_path, read_source

# Job-setting keys read from the Spark configuration.
CATALOG_KEY = "wagerkit.catalog"
SCHEMA_KEY = "wagerkit.schema"
SOURCE_CATALOG_KEY = "wagerkit.source_catalog"

DEFAULT_CATALOG = "sandbox"
DEFAULT_SCHEMA = "betting"
DEFAULT_SOURCE_CATALOG = "core"


def environment_label(catalog: str) -> str:
    """``qa`` for ``qa_*``; ``prd`` for ``projects`` or ``prd_*``; ``dev`` for anything else."""
    if catalog.startswith("qa_"):
        return "qa"
    if catalog == "projects" or catalog.startswith("prd_"):
        return "prd"
    return "dev"


def _setting(spark: SparkSession, explicit: str | None, key: str, default: str) -> str:
    if explicit is not None:
        return explicit
    value = spark.conf.get(key, None)
    return value if value else default


@dataclass(frozen=True)
class Environment:
    """Resolved output namespace and source namespace of one job run."""

    spark: SparkSession
    catalog: str
    schema: str
    source_catalog: str

    @classmethod
    def resolve(
        cls,
        spark: SparkSession | None = None,
        catalog: str | None = None,
        schema: str | None = None,
        source_catalog: str | None = None,
    ) -> Environment:
        """Resolve settings; raises ``RuntimeError`` when no session is given or active."""
        session = active_session(spark)
        return cls(
            session,
            _setting(session, catalog, CATALOG_KEY, DEFAULT_CATALOG),
            _setting(session, schema, SCHEMA_KEY, DEFAULT_SCHEMA),
            _setting(session, source_catalog, SOURCE_CATALOG_KEY, DEFAULT_SOURCE_CATALOG),
        )

    @property
    def label(self) -> str:
        return environment_label(self.catalog)

    def _resolved(self, catalog: str, schema: str) -> str:
        configured = catalog == "spark_catalog" or self.spark.conf.get(f"spark.sql.catalog.{catalog}", None)
        return f"{catalog}.{schema}" if configured else f"{catalog}__{schema}"

    @property
    def namespace(self) -> str:
        """The output namespace as Spark resolves it (two parts, or one folded database)."""
        return self._resolved(self.catalog, self.schema)

    def table_name(self, table: str) -> str:
        """Qualified output name of logical table ``table``."""
        return f"{self.namespace}.{table}"

    def ensure_namespace(self, location: str | None = None) -> str:
        """Create the output namespace if missing; optionally at ``location``."""
        where = f" LOCATION '{location}'" if location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(self.namespace)}{where}")
        return self.namespace

    def read_source(self, table: str) -> DataFrame:
        """Read logical input ``table`` from the shared source namespace."""
        return read_source(self.spark, self.source_catalog, table)

    def read_feed(self, schema: str, table: str, file_name: str | None = None) -> DataFrame:
        """Read ``table`` from one schema of the source catalog.

        A source folder has no schemas; there the table is ``file_name`` (default ``table``).
        """
        if is_path(self.source_catalog):
            return self.read_source(file_name or table)
        return read_source(self.spark, self._resolved(self.source_catalog, schema), table)
