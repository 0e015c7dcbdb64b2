"""Reading inputs: by logical name, with declared schemas, tolerant of damaged folders."""

from wagerkit.sources.routing import Environment, environment_label
from wagerkit.sources.sampling import sample_recent
from wagerkit.sources.schemas import CHANGES_SCHEMA, LEDGER_SCHEMA, LEGS_SCHEMA, SchemaMismatch, conform
from wagerkit.sources.tables import read_parquet, read_source, read_with_schema
from wagerkit.sources.union import union_by_name, union_by_position

__all__ = [
    "CHANGES_SCHEMA",
    "Environment",
    "LEDGER_SCHEMA",
    "LEGS_SCHEMA",
    "SchemaMismatch",
    "conform",
    "environment_label",
    "read_parquet",
    "read_source",
    "read_with_schema",
    "sample_recent",
    "union_by_name",
    "union_by_position",
]
