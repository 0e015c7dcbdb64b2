"""Writing outputs: overwrite, append and staged publishing with an atomic swap."""

from wagerkit.sinks.catalog import fresh_database, table_exists
from wagerkit.sinks.publish import (
    PublishCheckFailed,
    append_rows,
    overwrite_table,
    published_table,
    staged_publish,
)

__all__ = [
    "PublishCheckFailed",
    "append_rows",
    "fresh_database",
    "overwrite_table",
    "published_table",
    "staged_publish",
    "table_exists",
]
