"""Column expressions: every function here takes and returns ``Column`` objects."""

from wagerkit.functions.audit import AUDIT_COLUMNS, add_audit_columns, processing_stamp
from wagerkit.functions.categories import SPORT_RULES, categorise, keyword_category
from wagerkit.functions.numeric import percent_of_total, safe_ratio
from wagerkit.functions.text import clean_name, format_timestamp
from wagerkit.functions.time import day_of, lookback_start, typed_literal

__all__ = [
    "AUDIT_COLUMNS",
    "SPORT_RULES",
    "add_audit_columns",
    "categorise",
    "clean_name",
    "day_of",
    "format_timestamp",
    "keyword_category",
    "lookback_start",
    "percent_of_total",
    "processing_stamp",
    "safe_ratio",
    "typed_literal",
]
