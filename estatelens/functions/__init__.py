"""Column expressions: parsing, calendar keys, ratios and percentages.

Everything here builds ``pyspark.sql.Column`` objects from built-in functions,
so it stays inside whole-stage code generation.
"""

from estatelens.functions.parsing import (
    is_missing, not_missing, parse_number, parse_date, parse_calendar_date,
    clean_text,
)
from estatelens.functions.calendar import (
    file_month, file_stem, is_filled_file, year_month, floor_days_between,
    month_sequence,
)
from estatelens.functions.arith import (
    safe_ratio, pct, nan_to_null, lit_false_if_absent,
)

__all__ = [
    "is_missing", "not_missing", "parse_number", "parse_date",
    "parse_calendar_date", "clean_text", "file_month", "file_stem",
    "is_filled_file", "year_month", "floor_days_between", "month_sequence",
    "safe_ratio", "pct", "nan_to_null", "lit_false_if_absent",
]
