"""File-name months, calendar keys and day differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_stem(name) -> Column:
    """The file name without a trailing ``.csv``."""
    return F.regexp_replace(_col(name), r"\.csv$", "")


def file_month(name) -> Column:
    """The last six of all digits in the file-name stem.

    ``SoldFeed07_202403_filled.csv`` gives ``202403``; a copy such as
    ``… 202512 (1).csv`` gives ``025121``, which falls outside any month range.
    """
    digits = F.regexp_replace(file_stem(name), "[^0-9]", "")
    return F.when(F.length(digits) >= 6,
                  F.substring(digits, -6, 6)).otherwise(digits)


def is_filled_file(name) -> Column:
    """Whether the stem marks a refilled file carrying two extra columns."""
    return F.coalesce(file_stem(name).contains("_filled"), F.lit(False))


def year_month(ts) -> Column:
    """Calendar month of a date or timestamp as ``yyyy-MM`` text."""
    return F.date_format(_col(ts), "yyyy-MM")


def floor_days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end``, floored (23:00→01:00 is 0, the
    reverse is -1)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def month_sequence(start_yyyymm: str, end_yyyymm: str) -> Column:
    """Array of every ``YYYYMM`` from start to end inclusive."""
    a = F.to_date(F.lit(start_yyyymm), "yyyyMM")
    b = F.to_date(F.lit(end_yyyymm), "yyyyMM")
    return F.transform(F.sequence(a, b, F.expr("INTERVAL 1 MONTH")),
                       lambda d: F.date_format(d, "yyyyMM"))
