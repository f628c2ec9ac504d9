"""Parsing rules for extract text.

Extract fields arrive as text exactly as a CSV read gives them. These
expressions type them without Python UDFs:

* a value is *missing* when it is null or, trimmed, one of ``MISSING_TOKENS``;
* a *number* is an optionally signed decimal with optional exponent, or a
  signed ``inf``/``infinity``; anything else (``1,200``, ``$5``, ``12d``,
  ``NaN``) is null, so a later comparison never sees NaN;
* a *date* is ``YYYY-MM-DD`` optionally followed by ``T`` or a space and
  ``hh:mm[:ss[.fraction]]``, optionally ending in ``Z``; it must be a real
  calendar date and time with a year from 1677 to 2262 and is returned as a
  zone-less timestamp, never shifted.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelens.fields import MISSING_TOKENS

WHITESPACE = " \t\n\r\f\v"
#: A whole value that is missing. One look at its first letters rules most values out.
MISSING_PATTERN = rf"\A[{WHITESPACE}]*+(?:{'|'.join(map(re.escape, MISSING_TOKENS))})[{WHITESPACE}]*+\z"

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"^[+-]?(inf|infinity)$"
DATE_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?Z?$")
CALENDAR_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

MIN_YEAR = 1677
MAX_YEAR = 2262


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """The value with surrounding white space removed."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def is_missing(c) -> Column:
    """True when the value is null or a missing-value token; never null."""
    c = _col(c)
    return c.isNull() | c.rlike(MISSING_PATTERN)


def not_missing(c) -> Column:
    return ~is_missing(c)


def parse_number(c) -> Column:
    """Text to double by the number rule; unparseable text becomes null."""
    t = clean_text(c)
    return (F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
            .when(F.lower(t).rlike(INFINITY_PATTERN),
                  F.when(t.startswith("-"), F.lit(float("-inf")))
                  .otherwise(F.lit(float("inf")))))


def parse_date(c) -> Column:
    """Text to timestamp_ntz by the date rule; anything else becomes null."""
    t = clean_text(c)
    ts = F.regexp_replace(t, "Z$", "").try_cast("timestamp_ntz")
    yr = F.year(ts)
    return F.when(t.rlike(DATE_PATTERN) & yr.between(MIN_YEAR, MAX_YEAR), ts)


def parse_calendar_date(c) -> Column:
    """The first ten characters as a real ``YYYY-MM-DD`` date, else null."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(CALENDAR_DATE_PATTERN), head.try_cast("date"))
