"""Division, percentages and null-safe flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def safe_ratio(num, den, on_zero: str = "inf") -> Column:
    """``num / den`` as a spreadsheet would compute it on floats.

    ``x/0`` is +inf or -inf by the sign of x, ``0/0`` and ``inf/inf`` are null,
    and a null operand gives null. ``on_zero='null'`` makes every division by
    zero null instead. Never raises under ANSI mode.
    """
    n, d = _col(num), _col(den)
    if on_zero == "null":
        by_zero = F.lit(None).cast("double")
    else:
        by_zero = (F.when(n > 0, F.lit(float("inf")))
                   .when(n < 0, F.lit(float("-inf"))))
    return F.when(d == 0, by_zero).otherwise(nan_to_null(n / d))


def pct(part, whole, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half-even; null when whole is 0 or null."""
    ratio = F.try_divide(_col(part).cast("double") * 100.0, _col(whole).cast("double"))
    return F.bround(nan_to_null(ratio), digits)


def lit_false_if_absent(columns, needed, predicate) -> Column:
    """``coalesce(predicate, false)`` when every needed column exists, else
    a constant false flag."""
    if all(n in columns for n in needed):
        return F.coalesce(predicate(), F.lit(False))
    return F.lit(False)
