"""Business-rule and interquartile outlier flags.

Fences are computed once over the whole input, invalid rows included, with
exact linear-interpolation quartiles; a value on a fence is kept. Rows with a
missing measure are never flagged, so they survive the clean split.
"""

from __future__ import annotations

from functools import reduce
import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.fields import IQR_MULTIPLIER, KEY_MEASURES
from estatelens.functions.measures import measure
from estatelens.operators.quantiles import grouped_quantiles


def iqr_fences(df: DataFrame, fields=KEY_MEASURES, k: float = IQR_MULTIPLIER) -> DataFrame:
    """One row per field with a non-null value: field, p25, p75, iqr, lower, upper."""
    found = grouped_quantiles(df, [], {f: measure(df, f) for f in fields}, [0.25, 0.75])
    q = found.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f)["at"][0].alias("p25"), F.col(f)["at"][1].alias("p75"))
        for f in fields]))).filter(F.col("p25").isNotNull())
    iqr = F.col("p75") - F.col("p25")
    return q.select("field", "p25", "p75", iqr.alias("iqr"),
                    (F.col("p25") - k * iqr).alias("lower"), (F.col("p75") + k * iqr).alias("upper"))


def collect_fences(fences: DataFrame) -> dict:
    """Fences as scalars {field: (lower, upper)}; three rows at most."""
    return {r["field"]: (r["lower"], r["upper"]) for r in fences.collect()}


def add_invalid_flag(df: DataFrame) -> DataFrame:
    """Add invalid_flag: no positive price or area, or days on market below 0."""
    price, area, dom = (measure(df, c) for c in ("ClosePrice", "LivingArea", "DaysOnMarket"))
    return df.withColumn("invalid_flag", F.coalesce(price <= 0, F.lit(False)) | F.coalesce(area <= 0, F.lit(False))
                         | F.coalesce(dom < 0, F.lit(False)))


def add_outlier_flags(df: DataFrame, fences: dict, fields=KEY_MEASURES) -> DataFrame:
    """Add invalid_flag, ``<field>_outlier_flag`` per field and any_outlier_flag."""
    out = add_invalid_flag(df)
    flag_cols = []
    for f in fields:
        name = f"{f}_outlier_flag"
        lo, hi = fences.get(f, (None, None))
        v = measure(df, f)
        if lo is None or hi is None:
            flag = F.lit(False)
        else:
            flag = F.coalesce((v < F.lit(lo)) | (v > F.lit(hi)), F.lit(False))
        out = out.withColumn(name, flag)
        flag_cols.append(F.col(name))
    return out.withColumn("any_outlier_flag", reduce(operator.or_, flag_cols))


def clean_subset(flagged: DataFrame) -> DataFrame:
    """Rows with neither invalid_flag nor any_outlier_flag."""
    return flagged.filter(~F.col("invalid_flag") & ~F.col("any_outlier_flag"))
