"""Data profiles: missing values, numeric spread, property types, parse failures.

Each report reads its table once. Per-column profiles unpivot every row into
(column, value) pairs inside the scan stage and aggregate by column name:
partial aggregation reduces each task to one row per column before the
shuffle, and the generated code stays small however wide the table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.fields import DATE_FIELDS, KEY_MEASURES, MISSING_THRESHOLD_PCT
from estatelens.functions import clean_text, is_missing, not_missing, parse_date, parse_number
from estatelens.fields import MISSING_TOKENS
from estatelens.operators.quantiles import grouped_quantiles


def _unpivot(wide: DataFrame, structs: list[Column]) -> DataFrame:
    return wide.select(F.inline(F.array(*structs)))


def column_values(df: DataFrame, cols) -> DataFrame:
    """Every (column name, text value) pair of the listed columns."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("v")) for c in cols])))


def null_counts(df: DataFrame, columns=None) -> DataFrame:
    """Per column: rows, SQL nulls and non-null missing-value tokens."""
    cols = columns or df.columns
    v = F.col("v")
    return (column_values(df, cols).groupBy("column")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(v.isNull()).alias("null_count"),
                 F.count_if(v.isNotNull() & clean_text(v).isin(MISSING_TOKENS)).alias("token_count")))


def missing_value_report(df: DataFrame, threshold: float = MISSING_THRESHOLD_PCT) -> DataFrame:
    """Per column: missing count, its share rounded half-even to 2 places and
    whether that rounded share is above ``threshold``; most missing first."""
    long = (column_values(df, df.columns).groupBy("column")
            .agg(F.count_if(is_missing(F.col("v"))).alias("null_count"), F.count(F.lit(1)).alias("rows")))
    share = F.bround(F.try_divide(F.col("null_count") * 100.0, F.col("rows").cast("double")), 2)
    return (long.select("column", F.col("null_count").cast("bigint").alias("null_count"),
                        share.alias("null_pct"))
            .withColumn("above_threshold", F.coalesce(F.col("null_pct") > threshold, F.lit(False)))
            .orderBy(F.desc_nulls_last("null_pct"), "column"))


def numeric_distribution(df: DataFrame, fields=KEY_MEASURES) -> DataFrame:
    """min, max, mean, p25, median, p75, p99 of each parsed field.

    Fields absent from ``df`` or with no parsed value get no row.
    """
    present = [f for f in fields if f in df.columns]
    if not present:
        return df.sparkSession.createDataFrame(
            [], "field string, min double, max double, mean double, p25 double, "
                "median double, p75 double, p99 double")
    found = grouped_quantiles(df, [], {f: parse_number(f) for f in present}, [0.0, 1.0, 0.25, 0.5, 0.75, 0.99])
    at = lambda f, i, name: F.col(f)["at"][i].alias(name)
    long = _unpivot(found, [F.struct(
        F.lit(f).alias("field"), at(f, 0, "min"), at(f, 1, "max"), F.col(f)["mean"].alias("mean"),
        at(f, 2, "p25"), at(f, 3, "median"), at(f, 4, "p75"), at(f, 5, "p99"), F.col(f)["n"].alias("n")) for f in present])
    return long.filter("n > 0").drop("n")


def distinct_values(df: DataFrame, column: str = "PropertyType") -> DataFrame:
    """Each distinct value of ``column`` (null included) with its row count."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def date_parse_failures(df: DataFrame, fields=DATE_FIELDS) -> DataFrame:
    """Per date field present in ``df``: values present and values that fail."""
    present = [f for f in fields if f in df.columns]
    aggs = []
    for i, f in enumerate(present):
        aggs.append(F.count_if(not_missing(f)).alias(f"_p{i}"))
        aggs.append(F.count_if(not_missing(f) & parse_date(f).isNull()).alias(f"_f{i}"))
    wide = df.agg(*aggs)
    return _unpivot(wide, [F.struct(F.lit(f).alias("column"), F.col(f"_p{i}").alias("present"),
                                    F.col(f"_f{i}").alias("failures")) for i, f in enumerate(present)])


def filter_audit(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows before, after and removed by a filter, in one pass."""
    return df.agg(F.count(F.lit(1)).alias("rows_before"),
                  F.count_if(F.coalesce(predicate, F.lit(False))).alias("rows_after")) \
        .withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


__all__ = ["null_counts", "missing_value_report", "numeric_distribution", "distinct_values",
           "date_parse_failures", "filter_audit", "is_missing"]
