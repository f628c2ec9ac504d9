"""Parsing, percentage and file-month rules on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from estatelens.functions import file_month, is_missing, parse_date, parse_number, pct, safe_ratio


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_number_rule(spark):
    vals = [" 12 ", "1e3", "1,200", "$5", "12d", "NaN", "inf", "-Infinity", "TBD", None, "", ".5", "-1", "1."]
    got = [r[0] for r in one_col(spark, vals).select(parse_number("v")).collect()]
    assert got[:5] == [12.0, 1000.0, None, None, None]
    assert got[5] is None and got[6] == math.inf and got[7] == -math.inf
    assert got[8:11] == [None, None, None]
    assert got[11:] == [0.5, -1.0, 1.0]


def test_date_rule(spark):
    vals = ["2024-01-05", "2024-02-30", "0024-01-05", "2024", "2024/03/05", "03/05/2024",
            " 2024-03-05T10:11:12Z ", "2024-03-05 10:11", "pending", None, "2999-01-01"]
    got = [r[0] for r in one_col(spark, vals).select(parse_date("v")).collect()]
    assert got[0] == dt.datetime(2024, 1, 5)
    assert got[1:6] == [None] * 5
    assert got[6] == dt.datetime(2024, 3, 5, 10, 11, 12)
    assert got[7] == dt.datetime(2024, 3, 5, 10, 11)
    assert got[8:] == [None, None, None]


def test_missing_tokens(spark):
    vals = ["", " NA ", "N/A", "n/a", "NULL", "null", "NaN", "None", None, "unknown", "0"]
    got = [r[0] for r in one_col(spark, vals).select(is_missing("v")).collect()]
    assert got == [True] * 9 + [False, False]


def test_ratio_and_percent(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (None, 0.0), (3.0, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(safe_ratio("a", "b")).collect()]
    assert got == [math.inf, -math.inf, None, None, 1.5]
    p = spark.createDataFrame([(1, 8), (5, 0), (1, 3)], "a long, b long").select(pct("a", "b")).collect()
    assert [r[0] for r in p] == [12.5, None, 33.33]
    half_even = spark.range(1).select(pct(F.lit(1.0), F.lit(800.0))).first()[0]
    assert half_even == 0.12


def test_file_month(spark):
    names = ["SoldFeed07_202403.csv", "ListingFeed00_202401_filled.csv", "ListingFeed00_202512 (1).csv", "x.csv"]
    got = [r[0] for r in one_col(spark, names).select(file_month("v")).collect()]
    assert got == ["202403", "202401", "025121", ""]
